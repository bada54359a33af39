"""Tests for main text extraction on synthetic pages in several layouts and on the sample pages."""

import html
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barcast.llm.html_blocks import (
    FEATURES,
    extract_block_features,
    extract_text_blocks,
)
from barcast.llm.html_examples import ARTICLE_WORD, generate_page
from barcast.llm.html_extraction import (
    extract_main_text,
    fit_block_classifier,
    create_synthetic_blocks,
)
from barcast.llm.queries import page_texts
from tests.llm.corpus import (
    make_df,
    get_physical_plan,
    make_prose,
    sample_dir,
    read_sample_rows,
    split_words,
)

PAGES_SCHEMA = pa.schema({"page_id": pa.int64(), "html": pa.string()})
FIRST, SECOND, CHATTER = (make_prose(seed, 70, 70) for seed in range(3))
MENU_HTML = "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(6))

SEMANTIC_HTML = f"""<!DOCTYPE html><html><head><title>Site</title><style>p {{}}</style><script>t = "</p>";</script></head>
<body class="has-sidebar"><header><h1>Site name</h1><nav><ul>{MENU_HTML}</ul></nav></header>
<div class="cookie-banner"><p>{CHATTER}</p><button>Accept</button></div>
<main><article><header><h1>Fish &amp; chips</h1></header><p>{FIRST}<div class="ad">{CHATTER}</div>
<p>No.<p>See <a href="/x">the   other</a>
 page<b>s</b>.</p><ul><li>One<li>Two</ul><p hidden>Unseen</p><!-- note -->
<section id="comments"><article class="comment"><div class="content"><p>{CHATTER}</p></div></article></section>
</article></main><aside><p>{CHATTER}</p></aside><form><label>Your mail</label></form><footer>&copy; Site</footer>"""

CLASS_AND_ID_HTML = f"""<form id="page"><div id="topMenu"><ul>{MENU_HTML}</ul></div><div class="post-body"><h2>Title</h2><p>{FIRST}</p>
<p>Short one.</p></div><div class="comment-list"><p>{CHATTER}</p></div><div id="footer">{CHATTER}</div></form>"""

PLAIN_DIV_HTML = f"""<div><ul>{MENU_HTML}</ul></div><div><h1>Title</h1><p>{FIRST}</p><p>Short one.</p><p>{SECOND}</p></div>
<div><ul>{MENU_HTML}</ul></div><div>Copyright by the site</div>"""


@pytest.fixture(scope="module")
def classifier(spark):
    return fit_block_classifier(create_synthetic_blocks(spark))


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        (
            "a<b>b</b> \n c<br>d<p>&lt;e&gt; &#233;&#x41;&amp;amp;",
            ["ab c", "d", "<e> éA&amp;"],
        ),
        ("<p>a<script>if (1 < 2) x('<p>')</script>b</p>", ["ab"]),
        (
            "<p>a<svg><title>t</title><text>s</text></svg> b<p style='display: none'>c<p>d",
            ["a b", "d"],
        ),
        ("<p>&nbsp;</p><p> a&nbsp;b </p>", ["a\u00a0b"]),
        ("</div></p><![odd[ x ]]><p title='a>b'>text<div", ["text"]),
        ("<div>" * 20_000 + "deep" + "</b>" * 20_000, ["deep"]),
    ],
    ids=["inline", "script", "unseen", "spaces", "broken", "deep"],
)
def test_flattens_pages_into_text_blocks(markup, expected):
    assert [block.text for block in extract_text_blocks(markup)] == expected


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/!&;-[]?'\"= ",
                "p",
                "a",
                "li",
                "script",
                "<![",
                "<!--",
                "&#",
                "x",
                "9",
            ]
        )
    ).map("".join)
)
@settings(deadline=None, database=None)
def test_accepts_arbitrary_markup(markup):
    blocks = extract_text_blocks(markup)
    assert len(extract_block_features(blocks)) == len(blocks)


def test_block_features_include_neighbour_word_count_and_link_density():
    features = extract_block_features(
        extract_text_blocks('<p><a href="/">a b</a><p>c <a href="/">d</a> e f<p>g h i')
    )
    middle_features = dict(zip(FEATURES, features[1]))
    assert [middle_features[name] for name in FEATURES[:6]] == [4, 0.25, 2, 1, 3, 0]


def test_classifier_is_accurate_on_held_out_pages(classifier):
    pages = [extract_text_blocks(generate_page(seed)) for seed in range(1000, 1200)]
    probabilities = classifier.chances(
        np.array(
            [row for blocks in pages for row in extract_block_features(blocks)], float
        )
    )
    labels = [
        block.text.startswith(ARTICLE_WORD) for blocks in pages for block in blocks
    ]
    assert np.mean((probabilities >= 0.5) == labels) > 0.98


def test_extracts_only_article_text_across_layouts_and_edge_cases(spark, classifier):
    long_article_lines = make_prose(9, 60_000).split("\n")
    cases = [
        (
            1,
            SEMANTIC_HTML,
            f"Fish & chips\n{FIRST}\nNo.\nSee the other pages.\nOne\nTwo",
        ),
        (2, CLASS_AND_ID_HTML, f"Title\n{FIRST}\nShort one."),
        (3, PLAIN_DIV_HTML, f"Title\n{FIRST}\nShort one.\n{SECOND}"),
        (3, PLAIN_DIV_HTML, f"Title\n{FIRST}\nShort one.\n{SECOND}"),
        (4, None, ""),
        (5, "", ""),
        (6, f"<nav><ul>{MENU_HTML}</ul></nav>", ""),
        (
            7,
            "<article><p>" + "<p>".join(long_article_lines),
            "\n".join(long_article_lines),
        ),
        (None, "<article>😀</article>", "😀"),
    ]
    pages = make_df(spark, cases, PAGES_SCHEMA).selectExpr(
        "*", "1 AS text", "'x' AS n_chars"
    )
    extracted = extract_main_text(pages, classifier)
    assert extracted.collect() == [
        (page_id, text, len(text)) for page_id, _, text in cases
    ]
    assert (
        "Exchange" not in get_physical_plan(extracted)
        and get_physical_plan(extracted).count("per_batch") == 1
    )
    assert (
        extract_main_text(make_df(spark, [], PAGES_SCHEMA), classifier).collect() == []
    )


def test_extracts_article_despite_misleading_class_names(spark, classifier):
    body = f'<h1>Title</h1><p>{FIRST}</p><div class="ad">{CHATTER}</div><p>{SECOND}</p>'
    teaser = f"<aside><article><h1>Elsewhere</h1><p>{CHATTER}</p></article></aside>"
    layouts = [
        f'<div class="page sidebar-left"><nav>{MENU_HTML}</nav><article>{body}</article>{teaser}</div>',
        f'<nav>{MENU_HTML}</nav><article class="comments-open">{body}<div id="respond">{CHATTER}</div></article>',
        f"<nav>{MENU_HTML}</nav>{teaser}<div>{body}</div>",
    ]
    extracted = extract_main_text(
        make_df(spark, list(enumerate(layouts)), PAGES_SCHEMA), classifier
    )
    assert [row.text for row in extracted.collect()] == [
        f"Title\n{FIRST}\n{SECOND}"
    ] * len(layouts)


def test_query_returns_article_text_for_each_sample_page(spark):
    def get_article_text(markup: str) -> str:
        parts = re.split(
            r"</?(?:p|h1|br)>",
            re.search("<article>(.*)</article>", markup, re.DOTALL)[1].replace(
                "<b>", ""
            ),
        )
        return "\n".join(
            filter(None, (" ".join(split_words(html.unescape(part))) for part in parts))
        )

    pages = read_sample_rows("pages", "sf0.01")
    expected = [
        (
            page["page_id"],
            page["url"],
            get_article_text(page["html"]),
            len(get_article_text(page["html"])),
        )
        for page in pages
    ]
    assert sorted(page_texts(spark, sample_dir("sf0.01")).collect()) == sorted(expected)
