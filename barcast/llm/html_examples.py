"""Generate labelled text blocks for training from synthetic pages with common layouts.

The classifier uses only text length, link and markup features, never the words themselves. Pages are therefore built
from two placeholder words, one for the article and one for boilerplate, and a block's word determines its label.
"""

from random import Random

from barcast.llm.html_blocks import (
    FEATURES,
    extract_block_features,
    extract_text_blocks,
)

ARTICLE_WORD, OTHER_WORD = "article", "other"

# Wrapper element for each page section in three markup styles: semantic tags, class names, or no hints.
WRAPPERS = {
    "header": ("header", 'div id="header"', "div"),
    "menu": ("nav", 'div class="menu"', "div"),
    "notice": ('div role="dialog"', 'div class="cookie-notice"', "div"),
    "advert": ('div class="ad"', 'div class="sponsored"', "div"),
    "main": ("main", 'div id="content"', "div"),
    "article": ("article", 'div class="post"', "div"),
    "share": ("footer", 'div class="share"', "div"),
    "comments": ('section id="comments"', 'div class="comments"', "div"),
    "sidebar": ("aside", 'div class="sidebar"', "div"),
    "form": ("form", "form", "form"),
    "footer": ("footer", 'div class="footer"', "div"),
}


class _PageGenerator:
    def __init__(self, seed: int):
        self.random = Random(seed)
        self.habit = seed % 3
        self.paragraph = self.random.choice(["p", "p", "p", "div"])

    def page(self) -> str:
        comments = "".join(self.comment() for _ in range(self.random.randint(1, 5)))
        main = self.article() + self.maybe(
            "comments", f"<h3>{self.words(1, 3)}</h3>{comments}"
        )
        sidebar = (
            f"<h3>{self.words(1, 3)}</h3>{self.links(2, 9)}<p>{self.words(5, 40)}</p>"
        )
        sections = [
            self.maybe("notice", f"<p>{self.words(8, 40)} {self.link(1, 2)}</p>"),
            self.maybe(
                "header", f"<h1>{self.link(1, 3)}</h1><p>{self.words(2, 10)}</p>"
            ),
            self.wrap("menu", self.links(1, 2)),
            self.maybe("advert", self.words(3, 25)),
            self.wrap("main", main) if self.random.random() < 0.5 else main,
            self.maybe("sidebar", sidebar),
            self.maybe("form", f"<label>{self.words(2, 15)}</label><input>"),
            self.wrap(
                "footer",
                f"<p>{self.words(3, 30)}</p>"
                + self.random.choice(["", self.links(1, 2)]),
            ),
        ]
        return "".join(sections)

    def article(self) -> str:
        wrapper = self.wrapper("article")
        # A very short article can only be distinguished from boilerplate by its markup.
        lead = (
            self.words(60, 200)
            if wrapper == "div"
            else self.words(1, self.random.choice([5, 100]))
        )
        body = "".join(
            self.passage() for _ in range(self.random.choice([0, 2, 5, 9, 14]))
        )
        title = self.random.choice([self.words(1, 14)] * 9 + [self.link(2, 12)])
        heading = _render_element(self.random.choice(["h1", "h1", "h1", "h2"]), title)
        content = f"{heading}<p>{lead}</p>".replace(OTHER_WORD, ARTICLE_WORD) + body
        return _render_element(wrapper, content.replace("p>", f"{self.paragraph}>"))

    def passage(self) -> str:
        if self.random.random() < 0.08:
            boilerplate = _render_element(
                WRAPPERS["advert"][0], self.words(3, 40)
            ), self.wrap("share", self.links(1, 2))
            return self.random.choice(boilerplate)
        passages = [
            f"<p>{self.words(1, 12)}</p>",
            f"<p>{self.words(10, 60)}</p>",
            f"<p>{self.words(40, 300)}</p>",
            f"<p>{self.words(2, 40)} {self.link(1, 6)} {self.words(1, 30)}</p>",
            f"<p>{self.words(1, 4)} {self.link(1, 6)}</p>",
            f"<h2>{self.words(1, 8)}</h2>",
            f"<ul><li>{self.words(1, 12)}<li>{self.words(1, 12)}</ul>",
            f"<blockquote>{self.words(5, 50)}</blockquote>",
            f"<table><tr><td>{self.words(1, 4)}<td>{self.words(1, 9)}</table>",
            f"<section><h2>{self.words(1, 8)}</h2><p>{self.words(1, 150)}</p></section>"
            * (self.habit != 2),
        ]
        return self.random.choice(passages).replace(OTHER_WORD, ARTICLE_WORD)

    def comment(self) -> str:
        byline = self.random.choice(
            [
                f"<p>{self.link(1, 2)} {self.words(1, 4)}</p>",
                f"<b>{self.words(1, 3)}</b>",
                "",
            ]
        )
        return f"<div>{byline}<p>{self.words(3, 80)}</p></div>"

    def words(self, min_words: int, max_words: int) -> str:
        return " ".join([OTHER_WORD] * self.random.randint(min_words, max_words))

    def link(self, min_words: int, max_words: int) -> str:
        return f'<a href="/">{self.words(min_words, max_words)}</a>'

    def links(self, min_words: int, max_words: int) -> str:
        return _render_element(
            "ul",
            "".join(
                f"<li>{self.link(min_words, max_words)}"
                for _ in range(self.random.randint(1, 6))
            ),
        )

    def wrapper(self, section: str) -> str:
        return WRAPPERS[section][
            self.habit if self.random.random() < 0.75 else self.random.randrange(3)
        ]

    def wrap(self, section: str, content: str) -> str:
        return _render_element(self.wrapper(section), content)

    def maybe(self, section: str, content: str) -> str:
        return self.wrap(section, content) if self.random.random() < 0.6 else ""


def generate_page(seed: int) -> str:
    """Generate the HTML for one synthetic page."""
    return _PageGenerator(seed).page()


def generate_labelled_blocks(num_pages: int = 200) -> list[dict]:
    """Return the features and `label` of every block in the first `num_pages` synthetic pages."""
    rows = []
    for seed in range(num_pages):
        blocks = extract_text_blocks(generate_page(seed))
        for block, features in zip(blocks, extract_block_features(blocks)):
            rows.append(
                dict(
                    zip(FEATURES, map(float, features)),
                    label=block.text.startswith(ARTICLE_WORD),
                )
            )
    return rows


def _render_element(opening_tag: str, content: str) -> str:
    return f"<{opening_tag}>{content}</{opening_tag.split()[0]}>"
