"""Parse HTML into a flat list of text blocks with shallow features (Kohlschütter, Fankhauser and Nejdl, 2010)."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Elements that don't end a block.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q rp rt ruby s samp "
    "small source span strike strong sub sup time tt u var wbr".split()
)
# Elements without content.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content isn't readable text.
SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Maps a start tag to the open elements that it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that structure body text, as opposed to layout containers.
PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dl dt figcaption figure li ol p pre table tbody thead tr ul".split()
)

# Tags, roles and class name tokens that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising alert aside banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright crumbs dialog discussion disqus foot footer gdpr "
    "header legal login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "recommended related replies reply respond responses search share sharing side sidebar signup social sponsor "
    "sponsored subscribe toolbar topbar trending widget".split()
)
# Tokens that indicate the article itself, and the main region that probably contains it.
ARTICLE_WORDS = frozenset("article entry post story".split())
MAIN_WORDS = frozenset("content main".split())
# Class names with these prefixes, such as "has-sidebar", describe an element's context or topic rather than its role.
QUALIFIERS = frozenset("category has no tag with without".split())
NO_LANDMARK, MAIN, ARTICLE = 0, 1, 2

WHITE_SPACE = re.compile(r"[ \t-\r]{2,}|[\t-\r]")
NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
TRUNCATED_MARKUP = re.compile(r"<!--|<[A-Za-z/!?][^>]*\Z")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "is_heading",
    "container_share",
    "beside_title",
    "in_furniture",
    "landmark",
    "below_best_landmark",
)


class Element(NamedTuple):
    """An open element and the state inherited from its ancestors.

    `block` is the nearest block tag. `container` is the id of the nearest layout container, and `marked_by` the id of
    the nearest element with a boilerplate marker. `furniture` holds that marker.
    """

    tag: str = ""
    block: str = ""
    container: int = 0
    is_unread: bool = False
    is_link: bool = False
    furniture: str = ""
    landmark: int = NO_LANDMARK
    marked_by: int = 0


class Block(NamedTuple):
    """A run of text between block boundaries, with its link density and the element in which it starts.

    `container` is the id of the nearest layout container that also holds other blocks.
    """

    text: str
    words: int
    link_density: float
    element: Element
    container: int = 0


class _TextBlockParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open = [Element()]
        self.open_tags: Counter[str] = Counter()
        self.outer_containers = [0]
        self.pending: list[tuple[str, Element]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = {name: value or "" for name, value in attrs}
        is_skipped = (
            self.open[-1].is_unread or tag in SKIPPED_TAGS or _is_hidden(attributes)
        )
        if tag not in INLINE_TAGS and not is_skipped:
            self.end_block()
        if tag in VOID_TAGS:
            return
        if tag == "a":
            self.handle_endtag("a")
        if tag in INLINE_TAGS or tag in SKIPPED_TAGS:
            is_link = self.open[-1].is_link or tag == "a" and "href" in attributes
            element = self.open[-1]._replace(
                tag=tag, is_unread=is_skipped, is_link=is_link
            )
        else:
            if (
                parent_tag := self.open[-1].block
            ) == "p" or parent_tag in IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(parent_tag)
            element = _block_element(
                self.open[-1], tag, attributes, len(self.outer_containers)
            )
            self.outer_containers.append(self.open[-1].container)
        self.open.append(element._replace(block="") if tag in SKIPPED_TAGS else element)
        self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE_TAGS and not self.open[-1].is_unread:
            self.end_block()
        while self.open_tags[tag] and (
            tag not in INLINE_TAGS or self._only_inline_inside(tag)
        ):
            closed = self.open.pop().tag
            self.open_tags[closed] -= 1
            if closed == tag:
                break

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS:
            self.handle_endtag(tag)

    def handle_data(self, data: str) -> None:
        if not self.open[-1].is_unread:
            self.pending.append((data, self.open[-1]))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...]>` as a comment, as browsers do. The base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        """Flush the text buffered since the last boundary into a block, unless it is blank."""
        raw = "".join(data for data, _ in self.pending)
        if raw and not raw.isspace():
            text = WHITE_SPACE.sub(" ", raw).strip(" ")
            link_words = sum(
                len(data.split()) for data, element in self.pending if element.is_link
            )
            words = text.count(" ") + 1
            self.blocks.append(
                Block(text, words, min(link_words / words, 1), self.pending[0][1])
            )
        self.pending = []

    def _only_inline_inside(self, tag: str) -> bool:
        """Check whether an inline end tag may close the current element. `</a>` may close blocks; `</b>` must not."""
        return tag == "a" or self.open[-1].tag in INLINE_TAGS


def extract_text_blocks(html: str) -> list[Block]:
    """Extract visible text blocks in order, decoding entities and collapsing whitespace. Accepts malformed markup."""
    parser = _TextBlockParser()
    parser.feed(html.removeprefix("\ufeff"))
    if not TRUNCATED_MARKUP.match(parser.rawdata):
        parser.close()
    parser.end_block()
    return _assign_shared_containers(
        _clear_false_boilerplate(parser.blocks), parser.outer_containers
    )


def extract_block_features(blocks: list[Block]) -> list[tuple[float, ...]]:
    """Compute the `FEATURES` of each block of one page."""
    plain_words: Counter[int] = Counter()
    best_landmark = NO_LANDMARK
    for block in blocks:
        if not block.element.furniture:
            plain_words[block.container] += block.words * (1 - block.link_density)
            best_landmark = max(best_landmark, block.element.landmark)
    max_words = max([1, *plain_words.values()])
    h1_containers = [
        block.container
        for block in blocks
        if block.element.block == "h1" and not block.element.furniture
    ]
    title_container = max(h1_containers, key=plain_words.get, default=None)
    stats = [(0, 0), *((block.words, block.link_density) for block in blocks), (0, 0)]
    return [
        (
            *current,
            *previous,
            *following,
            block.element.block in HEADING_TAGS,
            plain_words[block.container] / max_words,
            block.container == title_container,
            bool(block.element.furniture),
            block.element.landmark,
            best_landmark - block.element.landmark,
        )
        for block, previous, current, following in zip(
            blocks, stats, stats[1:], stats[2:]
        )
    ]


def _clear_false_boilerplate(blocks: list[Block]) -> list[Block]:
    """Clear the boilerplate marker (e.g. from "sidebar-left") of a container that holds the page's only article."""
    elements = [block.element for block in blocks]
    titles = [
        element
        for element in elements
        if element.block == "h1" and element.landmark == ARTICLE
    ]
    unmarked = (element for element in elements if not element.furniture)
    if not titles or any(
        element.block == "h1" or element.landmark == ARTICLE for element in unmarked
    ):
        return blocks
    return [
        (
            block._replace(element=element._replace(furniture=""))
            if element.marked_by == titles[0].marked_by
            else block
        )
        for block, element in zip(blocks, elements)
    ]


def _assign_shared_containers(blocks: list[Block], parents: list[int]) -> list[Block]:
    """Assign each block its nearest multi-block container. Ids follow document order, so parents have smaller ids."""
    block_counts = Counter(block.element.container for block in blocks)
    for container in range(len(parents) - 1, 0, -1):
        block_counts[parents[container]] += block_counts[container]
    shared = [0]
    for container in range(1, len(parents)):
        shared.append(
            container if block_counts[container] > 1 else shared[parents[container]]
        )
    return [
        block._replace(container=shared[block.element.container]) for block in blocks
    ]


def _is_hidden(attributes: dict[str, str]) -> bool:
    if not attributes:
        return False
    hidden_by_style = HIDDEN_STYLE.search(attributes.get("style", ""))
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(hidden_by_style)
    )


def _name_words(attributes: dict[str, str]) -> set[str]:
    names = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
    ).split()
    tokenised = (
        [word.lower() for word in NAME_WORD_PATTERN.findall(name)] for name in names
    )
    return {
        word
        for words in tokenised
        if words and words[0] not in QUALIFIERS
        for word in words
    }


def _block_element(
    parent: Element, tag: str, attributes: dict[str, str], element_id: int
) -> Element:
    names = (
        _name_words(attributes) if attributes and tag not in ("html", "body") else set()
    )
    markers = (names & BOILERPLATE_WORDS) | ({tag} & BOILERPLATE_TAGS)
    names.add(tag)
    landmark = max(
        parent.landmark,
        (
            ARTICLE
            if names & ARTICLE_WORDS
            else MAIN if names & MAIN_WORDS else NO_LANDMARK
        ),
    )
    if landmark == ARTICLE:
        markers.discard("header")  # An article's own header holds its title.
    # Some sites wrap the whole page in a form, or its main region in a container named after the sidebar.
    is_wrapped = (
        "main" in (tag, attributes.get("role"))
        or parent.furniture == "form"
        and landmark > parent.landmark
    )
    boilerplate = min(markers, default="" if is_wrapped else parent.furniture)
    container = parent.container if tag in PROSE_TAGS else element_id
    is_skipped = parent.is_unread or _is_hidden(attributes)
    marked_by = element_id if markers else parent.marked_by
    return Element(
        tag,
        tag,
        container,
        is_skipped,
        parent.is_link,
        boilerplate,
        landmark,
        marked_by,
    )
