"""Lenient parsing of HTML into visible text blocks, each linked to its DOM element."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Element categories, based on the HTML standard.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav
    ol p pre search section summary table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
TEXTLESS_TAGS = frozenset(
    """audio button canvas datalist iframe noframes noscript object script select style svg
    template textarea title video""".split()
)
# Open elements that each start tag implicitly closes, in addition to `p`.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
MARKUP_START_PATTERN = re.compile(r"<[A-Za-z/!?]")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# These references are far outside the Unicode range and may exceed the digit limit of `int`.
OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False)
class Element:
    """A DOM node. `names` holds its class, id, role and itemprop values."""

    tag: str
    names: str = ""
    parent: "Element | None" = None
    depth: int = 0
    hidden: bool = False
    linked: bool = False

    def __post_init__(self) -> None:
        # This element if it is block-level, otherwise its nearest block-level ancestor.
        self.box = (
            self if self.tag in BLOCK_TAGS or not self.parent else self.parent.box
        )


@dataclass
class Block:
    """Text between two block boundaries, and the deepest element that contains all of it."""

    text: str
    link_share: float
    element: Element


def parse_blocks(html: str) -> tuple[list[Element], list[Block]]:
    """Parse a page into its elements (parents first) and its non-empty blocks in document order."""
    html = html.removeprefix("\N{BYTE ORDER MARK}")
    parser = _BlockParser()
    parser.feed(OVERLONG_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html))
    parser.close()
    return parser.elements, parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.elements = [Element("html")]
        self.blocks: list[Block] = []
        self._current = self.elements[0]
        self._open_tags: Counter[str] = Counter()
        self._texts: list[str] = []
        self._chars = self._linked_chars = 0
        self._holder: Element | None = None
        self._shallowest = self._current

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS and not self._current.hidden:
            self._end_block()
        if tag in BLOCK_TAGS and self._current.hidden == self._current.box.hidden:
            while self._current.box.tag in ("p", *IMPLIED_END_TAGS.get(tag, ())):
                self._close(self._current.box.tag)
        if tag == "a" and self._current.tag == "a":
            self._close(tag)
        if tag == "br":
            self.handle_data(" ")
        if tag not in VOID_TAGS:
            self._open(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if self._current.hidden:
            return
        self._texts.append(data)
        if n_chars := len(data.strip()):
            if not self._holder:
                self._shallowest = self._current
            self._holder = self._shallowest
            self._chars += n_chars
            self._linked_chars += n_chars * self._current.linked

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        # Treat `<![...>` as a comment, as browsers do. The base class may raise on it.
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        # The unparsed input may be a tag or comment truncated at the end of the page.
        if not MARKUP_START_PATTERN.match(self.rawdata):
            super().close()
        self._end_block()

    def _open(self, tag: str, attributes: dict[str, str | None]) -> None:
        parent = self._current
        names = " ".join(
            filter(None, map(attributes.get, ("class", "id", "role", "itemprop")))
        )
        hidden = (
            parent.hidden
            or tag in TEXTLESS_TAGS
            or "hidden" in attributes
            or bool(HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))
        )
        linked = parent.linked or (tag == "a" and "href" in attributes)
        self._current = Element(tag, names, parent, parent.depth + 1, hidden, linked)
        self.elements.append(self._current)
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        while True:
            closed, self._current = self._current, self._current.parent
            self._open_tags[closed.tag] -= 1
            if closed is self._shallowest:
                self._shallowest = self._current
            if closed.tag in BLOCK_TAGS and not closed.hidden:
                self._end_block()
            if closed.tag == tag:
                return

    def _end_block(self) -> None:
        if self._holder:
            text = " ".join("".join(self._texts).split())
            self.blocks.append(
                Block(text, self._linked_chars / self._chars, self._holder)
            )
        self._texts, self._chars, self._linked_chars, self._holder = [], 0, 0, None
