"""Parse HTML into an element tree and a list of text blocks, tolerating malformed markup as a browser does."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

from curbcast.llm.markup import BLOCK_TAGS, NON_TEXT_TAGS

# HTML elements that have no end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements that can contain a whole article.
CONTAINER_TAGS = frozenset("article body center div form main section td".split())
# Form controls, whose labels are excluded from the extracted text.
CONTROL_TAGS = frozenset("button select textarea".split())
# Open elements that each start tag implicitly closes, innermost first. Any block tag also closes a paragraph.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Tokens in a class, id or role attribute that indicate boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog disclaimer disqus foot footer gdpr "
    "login masthead menu modal nav navbar navigation newsletter notice notification overlay pager pagination popup "
    "promo recommended related replies reply respond responses search share sharing side sidebar signup social "
    "sponsor sponsored subscribe toolbar topbar widget".split()
)

_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Classes such as has-sidebar or tag-cookies describe the page rather than the element itself.
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class Element:
    """A node in the page tree.

    `names` holds the tokens of its class, id and role attributes. `block` and `container` point to the nearest
    enclosing element of each kind, which may be the element itself.
    """

    tag: str
    parent: "Element | None" = None
    names: frozenset[str] = frozenset()
    classes: str = ""
    block: "Element | None" = None
    container: "Element | None" = None
    silent: bool = False
    in_link: bool = False


@dataclass
class TextBlock:
    """The text between two block boundaries, with whitespace collapsed to single spaces."""

    element: Element
    text: str
    link_chars: int


class PageTree(HTMLParser):
    """A parsed page with `elements` (root first) and `blocks` in document order.

    Hidden text and inline boilerplate are excluded from the blocks.
    """

    def __init__(self, html: str):
        super().__init__()
        root = Element("body")
        root.block = root.container = root
        self.elements, self.blocks = [root], []
        self._current, self._open_tags = root, Counter()
        self._parts = []
        self._link_chars = 0
        self._after_break = False
        self.feed(html)
        self.close()
        self._end_block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._line_break()
        elif tag in BLOCK_TAGS:
            self._end_implied_by(tag)
        if tag in VOID_TAGS:
            return
        parent = self._current
        attributes = {name: value or "" for name, value in attrs}
        element = Element(
            tag,
            parent,
            _extract_name_tokens(tag, attributes),
            attributes.get("class", ""),
        )
        element.in_link = parent.in_link or (tag == "a" and "href" in attributes)
        element.block = (
            element if tag in BLOCK_TAGS and not parent.silent else parent.block
        )
        element.container = element if tag in CONTAINER_TAGS else parent.container
        element.silent = parent.silent or _should_skip_text(element, attributes)
        self.elements.append(element)
        self._open_tags[tag] += 1
        self._current = element

    def handle_endtag(self, tag: str) -> None:
        if tag in HEADING_TAGS and self._current.block.tag in HEADING_TAGS:
            tag = self._current.block.tag
        target_open_count = self._open_tags[tag] - 1
        while self._open_tags[tag] > target_open_count >= 0:
            if self._current.tag in BLOCK_TAGS and not self._current.silent:
                self._end_block()
            self._open_tags[self._current.tag] -= 1
            self._current = self._current.parent

    def handle_data(self, data: str) -> None:
        if not self._current.silent:
            self._parts.append(data)
            self._link_chars += len(data.strip()) if self._current.in_link else 0
            self._after_break = self._after_break and data.isspace()

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Parse `<![...>` as a comment, as browsers do. The base class fails on most such sections."""
        return self.parse_bogus_comment(start, report)

    def _line_break(self) -> None:
        """Treat a single `<br>` as whitespace and two consecutive ones as a paragraph break."""
        if self._current.silent:
            return
        if self._after_break:
            self._end_block()
        self._parts.append(" ")
        self._after_break = True

    def _end_implied_by(self, tag: str) -> None:
        if self._current.silent and not self._current.block.silent:
            return
        self._end_block()
        for end_tag in ("p", *IMPLIED_END_TAGS.get(tag, ())):
            if self._current.block.tag == end_tag:
                self.handle_endtag(end_tag)

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.blocks.append(
                TextBlock(self._current.block, text, min(self._link_chars, len(text)))
            )
        self._parts, self._link_chars, self._after_break = [], 0, False


def _extract_name_tokens(tag: str, attributes: dict[str, str]) -> frozenset[str]:
    # Ignore a heading's id, which is an anchor generated from its text.
    attribute_names = (
        ("class", "role") if tag in HEADING_TAGS else ("class", "id", "role")
    )
    attribute_text = " ".join(
        attributes[name] for name in attribute_names if name in attributes
    )
    return frozenset(
        token.lower()
        for token in _NAME_TOKEN_PATTERN.findall(
            _MODIFIER_CLASS_PATTERN.sub("", attribute_text)
        )
    )


def _should_skip_text(element: Element, attributes: dict[str, str]) -> bool:
    # Inside <pre>, classes such as "comment" are for syntax highlighting and do not indicate boilerplate.
    is_inline = element.tag in ("a", "ins", "span") and element.block.tag != "pre"
    return (
        element.tag in NON_TEXT_TAGS
        or element.tag in CONTROL_TAGS
        or "hidden" in attributes
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
        or (is_inline and not BOILERPLATE_KEYWORDS.isdisjoint(element.names))
    )
