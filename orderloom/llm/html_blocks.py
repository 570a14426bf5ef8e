"""Parse HTML, including malformed markup, into a tree of block elements and their text blocks."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

from xxhash import xxh3_64_intdigest

# Inline tags do not break a text block. Void tags have no content.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark nobr picture q s "
    "samp small source span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Tags that structure body text. Every other block element is a layout container.
TEXT_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure hgroup li ol p pre table tbody tfoot th thead tr ul".split()
)
# Maps a start tag to the open elements it implicitly closes. Any block element also closes an open paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags and class/id/role keywords that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg video".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright disclaimer foot footer gdpr masthead menu modal nav "
    "navbar navigation newsletter notice pager pagination popup promo related replies reply share sharing side "
    "sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
LINK_SEPARATORS = " \t\r\n\xa0,/>|-·•›»"
# Containers without a class, id or role are distinguished by sibling position, capped at this value.
MAX_DISTINCT_POSITIONS = 8

# Token types, stored in the lowest two bits of a token.
START, END, TEXT = 0, 1, 2

_MARKUP_PATTERN = re.compile(
    r"<(script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)"""
    r"|<!--.*?(?:-->|\Z)|<[!?/][^>]*(?:>|\Z)",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")


@dataclass(eq=False, slots=True)
class Element:
    """A block element. ``label`` is its tag plus class/id/role words, and ``token`` hashes its path from the root."""

    parent: Element | None
    tag: str
    label: str
    token: int
    furniture: bool


@dataclass(eq=False, slots=True)
class Block:
    """Decoded, whitespace-normalized text between block tags. ``token`` hashes the text and its element's path."""

    element: Element
    text: str
    token: int
    unlinked_chars: int


@dataclass
class Page:
    """A parsed page's elements, blocks and their tokens in document order. The first element is the root."""

    elements: list[Element]
    blocks: list[Block]
    tokens: list[int]


def parse_page(html: str) -> Page:
    """Parse HTML in linear time, skipping scripts, styles and comments and inferring missing end tags."""
    parser = _PageParser()
    position = int(html.startswith("\ufeff"))
    for match in _MARKUP_PATTERN.finditer(html):
        start, end = match.span()
        if start > position:
            parser.add_text(html[position:start])
        _, closing, tag, attributes = match.groups()
        if closing:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
        position = end
    parser.add_text(html[position:])
    return parser.finish()


class _PageParser:
    def __init__(self) -> None:
        self.open = [Element(None, "", "", START, False)]
        self.page = Page(self.open[:], [], [START])
        self.open_tags: Counter[str] = Counter()
        self.places: Counter[tuple[Element, str]] = Counter()
        self.pieces: list[str] = []
        self.unlinked_chars = 0
        self.in_link = False
        self.has_link = False
        self.muting: list[str] = []

    def add_text(self, raw_text: str) -> None:
        if not self.muting:
            self.pieces.append(
                text := _decode_entities(raw_text) if "&" in raw_text else raw_text
            )
            self.unlinked_chars += (
                0 if self.in_link else len(text.strip(LINK_SEPARATORS))
            )
            self.has_link |= self.in_link

    def start(self, tag: str, attributes: str) -> None:
        keywords, is_boilerplate = (
            _parse_attributes(attributes) if attributes else ("", False)
        )
        if tag in INLINE_TAGS:
            self.in_link |= tag == "a"
            skip_text = (
                tag in self.muting[:1]
                if self.muting
                else is_boilerplate and not self.open_tags["pre"]
            )
            if skip_text and tag not in VOID_TAGS:
                self.muting.append(tag)
            return
        self._end_block()
        if tag in VOID_TAGS or (
            attributes.endswith("/") and (tag == "svg" or self.open_tags["svg"])
        ):
            return
        while self.open[-1].tag == "p" or self.open[-1].tag in IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._close()
        parent = self.open[-1]
        if tag == "header" or "header" in keywords.split():
            is_boilerplate |= not (self.open_tags["article"] or self.open_tags["main"])
        path_segment = label = f"{tag} {keywords}"
        if not keywords and tag not in TEXT_TAGS:
            self.places[parent, tag] += 1
            path_segment += str(min(self.places[parent, tag], MAX_DISTINCT_POSITIONS))
        element = Element(
            parent,
            tag,
            label,
            _hash_token(parent, path_segment, START),
            is_boilerplate or tag in BOILERPLATE_TAGS,
        )
        self.open.append(element)
        self.open_tags[tag] += 1
        self.page.elements.append(element)
        self.page.tokens.append(element.token)

    def end(self, tag: str) -> None:
        if tag in INLINE_TAGS:
            self.in_link &= tag != "a"
            if tag in self.muting[:1]:
                self.muting.pop()
        elif self.open_tags[tag]:
            self._end_block()
            while self._close() != tag:
                pass
        elif tag in ("br", "p"):
            self._end_block()

    def finish(self) -> Page:
        self._end_block()
        while self.open:
            self._close()
        return self.page

    def _close(self) -> str:
        element = self.open.pop()
        self.open_tags[element.tag] -= 1
        self.page.tokens.append(element.token | END)
        self.in_link, self.muting = False, []
        return element.tag

    def _end_block(self) -> None:
        if self.pieces:
            if text := " ".join("".join(self.pieces).split()):
                token = _hash_token(self.open[-1], text, TEXT)
                unlinked_chars = self.unlinked_chars if self.has_link else len(text)
                self.page.blocks.append(
                    Block(self.open[-1], text, token, unlinked_chars)
                )
                self.page.tokens.append(token)
            self.pieces, self.unlinked_chars, self.has_link = [], 0, False


def _hash_token(parent: Element, text: str, token_type: int) -> int:
    return xxh3_64_intdigest(text.encode(), parent.token) >> 3 << 2 | token_type


def _decode_entities(raw_text: str) -> str:
    # Truncate long numeric references: they can exceed Python's int digit limit and are invalid code points anyway.
    return unescape(re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", raw_text))


@lru_cache(maxsize=4096)
def _parse_attributes(attributes: str) -> tuple[str, bool]:
    """Return the words in an element's class, id and role, and whether it is hidden or marked as boilerplate."""
    values = dict(_ATTRIBUTE_PATTERN.findall(attributes.lower()))
    words = re.findall(
        "[a-z]+", " ".join(values.get(name, "") for name in ("class", "id", "role"))
    )
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    return " ".join(words), is_hidden or not BOILERPLATE_KEYWORDS.isdisjoint(words)
