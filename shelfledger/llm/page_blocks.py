"""Parse HTML into leaf blocks: runs of text between block-level tags, each with its position in the DOM tree."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

# Inline tags don't split a text block, void tags have no end tag, and non-text tags contain no prose.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr picture q rp rt ruby s"
    " samp small source span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)

# The open elements that each start tag implicitly closes, in addition to `<p>`.
IMPLIED_END_TAGS = {
    "body": ("head",),
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Keywords in a tag, class, id or role that hint at the element's purpose. The first match takes precedence.
HINT_WORDS = {
    "comments": "comment comments commentlist discussion disqus replies reply respond responses",
    "advert": "ad ads adsbygoogle advert adverts advertisement advertising promo promotion sponsor sponsored",
    "notice": "alert banner consent cookie cookies dialog disclaimer gdpr modal notice overlay paywall popup",
    "form": "form login newsletter search signup subscribe subscription",
    "menu": "breadcrumb breadcrumbs crumbs menu menubar nav navbar navigation pager pagination toolbar topnav",
    "sidebar": "aside complementary popular rail recommended related share sharing side sidebar social tags widget",
    "footer": "colophon contentinfo copyright foot footer legal",
    "header": "header masthead topbar",
    "article": "article articlebody entry post story",
    "main": "content main",
}
_HINT_WORD_SETS = {hint: frozenset(words.split()) for hint, words in HINT_WORDS.items()}

# Every alternative can also terminate at end of input, so malformed markup is never scanned twice.
_MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
      | (?P<raw>script|style|textarea|title)(?=[\s>])[^>]*+(?<!/)>.*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z)
      | (?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
      | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_HINT_ATTRIBUTES = ("class", "id", "role", "itemprop")
# Modifier classes such as `has-sidebar` describe an element's context, not the element itself.
_MODIFIER_PATTERN = re.compile(r"(?<!\S)(?:has|no|with|is|tag|category)[-_]\S*")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Truncate to stay within Python's digit limit for int parsing; eight digits already exceed the Unicode range.
_NUMERIC_CHARREF_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element. Text inside a `silent` element is ignored."""

    tag: str
    parent: Element | None = None
    hint: str | None = None
    silent: bool = False


@dataclass(slots=True)
class Block:
    """Unescaped, whitespace-normalized text with its enclosing element and number of link characters."""

    text: str
    element: Element
    linked: int


def parse_page(html: str | None) -> tuple[list[Block], list[Element]]:
    """Return a page's blocks and elements in document order. Malformed markup is repaired, never rejected."""
    html = (html or "").removeprefix("\N{BYTE ORDER MARK}")
    builder = _TreeBuilder()
    position = 0
    for match in _MARKUP_PATTERN.finditer(html):
        start, end = match.span()
        if start > position:
            builder.add_text(html[position:start])
        position = end
        _, is_end, tag, attributes = match.groups()
        if tag and not is_end:
            builder.start(tag.lower(), attributes)
        if tag and (
            is_end or (attributes.endswith("/") and tag.lower() in NON_TEXT_TAGS)
        ):
            builder.end(tag.lower())
    builder.add_text(html[position:])
    builder.end_block()
    return builder.blocks, builder.elements


@lru_cache(maxsize=1024)
def _parse_attributes(tag: str, attributes: str) -> tuple[str | None, bool, bool]:
    """Return a start tag's hint, whether its content is ignored, and whether it is a link."""
    # Skip attributes on `<html>` and `<body>`, since they describe the whole page.
    pairs = () if tag in ("html", "body") else _ATTRIBUTE_PATTERN.findall(attributes)
    values = {name.lower(): value.strip("\"'") for name, value in pairs}
    is_ignored = (
        tag in NON_TEXT_TAGS
        or "hidden" in values
        or bool(_HIDDEN_STYLE_PATTERN.search(values.get("style", "")))
    )
    if tag in INLINE_TAGS:
        return None, is_ignored, "href" in values
    names = " ".join([tag, *(values.get(name, "") for name in _HINT_ATTRIBUTES)])
    words = {
        word.lower()
        for word in _NAME_WORD_PATTERN.findall(_MODIFIER_PATTERN.sub("", names))
    }
    return (
        next(
            (hint for hint, keywords in _HINT_WORD_SETS.items() if words & keywords),
            None,
        ),
        is_ignored,
        False,
    )


class _TreeBuilder:
    """Accumulates elements and text blocks while tracking the currently open element."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self.elements = [Element("")]
        self._current = self.elements[0]
        self._open: defaultdict[str, int] = defaultdict(int)
        self._pieces: list[str] = []
        self._linked = 0
        self._in_link = False

    def start(self, tag: str, attributes: str) -> None:
        hint, is_ignored, is_link = _parse_attributes(tag, attributes)
        if tag in VOID_TAGS:
            if tag not in INLINE_TAGS:
                self.add_text(" ")
        elif is_ignored or (self._current.silent and tag in INLINE_TAGS):
            self._enter(Element(tag, self._current, silent=True))
        elif tag in INLINE_TAGS:
            self._in_link |= is_link
        else:
            while self._current.tag == "p" or self._current.tag in IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._leave()
            if not self._current.silent:
                self.end_block()
            self._enter(Element(tag, self._current, hint, self._current.silent))

    def end(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        if self._open[tag]:
            while self._leave() != tag:
                pass
        elif tag in ("p", "br"):
            self.add_text(" ")

    def add_text(self, text: str) -> None:
        if not self._current.silent:
            text = (
                unescape(_NUMERIC_CHARREF_PATTERN.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self._pieces.append(text)
            self._linked += len(text) if self._in_link else 0

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    Block(text, self._current, min(self._linked, len(text)))
                )
            self._pieces, self._linked = [], 0

    def _enter(self, element: Element) -> None:
        self.elements.append(element)
        self._open[element.tag] += 1
        self._current = element

    def _leave(self) -> str:
        element = self._current
        if not element.silent:
            self.end_block()
            self._in_link = False
        self._open[element.tag] -= 1
        self._current = element.parent
        return element.tag
