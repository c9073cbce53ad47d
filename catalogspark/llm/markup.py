"""Parse HTML into text blocks and their enclosing elements, tolerating malformed markup."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import xxhash

# Elements whose content is not page text, and void elements, which have no content.
RAW_TEXT_TAG_PATTERN = "script|style|title|textarea|noscript|template|iframe"
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Elements that don't start a new text block.
INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big button cite code data del dfn em font i img input ins kbd label
    mark nobr q rp rt ruby s samp small span strike strong sub sup svg time tt u var wbr path g
    use circle rect""".split()
)

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "option": ("option",),
}

# As in browsers, elements nested deeper than this become siblings. Their text is kept.
MAX_DEPTH = 256

ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
TOKEN_PATTERN = re.compile(
    rf"""([^<]++|<(?![a-z/!?]))
    | <({RAW_TEXT_TAG_PATTERN})(?=[\s>]){ATTRIBUTE_LIST_PATTERN}(?<!/)>.*?(?:</\2\s*>|\Z)
    | <(/?)([a-z][^\s/>]*+)({ATTRIBUTE_LIST_PATTERN})>?
    | <!--(?:-?>|.*?(?:--!?>|\Z))
    | <[^>]*+>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)

# Character references far outside the Unicode range, which may be too long for `html.unescape`.
OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")


@dataclass(slots=True)
class Element:
    """An HTML element that spans the text fragments from `first` to `end` (exclusive)."""

    tag: str
    markup: str
    first: int
    end: int = 0
    digest: int = 0
    contents: list[str] = field(default_factory=list)

    def attributes(self) -> dict[str, str]:
        matches = ATTRIBUTE_PATTERN.findall(self.markup)
        return {name.lower(): "".join(value) for name, *value in matches}

    def holds(self, other: Element) -> bool:
        return self.first <= other.first and other.end <= self.end


class Page:
    """A parsed HTML page.

    `pieces` holds the decoded text fragments between tags, and `blocks` holds each fragment's block
    ID. `elements` lists only elements that contain text, children before parents. An element's
    `digest` hashes the tags and words of its subtree, but not attributes, which vary within a
    template.
    """

    def __init__(self, markup: str) -> None:
        self.pieces: list[str] = []
        self.blocks: list[int] = []
        self.elements: list[Element] = []
        self._open = [Element("", "", 0)]
        self._open_tags: Counter[str] = Counter()
        self._block = 0
        sanitized = OVERLONG_CHARREF_PATTERN.sub(
            "\ufffd", markup.removeprefix("\ufeff")
        )
        for text, _, slash, tag, attributes in TOKEN_PATTERN.findall(sanitized):
            if text:
                self._add_text(html.unescape(text))
            elif slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        while len(self._open) > 1:
            self._close()

    def _add_text(self, text: str) -> None:
        normalized = " ".join(text.split())
        if normalized:
            self._open[-1].contents.append(normalized)
        elif not (text and self.blocks and self.blocks[-1] == self._block):
            return
        self.pieces.append(
            " " * text[0].isspace() + normalized + " " * text[-1].isspace()
        )
        self.blocks.append(self._block)

    def _start(self, tag: str, attributes: str) -> None:
        if tag not in INLINE_TAGS:
            self._block += 1
            if tag not in VOID_TAGS and self._open_tags.get("p"):
                self._end("p")
            while (
                tag in IMPLIED_END_TAGS
                and (open_tag := self._innermost_block()) in IMPLIED_END_TAGS[tag]
            ):
                self._end(open_tag)
        if tag in VOID_TAGS or attributes[-2:] in ("/", " /", '"/', "'/"):
            return
        if len(self._open) > MAX_DEPTH:
            self._close()
        self._open.append(Element(tag, attributes, len(self.pieces)))
        self._open_tags[tag] += 1

    def _innermost_block(self) -> str:
        return next(
            element.tag
            for element in reversed(self._open)
            if element.tag not in INLINE_TAGS
        )

    def _end(self, tag: str) -> None:
        if tag not in INLINE_TAGS:
            self._block += 1
        elif self._open[-1].tag not in INLINE_TAGS:
            return
        if self._open_tags.get(tag):
            while self._close() != tag:
                pass

    def _close(self) -> str:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        if element.contents:
            element.end = len(self.pieces)
            subtree = "\0".join([element.tag, *element.contents])
            element.digest = xxhash.xxh3_64_intdigest(subtree.encode()) >> 1
            self._open[-1].contents.append(f"\1{element.digest}")
            self.elements.append(element)
        return element.tag
