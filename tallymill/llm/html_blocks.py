"""Parse HTML into text blocks, tracking each block's position in the element tree."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Block-level elements, which end the current text block and start a new one.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p "
    "pre search section summary table tbody td tfoot th thead tr ul".split()
)
# Elements whose content is not body text.
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe noframes noscript object script select style svg template "
    "textarea title video".split()
)
# Maps each tag to the open elements it implicitly closes, whose end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Truncate long entities: int() rejects thousands of digits, and eight exceed every code point.
_LONG_NUMERIC_ENTITY = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, repr=False)
class Element:
    """A block-level element containing the page's blocks in the range ``[first, end)``."""

    tag: str
    attributes: dict[str, str | None]
    parent: Element | None
    first: int
    end: int = 0

    @property
    def span(self) -> range:
        return range(self.first, self.end)


@dataclass
class Block:
    """Whitespace-normalised text with its link count, link density and enclosing element."""

    text: str
    links: int
    link_density: float
    element: Element


def is_hidden(attributes: dict[str, str | None]) -> bool:
    """Return whether an element is hidden by its own ``hidden`` attribute or inline style."""
    style = attributes.get("style")
    return "hidden" in attributes or bool(style and _INVISIBLE_STYLE.search(style))


def parse_page(html: str) -> tuple[list[Block], list[Element]]:
    """Return blocks and elements in document order, root element first. Accepts any string."""
    parser = _BlockParser()
    parser.feed(_LONG_NUMERIC_ENTITY.sub(r"&#\1", html))
    parser.close()
    return parser.blocks, parser.elements


class _BlockParser(HTMLParser):
    """A stack-based parser that tolerates deep nesting and missing end tags."""

    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self.elements = [Element("html", {}, None, 0)]
        self._stack = self.elements[:]
        self._open, self._silenced = Counter(), Counter()
        self._in_link = False
        self._start_block()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _IGNORED_TAGS:
            self._silenced[tag] += 1
        elif self._silenced:
            return
        elif tag in _BLOCK_TAGS:
            self._begin(tag, dict(attrs))
        elif tag == "a":
            self._in_link = "href" in dict(attrs)
            self._links += self._in_link
        elif tag == "span" and (self._hidden_spans or is_hidden(dict(attrs))):
            self._hidden_spans += 1
        elif tag == "br":
            self._parts.append(" ")

    def handle_endtag(self, tag: str) -> None:
        if self._silenced:
            self._silenced -= Counter([tag])
        elif tag == "a":
            self._in_link = False
        elif tag == "span" and self._hidden_spans:
            self._hidden_spans -= 1
        elif tag in _BLOCK_TAGS:
            self._flush()
            self._in_link = False
            while self._open[tag] and self._leave() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not (self._silenced or self._hidden_spans):
            self._parts.append(data)
            if self._in_link:
                self._linked_parts.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat ``<![...]>`` as a comment, as browsers do; the base class may fail on it."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._flush()
        while self._stack:
            self._leave()

    def _begin(self, tag: str, attributes: dict) -> None:
        self._flush()
        while self._stack[-1].tag == "p" or self._stack[
            -1
        ].tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._leave()
        if tag != "hr":
            self.elements.append(
                Element(tag, attributes, self._stack[-1], len(self.blocks))
            )
            self._stack.append(self.elements[-1])
            self._open[tag] += 1

    def _leave(self) -> str:
        element = self._stack.pop()
        element.end = len(self.blocks)
        self._open[element.tag] -= 1
        return element.tag

    def _flush(self) -> None:
        if words := "".join(self._parts).split():
            text = " ".join(words)
            link_chars = sum(map(len, "".join(self._linked_parts).split()))
            text_chars = len(text) - len(words) + 1
            self.blocks.append(
                Block(text, self._links, link_chars / text_chars, self._stack[-1])
            )
        self._start_block()

    def _start_block(self) -> None:
        self._parts, self._linked_parts = [], []
        self._links = self._hidden_spans = 0
