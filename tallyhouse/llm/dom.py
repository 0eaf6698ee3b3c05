"""Parse HTML into a tree of block-level elements, with text nodes as leaves."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

TEXT = "#text"

# HTML elements grouped by how they are rendered.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_DOCUMENT_TAGS = frozenset({"html", "head", "body"})
#: The open elements that each start tag implicitly closes. Any block element also closes an open paragraph.
_TERMS, _CELLS = {"dt", "dd"}, {"td", "th"}
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": _TERMS,
    "dd": _TERMS,
    "td": _CELLS,
    "th": _CELLS,
    "tr": {"tr", *_CELLS},
}
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_TAG_START = re.compile(r"<[A-Za-z/!?]")
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_NAME_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Deeper elements are flattened into their ancestor at this depth, so that recursive traversal is safe.
_MAX_DEPTH = 100


@dataclass(eq=False)
class Node:
    """An element, with its class, id and role tokens in ``names``, or a text node holding one block of ``text``."""

    tag: str
    names: frozenset[str] = frozenset()
    children: list[Node] = field(default_factory=list)
    text: str = ""
    linked_chars: int = 0

    def walk(self) -> Iterator[Node]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack += reversed(node.children)


def parse_html(html: str) -> Node:
    """Parse HTML into a tree, tolerating malformed markup. Line breaks within a block become whitespace."""
    if truncated_tag := _TAG_START.search(html, html.rfind(">") + 1):
        html = html[: truncated_tag.start()]
    builder = _TreeBuilder()
    # Unlike browsers, HTMLParser fails on most marked sections and on character references with thousands of digits.
    builder.feed(_LONG_CHAR_REFERENCE.sub(r"&#\1", html.replace("<![", "<! [")))
    builder.close()
    builder.end_block()
    return builder.root


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = Node("body")
        #: Stack of open tags, each with the node that receives its content, or None if the content is hidden.
        self._open: list[tuple[str, Node | None]] = [("", self.root)]
        self._open_counts: Counter[str] = Counter()
        self._depth = 0
        self._parts: list[str] = []
        self._linked_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        elif tag == "hr":
            self.end_block()
        elif tag not in _VOID_TAGS and tag not in _DOCUMENT_TAGS:
            if tag in _BLOCK_TAGS:
                self.handle_endtag("p")
                while self._open[-1][0] in _IMPLIED_END_TAGS.get(tag, ()):
                    self._close()
            self._start(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        if self._open_counts[tag]:
            while self._close() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if self._open[-1][1] is not None:
            self._parts.append(data)
            self._linked_chars += len(data) if self._open_counts["a"] else 0

    def end_block(self) -> None:
        node = self._open[-1][1]
        if self._parts and node is not None:
            if text := " ".join("".join(self._parts).split()):
                node.children.append(
                    Node(
                        TEXT, text=text, linked_chars=min(self._linked_chars, len(text))
                    )
                )
            self._parts, self._linked_chars = [], 0

    def _start(self, tag: str, attributes: dict[str, str | None]) -> None:
        node = self._open[-1][1]
        if tag in _BLOCK_TAGS:
            self.end_block()
            self._depth += 1
        if (
            tag in _IGNORED_TAGS
            or "hidden" in attributes
            or _HIDDEN_STYLE.search(attributes.get("style") or "")
        ):
            node = None
        if node is not None and tag in _BLOCK_TAGS and self._depth <= _MAX_DEPTH:
            attr_text = (
                " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
                if attributes
                else ""
            )
            node.children.append(
                Node(tag, frozenset(map(str.lower, _NAME_TOKEN.findall(attr_text))))
            )
            node = node.children[-1]
        self._open.append((tag, node))
        self._open_counts[tag] += 1

    def _close(self) -> str:
        tag = self._open[-1][0]
        if tag in _BLOCK_TAGS:
            self.end_block()
            self._depth -= 1
        self._open.pop()
        self._open_counts[tag] -= 1
        return tag
