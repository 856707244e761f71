"""List items of an HTML comment page, found with the standard library's
event-based ``html.parser``.

For every ``<li>`` (at any depth, numbered in document order) the parser
records:

* ``text``   the item's text content, tags removed, entities decoded;
* ``lines``  the text of each line, lines being split by the item's
             direct-child ``<br>`` elements; a final line holding no node at
             all is not counted;
* ``links``  the distinct ``href`` values of the item's first line in order
             of first appearance, entities decoded; the lines after it are what
             somebody wrote, and may link to anything.

This is the only per-row Python step of the ingest; it runs inside
``mapInPandas`` so Spark spreads pages over tasks and ships Arrow batches.
"""

from __future__ import annotations

from html.parser import HTMLParser

# Elements that never have content, so they open no nesting level.
VOID_ELEMENTS = frozenset({"area", "base", "br", "col", "embed", "hr", "img", "input",
                           "link", "meta", "param", "source", "track", "wbr"})
LIST_ELEMENTS = frozenset({"ul", "ol"})


class _Item:
    __slots__ = ("number", "level", "text", "lines", "line", "line_has_node", "links")

    def __init__(self, number: int, level: int):
        self.number = number
        self.level = level          # index of the item's <li> in the open-element stack
        self.text: list[str] = []
        self.lines: list[str] = []
        self.line: list[str] = []
        self.line_has_node = False
        self.links: list[str] = []


class ListItemParser(HTMLParser):
    """Collects every <li> of a page as (number, text, lines, links)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack: list[str] = []
        self.open_items: list[_Item] = []
        self.done: list[_Item] = []
        self.count = 0

    def _parent_item(self) -> _Item | None:
        """The open item whose <li> is the innermost open element."""
        if self.open_items and self.open_items[-1].level == len(self.stack) - 1:
            return self.open_items[-1]
        return None

    def _pop_to(self, index: int) -> None:
        while len(self.stack) > index:
            self.stack.pop()
            if self.open_items and self.open_items[-1].level >= len(self.stack):
                self._finish(self.open_items.pop())

    def _finish(self, item: _Item) -> None:
        if item.line_has_node:
            item.lines.append("".join(item.line))
        self.done.append(item)

    def handle_starttag(self, tag, attrs):
        if tag == "li":
            # A new item closes an open item that has no list open inside it.
            for i in range(len(self.stack) - 1, -1, -1):
                if self.stack[i] in LIST_ELEMENTS:
                    break
                if self.stack[i] == "li":
                    self._pop_to(i)
                    break
        if tag == "a":
            for name, value in attrs:
                if name == "href" and value is not None:
                    for item in self.open_items:
                        if not item.lines and value not in item.links:
                            item.links.append(value)
        parent = self._parent_item()
        if tag == "br":
            if parent is not None:
                parent.lines.append("".join(parent.line))
                parent.line = []
                parent.line_has_node = False
            return
        if parent is not None:
            parent.line_has_node = True
        if tag in VOID_ELEMENTS:
            return
        self.stack.append(tag)
        if tag == "li":
            self.open_items.append(_Item(self.count, len(self.stack) - 1))
            self.count += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_ELEMENTS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag in VOID_ELEMENTS:
            return
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i] == tag:
                self._pop_to(i)
                return

    def handle_data(self, data):
        if not data:
            return
        parent = self._parent_item()
        if parent is not None:
            parent.line_has_node = True
        for item in self.open_items:
            item.text.append(data)
            item.line.append(data)

    def handle_comment(self, data):
        parent = self._parent_item()
        if parent is not None:
            parent.line_has_node = True

    def items(self) -> list[tuple[int, str, list[str], list[str]]]:
        self._pop_to(0)
        return [(it.number, "".join(it.text), it.lines, it.links)
                for it in sorted(self.done, key=lambda it: it.number)]


def decode_page(data: bytes, encoding: str | None) -> str:
    """Page bytes to text in the export's encoding (UTF-8 when unknown), a
    leading byte-order mark ignored; undecodable bytes become U+FFFD."""
    try:
        text = bytes(data).decode(encoding or "utf-8", errors="replace")
    except LookupError:
        text = bytes(data).decode("utf-8", errors="replace")
    return text[1:] if text.startswith("﻿") else text


def list_items(html: str) -> list[tuple[int, str, list[str], list[str]]]:
    """(number, text, lines, links) of every <li>, in document order."""
    parser = ListItemParser()
    parser.feed(html)
    parser.close()
    return parser.items()
