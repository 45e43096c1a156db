"""Tolerant HTML reading for listing pages.

Pages are parsed with the standard library's forgiving ``html.parser``:
unclosed tags stay open (later elements nest inside them), an end tag closes
the nearest open element of its name, void elements never open, and text
inside ``<script>``/``<style>`` is not content.  Selection mirrors the usual
soup semantics: a class matches one whole token, ``find`` returns the first
descendant in document order, and an element's text joins all descendant
text without trimming.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
        "source", "track", "wbr"}
RAW_TEXT = {"script", "style"}


class Element:
    __slots__ = ("tag", "attrs", "classes", "children", "parent")

    def __init__(self, tag: str, attrs: dict, parent: "Element | None"):
        self.tag = tag
        self.attrs = attrs
        self.classes = set((attrs.get("class") or "").split())
        self.children: list = []
        self.parent = parent

    def descendants(self) -> Iterator["Element"]:
        stack = [c for c in reversed(self.children) if isinstance(c, Element)]
        while stack:
            node = stack.pop()
            yield node
            stack.extend(c for c in reversed(node.children) if isinstance(c, Element))

    def find_all(self, tag: str | None = None, cls: str | None = None) -> Iterator["Element"]:
        for node in self.descendants():
            if (tag is None or node.tag == tag) and (cls is None or cls in node.classes):
                yield node

    def find(self, tag: str | None = None, cls: str | None = None) -> "Element | None":
        return next(self.find_all(tag, cls), None)

    @property
    def text(self) -> str:
        parts: list[str] = []
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                parts.append(node)
            elif node.tag not in RAW_TEXT:
                stack.extend(reversed(node.children))
        return "".join(parts)


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, None)
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        node = Element(tag, {k: (v if v is not None else "") for k, v in attrs}, self.stack[-1])
        self.stack[-1].children.append(node)
        if tag not in VOID:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        node = Element(tag, {k: (v if v is not None else "") for k, v in attrs}, self.stack[-1])
        self.stack[-1].children.append(node)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        if self.stack[-1].tag not in RAW_TEXT:
            self.stack[-1].children.append(data)


def parse(html: str) -> Element:
    builder = _Builder()
    builder.feed(html or "")
    builder.close()
    return builder.root


def text_of(node: Element | None) -> str | None:
    return None if node is None else node.text


def attr_of(node: Element | None, name: str) -> str | None:
    return None if node is None else node.attrs.get(name)
