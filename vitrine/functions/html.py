"""Small HTML helpers run inside Spark's Python tasks.

A page becomes light elements (tag, attributes, classes, children) in document
order; the extractors below pick from them the way a CSS class selector would.
Pages of well-formed tags are cut up at their angle brackets, and a tag that was
seen before is not taken apart again; all other pages go to the standard library's
``html.parser``, which takes several times as long.  Both give the same elements.
"""

from __future__ import annotations

import re
from html import unescape
from html.parser import HTMLParser

VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
             "param", "source", "track", "wbr"}
#: Their content is text, whatever it looks like.
RAW_TAGS = {"script", "style"}

_ATTRIBUTE = r"""\s+([A-Za-z][-\w:]*)(?:=("[^"]*"|'[^']*'))?"""
_ATTRIBUTES = re.compile(_ATTRIBUTE, re.A)
_START = re.compile(rf"([A-Za-z][A-Za-z0-9]*)((?:{_ATTRIBUTE})*)\s*(/?)", re.A)
_END = re.compile(r"/([A-Za-z][A-Za-z0-9]*)", re.A)
_IGNORED = re.compile(r"!--.*--|!(?i:doctype)\s.*", re.A | re.S)
#: Tags taken apart so far, at most ``_MOST_TAGS``.
_TAGS: dict[str, tuple] = {}
_MOST_TAGS = 4096


class Element:
    __slots__ = ("tag", "attrs", "classes", "children", "parent")

    def __init__(self, tag, attrs, classes, parent):
        self.tag = tag
        self.attrs = attrs
        self.classes = classes
        self.children = []
        self.parent = parent

    def iter(self):
        """Elements below this one, in document order."""
        stack = self.children[::-1]
        while stack:
            node = stack.pop()
            if node.__class__ is Element:
                yield node
                stack += node.children[::-1]

    def strings(self):
        """Text pieces below this one, in document order."""
        stack = self.children[::-1]
        while stack:
            node = stack.pop()
            if node.__class__ is Element:
                stack += node.children[::-1]
            else:
                yield node

    def find_class(self, cls):
        for el in self.iter():
            if cls in el.classes:
                return el
        return None


def _classes(attrs: dict[str, str]) -> list[str]:
    return attrs.get("class", "").split()


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, [], None)
        self.current = self.root
        self.elements = [self.root]

    def handle_starttag(self, tag, attrs):
        self.handle_startendtag(tag, attrs)
        if tag not in VOID_TAGS:
            self.current = self.elements[-1]

    def handle_startendtag(self, tag, attrs):
        attrs = {k: (v if v is not None else "") for k, v in attrs}
        el = Element(tag, attrs, _classes(attrs), self.current)
        self.current.children.append(el)
        self.elements.append(el)

    def handle_endtag(self, tag):
        self.current = _closed(self.current, tag)

    def handle_data(self, data):
        self.current.children.append(data)


def _closed(current: Element, tag: str) -> Element:
    """Where text goes after an end tag; one that closes nothing is ignored."""
    node = current
    while node.parent is not None and node.tag != tag:
        node = node.parent
    return current if node.parent is None else node.parent


def _take_apart(inside: str) -> tuple | None:
    """``(tag, attributes, classes, is_open)`` of what stands between angle brackets:
    no attributes for an end tag, no tag for a comment; None if it isn't well-formed."""
    if end := _END.fullmatch(inside):
        return end[1].lower(), None, None, False
    if start := _START.fullmatch(inside):
        tag, empty = start[1].lower(), start[start.re.groups]
        attrs = {name.lower(): unescape(value[1:-1]) for name, value in _ATTRIBUTES.findall(start[2])}
        return tag, attrs, _classes(attrs), not empty and tag not in VOID_TAGS
    return (None, None, None, False) if _IGNORED.fullmatch(inside) else None


def _tag(inside: str) -> tuple | None:
    """The parts of a new tag, kept for the next time."""
    if parts := _take_apart(inside):
        if len(_TAGS) >= _MOST_TAGS:
            _TAGS.clear()
        _TAGS[inside] = parts
    return parts


def _well_formed(html: str) -> list[Element] | None:
    """The elements of a page of well-formed tags only, else None."""
    before, *pieces = html.split("<")
    current = Element("#document", {}, [], None)
    elements, raw = [current], None
    if before:
        current.children.append(unescape(before))
    for piece in pieces:
        if raw is not None and piece[:1] not in ("/", "!"):
            raw += "<" + piece
            continue
        inside, bracket, text = piece.partition(">")
        found = _TAGS.get(inside) or _tag(inside)
        if found is None or not bracket:
            return None
        tag, attrs, classes, is_open = found
        if raw is not None:
            if tag != current.tag:
                return None
            if raw:
                current.children.append(raw)
            raw = None
        if attrs is not None:
            el = Element(tag, attrs, classes, current)
            current.children.append(el)
            elements.append(el)
            if is_open:
                current = el
                if tag in RAW_TAGS:
                    raw = text
                    continue
        elif tag:
            current = _closed(current, tag)
        if text:
            current.children.append(unescape(text) if "&" in text else text)
    return elements if raw is None else None


def _any_page(html: str) -> list[Element]:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.elements


def parse(html: str) -> list[Element]:
    """The document and all elements in it, in document order."""
    return _well_formed(html or "") or _any_page(html or "")


def text_pieces(el: Element) -> list[str]:
    """Stripped, non-empty text pieces of an element."""
    return [piece for s in el.strings() if (piece := s.strip())]


def absolute(href: str | None, root: str) -> str | None:
    if href is None:
        return None
    return root + href if href.startswith("/") else href


def detail_fields(html: str, root: str):
    """(title, fields, image_url, has_fields) of a collection detail page.

    Title is the joined text of the first ``.detailField``.  Each
    ``.detailField`` holding a ``.detailFieldLabel`` and a
    ``.detailFieldValue`` gives label -> value; labels lose trailing colons,
    later labels overwrite earlier ones and a ``Title`` label sets the title.
    The image is the first ``img`` under ``div.emuseum-img-wrap``.
    """
    elements = parse(html)
    blocks = [el for el in elements if "detailField" in el.classes]
    title = "".join(text_pieces(blocks[0])) if blocks else None
    fields: dict[str, str] = {}
    for block in blocks:
        label = block.find_class("detailFieldLabel")
        value = label and block.find_class("detailFieldValue")
        if value is None:
            continue
        key = "".join(text_pieces(label)).strip().rstrip(":").strip()
        fields.pop(key, None)
        fields[key] = " ".join(text_pieces(value))
    if "Title" in fields:
        title = fields["Title"]
    image = None
    for el in elements:
        if "emuseum-img-wrap" in el.classes and el.tag == "div":
            img = next((c for c in el.iter() if c.tag == "img"), None)
            if img is not None:
                image = absolute(img.attrs.get("src"), root)
                break
    return title, fields, image, bool(fields)


def container_links(html: str, container_class: str = "text-wrap") -> list[str]:
    """``href`` of every anchor inside a ``div`` whose class list contains
    ``container_class``, in document order, repeats kept."""
    out = []
    for el in parse(html):
        if el.tag != "a" or "href" not in el.attrs:
            continue
        node = el.parent
        while node is not None:
            if node.tag == "div" and container_class in node.classes:
                out.append(el.attrs["href"])
                break
            node = node.parent
    return out
