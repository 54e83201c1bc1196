"""A small, forgiving HTML tree for saved listing pages.

Only the standard library is used (``html.parser``), so the tokenizer runs inside
Spark tasks without extra packages.  Every element is kept in one flat list in
document order; ``Element.last`` is the index of its last descendant, so "all
descendants" and "everything after" are plain index ranges.  Attribute values and
text come out with HTML entities already decoded.

The helpers below answer the questions the extractors ask of a page: the first
element with an id, all elements with a class token, the text of an element,
the next element of a tag in document order, and the text nodes of a subtree.
"""

from __future__ import annotations

from html.parser import HTMLParser

# Elements that never have content or an end tag (HTML living standard).
VOID_TAGS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)
# Opening one of these closes an open <p>, as an HTML parser would.
CLOSES_P = frozenset(
    "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 "
    "header hr main nav ol p pre section table ul".split()
)


class Element:
    __slots__ = ("tag", "attrs", "classes", "parent", "index", "last", "children")

    def __init__(self, tag, attrs, parent, index):
        self.tag = tag
        self.attrs = attrs
        cls = attrs.get("class")
        self.classes = cls.split() if cls else ()
        self.parent = parent
        self.index = index
        self.last = index
        self.children = []  # Element or str, in document order

    def has_class(self, token: str) -> bool:
        return token in self.classes

    def get(self, name: str, default=None):
        return self.attrs.get(name, default)

    def text_nodes(self):
        """Every text node below this element, in document order."""
        stack = [iter(self.children)]
        while stack:
            for child in stack[-1]:
                if isinstance(child, str):
                    yield child
                else:
                    stack.append(iter(child.children))
                    break
            else:
                stack.pop()

    def text(self) -> str:
        """All text of the element joined as it stands (bs4 ``.text``)."""
        return "".join(self.text_nodes())

    def stripped_text(self) -> str:
        """Each text piece trimmed of white space, empty ones left out, joined."""
        return "".join(t.strip() for t in self.text_nodes() if t.strip())


class Document:
    """Flat element list of one page; element 0 is a synthetic root."""

    __slots__ = ("elements",)

    def __init__(self, elements):
        self.elements = elements

    @property
    def root(self) -> Element:
        return self.elements[0]

    def descendants(self, el: Element):
        return self.elements[el.index + 1 : el.last + 1]

    def find_all(self, el: Element | None = None, tag: str | None = None, cls: str | None = None):
        scope = self.elements[1:] if el is None else self.descendants(el)
        return [
            e
            for e in scope
            if (tag is None or e.tag == tag) and (cls is None or cls in e.classes)
        ]

    def find(self, el: Element | None = None, tag: str | None = None, cls: str | None = None):
        scope = self.elements[1:] if el is None else self.descendants(el)
        for e in scope:
            if (tag is None or e.tag == tag) and (cls is None or cls in e.classes):
                return e
        return None

    def find_by_id(self, ident: str):
        for e in self.elements[1:]:
            if e.attrs.get("id") == ident:
                return e
        return None

    def find_next(self, el: Element, tag: str):
        """First element of ``tag`` after the start of ``el`` in document order."""
        for e in self.elements[el.index + 1 :]:
            if e.tag == tag:
                return e
        return None


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        root = Element("#root", {}, None, 0)
        self.elements = [root]
        self.stack = [root]

    def _open(self, tag, attrs):
        if tag in CLOSES_P and any(e.tag == "p" for e in self.stack[1:]):
            self._close("p")
        parent = self.stack[-1]
        amap = {}
        for k, v in attrs:
            if k not in amap:  # the first of repeated attributes counts
                amap[k] = "" if v is None else v
        el = Element(tag, amap, parent, len(self.elements))
        self.elements.append(el)
        parent.children.append(el)
        return el

    def handle_starttag(self, tag, attrs):
        el = self._open(tag, attrs)
        if tag not in VOID_TAGS:
            self.stack.append(el)

    def handle_startendtag(self, tag, attrs):
        self._open(tag, attrs)

    def _close(self, tag):
        for pos in range(len(self.stack) - 1, 0, -1):
            if self.stack[pos].tag == tag:
                last = len(self.elements) - 1
                for el in self.stack[pos:]:
                    el.last = last
                del self.stack[pos:]
                return

    def handle_endtag(self, tag):
        self._close(tag)

    def handle_data(self, data):
        self.stack[-1].children.append(data)

    def finish(self) -> Document:
        self.close()
        last = len(self.elements) - 1
        for el in self.stack:
            el.last = last
        return Document(self.elements)


def parse(markup: str) -> Document:
    builder = _TreeBuilder()
    builder.feed(markup)
    return builder.finish()
