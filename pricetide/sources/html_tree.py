"""A small HTML tree for reading shop pages inside Spark tasks.

Store pages are ordinary, often sloppy HTML (unclosed ``<br>``, ``<p>``,
stray end tags), which Spark's XML functions reject.  This module builds a
forgiving element tree with the standard library's ``html.parser`` and offers
the few lookups the extractors need: first or all descendants matching a
predicate in document order, and element text with or without stripping.
It runs per page inside ``mapInPandas`` tasks; it holds no shop rules.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from html.parser import HTMLParser

# Elements that never have content, so they never become the open parent.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split())

# Text inside these elements is code or styling, not visible text.
NON_TEXT_ELEMENTS = frozenset({"script", "style", "template"})


class Element:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict[str, str], parent: "Element | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent

    def get(self, name: str, default: str | None = None) -> str | None:
        return self.attrs.get(name, default)

    @property
    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def has_class(self, token: str) -> bool:
        return token in self.classes

    def descendants(self) -> Iterator["Element"]:
        """Descendant elements in document order (pre-order), excluding self."""
        stack = [c for c in reversed(self.children) if isinstance(c, Element)]
        while stack:
            node = stack.pop()
            yield node
            stack.extend(c for c in reversed(node.children) if isinstance(c, Element))

    def find(self, match: Callable[["Element"], bool]) -> "Element | None":
        for node in self.descendants():
            if match(node):
                return node
        return None

    def find_all(self, match: Callable[["Element"], bool]) -> list["Element"]:
        return [node for node in self.descendants() if match(node)]

    def strings(self) -> Iterator[str]:
        """Visible text pieces below this element, in document order."""
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                yield node
            elif node.tag not in NON_TEXT_ELEMENTS:
                stack.extend(reversed(node.children))

    def text(self) -> str:
        """All descendant text joined without separator, entities decoded."""
        return "".join(self.strings())

    def stripped_text(self) -> str:
        """Each text piece stripped of outer white space, joined without separator."""
        return "".join(s.strip() for s in self.strings())

    def raw_text(self) -> str | None:
        """The content of a code element such as a script; None when it is empty."""
        pieces = [c for c in self.children if isinstance(c, str)]
        return "".join(pieces) if pieces else None


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, None)
        self.current = self.root

    def _element(self, tag: str, attrs) -> Element:
        values = {name: ("" if value is None else value) for name, value in attrs}
        node = Element(tag, values, self.current)
        self.current.children.append(node)
        return node

    def handle_starttag(self, tag, attrs):
        node = self._element(tag, attrs)
        if tag not in VOID_ELEMENTS:
            self.current = node

    def handle_startendtag(self, tag, attrs):
        self._element(tag, attrs)

    def handle_endtag(self, tag):
        node = self.current
        while node is not self.root and node.tag != tag:
            node = node.parent
        if node is not self.root:
            self.current = node.parent

    def handle_data(self, data):
        if data:
            self.current.children.append(data)


def parse_html(text: str) -> Element:
    """Parse a page into a tree; never raises on malformed markup."""
    builder = _TreeBuilder()
    builder.feed(text or "")
    builder.close()
    return builder.root


def tag_is(tag: str, cls: str | None = None) -> Callable[[Element], bool]:
    """Predicate: element named ``tag`` (any when ``*``) holding class token ``cls``."""
    def match(el: Element) -> bool:
        return (tag == "*" or el.tag == tag) and (cls is None or el.has_class(cls))
    return match


def attr_is(name: str, value: str, tag: str = "*") -> Callable[[Element], bool]:
    def match(el: Element) -> bool:
        return (tag == "*" or el.tag == tag) and el.attrs.get(name) == value
    return match
