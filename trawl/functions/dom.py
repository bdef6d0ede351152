"""Lenient HTML element tree and selectors written as plain data.

Captured pages are rarely well-formed: tags are left open, scripts hold
markup, bodies are cut short.  Spark's ``xpath`` needs well-formed XML, so
extraction parses each page once in Python with the standard library
tokenizer and keeps a small open-element stack that applies the few
implied-end-tag rules real pages depend on (``li``, ``p``, ``dt``/``dd``,
table cells, void elements).

A selector is a tuple of :class:`Step` values, read left to right like a
CSS compound selector chain: each step names a tag, class tokens and
attribute tests, and says whether it must be a direct child of the element
matched by the previous step or merely a descendant.  There is no selector
language to parse; profiles build steps with :func:`step`.

These helpers run inside Arrow-batched UDFs on executors; nothing here
touches Spark.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass
from html.parser import HTMLParser

# Elements that never have content or an end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)

# Start tags that close an open <p>, as block-level content does.
CLOSES_P = frozenset(
    "address article aside blockquote details dialog div dl fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre section "
    "table ul li dd dt".split()
)

# Elements that stop the search for an open <p> to close.
P_SCOPE_STOPS = frozenset("button table td th caption html object template marquee applet".split())

# Start tag -> (element kinds it closes, element kinds that stop the search).
LIST_ITEM_RULES = {
    "li": (frozenset({"li"}), frozenset({"ul", "ol", "menu", "table", "td", "th", "body", "html"})),
    "dt": (frozenset({"dt", "dd"}), frozenset({"dl", "table", "td", "th", "body", "html"})),
    "dd": (frozenset({"dt", "dd"}), frozenset({"dl", "table", "td", "th", "body", "html"})),
    "option": (frozenset({"option"}), frozenset({"select", "datalist", "optgroup", "body", "html"})),
    "tr": (frozenset({"tr", "td", "th"}), frozenset({"table", "tbody", "thead", "tfoot", "html"})),
    "td": (frozenset({"td", "th"}), frozenset({"tr", "table", "html"})),
    "th": (frozenset({"td", "th"}), frozenset({"tr", "table", "html"})),
}


class Element:
    """One element: tag, attributes (first occurrence wins), ordered children.

    Children are ``Element`` objects or ``str`` text nodes.  Comments are not
    kept, but they still separate text nodes.  ``order`` is the element's
    position in document order and ``end`` the last position inside it, so
    the descendants of an element are exactly the positions in
    (order, end].
    """

    __slots__ = ("tag", "attrs", "children", "parent", "order", "end")

    def __init__(self, tag: str, attrs: dict, parent: Element | None, order: int = 0):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent
        self.order = order
        self.end = order

    def depth(self) -> int:
        """Number of elements around this one."""
        above, n = self.parent, 0
        while above is not None:
            above, n = above.parent, n + 1
        return n

    def own_text(self) -> str:
        return "".join(c for c in self.children if isinstance(c, str))

    def text_nodes(self) -> list[str]:
        out: list[str] = []
        stack = [iter(self.children)]
        while stack:
            for child in stack[-1]:
                if isinstance(child, str):
                    out.append(child)
                else:
                    stack.append(iter(child.children))
                    break
            else:
                stack.pop()
        return out

    def full_text(self) -> str:
        return "".join(self.text_nodes())

    def iter_elements(self):
        """Descendant elements in document order (self excluded)."""
        stack = [iter(self.children)]
        while stack:
            for child in stack[-1]:
                if not isinstance(child, str):
                    yield child
                    stack.append(iter(child.children))
                    break
            else:
                stack.pop()


def _first_wins(attrs) -> dict:
    out: dict = {}
    for name, value in attrs:
        if name not in out:
            out[name] = "" if value is None else value
    return out


class Document(Element):
    """The root of a parsed page, with its elements indexed by tag."""

    __slots__ = ("by_tag", "orders_by_tag")

    def __init__(self):
        super().__init__("#document", {}, None, 0)
        self.by_tag: dict = {}
        self.orders_by_tag: dict = {}

    def release(self) -> None:
        """Take the tree apart, so that its memory is free at once.

        Elements and their parents refer to each other; left whole, trees of
        many pages would pile up until the garbage collector runs.
        """
        for elements in self.by_tag.values():
            for el in elements:
                el.parent = None
                el.children.clear()


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Document()
        self.stack = [self.root]
        self.text_open = False
        self.count = 0

    def _new(self, tag: str, attrs, parent: Element) -> Element:
        self.count += 1
        el = Element(tag, _first_wins(attrs), parent, self.count)
        parent.children.append(el)
        self.root.by_tag.setdefault(tag, []).append(el)
        self.root.orders_by_tag.setdefault(tag, []).append(self.count)
        return el

    def _pop_to(self, index: int) -> None:
        for el in self.stack[index:]:
            el.end = self.count
        del self.stack[index:]

    def finish(self) -> None:
        self._pop_to(0)

    def _close_implied(self, tag: str) -> None:
        if tag in LIST_ITEM_RULES:
            closes, stops = LIST_ITEM_RULES[tag]
            for i in range(len(self.stack) - 1, 0, -1):
                t = self.stack[i].tag
                if t in closes:
                    self._pop_to(i)
                    break
                if t in stops:
                    break
        if tag in CLOSES_P:
            for i in range(len(self.stack) - 1, 0, -1):
                t = self.stack[i].tag
                if t == "p":
                    self._pop_to(i)
                    break
                if t in P_SCOPE_STOPS:
                    break

    def handle_starttag(self, tag, attrs):
        self.text_open = False
        self._close_implied(tag)
        el = self._new(tag, attrs, self.stack[-1])
        if tag not in VOID_TAGS:
            self.stack.append(el)

    def handle_startendtag(self, tag, attrs):
        self.text_open = False
        self._close_implied(tag)
        self._new(tag, attrs, self.stack[-1])

    def handle_endtag(self, tag):
        self.text_open = False
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                self._pop_to(i)
                return

    def handle_data(self, data):
        children = self.stack[-1].children
        if self.text_open and children and isinstance(children[-1], str):
            children[-1] += data
        else:
            children.append(data)
        self.text_open = True

    def handle_comment(self, data):
        self.text_open = False


def parse_html(html: str | None) -> Document:
    """Parse markup into an element tree; never raises on broken input."""
    builder = _TreeBuilder()
    if html:
        try:
            builder.feed(html)
            builder.close()
        except Exception:  # the tokenizer gives up on some truncated input
            pass
    builder.finish()
    return builder.root


class _HrefScanner(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.hrefs: list[str] = []

    def handle_starttag(self, tag, attrs):
        for name, value in attrs:
            if name == "href":
                self.hrefs.append("" if value is None else value)
                break

    handle_startendtag = handle_starttag


def scan_hrefs(html: str | None) -> list[str]:
    """The href of every element that has one, in document order.

    Uses the same tokenizer as :func:`parse_html` (script and style bodies
    are raw text), but skips building a tree.
    """
    scanner = _HrefScanner()
    if html:
        try:
            scanner.feed(html)
            scanner.close()
        except Exception:
            pass
    return scanner.hrefs


@dataclass(frozen=True)
class Step:
    """One compound step of a selector.

    tag: element name, or None for any element.
    classes: class tokens that must all be present.
    equals: (attribute, value) pairs compared with the whole attribute value.
    contains: (attribute, text) pairs where the attribute must contain text.
    has: attributes that must be present.
    child: must be a direct child of the previous step's element.
    last_of_type: must be the last child element of its parent with this tag.
    """

    tag: str | None = None
    classes: tuple = ()
    equals: tuple = ()
    contains: tuple = ()
    has: tuple = ()
    child: bool = False
    last_of_type: bool = False

    def matches(self, el: Element) -> bool:
        if self.tag is not None and el.tag != self.tag:
            return False
        attrs = el.attrs
        if self.classes:
            tokens = attrs.get("class", "").split()
            if any(c not in tokens for c in self.classes):
                return False
        for name, value in self.equals:
            if attrs.get(name) != value:
                return False
        for name, value in self.contains:
            got = attrs.get(name)
            if got is None or value not in got:
                return False
        for name in self.has:
            if name not in attrs:
                return False
        if self.last_of_type:
            parent = el.parent
            if parent is None:
                return False
            for sibling in reversed(parent.children):
                if not isinstance(sibling, str) and sibling.tag == el.tag:
                    return sibling is el
        return True


def step(tag=None, cls="", equals=None, contains=None, has=(), child=False, last_of_type=False) -> Step:
    """Build a :class:`Step`; ``cls`` is a space-separated list of class tokens."""
    return Step(
        tag=tag,
        classes=tuple(cls.split()),
        equals=tuple((equals or {}).items()),
        contains=tuple((contains or {}).items()),
        has=tuple(has),
        child=child,
        last_of_type=last_of_type,
    )


def _matches_chain(el: Element, steps: tuple, i: int) -> bool:
    if not steps[i].matches(el):
        return False
    if i == 0:
        return True
    if steps[i].child:
        parent = el.parent
        return parent is not None and parent.tag != "#document" and _matches_chain(parent, steps, i - 1)
    anc = el.parent
    while anc is not None and anc.tag != "#document":
        if _matches_chain(anc, steps, i - 1):
            return True
        anc = anc.parent
    return False


def _document(el: Element) -> Element:
    while el.parent is not None:
        el = el.parent
    return el


def select(scope: Element, selector: tuple) -> list[Element]:
    """Elements below ``scope`` matching ``selector``, in document order.

    When the last step names a tag, only that tag's elements inside the
    scope's position range are tested.
    """
    last = len(selector) - 1
    tag = selector[last].tag
    doc = _document(scope)
    if tag is None or not isinstance(doc, Document):
        return [el for el in scope.iter_elements() if _matches_chain(el, selector, last)]
    orders = doc.orders_by_tag.get(tag)
    if not orders:
        return []
    lo = bisect_right(orders, scope.order)
    hi = bisect_right(orders, scope.end)
    return [el for el in doc.by_tag[tag][lo:hi] if _matches_chain(el, selector, last)]


def element_value(el: Element, value: str):
    """'own' text, 'full' text, 'texts' (list of text nodes) or '@attr'."""
    if value == "own":
        return el.own_text()
    if value == "full":
        return el.full_text()
    if value == "texts":
        return el.text_nodes()
    if value.startswith("@"):
        return el.attrs.get(value[1:])
    raise ValueError(f"unknown value kind {value!r}")
