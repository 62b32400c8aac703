"""Parse a saved HTML page into text nodes and an element tree, following browser nesting rules.

Spark's XPath functions need well-formed XML, which saved pages are not. The tree is built from
the tags alone and references text nodes by position, so pages with the same template can share it.
"""

import re
import weakref
from collections.abc import Iterator, Sequence
from html import unescape
from html.entities import html5
from itertools import compress

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"?|=\s*+'[^']*+'?|=)*+"""
# Elements whose content is treated as neither markup nor text.
_OPAQUE_ELEMENTS = "|".join(
    rf"(?i:{name})(?=[\s/>]).*?(?:</(?i:{name})(?=[\s/>])|\Z)[^>]*+>?"
    for name in ("script", "template")
)
# Elements whose content is text even if it looks like markup. The content is captured with the
# start tag, unless it contains nothing that could be mistaken for a tag or an entity.
_TEXT_ONLY = (
    rf"(?i:(title|textarea|style)(?=[\s/>]){_ATTRIBUTES}>"
    r"(?![^<&]*+</\2[\s/>]).*?(?=</\2[\s/>]|\Z))"
)
_COMMENT = r"!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?"
_MARKUP = re.compile(
    rf"(?as)(<(?:{_OPAQUE_ELEMENTS}|{_TEXT_ONLY}|/?[A-Za-z]{_ATTRIBUTES}>?|{_COMMENT}))"
)
_TAG = re.compile(rf"<(/?)([A-Za-z][^\s/>]*+)({_ATTRIBUTES})>", re.ASCII)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
# Eight significant digits already exceed the Unicode range; unescape raises on thousands of digits.
_LONG_NUMERIC_ENTITY = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_ENTITY = re.compile(r"&(#?[A-Za-z0-9]+;?)(?=(=?))")

_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CELLS = {"td", "th", "caption"}
_SECTIONS = {"thead", "tbody", "tfoot"}
_TABLE_PARTS = {"table", "colgroup", "tr"} | _SECTIONS | _CELLS
_BLOCKS = set(
    "div p ul ol li dl form fieldset section select table hr h1 h2 h3 h4 h5 h6".split()
)
# Start tag -> (open elements it implicitly closes, boundary elements that stop the search).
_CLOSED_BY_START = {
    **dict.fromkeys(_BLOCKS, ({"p"}, _TABLE_PARTS | _BLOCKS)),
    **dict.fromkeys(_CELLS, (_CELLS, {"tr", "table"})),
    **dict.fromkeys(_SECTIONS, (_TABLE_PARTS - {"table"}, {"table"})),
    "tr": ({"tr", "colgroup"} | _CELLS, {"table"} | _SECTIONS),
    "li": ({"li", "p"}, {"ul", "ol"} | _TABLE_PARTS),
    "select": ({"select"}, _TABLE_PARTS),
    "option": ({"option"}, {"select"}),
    "optgroup": ({"option", "optgroup"}, {"select"}),
    "body": ({"head"}, set()),
}
# (open element, start tag) -> the elements that a browser inserts between them.
_IMPLIED_TAGS = {
    ("table", "tr"): ("tbody",),
    **{("table", cell): ("tbody", "tr") for cell in ("td", "th")},
    **{(section, cell): ("tr",) for section in _SECTIONS for cell in ("td", "th")},
}


def _decode_entities(text: str) -> str:
    return unescape(_LONG_NUMERIC_ENTITY.sub(r"&#\1", text))


def _decode_attribute_entity(entity: re.Match) -> str:
    """Decode an entity in an attribute value.

    A name without a semicolon is left unchanged before ``=`` or a letter, as in a query string.
    """
    name, equals_sign = entity.groups()
    is_entity = (
        name.startswith("#")
        or name in html5
        and (name.endswith(";") or not equals_sign)
    )
    return _decode_entities(entity[0]) if is_entity else entity[0]


class Element:
    """An HTML element, with its child elements and the positions of its direct text nodes.

    The parent is held by weak reference, so a tree has no reference cycles and is freed as soon as
    it is unreferenced, rather than by a garbage collection that may be thousands of pages later.
    """

    def __init__(
        self, tag: str, raw_attributes: str = "", parent: "Element | None" = None
    ):
        self.tag = tag
        self._parent = parent and weakref.ref(parent)
        self.positions: list[int] = []
        self._raw_attributes = raw_attributes
        self._children: list[Element] = []
        if parent:
            parent._children.append(self)

    @property
    def parent(self) -> "Element | None":
        """The parent element, or None if this is the root or the parent has been freed."""
        return self._parent and self._parent()

    def attribute(self, name: str) -> str | None:
        """Return the value of the attribute with this lowercase name, or None if it is absent."""
        for attr_name, *value_groups in _ATTRIBUTE.findall(self._raw_attributes):
            if attr_name.lower() == name:
                return _ENTITY.sub(_decode_attribute_entity, "".join(value_groups))
        return None

    def children(self, tag: str) -> list["Element"]:
        """Return the direct children with this tag."""
        return [child for child in self._children if child.tag == tag]

    def descendants(self, tag: str | None = None) -> Iterator["Element"]:
        """Yield all descendants in document order, optionally filtered by tag."""
        stack = self._children[::-1]
        while stack:
            element = stack.pop()
            stack += element._children[::-1]
            if tag in (None, element.tag):
                yield element

    def span(self) -> slice:
        """Return the slice of text node positions covered by this element and its descendants."""
        positions = [
            position for e in (self, *self.descendants()) for position in e.positions
        ]
        return slice(min(positions), max(positions) + 1) if positions else slice(0)


def split_markup(html: str | None) -> tuple[tuple[str, ...], list[str]]:
    """Split a page into markup (tags, comments, scripts) and the surrounding decoded text nodes."""
    tokens = _MARKUP.split((html or "").replace("\r\n", "\n").replace("\r", "\n"))
    markup = tokens[1::3]
    text_only_tags = tokens[2::3]
    texts = [_decode_entities(text) if "&" in text else text for text in tokens[::3]]
    for i, name in compress(enumerate(text_only_tags), text_only_tags):
        tag = _TAG.match(markup[i])[0]
        content = markup[i].removeprefix(tag)
        markup[i], texts[i + 1] = tag, (
            content if name.lower() == "style" else _decode_entities(content)
        )
    return tuple(markup), texts


def _close_implied_elements(stack: list[Element], tag: str) -> None:
    tags_to_close, boundary_tags = _CLOSED_BY_START[tag]
    for depth in range(len(stack) - 1, 0, -1):
        if stack[depth].tag in tags_to_close:
            del stack[depth:]
        elif stack[depth].tag in boundary_tags:
            return


def _open_element(stack: list[Element], tag: str, attributes: str) -> None:
    if tag in _CLOSED_BY_START:
        _close_implied_elements(stack, tag)
    for implied_tag in _IMPLIED_TAGS.get((stack[-1].tag, tag), ()):
        stack.append(Element(implied_tag, parent=stack[-1]))
    element = Element(tag, attributes, stack[-1])
    if tag not in _VOID_TAGS:
        stack.append(element)


def _close_element(stack: list[Element], tag: str) -> None:
    for depth in range(len(stack) - 1, 0, -1):
        open_tag = stack[depth].tag
        if open_tag == tag:
            del stack[depth:]
            return
        # No end tag crosses a table boundary; only block and table end tags cross a block boundary.
        if (
            open_tag == "table"
            or open_tag in _BLOCKS
            and tag not in _BLOCKS
            and tag not in _TABLE_PARTS
        ):
            return


def build_tree(markup: Sequence[str]) -> Element:
    """Build the document tree and return its root. Never fails on malformed markup."""
    stack = [Element("")]
    for position, token in enumerate(markup, 1):
        if tag_match := _TAG.fullmatch(token):
            is_end, tag, attributes = tag_match.groups()
            if is_end:
                _close_element(stack, tag.lower())
            else:
                _open_element(stack, tag.lower(), attributes)
        stack[-1].positions.append(position)
    return stack[0]
