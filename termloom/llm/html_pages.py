"""Parse an HTML page into visible text blocks and a layout tree of the elements that contain them."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags grouped by how the parser handles them. All other tags are treated as inline.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INVISIBLE_TAGS = frozenset(
    "button datalist iframe noscript object script select style svg template textarea title".split()
)
CONTAINER_TAGS = frozenset(
    "article aside body center details dialog div fieldset footer form header main menu nav section "
    "table tbody td tfoot th thead tr".split()
)
LIST_TAGS = frozenset("dl ol ul".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd dt figcaption figure hgroup hr li p pre summary".split()
)
BLOCK_LEVEL_TAGS = CONTAINER_TAGS | LIST_TAGS | PROSE_TAGS
# Open elements that each start tag implicitly closes, in addition to paragraphs and headings.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Deeper text is assigned to its ancestor at MAX_DEPTH. Identical unnamed siblings beyond the limit share a node.
MAX_DEPTH = 64
MAX_REPEATED_SIBLINGS = 8


class Layout(NamedTuple):
    """A layout node: its tag, the tokens in its class, id and role attributes, and its deduplicated children."""

    tag: str
    names: tuple[str, ...]
    children: tuple["Layout", ...]


class Block(NamedTuple):
    """A block of visible text. `node` is the preorder index of its element in the layout tree."""

    node: int
    text: str
    link_chars: int
    in_article: bool


def parse_page(html: str) -> tuple[Layout, list[Block]]:
    """Return the layout tree and the text blocks in document order. Accepts any string and infers missing end tags."""
    parser = _PageParser()
    # Truncate numeric character references to avoid Python's int conversion limit. Eight digits already exceed Unicode.
    parser.feed(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", html))
    parser.close()
    layout = _build_layout(parser.root)
    _assign_preorder_numbers(parser.root, 0)
    return layout, [Block(element.number, *rest) for element, *rest in parser.blocks]


@dataclass(slots=True)
class _Element:
    tag: str
    names: tuple[str, ...] = ()
    depth: int = 0
    has_text: bool = False
    children: list["_Element"] = field(default_factory=list)
    nodes: int = 1
    offset: int = 0
    number: int = 0


class _OpenElement(NamedTuple):
    tag: str
    element: _Element
    block: int
    hidden: bool = False
    in_link: bool = False
    in_article: bool = False


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.root = _Element("")
        self.blocks: list[tuple[_Element, str, int, bool]] = []
        self._stack = [_OpenElement("", self.root, 0)]
        self._places: dict[str, list[int]] = {}
        self._parts: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_LEVEL_TAGS:
            self._end_block()
            self._end_implied(tag)
        if tag == "br":
            self.handle_data(" ")
        if tag in VOID_TAGS:
            return
        top, attributes = self._stack[-1], dict(attrs)
        element, block_index = top.element, top.block
        if tag in BLOCK_LEVEL_TAGS:
            block_index = len(self._stack)
            names = _extract_name_tokens(tag, attributes)
            if (
                names or tag == "h1" or tag not in PROSE_TAGS
            ) and element.depth < MAX_DEPTH:
                element = _Element(tag, names, element.depth + 1)
                top.element.children.append(element)
        hidden = top.hidden or tag in INVISIBLE_TAGS or _is_hidden(attributes)
        in_link = top.in_link or (tag == "a" and "href" in attributes)
        in_article = top.in_article or tag == "article"
        self._places.setdefault(tag, []).append(len(self._stack))
        self._stack.append(
            _OpenElement(tag, element, block_index, hidden, in_link, in_article)
        )

    def handle_endtag(self, tag: str) -> None:
        if stack_indices := self._places.get(tag):
            if (
                tag in BLOCK_LEVEL_TAGS
                or tag in INVISIBLE_TAGS
                or tag == "a"
                or stack_indices[-1] > self._stack[-1].block
            ):
                self._close_from(stack_indices[-1])

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].hidden:
            self._parts.append(data)
            self._link_chars += len(data) if self._stack[-1].in_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat `<![...]>` as a comment, as browsers do. The base class would raise an error."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        """Finish parsing, discarding any incomplete tag or comment at the end of a truncated page."""
        if re.match(r"<[A-Za-z/!?]", self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_block()

    def _end_implied(self, tag: str) -> None:
        while (top := self._stack[-1]).hidden == (
            block := self._stack[top.block]
        ).hidden:
            if (
                block.tag != "p"
                and block.tag not in HEADING_TAGS
                and block.tag not in IMPLIED_END_TAGS.get(tag, ())
            ):
                break
            self._close_from(top.block)

    def _close_from(self, stack_index: int) -> None:
        if stack_index <= self._stack[-1].block:
            self._end_block()
        while len(self._stack) > stack_index:
            self._places[self._stack.pop().tag].pop()

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            top = self._stack[-1]
            top.element.has_text = True
            self.blocks.append(
                (top.element, text, min(self._link_chars, len(text)), top.in_article)
            )
        self._parts, self._link_chars = [], 0


def _extract_name_tokens(
    tag: str, attributes: dict[str, str | None]
) -> tuple[str, ...]:
    if not attributes:
        return ()
    # Ignore ids on headings and paragraphs, since they are anchors generated from the element's text.
    text = " ".join(
        attributes.get(name) or ""
        for name in ("class", "role", "id")
        if name != "id" or tag not in PROSE_TAGS
    )
    return tuple(
        sorted({word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", text)})
    )


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return (
        "hidden" in attributes
        or "display:none" in (attributes.get("style") or "").replace(" ", "").lower()
    )


def _build_layout(element: _Element) -> Layout:
    """Build the layout rooted at `element`, pruning children without text and assigning preorder offsets to the rest."""
    offsets: dict[tuple[Layout, int], int] = {}
    sibling_counts: Counter[Layout] = Counter()
    children, element.children = element.children, []
    for child in children:
        layout = _build_layout(child)
        if child.has_text or child.children:
            # Unnamed containers can only be distinguished by position.
            sibling_counts[layout] += not child.names and child.tag in CONTAINER_TAGS
            key = (layout, min(sibling_counts[layout], MAX_REPEATED_SIBLINGS))
            if key not in offsets:
                offsets[key] = element.nodes
                element.nodes += child.nodes
            child.offset = offsets[key]
            element.children.append(child)
    return Layout(element.tag, element.names, tuple(layout for layout, _ in offsets))


def _assign_preorder_numbers(element: _Element, number: int) -> None:
    element.number = number
    for child in element.children:
        _assign_preorder_numbers(child, number + child.offset)
