"""Align page layouts using simple tree matching (Yang, 1991) and assign a role to each aligned node."""

import json
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import xxhash

from termloom.llm.html_pages import CONTAINER_TAGS, Layout

CONTENT = "content"
TEMPLATE = "template"
MENU = "menu"
FURNITURE = "furniture"
OUTSIDE = "outside"

# A slot is constant if its ratio of page-unique texts to pages is below this threshold. Ads that rotate
# through a fixed pool also count as constant.
MAX_CONSTANT_VARIETY = 0.2
# Minimum pages needed to classify a slot as constant. Higher inside articles, as two may share a line by chance.
MIN_PAGES, MIN_PAGES_IN_ARTICLE = 2, 4
MAX_LINK_SHARE = 0.5
# Share of the text needed to narrow the main region to a child, or to an <article> or <main>, respectively.
DOMINANT_SHARE, DECLARED_SHARE = 0.6, 0.2
# Narrowing stops at a node that directly contains more than this share of its subtree's text.
MAX_DIRECT_SHARE = 0.1

# Tags, and keywords in class, id and role attributes, that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice pagination
    popup promo related replies reply share sidebar social sponsor sponsored subscribe widget""".split()
)


class SlotStats(NamedTuple):
    """Slot statistics over a host's distinct pages: page count, page-unique text count and mean varying text length."""

    pages: int
    own_texts: int
    chars: float
    link_chars: float


class _Node(NamedTuple):
    layout: Layout
    parent: int


def load_layout(text: str) -> Layout:
    """Deserialize a layout from JSON."""

    def build(tag: str, names: list[str], children: list) -> Layout:
        return Layout(tag, tuple(names), tuple(build(*child) for child in children))

    return build(*json.loads(text))


def match_trees(page: Layout, model: Layout) -> tuple[float, dict[int, int]]:
    """Return the weight of the best top-down, order-preserving matching and its `page`-to-`model` child index map.

    Two nodes can match if they have the same tag and either share a name or both have none. The weight increases
    with the Jaccard similarity of their names.
    """
    shared_names = set(page.names) & set(model.names)
    all_names = set(page.names) | set(model.names)
    if page.tag != model.tag or (all_names and not shared_names and page.tag != "body"):
        return 0.0, {}
    if page == model:
        return 2.0 * len(_flatten_layout(page)), {
            index: index for index in range(len(page.children))
        }
    scores = [[0.0] * (len(model.children) + 1)]
    for child in page.children:
        row = [0.0]
        for index, model_child in enumerate(model.children):
            row.append(
                max(
                    row[-1],
                    scores[-1][index + 1],
                    scores[-1][index] + match_trees(child, model_child)[0],
                )
            )
        scores.append(row)
    matches = {}
    page_index = len(page.children)
    model_index = len(model.children)
    while page_index and model_index:
        if scores[page_index][model_index] == scores[page_index - 1][model_index]:
            page_index -= 1
        elif scores[page_index][model_index] == scores[page_index][model_index - 1]:
            model_index -= 1
        else:
            page_index = page_index - 1
            model_index = model_index - 1
            matches[page_index] = model_index
    return (
        1 + (len(shared_names) / len(all_names) if all_names else 1) + scores[-1][-1],
        matches,
    )


def assign_slots(page: Layout, model: Layout | None, slot: int = 0) -> Iterator[int]:
    """Yield the slot id of each node of `page` in preorder. Nodes matching the same host model node share a slot.

    An unmatched node's slot is derived from its path below the nearest matched ancestor, so equivalent nodes on
    other pages get the same slot.
    """
    yield slot
    matches = match_trees(page, model)[1] if model else {}
    unmatched_counts: Counter[tuple] = Counter()
    for index, child in enumerate(page.children):
        if index in matches:
            step = matches[index]
            model_child = model.children[matches[index]]
        else:
            unmatched_counts[child.tag, child.names] += 1
            step = (child.tag, child.names, unmatched_counts[child.tag, child.names])
            model_child = None
        yield from assign_slots(
            child,
            model_child,
            xxhash.xxh3_64_intdigest(repr((slot, step)).encode()) >> 1,
        )


def assign_roles(layout: Layout, stats: Sequence[SlotStats]) -> list[tuple[str, bool]]:
    """Return each node's role and whether it appears on enough pages to strip the text they all share.

    Constant slots are TEMPLATE. Varying slots are MENU if they are mostly links, FURNITURE if the markup identifies
    them as boilerplate such as comments or ads, and OUTSIDE if they are outside the main region. The remaining slots
    and the headline are CONTENT. Constant slots cannot be detected on a single-page host, so only the other checks apply.
    """
    nodes = _flatten_layout(layout)
    in_article = _propagate_flags(
        nodes, [node.layout.tag == "article" for node in nodes]
    )
    support_flags = [
        slot.pages >= (MIN_PAGES_IN_ARTICLE if is_in_article else MIN_PAGES)
        for slot, is_in_article in zip(stats, in_article)
    ]
    roles = [
        _role_by_statistics(slot, has_min_pages)
        for slot, has_min_pages in zip(stats, support_flags)
    ]
    text_lengths = [
        slot.chars - slot.link_chars if role == CONTENT else 0.0
        for slot, role in zip(stats, roles)
    ]
    is_boilerplate = _flag_boilerplate(nodes, text_lengths)
    region = _find_main_region(
        nodes,
        [
            0.0 if excluded else length
            for length, excluded in zip(text_lengths, is_boilerplate)
        ],
    )
    in_region = _propagate_flags(
        nodes, [index == region for index in range(len(nodes))]
    )
    titles = [
        index
        for index, node in enumerate(nodes)
        if node.layout.tag == "h1" and roles[index] == CONTENT
    ]
    preceding_titles = [
        index for index in titles if index < region and not is_boilerplate[index]
    ]
    headline = [index for index in titles if in_region[index] and in_article[index]][
        :1
    ] or preceding_titles[-1:]

    def resolve_role(index: int) -> str:
        if roles[index] != CONTENT or index in headline:
            return roles[index]
        return (
            FURNITURE
            if is_boilerplate[index]
            else CONTENT if in_region[index] else OUTSIDE
        )

    return [
        (resolve_role(index), has_min_pages)
        for index, has_min_pages in enumerate(support_flags)
    ]


def _role_by_statistics(slot: SlotStats, has_min_pages: bool) -> str:
    if has_min_pages and slot.own_texts < MAX_CONSTANT_VARIETY * slot.pages:
        return TEMPLATE
    return MENU if slot.link_chars > MAX_LINK_SHARE * slot.chars else CONTENT


def _flag_boilerplate(nodes: list[_Node], text_lengths: list[float]) -> list[bool]:
    """Flag nodes whose markup identifies them as boilerplate, along with their descendants.

    Markers are ignored on whole-page wrappers such as <form> or <div class="with-sidebar">. They are also ignored
    on the body and the first article, whose classes often list topics.
    """
    totals = _sum_subtrees(nodes, text_lengths)
    landmark_counts = _sum_subtrees(
        nodes, [node.layout.tag in ("h1", "main") for node in nodes]
    )
    prose_lengths = _sum_subtrees(
        nodes,
        [
            length if node.layout.tag != "h1" else 0.0
            for node, length in zip(nodes, text_lengths)
        ],
    )
    articles = [
        index for index, node in enumerate(nodes) if node.layout.tag == "article"
    ]
    is_boilerplate = [
        (
            node.layout.tag in BOILERPLATE_TAGS
            or not BOILERPLATE_NAMES.isdisjoint(node.layout.names)
        )
        and node.layout.tag != "body"
        and index not in articles[:1]
        and not (landmark_counts[index] and prose_lengths[index] > totals[0] / 2)
        for index, node in enumerate(nodes)
    ]
    return _propagate_flags(nodes, is_boilerplate)


def _find_main_region(nodes: list[_Node], text_lengths: list[float]) -> int:
    totals = _sum_subtrees(nodes, text_lengths)
    region = 0
    for tag in ("main", "article"):
        candidates = [
            index for index, node in enumerate(nodes) if node.layout.tag == tag
        ]
        largest = max(candidates, key=totals.__getitem__, default=region)
        region = largest if totals[largest] > DECLARED_SHARE * totals[0] else region
    while (
        nodes[region].layout.tag != "article"
        and text_lengths[region] <= MAX_DIRECT_SHARE * totals[region]
    ):
        children = [index for index, node in enumerate(nodes) if node.parent == region]
        largest = max(children, key=totals.__getitem__, default=None)
        if largest is None or totals[largest] <= DOMINANT_SHARE * totals[region]:
            break
        if nodes[largest].layout.tag not in CONTAINER_TAGS or nodes[largest].layout[
            :2
        ] == ("section", ()):
            break
        region = largest
    return region


def _flatten_layout(layout: Layout) -> list[_Node]:
    nodes, stack = [], [_Node(layout, -1)]
    while stack:
        nodes.append(stack.pop())
        stack += [
            _Node(child, len(nodes) - 1)
            for child in reversed(nodes[-1].layout.children)
        ]
    return nodes


def _propagate_flags(nodes: list[_Node], flags: list[bool]) -> list[bool]:
    for index, node in enumerate(nodes[1:], 1):
        flags[index] = flags[index] or flags[node.parent]
    return flags


def _sum_subtrees(nodes: list[_Node], values: Sequence[float]) -> list[float]:
    totals = list(values)
    for index in range(len(nodes) - 1, 0, -1):
        totals[nodes[index].parent] += totals[index]
    return totals
