"""Wrapper induction: infer a site's template from its pages and use it to extract their content."""

from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np

from indexframe.llm.page_trees import HEADING_TAGS, TEXT_TAG, Node

# Text is constant if it appears in its slot on at least this share of the pages with that slot.
CONSTANT_SHARE = 0.8
MIN_PAGES = 2

# Articles can share text by chance, so text within content needs more pages to count as constant.
_MIN_PAGES_FOR_CONFIDENCE = 4

# Minimum share of its parent's variable text for a child to count as the main content.
_DOMINANT_SHARE = 0.6

# Minimum share of the page's variable text for an <article> or <main> element to be trusted.
_CREDIBLE_SHARE = 0.2


class _Shape(NamedTuple):
    """A hashable tree of labels, so that identical subtrees are compared only once."""

    label: tuple[str, ...]
    size: int
    children: tuple["_Shape", ...]


class Slot:
    """A wrapper node: a position in the site's layout, with statistics on the text found there."""

    def __init__(self, label: tuple[str, ...]):
        self.label = label
        self.children: list[Slot] = []
        self.pages = 0
        self.texts: Counter[str] = Counter()
        self.n_texts = 0
        self.varying_chars = 0

    def is_constant(self, text: str, min_pages: int = MIN_PAGES) -> bool:
        return self.texts[text] >= max(min_pages, CONSTANT_SHARE * self.pages)

    def insert_children(
        self, insertions: Mapping["Slot | None", Sequence["Slot"]]
    ) -> None:
        """Insert new slots after the child they are keyed by; prepend those keyed by ``None``."""
        children = [*insertions.get(None, ())]
        for child in self.children:
            children += [child, *insertions.get(child, ())]
        self.children = children


class Wrapper:
    """A template tree built by aligning the pages of one site.

    Pages are aligned one by one with simple tree matching (Yang, "Identifying Syntactic
    Differences Between Two Programs", 1991), and unmatched nodes extend the tree. Pages are
    deduplicated before counting, so that a repeated article is not mistaken for template text.
    """

    def __init__(self, pages: Sequence[Node]):
        _, self.slot_of = align_trees(pages)
        distinct_pages = {}
        for page in pages:
            slot_texts = frozenset(
                (self.slot_of[run], run.text) for run in get_content_text_nodes(page)
            )
            distinct_pages.setdefault(slot_texts, page)
        for slot_texts, page in distinct_pages.items():
            for slot in {self.slot_of[node] for node in page.walk()}:
                slot.pages += 1
            for slot, text in slot_texts:
                slot.texts[text] += 1
                slot.n_texts = len(slot.texts)
        for page in distinct_pages.values():
            self._weigh(page)

    @classmethod
    def of_slots(cls, slot_by_node: Mapping[Node, Slot]) -> "Wrapper":
        """Build a wrapper from aligned slots whose counts and weights are already computed."""
        wrapper = cls([])
        wrapper.slot_of.update(slot_by_node)
        return wrapper

    def content(self, page: Node) -> list[str]:
        """Return the non-template text blocks in the main content of an aligned page."""
        return [
            text
            for section in self._main_parts(page)
            for text in self._own_blocks(section)
        ]

    def _weigh(self, node: Node) -> int:
        slot = self.slot_of[node]
        if node.tag == TEXT_TAG:
            chars = (
                0
                if slot.is_constant(node.text)
                else max(len(node.text) - node.link_chars, 0)
            )
        else:
            chars = sum(map(self._weigh, _content_children(node)))
        slot.varying_chars += chars
        return chars

    def _weight(self, *nodes: Node) -> float:
        """Sum the mean variable text length of the nodes' slots, per page containing each slot."""
        slots = dict.fromkeys(self.slot_of[node] for node in nodes)
        return sum(slot.varying_chars / max(slot.pages, 1) for slot in slots)

    def _main_parts(self, page: Node) -> list[Node]:
        """Descend from the body while a single child holds most of the site's variable text."""
        total_weight = self._weight(*_content_children(page))
        for tag in ("article", "main"):
            candidates = list(_find_outermost(page, tag))
            best = max(candidates, key=self._weight, default=None)
            if best and self._weight(best) >= _CREDIBLE_SHARE * total_weight:
                if tag == "article":
                    return [
                        node
                        for node in candidates
                        if self.slot_of[node] is self.slot_of[best]
                    ]
                page = best
        while sections := [
            child for child in _content_children(page) if self._weight(child)
        ]:
            best = max(sections, key=self._weight)
            if (
                best.holds_only_text()
                or self._weight(best) < _DOMINANT_SHARE * self._weight(*sections)
                or any(
                    _is_related_content(best, section)
                    for section in sections
                    if section is not best
                )
            ):
                break
            page = best
        return [page]

    def _own_blocks(self, section: Node) -> list[str]:
        def is_template(run: Node) -> bool:
            slot = self.slot_of[run]
            is_in_content = section.tag == "article" or slot.n_texts > 1
            return slot.is_constant(
                run.text, _MIN_PAGES_FOR_CONFIDENCE if is_in_content else MIN_PAGES
            )

        text_runs = get_content_text_nodes(section)
        texts = [run.text for run in text_runs]
        variable_texts = [r.text for r in text_runs if not is_template(r)]
        # A mostly constant article is a near-duplicate of other articles, not a populated template.
        is_near_duplicate = section.tag == "article" and 2 * sum(
            map(len, variable_texts)
        ) < sum(map(len, texts))
        return texts if is_near_duplicate else variable_texts


def align_trees(trees: Sequence[Node | Slot]) -> tuple[Slot, dict[Node | Slot, Slot]]:
    """Merge pages or previously merged slot trees; return the root and the node-to-slot mapping."""
    root, slot_by_node = Slot(("body",)), {}
    for tree in trees:
        _merge_into_slot(root, tree, slot_by_node)
    return root, slot_by_node


def _merge_into_slot(
    slot: Slot, node: Node | Slot, slot_by_node: dict[Node | Slot, Slot]
) -> None:
    slot_by_node[node] = slot
    if not node.children:
        return
    sibling_groups = _group_repeated_siblings(node)
    insertions: dict[Slot | None, list[Slot]] = {}
    last_matched = None
    for group, child_slot in zip(
        sibling_groups, _match_slots(slot.children, sibling_groups)
    ):
        if child_slot is None:
            insertions.setdefault(last_matched, []).append(
                child_slot := Slot(group[0].label)
            )
        else:
            last_matched = child_slot
        for child in group:
            _merge_into_slot(child_slot, child, slot_by_node)
    if insertions:
        slot.insert_children(insertions)


def _group_repeated_siblings(node: Node | Slot) -> list[list[Node | Slot]]:
    """Group adjacent siblings that share a slot: same-label paragraphs, list items or table rows."""
    if isinstance(node, Slot) or len(node.children) < 2:
        return [[child] for child in node.children]

    def get_group_key(child: Node) -> object:
        return (
            child.label
            if child.tag in ("li", "tr") or child.holds_only_text()
            else child
        )

    return [list(group) for _, group in groupby(node.children, get_group_key)]


def _build_shape(node: Node | Slot) -> _Shape:
    children = tuple(
        [_build_shape(group[0]) for group in _group_repeated_siblings(node)]
    )
    return _Shape(node.label, 1 + sum(child.size for child in children), children)


def _match_slots(
    slots: list[Slot], sibling_groups: list[list[Node | Slot]]
) -> list[Slot | None]:
    """Return each sibling group's slot in the optimal alignment, or ``None`` if unmatched."""
    matched_slots = [None] * len(sibling_groups)
    if slots:
        for i, j, _ in _align(
            [*map(_build_shape, slots)],
            [_build_shape(group[0]) for group in sibling_groups],
        ):
            matched_slots[j] = slots[i]
    return matched_slots


def _count_matching_nodes(left: _Shape, right: _Shape) -> int:
    """Count the nodes in the maximum matching of two trees with the same root label."""
    return 1 + sum(
        num_nodes for _, _, num_nodes in _align(left.children, right.children)
    )


def _align(
    left: Sequence[_Shape], right: Sequence[_Shape]
) -> list[tuple[int, int, int]]:
    """Return (left index, right index, matched node count) for each pair in an optimal alignment.

    An identical shape is always a best match, so the common prefix and suffix are paired directly.
    """
    min_len = min(len(left), len(right))
    prefix_len = next((k for k in range(min_len) if left[k] != right[k]), min_len)
    suffix_len = next(
        (k for k in range(min_len - prefix_len) if left[~k] != right[~k]),
        min_len - prefix_len,
    )
    rows = range(prefix_len, len(left) - suffix_len)
    columns = range(prefix_len, len(right) - suffix_len)
    pairs = [(k, k, left[k].size) for k in range(prefix_len)]
    pairs += [
        (rows.stop + k, columns.stop + k, left[rows.stop + k].size)
        for k in range(suffix_len)
    ]
    if not (rows and columns):
        return pairs

    id_by_shape, shapes_by_label, matches = {}, {}, {}
    shape_ids = np.array(
        [id_by_shape.setdefault(shape, len(id_by_shape)) for shape in right]
    )
    for shape in {right[j] for j in columns}:
        shapes_by_label.setdefault(shape.label, []).append(shape)
    for shape in {left[i] for i in rows}:
        candidates = shapes_by_label.get(shape.label, ())
        sizes = [
            (id_by_shape[other], _count_matching_nodes(shape, other))
            for other in candidates
        ]
        matches[shape] = np.array(sizes, np.int32).reshape(-1, 2).T

    def get_scores(i: int, column_indices: np.ndarray) -> np.ndarray:
        scores_by_shape_id = np.zeros(len(id_by_shape), np.int32)
        scores_by_shape_id.put(*matches[left[i]])
        return scores_by_shape_id[shape_ids[column_indices]]

    return pairs + _hirschberg_align(rows, np.array(columns), get_scores)


def _hirschberg_align(
    rows: range,
    columns: np.ndarray,
    get_scores: Callable[[int, np.ndarray], np.ndarray],
) -> list[tuple[int, int, int]]:
    """Find the highest-scoring alignment of rows and columns in linear space (Hirschberg, 1975)."""

    def compute_best_scores(
        row_indices: range, column_indices: np.ndarray
    ) -> np.ndarray:
        best = np.zeros(len(column_indices) + 1, np.int32)
        for i in row_indices:
            best[1:] = np.maximum.accumulate(
                np.maximum(best[1:], best[:-1] + get_scores(i, column_indices))
            )
        return best

    if not len(columns):
        return []
    if len(rows) == 1:
        scores = get_scores(rows[0], columns)
        return (
            [(rows[0], int(columns[scores.argmax()]), int(scores.max()))]
            if scores.any()
            else []
        )
    upper = rows[: len(rows) // 2]
    lower = rows[len(rows) // 2 :]
    # Take the last optimal split point, so that ties resolve to the earlier slot.
    reversed_scores = compute_best_scores(upper, columns)[::-1] + compute_best_scores(
        lower[::-1], columns[::-1]
    )
    split = len(columns) - reversed_scores.argmax()
    return _hirschberg_align(upper, columns[:split], get_scores) + _hirschberg_align(
        lower, columns[split:], get_scores
    )


def _content_children(node: Node) -> list[Node]:
    return [child for child in node.children if not _is_boilerplate(child)]


def _is_boilerplate(node: Node) -> bool:
    """Detect menus, ads, comments and similar elements that vary by page but are not content.

    An element containing the article is not boilerplate, even with a name like ``with-sidebar``.
    """
    if node.is_furniture:
        tag_counts = Counter(descendant.tag for descendant in node.walk())
        return not (
            tag_counts["main"]
            or (tag_counts["h1"] and (tag_counts["article"] or tag_counts["p"] > 2))
        )
    if node.tag not in ("ul", "ol", "div"):
        return False
    text_runs = (descendant for descendant in node.walk() if descendant.tag == TEXT_TAG)
    return all(map(is_link, text_runs))


def is_link(run: Node) -> bool:
    return run.link_chars > 0.7 * len(run.text)


def _find_outermost(node: Node, tag: str) -> Iterator[Node]:
    for child in _content_children(node):
        if child.tag == tag:
            yield child
        else:
            yield from _find_outermost(child, tag)


def get_content_text_nodes(node: Node) -> list[Node]:
    return list(_find_outermost(node, TEXT_TAG))


def _is_related_content(main: Node, sibling: Node) -> bool:
    """Check whether a sibling with variable text is the main node's title, prose or peer section."""
    is_peer_section = sibling.label == main.label and sibling.label not in (
        ("div",),
        ("td",),
        ("tr",),
    )
    is_prose = sibling.tag in HEADING_TAGS or sibling.tag == "p"
    return (
        is_peer_section
        or is_prose
        or any(descendant.tag == "h1" for descendant in sibling.walk())
    )
