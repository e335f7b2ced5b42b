"""Executor-side steps of wrapper induction: page parsing, tree alignment and content extraction.

An *outline* is a slot tree serialized as JSON, a *place* is a slot's index in that tree, and a
*layout* is the digest of a host and an outline. A page's outline has one slot per repeating part.
"""

import json
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
import xxhash

from indexframe.llm.page_trees import TEXT_TAG, Node, parse_page
from indexframe.llm.wrappers import (
    Slot,
    Wrapper,
    align_trees,
    is_link,
    get_content_text_nodes,
)

_RUNS_TYPE = pa.list_(
    pa.struct({"place": pa.int32(), "digest": pa.int64(), "chars": pa.int64()})
)


def parse_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace ``html`` with ``layout``, ``outline``, content ``runs`` and a compressed ``tree``."""
    for batch in batches:
        string_type = batch["html"].type
        parsed_type = pa.struct(
            {
                "layout": string_type,
                "outline": string_type,
                "runs": _RUNS_TYPE,
                "tree": pa.binary(),
            }
        )
        pages = zip(batch["host"].to_pylist(), batch["html"])
        parsed = pa.array(
            [_parse_layout(host, html.as_py() or "") for host, html in pages],
            parsed_type,
        )
        passthrough = batch.select(["id", "url", "host"])
        column_names = passthrough.schema.names + [field.name for field in parsed_type]
        yield pa.record_batch(passthrough.columns + parsed.flatten(), column_names)


def align_cohort(cohort: pa.Table) -> pa.Table:
    """Merge a cohort's outlines and map each one's slots to ``paths`` in the ``merged`` layout.

    A path lists the slot indices from the root to a slot. Only the first row holds the merged
    ``outline``.
    """
    cohort = cohort.sort_by("outline")
    outlines = [
        _deserialize_outline(outline) for outline in cohort["outline"].to_pylist()
    ]
    root, slot_by_node = align_trees(
        [slots[0] for slots in sorted(outlines, key=len, reverse=True)]
    )
    path_by_slot = _build_slot_paths(root)
    paths = [[path_by_slot[slot_by_node[slot]] for slot in slots] for slots in outlines]
    layout, outline = _serialize_outline(cohort["host"][0].as_py(), list(path_by_slot))
    string_type = cohort["outline"].type
    return (
        cohort.select(["host", "cohorts", "layout"])
        .append_column("paths", pa.array(paths, pa.list_(pa.list_(pa.int32()))))
        .append_column("merged", pa.array([layout] * len(paths), string_type))
        .append_column(
            "outline", pa.array([outline] + [None] * (len(paths) - 1), string_type)
        )
    )


def read_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract the main ``text`` from each ``tree`` using its host's per-slot ``counts``."""
    for batch in batches:
        pages = zip(batch["tree"], batch["outline"], batch["counts"])
        texts = [_extract_content(*(value.as_py() for value in page)) for page in pages]
        text_array = pa.array(texts, batch["outline"].type)
        yield pa.record_batch(
            [batch["id"], batch["url"], text_array], ["id", "url", "text"]
        )


def _parse_layout(
    host: str, html: str
) -> tuple[str, str, list[tuple[int, int, int]], bytes]:
    page = parse_page(html)
    root, slot_by_node = align_trees([page])
    path_by_slot = _build_slot_paths(root)
    content_nodes = set(get_content_text_nodes(page))
    char_counts, node_records = Counter(), []
    for node in page.walk():
        slot_index = path_by_slot[slot_by_node[node]][-1]
        text = node.text
        link_chars = node.link_chars
        if node in content_nodes:
            char_counts[slot_index, _hash_text(text)] += max(len(text) - link_chars, 0)
        else:
            # Drop boilerplate text; later steps only need to know whether it is a link.
            text, link_chars = "", int(is_link(node))
        node_records.append(
            (slot_index, len(node.children), node.is_furniture, text, link_chars)
        )
    compressed_tree = zlib.compress(
        json.dumps(list(zip(*node_records)), ensure_ascii=False).encode()
    )
    return (
        *_serialize_outline(host, list(path_by_slot)),
        [(*run, n) for run, n in char_counts.items()],
        compressed_tree,
    )


def _extract_content(compressed_tree: bytes, outline: str, counts_json: str) -> str:
    slots = _deserialize_outline(outline)
    constant_text_counts = []
    for slot, slot_stats in zip(slots, json.loads(counts_json), strict=True):
        (slot.pages, slot.n_texts, slot.varying_chars), *digest_counts = slot_stats
        constant_text_counts.append(dict(digest_counts))
    slot_indices, child_counts, *fields = json.loads(zlib.decompress(compressed_tree))
    slot_by_node = {}
    for slot_index, is_boilerplate, text, link_chars in zip(slot_indices, *fields):
        slot = slots[slot_index]
        node = Node(slot.label[0], slot.label[1:], is_boilerplate)
        node.text, node.link_chars, slot_by_node[node] = text, link_chars, slot
        if node.tag == TEXT_TAG and constant_text_counts[slot_index]:
            slot.texts[text] = constant_text_counts[slot_index].get(_hash_text(text), 0)
    nodes = list(slot_by_node)
    _rebuild_tree(nodes, child_counts)
    return "\n\n".join(Wrapper.of_slots(slot_by_node).content(nodes[0]))


def _hash_text(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) - 2**63


def _build_slot_paths(root: Slot) -> dict[Slot, tuple[int, ...]]:
    """Index the slots in pre-order and map each slot to its path of indices from the root."""
    path_by_slot, stack = {}, [(root, ())]
    while stack:
        slot, parent_path = stack.pop()
        path = path_by_slot[slot] = (*parent_path, len(path_by_slot))
        stack += [(child, path) for child in reversed(slot.children)]
    return path_by_slot


def _serialize_outline(host: str, slots: Sequence[Slot]) -> tuple[str, str]:
    outline = json.dumps(
        [[slot.label for slot in slots], [len(slot.children) for slot in slots]]
    )
    return xxhash.xxh3_128_hexdigest(f"{host}/{outline}".encode()), outline


def _deserialize_outline(outline: str) -> list[Slot]:
    labels, child_counts = json.loads(outline)
    slots = [Slot(tuple(label)) for label in labels]
    _rebuild_tree(slots, child_counts)
    return slots


def _rebuild_tree(nodes: Sequence[Node | Slot], child_counts: Sequence[int]) -> None:
    """Rebuild a tree in place from its nodes in pre-order and their child counts."""
    stack = []
    for node, num_children in zip(reversed(nodes), reversed(child_counts)):
        node.children = [stack.pop() for _ in range(num_children)]
        stack.append(node)
