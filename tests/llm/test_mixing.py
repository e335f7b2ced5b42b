from collections import Counter, defaultdict
from itertools import cycle

import pytest

from indexframe.llm import queries
from indexframe.llm.mixing import (
    expand_mix_plan,
    plan_mix,
    weights_by_name,
    round_robin_weights,
)
from tests.helpers import make_df, rows, read_stored_rows
from tests.llm.samples import write_corpus

SOURCED_DOCS_SCHEMA = "doc_id bigint, text string, source string"


def compute_capped_targets(sizes):
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([3, 1, 2]))
    )
    capped = {}
    while True:
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        scale = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            uncapped.values()
        )
        newly_capped = {
            name: 2 * sizes[name]
            for name in uncapped
            if scale * uncapped[name] > 2 * sizes[name]
        }
        if not newly_capped:
            return capped | {name: scale * weight for name, weight in uncapped.items()}
        capped |= newly_capped


def test_sampled_size_per_source_is_close_to_capped_target(spark, data_root, tmp_path):
    edge_cases = [
        ("a b\tc", None),
        (None, "empty"),
        ("x", "￿"),
        ("x\xa0y z", "😀"),
        ("x", "Z"),
    ]
    docs = read_stored_rows(data_root / "sf0.01", "documents")
    docs += [
        {"doc_id": i, "text": t, "source": s}
        for i, (t, s) in enumerate(edge_cases, 5000)
    ]
    sizes_by_source = defaultdict(dict)
    for doc in docs:
        sizes_by_source[doc["source"]][doc["doc_id"]] = len(
            (doc["text"] or "").encode().split()
        )
    targets = compute_capped_targets(
        {name: sum(doc_sizes.values()) for name, doc_sizes in sizes_by_source.items()}
    )
    mix = rows(
        queries.compute_source_mix(spark, write_corpus(tmp_path, "documents", docs))
    )
    mix_by_doc = {row[0]: row[1:] for row in mix}
    assert len(mix) == len(docs) and sum(row[4] for row in mix) <= sum(targets.values())
    for name, sizes in sizes_by_source.items():
        for doc_id, size in sizes.items():
            assert mix_by_doc[doc_id][:3] == (
                size,
                sum(sizes.values()),
                pytest.approx(targets[name]),
            )
            assert mix_by_doc[doc_id][3] in (0, size, 2 * size)
        assert abs(
            sum(mix_by_doc[doc_id][3] for doc_id in sizes) - targets[name]
        ) <= max(sizes.values())


def test_mix_prefixes_match_source_weights_regardless_of_partitioning(spark):
    docs_df = make_df(
        spark, SOURCED_DOCS_SCHEMA, [(i, "two words", "abc"[i % 3]) for i in range(900)]
    )
    weights = weights_by_name({"a": 3, "b": 1})
    mix, repartitioned_mix = (
        rows(
            expand_mix_plan(plan_mix(df, weights, budget_share=0.4)),
            "mix_offset",
            "source",
            "doc_id",
        )
        for df in (docs_df, docs_df.repartition(7))
    )
    assert mix == repartitioned_mix
    assert [offset for offset, _, _ in mix] == list(range(0, 720, 2))
    for length in (4, 40, 360):
        assert Counter(row[1] for row in mix[:length]) == {
            "a": length * 3 / 4,
            "b": length / 4,
        }


def test_handles_duplicate_rows_null_ids_long_texts_and_column_collisions(spark):
    input_rows = [
        (1, "a b", "s"),
        (1, "a b", "s"),
        (None, "w " * 300_000, None),
        (2, " ", "s"),
    ]
    docs_df = make_df(spark, SOURCED_DOCS_SCHEMA, input_rows).selectExpr(
        "*", "'mine' AS words", "0 AS size", "0 AS key"
    )
    plan_df = plan_mix(docs_df, round_robin_weights(1), budget_share=5, max_epochs=2)
    assert rows(
        plan_df, "doc_id", "size", "source_size", "target", "taken", "words"
    ) == [
        (None, 300_000, 300_000, 600_000, 600_000, "mine"),
        (1, 2, 4, 8, 4, "mine"),
        (1, 2, 4, 8, 4, "mine"),
        (2, 0, 4, 8, 0, "mine"),
    ]


def test_empty_input(spark):
    assert (
        rows(queries.plan_standard_mix(make_df(spark, SOURCED_DOCS_SCHEMA, []))) == []
    )
