import random
from itertools import accumulate

from pyspark.sql.functions import col, lit

from indexframe.llm.frames import with_running_totals
from indexframe.llm.union_find import compress_paths, union_find
from tests.helpers import make_df, rows
from tests.llm.samples import brute_force_components


def test_running_totals_accumulate_across_partitions(spark):
    amounts = [(i * 7) % 11 - 5 for i in range(500)]
    amounts_df = make_df(
        spark, "at int, amount int", list(enumerate(amounts))
    ).repartition(5)
    totals_df = with_running_totals(
        amounts_df, ["at"], total=col("amount"), rank=lit(1)
    )
    assert rows(totals_df, "rank", "total") == list(enumerate(accumulate(amounts), 1))


def test_union_find_handles_chains_stars_and_duplicate_edges(spark):
    chain = random.Random(1).sample(range(60), 60)
    edges = {
        *zip(chain, chain[1:]),
        *((199, leaf) for leaf in range(100, 130)),
        (300, 301),
    }
    edges_df = make_df(
        spark, "node bigint, other bigint", [*edges, (301, 300), (7, 7), (400, 400)]
    )
    nodes = sorted({node for edge in edges for node in edge})
    expected = brute_force_components(
        nodes, lambda a, b: (a, b) in edges or (b, a) in edges
    )
    assert rows(union_find(edges_df)) == [
        pair for pair in expected.items() if pair[0] != pair[1]
    ]


def test_path_compression_returns_root_and_depth(spark):
    parents_df = make_df(
        spark, "node bigint, root bigint", [(i + 1, i) for i in range(30)]
    )
    assert rows(compress_paths(parents_df)) == [(i, 0, i) for i in range(1, 31)]
