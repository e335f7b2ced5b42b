import math

import numpy as np
import pytest

from indexframe.llm import queries
from indexframe.llm.embedding_dedup import StableHashing, mark_similar_vectors
from indexframe.llm.tables import read_corpus_table
from tests.helpers import assert_same_rows, make_df, rows
from tests.llm.samples import run_corpus_sql, write_corpus

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    """Write synthetic embeddings and return their directory and the reference SQL result.

    Includes unrelated vectors, a loose cluster, a chain along an arc, duplicates and invalid vectors.
    """
    rng = np.random.default_rng(0)
    unrelated = rng.normal(size=(300, 16))
    cluster = unrelated[0] + rng.normal(scale=0.25, size=(80, 16))
    angles = np.arange(0, 3, 0.2)
    arc = np.outer(np.cos(angles), unrelated[1]) + np.outer(
        np.sin(angles), unrelated[2]
    )
    vectors = [
        list(v)
        for v in (*unrelated, *cluster, *arc, *[cluster[0]] * 20, 9 * unrelated[3])
    ]
    vectors += [
        None,
        [],
        [0] * 16,
        [0] * 16,
        [None] * 16,
        [math.inf] * 16,
        [math.nan] * 16,
    ]
    vectors += [
        [*unrelated[4, 1:], invalid]
        for invalid in (None, math.nan, -math.inf)
        for _ in range(2)
    ]
    corpus_dir = write_corpus(
        tmp_path_factory.mktemp("vectors"), "embeddings", enumerate(vectors)
    )
    return corpus_dir, run_corpus_sql(
        corpus_dir, "embeddings", queries.SIMILAR_EMBEDDINGS_SQL
    )


def test_query_matches_brute_force(spark, planted):
    corpus_dir, expected = planted
    assert_same_rows(queries.find_similar_embeddings(spark, corpus_dir), expected)


def test_splitting_buckets_into_blocks_preserves_results(spark, planted):
    corpus_dir, expected = planted
    vectors_df = read_corpus_table(spark, corpus_dir, "embeddings")
    marked_df = mark_similar_vectors(
        vectors_df, block_rows=16, miss_chance=1e-6, tables_per_pass=100
    )
    assert_same_rows(marked_df.select(expected.column_names), expected)


@pytest.mark.parametrize("table_rows", [1000, 10**7])
def test_lsh_recall_at_threshold_across_table_sizes(table_rows):
    rng = np.random.default_rng(1)
    bases = np.linalg.qr(rng.normal(size=(2000, 64, 2)))[0]
    left = bases[..., 0]
    right = 0.9 * bases[..., 0] + math.sqrt(0.19) * bases[..., 1]
    hashing = StableHashing.tuned(table_rows, 0.9, 1e-3, 256, seed=0)
    collisions = hashing.buckets(left, hashing.tables) == hashing.buckets(
        right, hashing.tables
    )
    assert collisions.any(axis=1).mean() > 0.99


def test_handles_mixed_dimensions_extreme_values_duplicates_null_ids_and_column_collisions(
    spark,
):
    input_rows = [
        (2, [1, 0]),
        (2, [1, 0]),
        (1, [1e300, 1e299]),
        (None, [1e-300, 0]),
        (3, [1, 0, 0]),
    ]
    vectors_df = make_df(spark, VECTORS_SCHEMA, input_rows).selectExpr(
        "*", "'mine' AS vector", "0 AS n_links"
    )
    assert rows(
        mark_similar_vectors(vectors_df), "vec_id", "n_links", "component_id", "vector"
    ) == [
        (None, 3, 1, "mine"),
        (1, 3, 1, "mine"),
        (2, 3, 1, "mine"),
        (2, 3, 1, "mine"),
        (3, 0, 3, "mine"),
    ]


def test_empty_input(spark):
    assert rows(mark_similar_vectors(make_df(spark, VECTORS_SCHEMA, []))) == []
