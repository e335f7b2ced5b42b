import numpy as np
import pyarrow as pa
import pytest

from indexframe.llm import queries
from indexframe.llm.near_dedup import mark_near_duplicates
from indexframe.llm.sketching import Banding, fast_sketch, mix64, iter_shingle_sets
from tests.helpers import assert_same_rows, make_df, rows, read_stored_rows
from tests.llm.samples import (
    TEXTS_SCHEMA,
    run_corpus_sql,
    replace_words,
    random_text,
    make_texts_df,
    write_corpus,
)


def test_query_matches_brute_force(spark, corpus, tmp_path):
    base_text = random_text(1, 200)
    short_text = random_text(2, 24)
    chain = [
        replace_words(base_text, *range(10, 10 * n_edits + 1, 10))
        for n_edits in range(0, 16, 2)
    ]
    variants = [
        replace_words(random_text(3, 100), position, (position * 7) % 100)
        for position in range(60)
    ]
    threshold_cases = [
        short_text,
        short_text.rsplit(" ", 3)[0],
        short_text.split(" ", 4)[-1],
    ]
    edge_cases = [
        None,
        "",
        " \n",
        " \n",
        "Two words",
        "two\tWORDS ",
        "É",
        "é",
        "a\xa0b",
        "a b",
    ]
    injected_docs = enumerate([*chain, *variants, *threshold_cases, *edge_cases], 1000)
    records = read_stored_rows(corpus, "documents") + [
        {"doc_id": i, "text": t} for i, t in injected_docs
    ]
    corpus_dir = write_corpus(tmp_path, "documents", records)
    expected = run_corpus_sql(corpus_dir, "documents", queries.NEAR_DUPLICATES_SQL)
    assert_same_rows(queries.find_near_duplicates(spark, corpus_dir), expected)


def test_handles_long_texts_duplicate_rows_null_ids_and_column_collisions(spark):
    text = random_text(1, 60_000)
    different_ending = f"{text[: len(text) // 2]} {random_text(2, 30_000)}"
    input_rows = [
        (5, text),
        (5, text),
        (3, replace_words(text, 9)),
        (4, different_ending),
        (None, text),
        (3, None),
    ]
    docs_df = make_df(spark, TEXTS_SCHEMA, input_rows).selectExpr(
        "*", "'mine' AS item", "0 AS key", "0 AS kept"
    )
    assert rows(
        mark_near_duplicates(docs_df), "doc_id", "component_id", "kept", "item"
    ) == [
        (None, 3, False, "mine"),
        (3, 3, True, "mine"),
        (3, 3, True, "mine"),
        (4, 4, True, "mine"),
        (5, 3, False, "mine"),
        (5, 3, False, "mine"),
    ]


def test_empty_input(spark):
    assert rows(mark_near_duplicates(make_texts_df(spark, []))) == []


def test_shingles_depend_on_word_order_and_are_distinct():
    shingle_sets = list(iter_shingle_sets(pa.array(["a b", "b a", "a " * 50, None]), 5))
    assert [len(shingles) for shingles in shingle_sets] == [1, 1, 1, 0]
    assert shingle_sets[0] != shingle_sets[1]


@pytest.mark.parametrize("size", [10, 200, 20_000])
def test_sketches_estimate_jaccard_similarity_and_similar_sets_share_a_band(size):
    banding = Banding.for_threshold(0.8, 7, 1e-5)
    estimates = []
    for trial in range(100):
        union = mix64(np.arange(trial * size, (trial + 1) * size, dtype=np.uint64))
        left = union[size // 10 :]
        right = union[: -size // 10]
        estimates.append(np.mean(fast_sketch(left, 256) == fast_sketch(right, 256)))
        assert (banding.hashes(left) == banding.hashes(right)).any()
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.01)
    assert np.std(estimates) < 1.2 * (0.8 * 0.2 / 256) ** 0.5


def test_single_element_fills_every_sketch_bin():
    assert len(set(fast_sketch(np.array([42], np.uint64), 128))) == 128
