import pytest
from pyspark.sql.functions import length, md5

from indexframe.llm import queries
from indexframe.llm.exact_dedup import mark_exact_duplicates
from tests.helpers import assert_same_rows, make_df, rows
from tests.llm.samples import TEXTS_SCHEMA, run_corpus_sql, make_texts_df


def test_query_matches_reference_sql(spark, corpus):
    expected = run_corpus_sql(corpus, "documents", queries.EXACT_DUPLICATES_SQL)
    assert_same_rows(queries.find_exact_duplicates(spark, corpus), expected)


@pytest.mark.parametrize("content_hash", [md5, length])
def test_duplicates_require_identical_bytes_despite_hash_collisions(
    spark, content_hash
):
    prefix = "x" * 2_000_000
    docs_df = make_texts_df(
        spark, ["ab", "aB", "ab", None, "", prefix + "a", prefix + "b", prefix + "a"]
    )
    marked_df = mark_exact_duplicates(docs_df, content_hash=content_hash)
    actual = [row[1:] for row in rows(marked_df, "doc_id", "keep_id", "group_size")]
    assert actual == [(0, 2), (1, 1), (0, 2), (3, 2), (3, 2), (5, 2), (6, 1), (5, 2)]


def test_handles_duplicate_rows_null_ids_and_column_collisions(spark):
    input_rows = [(1, "a"), (1, "a"), (1, "b"), (2, "b"), (None, "a"), (None, "c")]
    docs_df = make_df(spark, TEXTS_SCHEMA, input_rows).selectExpr(
        "*", "'mine' AS key", "0 AS hash", "0 AS kept"
    )
    marked_df = mark_exact_duplicates(docs_df, keep="largest")
    assert rows(
        marked_df, "doc_id", "text", "keep_id", "group_size", "kept", "key"
    ) == [
        (None, "a", 1, 3, False, "mine"),
        (None, "c", None, 1, True, "mine"),
        (1, "a", 1, 3, True, "mine"),
        (1, "a", 1, 3, True, "mine"),
        (1, "b", 2, 2, False, "mine"),
        (2, "b", 2, 2, True, "mine"),
    ]


def test_empty_input(spark):
    assert rows(mark_exact_duplicates(make_texts_df(spark, []))) == []
