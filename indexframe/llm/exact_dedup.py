"""Exact deduplication of documents by text."""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, md5

from indexframe.llm.frames import document_key, stage, join_results


def mark_exact_duplicates(
    docs_df: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: Literal["smallest", "largest"] = "smallest",
    content_hash: Callable[[Column], Column] = md5,
) -> DataFrame:
    """Group identical texts and add ``keep_id`` (the id to retain), ``group_size`` and ``kept``.

    Texts are grouped by a 128-bit hash and then compared byte for byte, so a hash collision never
    merges different texts. Both steps pre-aggregate before the shuffle.

    Null text is treated as an empty string. Every row counts towards its group, and rows with the
    same id and text get the same result. A null id is kept only if its group has no other id. The
    three output columns overwrite any of the same name; all others are preserved. Empty input
    returns an empty DataFrame.
    """
    agg_func = {"smallest": F.min, "largest": F.max}[keep]
    key = document_key(id_col, text_col)
    text_bytes = coalesce(col(text_col), lit("")).cast("binary")
    hashed_df = docs_df.select(
        key.alias("key"),
        content_hash(text_bytes).alias("hash"),
        text_bytes.alias("bytes"),
    )
    duplicate_hashes_df = stage(
        hashed_df.groupBy("hash").count().filter("count > 1").select("hash")
    )
    # A shuffle hash join avoids sorting texts or broadcasting hashes, which grow with the corpus.
    candidates_df = stage(
        hashed_df.join(duplicate_hashes_df.hint("shuffle_hash"), "hash")
    )
    groups_df = candidates_df.groupBy("hash", "bytes").agg(
        agg_func("key.id").alias("keep_id"), count("*").alias("group_size")
    )
    results_df = candidates_df.join(stage(groups_df), ["hash", "bytes"]).drop(
        "hash", "bytes"
    )

    def build_columns(result: Column) -> dict[str, Column]:
        keep_id = coalesce(result["keep_id"], col(id_col))
        return {
            "keep_id": keep_id,
            "group_size": coalesce(result["group_size"], lit(1)),
            "kept": keep_id.eqNullSafe(col(id_col)),
        }

    return join_results(docs_df, key, stage(results_df.distinct()), build_columns)
