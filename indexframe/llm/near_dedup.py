"""Near-duplicate document detection by Jaccard similarity of word shingles."""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    first,
    monotonically_increasing_id,
)

from indexframe.llm.banding import find_shared_buckets, group_similar_items
from indexframe.llm.frames import document_key, stage, join_results
from indexframe.llm.sketching import Banding, iter_shingle_sets

_HASHES_TYPE = pa.list_(pa.int64())
_SKETCH_TYPE = pa.struct(
    {"n_shingles": pa.int64(), "item": pa.binary(), "bands": _HASHES_TYPE}
)


def mark_near_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    threshold: float = 0.8,
    shingle_words: int = 5,
    band_rows: int = 7,
    miss_chance: float = 1e-5,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the connected component's minimum id) and ``kept``.

    Two documents match if the Jaccard similarity of their shingle sets is at least ``threshold``.
    Candidates come from LSH banding of a fast similarity sketch, with a false negative rate of
    ``miss_chance`` for pairs exactly at the threshold. Every match is verified on the full sets.
    Identical sets are deduplicated before the search, so exact copies only add read cost.

    Text shorter than a shingle counts as one shingle. Null or blank text has no shingles, matches
    nothing and is kept. Rows with the same id and text get the same result, and a null id is kept
    only if its component has no other id. The three output columns overwrite existing columns of
    the same name; all other columns pass through. Empty input returns an empty DataFrame.
    """
    banding = Banding.for_threshold(threshold, band_rows, miss_chance)
    doc_key = document_key(id_col, text_col)
    texts = docs.select(doc_key.alias("document"), col(text_col).alias("text"))
    sketch = _compute_sketch(col("text"), shingle_words, banding)
    sketches = stage(
        texts.select("document", sketch.alias("s")).select("document", "s.*")
    )
    distinct_sets = stage(
        sketches.filter("n_shingles > 0")
        .groupBy("item")
        .agg(
            F.min("document").alias("document"),
            F.min("document.id").alias("first_id"),
            first("bands").alias("bands"),
        )
        .withColumn("key", monotonically_increasing_id())
    )
    candidates = stage(
        find_shared_buckets(distinct_sets).join(distinct_sets.drop("bands"), "key")
    )
    # Use a shuffle hash join: candidates grow with the corpus, so they cannot be broadcast, and a
    # sort-merge join would needlessly sort the texts.
    candidate_texts = candidates.hint("shuffle_hash").join(texts, "document")
    groups = group_similar_items(
        candidate_texts, lambda text: _hash_shingles(text, shingle_words), threshold
    )
    results = (
        sketches.join(_assign_component_ids(distinct_sets, groups), "item", "left")
        .select(col("document").alias("key"), "n_shingles", "first_id")
        .distinct()
    )

    def build_output_columns(result: Column) -> dict[str, Column]:
        component_id = coalesce(result["first_id"], col(id_col))
        return {
            "n_shingles": result["n_shingles"],
            "component_id": component_id,
            "kept": component_id.eqNullSafe(col(id_col)),
        }

    return join_results(docs, doc_key, results, build_output_columns)


def _assign_component_ids(distinct_sets: DataFrame, groups: DataFrame) -> DataFrame:
    """Label each shingle set with the minimum document id in its connected component."""
    item_ids = distinct_sets.select("item", "first_id")
    grouped_items = stage(item_ids.join(groups, "item"))
    group_min_ids = stage(
        grouped_items.groupBy("group").agg(F.min("first_id").alias("least_id"))
    )
    component_ids = grouped_items.join(group_min_ids, "group").select(
        "item", "least_id"
    )
    return stage(
        item_ids.join(component_ids, "item", "left").select(
            "item", coalesce("least_id", "first_id").alias("first_id")
        )
    )


def _compute_sketch(text: Column, shingle_words: int, banding: Banding) -> Column:
    """Return the size of a text's shingle set, its 128-bit digest ``item``, and its band hashes."""

    @arrow_udf("n_shingles bigint, item binary, bands array<bigint>")
    def sketch_udf(texts: pa.Array) -> pa.Array:
        rows = [
            (
                (
                    len(shingles),
                    xxhash.xxh3_128_digest(shingles),
                    banding.hashes(shingles),
                )
                if len(shingles)
                else (0, None, None)
            )
            for shingles in iter_shingle_sets(texts, shingle_words)
        ]
        return pa.array(rows, _SKETCH_TYPE)

    return sketch_udf(text)


def _hash_shingles(text: Column, shingle_words: int) -> Column:
    @arrow_udf("array<bigint>")
    def shingles_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                shingles.view(np.int64)
                for shingles in iter_shingle_sets(texts, shingle_words)
            ],
            _HASHES_TYPE,
        )

    return shingles_udf(text)
