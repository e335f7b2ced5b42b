"""Corpus-wide exact and near-duplicate line removal. No Python code runs on executors."""

import math
import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    encode,
    explode,
    expr,
    greatest,
    length,
    lit,
    md5,
    octet_length,
    posexplode_outer,
    replace,
    sequence,
    shiftright,
    size,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from indexframe.llm.banding import find_shared_buckets, group_similar_items
from indexframe.llm.frames import document_key, let, stage, join_results
from indexframe.session import default_settings, required_settings

# Lines are sliced as UTF-32, whose fixed width allows constant-time character indexing.
_BYTES_PER_CHAR = 4

# Number of shingles pre-aggregated in registers before the groupBy aggregation.
_SHINGLES_PER_ROW = 32

# Bands that share MinHash values have correlated misses, so scale up the band count by this factor.
_OVERLAP_ALLOWANCE = 1.4

# With ANSI mode off, integer multiplication wraps on overflow, giving modulo 2**32 for free.
_ALLOW_OVERFLOW_CONF = {"spark.sql.ansi.enabled": "false"}

# Hashes are effectively unique, so skip Parquet dictionary encoding.
_PARQUET_NO_DICTIONARY = {"parquet.enable.dictionary": "false"}


def remove_repeated_lines(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    threshold: float = 0.8,
    shingle_chars: int = 7,
    miss_chance: float = 0.01,
    band_rows: int | None = None,
) -> DataFrame:
    """Deduplicate lines across the corpus and add ``n_lines`` and ``n_removed``.

    Two lines match if the Jaccard similarity of their character shingles is at least ``threshold``,
    verified on the full sets. Only the first line of each connected component is kept, ordered by
    document id and then line number.

    Candidates come from MinHash LSH. For any ``band_rows``, the false negative rate is about
    ``miss_chance`` for pairs exactly at the threshold and zero for identical lines. By default,
    ``band_rows`` grows with the corpus so that unrelated lines rarely collide.

    Text is split on line feeds. Blank lines are always kept, and a line shorter than a shingle
    counts as one shingle. Null text stays null and has no lines; text with every line removed
    becomes empty. Rows with the same id and text count as one document and get the same result.
    Null ids sort first. The two count columns overwrite existing columns of the same name; all
    other columns pass through. Empty input returns an empty DataFrame.
    """
    doc_key = document_key(id_col, text_col)
    lines = (
        docs.select(doc_key.alias("document"), split(text_col, "\n").alias("lines"))
        .select("document", posexplode_outer("lines").alias("line_no", "text"))
        .filter((F.ascii("text") > ord(" ")) | col("text").rlike(r"\S"))
        .withColumn("key", xxhash64("text"))
    )
    band_rows = band_rows or _choose_band_rows(docs.count())
    num_bands = compute_band_count(threshold, band_rows, miss_chance)
    candidate_lines = stage(
        _find_candidate_lines(
            lines, compute_line_bands(lines, shingle_chars, num_bands, band_rows)
        )
    )
    lsh_candidates = candidate_lines.filter("buckets IS NOT NULL").select(
        "item", "text", "buckets", "crowd"
    )
    groups = group_similar_items(
        lsh_candidates.dropDuplicates(["item"]),
        lambda line: _hash_shingles(line, shingle_chars),
        threshold,
    )

    def build_output_columns(removal: Column) -> dict[str, Column]:
        doc_lines = split(text_col, "\n")
        removed_line_nos = removal["line_nos"]
        deduplicated_text = let(
            doc_lines, lambda line_array: _drop_lines(line_array, removed_line_nos)
        )
        num_line_feeds = octet_length(text_col) - octet_length(
            replace(text_col, lit("\n"))
        )
        return {
            text_col: when(removed_line_nos.isNull(), col(text_col)).otherwise(
                deduplicated_text
            ),
            "n_lines": coalesce(num_line_feeds + 1, lit(0)).cast("long"),
            "n_removed": coalesce(array_size(removed_line_nos), lit(0)).cast("long"),
        }

    # Use a shuffle hash join: removals grow with the corpus, so they cannot be broadcast, and a
    # sort-merge join would needlessly sort the texts.
    return join_results(
        docs,
        doc_key,
        stage(_find_lines_to_remove(candidate_lines, groups)).hint("shuffle_hash"),
        build_output_columns,
    )


def compute_band_count(threshold: float, band_rows: int, miss_chance: float) -> int:
    """Return an even band count for a false negative rate of ``miss_chance`` at the threshold."""
    band_miss_chance = max(1 - threshold**band_rows, miss_chance)
    return 2 * math.ceil(
        _OVERLAP_ALLOWANCE * math.log(miss_chance, band_miss_chance) / 2
    )


def compute_line_bands(
    lines: DataFrame, shingle_chars: int, num_bands: int, band_rows: int
) -> DataFrame:
    """Return the MinHash ``bands`` of ``text`` and an ``is_repeated`` flag for each ``key``.

    Each shingle is hashed once, and each MinHash permutation multiplies the hashes by its own odd
    constant, modulo 2**32. The permutations are uncorrelated even for a handful of shingles, so
    recall is the same for short and long lines. Each MinHash value is used in two bands, one
    contiguous and one strided; ``compute_band_count`` accounts for this overlap.
    """
    bands_per_scheme = num_bands // 2
    shingle_bytes = shingle_chars * _BYTES_PER_CHAR
    chunk_bytes = _SHINGLES_PER_ROW * _BYTES_PER_CHAR
    # Split each line into chunks, starting from the end. The first chunk is padded by repeating a
    # shingle, which does not affect the minimum.
    last_starts = sequence(
        _get_last_shingle_start(col("chars"), shingle_bytes), lit(1), lit(-chunk_bytes)
    )
    chunk = substring(
        "chars",
        expr(f"greatest(last - {chunk_bytes - _BYTES_PER_CHAR}, 1)"),
        chunk_bytes + shingle_bytes,
    )
    hash_cols = {
        f"hash_{pos}": _hash32(
            expr(f"substr(row, if({pos} <= last, {pos}, 1), {shingle_bytes})")
        )
        for pos in range(1, chunk_bytes, _BYTES_PER_CHAR)
    }
    chunks = (
        lines.groupBy("key")
        .agg(F.min("text").alias("text"), (F.count("*") > 1).alias("is_repeated"))
        .withColumn("chars", coalesce(encode("text", "UTF-32"), lit(b"")))
        .withColumn("last", explode(last_starts))
        .withColumn("row", chunk)
    )
    minhashes = [
        expr(f"min(least({', '.join(f'{name} * {multiplier}' for name in hash_cols)}))")
        for multiplier in _generate_hash_multipliers(bands_per_scheme * band_rows)
    ]
    contiguous_bands = [
        minhashes[i * band_rows : (i + 1) * band_rows] for i in range(bands_per_scheme)
    ]
    strided_bands = [minhashes[i::bands_per_scheme] for i in range(bands_per_scheme)]
    band_names = [f"band_{i}" for i in range(2 * bands_per_scheme)]
    band_hashes = (
        xxhash64(lit(i), *band).alias(band_names[i])
        for i, band in enumerate(contiguous_bands + strided_bands)
    )
    with required_settings(lines.sparkSession, _ALLOW_OVERFLOW_CONF):
        # Parquet writes and reads separate columns much faster than one array.
        signatures = (
            chunks.withColumns(hash_cols)
            .groupBy("key", "is_repeated")
            .agg(*band_hashes)
        )
    with default_settings(lines.sparkSession, _PARQUET_NO_DICTIONARY):
        return stage(signatures).select(
            "key", "is_repeated", array(*band_names).alias("bands")
        )


def _hash32(shingle: Column) -> Column:
    """Return a 32-bit hash with the sign bit flipped so that odd multiples compare as unsigned."""
    return shiftright(xxhash64(shingle), 32).cast("int").bitwiseXOR(-(2**31))


def _generate_hash_multipliers(count: int) -> list[int]:
    """Return deterministic pseudorandom odd integers below 2**31."""
    rng = random.Random(0)
    return [int(rng.random() * 2**31) | 1 for _ in range(count)]


def _choose_band_rows(num_docs: int) -> int:
    """Choose the number of rows per LSH band from the corpus size.

    Unrelated lines share about 1% of their MinHash values; four rows suit a million documents.
    """
    return 4 + math.ceil(math.log(max(num_docs / 1e6, 1), 100))


def _get_last_shingle_start(encoded_line: Column, shingle_bytes: int) -> Column:
    return greatest(length(encoded_line) - shingle_bytes + 1, lit(1))


def _hash_shingles(line: Column, shingle_chars: int) -> Column:
    shingle_bytes = shingle_chars * _BYTES_PER_CHAR

    def compute_hashes(encoded_line: Column) -> Column:
        starts = sequence(
            lit(1),
            _get_last_shingle_start(encoded_line, shingle_bytes),
            lit(_BYTES_PER_CHAR),
        )
        return transform(
            starts,
            lambda start: xxhash64(substring(encoded_line, start, shingle_bytes)),
        )

    return let(encode(line, "UTF-32"), compute_hashes)


def _find_candidate_lines(lines: DataFrame, signatures: DataFrame) -> DataFrame:
    """Return exact duplicates and lines that share an LSH bucket; only the latter keep their text.

    Later steps identify lines by a 128-bit digest, so a 64-bit key collision cannot remove a line.
    """
    duplicate_keys = signatures.filter("is_repeated").select("key")
    candidate_keys = stage(
        find_shared_buckets(signatures).join(duplicate_keys, "key", "full")
    )
    return lines.join(candidate_keys.hint("shuffle_hash"), "key").select(
        "document",
        "line_no",
        unhex(md5("text")).alias("item"),
        when(col("buckets").isNotNull(), col("text")).alias("text"),
        "buckets",
        "crowd",
    )


def _find_lines_to_remove(candidate_lines: DataFrame, groups: DataFrame) -> DataFrame:
    """Return each document's ``line_nos`` that are not the first in their connected component."""
    occurrences = candidate_lines.select(
        "document", "line_no", lit(False).alias("stays")
    )
    first_occurrences = (
        candidate_lines.join(stage(groups), "item", "left")
        .groupBy("group", when(col("group").isNull(), col("item")))
        .agg(F.min(struct("document", "line_no")).alias("place"))
        .select("place.*", lit(True).alias("stays"))
    )
    retained_line_nos = collect_list(when(col("stays"), col("line_no")))
    return (
        occurrences.unionByName(first_occurrences)
        .groupBy(col("document").alias("key"))
        .agg(array_except(collect_set("line_no"), retained_line_nos).alias("line_nos"))
        .filter(size("line_nos") > 0)
    )


def _drop_lines(lines: Column, line_nos: Column) -> Column:
    retained_line_nos = array_except(sequence(lit(0), array_size(lines) - 1), line_nos)
    return array_join(
        transform(retained_line_nos, lambda line_no: lines[line_no]), "\n"
    )
