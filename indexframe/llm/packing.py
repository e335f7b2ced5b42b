"""Pack document pieces into fixed-capacity sequences using bulk-synchronous best-fit bin packing.

A gap is the remaining capacity of a sequence. Each iteration range-sorts the pending pieces and all
gaps by descending size, then assigns each piece to the smallest unclaimed gap that fits it. The
gaps are then updated, and unmatched pieces carry over to the next iteration. Between iterations,
only two histograms of at most ``capacity`` entries each are collected to the driver.
"""

import math
from collections import Counter
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_repeat,
    col,
    collect_list,
    concat,
    desc,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from indexframe.llm.frames import stage, join_results, with_running_totals


def pack_pieces(
    pieces: DataFrame, capacity: int, *, length_col: str = "length"
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, packing contiguously from 0.

    A new sequence is created only when the pending pieces provably cannot fit into the existing
    gaps. Duplicate rows are separate pieces, and pieces of equal length are interchangeable.
    A piece whose length is null or not between 1 and ``capacity`` gets nulls. The two output
    columns overwrite existing columns of the same name; all other columns pass through. Empty input
    returns an empty DataFrame.
    """
    spark = pieces.sparkSession
    keyed_pieces = stage(
        pieces.select(
            struct("*").alias("row"),
            col(length_col).cast("long").alias("size"),
            monotonically_increasing_id().alias("key"),
        )
    )
    pending = keyed_pieces.filter(col("size").between(1, capacity)).select(
        "key", "size"
    )
    gaps = spark.createDataFrame([], "sequence_id bigint, size bigint").limit(0)
    placements = [pending.limit(0).withColumn("sequence_id", lit(None).cast("long"))]
    num_sequences = 0
    while True:
        length_counts, gap_counts = _collect_size_histograms(pending, gaps)
        if not length_counts:
            break
        num_new_sequences = compute_min_new_sequences(
            length_counts, gap_counts, capacity
        )
        new_sequences = spark.range(
            num_sequences, num_sequences + num_new_sequences
        ).select("id", lit(capacity).cast("long"))
        gaps = gaps.filter(col("size") >= min(length_counts)).union(new_sequences)
        num_sequences += num_new_sequences
        gap_counts[capacity] += num_new_sequences
        matches = stage(
            _match_pieces_to_slots(
                pending,
                _split_gaps_into_slots(
                    gaps,
                    max(length_counts),
                    _compute_slots_per_gap(length_counts, gap_counts),
                ),
            )
        )
        placements.append(matches.filter("sequence_id IS NOT NULL"))
        pending = matches.filter("sequence_id IS NULL").drop("sequence_id")
        gaps = stage(_compute_remaining_gaps(gaps, placements[-1]))
    return _join_placements(keyed_pieces, reduce(DataFrame.unionByName, placements))


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per sequence with its ``ids`` and piece ``lengths``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed_pieces.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def compute_min_new_sequences(
    length_counts: Counter, gap_counts: Counter, capacity: int
) -> int:
    """Return a lower bound on the number of new sequences needed to place all pieces.

    For each length, all pieces at least that long must fit, by count and by total size, into the
    gaps at least that large plus the new sequences.
    """
    gap_sizes = np.array(list(gap_counts), np.int64)
    counts = np.array(list(gap_counts.values()), np.int64)
    lower_bound = num_pieces = total_size = 0
    for length in sorted(length_counts, reverse=True):
        num_pieces += length_counts[length]
        total_size += length_counts[length] * length
        count_bound = (num_pieces - (gap_sizes // length) @ counts) / (
            capacity // length
        )
        size_bound = (
            total_size - (gap_sizes * (gap_sizes >= length)) @ counts
        ) / capacity
        lower_bound = max(lower_bound, math.ceil(count_bound), math.ceil(size_bound))
    return lower_bound


def _collect_size_histograms(
    pending: DataFrame, gaps: DataFrame
) -> tuple[Counter, Counter]:
    sizes = pending.selectExpr("false AS is_gap", "size").union(
        gaps.selectExpr("true", "size")
    )
    length_counts, gap_counts = Counter(), Counter()
    for is_gap, size, count in sizes.groupBy("is_gap", "size").count().collect():
        (gap_counts if is_gap else length_counts)[size] = count
    return length_counts, gap_counts


def _compute_slots_per_gap(length_counts: Counter, gap_counts: Counter) -> int:
    """Return a per-gap slot limit large enough to give every piece a slot, if possible."""
    max_length, max_slots = max(length_counts), 1
    while max_slots < max(gap_counts) // max_length and length_counts.total() > sum(
        min(size // max_length, max_slots) * count for size, count in gap_counts.items()
    ):
        max_slots *= 2
    return max_slots


def _split_gaps_into_slots(
    gaps: DataFrame, max_length: int, max_slots: int
) -> DataFrame:
    """Split gaps that fit the longest piece several times, so they can fill in one iteration."""
    num_slots = greatest(least(floor(col("size") / max_length), lit(max_slots)), lit(1))
    slot_sizes = array_append(
        array_repeat(lit(max_length).cast("long"), (num_slots - 1).cast("int")),
        col("size") - (num_slots - 1) * max_length,
    )
    return gaps.select("sequence_id", explode(slot_sizes).alias("size"))


def _match_pieces_to_slots(pending: DataFrame, slots: DataFrame) -> DataFrame:
    """Assign each piece the ``sequence_id`` of its best-fit free slot, or null if there is none.

    This is bracket matching over the sorted entries: a slot opens a bracket and a piece closes one.
    The running depth ranks pieces that compete for the same slots, and each piece matches the
    previous entry at its depth. Each depth is crossed at most twice per size, which bounds the
    window partition size.
    """
    entries = pending.selectExpr("key", "size", "-1 AS step").union(
        slots.selectExpr("sequence_id", "size", "1")
    )
    sort_order = [desc("size"), desc("step"), "key"]
    depth_window = Window.partitionBy(col("depth") - least("step", lit(0))).orderBy(
        *sort_order
    )
    return (
        with_running_totals(entries, sort_order, depth=col("step"))
        .withColumn("sequence_id", lag("key").over(depth_window))
        .filter("step < 0")
        .select("key", "size", "sequence_id")
    )


def _compute_remaining_gaps(gaps: DataFrame, placements: DataFrame) -> DataFrame:
    size_deltas = gaps.union(placements.select("sequence_id", -col("size")))
    return (
        size_deltas.groupBy("sequence_id")
        .agg(F.sum("size").alias("size"))
        .filter("size > 0")
    )


def _join_placements(keyed_pieces: DataFrame, placements: DataFrame) -> DataFrame:
    sequence_window = Window.partitionBy("sequence_id").orderBy(desc("size"), "key")
    piece_offsets = placements.withColumn(
        "offset", F.sum("size").over(sequence_window) - col("size")
    )
    packed_pieces = join_results(
        keyed_pieces,
        col("key"),
        piece_offsets.drop("size"),
        lambda placement: {
            "row": col("row")
            .withField("sequence_id", placement["sequence_id"])
            .withField("offset", placement["offset"])
        },
    )
    return packed_pieces.select("row.*")
