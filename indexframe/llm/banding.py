"""Cluster similar shingle sets using LSH banding and exact Jaccard verification.

Sets with a matching band hash share a *bucket*. The groups are identical to those from an all-pairs
comparison within each bucket, but those pairs are never materialized. Members are first compared
with a bucket leader. Only those left outside the leader's group are then compared with the other
members, using a bitmap filter that has no false negatives.
"""

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_position,
    bit_count,
    ceil,
    collect_list,
    collect_set,
    concat,
    count,
    desc,
    explode,
    explode_outer,
    expr,
    greatest,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from indexframe.llm.frames import let, stage
from indexframe.llm.union_find import find, union_find

Shingler = Callable[[Column], Column]

# Skewed buckets are detected by sampling one in N keys, then salted to spread them across tasks.
_SKEW_SAMPLE_STEP = 256
_NUM_SALTS = 1024
_MAX_SALTED_BUCKETS = 10_000

# Minimum bitmap length in 64-bit words. Longer bitmaps are folded to this for a cheap prefilter.
_SHORT_BITMAP_WORDS = 16

# Sentinel value. It is no more likely to collide with a shingle hash than another shingle is.
_DIVIDER = 2**63 - 1


def find_shared_buckets(
    signatures: DataFrame, max_task_rows: int = 200_000
) -> DataFrame:
    """Return each ``key`` that shares one of its ``bands`` with another, and those ``buckets``.

    ``crowd`` is the sum of the bucket sizes, so it is highest for the text from which a cluster
    of near-duplicates derives. Buckets with more than about ``max_task_rows`` rows are salted.
    """
    bucket = F.col("bucket")
    is_skewed = bucket.isin(_estimate_skewed_buckets(signatures, max_task_rows))
    # Hash the bucket and salt into a single number so that Spark can use radix sort.
    salted_key = when(is_skewed, xxhash64(bucket, pmod(F.hash("key"), _NUM_SALTS)))
    return (
        signatures.select("key", explode_outer("bands").alias("bucket"))
        .withColumn(
            "size", count("*").over(Window.partitionBy(salted_key.otherwise(bucket)))
        )
        .withColumn("size", F.col("size") * when(is_skewed, _NUM_SALTS).otherwise(1))
        .filter("size > 1")
        .groupBy("key")
        .agg(collect_set("bucket").alias("buckets"), F.sum("size").alias("crowd"))
    )


def group_similar_items(
    items: DataFrame, shingler: Shingler, threshold: float, block_rows: int = 2048
) -> DataFrame:
    """Return each ``item`` with its ``group`` id.

    ``items`` must also contain ``text`` and the output of ``find_shared_buckets``. ``shingler``
    maps text to an array of shingle hashes. Two items have an edge if they share a bucket and the
    Jaccard similarity of their full shingle sets is at least ``threshold``. Groups are the
    connected components of that graph.
    """
    min_jaccard = Fraction(str(threshold))
    nodes = stage(
        items.orderBy(desc("crowd"), "item").select(
            monotonically_increasing_id().alias("node"), "item", "text", "buckets"
        )
    )
    members = nodes.select("node", explode("buckets").alias("bucket"))
    leaders = members.groupBy("bucket").agg(
        F.min("node").alias("other"), count("*").alias("size")
    )
    non_leaders = stage(members.join(stage(leaders), "bucket").filter("node <> other"))
    leader_pairs = non_leaders.select("node", "other").distinct()
    forest = union_find(
        _verify_candidate_pairs(leader_pairs, nodes, shingler, min_jaccard)
    )

    unresolved = _find_unresolved_members(non_leaders, forest)
    if not unresolved.isEmpty():
        bitmaps = _build_shingle_bitmaps(
            nodes.join(unresolved, "node", "semi"), shingler
        )
        pairs = _generate_candidate_pairs(
            stage(unresolved.join(bitmaps, "node")), min_jaccard, block_rows
        )
        edges = _verify_candidate_pairs(pairs, nodes, shingler, min_jaccard)
        if not edges.isEmpty():
            forest = union_find(edges.union(forest))
    return (
        find(nodes.select("item", "node"), forest, "node", "group")
        .drop("node")
        .distinct()
    )


def _estimate_skewed_buckets(signatures: DataFrame, max_rows: int) -> list[int]:
    """Estimate the largest buckets from a sample. The estimate only affects partitioning."""
    sample = signatures.filter(pmod(xxhash64("key"), _SKEW_SAMPLE_STEP) == 0)
    sizes = sample.select(explode("bands").alias("bucket")).groupBy("bucket").count()
    skewed = sizes.filter(F.col("count") * _SKEW_SAMPLE_STEP > max_rows).orderBy(
        desc("count")
    )
    return [row.bucket for row in skewed.take(_MAX_SALTED_BUCKETS)]


def _verify_candidate_pairs(
    pairs: DataFrame, nodes: DataFrame, shingler: Shingler, min_jaccard: Fraction
) -> DataFrame:
    """Keep pairs whose full shingle sets meet ``min_jaccard``, using exact integer arithmetic."""
    # One pass gives both the union size and, from the sentinel's position, the first set's size.
    merged = array_distinct(concat("one", array(lit(_DIVIDER)), "two"))
    shingled_pairs = (
        pairs.join(nodes.select("node", "text"), "node")
        .join(nodes.selectExpr("node AS other", "text AS other_text"), "other")
        .withColumns(
            {"one": shingler(F.col("text")), "two": shingler(F.col("other_text"))}
        )
        .withColumn("merged", merged)
    )
    n_union = size("merged").cast("long") - 1
    n_left = array_position("merged", _DIVIDER) - 1

    def meets_threshold(right: Column) -> Column:
        return (
            n_left + size(right) - n_union
        ) * min_jaccard.denominator >= n_union * min_jaccard.numerator

    # Array length is an upper bound on set size, so only deduplicate the second array if it passes.
    is_similar = meets_threshold(F.col("two")) & meets_threshold(array_distinct("two"))
    checked_pairs = stage(
        shingled_pairs.select("node", "other", is_similar.alias("is_link"))
    )
    return checked_pairs.filter("is_link").drop("is_link")


def _find_unresolved_members(non_leaders: DataFrame, forest: DataFrame) -> DataFrame:
    """Return the non-leader members of buckets that still have an uncompared cross-group pair."""
    with_groups = find(non_leaders.filter("size > 2"), forest, "node", "group")
    with_groups = stage(
        find(with_groups, forest, "other", "leading_group").selectExpr(
            "bucket", "size", "node", "group", "group <> leading_group AS is_outsider"
        )
    )
    unresolved_buckets = stage(
        with_groups.filter("is_outsider").select("bucket").distinct()
    )
    return stage(with_groups.join(unresolved_buckets, "bucket"))


def _build_shingle_bitmaps(nodes: DataFrame, shingler: Shingler) -> DataFrame:
    """Compute each node's shingle count and an XOR bitmap in which each shingle flips one bit.

    The Hamming distance between two bitmaps is a lower bound on the size of their sets' symmetric
    difference (Sandes et al., "Bitmap Filter: Speeding up Exact Set Similarity Joins with Bitwise
    Operations", 2020). The length is a power of two, with at least two bits per shingle.
    """
    hashes = F.col("hashes")
    n_words = F.pow(
        2, ceil(log2(greatest(size(hashes) / 32, lit(_SHORT_BITMAP_WORDS))))
    )
    # Padding is added twice so it cancels out under XOR, but ensures that empty words get a row.
    padding = sequence(lit(0), F.col("words") * 64 - 1, lit(64))
    return (
        nodes.select("node", array_distinct(shingler(F.col("text"))).alias("hashes"))
        .withColumn("words", n_words.cast("long"))
        .select(
            "node",
            "words",
            explode_outer(concat(hashes, padding, padding)).alias("hash"),
        )
        .groupBy("node", expr("shiftright(hash, 6) & (words - 1) AS word"))
        .agg(
            expr("bit_xor(shiftleft(1L, int(hash & 63))) AS bits"),
            expr("count(*) - 2 AS n"),
        )
        .groupBy("node")
        .agg(
            F.sum("n").alias("n_shingles"),
            sort_array(collect_list(struct("word", "bits")))["bits"].alias("bitmap"),
        )
        .withColumn("short", _fold_bitmap(F.col("bitmap"), lit(_SHORT_BITMAP_WORDS)))
        .join(nodes.select("node", "buckets"), "node")
    )


def _fold_bitmap(bitmap: Column, n_words: Column) -> Column:
    """XOR-fold a bitmap to ``n_words`` words, equivalent to building it at that length."""

    def fold_word(word_idx: Column) -> Column:
        indices = sequence(word_idx, size(bitmap) - 1, n_words)
        return aggregate(indices, expr("0L"), lambda acc, i: acc.bitwiseXOR(bitmap[i]))

    return transform(sequence(lit(0), n_words - 1), fold_word)


def _generate_candidate_pairs(
    members: DataFrame, min_jaccard: Fraction, block_rows: int
) -> DataFrame:
    """Return the distinct cross-group pairs that share a bucket and pass the bitmap filter.

    Each bucket is split into blocks. Members outside the leader's group are replicated to every
    block, so the blocks can be joined in separate tasks.
    """
    n_blocks = ceil(F.col("size") / block_rows)
    # Non-nullable words and floating-point sums avoid null and overflow checks for each pair.
    word_cols = {
        f"word_{i}": expr(f"coalesce(short[{i}], 0)")
        for i in range(_SHORT_BITMAP_WORDS)
    }
    members = members.withColumns(word_cols).drop("short")
    replicated = members.filter("is_outsider").withColumn(
        "block", explode(sequence(lit(0), n_blocks - 1))
    )
    salted = members.withColumn("block", pmod(xxhash64("node"), n_blocks))
    short_distance = expr(
        " + ".join(f"float(bit_count({col} ^ host_{col}))" for col in word_cols)
    )
    min_words = least(size("bitmap"), size("host_bitmap"))
    xor_bitmap = let(
        concat("bitmap", "host_bitmap"),
        lambda combined: _fold_bitmap(combined, min_words),
    )
    full_distance = aggregate(
        xor_bitmap, lit(0), lambda acc, word: acc + bit_count(word)
    )

    def is_within_bound(hamming_distance: Column) -> Column:
        total_shingles = expr("double(n_shingles) + host_n_shingles")
        scaled_bound = total_shingles * (
            min_jaccard.denominator - min_jaccard.numerator
        )
        return (
            hamming_distance.cast("double")
            * (min_jaccard.denominator + min_jaccard.numerator)
            <= scaled_bound
        )

    join_condition = (
        expr("bucket = host_bucket AND block = host_block AND `group` <> host_group")
        & expr("NOT host_is_outsider OR node > host_node")
        & is_within_bound(short_distance)
        & expr("bucket = array_min(array_intersect(buckets, host_buckets))")
    )
    # Use explode for the full check: a filter would be pushed into the join and disable its codegen.
    candidate = explode(when(is_within_bound(full_distance), array("host_node")))
    return replicated.join(
        salted.toDF(*(f"host_{name}" for name in salted.columns)), join_condition
    ).select("node", candidate.alias("other"))
