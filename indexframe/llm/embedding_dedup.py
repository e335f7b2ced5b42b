"""Near-duplicate detection for embeddings using p-stable locality-sensitive hashing (LSH)."""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from indexframe.llm.frames import stage, join_results
from indexframe.llm.union_find import find, union_find
from indexframe.operators.components import flood_fill

# The ratio of bucket width to distance threshold that best separates near from far pairs.
_BUCKET_WIDTH_RATIO = 4

# At this scale projections sum without rounding error, so every task computes the same buckets.
_QUANTIZATION_SCALE = 2.0**20


@dataclass(frozen=True)
class StableHashing:
    """LSH tables built from quantised Gaussian projections.

    See Datar et al., "Locality-Sensitive Hashing Scheme Based on p-Stable Distributions" (2004).
    """

    step: float
    projections: int
    tables: int
    seed: int

    @classmethod
    def tuned(
        cls,
        num_vectors: int,
        threshold: float,
        miss_chance: float,
        bucket_rows: int,
        seed: int,
    ) -> "StableHashing":
        """Choose LSH parameters for a dataset of ``num_vectors`` vectors.

        Uses enough projections to leave about ``bucket_rows`` unrelated vectors per bucket, and
        enough tables to keep the false negative rate at the threshold within ``miss_chance``.
        """
        max_distance = max(math.sqrt(2 - 2 * threshold), 0.01)
        bucket_width = _BUCKET_WIDTH_RATIO * max_distance
        p_near, p_far = (
            _compute_collision_probability(bucket_width / distance)
            for distance in (max_distance, math.sqrt(2))
        )
        num_projections = max(
            1, math.ceil(math.log(bucket_rows / max(num_vectors, 1)) / math.log(p_far))
        )
        num_tables = math.ceil(
            math.log(miss_chance) / math.log(1 - p_near**num_projections)
        )
        return cls(bucket_width, num_projections, num_tables, seed)

    def buckets(self, unit_vectors: np.ndarray, num_tables: int) -> np.ndarray:
        """Return the bucket id of each unit vector in each of the first ``num_tables`` tables."""
        shape = (self.tables, self.projections)
        rng = np.random.default_rng([self.seed, unit_vectors.shape[1]])
        offsets = rng.uniform(0, self.step, shape)[:num_tables]
        weights = rng.integers(-(2**63), 2**63, (*shape, 2))[:num_tables]
        directions = rng.standard_normal(
            (num_tables, self.projections, unit_vectors.shape[1])
        )
        projected = np.tensordot(_quantize(unit_vectors), _quantize(directions), (1, 2))
        bins = np.floor((projected + offsets) / self.step).astype(np.int64)
        return (bins * weights[..., 0] + weights[..., 1]).sum(axis=2)


def mark_similar_vectors(
    df: DataFrame,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    threshold: float = 0.9,
    miss_chance: float = 1e-3,
    block_rows: int = 1024,
    tables_per_pass: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Add ``n_links``, ``component_id`` (the smallest id in the connected component) and ``kept``.

    Vectors that share a bucket are linked if their double-precision cosine similarity is at least
    ``threshold``. Regardless of input size, a pair exactly at the threshold is missed with
    probability at most ``miss_chance``. Identical vectors are deduplicated by a 128-bit hash before
    the search. Buckets larger than ``block_rows`` are split into blocks and compared pairwise in
    separate tasks, which return counts and spanning edges rather than all pairs. Each pass shuffles
    the vectors ``tables_per_pass`` times, which bounds disk usage.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked,
    nor are vectors of different dimensions. Duplicate rows link to each other. A null id is kept
    only if its component has no other id. The three output columns overwrite any of the same name;
    all others are preserved. Empty input returns an empty DataFrame.
    """
    vector = col(vector_col)
    key = struct(xxhash64(vector), xxhash64(size(vector), vector))
    nodes_df = stage(
        df.filter(_is_finite_nonzero(vector))
        .select(key.alias("key"), vector.alias("vector"), col(id_col).alias("id"))
        .groupBy("key")
        .agg(
            F.min("id").alias("first_id"),
            count("*").alias("copies"),
            first("vector").alias("vector"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    num_vectors = nodes_df.count()
    lsh = StableHashing.tuned(
        num_vectors, threshold, miss_chance, block_rows // 4, seed
    )
    hashed_df = stage(_add_lsh_buckets(nodes_df, lsh))
    large_buckets_df = stage(
        hashed_df.select(explode("buckets").alias("bucket"))
        .groupBy("bucket")
        .agg(ceil(count("*") / block_rows).alias("blocks"))
        .filter("blocks > 1")
    )
    num_batches = math.ceil((num_vectors + 1) * tables_per_pass / block_rows)
    link_dfs = []
    for first_table in range(0, lsh.tables, tables_per_pass):
        buckets = posexplode(
            F.slice("buckets", first_table + 1, tables_per_pass)
        ).alias("at", "bucket")
        pass_df = hashed_df.select("*", buckets).withColumn(
            "table", col("at") + first_table
        )
        link_dfs.append(
            stage(
                _find_similarity_links(
                    _assign_tiles(pass_df, large_buckets_df, num_batches),
                    lsh,
                    threshold,
                )
            )
        )
    results_df = _summarize_components(nodes_df, reduce(DataFrame.union, link_dfs))

    def build_columns(result: Column) -> dict[str, Column]:
        component_id = coalesce(result["component_id"], col(id_col))
        return {
            "n_links": coalesce(result["n_links"], lit(0)),
            "component_id": component_id,
            "kept": component_id.eqNullSafe(col(id_col)),
        }

    return join_results(df, key, results_df, build_columns)


def _compute_collision_probability(width_ratio: float) -> float:
    """Return a pair's collision probability for one projection, given bucket width / distance."""
    correction = (
        math.sqrt(2 / math.pi) / width_ratio * (1 - math.exp(-(width_ratio**2) / 2))
    )
    return math.erf(width_ratio / math.sqrt(2)) - correction


def _quantize(values: np.ndarray) -> np.ndarray:
    return np.rint(values * _QUANTIZATION_SCALE) / _QUANTIZATION_SCALE


def _is_finite_nonzero(vector: Column) -> Column:
    """Check that all elements are finite and at least one is nonzero. NaN sorts above infinity."""
    max_abs = greatest(array_max(vector), -array_min(vector))
    has_null = array_contains(vector, math.nan).isNull()
    return ~has_null & (max_abs > 0) & (max_abs < math.inf)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise rows in double precision, rescaling first to avoid overflow when squaring."""
    matrix = matrix.astype(np.float64)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _add_lsh_buckets(nodes_df: DataFrame, lsh: StableHashing) -> DataFrame:
    """Add ``buckets`` for all LSH tables, and pack each vector into bytes for faster transfer."""

    @arrow_udf("packed binary, buckets array<bigint>")
    def pack_and_hash(vectors: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(vectors).to_numpy()
        results = [None] * len(vectors)
        for length in np.unique(lengths):
            indices = np.flatnonzero(lengths == length)
            matrix = vectors.take(indices).flatten().to_numpy().reshape(-1, length)
            matrix = matrix.astype(np.promote_types(matrix.dtype, np.float32))
            buckets = lsh.buckets(_normalize_rows(matrix), lsh.tables)
            for i, vector, vector_buckets in zip(indices, matrix, buckets):
                results[i] = vector.tobytes(), vector_buckets
        return pa.array(
            results, pa.struct({"packed": pa.binary(), "buckets": pa.list_(pa.int64())})
        )

    hashed_df = nodes_df.withColumns(
        {"length": size("vector"), "found": pack_and_hash("vector")}
    )
    return hashed_df.select("node", "copies", "length", "found.*")


def _assign_tiles(
    hashed_df: DataFrame, large_buckets_df: DataFrame, num_batches: int
) -> DataFrame:
    """Assign a ``tile`` to each small bucket and to each pair of blocks in a large bucket.

    Small tiles share a ``batch`` so that each Python UDF call processes about one block of rows.
    """
    num_blocks = coalesce("blocks", lit(1))
    tile = xxhash64("bucket", least("block", "partner"), greatest("block", "partner"))
    return (
        hashed_df.join(large_buckets_df, "bucket", "left")
        .withColumn("block", pmod(xxhash64("node"), num_blocks))
        .withColumn("partner", explode(sequence(lit(0), num_blocks - 1)))
        .withColumn("tile", tile)
        .withColumn(
            "batch", when(num_blocks > 1, tile).otherwise(pmod(tile, num_batches))
        )
        .drop("buckets", "at", "bucket", "blocks")
    )


def _find_similarity_links(
    tiled_df: DataFrame, lsh: StableHashing, threshold: float
) -> DataFrame:
    """Return spanning edges (``node``, ``other``) with a partial ``n_links`` count per node."""

    def compare_batch(batch: pa.Table) -> pa.Table:
        packed = b"".join(batch["packed"].to_numpy())
        shape = len(batch), batch["length"][0].as_py()
        dtype = f"<f{len(packed) // math.prod(shape)}"
        unit_vectors = _normalize_rows(np.frombuffer(packed, dtype).reshape(shape))
        node, copies, table, tile, block, partner = (
            batch[name].to_numpy()
            for name in ("node", "copies", "table", "tile", "block", "partner")
        )
        other = node.copy()
        n_links = np.zeros(len(node), np.int64)
        tile_order = np.lexsort((node, tile))
        for indices in np.split(
            tile_order, np.flatnonzero(np.diff(tile[tile_order])) + 1
        ):
            if len(indices) == 1:
                continue
            tile_vectors = unit_vectors[indices]
            adjacency = tile_vectors @ tile_vectors.T >= threshold
            np.fill_diagonal(adjacency, False)
            if not (has_link := adjacency.any(axis=1)).any():
                continue
            indices = indices[has_link]
            adjacency = adjacency[np.ix_(has_link, has_link)]
            other[indices] = node[indices[_label_components(adjacency)]]
            # Count a pair only in the tile of its two blocks, in the first table where it collides.
            adjacency &= partner[indices, None] == block[indices]
            for prior_buckets in lsh.buckets(
                unit_vectors[indices], table[indices[0]]
            ).T:
                if not adjacency.any():
                    break
                adjacency &= prior_buckets[:, None] != prior_buckets
            n_links[indices] = adjacency @ copies[indices]
        links = pa.table({"node": node, "other": other, "n_links": n_links})
        return links.filter((other != node) | (n_links > 0))

    return tiled_df.groupBy("batch", "length").applyInArrow(
        compare_batch, "node bigint, other bigint, n_links bigint"
    )


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    return flood_fill(
        len(adjacency), lambda node, candidates: adjacency[node, candidates]
    )


def _summarize_components(nodes_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Return each distinct vector's ``key``, link count (including duplicates) and component id."""
    link_counts_df = links_df.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    roots_df = stage(
        find(nodes_df.select("node", "first_id"), union_find(links_df), "node", "root")
    )
    component_ids_df = stage(
        roots_df.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    return (
        nodes_df.join(
            roots_df.join(component_ids_df, "root").select("node", "component_id"),
            "node",
        )
        .join(link_counts_df, "node", "left")
        .selectExpr(
            "key", "coalesce(n_links, 0) + copies - 1 AS n_links", "component_id"
        )
    )
