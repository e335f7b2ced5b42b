"""K-nearest-neighbour search for every vector, without an all-pairs comparison."""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import collect_list, expr, row_number, sort_array, xxhash64

from indexframe.storage import stage

# Caps the broadcast size: 6 MB for twelve dimensions.
_MAX_CELLS = 1 << 16
# Caps the size of the distance matrix that a task holds in memory.
_MAX_MATRIX_ENTRIES = 1 << 22

_PROBES_SCHEMA = (
    "cell int, is_home boolean, radius double, ids array<bigint>, vector array<double>"
)
_HITS_SCHEMA = (
    "first_id bigint, vector array<double>, distances array<double>, ids array<bigint>"
)


def find_nearest_neighbours(
    vectors: DataFrame, k: int, radius_factor: float = 0.5
) -> DataFrame:
    """Return ``id, rank, neighbour_id, distance`` for the ``k`` nearest to each ``id, vector``.

    Centres sampled from the n vectors partition the space into about sqrt(n) Voronoi cells of
    about sqrt(n) vectors each. Each vector first searches its own cell to get a radius that bounds
    its true neighbours. It then probes every cell whose boundary is within ``radius_factor`` times
    that radius. A factor of 1 is exact. In a dozen dimensions a neighbour rarely lies directly
    across a boundary, so 0.5 gives near-perfect recall at a much lower cost.
    The returned distances are always exact Euclidean distances.
    """
    vectors = stage(vectors.select("id", "vector"))
    # Search duplicate vectors only once; the result never needs more than k + 1 of their IDs.
    duplicate_rank = row_number().over(Window.partitionBy("vector").orderBy("id"))
    points = (
        vectors.withColumn("copy_no", duplicate_rank)
        .where(f"copy_no <= {k + 1}")
        .groupBy("vector")
        .agg(sort_array(collect_list("id")).alias("ids"))
    )
    num_cells = min(math.ceil(math.sqrt(vectors.count())), _MAX_CELLS)
    sampled = (
        vectors.select("vector")
        .distinct()
        .orderBy(xxhash64("vector"), "vector")
        .take(num_cells)
    )
    centres = vectors.sparkSession.sparkContext.broadcast(
        np.array([row.vector for row in sampled])
    )

    def assign_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(
                cell=_find_k_nearest(_to_matrix(batch), centres.value, 1)[0][:, 0]
            )

    def plan_probes(cell: pd.DataFrame) -> pd.DataFrame:
        return _plan_probes(cell, centres.value, k + 1, radius_factor)

    def search_cell(probes: pd.DataFrame) -> pd.DataFrame:
        return _search_cell(probes, k + 1)

    top_hits_expr = f"slice(sort_array(flatten(collect_list(arrays_zip(distances, ids)))), 1, {k + 1})"
    nearest = (
        points.mapInPandas(
            assign_cells, "vector array<double>, ids array<bigint>, cell int"
        )
        .groupBy("cell")
        .applyInPandas(plan_probes, _PROBES_SCHEMA)
        .groupBy("cell")
        .applyInPandas(search_cell, _HITS_SCHEMA)
        .groupBy("first_id", "vector")
        .agg(expr(top_hits_expr).alias("hits"))
    )
    neighbours_expr = f"slice(filter(hits, hit -> hit.ids <> id), 1, {k})"
    return (
        vectors.join(nearest, "vector")
        .selectExpr("id", f"posexplode({neighbours_expr}) AS (offset, hit)")
        .selectExpr(
            "id",
            "offset + 1 AS rank",
            "hit.ids AS neighbour_id",
            "hit.distances AS distance",
        )
    )


def _plan_probes(
    cell: pd.DataFrame, centres: np.ndarray, k: int, radius_factor: float
) -> pd.DataFrame:
    """Pair each point in ``cell`` with every cell it must probe, including its own."""
    cell_id = cell["cell"].iloc[0]
    points = _to_matrix(cell)
    distances = _find_k_nearest(points, _expand_ids_and_vectors(cell)[1], k)[1]
    radius = (
        distances.max(axis=1) if distances.shape[1] == k else np.full(len(cell), np.inf)
    )
    directions = centres - centres[cell_id]
    norms = np.linalg.norm(directions, axis=1)
    norms[cell_id] = 1
    probes = []
    for row_indices in _split_row_indices(len(points), len(centres)):
        boundary_distances = (
            norms / 2 - (points[row_indices] - centres[cell_id]) @ directions.T / norms
        )
        boundary_distances[:, cell_id] = -np.inf
        offsets, target_cells = np.nonzero(
            boundary_distances <= radius_factor * radius[row_indices, None]
        )
        queries = cell.iloc[row_indices[offsets]]
        probes.append(
            queries.assign(
                cell=target_cells,
                is_home=target_cells == cell_id,
                radius=radius[row_indices[offsets]],
            )
        )
    return pd.concat(probes)


def _search_cell(probes: pd.DataFrame, k: int) -> pd.DataFrame:
    """Return each probe's ``k`` nearest points in a cell, if any lies within its radius."""
    ids, candidates = _expand_ids_and_vectors(probes[probes["is_home"]])
    if not len(ids):
        return pd.DataFrame()
    indices, distances = _find_k_nearest(_to_matrix(probes), candidates, k)
    hits = pd.DataFrame(
        {
            "first_id": probes["ids"].str[0],
            "vector": probes["vector"],
            "distances": list(distances),
            "ids": list(ids[indices]),
        }
    )
    return hits[probes["is_home"] | (distances.min(axis=1) <= probes["radius"])]


def _to_matrix(points: pd.DataFrame) -> np.ndarray:
    return np.array(points["vector"].tolist())


def _expand_ids_and_vectors(points: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return all point IDs and their vectors, sorted by ID for deterministic tie-breaking."""
    exploded = points.explode("ids").sort_values("ids")
    return exploded["ids"].to_numpy(np.int64), _to_matrix(exploded)


def _find_k_nearest(
    queries: np.ndarray, targets: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each query's ``k`` nearest targets and their exact distances."""
    k, origin = min(k, len(targets)), targets[0]
    shifted = targets - origin
    indices = np.empty((len(queries), k), dtype=np.int64)
    for row_indices in _split_row_indices(len(queries), len(targets)):
        scores = (shifted**2).sum(axis=1) - 2 * (
            queries[row_indices] - origin
        ) @ shifted.T
        indices[row_indices] = np.argpartition(scores, k - 1, axis=1)[:, :k]
    return indices, np.linalg.norm(queries[:, None] - targets[indices], axis=2)


def _split_row_indices(num_rows: int, num_cols: int) -> list[np.ndarray]:
    return np.array_split(
        np.arange(num_rows), math.ceil(num_rows * num_cols / _MAX_MATRIX_ENTRIES)
    )
