"""Clustering of classes of goods by the correlation of their price changes."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from indexframe.analytics.comparisons import get_class_changes
from indexframe.conventions import CLASS_CODE_LENGTH, CODE
from indexframe.functions.months import month_number
from indexframe.functions.numbers import EPSILON
from indexframe.operators.components import flood_fill

_CLUSTER_SCHEMA = (
    f"area_id bigint, {CODE} string, cluster_code string, cluster_size bigint"
)

# Generous bound on the rounding error of a one-pass sum of products, relative to its terms' size.
_ROUNDING_TOLERANCE = 1e-6


def cluster_by_comovement(
    readings: DataFrame, min_correlation: float = 0.8, min_months: int = 12
) -> DataFrame:
    """Find connected components of each area's classes, linked by correlated monthly changes.

    Regardless of the number of releases and goods, an area has fewer than 10,000 classes, each
    with one current value per month. Each area therefore fits in a small matrix, which avoids
    materializing a row per pair of codes.
    """

    def cluster_area(changes: pa.Table) -> pa.Table:
        numeric_codes, row_idx = np.unique(
            changes["number"].to_numpy(), return_inverse=True
        )
        months, col_idx = np.unique(changes["month_no"].to_numpy(), return_inverse=True)
        matrix = np.full((len(numeric_codes), len(months)), np.nan)
        matrix[row_idx, col_idx] = changes["pct_change"].to_numpy()
        roots = flood_fill(
            len(numeric_codes),
            _make_link_predicate(matrix, min_correlation, min_months),
        )
        codes = pa.array([f"{code:0{CLASS_CODE_LENGTH}d}" for code in numeric_codes])
        return pa.table(
            {
                "area_id": pa.repeat(changes["area_id"][0], len(codes)),
                CODE: codes,
                "cluster_code": codes.take(roots),
                "cluster_size": np.bincount(roots)[roots],
            }
        )

    return (
        get_class_changes(readings)
        .select(
            "area_id",
            col(CODE).cast("smallint").alias("number"),
            month_number("date_month").alias("month_no"),
            "pct_change",
        )
        .groupBy("area_id")
        .applyInArrow(cluster_area, _CLUSTER_SCHEMA)
    )


def _make_link_predicate(
    matrix: np.ndarray, min_correlation: float, min_months: int
) -> Callable[[int, np.ndarray], np.ndarray]:
    """Return a predicate that flags which candidate rows are linked to a given row.

    Matrix products act as a fast prefilter that eliminates most candidates. They lose precision,
    so correlations for the remaining rows are recomputed exactly.
    """
    observed = (~np.isnan(matrix)).astype(float)
    values = np.nan_to_num(matrix)
    squares = values**2

    def compute_link_mask(row: int, candidates: np.ndarray) -> np.ndarray:
        count, sum_x, sum_sq_x = (
            np.stack([observed[row], values[row], squares[row]]) @ observed.T
        )
        sum_y = values @ observed[row]
        sum_sq_y = squares @ observed[row]
        covariance = count * (values @ values[row]) - sum_x * sum_y
        variance_product = (count * sum_sq_x - sum_x**2) * (count * sum_sq_y - sum_y**2)
        tolerance = _ROUNDING_TOLERANCE * count * np.sqrt(sum_sq_x * sum_sq_y)
        is_weak = covariance + tolerance < min_correlation * np.sqrt(
            variance_product.clip(0)
        )
        is_linked = ((count >= min_months) & ~is_weak)[candidates]
        correlations = _compute_correlations(matrix[row], matrix[candidates[is_linked]])
        is_linked[is_linked] = correlations >= min_correlation
        return is_linked

    return compute_link_mask


def _compute_correlations(series: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Correlate a series with each candidate over overlapping months; NaN if either is constant."""
    pairs = np.stack(np.broadcast_arrays(series, candidates))
    mask = ~np.isnan(pairs).any(axis=0)
    ranges = pairs.max(2, where=mask, initial=-np.inf) - pairs.min(
        2, where=mask, initial=np.inf
    )
    centred = np.where(mask, pairs - pairs.mean(2, where=mask, keepdims=True), 0.0)
    scale = np.sqrt((centred**2).sum(axis=2)).prod(axis=0)
    return centred.prod(axis=0).sum(axis=1) / np.where(
        ranges.min(axis=0) >= EPSILON, scale, np.nan
    )
