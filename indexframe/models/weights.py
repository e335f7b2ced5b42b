"""Estimate basket weights, which the workbooks omit, from the published indexes."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit, pandas_udf, posexplode

from indexframe.conventions import CODE, GROUP_CODES, OVERALL_CODE
from indexframe.models.profiles import build_complete_vectors
from indexframe.operators.series import get_current_groups


def implied_group_weights(readings: DataFrame, min_months: int = 24) -> DataFrame:
    """Fit each area's weights to its current indexes, exactly as published."""
    current_indexes = get_current_groups(
        readings, [OVERALL_CODE, *GROUP_CODES], "cpi_index"
    )
    return fit_group_weights(current_indexes.where("cpi_index > 0"), min_months)


def fit_group_weights(indexes: DataFrame, min_months: int = 24) -> DataFrame:
    """Fit per-area non-negative weights that sum to 1 and best reconstruct the overall index.

    Only months where ``indexes`` has the overall index and all groups are used. As the weights sum
    to 1, the residual is the weighted mean of the groups' deviations from the overall index.
    """
    codes = sorted([OVERALL_CODE, *GROUP_CODES])
    overall_idx = codes.index(OVERALL_CODE)

    def fit_area(levels: np.ndarray) -> tuple[np.ndarray, float]:
        matrix = levels.reshape(-1, len(codes))
        deviations = np.delete(matrix, overall_idx, axis=1) - matrix[:, [overall_idx]]
        weights = _solve_min_norm_weights(deviations)
        return weights, np.sqrt(np.mean((deviations @ weights) ** 2))

    @pandas_udf("weights array<double>, rmse double")
    def fit_batch(levels: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(fit_area, levels), columns=["weights", "rmse"])

    # An area has at most 14 rows per month, so both aggregations can share one shuffle by area.
    partitioned = indexes.repartition("area_id")
    return (
        build_complete_vectors(
            partitioned, ["area_id", "date_month"], CODE, "cpi_index", len(codes)
        )
        .groupBy("area_id")
        .agg(
            count("*").alias("month_count"),
            expr(
                "flatten(sort_array(collect_list((date_month, vector))).vector) AS levels"
            ),
        )
        .where(col("month_count") >= min_months)
        .withColumn("fit", fit_batch("levels"))
        .select("*", posexplode(lit(list(GROUP_CODES))).alias("offset", CODE))
        .selectExpr(
            "area_id", CODE, "month_count", "fit.weights[offset] AS weight", "fit.rmse"
        )
    )


def _solve_min_norm_weights(points: np.ndarray) -> np.ndarray:
    """Return the weights of the minimum-norm convex combination of the columns (Wolfe, 1976).

    Each iteration activates the column with the steepest descent. The norm strictly decreases,
    so no active set repeats and the algorithm terminates at the exact optimum.
    """
    scaled = points / (np.abs(points).max() or 1)
    weights = np.eye(points.shape[1])[np.argmin((scaled**2).sum(axis=0))]
    while True:
        current_point = scaled @ weights
        active_mask = weights > 0
        active_mask[
            np.argmin(np.where(active_mask, np.inf, current_point @ scaled))
        ] = True
        new_weights = _optimise_active_set(scaled, weights, active_mask)
        if np.linalg.norm(scaled @ new_weights) >= np.linalg.norm(current_point) * (
            1 - 1e-12
        ):
            return weights
        weights = new_weights


def _optimise_active_set(
    points: np.ndarray, weights: np.ndarray, active_mask: np.ndarray
) -> np.ndarray:
    """Minimise the norm over the active columns, dropping any whose weight would go negative."""
    while True:
        base_idx, *other_idx = np.flatnonzero(active_mask)
        target_weights = np.zeros_like(weights)
        directions = points[:, [base_idx]] - points[:, other_idx]
        target_weights[other_idx] = np.linalg.lstsq(directions, points[:, base_idx])[0]
        target_weights[base_idx] = 1 - target_weights.sum()
        negative_idx = np.flatnonzero(target_weights < 0)
        if not negative_idx.size:
            return target_weights
        step_sizes = weights[negative_idx] / (
            weights[negative_idx] - target_weights[negative_idx]
        )
        weights = np.maximum(weights + step_sizes.min() * (target_weights - weights), 0)
        active_mask[negative_idx[step_sizes.argmin()]] = False
