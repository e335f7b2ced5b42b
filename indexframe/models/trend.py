"""Hodrick-Prescott trend estimation for each series, with support for missing months."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, pandas_udf

from indexframe.conventions import SERIES_KEY
from indexframe.operators.series import get_usable_months

MONTHLY_SMOOTHING = 14_400.0


def smooth_trend(
    readings: DataFrame, smoothing: float = MONTHLY_SMOOTHING, min_months: int = 12
) -> DataFrame:
    """Fit a trend to the log index for every month from a series' first to last usable month.

    Months without a usable index have zero weight in the fit but still get a trend value.
    """

    @pandas_udf("array<double>")
    def compute_trend(levels: pd.Series) -> pd.Series:
        trends = []
        for _, same_length_batch in levels.groupby(levels.map(len)):
            log_trends = _hodrick_prescott(
                np.log(np.column_stack(same_length_batch.tolist())), smoothing
            )
            trends.append(
                pd.Series(
                    list(np.exp(log_trends.T, order="C")), same_length_batch.index
                )
            )
        return pd.concat(trends).sort_index()

    levels_expr = (
        "transform(sequence(first_no, last_no), month_no -> by_month[month_no])"
    )
    return (
        get_usable_months(readings)
        .groupBy(*SERIES_KEY)
        .agg(
            F.min("date_month").alias("first_month"),
            F.min("month_no").alias("first_no"),
            F.max("month_no").alias("last_no"),
            expr("map_from_entries(collect_list((month_no, cpi_index))) AS by_month"),
        )
        .where(f"size(by_month) >= {max(min_months, 3)}")
        .select(*SERIES_KEY, "first_month", expr(levels_expr).alias("levels"))
        .withColumn("trend", compute_trend("levels"))
        .selectExpr("*", "posexplode_outer(levels) AS (offset, cpi_index)")
        .selectExpr(
            *SERIES_KEY,
            "add_months(first_month, offset) AS date_month",
            "cpi_index",
            "trend[offset] AS trend_index",
            "try_divide(cpi_index, trend[offset]) AS trend_ratio",
        )
    )


def _hodrick_prescott(values: np.ndarray, smoothing: float) -> np.ndarray:
    """Solve ``(W + smoothing * D'D) trend = W values`` for all columns at once.

    ``W`` marks the observed months and ``D`` is the second-difference operator. The matrix is
    symmetric and pentadiagonal, so Gaussian elimination takes linear time.
    """
    num_months = len(values)
    means = np.nanmean(values, axis=0)
    penalties = np.full(num_months - 2, smoothing)

    def build_band(stencil: list[int]) -> np.ndarray:
        entries = np.convolve(penalties, stencil)
        return np.outer(
            np.pad(entries, (0, num_months + 2 - len(entries))), np.ones_like(means)
        )

    diagonal = build_band([1, 4, 1])
    off_diag1 = build_band([-2, -2])
    off_diag2 = build_band([1])
    diagonal[:num_months] += ~np.isnan(values)
    trend = np.pad(np.nan_to_num(values - means), ((0, 2), (0, 0)))
    for t in range(num_months):
        factor1 = off_diag1[t] / diagonal[t]
        factor2 = off_diag2[t] / diagonal[t]
        diagonal[t + 1] -= factor1 * off_diag1[t]
        diagonal[t + 2] -= factor2 * off_diag2[t]
        off_diag1[t + 1] -= factor1 * off_diag2[t]
        trend[t + 1] -= factor1 * trend[t]
        trend[t + 2] -= factor2 * trend[t]
    for t in reversed(range(num_months)):
        trend[t] = (
            trend[t] - off_diag1[t] * trend[t + 1] - off_diag2[t] * trend[t + 2]
        ) / diagonal[t]
    return trend[:num_months] + means
