"""Pooled price index across all areas, using the time-product dummy method."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from indexframe.conventions import CODE, COMBINED_CODE, GROUP_CODES, OVERALL_CODE
from indexframe.operators.components import flood_fill
from indexframe.operators.series import get_current_groups


def fit_pooled_area_index(readings: DataFrame) -> DataFrame:
    """Fit ``ln(index) = area effect + month effect`` per group and return the month effects.

    Demeaning by area eliminates the area fixed effects, leaving only the month effects. Tasks
    compute partial sums of the normal equations, so the final system has one row per month
    regardless of the number of areas. The first month is the base (100). Months not connected to
    it through overlapping areas have no index.
    """
    codes = [OVERALL_CODE, *GROUP_CODES, COMBINED_CODE]
    sum_cols = ["coefficient", "target", "area_count"]
    return (
        get_current_groups(readings, codes, "cpi_index")
        .where("cpi_index > 0")
        .groupBy(CODE, "area_id")
        .agg(
            expr(
                "collect_list(struct(unix_date(date_month) AS day, cpi_index)) AS months"
            )
        )
        .selectExpr(CODE, "months.day AS days", "months.cpi_index AS levels")
        .mapInPandas(
            _partial_normal_equations,
            f"{CODE} string, day int, other_day int, coefficient double, target double, "
            "area_count bigint",
        )
        .groupBy(CODE, "day", "other_day")
        .agg(*(F.sum(col_name).alias(col_name) for col_name in sum_cols))
        .groupBy(CODE)
        .applyInPandas(
            _solve_normal_equations,
            f"{CODE} string, day int, area_count bigint, pooled_index double",
        )
        .selectExpr(
            CODE, "date_from_unix_date(day) AS date_month", "area_count", "pooled_index"
        )
    )


def _partial_normal_equations(
    batches: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    """Yield the normal equations for each batch of areas, with per-month sums on the diagonal."""
    for batch in batches:
        for code, areas in batch.groupby(CODE):
            month_counts = areas["days"].map(len).to_numpy()
            days, col_idx = np.unique(
                np.concatenate(areas["days"].tolist()), return_inverse=True
            )
            row_idx = np.repeat(np.arange(len(areas)), month_counts)
            log_levels = np.log(np.concatenate(areas["levels"].tolist()))
            demeaned = (
                log_levels - (np.bincount(row_idx, log_levels) / month_counts)[row_idx]
            )
            incidence = np.zeros((len(areas), len(days)))
            incidence[row_idx, col_idx] = 1
            area_counts = np.diag(np.bincount(col_idx))
            yield pd.DataFrame(
                {
                    CODE: code,
                    "day": np.repeat(days, len(days)),
                    "other_day": np.tile(days, len(days)),
                    "coefficient": (
                        area_counts - (incidence.T / month_counts) @ incidence
                    ).ravel(),
                    "target": np.diag(np.bincount(col_idx, demeaned)).ravel(),
                    "area_count": area_counts.ravel(),
                }
            )


def _solve_normal_equations(equations: pd.DataFrame) -> pd.DataFrame:
    months = equations[equations["day"] == equations["other_day"]].sort_values("day")
    coefficients = equations.pivot(
        index="day", columns="other_day", values="coefficient"
    )
    matrix = coefficients.fillna(0).to_numpy()
    component_ids = flood_fill(
        len(months), lambda month, candidates: matrix[month, candidates] != 0
    )
    free_idx = np.flatnonzero(component_ids == 0)[1:]
    effects = np.full(len(months), np.nan)
    effects[0] = 0
    effects[free_idx] = np.linalg.solve(
        matrix[np.ix_(free_idx, free_idx)], months["target"].to_numpy()[free_idx]
    )
    return months[[CODE, "day", "area_count"]].assign(
        pooled_index=100 * np.exp(effects)
    )
