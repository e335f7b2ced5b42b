"""Inflation contributions and core inflation per area, derived from the basket weights.

``indexes`` comes from ``get_basket_indexes`` and ``weights`` from ``fit_group_weights``, whose
``rmse`` is included in every result as ``fit_rmse``. Areas without weights produce no rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from indexframe.analytics.repairs import rescale_magnitude_outliers
from indexframe.conventions import (
    CODE,
    FOOD_CODE,
    GROUP_CODES,
    OVERALL_CODE,
    TOBACCO_CODE,
)
from indexframe.functions.numbers import percent_change, snap_to_zero
from indexframe.operators.series import (
    lag_months,
    filter_by_sheet,
    select_series,
    get_usable_months,
    with_month_no,
)
from indexframe.storage import stage


def get_basket_indexes(readings: DataFrame) -> DataFrame:
    """Return the usable group and overall indexes, with misplaced decimal points corrected.

    A single value off by a factor of ten would otherwise dominate a least-squares fit.
    """
    basket = select_series(
        filter_by_sheet(readings, "groups"), OVERALL_CODE, *GROUP_CODES
    )
    return stage(rescale_magnitude_outliers(get_usable_months(basket)))


def compute_group_contributions(indexes: DataFrame, weights: DataFrame) -> DataFrame:
    """Compute each group's percentage-point contribution to year-over-year inflation, per month.

    ``unexplained_points`` is the residual: ``overall_pct`` minus that month's contributions. It is
    large when a group's index is missing or the weights fit poorly.
    """
    month_window = Window.partitionBy("area_id", "date_month")
    is_overall = col(CODE) == OVERALL_CODE
    overall, overall_prev_year = (
        F.max(when(is_overall, col(name))).over(month_window)
        for name in ("cpi_index", "year_before")
    )
    contribution = (
        100
        * col("weight")
        * (col("cpi_index") - col("year_before"))
        / overall_prev_year
    )
    residual = col("overall_pct") - F.sum("contribution_points").over(month_window)
    return (
        indexes.withColumn("year_before", lag_months("cpi_index", 12))
        .join(
            weights.select("area_id", CODE, "weight", "rmse"), ["area_id", CODE], "left"
        )
        .select(
            "area_id",
            "date_month",
            CODE,
            "weight",
            snap_to_zero(contribution).alias("contribution_points"),
            snap_to_zero(percent_change(overall, overall_prev_year)).alias(
                "overall_pct"
            ),
            col("rmse").alias("fit_rmse"),
        )
        .filter("contribution_points IS NOT NULL")
        .withColumn("unexplained_points", snap_to_zero(residual))
    )


def compute_core_index(
    indexes: DataFrame,
    weights: DataFrame,
    excluded_codes: Sequence[str] = (FOOD_CODE, TOBACCO_CODE),
) -> DataFrame:
    """Compute the core index and its year-over-year change, omitting volatile ``excluded_codes``.

    A month is included only if all remaining groups have a usable index, since changes in basket
    composition would otherwise appear as inflation.
    """
    core_codes = [code for code in GROUP_CODES if code not in excluded_codes]
    core_index = col("core_index")
    yoy_change = percent_change(core_index, lag_months(core_index, 12, ["area_id"]))
    return (
        select_series(indexes, *core_codes)
        .join(weights.select("area_id", CODE, "weight", "rmse"), ["area_id", CODE])
        .groupBy("area_id", "date_month")
        .agg(
            expr("try_divide(sum(weight * cpi_index), sum(weight)) AS core_index"),
            F.sum("weight").alias("basket_share"),
            count("*").alias("group_count"),
            F.max("rmse").alias("fit_rmse"),
        )
        .filter((col("group_count") == len(core_codes)) & (core_index > 0))
        .transform(with_month_no)
        .withColumn("core_yoy_pct", snap_to_zero(yoy_change))
        .select(
            "area_id",
            "date_month",
            "basket_share",
            "core_index",
            "core_yoy_pct",
            "fit_rmse",
        )
    )
