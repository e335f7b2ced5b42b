"""Chain-linked overall index, computed from group indexes and official annual basket weights."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    expr,
    lead,
    lit,
    month,
    product,
    size,
    sort_array,
    struct,
    when,
    year,
    zip_with,
)

from indexframe.analytics.repairs import get_corrected_indexes
from indexframe.conventions import CODE, GROUP_CODES, OVERALL_CODE
from indexframe.operators.series import keep_max_per_key, filter_by_sheet, select_series


def build_official_baskets(weights: DataFrame) -> DataFrame:
    """Return each area's baskets with ``weights`` sorted by code and the year each is replaced.

    Uses the latest published weight for each group. A basket is valid only if all thirteen groups
    have a positive weight, and is effective from its ``basket_year`` until the next valid basket.
    """
    basket_key = ["area_id", "basket_year"]
    latest_weights = keep_max_per_key(
        select_series(weights, *GROUP_CODES),
        [*basket_key, CODE],
        ["published_at", "weight_id"],
        ["weight"],
    )
    year_window = Window.partitionBy("area_id").orderBy("basket_year")
    return (
        latest_weights.filter("weight > 0")
        .groupBy(*basket_key)
        .agg(_collect_group_values("weight").alias("weights"))
        .filter("weights IS NOT NULL")
        .withColumn("replaced_in", lead("basket_year").over(year_window))
    )


def chain_linked_index(readings: DataFrame, weights: DataFrame) -> DataFrame:
    """Chain-link the ratios of each month's basket cost to its cost in the previous December.

    A link requires a valid basket and indexes for all groups in both months. Each chain starts at
    100 in a December that has no link of its own. ``printed_index`` is the published overall index
    rebased to the same month.
    """
    year_window = Window.partitionBy("area_id").orderBy("year")
    is_december = month("date_month") == 12

    def get_previous_december(value: Column) -> Column:
        return F.max(when(is_december, value)).over(year_window.rangeBetween(-1, -1))

    def compute_basket_cost(levels_col: str) -> Column:
        weighted_levels = zip_with(
            "weights", levels_col, lambda weight, level: weight * level
        )
        return aggregate(weighted_levels, lit(0.0), lambda acc, x: acc + x)

    links = (
        get_corrected_indexes(
            select_series(
                filter_by_sheet(readings, "groups"), OVERALL_CODE, *GROUP_CODES
            )
        )
        .groupBy("area_id", "date_month", year("date_month").alias("year"))
        .agg(
            _collect_group_values("cpi_index").alias("levels"),
            F.max(when(col(CODE) == OVERALL_CODE, col("cpi_index"))).alias("overall"),
        )
        .filter("levels IS NOT NULL")
        .withColumn(
            "december", get_previous_december(struct("date_month", "levels", "overall"))
        )
        .filter("december IS NOT NULL")
        .join(build_official_baskets(weights), "area_id")
        .filter("basket_year <= year AND (replaced_in IS NULL OR year < replaced_in)")
        .withColumn(
            "link_ratio",
            compute_basket_cost("levels") / compute_basket_cost("december.levels"),
        )
    )
    chain_window = Window.partitionBy("area_id", "base.date_month").orderBy("year")
    chain_factor = product(when(is_december, col("link_ratio"))).over(
        chain_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        links.withColumn(
            "starts_chain", get_previous_december(col("link_ratio")).isNull()
        )
        .withColumn(
            "base", F.max(expr("IF(starts_chain, december, NULL)")).over(year_window)
        )
        .select(
            "area_id",
            "date_month",
            "basket_year",
            col("base.date_month").alias("base_month"),
            "link_ratio",
            (100 * coalesce(chain_factor, lit(1.0)) * col("link_ratio")).alias(
                "chained_index"
            ),
            (100 * col("overall") / col("base.overall")).alias("printed_index"),
        )
    )


def _collect_group_values(value: str) -> Column:
    """Aggregate the group values into an array sorted by code, or null if any is missing."""
    entries = collect_list(when(col(CODE).isin(*GROUP_CODES), struct(CODE, value)))
    return when(size(entries) == len(GROUP_CODES), sort_array(entries)[value])
