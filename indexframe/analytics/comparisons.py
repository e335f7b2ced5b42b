"""Comparisons between price series, within and across areas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    lead,
    row_number,
    try_divide,
    when,
    year,
)

from indexframe.conventions import (
    CODE,
    FOOD_CODE,
    GROUP_CODES,
    NAME,
    OVERALL_CODE,
    TRANSPORT_CODE,
)
from indexframe.functions.codes import (
    get_major_group,
    is_class_code,
    is_food_series,
    is_good_code,
)
from indexframe.functions.numbers import EPSILON, percent_change, snap_to_zero
from indexframe.operators.large_groups import with_ranks
from indexframe.operators.series import (
    get_current_groups,
    get_current_readings,
    exclude_series,
    lag_months,
    filter_by_sheet,
    lag_one_month,
    select_series,
    get_usable_months,
    with_month_no,
)
from indexframe.storage import stage


def top_movers(readings: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the detailed series with the largest increases and decreases per area and month."""
    details = exclude_series(filter_by_sheet(readings, "divisions"), OVERALL_CODE)
    partition_cols = ["area_id", "date_month", "direction"]
    rank_window = Window.partitionBy(*partition_cols).orderBy(
        F.abs("pct_change").desc(), CODE
    )
    return (
        get_current_readings(details, NAME, "cpi_index", "pct_change")
        .filter("pct_change <> 0")
        .withColumn("direction", expr("IF(pct_change > 0, 'up', 'down')"))
        .withColumn("mover_rank", row_number().over(rank_window))
        .filter(f"mover_rank <= {top_n}")
        .select(*partition_cols, "mover_rank", CODE, NAME, "cpi_index", "pct_change")
    )


def overshadowing_groups(readings: DataFrame, min_ratio: float = 2.0) -> DataFrame:
    """Compare each group's peak index with the highest peak of the area's other twelve groups."""
    peak_window = Window.partitionBy("area_id").orderBy(desc("peak_index"), CODE)
    preceding_max = F.max("peak_index").over(
        peak_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        get_current_groups(readings, GROUP_CODES, "cpi_index")
        .filter("cpi_index > 0")
        .groupBy("area_id", CODE)
        .agg(F.max("cpi_index").alias("peak_index"))
        .withColumn(
            "others_peak", coalesce(preceding_max, lead("peak_index").over(peak_window))
        )
        .selectExpr(
            "*",
            "peak_index / others_peak AS peak_ratio",
            f"coalesce(peak_index >= {min_ratio} * others_peak, false) AS overshadows",
        )
    )


def get_class_changes(readings: DataFrame) -> DataFrame:
    """Return the current, non-null published percent changes for class-level series."""
    classes = filter_by_sheet(readings, "divisions").filter(is_class_code(col(CODE)))
    return get_current_readings(classes, "pct_change").filter("pct_change IS NOT NULL")


def inflation_breadth(readings: DataFrame) -> DataFrame:
    """Count rising and falling classes, and compute the median and 10% trimmed mean change.

    Four-digit codes limit each area and month to 10,000 values, few enough to sort in an array.
    """
    median = "(changes[(class_count - 1) div 2] + changes[class_count div 2]) / 2"
    trimmed = "slice(changes, int(class_count div 10) + 1, int(class_count - class_count div 10 * 2))"
    trimmed_mean = (
        f"aggregate({trimmed}, 0D, (total, change) -> total + change) / size({trimmed})"
    )
    return (
        get_class_changes(readings)
        .groupBy("area_id", "date_month")
        .agg(
            expr("count(*) AS class_count"),
            expr("count_if(pct_change > 0) AS rising_count"),
            expr("count_if(pct_change < 0) AS falling_count"),
            expr("sort_array(collect_list(pct_change)) AS changes"),
        )
        .withColumns(
            {
                "median_change": snap_to_zero(expr(median)),
                "trimmed_mean_change": snap_to_zero(expr(trimmed_mean)),
            }
        )
        .drop("changes")
    )


def compute_price_change_frequency(readings: DataFrame) -> DataFrame:
    """Compute the frequency and size of item-level price changes per area, major group and year.

    A good is observed in a month if it has a usable index in both that month and the previous one.
    ``mean_move_pct`` is the mean absolute percent change, excluding months with no change.
    """
    goods = filter_by_sheet(readings, "divisions").filter(is_good_code(col(CODE)))
    index = col("cpi_index")
    previous_index = col("month_before")
    abs_change = when(
        index != previous_index, F.abs(percent_change(index, previous_index))
    )
    return (
        get_usable_months(goods)
        .withColumn("month_before", lag_one_month(index))
        .filter(previous_index.isNotNull())
        .groupBy(
            "area_id",
            get_major_group(CODE).alias("group_code"),
            year("date_month").alias("year"),
        )
        .agg(
            count("*").alias("months_observed"),
            avg((index > previous_index).cast("int")).alias("rise_share"),
            avg((index < previous_index).cast("int")).alias("fall_share"),
            avg(abs_change).alias("mean_move_pct"),
        )
    )


def food_versus_overall(readings: DataFrame) -> DataFrame:
    """Return each food index as a percentage of its area's overall index, with the YoY ratio."""
    is_overall = expr(f"sheet_kind = 'groups' AND {CODE} = '{OVERALL_CODE}'")
    overall = get_usable_months(readings.filter(is_overall)).selectExpr(
        "area_id", "date_month", "cpi_index AS overall_index"
    )
    relative_index = col("relative_index")
    return (
        get_usable_months(readings.filter(is_food_series()))
        .join(overall, ["area_id", "date_month"])
        .withColumn("relative_index", expr("100 * cpi_index / overall_index"))
        .withColumn(
            "year_ratio", try_divide(relative_index, lag_months(relative_index, 12))
        )
        .selectExpr(
            "area_id",
            f"{CODE} AS code_food",
            "date_month",
            "cpi_index AS food_index",
            "overall_index",
            "relative_index",
            "year_ratio",
        )
    )


def area_ranking(
    readings: DataFrame, codes: Sequence[str] = (OVERALL_CODE, FOOD_CODE)
) -> DataFrame:
    """Rank areas by year-over-year inflation per code and month, and add the exact median.

    Each partition spans all areas, so it may be too large to sort in one task or to fit in an
    aggregation buffer. The median is therefore computed from the middle-ranked rows.
    """
    ratios = stage(
        get_usable_months(select_series(filter_by_sheet(readings, "groups"), *codes))
        .withColumn("year_ratio", col("cpi_index") / lag_months("cpi_index", 12))
        .filter("year_ratio IS NOT NULL")
        .select(CODE, "date_month", "area_id", "year_ratio")
    )
    partition_cols = [CODE, "date_month"]
    ranked = with_ranks(
        ratios, partition_cols, "year_ratio", ["area_id"], descending=True
    )
    medians = (
        ranked.filter("position IN ((group_size + 1) div 2, (group_size + 2) div 2)")
        .groupBy(*partition_cols)
        .agg(avg("year_ratio").alias("median_ratio"))
    )
    # Safe to broadcast: there is one median per code and month, regardless of the number of areas.
    return ranked.join(broadcast(medians), partition_cols).selectExpr(
        *partition_cols,
        "area_id",
        "year_ratio",
        "bigint(first_tied) AS area_rank",
        "group_size AS area_count",
        "median_ratio",
    )


def compute_group_lead_lag(
    readings: DataFrame,
    leader_code: str = TRANSPORT_CODE,
    max_lag: int = 3,
    min_pairs: int = 12,
) -> DataFrame:
    """Correlate each group's changes with the lagged changes of ``leader_code``, per area.

    The window is partitioned by area, and each partition has at most thirteen rows per month.
    """
    is_leader = col(CODE) == leader_code
    leader_change = when(is_leader, col("pct_change"))
    lagged = array(
        *(lag_months(leader_change, lag, ["area_id"]) for lag in range(max_lag + 1))
    )
    correlation = f"""IF(
        least(max(led) - min(led), max(pct_change) - min(pct_change)) < {EPSILON},
        NULL,
        try_divide(covar_pop(led, pct_change), stddev_pop(led) * stddev_pop(pct_change)))"""
    return (
        with_month_no(
            get_current_groups(readings, [leader_code, *GROUP_CODES], "pct_change")
        )
        .filter("pct_change IS NOT NULL")
        .withColumn("lagged", lagged)
        .filter(~is_leader)
        .selectExpr("*", "posexplode(lagged) AS (lag_months, led)")
        .filter("led IS NOT NULL")
        .groupBy("area_id", col(CODE).alias("follower_code"), "lag_months")
        .agg(
            count("*").alias("pair_count"),
            snap_to_zero(expr(correlation)).alias("correlation"),
        )
        .filter(f"pair_count >= {min_pairs}")
    )
