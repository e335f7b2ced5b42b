"""Time series event detection: gaps, unchanged spells, outliers, peaks and structural breaks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    expr,
    lag,
    lead,
    lit,
    log,
    max_by,
    median,
    min_by,
    row_number,
    try_divide,
)

from indexframe.conventions import SERIES_KEY
from indexframe.functions.numbers import EPSILON, snap_to_zero
from indexframe.operators.series import (
    get_current_readings,
    lag_one_month,
    run_start,
    series_window,
    get_usable_months,
    with_month_no,
)

# The median absolute deviation of a standard normal variable.
NORMAL_MAD = 0.6745


def series_gaps(readings: DataFrame) -> DataFrame:
    """Find gaps with no usable index, and count the months in each gap that have no row at all."""
    window = series_window()
    return (
        with_month_no(get_current_readings(readings, "cpi_index"))
        .withColumn("listed_no", row_number().over(window))
        .filter("cpi_index > 0")
        .withColumns(
            {
                "month_count": col("month_no") - lag("month_no").over(window) - 1,
                "listed_months": col("listed_no") - lag("listed_no").over(window) - 1,
            }
        )
        .filter("month_count > 0")
        .selectExpr(
            *SERIES_KEY,
            "add_months(date_month, -month_count) AS gap_start",
            "add_months(date_month, -1) AS gap_end",
            "month_count",
            "month_count - listed_months AS unlisted_months",
        )
    )


def find_unchanged_spells(readings: DataFrame, min_months: int = 6) -> DataFrame:
    """Find runs of consecutive months with exactly the same index."""
    return (
        get_usable_months(readings)
        .withColumns(
            {
                "has_moved": ~lag_one_month("cpi_index").eqNullSafe(col("cpi_index")),
                "is_last": lead("month_no").over(series_window()).isNull(),
            }
        )
        .withColumn("spell_start", run_start("has_moved"))
        .filter(col("date_month") >= add_months("spell_start", min_months - 1))
        .groupBy(*SERIES_KEY, "spell_start")
        .agg(
            F.max("date_month").alias("spell_end"),
            expr(f"int(count(*)) + {min_months - 1} AS month_count"),
            F.max("cpi_index").alias("cpi_index"),
            F.max("is_last").alias("is_ongoing"),
        )
    )


def find_price_outliers(
    readings: DataFrame, min_score: float = 3.5, min_changes: int = 12
) -> DataFrame:
    """Find outliers in monthly log changes by modified z-score, which is robust to masking."""
    window = Window.partitionBy(*SERIES_KEY)
    return (
        get_usable_months(readings)
        .withColumn("log_change", log(col("cpi_index") / lag_one_month("cpi_index")))
        .filter("log_change IS NOT NULL")
        .withColumn("deviation", col("log_change") - median("log_change").over(window))
        .withColumns(
            {
                "mad": median(F.abs("deviation")).over(window),
                "changes": count("*").over(window),
            }
        )
        .withColumn("score", try_divide(NORMAL_MAD * col("deviation"), "mad"))
        .filter(
            f"changes >= {min_changes} AND mad >= {EPSILON} AND abs(score) > {min_score}"
        )
        .select(*SERIES_KEY, "date_month", "cpi_index", "log_change", "score")
    )


def peak_and_retreat(readings: DataFrame) -> DataFrame:
    """Return each series' peak and its index-to-peak ratio, both latest and at maximum drawdown."""
    return (
        get_usable_months(readings)
        .withColumn("peak_so_far", F.max("cpi_index").over(series_window()))
        .groupBy(*SERIES_KEY)
        .agg(
            expr("max_by(date_month, (cpi_index, -month_no)) AS peak_month"),
            expr("max(cpi_index) AS peak_index"),
            expr("max(date_month) AS latest_month"),
            expr("max_by(cpi_index, month_no) AS latest_index"),
            expr("max_by(cpi_index, month_no) / max(cpi_index) AS share_of_peak"),
            expr("min(cpi_index / peak_so_far) AS worst_share"),
        )
    )


def find_high_price_episodes(
    readings: DataFrame, threshold: float = 200.0
) -> DataFrame:
    """Find runs of usable months with an index at or above ``threshold``. Gaps do not end a run."""
    window = series_window()
    return (
        get_usable_months(readings)
        .withColumns(
            {
                "has_risen": coalesce(
                    lag("cpi_index").over(window) < threshold, lit(True)
                ),
                "next_month": lead("date_month").over(window),
            }
        )
        .filter(col("cpi_index") >= threshold)
        .withColumn("episode_start", run_start("has_risen"))
        .groupBy(*SERIES_KEY, "episode_start")
        .agg(
            F.max("date_month").alias("episode_end"),
            expr("int(count(*)) AS month_count"),
            F.max("cpi_index").alias("peak_index"),
            max_by("next_month", "date_month").alias("ended_in"),
        )
    )


def detect_inflation_break(readings: DataFrame, min_segment_size: int = 6) -> DataFrame:
    """Find the best-fitting single change point in the mean of each series' published changes.

    Cumulative sums score all candidate splits in one pass. Ties within floating-point tolerance
    resolve to the earliest split.
    """
    window = Window.partitionBy(*SERIES_KEY)
    preceding_window = window.orderBy("date_month").rowsBetween(
        Window.unboundedPreceding, -1
    )
    full_window = preceding_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        get_current_readings(readings, "pct_change")
        .filter("pct_change IS NOT NULL")
        .withColumns(
            {
                "count_before": count("*").over(preceding_window),
                "sum_before": F.sum("pct_change").over(preceding_window),
                "change_count": count("*").over(full_window),
                "total": F.sum("pct_change").over(full_window),
            }
        )
        .withColumn("count_after", expr("change_count - count_before"))
        .filter(f"least(count_before, count_after) >= {min_segment_size}")
        .selectExpr(
            "*",
            "sum_before / count_before AS mean_before",
            "(total - sum_before) / count_after AS mean_after",
            "count_before * count_after / change_count * pow(mean_after - mean_before, 2) AS gain",
        )
        .withColumn("best_gain", F.max("gain").over(window))
        .filter(f"gain >= best_gain - {EPSILON} * (1 + best_gain)")
        .groupBy(*SERIES_KEY)
        .agg(
            F.min("date_month").alias("break_month"),
            snap_to_zero(min_by("mean_before", "date_month")).alias("mean_before"),
            snap_to_zero(min_by("mean_after", "date_month")).alias("mean_after"),
            F.max("change_count").alias("change_count"),
        )
    )
