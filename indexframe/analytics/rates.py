"""Rates, averages and rebased indexes, computed from each series' current usable months."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    last,
    lead,
    month,
    stddev_samp,
    when,
    year,
)

from indexframe.conventions import SERIES_KEY
from indexframe.functions.numbers import percent_change, snap_to_zero
from indexframe.operators.series import (
    lag_months,
    lag_one_month,
    series_window,
    get_usable_months,
)


def inflation_rates(readings: DataFrame) -> DataFrame:
    """Compute MoM, YoY and YTD inflation. A rate is null if its reference month is missing."""
    december = expr("IF(month_no % 12 = 0, struct(month_no, cpi_index), NULL)")
    preceding_window = series_window().rowsBetween(Window.unboundedPreceding, -1)
    index = col("cpi_index")
    baselines = {
        "mom_pct": col("month_before"),
        "yoy_pct": col("year_before"),
        "ytd_pct": expr(
            "IF(month_no - december.month_no <= 12, december.cpi_index, NULL)"
        ),
    }
    return (
        get_usable_months(readings)
        .withColumns(
            {
                "month_before": lag_one_month(index),
                "year_before": lag_months(index, 12),
                "december": last(december, ignorenulls=True).over(preceding_window),
            }
        )
        .select(
            *SERIES_KEY,
            "date_month",
            index,
            *(
                snap_to_zero(percent_change(index, base)).alias(name)
                for name, base in baselines.items()
            ),
            snap_to_zero(index - 100).alias("since_base_pct"),
        )
    )


def compute_base_effects(readings: DataFrame) -> DataFrame:
    """Decompose the monthly change in YoY inflation into base and current-month effects.

    ``base_points`` is how the rate would have changed with flat prices, as the monthly change from
    a year earlier drops out. ``fresh_points`` is the contribution of this month's price change.
    """
    rate = percent_change(col("cpi_index"), col("year_before"))
    rate_if_unchanged = percent_change(col("month_before"), col("year_before"))
    previous_rate = percent_change(col("month_before"), col("year_and_month_before"))
    lags = {"month_before": 1, "year_before": 12, "year_and_month_before": 13}
    return (
        get_usable_months(readings)
        .withColumns({name: lag_months("cpi_index", lag) for name, lag in lags.items()})
        .dropna(subset=list(lags))
        .select(
            *SERIES_KEY,
            "date_month",
            snap_to_zero(rate).alias("yoy_pct"),
            snap_to_zero(rate - previous_rate).alias("change_points"),
            snap_to_zero(rate_if_unchanged - previous_rate).alias("base_points"),
            snap_to_zero(rate - rate_if_unchanged).alias("fresh_points"),
        )
    )


def rebase(readings: DataFrame, base_year: int) -> DataFrame:
    """Rebase each series to average 100 in ``base_year``; null if that year is incomplete."""
    window = Window.partitionBy(*SERIES_KEY)
    base_index = when(year("date_month") == base_year, col("cpi_index"))
    base_mean = when(count(base_index).over(window) == 12, avg(base_index).over(window))
    return (
        get_usable_months(readings)
        .select(*SERIES_KEY, "date_month", "cpi_index", base_mean.alias("base_mean"))
        .withColumn("rebased_index", expr("100 * cpi_index / base_mean"))
    )


def period_averages(readings: DataFrame) -> DataFrame:
    """Compute quarterly and annual averages per series, with YoY ratios for complete periods."""
    # Part 0 is the full year. Repartition once so the aggregation and the window share a shuffle.
    periods = (
        get_usable_months(readings)
        .repartition(*SERIES_KEY)
        .selectExpr(
            "*",
            "year(date_month) AS year",
            "explode(array(0, quarter(date_month))) AS part",
        )
        .groupBy(*SERIES_KEY, "part", "year")
        .agg(expr("int(count(*)) AS month_count"), avg("cpi_index").alias("mean_index"))
        .withColumn("is_complete", expr("month_count = IF(part = 0, 12, 3)"))
    )
    complete_mean = expr("IF(is_complete, mean_index, NULL)")
    prior_year_window = (
        Window.partitionBy(*SERIES_KEY, "part").orderBy("year").rangeBetween(-1, -1)
    )
    return periods.select(
        *SERIES_KEY,
        expr("concat_ws('-Q', year, nullif(part, 0)) AS period_label"),
        "month_count",
        "mean_index",
        "is_complete",
        (complete_mean / F.max(complete_mean).over(prior_year_window)).alias(
            "year_ratio"
        ),
    )


def rolling_statistics(readings: DataFrame, window_months: int = 12) -> DataFrame:
    """Compute rolling mean, min, max and volatility by calendar month; gaps reduce the sample."""
    rolling_window = series_window().rangeBetween(1 - window_months, 0)
    return (
        get_usable_months(readings, "pct_change")
        .select(
            *SERIES_KEY,
            "date_month",
            count("*").over(rolling_window).cast("int").alias("month_count"),
            avg("cpi_index").over(rolling_window).alias("mean_index"),
            F.min("cpi_index").over(rolling_window).alias("min_index"),
            F.max("cpi_index").over(rolling_window).alias("max_index"),
            stddev_samp("pct_change").over(rolling_window).alias("volatility"),
        )
        .withColumn("volatility", snap_to_zero(col("volatility")))
    )


def fill_missing_months(readings: DataFrame) -> DataFrame:
    """Fill interior gaps in each series using both forward fill and linear interpolation."""
    return (
        get_usable_months(readings)
        .withColumns(
            {
                "next_month_no": lead("month_no").over(series_window()),
                "next_index": lead("cpi_index").over(series_window()),
            }
        )
        .withColumn("span", expr("coalesce(next_month_no - month_no, 1)"))
        .withColumn("step", expr("explode(sequence(0, span - 1))"))
        .selectExpr(
            *SERIES_KEY,
            "add_months(date_month, step) AS date_month",
            "step > 0 AS is_filled",
            "cpi_index AS carried_index",
            """cpi_index + IF(step = 0, 0, (next_index - cpi_index) * step / span)
               AS interpolated_index""",
        )
    )


def estimate_seasonal_factors(readings: DataFrame) -> DataFrame:
    """Estimate monthly seasonal factors as mean ratios to a centred 12-month moving average."""
    index = col("cpi_index")
    window = series_window()
    is_contiguous = (
        lead("month_no", 6).over(window) - F.lag("month_no", 6).over(window) == 12
    )
    endpoint_sum = F.lag(index, 6).over(window) + lead(index, 6).over(window)
    centred_mean = (
        F.sum(index).over(window.rowsBetween(-5, 5)) + endpoint_sum / 2
    ) / 12
    full_window = Window.partitionBy(*SERIES_KEY)
    return (
        get_usable_months(readings)
        .withColumn("ratio", when(is_contiguous, index / centred_mean))
        .filter("ratio IS NOT NULL")
        .groupBy(*SERIES_KEY, month("date_month").alias("month_of_year"))
        .agg(expr("int(count(*)) AS ratio_count"), avg("ratio").alias("mean_ratio"))
        .withColumns(
            {
                "seasonal_factor": col("mean_ratio")
                / avg("mean_ratio").over(full_window),
                "months_covered": count("*").over(full_window),
            }
        )
        .filter("months_covered = 12")
        .drop("mean_ratio", "months_covered")
    )
