"""Seasonal adjustment that is robust to gaps, outliers, level shifts and changing seasonality.

The model uses monthly log changes, where a level shift is one extreme value and an outlier is
two, so shocks can be excluded without modelling their shape. Every step uses a window
partitioned by series and ordered by month, so all steps share one shuffle and, after gap
filling, one sort.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    expr,
    first,
    greatest,
    lag,
    last,
    lead,
    lit,
    log,
    percentile,
    when,
    zeroifnull,
)

from indexframe.conventions import SERIES_KEY
from indexframe.operators.series import (
    lag_one_month,
    series_window,
    get_usable_months,
    with_month_no,
)

# A change is a shock if its deviation from the expected change exceeds both this many median
# absolute deviations (MAD) of the series and the floor.
_SHOCK_DEVIATIONS, _SHOCK_FLOOR = 5, 0.02
# Estimating seasonality requires at least two years of changes and an F statistic across
# calendar months that is significant at roughly the 1% level.
_MIN_CHANGES, _MIN_F_STATISTIC = 24, 3.0
# Weights for the same calendar month 0, 1, 2 and 3 years away.
_YEAR_WEIGHTS = (4, 3, 2, 1)


def seasonally_adjust(readings: DataFrame) -> DataFrame:
    """Return every usable month with its ``seasonal_factor`` and ``adjusted_index``.

    A series that is too short or has no seasonality gets ``is_seasonal`` false and factors of 1.
    ``event`` marks an ``outlier``, which reverts the next month, or a ``level_shift``. Both are
    excluded from the seasonal estimate but remain in the adjusted index as real price movements.
    """
    changes = _with_shocks(get_usable_months(readings))
    seasonal_changes = _with_seasonal_changes(_with_detrended_changes(changes))
    return (
        _with_seasonal_factors(seasonal_changes)
        .filter("cpi_index IS NOT NULL")
        .selectExpr(
            *SERIES_KEY,
            "date_month",
            "cpi_index",
            "is_seasonal",
            "seasonal_factor",
            "cpi_index / seasonal_factor AS adjusted_index",
            "event",
        )
    )


def compute_adjustment_diagnostics(adjusted: DataFrame) -> DataFrame:
    """Compute per-series diagnostics for the output of ``seasonally_adjust``.

    ``seasonal_range`` is the maximum factor divided by the minimum. ``roughness_ratio`` is the
    ratio of adjusted to original total absolute monthly log changes, so it should be below 1.
    """
    abs_changes = {
        f"{col_name}_move": F.abs(log(col(col_name) / lag_one_month(col_name)))
        for col_name in ("cpi_index", "adjusted_index")
    }
    return (
        with_month_no(adjusted)
        .withColumns(abs_changes)
        .groupBy(*SERIES_KEY, "is_seasonal")
        .agg(
            expr("max(seasonal_factor) / min(seasonal_factor) AS seasonal_range"),
            expr("count_if(event = 'outlier') AS outliers"),
            expr("count_if(event = 'level_shift') AS level_shifts"),
            expr(
                "try_divide(sum(adjusted_index_move), sum(cpi_index_move)) AS roughness_ratio"
            ),
        )
    )


def _full_series_window() -> WindowSpec:
    return series_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def _median(values: Column | str) -> Column:
    """Return the median. Unlike ``F.median``, this works over an ordered window."""
    return percentile(values, 0.5)


def _aggregate_by_season(agg_func: Callable[[Column], Column], name: str) -> Column:
    """Aggregate a column over the rows with the same series and calendar month as the current row.

    Partitioning a window by season would add two sorts per task, one by season and one to restore
    month order, and each sort buffers its own copy of the rows.
    """
    season_aggs = (
        agg_func(expr(f"IF(season = {season}, {name}, NULL)")) for season in range(12)
    )
    return array(*(agg.over(_full_series_window()) for agg in season_aggs))[
        col("season")
    ]


def _with_shocks(usable_months: DataFrame) -> DataFrame:
    """Add rows for missing months and flag changes far from their calendar month's median."""
    months_to_next = coalesce(
        lead("month_no").over(series_window()) - col("month_no"), lit(1)
    )
    log_change = log(col("cpi_index") / lag_one_month("cpi_index"))
    threshold = f"greatest({_SHOCK_DEVIATIONS} * spread, {_SHOCK_FLOOR})"
    # With fewer than three years of data, the calendar month's median could itself be a shock.
    residual = "change - IF(years >= 3, season_median, series_median)"
    return (
        usable_months.withColumns({"span": months_to_next, "change": log_change})
        .withColumn("step", expr("explode(sequence(0, span - 1))"))
        .selectExpr(
            *SERIES_KEY,
            "date_month",
            "month_no + step AS month_no",
            "pmod(month_no + step, 12) AS season",
            "IF(step = 0, cpi_index, NULL) AS cpi_index",
            "IF(step = 0, change, NULL) AS change",
        )
        .withColumn("series_median", _median("change").over(_full_series_window()))
        .withColumn(
            "spread",
            _median(expr("abs(change - series_median)")).over(_full_series_window()),
        )
        .withColumns(
            {
                "season_median": _aggregate_by_season(_median, "change"),
                "years": _aggregate_by_season(count, "change"),
            }
        )
        .withColumn(
            "shock", expr(f"IF(abs({residual}) > {threshold}, {residual}, NULL)")
        )
        .drop("series_median", "spread", "season_median", "years")
    )


def _with_detrended_changes(changes: DataFrame) -> DataFrame:
    """Classify shocks as outliers or level shifts, and detrend the remaining changes."""
    shock = col("shock")

    def is_offset_by(adjacent_shock: Column) -> Column:
        return (
            F.abs(shock + adjacent_shock)
            < greatest(F.abs(shock), F.abs(adjacent_shock)) / 3
        )

    event = (
        when(is_offset_by(lead(shock).over(series_window())), "outlier")
        .when(is_offset_by(lag(shock).over(series_window())), None)
        .when(shock.isNotNull(), "level_shift")
    )
    non_shock_change = expr("IF(shock IS NULL, change, NULL)")
    return changes.withColumns(
        {
            "event": event,
            "swing": non_shock_change
            - avg(non_shock_change).over(_full_series_window()),
        }
    ).drop("shock")


def _with_seasonal_changes(detrended: DataFrame) -> DataFrame:
    """Test for seasonality and smooth each calendar month's detrended changes over nearby years."""
    max_offset = len(_YEAR_WEIGHTS) - 1
    year_offsets = range(-max_offset, max_offset + 1)
    terms = [
        (_YEAR_WEIGHTS[abs(offset)], f"nearby[{offset + max_offset}]")
        for offset in year_offsets
    ]
    weighted_sum = " + ".join(
        f"{weight} * coalesce({change}, 0)" for weight, change in terms
    )
    total_weight = " + ".join(
        f"nvl2({change}, {weight}, 0)" for weight, change in terms
    )
    # Missing months have placeholder rows, so a year is always twelve rows.
    nearby_changes = array(
        *(lag("swing", 12 * offset).over(series_window()) for offset in year_offsets)
    )
    is_seasonal = f"""coalesce(changes >= {_MIN_CHANGES} AND between > 1e-12
        AND between / 11 * (changes - 12) >= {_MIN_F_STATISTIC} * within, false)"""
    return (
        detrended.withColumns(
            {"nearby": nearby_changes, "usual": _aggregate_by_season(avg, "swing")}
        )
        .withColumn(
            "move", expr(f"coalesce(try_divide({weighted_sum}, {total_weight}), 0)")
        )
        .drop("nearby")
        .withColumns(
            {
                "changes": count("swing").over(_full_series_window()),
                "between": F.sum(expr("swing * usual")).over(_full_series_window()),
                "within": F.sum(expr("pow(swing - usual, 2)")).over(
                    _full_series_window()
                ),
            }
        )
        .withColumn("is_seasonal", expr(is_seasonal))
    )


def _with_seasonal_factors(seasonal_changes: DataFrame) -> DataFrame:
    """Derive factors from cumulative seasonal changes, centred to multiply to about 1 per year.

    A price that rarely changes may do so twice in the same calendar month by chance, so factors
    are kept only if they make the series smoother, including its shocks.
    """
    adjusted_change = col("change") - col("level") + lag("level").over(series_window())
    smoothness_gain = F.abs("change") - F.abs(adjusted_change)
    is_smoother = zeroifnull(F.sum("gain").over(_full_series_window())) > 0
    return (
        _subtract_yearly_mean(seasonal_changes, "move")
        .withColumn("level", F.sum("move").over(series_window()))
        .transform(_subtract_yearly_mean, "level")
        .withColumn("gain", smoothness_gain)
        .withColumn("is_seasonal", col("is_seasonal") & is_smoother)
        .withColumn("seasonal_factor", expr("IF(is_seasonal, exp(level), 1)"))
    )


def _subtract_yearly_mean(months: DataFrame, name: str) -> DataFrame:
    """Subtract a centred 12-month moving average, using the nearest full window at either end."""
    rolling_window = series_window().rowsBetween(-6, 5)
    full_window = _full_series_window()
    is_near_start = lag("month_no", 6).over(series_window()).isNull()
    is_near_end = lead("month_no", 5).over(series_window()).isNull()
    nearest_mean = when(
        is_near_start, first("mean", ignorenulls=True).over(full_window)
    ).otherwise(last("mean", ignorenulls=True).over(full_window))
    return (
        months.withColumn(
            "mean", when(~is_near_start & ~is_near_end, avg(name).over(rolling_window))
        )
        .withColumn(name, col(name) - coalesce("mean", nearest_mean))
        .drop("mean")
    )
