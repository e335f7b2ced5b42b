"""Forecast each series from its drift and seasonality, and backtest against published values."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    avg,
    col,
    count,
    exp,
    explode,
    expr,
    greatest,
    least,
    lit,
    log,
    percentile,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from indexframe.conventions import SERIES_KEY
from indexframe.functions.months import month_number
from indexframe.operators.series import lag_one_month, series_window, get_usable_months

# A monthly log change is treated as a shock and excluded from the fit if its distance from the
# series' median change exceeds both this many interquartile ranges and the floor.
_SHOCK_RANGES, _SHOCK_FLOOR = 2, 0.01
# Fraction of the historical drift carried into the forecast.
_DAMPING = 0.8
# A last log level further than this from the median of the last three is a decimal point error.
_LOG_OUTLIER_THRESHOLD = 1.0
# Log levels are clamped to this magnitude so that exp() returns a positive, finite double.
_MAX_LOG_LEVEL = 700.0
_SEASONAL_PERIOD = 12


def forecast_index(
    readings: DataFrame, first_month: date, horizon: int = 6, min_months: int = 24
) -> DataFrame:
    """Forecast ``horizon`` months starting at ``first_month``, using only earlier months.

    The log index is extrapolated from its last level using a damped drift plus each calendar
    month's seasonal effect. ``naive_index`` is the last known index and ``actual_index`` is the
    value published later, if any.
    """
    start = lit(first_month.replace(day=1))
    forecast_months = array(*(add_months(start, offset) for offset in range(horizon)))
    return (
        _summarise_series(_with_regular_changes(get_usable_months(readings), start))
        .filter(col("known_months") >= max(min_months, 3))
        .withColumns(
            {
                "seasonal_share": _seasonal_shrinkage_factor(),
                "start_level": _start_level(),
            }
        )
        .withColumn("date_month", explode(forecast_months))
        .select(
            *SERIES_KEY,
            "date_month",
            exp(_log_forecast()).alias("forecast_index"),
            expr("last.cpi_index AS naive_index"),
            expr("actuals[date_month] AS actual_index"),
        )
    )


def compute_forecast_errors(forecasts: DataFrame, first_month: date) -> DataFrame:
    """Return the mean absolute log error of the model and the naive forecast at each horizon."""
    months_ahead = month_number("date_month") - month_number(lit(first_month)) + 1
    return forecasts.groupBy(months_ahead.alias("months_ahead")).agg(
        expr("count(actual_index) AS tested"),
        expr("avg(abs(ln(forecast_index / actual_index))) AS model_error"),
        expr("avg(abs(ln(naive_index / actual_index))) AS naive_error"),
    )


def _with_regular_changes(readings: DataFrame, start: Column) -> DataFrame:
    """Flag months before ``start`` as known and add their log ``change``, null for shocks."""
    log_change = when(
        col("is_known"), log(col("cpi_index") / lag_one_month("cpi_index"))
    )
    quartiles = percentile("change", [0.25, 0.5, 0.75]).over(
        Window.partitionBy(*SERIES_KEY)
    )
    q1, median, q3 = (col("quartiles")[i] for i in range(3))
    threshold = greatest(_SHOCK_RANGES * (q3 - q1), lit(_SHOCK_FLOOR))
    recent_indexes = array(
        "cpi_index", *(F.lag("cpi_index", lag).over(series_window()) for lag in (1, 2))
    )
    return (
        readings.withColumn("is_known", col("date_month") < start)
        .withColumns({"change": log_change, "recent": recent_indexes})
        .withColumn("quartiles", quartiles)
        .withColumn(
            "change", when(F.abs(col("change") - median) <= threshold, col("change"))
        )
    )


def _summarise_series(readings: DataFrame) -> DataFrame:
    """Aggregate each series into its forecast inputs and the ``actuals`` used for backtesting."""

    def aggregate_season(season_index: int) -> Column:
        change = expr(
            f"IF(month_no % {_SEASONAL_PERIOD} = {season_index}, change, NULL)"
        )
        return struct(count(change).alias("count"), avg(change).alias("mean"))

    return readings.groupBy(*SERIES_KEY).agg(
        expr("count_if(is_known) AS known_months"),
        expr("max((month_no, cpi_index, recent)) FILTER (WHERE is_known) AS last"),
        expr("count(change) AS changes"),
        expr("coalesce(avg(change), 0) AS drift"),
        expr("var_pop(change) * count(change) AS variation"),
        array(*map(aggregate_season, range(_SEASONAL_PERIOD))).alias("seasons"),
        expr("""map_from_entries(collect_list((date_month, cpi_index))
                  FILTER (WHERE NOT is_known)) AS actuals"""),
    )


def _seasonal_shrinkage_factor() -> Column:
    """Return the shrinkage factor for seasonal effects, which is zero for a non-seasonal series.

    The factor is ``1 - 1/F``, where F is the ratio of the variance between calendar months to the
    variance within them.
    """

    def add_squared_deviation(acc: Column, season: Column) -> Column:
        return acc + zeroifnull(season["count"] * (season["mean"] - col("drift")) ** 2)

    between_sum_squares = aggregate("seasons", lit(0.0), add_squared_deviation)
    within_variance = try_divide(
        col("variation") - between_sum_squares, col("changes") - _SEASONAL_PERIOD
    )
    factor = 1 - try_divide(
        within_variance, between_sum_squares / (_SEASONAL_PERIOD - 1)
    )
    return when((col("changes") > _SEASONAL_PERIOD) & (factor > 0), factor).otherwise(
        0.0
    )


def _start_level() -> Column:
    last = log("last.cpi_index")
    median = log(sort_array("last.recent")[1])
    return when(F.abs(last - median) > _LOG_OUTLIER_THRESHOLD, median).otherwise(last)


def _log_forecast() -> Column:
    """Extrapolate the log level from the series' last known month to ``date_month``."""

    def advance_month(level: Column, month_no: Column) -> Column:
        seasonal_effect = zeroifnull(
            col("seasons")[month_no % _SEASONAL_PERIOD]["mean"] - col("drift")
        )
        return level + _DAMPING * col("drift") + col("seasonal_share") * seasonal_effect

    months = sequence(col("last.month_no") + 1, month_number("date_month"))
    level = aggregate(months, col("start_level"), advance_month)
    return greatest(lit(-_MAX_LOG_LEVEL), least(level, lit(_MAX_LOG_LEVEL)))
