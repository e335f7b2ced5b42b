"""Inflation metrics computed from the latest value for each series and month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import add_months, col, expr

from indexframe.analytics import (
    chaining,
    comovement,
    comparisons,
    deflation,
    episodes,
    rates,
)
from indexframe.functions.months import month_start
from indexframe.sources.tables import read_readings, read_table


def inflation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month, year-over-year and year-to-date inflation for each series.

    Returns one row per valid month. Rates are derived from the indexes rather than the published
    changes, and are null if the comparison month has no valid index.
    """
    return rates.inflation_rates(read_readings(spark, data_dir))


def base_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose changes in year-over-year inflation into current-month and base effects.

    A month is included only if the rate is available for both that month and the previous one.
    """
    return rates.compute_base_effects(read_readings(spark, data_dir))


def rebase_index(
    spark: SparkSession, data_dir: str, base_year: int = 2024
) -> DataFrame:
    """Restate every series against a newer base year.

    After rebasing, the twelve months of ``base_year`` average 100. A series missing any of them
    keeps its rows, with a null ``rebased_index``.
    """
    return rates.rebase(read_readings(spark, data_dir), base_year)


def chain_linked_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each area's chain-linked overall index from its groups and official annual weights.

    Each month is compared with the previous December using the latest basket with weights for all
    thirteen groups, and years are linked in December. ``printed_index`` is the published index on
    the same base, so a growing gap indicates an incorrect weight or total.
    """
    weights = read_table(spark, data_dir, "basket_weights")
    return chaining.chain_linked_index(read_readings(spark, data_dir), weights)


def deflate_orders(
    spark: SparkSession, data_dir: str, years_later: int = 25
) -> DataFrame:
    """Deflate each order amount to 2018 prices using its area's overall index.

    Nation 0 maps to area 1, and so on. Order dates are shifted by ``years_later`` years into the
    archive's date range. Orders with no known area, date or earlier index are kept, with nulls.
    """
    order_date = col("o_orderdate").cast("date")
    payments = (
        read_table(spark, data_dir, "orders")
        .join(
            read_table(spark, data_dir, "customer"),
            expr("o_custkey = c_custkey"),
            "left",
        )
        .select(
            "o_orderkey",
            (col("c_nationkey").cast("bigint") + 1).alias("area_id"),
            add_months(month_start(order_date), 12 * years_later).alias("date_month"),
            "o_totalprice",
        )
    )
    return deflation.deflate(payments, read_readings(spark, data_dir), "o_totalprice")


def period_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average monthly indexes by quarter and year, with a year-over-year comparison.

    Partial periods are also averaged, but ``year_ratio`` requires both periods to be complete.
    """
    return rates.period_averages(read_readings(spark, data_dir))


def rolling_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' level, range and volatility over a trailing twelve-month window.

    Volatility is the sample standard deviation of the published changes. ``month_count`` is the
    number of valid months in the window.
    """
    return rates.rolling_statistics(read_readings(spark, data_dir))


def fill_missing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the gaps in each monthly series and flag the imputed months.

    Charts and models can use either the forward-filled or the interpolated index. No rows are
    added before the first or after the last valid month.
    """
    return rates.fill_missing_months(read_readings(spark, data_dir))


def seasonal_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly seasonal factors for each series.

    Returns twelve factors averaging 1 for each series with enough history to estimate all of them.
    See ``model_seasonal_adjustment`` for time-varying seasonality.
    """
    return rates.estimate_seasonal_factors(read_readings(spark, data_dir))


def peak_and_retreat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' peak month and drawdown.

    ``share_of_peak`` is the latest index relative to the peak, and ``worst_share`` is the lowest
    ratio of the index to its running maximum.
    """
    return episodes.peak_and_retreat(read_readings(spark, data_dir))


def doubled_price_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which prices were at least twice their base-year level.

    Gaps do not end an episode. ``ended_in`` is the first month back below the threshold, or null
    if the episode is ongoing.
    """
    return episodes.find_high_price_episodes(read_readings(spark, data_dir))


def inflation_break(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the strongest change point in each series' monthly inflation.

    Splits the published changes into two segments of at least six values and returns their means.
    Every sufficiently long series has a row, so compare the means to see if the break matters.
    """
    return episodes.detect_inflation_break(read_readings(spark, data_dir))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three largest price increases and decreases per area and month.

    Series at all levels of the divisions sheet, except the overall index, are ranked by their
    published change.
    """
    return comparisons.top_movers(read_readings(spark, data_dir))


def inflation_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether an area's inflation is broad-based or concentrated in a few classes.

    Returns counts of rising and falling classes per area and month, plus two averages that are
    robust to outliers.
    """
    return comparisons.inflation_breadth(read_readings(spark, data_dir))


def price_change_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and size of item-level price changes per area, group and year.

    Rare, large changes indicate regulated prices; frequent ones indicate entrenched inflation.
    """
    return comparisons.compute_price_change_frequency(read_readings(spark, data_dir))


def food_versus_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare food prices with the overall index.

    A ``relative_index`` above 100 means that the food series has risen more since the base year
    than prices in general.
    """
    return comparisons.food_versus_overall(read_readings(spark, data_dir))


def area_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank areas by overall and food year-over-year inflation for each month.

    Rank 1 is the highest rate, and ties share a rank. Each row also has the month's exact median.
    """
    return comparisons.area_ranking(read_readings(spark, data_dir))


def group_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lagged correlations between price changes in transport and in other groups.

    Returns one correlation per area, group and lag of up to three months behind transport. Each
    requires at least twelve pairs of changes.
    """
    return comparisons.compute_group_lead_lag(read_readings(spark, data_dir))


def comovement_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each area's classes of goods by price comovement.

    Classes are linked by a correlation of 0.8 or more over at least a year. Each cluster is a
    connected component, identified by its smallest code.
    """
    return comovement.cluster_by_comovement(read_readings(spark, data_dir))
