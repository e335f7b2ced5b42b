"""Filter readings by code, hierarchy level, release and recency.

Once a series is reduced to one reading per month, its size is bounded by the number of months.
All analyses therefore reduce first, with partial aggregation before the shuffle, and only then
apply a window over a series.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lag, lit, row_number, struct, when

from indexframe.conventions import CODE, RELEASE_SERIES_KEY, SERIES_KEY
from indexframe.functions.codes import is_at_level
from indexframe.functions.months import month_number
from indexframe.operators.large_groups import MAX_TASK_ROWS, find_large_groups
from indexframe.storage import stage

# Orders readings of the same series and month from oldest to newest.
RELEASE_ORDER = ("released_at", "reading_id")

# Expected occurrences in the skew sample of a reading with enough duplicates to fill a task.
_SKEW_SAMPLE_HITS = 100
_MAX_SKEWED_READINGS = 10_000


def filter_by_sheet(readings: DataFrame, sheet_kind: str) -> DataFrame:
    """Keep the readings of the ``groups`` or the ``divisions`` sheet."""
    return readings.filter(col("sheet_kind") == sheet_kind)


def select_series(readings: DataFrame, *codes: str) -> DataFrame:
    """Keep the series with exactly these codes."""
    return readings.filter(col(CODE).isin(*codes))


def exclude_series(readings: DataFrame, *codes: str) -> DataFrame:
    """Remove the series with exactly these codes."""
    return readings.filter(~col(CODE).isin(*codes))


def hierarchy_level(readings: DataFrame, prefix: str, length: int) -> DataFrame:
    """Keep one level of one branch: the codes of this length that start with ``prefix``."""
    return readings.filter(is_at_level(col(CODE), prefix, length))


def keep_max_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """For each ``key``, return the ``columns`` of the single row that sorts last by ``order``."""
    row_struct = struct(*dict.fromkeys([*order, *columns]))
    return (
        rows.groupBy(*key)
        .agg(F.max(row_struct).alias("greatest"))
        .select(*key, *(f"greatest.{name}" for name in columns))
    )


def deduplicate_readings(
    readings: DataFrame,
    *columns: str,
    order: Sequence[str] = (),
    max_task_rows: int = MAX_TASK_ROWS,
) -> DataFrame:
    """Return ``reading_id`` and ``columns``, deduplicated to one row per reading.

    Duplicates are dropped before the shuffle, as with ``dropDuplicates``. This is twice as fast
    for rows with strings, where ``dropDuplicates`` runs a sort-based aggregate over each field.

    With ``order``, the result is sorted by those columns and then ``reading_id``. The sort
    co-locates duplicates, so dropping them needs no extra shuffle. Only readings with more than
    about ``max_task_rows`` duplicates are deduplicated first, as range partitioning cannot split
    a single key.
    """
    selected = readings.select("reading_id", *columns)
    key = [*order, "reading_id"]

    def deduplicate(rows: DataFrame) -> DataFrame:
        return keep_last_n_per_group(rows, key, [lit(0)], 1).drop("recency")

    if not order:
        return deduplicate(selected)
    if skewed_ids := _estimate_skewed_reading_ids(selected, max_task_rows):
        is_skewed = col("reading_id").isin(skewed_ids).eqNullSafe(True)
        selected = selected.filter(~is_skewed).union(
            deduplicate(selected.filter(is_skewed))
        )
    return deduplicate(selected.repartitionByRange(*key)).orderBy(*key)


def get_current_readings(readings: DataFrame, *columns: str) -> DataFrame:
    """Return the ``columns`` of the latest reading per series and month, even if they are null."""
    return keep_max_per_key(
        readings, [*SERIES_KEY, "date_month"], RELEASE_ORDER, columns
    )


def get_current_groups(
    readings: DataFrame, codes: Sequence[str], *columns: str
) -> DataFrame:
    """Return the current readings of these codes on the groups sheet."""
    return get_current_readings(
        select_series(filter_by_sheet(readings, "groups"), *codes), *columns
    )


def get_usable_months(readings: DataFrame, *columns: str) -> DataFrame:
    """Return the current readings with a positive ``cpi_index``, numbered by ``month_no``.

    A missing current value never falls back to an older one.
    """
    current = get_current_readings(readings, "cpi_index", *columns)
    return with_month_no(current.filter("cpi_index > 0"))


def get_release_readings(readings: DataFrame, *columns: str) -> DataFrame:
    """Return one reading per workbook, series and month, keeping the last of any duplicates."""
    return keep_max_per_key(
        readings, [*RELEASE_SERIES_KEY, "date_month"], ["reading_id"], columns
    )


def with_month_no(readings: DataFrame) -> DataFrame:
    """Add ``month_no``, which increments by one per calendar month."""
    return readings.withColumn("month_no", month_number("date_month"))


def series_window(key: Sequence[str] = SERIES_KEY) -> WindowSpec:
    """Return a per-series window whose range frames are measured in calendar months."""
    return Window.partitionBy(*key).orderBy("month_no")


def lag_one_month(value: Column | str, key: Sequence[str] = SERIES_KEY) -> Column:
    """Return the previous calendar month's value, or null if that month is missing."""
    window = series_window(key)
    is_adjacent = lag("month_no").over(window) == expr("month_no - 1")
    return when(is_adjacent, lag(value).over(window))


def lag_months(
    value: Column | str, months: int, key: Sequence[str] = SERIES_KEY
) -> Column:
    """Return the value ``months`` calendar months earlier, or null if that month is missing."""
    return F.max(value).over(series_window(key).rangeBetween(-months, -months))


def run_start(start_flag_col: str, key: Sequence[str] = SERIES_KEY) -> Column:
    """Return the latest month, up to the current row, in which ``start_flag_col`` was true."""
    return F.max(expr(f"IF({start_flag_col}, date_month, NULL)")).over(
        series_window(key)
    )


def get_latest_month(readings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the maximum ``date_month`` of the whole table, or per group if ``by`` is given."""
    return readings.groupBy(*by).agg(F.max("date_month").alias("date_month"))


def filter_latest_month(readings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Keep the rows in the latest month of the whole table or their group, not of their series."""
    latest = get_latest_month(readings, by)
    if by:
        return readings.join(stage(latest), [*by, "date_month"], "semi")
    return readings.filter(col("date_month") == latest.scalar())


def keep_last_n_per_group(
    rows: DataFrame, by: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Keep the last ``n`` rows of each group and add ``recency``, where 1 is the last row.

    Spark applies the limit in every task before the shuffle, so large groups do not cause skew.
    """
    descending_window = Window.partitionBy(*by).orderBy(*map(desc, order))
    return rows.withColumn("recency", row_number().over(descending_window)).filter(
        f"recency <= {n}"
    )


def tail_rows(rows: DataFrame, order: Sequence[str], n: int) -> DataFrame:
    """Return the last ``n`` rows of the whole table, in ascending order."""
    return rows.orderBy(*map(desc, order)).limit(n).orderBy(*order)


def _estimate_skewed_reading_ids(readings: DataFrame, max_rows: int) -> list[int]:
    """Estimate the most duplicated IDs by sampling. This affects performance, not results."""
    fraction = min(_SKEW_SAMPLE_HITS / max_rows, 1.0)
    sampled = readings.select("reading_id").sample(fraction, seed=0)
    skewed_groups = find_large_groups(
        sampled, ["reading_id"], int(max_rows * fraction)
    ).orderBy(desc("count"))
    return [row.reading_id for row in skewed_groups.take(_MAX_SKEWED_READINGS)]
