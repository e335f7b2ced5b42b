"""Revision analysis of published values across releases."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    datediff,
    desc,
    expr,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    struct,
)

from indexframe.conventions import CODE, NAME, SERIES_KEY
from indexframe.functions.months import month_number
from indexframe.functions.numbers import percent_change, snap_to_zero
from indexframe.operators.large_groups import (
    MAX_TASK_ROWS,
    find_large_groups,
    with_neighbour,
)
from indexframe.operators.series import (
    RELEASE_ORDER,
    get_current_readings,
    keep_max_per_key,
)
from indexframe.storage import stage

_OBSERVATION_KEY = (*SERIES_KEY, "date_month")
_RELEASE_KEY = ("area_id", "released_at", "workbook_id")
_NEW_VERSION_CONDITION = (
    "earlier IS NULL OR NOT earlier.cpi_index <=> published.cpi_index"
)

# Maximum number of areas treated as skewed. The largest key in any remaining area has a smaller
# share of all rows than that of each selected area, so it cannot dominate a stage.
_MAX_SKEWED_AREAS = 10_000
_SKEW_SAMPLE_ROWS = 100

_MAX_DAYS_IN_MONTH = 31


def readings_as_of(readings: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the current readings among those both released and loaded before ``cutoff``."""
    cutoff_literal = f"TIMESTAMP_NTZ '{cutoff.isoformat()}'"
    available_readings = readings.filter(
        f"released_at < {cutoff_literal} AND loaded_at < {cutoff_literal}"
    )
    return get_current_readings(
        available_readings, NAME, "cpi_index", "pct_change", "reading_id", "released_at"
    )


def revision_history(readings: DataFrame, busy_rows: int = MAX_TASK_ROWS) -> DataFrame:
    """Return each version of every index value with its validity interval (SCD Type 2).

    Areas without skew need a single shuffle on the observation key. An observation can be
    released or delivered any number of times, however, so if a key exceeds roughly ``busy_rows``
    rows, its area uses a plan that splits keys across tasks. Skewed areas are detected by
    sampling, which affects only the plan, not the result.
    """
    sample_fraction = min(1.0, _SKEW_SAMPLE_ROWS / busy_rows)
    skewed_keys = find_large_groups(
        readings.sample(sample_fraction, seed=0),
        _OBSERVATION_KEY,
        round(sample_fraction * busy_rows),
    )
    skewed_areas = skewed_keys.groupBy("area_id").agg(F.max("count").alias("count"))
    top_skewed_areas = skewed_areas.orderBy(desc("count")).take(_MAX_SKEWED_AREAS)
    is_skewed = col("area_id").isin([area.area_id for area in top_skewed_areas])
    versions = _build_versions(
        _get_published_values(
            readings.filter(~is_skewed).repartition(*_OBSERVATION_KEY)
        )
    )
    if top_skewed_areas:
        skewed_versions = _build_skewed_versions(
            _get_published_values(readings.filter(is_skewed)), busy_rows
        )
        versions = versions.unionByName(skewed_versions)
    return versions.selectExpr(
        *_OBSERVATION_KEY,
        "int(version_no) AS version_no",
        "published.cpi_index",
        "published.released_at AS valid_from",
        "later.released_at AS valid_to",
    )


def _get_published_values(readings: DataFrame) -> DataFrame:
    return (
        readings.groupBy(*_OBSERVATION_KEY, "released_at")
        .agg(max_by("cpi_index", "reading_id").alias("cpi_index"))
        .select(
            *_OBSERVATION_KEY, struct("released_at", "cpi_index").alias("published")
        )
    )


def _build_versions(published: DataFrame) -> DataFrame:
    version_window = Window.partitionBy(*_OBSERVATION_KEY).orderBy("published")
    return (
        published.withColumn("earlier", lag("published").over(version_window))
        .filter(_NEW_VERSION_CONDITION)
        .withColumns(
            {
                "version_no": row_number().over(version_window),
                "later": lead("published").over(version_window),
            }
        )
        .drop("earlier")
    )


def _build_skewed_versions(published: DataFrame, max_task_rows: int) -> DataFrame:
    with_adjacent_value = partial(
        with_neighbour,
        by=_OBSERVATION_KEY,
        value="published",
        max_task_rows=max_task_rows,
    )
    lagged = with_adjacent_value(stage(published), name="earlier")
    version_starts = stage(
        lagged.filter(_NEW_VERSION_CONDITION).select(published.columns)
    )
    versions = with_adjacent_value(version_starts, name="later", following=True)
    return versions.withColumnRenamed("position", "version_no")


def revision_summary(readings: DataFrame) -> DataFrame:
    """Summarise revisions from the first to the latest release per series, in index points."""
    abs_revision = F.abs("revision")
    return (
        _get_republished_readings(readings.filter("cpi_index IS NOT NULL"))
        .withColumn("revision", expr("newest.cpi_index - oldest.cpi_index"))
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("months_compared"),
            expr("count_if(revision <> 0) AS months_revised"),
            snap_to_zero(avg("revision")).alias("mean_revision"),
            snap_to_zero(avg(abs_revision)).alias("mean_abs_revision"),
            snap_to_zero(F.max(abs_revision)).alias("max_abs_revision"),
        )
    )


def summarize_revisions_by_age(readings: DataFrame) -> DataFrame:
    """Summarise revision frequency and magnitude by area and observation age at first release.

    Age is in calendar months. The result shows how many of a release's most recent months are
    provisional.
    """
    age_months = month_number("oldest.released_at") - month_number("date_month")
    latest_index = col("newest.cpi_index")
    first_index = col("oldest.cpi_index")
    return (
        _get_republished_readings(readings.filter("cpi_index > 0"))
        .groupBy("area_id", age_months.alias("age_months"))
        .agg(
            count("*").alias("figures_compared"),
            avg((latest_index != first_index).cast("int")).alias("revised_share"),
            avg(F.abs(percent_change(latest_index, first_index))).alias(
                "mean_abs_revision_pct"
            ),
        )
    )


def _get_republished_readings(readings: DataFrame) -> DataFrame:
    """Return the ``oldest`` and ``newest`` reading of each observation released more than once."""
    reading = struct(*RELEASE_ORDER, "cpi_index")
    return (
        readings.groupBy(*_OBSERVATION_KEY)
        .agg(F.min(reading).alias("oldest"), F.max(reading).alias("newest"))
        .filter("oldest.released_at < newest.released_at")
    )


def release_diff(readings: DataFrame) -> DataFrame:
    """Count changes to series, names, months and values between an area's consecutive releases.

    Months, series and values are each compared at their own grain, so only the value comparison
    needs a row per reading, and it does not carry the name column.
    """
    months = stage(readings.select(*_RELEASE_KEY, "date_month").distinct())
    release_pairs = _pair_consecutive_releases(months)
    series_cols = ["sheet_kind", CODE]
    names = keep_max_per_key(
        readings, [*_RELEASE_KEY, *series_cols], ["date_month", "reading_id"], [NAME]
    )
    changed_count_expr = "count_if(in_new AND in_old AND NOT new <=> old)"

    month_counts = _align_release_pairs(
        months, release_pairs, ["date_month"], "max(date_month)"
    ).agg(expr("count_if(NOT in_old) AS months_added"))
    series_counts = _align_release_pairs(
        names, release_pairs, series_cols, f"max({NAME})"
    ).agg(
        expr("count_if(NOT in_old) AS series_added"),
        expr("count_if(NOT in_new) AS series_dropped"),
        expr(f"{changed_count_expr} AS series_renamed"),
    )
    value_counts = _align_release_pairs(
        readings,
        release_pairs,
        [*series_cols, "date_month"],
        "max_by(cpi_index, reading_id)",
    ).agg(expr(f"{changed_count_expr} AS values_revised"))
    return (
        release_pairs.selectExpr(
            "comparison_id",
            "area_id",
            "new.workbook_id",
            "new.released_at",
            "old.workbook_id AS previous_workbook_id",
        )
        .join(series_counts, "comparison_id")
        .join(month_counts, "comparison_id")
        .join(value_counts, "comparison_id")
        .drop("comparison_id")
    )


def _pair_consecutive_releases(df: DataFrame) -> DataFrame:
    """Pair each release (``new``) with the previous one in its area (``old``) and assign an ID."""
    releases = df.selectExpr("area_id", "(released_at, workbook_id) AS new").distinct()
    pairs = with_neighbour(releases, ["area_id"], "new", "old").filter(
        "old IS NOT NULL"
    )
    return stage(pairs.withColumn("comparison_id", monotonically_increasing_id()))


def _align_release_pairs(
    df: DataFrame, release_pairs: DataFrame, key: Sequence[str], agg_expr: str
) -> GroupedData:
    """Align both sides of each release pair on ``key`` and group by ``comparison_id``.

    A release is the new side of one pair and the old side of the next, so a single aggregation
    avoids a self-join. ``in_new`` and ``in_old`` flag which sides contain the key, and ``new``
    and ``old`` hold each side's ``agg_expr`` result.
    """
    sides = release_pairs.selectExpr(
        "comparison_id",
        "area_id",
        "stack(2, true, new, false, old) AS (is_new, release)",
    ).select("comparison_id", "area_id", "is_new", "release.*")
    return (
        df.join(sides, list(_RELEASE_KEY))
        .groupBy("comparison_id", *key)
        .agg(
            expr("any(is_new) AS in_new"),
            expr("any(NOT is_new) AS in_old"),
            expr(f"{agg_expr} FILTER (WHERE is_new) AS new"),
            expr(f"{agg_expr} FILTER (WHERE NOT is_new) AS old"),
        )
        .groupBy("comparison_id")
    )


def publication_lag(readings: DataFrame) -> DataFrame:
    """Compute the days from month end to first release and first load, per area and month."""
    return (
        readings.filter("cpi_index IS NOT NULL")
        .groupBy("area_id", "date_month")
        .agg(
            F.min("released_at").alias("first_released_at"),
            F.min("loaded_at").alias("first_loaded_at"),
            expr(
                "datediff(min(released_at), last_day(date_month)) AS release_lag_days"
            ),
            expr("datediff(min(loaded_at), last_day(date_month)) AS load_lag_days"),
            count_distinct("workbook_id").alias("workbook_count"),
        )
    )


def flag_overdue_releases(
    readings: DataFrame, gap_multiplier: float = 1.5
) -> DataFrame:
    """Compute each area's release cadence and flag whether its next release is overdue.

    Days since the last release are counted up to the latest release across all areas. An area is
    overdue after ``gap_multiplier`` times its mean release gap, using a minimum gap of one month.
    Areas with a single release date have no cadence and are never flagged.
    """
    release_dates = readings.selectExpr(
        "area_id", "date(released_at) AS day"
    ).distinct()
    latest_release_date = release_dates.agg(F.max("day")).scalar()
    expected_gap = greatest("mean_gap_days", lit(_MAX_DAYS_IN_MONTH))
    is_overdue = (col("release_days") > 1) & (
        col("silent_days") > gap_multiplier * expected_gap
    )
    return (
        release_dates.groupBy("area_id")
        .agg(
            count("*").alias("release_days"),
            F.max("day").alias("last_release_day"),
            expr(
                "try_divide(datediff(max(day), min(day)), count(*) - 1) AS mean_gap_days"
            ),
        )
        .withColumn("silent_days", datediff(latest_release_date, "last_release_day"))
        .withColumn("is_overdue", is_overdue)
    )
