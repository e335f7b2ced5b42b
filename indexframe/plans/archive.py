"""Queries that maintain, export and report on the long-format archive of overlapping releases."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from indexframe.analytics import hierarchy, lineage, revisions, sketches, views
from indexframe.conventions import (
    CLASS_CODE_LENGTH,
    COMBINED_CODE,
    FOOD_CODE,
    GROUP_CODES,
    OVERALL_CODE,
)
from indexframe.jobs import consolidate
from indexframe.jobs.archive import (
    export_archive,
    export_area_reports,
    export_cross_area_report,
)
from indexframe.jobs.merge import upsert_by_load_year
from indexframe.operators import series
from indexframe.operators.sheets import READING_COLUMNS
from indexframe.sinks.files import write_parquet
from indexframe.sources.tables import (
    read_files,
    read_lookups,
    read_readings,
    read_table,
)
from indexframe.storage import new_scratch_path, stage


def upsert_current_readings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest value for each series and month into a stored table.

    The archive is merged into ``output`` in batches by load year. Conflicts are resolved by
    release date, so late-arriving data never overwrites a newer revision. An interrupted run
    resumes after its last completed batch.
    """
    output = output or new_scratch_path(spark, "current")
    return upsert_by_load_year(read_readings(spark, data_dir), output)


def consolidate_sources(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build one price history per area from the archive, downloads, cells and legacy reports.

    Each source contributes its latest value per series and month, and the first positive value in
    that source order is used. A ``min_index`` below ``max_index`` means the sources disagree.
    Unreadable inputs are listed alongside ``output/consolidated``.
    """
    output = output or new_scratch_path(spark, "consolidated")
    workbooks, reports = (
        read_files(spark, data_dir, f"{n}_files") for n in ("workbook", "report")
    )
    cells, layouts = (
        read_table(spark, data_dir, f"sheet_{n}") for n in ("cells", "layouts")
    )
    return consolidate.consolidate(
        output,
        archive=consolidate.get_archive_candidates(read_readings(spark, data_dir)),
        download=consolidate.get_download_candidates(workbooks, output),
        cells=consolidate.get_cell_candidates(cells, layouts, output),
        report=consolidate.get_report_candidates(
            reports, *read_lookups(spark, data_dir), output
        ),
    )


def export_long_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the full archive as sorted CSV and return the data read back from it.

    ``output/readings`` is partitioned by sheet type. Each reading appears once and is unchanged,
    except that empty strings become null.
    """
    return export_archive(
        read_readings(spark, data_dir), output or new_scratch_path(spark, "export")
    )


def readings_as_of(
    spark: SparkSession, data_dir: str, cut_off: datetime = datetime(2025, 10, 1)
) -> DataFrame:
    """Return a point-in-time snapshot of the archive.

    Only readings both released and loaded before ``cut_off`` are considered. Use this to check an
    old report against the data available when it was written.
    """
    return revisions.readings_as_of(read_readings(spark, data_dir), cut_off)


def revision_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the version history of every published index value.

    A new version starts whenever a release changes the index value, and is valid from
    ``valid_from`` until ``valid_to``. The table is written to ``output/history``.
    """
    history = revisions.revision_history(read_readings(spark, data_dir))
    return write_parquet(
        history, f"{output or new_scratch_path(spark, 'revisions')}/history"
    )


def revision_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how much each series' initial values were later revised.

    Revisions are in index points and cover months whose index was published at least twice.
    """
    return revisions.revision_summary(read_readings(spark, data_dir))


def revisions_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize revisions by age at first release, to show which values are still provisional.

    Returns one row per area and age in months, with the share of values later revised.
    """
    return revisions.summarize_revisions_by_age(read_readings(spark, data_dir))


def release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each release with the previous one.

    Returns counts of added, dropped and renamed series, new months and revised values for every
    release except an area's first.
    """
    return revisions.release_diff(read_readings(spark, data_dir))


def publication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the publication and ingestion lag for each month's data.

    Returns one row per area and month that has an index. Lags are in days from month end.
    """
    return revisions.publication_lag(read_readings(spark, data_dir))


def overdue_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag areas whose next release is overdue given their usual release cadence.

    Returns one row per area. ``is_overdue`` marks those whose portal or download needs checking.
    """
    return revisions.flag_overdue_releases(read_readings(spark, data_dir))


def hierarchy_level(
    spark: SparkSession,
    data_dir: str,
    prefix: str = FOOD_CODE,
    length: int = CLASS_CODE_LENGTH,
) -> DataFrame:
    """Filter all releases by code prefix and hierarchy level, defaulting to the food classes.

    Code length determines the level. Readings are deduplicated, but superseded ones are included.
    """
    divisions = series.filter_by_sheet(read_readings(spark, data_dir), "divisions")
    level_readings = series.hierarchy_level(divisions, prefix, length)
    return series.deduplicate_readings(
        level_readings, "workbook_id", "area_id", *READING_COLUMNS
    )


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every area's reported groups for the latest month in the archive.

    All areas use the same month, so an area that has not released it yet has no rows.
    """
    return views.latest_snapshot(read_readings(spark, data_dir))


def last_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest three months of each series.

    ``recency`` is 1 for a series' own latest month, even if it is years old or has no value.
    """
    return views.get_latest_per_series(read_readings(spark, data_dir))


def ranked_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the column order of both wide reports for each release.

    The two pinned labels are always included. A ranked series with a null label indicates that
    the report would be rejected.
    """
    return views.ranked_columns(
        read_readings(spark, data_dir), *read_lookups(spark, data_dir)
    )


def pivot_series(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Pivot each release's groups from long to wide format, rejecting ambiguous releases.

    Returns one row per release and month, with one column per group. Values are never aggregated:
    a release with two values for one cell is excluded and listed in ``output/refused``.
    """
    groups = series.filter_by_sheet(read_readings(spark, data_dir), "groups")
    wide = stage(
        views.pivot_releases(groups, [OVERALL_CODE, *GROUP_CODES, COMBINED_CODE])
    )
    rejected = wide.select("workbook_id", "date_month", "repeated_code").dropna()
    write_parquet(rejected, f"{output or new_scratch_path(spark, 'pivot')}/refused")
    return wide.filter("NOT is_refused").drop("repeated_code", "is_refused")


def publish_area_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each area's two wide reports over its full release history.

    Per-workbook reports cover only that workbook's months. These use the latest value for every
    month and are written to ``output/wide_groups`` and ``output/wide_foods``. Areas missing a
    pinned series are listed in ``output/refused``, and series whose code is not in the lookup are
    listed in ``output/omitted``. Returns one row per cell.
    """
    readings = read_readings(spark, data_dir)
    lookups = read_lookups(spark, data_dir)
    return export_area_reports(
        readings, *lookups, output or new_scratch_path(spark, "area-reports")
    )


def cross_area_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish one cost-of-living report for all areas, in the reference area's column order.

    The reference area is the one with the most group readings. The report is written as CSV to
    ``output/cross_area_report``.
    """
    return export_cross_area_report(
        read_readings(spark, data_dir),
        read_table(spark, data_dir, "group_labels"),
        output or new_scratch_path(spark, "report"),
    )


def current_food_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each area's labelled food price history from all its releases.

    A single workbook covers only some months, so each month comes from the latest release that
    contains it.
    """
    labels = read_table(spark, data_dir, "food_labels")
    return views.current_food_table(read_readings(spark, data_dir), labels)


def code_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each area's hierarchy from its published codes.

    If a level is missing, a code's parent is its nearest published ancestor. Footnotes and
    malformed codes are excluded.
    """
    return hierarchy.code_tree(read_readings(spark, data_dir))


def series_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track goods across code and name changes.

    For each area and division code, returns the smallest code and the number of codes that have
    been used for the same good.
    """
    return lineage.series_lineage(read_readings(spark, data_dir))


def lineage_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one continuous series for each recoded good across all its codes.

    Returns one row per lineage and month, with the code and name it was published under.
    """
    readings = read_readings(spark, data_dir)
    return lineage.build_lineage_history(readings, lineage.series_lineage(readings))


def approx_change_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of published monthly changes over the full archive.

    Returns the exact count and the 5th, 50th and 95th percentiles per sheet type and month, with a
    rank error of at most 0.2%.
    """
    return sketches.estimate_change_quantiles(read_readings(spark, data_dir))


def approx_series_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write monthly sketches and use them to estimate distinct series and releases per period.

    Returns one row per month, one per year and one for ``all``. ``estimate_coverage`` can compute
    any other period from ``output/sketches`` alone.
    """
    monthly = sketches.build_monthly_coverage_sketches(read_readings(spark, data_dir))
    stored = write_parquet(
        monthly, f"{output or new_scratch_path(spark, 'coverage')}/sketches"
    )
    return sketches.estimate_coverage(stored)
