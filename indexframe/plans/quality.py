"""Data quality checks on the archive: duplicate keys, missing labels and invalid values."""

from pyspark.sql import DataFrame, SparkSession

from indexframe.analytics import (
    comparisons,
    episodes,
    label_checks,
    release_checks,
    repairs,
)
from indexframe.sources.tables import read_lookups, read_readings


def overshadowing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups whose extreme values would dominate an area's report.

    ``overshadows`` is true if a group's peak is at least twice that of every other group. Such a
    group is a candidate for the report's unranked codes.
    """
    return comparisons.overshadowing_groups(read_readings(spark, data_dir))


def repeated_reading_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (code, month) keys within a release that would fail its wide report.

    Redelivered copies of a reading are ignored. ``values_agree`` distinguishes harmless duplicates
    from conflicting values.
    """
    return release_checks.find_duplicate_keys(read_readings(spark, data_dir))


def unmatched_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the codes and names with no match in the label lookups.

    ``reason`` indicates whether the code is unknown or only its name differs. Use the counts to
    prioritize fixes.
    """
    readings = read_readings(spark, data_dir)
    return label_checks.find_unmatched_labels(readings, *read_lookups(spark, data_dir))


def suggest_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest lookup entry for each unlabelled name.

    Matching uses edit distance, ignoring case and whitespace, with a maximum distance of five.
    """
    readings = read_readings(spark, data_dir)
    return label_checks.suggest_labels(readings, *read_lookups(spark, data_dir))


def shared_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names shared by multiple codes within a release.

    A summary keyed by name includes only ``shown_code`` and silently drops ``hidden_codes``.
    """
    return release_checks.shared_names(read_readings(spark, data_dir))


def cross_sheet_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that codes present on both sheets of a release have the same values.

    For each release and shared code, returns the maximum difference and counts of months that were
    compared, appear on only one sheet or differ.
    """
    return release_checks.cross_sheet_check(read_readings(spark, data_dir))


def pct_change_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published percent changes that are inconsistent with the published indexes.

    Uses the previous month from the same release only, with a rounding tolerance of 0.05 points.
    """
    return release_checks.pct_change_check(read_readings(spark, data_dir))


def chain_published_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct index levels from the published percent changes.

    Each reading's ``chained_index`` is compounded from the published index of its
    ``anchor_month``. Use it to validate an index level or impute a missing one.
    """
    return release_checks.chain_published_changes(read_readings(spark, data_dir))


def decimal_slips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a correction for each index that is off by a power of ten.

    Errors are detected from the same release's percent changes. ``places`` is the number of
    positions the decimal point was shifted to the right.
    """
    return repairs.find_decimal_shifts(read_readings(spark, data_dir))


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive months in which a series has no valid value.

    Each gap is bounded by two valid months. ``unlisted_months`` counts months never published; the
    rest were published with a null or non-positive value.
    """
    return episodes.series_gaps(read_readings(spark, data_dir))


def unchanged_price_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series that were unchanged for at least six months.

    Such prices are either regulated or carried forward without being collected. A gap in the
    series ends a spell.
    """
    return episodes.find_unchanged_spells(read_readings(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find monthly changes that are outliers within their series.

    A change is reported if its robust ``score`` exceeds 3.5 in absolute value. Series with fewer
    than twelve changes, or with mostly identical ones, are skipped.
    """
    return episodes.find_price_outliers(read_readings(spark, data_dir))
