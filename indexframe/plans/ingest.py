"""Ingest and validate source files: workbooks, lookups, portal metadata and legacy reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from indexframe.analytics import downloads, label_checks, views
from indexframe.conventions import STANDARD_WORKBOOK
from indexframe.jobs import ingest
from indexframe.operators.intake import inspect_workbooks, build_intake_report
from indexframe.sources.lookups import parse_lookup_files
from indexframe.sources.metadata import parse_metadata
from indexframe.sources.old_reports import parse_reports, report_readings
from indexframe.sources.tables import read_files, read_lookups, read_table
from indexframe.storage import new_scratch_path, stage


def workbook_scan(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    sheet_names: Sequence[str] = STANDARD_WORKBOOK.sheet_names,
) -> DataFrame:
    """Parse the index sheets of all workbooks into one row per non-empty cell.

    Each cell has either a ``cell_number`` or a ``cell_text``; dates become ISO timestamps. Errors
    and strings like ``N/A`` are treated as empty. ``output/problems`` lists unreadable files and
    missing sheets.
    """
    workbooks = read_files(spark, data_dir, "workbook_files")
    return ingest.scan_workbooks(
        workbooks, sheet_names, output or new_scratch_path(spark, "cells")
    )


def workbook_intake_check(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate workbooks before publishing and quarantine those that fail.

    Returns each workbook's ``status``, month column counts for both sheets and month range.
    Workbooks whose status is not ``ok`` are copied to ``output/quarantine``.
    """
    workbooks = read_files(spark, data_dir, "workbook_files")
    return ingest.check_intake(workbooks, output or new_scratch_path(spark, "intake"))


def lookup_csv_scan(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read manually maintained lookup files, keeping codes as strings and preserving row order.

    Each record includes its ``line_no``. Malformed files produce no rows and are listed in
    ``output/rejected``.
    """
    files = read_table(spark, data_dir, "lookup_files")
    return ingest.scan_lookups(files, output or new_scratch_path(spark, "lookups"))


def lookup_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each lookup file and count its errors.

    A duplicate join key (code and name) would duplicate readings, and a missing or duplicate label
    would break a wide report.
    """
    files = read_table(spark, data_dir, "lookup_files")
    return label_checks.check_lookup_files(parse_lookup_files(files))


def download_metadata_scan(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the portal's JSON metadata into a typed catalogue.

    Returns one row per distinct record, with the months and base year stated in its description.
    Records that are not JSON objects are also copied to ``output/quarantine``.
    """
    records = read_table(spark, data_dir, "download_metadata")
    return ingest.catalogue_downloads(
        records, output or new_scratch_path(spark, "catalogue")
    )


def metadata_span_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each workbook's actual month range with the range in its portal metadata.

    ``verdict`` is ``agrees``, ``differs`` or the reason the ranges could not be compared. This
    catches files uploaded with a stale description.
    """
    workbooks = read_files(spark, data_dir, "workbook_files")
    intake = build_intake_report(inspect_workbooks(workbooks, load=()))
    catalogue = parse_metadata(read_table(spark, data_dir, "download_metadata"))
    return downloads.check_month_ranges(intake, catalogue)


def duplicate_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find workbook downloads with identical content.

    Each non-empty file references the first download with the same bytes. Files flagged
    ``is_copy`` can be skipped.
    """
    return downloads.find_duplicate_downloads(
        read_table(spark, data_dir, "workbook_files")
    )


def wide_report_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill long-format series from legacy wide reports whose source workbooks are lost.

    Each value is unpivoted into a row of ``output/readings`` with its column label. Skipped files
    and records are written to ``output/quarantine``.
    """
    files = read_files(spark, data_dir, "report_files")
    return ingest.backfill_reports(files, output or new_scratch_path(spark, "backfill"))


def coded_report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each area's legacy wide reports into one history, mapping labels back to codes.

    Returns one row per area, report type, label and month that has a value, including the report
    that the value came from.
    """
    readings = stage(
        report_readings(parse_reports(read_files(spark, data_dir, "report_files")))
    )
    return views.build_coded_report_history(readings, *read_lookups(spark, data_dir))
