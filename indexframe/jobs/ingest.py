"""Jobs that ingest incoming files and quarantine invalid input under ``output``.

Each job takes a DataFrame of files, which can be an archive table or a folder loaded with
``read_workbooks``, ``read_lookup_folder`` or ``read_report_folder``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from indexframe.conventions import STANDARD_WORKBOOK, WorkbookLayout
from indexframe.operators.intake import (
    inspect_workbooks,
    build_intake_report,
    get_rejected_workbooks,
)
from indexframe.sinks.files import write_parquet
from indexframe.sources.lookups import (
    explode_lookup_records,
    parse_lookup_files,
    get_rejected_lookups,
)
from indexframe.sources.metadata import parse_metadata
from indexframe.sources.old_reports import (
    parse_reports,
    report_readings,
    skipped_report_parts,
)
from indexframe.sources.workbooks import (
    decode_workbooks,
    find_decoding_errors,
    explode_workbook_cells,
)
from indexframe.storage import cached, stage


def scan_workbooks(
    workbooks: DataFrame, sheet_names: Sequence[str], output: str
) -> DataFrame:
    """Write and return the ``cells`` of the given sheets; write decoding errors to ``problems``."""
    with cached(decode_workbooks(workbooks, sheet_names)) as decoded:
        cells = write_parquet(explode_workbook_cells(decoded), f"{output}/cells")
        write_parquet(find_decoding_errors(decoded, sheet_names), f"{output}/problems")
    return cells


def check_intake(
    workbooks: DataFrame, output: str, layout: WorkbookLayout = STANDARD_WORKBOOK
) -> DataFrame:
    """Return every workbook's status, and copy the rejected files unchanged to ``quarantine``."""
    detail_cols = ("area_id", "file_name", "fetched_at", "decode_error", "chunk")
    rejected_content_expr = "IF(status = 'ok', NULL, content) AS content"
    inspected = inspect_workbooks(workbooks, layout, load=(), keep_content=True)
    report = stage(build_intake_report(inspected, *detail_cols, rejected_content_expr))
    write_parquet(get_rejected_workbooks(report, "content"), f"{output}/quarantine")
    return report.drop(*detail_cols, "content")


def scan_lookups(files: DataFrame, output: str) -> DataFrame:
    """Return the records of valid lookup files, and list malformed files in ``rejected``."""
    parsed = parse_lookup_files(files)
    write_parquet(get_rejected_lookups(parsed), f"{output}/rejected")
    return explode_lookup_records(parsed)


def catalogue_downloads(records: DataFrame, output: str) -> DataFrame:
    """Return the typed catalogue of portal records, and copy invalid ones to ``quarantine``."""
    parsed = parse_metadata(records)
    write_parquet(
        parsed.filter("NOT is_valid").select(records.columns), f"{output}/quarantine"
    )
    return parsed.drop("body")


def backfill_reports(files: DataFrame, output: str) -> DataFrame:
    """Write and return the ``readings`` of legacy reports; skipped parts go to ``quarantine``."""
    with cached(parse_reports(files)) as parsed:
        readings = write_parquet(report_readings(parsed), f"{output}/readings")
        write_parquet(skipped_report_parts(parsed), f"{output}/quarantine")
    return readings
