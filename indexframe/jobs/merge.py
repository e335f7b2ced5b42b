"""Upsert jobs that maintain each area's latest values, handling late and duplicate releases."""

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, xxhash64
from pyspark.sql.types import StructType

from indexframe.conventions import SERIES_KEY, STANDARD_WORKBOOK, WorkbookLayout
from indexframe.operators.intake import (
    inspect_workbooks,
    get_rejected_workbooks,
    workbook_readings,
)
from indexframe.operators.series import RELEASE_ORDER
from indexframe.sinks.files import write_parquet
from indexframe.sinks.merge_table import MergeTable, make_max_resolver
from indexframe.storage import cached

# Ordering columns for downloaded values of the same series and month; the maximum is the latest.
DOWNLOAD_ORDER = ("fetched_at", "workbook_id", "index_col", "row_idx")

_MERGE_KEY = (*SERIES_KEY, "date_month")
_OBSERVATION_SCHEMA = """area_id bigint, sheet_kind string, code_good_service string, date_month date,
    name_good_service string, cpi_index double, pct_change double"""


def current_readings_table(spark: SparkSession, path: str) -> MergeTable:
    """Open the table that holds the latest released reading for each series and month."""
    schema = StructType.fromDDL(
        f"{_OBSERVATION_SCHEMA}, reading_id bigint, released_at timestamp_ntz"
    )
    return MergeTable(spark, path, schema, make_max_resolver(_MERGE_KEY, RELEASE_ORDER))


def upsert_by_load_year(readings: DataFrame, path: str) -> DataFrame:
    """Upsert archive readings into the table at ``path``, in one batch per ``loaded_at`` year.

    Each batch is identified by its year and a checksum of its rows, so a rerun resumes after the
    last committed batch and reprocesses a year only if its data has changed.
    """
    table = current_readings_table(readings.sparkSession, path)
    merged_batches = table.merged_batches()
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(*readings.columns, *map(isnull, readings.columns))
    checksums = readings.groupBy(F.year("loaded_at")).agg(
        F.sum(row_hash.cast("decimal(28)"))
    )
    for year, checksum in sorted(checksums.collect()):
        batch_name = f"loaded in {year} (checksum {checksum})"
        if batch_name not in merged_batches:
            year_filter = f"""loaded_at BETWEEN TIMESTAMP_NTZ '{year:04d}-01-01'
                          AND TIMESTAMP_NTZ '{year:04d}-12-31 23:59:59.999999'"""
            table.merge(readings.filter(year_filter), batch_name)
    return table.read()


def merge_workbooks(
    workbooks: DataFrame,
    output: str,
    batch_name: str,
    layout: WorkbookLayout = STANDARD_WORKBOOK,
) -> DataFrame:
    """Upsert one batch of workbooks into ``output/figures`` and return that table.

    The most recently fetched file takes precedence, with ties inside a file going to the rightmost
    column, then the last row. Rejected files are listed in ``output/rejected/batch=<batch_name>``.
    """
    schema = StructType.fromDDL(
        f"{_OBSERVATION_SCHEMA}, workbook_id bigint, fetched_at timestamp_ntz, index_col int, row_idx int"
    )
    resolver = make_max_resolver(_MERGE_KEY, DOWNLOAD_ORDER)
    table = MergeTable(workbooks.sparkSession, f"{output}/figures", schema, resolver)
    rejected_path = f"{output}/rejected/batch={quote(batch_name, safe='')}"
    with cached(inspect_workbooks(workbooks, layout)) as inspected:
        write_parquet(get_rejected_workbooks(inspected), rejected_path)
        table.merge(workbook_readings(inspected), batch_name)
    return table.read().drop("index_col", "row_idx")
