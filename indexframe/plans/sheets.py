"""Load and validate sheets delivered as cell tables rather than XLSX files."""

from pyspark.sql import DataFrame, SparkSession

from indexframe.analytics import repairs, sheet_checks
from indexframe.conventions import GROUPS_SHEET
from indexframe.operators import sheets
from indexframe.sinks.files import write_parquet
from indexframe.sources.tables import read_table
from indexframe.storage import new_scratch_path


def parse_month_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the timestamps and labels in each date row into months.

    Returns one row per cell. Cells that are not a month, like ``Average 2023``, have null dates.
    """
    return sheets.parse_date_rows(_read_cells_with_layout(spark, data_dir))


def classify_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each header column, including those skipped during loading.

    ``column_role`` is ``index``, ``pct`` or ``skipped``. Useful for debugging months missing from
    a loaded table.
    """
    return sheets.classify_header_roles(_read_cells_with_layout(spark, data_dir))


def month_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every sheet's month columns and pair each with its percent-change column.

    ``pct_col`` is null unless the immediately following column has a ``%`` header. If a sheet has
    duplicate months, all their columns are kept.
    """
    return sheets.build_month_map(_read_cells_with_layout(spark, data_dir))


def data_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows below each sheet's headers, with cleaned codes and a flag for retained rows.

    Only rows without a code are dropped, so a footnote in the code column is retained.
    """
    return sheets.extract_data_region(_read_cells_with_layout(spark, data_dir))


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each value cell to a number, or to null if it is not numeric.

    Only plain decimal notation is accepted, and values are not rounded. The original text is kept
    alongside the number.
    """
    return sheets.extract_value_cells(_read_cells_with_layout(spark, data_dir))


def load_groups_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the groups sheets into a long-format table, with rows numbered by code and month.

    Returns one row per coded sheet row and month column, even if the values are empty.
    """
    cells = sheets.with_layout(read_table(spark, data_dir, "sheet_cells"), GROUPS_SHEET)
    return sheets.load_numbered_sheets(cells).drop("sheet")


def load_sheets_by_layout(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load all sheets with a declared layout into one long-format table and list skipped sheets.

    Adding a sheet type only requires a row in ``sheet_layouts``. Results are written to
    ``output/readings`` and ``output/skipped``.
    """
    output = output or new_scratch_path(spark, "sheets")
    write_parquet(
        sheets.find_unloadable_sheets(*_read_sheet_tables(spark, data_dir)),
        f"{output}/skipped",
    )
    return write_parquet(
        sheets.load_sheets(_read_cells_with_layout(spark, data_dir)),
        f"{output}/readings",
    )


def sheet_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each sheet for duplicate months, skipped months and values that would load as null.

    In rows with a code, ``absent_values`` counts empty index cells and ``bad_values`` counts
    non-numeric ones.
    """
    return sheet_checks.profile_sheet_quality(_read_cells_with_layout(spark, data_dir))


def detect_sheet_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer where each sheet's months and values start, to detect shifted or renamed sheets.

    ``row_shift`` is the month row's offset below the declared date row, or null if no layout
    matches the sheet name.
    """
    return sheet_checks.detect_layouts(*_read_sheet_tables(spark, data_dir))


def frequent_bad_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent invalid strings that are loaded as null.

    A string is reported if it accounts for at least 1% of the invalid cells. Counts are exact.
    """
    return sheet_checks.find_frequent_invalid_cells(
        _read_cells_with_layout(spark, data_dir)
    )


def recover_misplaced_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load shifted and renamed sheets that the fixed layouts would skip.

    Rows have the same format as in ``load_sheets_by_layout``, plus the inferred layout and row
    offset.
    """
    return repairs.recover_misplaced_sheets(*_read_sheet_tables(spark, data_dir))


def salvage_bad_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a numeric value for each cell that fails to parse only because of its formatting.

    No value is suggested for placeholders like ``-`` or for ambiguous formats.
    """
    return repairs.recover_formatted_numbers(_read_cells_with_layout(spark, data_dir))


def _read_sheet_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "sheet_cells"), read_table(
        spark, data_dir, "sheet_layouts"
    )


def _read_cells_with_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    return sheets.with_layout(*_read_sheet_tables(spark, data_dir))
