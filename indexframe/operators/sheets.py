"""Transform the cells of index sheets into one row per series and month.

Input cells have the schema ``workbook_id, sheet, row_idx, col_idx, cell_text``. Null text means a
missing cell, and duplicates may occur. The largest group formed here is one row of one sheet.
"""

from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    inline_outer,
    isnotnull,
    lit,
    posexplode,
    size,
    sort_array,
    when,
)

from indexframe.conventions import CODE, NAME, SheetLayout
from indexframe.functions.codes import normalize_code
from indexframe.functions.headers import (
    is_index_header,
    is_pct_header,
    find_month_columns,
)
from indexframe.functions.months import month_end, month_label, parse_month
from indexframe.functions.numbers import to_number
from indexframe.operators.large_groups import with_ranks
from indexframe.storage import stage

SHEET_KEY = ("workbook_id", "sheet")
READING_COLUMNS = (CODE, NAME, "date_month", "cpi_index", "pct_change")

_LAST_LABEL_COL = "greatest(code_col, name_col)"


def with_layout(cells: DataFrame, layouts: DataFrame | SheetLayout) -> DataFrame:
    """Keep the non-null cells of sheets that have a layout, and add that layout's positions.

    Layouts with a ``workbook_id`` apply only to that workbook. All other functions in this
    module that take ``cells`` expect the resulting schema.
    """
    non_null_cells = cells.filter("cell_text IS NOT NULL").select(
        *SHEET_KEY, "row_idx", "col_idx", "cell_text"
    )
    if not isinstance(layouts, SheetLayout):
        return non_null_cells.join(
            layouts, [name for name in SHEET_KEY if name in layouts.columns]
        )
    layout_columns = {name: lit(value) for name, value in asdict(layouts).items()}
    return non_null_cells.filter(
        col("sheet") == layout_columns.pop("sheet")
    ).withColumns(layout_columns)


def parse_date_rows(cells: DataFrame) -> DataFrame:
    """Return every cell of the date rows with its parsed month, if any."""
    return (
        cells.filter("row_idx = date_row_idx")
        .select(*SHEET_KEY, "col_idx", "cell_text")
        .distinct()
        .withColumn("month_start", parse_month(col("cell_text")))
        .withColumns(
            {
                "month_end": month_end("month_start"),
                "date_label": month_label("month_start"),
            }
        )
    )


def collect_sheet_headers(cells: DataFrame) -> DataFrame:
    """Return each sheet's ``headers`` and ``dates`` by column, and the ``months`` they define."""
    return (
        cells.filter(
            f"row_idx IN (header_row_idx, date_row_idx) AND col_idx > {_LAST_LABEL_COL}"
        )
        .groupBy(*SHEET_KEY, "code_col", "name_col")
        .agg(
            _texts_by_column("row_idx = header_row_idx").alias("headers"),
            _texts_by_column("row_idx = date_row_idx").alias("dates"),
        )
        .withColumn(
            "months",
            find_month_columns(col("headers"), col("dates"), expr(_LAST_LABEL_COL)),
        )
        .drop("code_col", "name_col")
    )


def build_month_map(cells: DataFrame) -> DataFrame:
    """Return one row per month column, with its percent-change column if it has one."""
    return (
        collect_sheet_headers(cells)
        .select(*SHEET_KEY, inline_outer("months"))
        .filter("index_col IS NOT NULL")
        .select(*SHEET_KEY, "index_col", "pct_col", "date_month")
    )


def classify_header_roles(cells: DataFrame) -> DataFrame:
    """Return each header column's index and percent flags, month text and role in loading."""
    col_indices = expr("array_union(map_keys(headers), map_keys(dates))")
    header = expr("headers[col_idx]")
    is_index = is_index_header(header)
    return (
        collect_sheet_headers(cells)
        .withColumn("col_idx", explode(col_indices))
        .select(
            *SHEET_KEY,
            "col_idx",
            is_index.alias("is_index"),
            is_pct_header(header).alias("is_pct"),
            coalesce(expr("dates[col_idx]"), when(is_index, header)).alias(
                "month_token"
            ),
            expr("""CASE WHEN array_contains(months.index_col, col_idx) THEN 'index'
                           WHEN array_contains(months.pct_col, col_idx) THEN 'pct'
                           ELSE 'skipped' END AS column_role"""),
        )
    )


def extract_data_region(cells: DataFrame) -> DataFrame:
    """Return the lines below the headers, flagging those with a code, which loading keeps."""
    return (
        cells.filter("row_idx >= data_start_row")
        .groupBy(*SHEET_KEY, "row_idx")
        .agg(
            expr("max(cell_text) FILTER (WHERE col_idx = code_col) AS raw_code"),
            expr(f"max(cell_text) FILTER (WHERE col_idx = name_col) AS {NAME}"),
        )
        .select(
            *SHEET_KEY,
            "row_idx",
            "raw_code",
            normalize_code(col("raw_code")).alias(CODE),
            NAME,
            isnotnull("raw_code").alias("is_kept"),
        )
    )


def extract_value_cells(cells: DataFrame) -> DataFrame:
    """Return each cell below the headers and right of the labels, with its numeric value if any."""
    return (
        cells.filter(f"row_idx >= data_start_row AND col_idx > {_LAST_LABEL_COL}")
        .select(*SHEET_KEY, "row_idx", "col_idx", "cell_text")
        .distinct()
        .withColumn("cell_number", to_number(col("cell_text")))
    )


def collect_sheet_lines(cells: DataFrame) -> DataFrame:
    """Aggregate each row below the headers into ``cells``, a map from column index to text."""
    return (
        cells.filter("row_idx >= data_start_row")
        .groupBy(*SHEET_KEY, "row_idx", "code_col", "name_col")
        .agg(_texts_by_column().alias("cells"))
    )


def extract_coded_lines(lines: DataFrame) -> DataFrame:
    """Extract each line's code and name from its ``cells``, and drop lines without a code."""
    return (
        lines.filter("cells[code_col] IS NOT NULL")
        .withColumns(
            {
                CODE: normalize_code(expr("cells[code_col]")),
                NAME: expr("cells[name_col]"),
            }
        )
        .drop("code_col", "name_col")
    )


def unpivot_months(lines: DataFrame) -> DataFrame:
    """Unpivot lines with ``cells`` and ``months`` into one row per line and month column.

    The result is dense: a month without values still gets a row. ``month_offset`` is the
    month's 0-based index in ``months``.
    """
    return (
        lines.select("*", posexplode("months").alias("month_offset", "month"))
        .select(
            "*",
            "month.index_col",
            "month.date_month",
            "month.by_format",
            to_number(expr("cells[month.index_col]")).alias("cpi_index"),
            to_number(expr("cells[month.pct_col]")).alias("pct_change"),
        )
        .drop("cells", "months", "month")
    )


def unpivot_in_order(lines: DataFrame) -> DataFrame:
    """Unpivot lines whose ``months`` are sorted, and add the ``position`` by code and month.

    Every line has the same months, so the position can be computed from ``lines_before_code``,
    ``lines_with_code`` and ``line_offset``, the line's index among those with the same code.
    """
    position_expr = "lines_before_code * month_count + month_offset * lines_with_code + line_offset + 1"
    readings = unpivot_months(lines.withColumn("month_count", size("months")))
    return readings.withColumn("position", expr(position_expr).cast("int"))


def load_sheets(cells: DataFrame) -> DataFrame:
    """Unpivot sheets, each with its own layout and months, into one long-format table."""
    lines = extract_coded_lines(collect_sheet_lines(cells)).join(
        _get_sorted_months(cells), list(SHEET_KEY)
    )
    return unpivot_months(lines).select(
        *SHEET_KEY, "row_idx", "index_col", *READING_COLUMNS
    )


def load_numbered_sheets(cells: DataFrame) -> DataFrame:
    """Unpivot sheets and add each reading's ``position`` by code, month, column and row.

    Only the lines are sorted, regardless of how many months a sheet has.
    """
    lines = with_ranks(
        stage(extract_coded_lines(collect_sheet_lines(cells))),
        SHEET_KEY,
        CODE,
        ["row_idx"],
    ).selectExpr(
        "*",
        "first_tied - 1 AS lines_before_code",
        "last_tied - first_tied + 1 AS lines_with_code",
        "position - first_tied AS line_offset",
    )
    readings = unpivot_in_order(lines.join(_get_sorted_months(cells), list(SHEET_KEY)))
    return readings.select(*SHEET_KEY, "position", *READING_COLUMNS)


def find_unloadable_sheets(raw_cells: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return the sheets that yield no readings because they lack a layout or month columns."""
    sheets_with_months = collect_sheet_headers(with_layout(raw_cells, layouts)).filter(
        "size(months) > 0"
    )
    return (
        raw_cells.select(*SHEET_KEY)
        .distinct()
        .join(
            sheets_with_months.select(*SHEET_KEY, lit(True).alias("has_months")),
            list(SHEET_KEY),
            "left",
        )
        .filter("has_months IS NULL")
        .join(layouts, "sheet", "left")
        .selectExpr(
            *SHEET_KEY, "IF(code_col IS NULL, 'no_layout', 'no_months') AS reason"
        )
    )


def _get_sorted_months(cells: DataFrame) -> DataFrame:
    return collect_sheet_headers(cells).select(
        *SHEET_KEY, sort_array("months").alias("months")
    )


def _texts_by_column(condition: str = "true") -> Column:
    """Aggregate cells into a map from column index to text, deduplicating before the shuffle."""
    entry = f"IF({condition}, struct(col_idx, cell_text), NULL)"
    return expr(f"map_from_entries(collect_set({entry}))")
