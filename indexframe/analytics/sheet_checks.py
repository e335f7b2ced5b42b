"""Checks for data that would be silently dropped or misparsed when loading a sheet."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    size,
    zeroifnull,
)

from indexframe.functions.headers import empty_month_columns
from indexframe.functions.months import month_number, parse_month
from indexframe.functions.numbers import to_number
from indexframe.operators.series import keep_max_per_key
from indexframe.operators.sheets import (
    SHEET_KEY,
    extract_value_cells,
    collect_sheet_headers,
    collect_sheet_lines,
)
from indexframe.storage import stage


def profile_sheet_quality(cells: DataFrame) -> DataFrame:
    """Count duplicate and skipped months and missing and unparseable index values per sheet.

    ``cells`` is the output of ``with_layout``.
    """
    months = stage(collect_sheet_headers(cells).select(*SHEET_KEY, "months"))
    index_columns = months.select(
        *SHEET_KEY, explode("months.index_col").alias("col_idx")
    )
    value_counts = (
        _count_cells_by_column(cells)
        .join(
            index_columns.withColumn("is_index", lit(True)),
            [*SHEET_KEY, "col_idx"],
            "left",
        )
        .groupBy(*SHEET_KEY)
        .agg(
            expr("sum(filled) FILTER (WHERE col_idx = code_col) AS coded_rows"),
            expr("sum(filled) FILTER (WHERE is_index) AS filled"),
            expr("sum(numbers) FILTER (WHERE is_index) AS numbers"),
        )
    )
    dates = col("months.date_month")
    month_span = zeroifnull(
        month_number(array_max(dates)) - month_number(array_min(dates)) + 1
    )
    return (
        cells.select(*SHEET_KEY)
        .distinct()
        .join(months, list(SHEET_KEY), "left")
        .join(value_counts, list(SHEET_KEY), "left")
        .fillna(0)
        .withColumn("months", coalesce("months", empty_month_columns()))
        .withColumns(
            {
                "month_columns": size(dates).cast("bigint"),
                "distinct_months": size(array_distinct(dates)).cast("bigint"),
                "span": month_span,
            }
        )
        .selectExpr(
            *SHEET_KEY,
            "month_columns",
            "month_columns - distinct_months AS repeated_months",
            "span - distinct_months AS skipped_months",
            "month_columns - size(array_compact(months.pct_col)) AS columns_without_pct",
            "months.date_month = sort_array(months.date_month) AS in_order",
            "coded_rows",
            "coded_rows * month_columns - filled AS absent_values",
            "filled - numbers AS bad_values",
        )
    )


def _count_cells_by_column(cells: DataFrame) -> DataFrame:
    """Count non-empty (``filled``) and numeric cells per column, over rows that have a code."""
    return (
        collect_sheet_lines(cells)
        .filter("cells[code_col] IS NOT NULL")
        .select(*SHEET_KEY, "code_col", explode("cells").alias("col_idx", "text"))
        .groupBy(*SHEET_KEY, "code_col", "col_idx")
        .agg(count("*").alias("filled"), count(to_number(col("text"))).alias("numbers"))
    )


def detect_date_rows(raw_cells: DataFrame) -> DataFrame:
    """Find the row with the most month cells in each sheet, breaking ties by lowest row index.

    Sheets with no month cells are omitted.
    """
    text = col("cell_text")
    # Most cells are numeric, and this regex filters them out far more cheaply than parsing them.
    is_month_candidate = text.rlike("[A-Za-z]|/|[0-9]-")
    candidate_rows = (
        raw_cells.filter(is_month_candidate & parse_month(text).isNotNull())
        .groupBy(*SHEET_KEY, "row_idx")
        .agg(collect_set("col_idx").alias("columns"))
        .selectExpr(
            *SHEET_KEY,
            "row_idx AS date_row_idx",
            "bigint(size(columns)) AS month_cells",
            "array_min(columns) AS first_month_col",
            "-bigint(row_idx) AS height",
        )
    )
    output_cols = ["date_row_idx", "month_cells", "first_month_col"]
    return keep_max_per_key(
        candidate_rows, SHEET_KEY, ["month_cells", "height"], output_cols
    )


def detect_layouts(raw_cells: DataFrame, layouts: DataFrame) -> DataFrame:
    """Detect each sheet's date row, first data row and row offset from its declared layout."""
    date_rows = detect_date_rows(raw_cells)
    numeric_rows = (
        raw_cells.filter(to_number(col("cell_text")).isNotNull())
        .groupBy(*SHEET_KEY, "row_idx")
        .agg(F.max("col_idx").alias("last_number_col"))
    )
    first_data_row_expr = """min(row_idx) FILTER (
        WHERE row_idx > date_row_idx AND last_number_col >= first_month_col) AS first_figure_row"""
    return (
        date_rows.join(numeric_rows, list(SHEET_KEY), "left")
        .groupBy(*date_rows.columns)
        .agg(expr(first_data_row_expr))
        .join(
            layouts.selectExpr("sheet", "date_row_idx AS declared_row"), "sheet", "left"
        )
        .selectExpr(
            *date_rows.columns,
            "first_figure_row",
            "date_row_idx - declared_row AS row_shift",
        )
    )


def find_frequent_invalid_cells(cells: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Count non-numeric strings that account for at least ``min_share`` of invalid value cells.

    ``cells`` is the output of ``with_layout``. Valid cells are filtered out during the scan, so
    exact counts are cheap enough.
    """
    counts = (
        extract_value_cells(cells)
        .filter("cell_number IS NULL")
        .groupBy("cell_text")
        .agg(count("*").alias("cell_count"))
    )
    total = counts.agg(F.sum("cell_count")).scalar()
    return counts.filter(col("cell_count") / total >= min_share)
