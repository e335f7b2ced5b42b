"""Validate workbooks and load the readings of the accepted ones.

Each decoded workbook includes its own headers, so these functions need no shuffle and also work
on streaming DataFrames.
"""

from collections.abc import Collection
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    get,
    greatest,
    inline,
    inline_outer,
    lit,
    map_entries,
    map_filter,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from indexframe.conventions import SHEET_KINDS, STANDARD_WORKBOOK, WorkbookLayout
from indexframe.functions.codes import normalize_code
from indexframe.functions.headers import find_month_columns
from indexframe.operators.series import filter_by_sheet
from indexframe.operators.sheets import (
    READING_COLUMNS,
    extract_coded_lines,
    unpivot_in_order,
    unpivot_months,
)
from indexframe.sources.workbooks import FrozenPanes, decode_workbooks

FILE_COLUMNS = ("workbook_id", "area_id", "file_name", "fetched_at")

_STATUS_EXPR = """CASE WHEN grids IS NULL THEN 'unreadable'
                  WHEN exists(sheets, s -> s.months IS NULL) THEN 'missing_sheet'
                  WHEN exists(sheets, s -> size(s.months) = 0) THEN 'no_months'
                  ELSE 'ok' END"""


def inspect_workbooks(
    workbooks: DataFrame,
    layout: WorkbookLayout = STANDARD_WORKBOOK,
    *,
    load: Collection[str] = SHEET_KINDS,
    keep_content: bool = False,
) -> DataFrame:
    """Decode each workbook, find the month columns of its two sheets and assign a ``status``.

    The status is the first match among ``unreadable``, ``missing_sheet`` and ``no_months``,
    otherwise ``ok``. Data lines are included only for the sheet kinds in ``load``. A very long
    workbook is split into chunks, one per row, each with its headers and codes; the other
    functions in this module take this result and handle the chunking.
    """

    def with_months(sheet: Column) -> Column:
        grid = col("grids")[sheet["sheet"]]
        date_row = grid[sheet["date_row_idx"]]
        months = find_month_columns(
            grid[sheet["header_row_idx"]]["cells"],
            date_row["cells"],
            greatest(sheet["code_col"], sheet["name_col"]),
            layout.month_formats,
            date_row["number_cols"],
        )
        return sheet.withField("months", when(grid.isNotNull(), months))

    by_kind = layout.by_kind.items()
    panes = {
        spec.sheet: FrozenPanes(
            (spec.header_row_idx, spec.date_row_idx), spec.code_col, kind in load
        )
        for kind, spec in by_kind
    }
    layouts = array(
        *(_literal_struct(sheet_kind=kind, **asdict(spec)) for kind, spec in by_kind)
    )
    # Exploding a one-element array keeps the optimizer from inlining the header analysis into
    # every downstream filter on the status.
    sheets = explode(array(transform(layouts, with_months)))
    return (
        decode_workbooks(workbooks, panes, keep_content)
        .withColumn("sheets", sheets)
        .withColumn("status", expr(_STATUS_EXPR))
    )


def get_workbook_statuses(inspected: DataFrame, *carried: str) -> DataFrame:
    """Return one row per workbook with its ``status`` and the ``carried`` columns."""
    return inspected.filter("chunk = 0").select(
        *FILE_COLUMNS, "status", "decode_error", *carried
    )


def build_intake_report(inspected: DataFrame, *carried: str) -> DataFrame:
    """Return each workbook's status, month counts and date range, and the ``carried`` columns."""
    months = "flatten(array_compact(sheets.months)).date_month"
    return inspected.filter("chunk = 0").selectExpr(
        "workbook_id",
        "status",
        "array_size(sheets[0].months) AS group_months",
        "array_size(sheets[1].months) AS division_months",
        f"array_min({months}) AS first_month",
        f"array_max({months}) AS last_month",
        *carried,
    )


def get_rejected_workbooks(inspected: DataFrame, *carried: str) -> DataFrame:
    """Return the rejected workbooks with the rejection reason and the ``carried`` columns."""
    return get_workbook_statuses(inspected, *carried).filter("status <> 'ok'")


def workbook_readings(inspected: DataFrame, *carried: str) -> DataFrame:
    """Return one row per accepted workbook, sheet, line with a code, and month column.

    Include ``by_format`` in ``carried`` to flag months parsed with one of the layout's formats.
    """
    lines = (
        _explode_accepted_sheets(inspected)
        .select("*", explode("lines").alias("row_idx", "line"))
        .filter("NOT line.is_repeat")
        .select(
            *FILE_COLUMNS,
            "sheet_kind",
            "row_idx",
            "code_col",
            "name_col",
            "months",
            "line.cells",
        )
    )
    return unpivot_months(extract_coded_lines(lines)).select(
        *FILE_COLUMNS, "sheet_kind", "row_idx", "index_col", *READING_COLUMNS, *carried
    )


def get_ordered_readings(inspected: DataFrame, sheet_kind: str) -> DataFrame:
    """Return one sheet's readings with their ``position`` by code, month, column and row.

    Every chunk contains all codes of its sheet, so sorting them locally avoids a window shuffle.
    """
    entries = col("entries")
    order = col("order")
    starts = col("starts")

    def sort_key(entry: Column, idx: Column) -> Column:
        code = normalize_code(entry["value"]["cells"][col("code_col")])
        return struct(
            code.alias("code"), entry["key"].alias("row_idx"), idx.alias("at")
        )

    def is_group_start(idx: Column) -> Column:
        return ~get(order, idx)["code"].eqNullSafe(get(order, idx - 1)["code"])

    def build_code_group(start: Column, end: Column) -> Column:
        group_entries = transform(
            sequence(start, end - 1), lambda idx: entries[order[idx]["at"]]
        )
        return struct(
            start.alias("lines_before_code"), group_entries["value"].alias("same_code")
        )

    code_groups = zip_with(starts, F.slice(starts, 2, size(starts)), build_code_group)
    passthrough_cols = ("workbook_id", "code_col", "name_col", "months")
    lines = (
        filter_by_sheet(_explode_accepted_sheets(inspected), sheet_kind)
        .withColumns({"entries": map_entries("lines"), "months": sort_array("months")})
        .withColumn("order", sort_array(transform(entries, sort_key)))
        .withColumn("starts", F.filter(sequence(lit(0), size(order)), is_group_start))
        .select(*passthrough_cols, inline_outer(code_groups))
        .withColumn("lines_with_code", size("same_code"))
        .select("*", posexplode("same_code").alias("line_offset", "line"))
        .filter("NOT line.is_repeat")
        .select(
            *passthrough_cols,
            "lines_before_code",
            "lines_with_code",
            "line_offset",
            "line.cells",
        )
    )
    return unpivot_in_order(extract_coded_lines(lines)).select(
        "workbook_id", "position", *READING_COLUMNS
    )


def _explode_accepted_sheets(inspected: DataFrame) -> DataFrame:
    """Return one row per sheet of each accepted workbook, with the ``lines`` that have a code."""

    def is_coded_line(row_idx: Column, line: Column) -> Column:
        return (row_idx >= col("data_start_row")) & line["cells"][
            col("code_col")
        ].isNotNull()

    return (
        inspected.filter("status = 'ok'")
        .select(*FILE_COLUMNS, "grids", inline("sheets"))
        .withColumn("lines", map_filter(expr("grids[sheet]"), is_coded_line))
    )


def _literal_struct(**fields: object) -> Column:
    return struct(*(lit(value).alias(name) for name, value in fields.items()))
