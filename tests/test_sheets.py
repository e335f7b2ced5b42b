"""Tests for loading irregular sheets, using synthetic grids."""

from dataclasses import astuple
from datetime import date
from itertools import product

from indexframe.analytics.sheet_checks import (
    detect_layouts,
    find_frequent_invalid_cells,
    profile_sheet_quality,
)
from indexframe.conventions import DIVISIONS_SHEET
from indexframe.operators import sheets
from tests import by_hand
from tests.helpers import make_df, rows

SHEET = DIVISIONS_SHEET.sheet
DEC = date(2022, 12, 1)
JAN = date(2023, 1, 1)
FEB = date(2023, 2, 1)
IRREGULAR_GRID = [
    ["Price index"],
    [],
    [
        "Code",
        "Local",
        "Name",
        "Index",
        "Index",
        "% change",
        None,
        "Index",
        "%",
        " INDEX ",
        "Notes",
    ],
    [
        None,
        None,
        None,
        "2022-12-15 00:00:00",
        "Jan.2023",
        "Jan.2023",
        None,
        "Feb  2023",
    ],
    ["0999", "x", "Total", "100", "102", "2", None, "96.9", "-5", "7"],
    ["0111", "x", "Grain ", "80", "-", None, None, " 88.5 "],
    [],
    ["10.0", "x", "Schooling", "50", "50", "0"],
    [None, None, "Orphan", "1", "2"],
    ["Source: shops"],
]


def make_raw_cells_df(spark, *grids, sheet=SHEET):
    """Build a cells DataFrame with one workbook per grid and every cell duplicated."""
    cells = [
        (workbook_id, 1, sheet, row_idx, col_idx, text)
        for workbook_id, grid in enumerate(grids)
        for row_idx, row in enumerate(grid)
        for col_idx, text in enumerate(row)
    ]
    return make_df(spark, "sheet_cells", cells * 2)


def make_cells_with_layout_df(spark, *grids):
    return sheets.with_layout(make_raw_cells_df(spark, *grids), DIVISIONS_SHEET)


def make_layouts_df(spark):
    return make_df(spark, "sheet_layouts", [astuple(DIVISIONS_SHEET)])


def test_unpivot_is_dense_and_keeps_footnotes(spark):
    loaded_df = sheets.load_numbered_sheets(
        make_cells_with_layout_df(spark, IRREGULAR_GRID)
    ).drop("workbook_id", "sheet")
    assert rows(loaded_df) == [
        (1, "0111", "Grain ", DEC, 80, None),
        (2, "0111", "Grain ", JAN, None, None),
        (3, "0111", "Grain ", FEB, 88.5, None),
        (4, "0999", "Total", DEC, 100, None),
        (5, "0999", "Total", JAN, 102, 2),
        (6, "0999", "Total", FEB, 96.9, -5),
        (7, "10", "Schooling", DEC, 50, None),
        (8, "10", "Schooling", JAN, 50, 0),
        (9, "10", "Schooling", FEB, None, None),
        (10, "Source: shops", None, DEC, None, None),
        (11, "Source: shops", None, JAN, None, None),
        (12, "Source: shops", None, FEB, None, None),
    ]


def test_positions_order_duplicate_codes_and_months_by_column_then_row(spark):
    grid = [
        *([], [], [], [None, None, None, "2/2023", "1/2023", "2/2023"]),
        ["073", None, None, "6", "4", "8"],
        ["07222", None, None, "2", "1", "3"],
        ["073.0", None, None, "7", "5", "9"],
    ]
    loaded_df = sheets.load_numbered_sheets(make_cells_with_layout_df(spark, grid))
    assert rows(loaded_df, "position", "cpi_index") == [
        (position, position) for position in range(1, 10)
    ]


def test_month_map_matches_reference_for_all_six_column_patterns(spark):
    patterns = product(product([None, "%"], [None, "1/2023"]), repeat=6)
    grids = [
        [[], [], *([None] * 3 + list(row) for row in zip(*pattern))]
        for pattern in patterns
    ]
    expected = [
        (workbook_id, *month_columns)
        for workbook_id, grid in enumerate(grids)
        for month_columns in by_hand.find_month_columns(
            {
                (r, c): text
                for r, row in enumerate(grid)
                for c, text in enumerate(row)
                if text
            },
            DIVISIONS_SHEET,
        )
    ]
    month_map_df = sheets.build_month_map(make_cells_with_layout_df(spark, *grids))
    assert rows(
        month_map_df, "workbook_id", "date_month", "index_col", "pct_col"
    ) == rows(expected)


def test_index_header_without_month_is_skipped(spark):
    roles_df = sheets.classify_header_roles(
        make_cells_with_layout_df(spark, IRREGULAR_GRID)
    ).drop("workbook_id", "sheet")
    assert rows(roles_df.filter("col_idx IN (5, 9, 10)")) == [
        (5, False, True, "Jan.2023", "pct"),
        (9, True, False, " INDEX ", "skipped"),
        (10, False, False, None, "skipped"),
    ]


def test_sheets_without_months_are_profiled_and_reported_as_unloadable(spark):
    grids = IRREGULAR_GRID, [["Title"]], [[], [], [], [], ["01", None, "Food", "5"]]
    assert rows(profile_sheet_quality(make_cells_with_layout_df(spark, *grids))) == [
        (0, SHEET, 3, 0, 0, 1, True, 4, 4, 1),
        (1, SHEET, 0, 0, 0, 0, True, 0, 0, 0),
        (2, SHEET, 0, 0, 0, 0, True, 1, 0, 0),
    ]
    cells_df = make_raw_cells_df(spark, *grids).union(
        make_raw_cells_df(spark, IRREGULAR_GRID, sheet=SHEET.strip())
    )
    assert rows(sheets.find_unloadable_sheets(cells_df, make_layouts_df(spark))) == [
        (0, SHEET.strip(), "no_layout"),
        (1, SHEET, "no_months"),
        (2, SHEET, "no_months"),
    ]


def test_detects_shifted_sheet(spark):
    cells_df = make_raw_cells_df(
        spark, [[], [], *IRREGULAR_GRID], [["May 2023"], [None, "June 2023"]]
    )
    assert rows(detect_layouts(cells_df, make_layouts_df(spark))) == [
        (0, SHEET, 5, 4, 3, 6, 2),
        (1, SHEET, 0, 1, 0, None, -3),
    ]


def test_invalid_cell_counts_ignore_duplicates(spark):
    assert rows(
        find_frequent_invalid_cells(
            make_cells_with_layout_df(spark, IRREGULAR_GRID, IRREGULAR_GRID)
        )
    ) == [("-", 2)]
    assert (
        rows(
            find_frequent_invalid_cells(
                make_cells_with_layout_df(spark, IRREGULAR_GRID[:5])
            )
        )
        == []
    )
