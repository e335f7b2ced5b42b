"""Tests that proposed repairs restore corrupted data, using synthetic sheets and values."""

from dataclasses import astuple
from datetime import date

import pytest
from pyspark.sql.functions import col, lit, upper

from indexframe.analytics.repairs import (
    find_decimal_shifts,
    recover_misplaced_sheets,
    recover_formatted_numbers,
)
from indexframe.conventions import CODE, DIVISIONS_SHEET
from indexframe.operators.sheets import SHEET_KEY, with_layout
from indexframe.plans import ingest, sheets
from indexframe.sources.tables import read_table
from tests.helpers import (
    assert_same_rows,
    make_df,
    month,
    reading,
    make_readings_df,
    rows,
    write_archive,
)
from tests.workbook_builder import FOOD_LABELS, GROUP_LABELS


@pytest.mark.parametrize(("shift", "rename"), [(3, col), (0, upper)])
def test_recovers_shifted_or_renamed_sheets(spark, archive, shift, rename):
    unshifted_df = sheets.detect_sheet_layout(spark, archive).filter("row_shift = 0")
    corrupted_columns = {"row_idx": col("row_idx") + shift, "sheet": rename("sheet")}
    cells_df = read_table(spark, archive, "sheet_cells").join(
        unshifted_df, list(SHEET_KEY), "semi"
    )
    expected_df = (
        sheets.load_sheets_by_layout(spark, archive)
        .join(unshifted_df, list(SHEET_KEY), "semi")
        .withColumns({"declared_sheet": col("sheet"), "row_shift": lit(shift)})
        .withColumns(corrupted_columns)
    )
    layouts_df = read_table(spark, archive, "sheet_layouts")
    assert rows(
        recover_misplaced_sheets(cells_df.withColumns(corrupted_columns), layouts_df)
    ) == rows(expected_df)


def test_recovery_skips_aligned_sheet_despite_similarly_named_layout(spark):
    sheet_name = DIVISIONS_SHEET.sheet
    cells = [
        (1, 1, sheet_name, 3, 3, "May 2024"),
        (1, 1, sheet_name, 4, 0, "01"),
        (1, 1, sheet_name, 4, 3, None),
    ]
    layouts = [astuple(DIVISIONS_SHEET), (f"{sheet_name} ", 0, 1, 0, 0, 1)]
    recovered_df = recover_misplaced_sheets(
        make_df(spark, "sheet_cells", cells), make_df(spark, "sheet_layouts", layouts)
    )
    assert rows(recovered_df) == []


def test_recovers_only_unambiguous_formatted_numbers(spark):
    expected_by_text = {
        "104.2*": 104.2,
        " -0,50 % ": -0.5,
        "0,125": 0.125,
        "1,234,567": 1_234_567,
        "1,592.4**": 1592.4,
        "\N{MINUS SIGN}1.5\N{NO-BREAK SPACE}": -1.5,
        "١٠٤٫٥": 104.5,
    }
    texts = [
        *expected_by_text,
        "12.5",
        "1,234",
        "1,23.4",
        "1 2",
        "*",
        "..",
        "inf",
        "1e999%",
        "",
        None,
    ]
    cells = [
        (1, 1, DIVISIONS_SHEET.sheet, 9, 3 + offset, text)
        for offset, text in enumerate(texts)
    ]
    recovered_df = recover_formatted_numbers(
        with_layout(make_df(spark, "sheet_cells", cells * 2), DIVISIONS_SHEET)
    )
    assert rows(recovered_df, "cell_text", "salvaged_number") == rows(
        expected_by_text.items()
    )


def test_decimal_shifts_flag_minority_scale_even_in_first_month(spark):
    levels_by_code = {
        "middle": [100.0, 1100.0, 121.0, None],
        "first": [1.0, 110.0, 121.0, 133.1],
        "no majority": [100.0, 110.0, 1210.0, 1331.0],
        "no power of ten": [100.0, 880.0, 121.0, -133.1],
    }
    records = [
        reading(code, month_offset, level, 10.0)
        for code, levels in levels_by_code.items()
        for month_offset, level in enumerate(levels)
    ]
    shifts_df = find_decimal_shifts(make_readings_df(spark, records * 2))
    assert_same_rows(
        shifts_df.select(CODE, "date_month", "places", "corrected_index"),
        [("first", month(0), -2, 100.0), ("middle", month(1), 1, 110.0)],
    )


def test_report_history_prefers_non_null_value_from_latest_ending_report(
    spark, tmp_path
):
    header = "date_month,date_label"
    duplicate_february_rows = "2024-02-01,x,2,\n2024-02-01,x,3,"
    reports = [
        (
            1,
            7,
            "groups",
            f"{header},All items,Tea\n2024-01-01,x,1,-\n{duplicate_february_rows}",
        ),
        (2, 7, "groups", f"{header},Tea,All items\n2024-01-01,x,4,5"),
        (3, 7, "foods", f"{header},Meat\n2024-01-01,x,6"),
        (4, 8, "foods", None),
    ]
    lookups = {"group_labels": GROUP_LABELS, "food_labels": FOOD_LABELS}
    archive = write_archive(tmp_path, report_files=reports, **lookups)
    assert rows(ingest.coded_report_history(spark, archive)) == [
        (7, "foods", "Meat", "0112", date(2024, 1, 1), 6, 3),
        (7, "groups", "All items", "0999", date(2024, 1, 1), 1, 1),
        (7, "groups", "All items", "0999", date(2024, 2, 1), 3, 1),
        (7, "groups", "Tea", None, date(2024, 1, 1), 4, 2),
    ]
