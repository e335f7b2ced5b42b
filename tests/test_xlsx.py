"""Tests for decoding hand-written sheet XML. The corrupt files are synthetic."""

import io
import zipfile

import pytest

from indexframe.sources.workbooks import (
    decode_workbooks,
    find_decoding_errors,
    explode_workbook_cells,
)
from indexframe.sources.xlsx import read_sheets
from tests.helpers import make_df, rows
from tests.workbook_builder import (
    make_workbook_file_row,
    build_xlsx_package,
    build_sheet_xml,
)


def texts(body, **parts):
    grid = read_sheets(build_xlsx_package({"s": body}, **parts), ["s"])["s"]
    return {
        (row_idx, col_idx): text
        for row_idx, row in grid.items()
        for col_idx, text in row.cells.items()
    }


def parse_single_cell(cell, **parts):
    return texts(f"<sheetData><row>{cell}</row></sheetData>", **parts).get((0, 0))


@pytest.mark.parametrize(
    ("cell", "expected"),
    [
        ("<c><v>10.0</v></c>", "10"),
        ("<c><v>99.999999999999986</v></c>", "99.99999999999999"),
        ("<c><f>1/4</f><v>0.25</v></c>", "0.25"),
        ("<c><f>1/4</f></c>", None),
        ('<c t="str"><f>A2</f><v> - </v></c>', " - "),
        ('<c t="e"><v>#DIV/0!</v></c>', None),
        ('<c t="b"><v>0</v></c>', "False"),
        ('<c t="d"><v>2024-03-01T12:30:00Z</v></c>', "2024-03-01 12:30:00"),
        ('<c t="inlineStr"><is><t>N/A</t></is></c>', None),
        ('<c t="inlineStr"><is><t>N/A </t></is></c>', "N/A "),
        ('<c t="inlineStr"><is><t>a_x000D_b_x005F_x0041_</t></is></c>', "a\rb_x0041_"),
        ('<c s="1"><v>45352.5</v></c>', "2024-03-01 12:00:00"),
        ('<c s="1"><v>59</v></c>', "1900-02-28 00:00:00"),
        ('<c s="1"><v>1e12</v></c>', None),
    ],
)
def test_cell_values(cell, expected):
    assert parse_single_cell(cell) == expected


def test_concatenates_shared_rich_text_without_phonetic_runs():
    shared_strings = "<si><t>x</t></si><si><r><t>Gr</t></r><r><t>ain </t></r><rPh><t>hint</t></rPh></si>"
    assert parse_single_cell('<c t="s"><v>1</v></c>', shared=shared_strings) == "Grain "


def test_supports_1904_date_system():
    cell = '<c s="1"><v>43890</v></c>'
    assert (
        parse_single_cell(cell, properties='<workbookPr date1904="true"/>')
        == "2024-03-01 00:00:00"
    )


@pytest.mark.parametrize(
    ("code", "is_date"),
    [
        ("mmm\\ yy", True),
        ("[$-409]d-mmm", True),
        ("0;[Red]0&quot; days&quot;", False),
        ("0\\m", False),
    ],
)
def test_custom_formats_parse_as_dates_only_with_date_tokens(code, is_date):
    styles = f"""<numFmts><numFmt numFmtId="170" formatCode="{code}"/></numFmts>
        <cellXfs><xf numFmtId="170"/></cellXfs>"""
    expected = "2024-03-01 00:00:00" if is_date else "45352"
    assert parse_single_cell("<c><v>45352</v></c>", styles=styles) == expected


def test_sparse_cells_keep_position_and_merged_ranges_keep_top_left_cell():
    body = """<sheetData>
        <row r="3"><c r="B3"><v>1</v></c><c><v>2</v></c><c r="AB3"><v>3</v></c></row>
        <row><c r="C4"><v>4</v></c><c><v>5</v></c></row>
        </sheetData><mergeCells><mergeCell ref="B3:C4"/></mergeCells>"""
    assert texts(body) == {(2, 1): "1", (2, 27): "3", (3, 3): "5"}


def test_large_sheet_preserves_cells_across_chunk_boundaries():
    grid = [[f"é{row}", *range(row % 50 * 30)] for row in range(200)]
    expected = {
        (r, c): str(value) for r, row in enumerate(grid) for c, value in enumerate(row)
    }
    assert texts(build_sheet_xml(grid)) == expected


def test_ignores_oversized_unused_zip_entry():
    buffer = io.BytesIO(build_xlsx_package({"a": build_sheet_xml([[1]])}))
    with zipfile.ZipFile(buffer, "a") as archive:
        archive.writestr("xl/media/film.bin", b"")
        # Fake the size in the ZIP central directory only; the entry itself is empty.
        archive.getinfo("xl/media/film.bin").file_size = 1 << 40
    assert read_sheets(buffer.getvalue(), ["a"])["a"][0].cells == {0: "1"}


def test_invalid_file_yields_no_cells_without_affecting_other_files(spark):
    valid_xlsx = build_xlsx_package(
        {"a ": build_sheet_xml([["7", 7]]), "other": build_sheet_xml([[1]])}
    )
    malformed_xlsx = build_xlsx_package({"a ": "<sheetData><row><c><v>1</v></c></row>"})
    renamed_sheet_xlsx = build_xlsx_package({"a": build_sheet_xml([[1]])})
    contents = [
        valid_xlsx,
        None,
        b"",
        b"<html>",
        valid_xlsx[:-30],
        malformed_xlsx,
        renamed_sheet_xlsx,
    ]
    files_df = make_df(
        spark,
        "workbook_files",
        [make_workbook_file_row(*pair) for pair in enumerate(contents)],
    )
    decoded_df = decode_workbooks(files_df, ["a "])

    assert rows(explode_workbook_cells(decoded_df)) == [
        (0, "a ", 0, 0, "7", None),
        (0, "a ", 0, 1, None, 7.0),
    ]
    assert rows(
        find_decoding_errors(decoded_df, ["a "]),
        "file_name",
        "problem",
        "absent_sheets",
    ) == [
        *(
            (f"prices-{workbook_id}.xlsx", "unreadable", None)
            for workbook_id in range(1, 6)
        ),
        ("prices-6.xlsx", "missing_sheet", ["a "]),
    ]
