"""Builders for small XLSX and lookup files used in tests. All names and values are synthetic."""

import csv
import io
import zipfile
from datetime import date, datetime
from itertools import starmap
from string import ascii_uppercase
from xml.sax.saxutils import escape, quoteattr

from indexframe.conventions import DIVISIONS_SHEET, GROUPS_SHEET
from indexframe.sources.lookups import LOOKUP_HEADERS

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
DATE_STYLE = '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs>'

GROUP_LABELS = [
    ("0999", "Whole basket", "All items", 1),
    ("07", "Fares ", 'Getting "around"', 2),
    ("01", "Food", "Food, drink etc.", 3),
    ("02", "Spirits", "Spirits", 4),
    ("12+13", "Sundries", "Miscellaneous", 5),
]
FOOD_LABELS = [
    ("01", "Food", "All food and drink", 1),
    ("0112", "Meat", "Meat", 2),
    ("0111", "Grain", "Grain", 3),
    ("0119", "Other", "Other food products", 4),
]
GROUP_ROWS = [
    ("0999", "Whole basket", 100, 102, 2),
    ("01", "Food", 99.99999999999999, 110, 10),
    ("02", "Spirits", 500, 900, 80),
    ("07", "Fares ", "-", 120.5, None),
    ("12+13", "Sundries", 90, 300, 233.3),
]
DIVISION_ROWS = [
    ("0119", "Other", 95, 400, None),
    ("01", "Food", 1, 2, 100),
    ("0112", "Meat", 100, 130, 30),
    ("0111", "Grain", 100, 105, 5),
    ("01111", "Rice", 100, 101, 1),
]


def build_xlsx_package(sheets, shared="", styles=DATE_STYLE, properties=""):
    """Return XLSX bytes built from a mapping of sheet names to XML bodies."""

    def build_relationships_xml(*relationships):
        items = (
            f'<Relationship Id="{i}" Type="{RELATIONSHIPS_NS}/{k}" Target="{t}"/>'
            for i, k, t in relationships
        )
        return f"<Relationships>{''.join(items)}</Relationships>"

    sheets_xml = "".join(
        f'<sheet name={quoteattr(s)} r:id="s{n}"/>' for n, s in enumerate(sheets)
    )
    parts = {
        "_rels/.rels": build_relationships_xml(
            ("main", "officeDocument", "xl/workbook.xml")
        ),
        "xl/workbook.xml": f"""<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}">
            {properties}<sheets>{sheets_xml}</sheets></workbook>""",
        "xl/_rels/workbook.xml.rels": build_relationships_xml(
            ("texts", "sharedStrings", "/xl/texts.xml"),
            ("looks", "styles", "styles.xml"),
            *(
                (f"s{n}", "worksheet", f"worksheets/{n}.xml")
                for n in range(len(sheets))
            ),
        ),
        "xl/texts.xml": f'<sst xmlns="{SPREADSHEET_NS}">{shared}</sst>',
        "xl/styles.xml": f'<styleSheet xmlns="{SPREADSHEET_NS}">{styles}</styleSheet>',
    }
    for sheet_idx, body in enumerate(sheets.values()):
        parts[f"xl/worksheets/{sheet_idx}.xml"] = (
            f'<worksheet xmlns="{SPREADSHEET_NS}">{body}</worksheet>'
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(zipfile.ZipInfo(name), text)
    return buffer.getvalue()


def build_sheet_xml(grid):
    """Return the XML body of a sheet whose rows are sequences of values."""

    def build_cell_xml(address, value):
        if value is None:
            return f'<c r="{address}"/>'
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        if isinstance(value, date):
            return (
                f'<c r="{address}" s="1"><v>{(value - date(1899, 12, 30)).days}</v></c>'
            )
        return f'<c r="{address}"><v>{value!r}</v></c>'

    def build_row_xml(row_number, values):
        cells = (
            build_cell_xml(f"{get_column_letters(col_idx)}{row_number}", value)
            for col_idx, value in enumerate(values)
        )
        return f"<row>{''.join(cells)}</row>"

    return f"<sheetData>{''.join(starmap(build_row_xml, enumerate(grid, start=1)))}</sheetData>"


def get_column_letters(col_idx):
    """Convert a 0-based column index to Excel column letters."""
    return (
        get_column_letters(col_idx // 26 - 1) if col_idx >= 26 else ""
    ) + ascii_uppercase[col_idx % 26]


def build_workbook(
    groups=GROUP_ROWS, divisions=DIVISION_ROWS, months=("Dec.2022", date(2023, 1, 15))
):
    """Return a workbook with two months, of which only the second has a % column."""

    def build_data_rows(series):
        return [(code, None, *rest) for code, *rest in series]

    labels = ("Code", None, "Name")
    group_grid = [
        ["Title"],
        [],
        [],
        [],
        [],
        (*labels, *months, "%"),
        *build_data_rows(groups),
    ]
    headers = [(*labels, "Index", "Index", "% change"), (None, None, None, *months)]
    division_grid = [["Title"], [], *headers, *build_data_rows(divisions)]
    return build_xlsx_package(
        {
            DIVISIONS_SHEET.sheet: build_sheet_xml(division_grid),
            GROUPS_SHEET.sheet: build_sheet_xml(group_grid),
        }
    )


def make_workbook_file_row(
    workbook_id, content, area_id=1, fetched_at=datetime(2025, 6, 1)
):
    """Return a row for the ``workbook_files`` table."""
    return workbook_id, area_id, f"prices-{workbook_id}.xlsx", fetched_at, content


def write_lookup(path, kind, labels):
    """Write a lookup CSV with a UTF-8 byte-order mark to mimic a spreadsheet export."""
    with path.open("w", encoding="utf-8-sig", newline="") as file:
        csv.writer(file).writerows(
            [LOOKUP_HEADERS[kind], *(label[:3] for label in labels)]
        )
    return str(path)
