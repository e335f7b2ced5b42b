"""Pure-Python reference implementation of workbook publishing, used to verify the Spark jobs."""

import calendar
import io
import math
import re
import zipfile
from collections import Counter, namedtuple
from datetime import date, datetime, timedelta
from xml.dom import minidom

from indexframe.conventions import DIVISIONS_SHEET, GROUPS_SHEET
from indexframe.sources.xlsx import MISSING_TEXTS

Reading = namedtuple("Reading", "code month column row name index change")
MONTH_WORDS = {"sept": 9} | {
    names[number].lower(): number
    for names in (calendar.month_name, calendar.month_abbr)
    for number in range(1, 13)
}


def month_of(text):
    text = text.strip(" ")
    if match := re.fullmatch(
        r"(\d{4})-(\d\d)-(\d\d)(?:[ T].*)?", text, re.DOTALL | re.ASCII
    ):
        year, month, day = match.groups()
    elif match := re.fullmatch(r"(\d\d?)/(?:(\d\d?)/)?(\d{4})", text, re.ASCII):
        month, day, year = match.groups("1")
    else:
        tokens = re.findall("[A-Za-z]+|[0-9]+", text.replace(".", ""))
        months = [
            MONTH_WORDS[token.lower()]
            for token in tokens
            if token.lower() in MONTH_WORDS
        ]
        years = [token for token in tokens if token.isdigit() and len(token) == 4]
        if len(months) != 1 or len(years) != 1:
            return None
        year, month, day = years[0], months[0], 1
    try:
        parsed_date = date(int(year), int(month), int(day))
    except ValueError:
        return None
    return parsed_date.replace(day=1) if 1900 <= parsed_date.year <= 2199 else None


def number_of(value):
    if isinstance(value, str):
        is_decimal = re.fullmatch(
            r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", value, re.ASCII
        )
        return float(value) if is_decimal and math.isfinite(float(value)) else None
    return value


def cell_to_text(value):
    if isinstance(value, float):
        return str(int(value) if value.is_integer() else value)
    return value


def decode(content):
    """Return all sheets as ``{(row, column): text or float}``, or None for an unreadable file."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return None

    def find_nodes(part, tag):
        part_exists = part in archive.namelist()
        return (
            minidom.parseString(archive.read(part)).getElementsByTagName(tag)
            if part_exists
            else []
        )

    def get_text(node, tag):
        return "".join(
            child.data
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )

    shared_strings = [
        get_text(item, "t") for item in find_nodes("xl/sharedStrings.xml", "si")
    ]
    custom_date_formats = [
        n
        for n in find_nodes("xl/styles.xml", "numFmt")
        if "yy" in n.getAttribute("formatCode")
    ]
    date_format_ids = {
        "14",
        "17",
        *(node.getAttribute("numFmtId") for node in custom_date_formats),
    }
    style_format_ids = [
        n.getAttribute("numFmtId")
        for n in find_nodes("xl/styles.xml", "cellXfs")[0].childNodes
    ]
    is_1904 = b'date1904="1"' in archive.read("xl/workbook.xml")
    epoch = datetime(1904, 1, 1) if is_1904 else datetime(1899, 12, 30)
    part_paths = {
        rel.getAttribute("Id"): "xl/" + rel.getAttribute("Target").removeprefix("/xl/")
        for rel in find_nodes("xl/_rels/workbook.xml.rels", "Relationship")
    }

    def parse_value(cell):
        cell_type = cell.getAttribute("t")
        raw = get_text(cell, "v")
        if cell_type in ("inlineStr", "e") or not raw:
            return get_text(cell, "t")
        if cell_type:
            return (
                shared_strings[int(raw)]
                if cell_type == "s"
                else str(raw == "1") if cell_type == "b" else raw
            )
        if style_format_ids[int(cell.getAttribute("s") or 0)] in date_format_ids:
            return str(epoch + timedelta(days=float(raw)))
        return float(raw)

    def parse_coordinates(cell):
        letters, digits = re.fullmatch(r"(\D+)(\d+)", cell.getAttribute("r")).groups()
        column = sum(
            (ord(letter) - 64) * 26**power for power, letter in enumerate(letters[::-1])
        )
        return int(digits) - 1, column - 1

    return {
        sheet.getAttribute("name"): {
            parse_coordinates(cell): parse_value(cell)
            for cell in find_nodes(part_paths[sheet.getAttribute("r:id")], "c")
            if parse_value(cell) not in MISSING_TEXTS
        }
        for sheet in find_nodes("xl/workbook.xml", "sheet")
    }


def find_month_columns(cells, layout):
    """Return ``(month, index column, % column)`` tuples from left to right."""
    month_columns, pct_col = [], None
    for column in sorted(
        c for r, c in cells if r == layout.date_row_idx and c > layout.name_col
    ):
        month = month_of(cell_to_text(cells[layout.date_row_idx, column]))
        if month and column != pct_col:
            has_pct = "%" in cell_to_text(
                cells.get((layout.header_row_idx, column + 1), "")
            )
            pct_col = column + 1 if has_pct else None
            month_columns.append((month, column, pct_col))
    return month_columns


class Workbook:
    """A parsed ``workbook_files`` row and its expected published outputs."""

    def __init__(self, file, group_labels, food_labels):
        self.id = file["workbook_id"]
        self.area_id = file["area_id"]
        self.fetched_at = file["fetched_at"]
        self.sheets = decode(file["content"])
        self.months = [
            (
                find_month_columns(self.sheets[layout.sheet], layout)
                if layout.sheet in (self.sheets or {})
                else None
            )
            for layout in (GROUPS_SHEET, DIVISIONS_SHEET)
        ]
        rejection_checks = {
            "unreadable": self.sheets is None,
            "missing_sheet": None in self.months,
            "no_months": [] in self.months,
        }
        self.status = next(
            (reason for reason, failed in rejection_checks.items() if failed), "ok"
        )
        self.labels = {
            kind: {
                (code, name): (line_no, short_name)
                for code, name, short_name, line_no in map(dict.values, rows)
            }
            for kind, rows in (
                ("groups", group_labels),
                ("foods", food_labels),
                ("divisions", []),
            )
        }
        groups, divisions = map(
            self._load, (GROUPS_SHEET, DIVISIONS_SHEET), self.months
        )
        self.readings = {
            "groups": sorted(
                groups, key=lambda r: (self.label("groups", r)[0], r.month, r[:4])
            ),
            "divisions": divisions,
            "foods": [r for r in groups if r.code == "01"]
            + [r for r in divisions if r.code[:2] == "01" and len(r.code) == 4],
        }

    def _load(self, layout, month_columns):
        if self.status != "ok":
            return []
        cells = self.sheets[layout.sheet]
        return sorted(
            Reading(
                cell_to_text(code).removesuffix(".0"),
                month,
                index_col,
                row,
                cell_to_text(cells.get((row, layout.name_col))),
                number_of(cells.get((row, index_col))),
                number_of(cells.get((row, pct_col))),
            )
            for (row, column), code in cells.items()
            if column == layout.code_col and row >= layout.data_start_row
            for month, index_col, pct_col in month_columns
        )

    def label(self, kind, reading):
        return self.labels[kind].get((reading.code, reading.name), (math.inf, None))

    def intake(self):
        months = [
            entry[0] for month_columns in self.months for entry in month_columns or []
        ]
        counts = [
            None if month_columns is None else len(month_columns)
            for month_columns in self.months
        ]
        return (
            self.id,
            self.status,
            *counts,
            min(months, default=None),
            max(months, default=None),
        )

    def long(self, kind):
        rows = []
        for position, r in enumerate(self.readings[kind], start=1):
            short_name = self.label(kind, r)[1]
            labels_by_kind = {
                "groups": (r.code, r.name, short_name),
                "foods": (r.name, short_name, r.code),
            }
            labels = labels_by_kind.get(kind, (r.code, r.name))
            rows.append((self.id, position, *labels, r.month, r.index, r.change))
        return rows

    def wide(self, spec):
        labelled = [(self.label(spec.kind, r)[1], r) for r in self.readings[spec.kind]]
        months = sorted({r.month for _, r in labelled})
        ranked = sorted(
            (r.index is None, -(r.index or 0), r.code, label or "")
            for label, r in labelled
            if r.month == months[-1] and r.code not in spec.unranked_codes
        )
        header = [spec.first_label, *(entry[-1] for entry in ranked), spec.last_label]
        key_counts = Counter((r.month, label) for label, r in labelled)
        if (
            not set(header) <= {label for label, _ in labelled}
            or max(key_counts.values()) > 1
        ):
            return []
        index_values = {(r.month, label): r.index for label, r in labelled}
        return [
            (
                self.id,
                month,
                f"{month:%B %Y}",
                position,
                label,
                index_values.get((month, label)),
            )
            for month in months
            for position, label in enumerate(header, start=1)
        ]
