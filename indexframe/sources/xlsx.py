"""Extract cell values from selected sheets of an XLSX file (ECMA-376). Runs on the executors."""

import io
import math
import posixpath
import re
import zipfile
from collections.abc import Collection, Iterator
from datetime import datetime, timedelta
from itertools import chain, product
from string import ascii_uppercase, digits
from typing import NamedTuple
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

# Strings that statistical tools use to represent missing values.
MISSING_TEXTS = frozenset(
    ",NA,N/A,n/a,#N/A,#NA,#N/A N/A,<NA>,null,NULL,None,NaN,nan,-NaN,-nan,"
    "1.#IND,-1.#IND,1.#QNAN,-1.#QNAN".split(",")
)

# IDs of the built-in date and time number formats.
_DATE_FORMAT_IDS = frozenset(
    [*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)]
)
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_ESCAPED_CHARACTER = re.compile(r"_x((?![Dd][89A-Fa-f])[0-9A-Fa-f]{4})_")

# Columns are lettered A to Z, AA to ZZ and so on.
_COLUMN_LETTERS = chain(
    *(product(ascii_uppercase, repeat=length) for length in (1, 2, 3))
)
_COLUMN_INDEX_BY_LETTERS = {
    "".join(letters): col_idx for col_idx, letters in enumerate(_COLUMN_LETTERS)
}
_MAX_ROWS = 1 << 20
_CHUNK_BYTES = 1 << 14


class SheetRow(NamedTuple):
    """A row's cell text keyed by column index, and the indices of its numeric cells."""

    cells: dict[int, str]
    number_cols: list[int]


class _WorkbookContext(NamedTuple):
    """Workbook-level data needed to parse the cells of any sheet."""

    namespace: str
    shared_texts: list[str]
    date_styles: set[str]
    counts_from_1904: bool


def read_sheets(
    content: bytes, sheet_names: Collection[str]
) -> dict[str, dict[int, SheetRow]]:
    """Return the rows of each requested sheet that exists. Raises if the file is not valid XLSX."""
    with zipfile.ZipFile(io.BytesIO(content)) as package:

        def parse_part(part: str | None) -> Element:
            return (
                ElementTree.fromstring(package.read(part))
                if part
                else Element("absent")
            )

        workbook_part = _read_relationships(package, "")["officeDocument"]
        parts = _read_relationships(package, workbook_part)
        workbook = parse_part(workbook_part)
        namespace = workbook.tag.removesuffix("workbook")
        context = _WorkbookContext(
            namespace,
            [
                _read_rich_text(item, namespace)
                for item in parse_part(parts.get("sharedStrings"))
            ],
            _find_date_styles(parse_part(parts.get("styles"))),
            any(
                item.get("date1904") in ("1", "true")
                for item in workbook.findall("{*}workbookPr")
            ),
        )
        if workbook.find("{*}sheets") is None:
            raise ValueError("the file is not a spreadsheet")
        sheets = {}
        for sheet in workbook.iterfind("{*}sheets/{*}sheet"):
            if sheet.get("name") in sheet_names:
                [rel_id] = [
                    value for key, value in sheet.items() if key.endswith("}id")
                ]
                with package.open(parts[rel_id]) as stream:
                    sheets[sheet.get("name")] = _read_rows(stream, context)
        return sheets


def _read_relationships(package: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the relationship targets of ``part``, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    parts = {}
    for rel in ElementTree.fromstring(
        package.read(posixpath.join(folder, f"_rels/{name}.rels"))
    ):
        target = posixpath.normpath(posixpath.join(folder, rel.get("Target"))).lstrip(
            "/"
        )
        parts[rel.get("Id")] = parts[posixpath.basename(rel.get("Type"))] = target
    return parts


def _find_date_styles(styles: Element) -> set[str]:
    """Return the indices of cell styles that format numbers as dates or times."""
    is_date_format = dict.fromkeys(_DATE_FORMAT_IDS, True)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        placeholders = _FORMAT_LITERALS.sub("", custom_format.get("formatCode", ""))
        is_date_format[int(custom_format.get("numFmtId"))] = bool(
            re.search("(?i)[ymdhs]", placeholders)
        )
    return {
        str(style_idx)
        for style_idx, style in enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
        if is_date_format.get(int(style.get("numFmtId", 0)))
    }


def _read_rich_text(element: Element, namespace: str) -> str:
    """Concatenate and unescape rich text runs, excluding phonetic runs."""
    runs = [element, *element.findall(f"{namespace}r")]
    text = "".join([run.findtext(f"{namespace}t", "") for run in runs])
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _parse_column_index(address: str) -> int:
    """Return the 0-based column index of an address such as ``AB12``."""
    return _COLUMN_INDEX_BY_LETTERS[address.rstrip(digits)]


def _parse_row_index(address: str) -> int:
    """Return the 0-based row index of an address such as ``AB12`` or ``12``."""
    row_number = int(address.lstrip(ascii_uppercase))
    if not 0 < row_number <= _MAX_ROWS:
        raise ValueError(f"no such row: {address}")
    return row_number - 1


def _read_rows(
    stream: io.BufferedIOBase, context: _WorkbookContext
) -> dict[int, SheetRow]:
    rows, row_idx = {}, -1
    for element in _iter_rows_and_merges(stream, context.namespace):
        if element.tag.endswith("mergeCell"):
            _drop_merged_cells(rows, element.get("ref"))
            continue
        row_idx = _parse_row_index(element.get("r") or str(row_idx + 2))
        row = _read_row(element, context)
        if row.cells:
            rows[row_idx] = row
    return rows


def _iter_rows_and_merges(
    stream: io.BufferedIOBase, namespace: str
) -> Iterator[Element]:
    """Yield a sheet's rows, then its merged ranges, without holding the full XML tree in memory.

    Unlike ``iterparse``, this avoids the overhead of returning to Python for every cell.
    """
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    while chunk := stream.read(_CHUNK_BYTES):
        parser.feed(chunk)
        for sheet_data in document.iterfind(f"*/{namespace}sheetData"):
            # The last row may continue in the next chunk.
            yield from sheet_data[:-1]
            del sheet_data[:-1]
    parser.close()
    yield from document.iter(f"{namespace}row")
    yield from document.iter(f"{namespace}mergeCell")


def _read_row(element: Element, context: _WorkbookContext) -> SheetRow:
    value_tag = f"{context.namespace}v"
    cells, number_cols, col_idx = {}, [], -1
    for cell in element:
        address = cell.get("r")
        col_idx = _parse_column_index(address) if address else col_idx + 1
        cell_type = cell.get("t", "n")
        value = cell.findtext(value_tag)
        if cell_type != "n":
            text = _read_non_numeric_cell(cell, cell_type, value, context)
        elif not value or not math.isfinite(number := float(value)):
            continue
        elif cell.get("s", "0") in context.date_styles:
            text = _format_serial_date(number, context.counts_from_1904)
        else:
            text = str(int(number)) if number.is_integer() else repr(number)
            number_cols.append(col_idx)
        if text not in MISSING_TEXTS:
            cells[col_idx] = text
    return SheetRow(cells, number_cols)


def _read_non_numeric_cell(
    cell: Element, cell_type: str, value: str | None, context: _WorkbookContext
) -> str:
    """Return the text of a non-numeric cell, or an empty string for an error cell."""
    if cell_type == "inlineStr":
        inline_string = cell.find(f"{context.namespace}is")
        return (
            ""
            if inline_string is None
            else _read_rich_text(inline_string, context.namespace)
        )
    if cell_type == "e" or not value:
        return ""
    if cell_type == "s":
        return context.shared_texts[int(value)]
    if cell_type == "b":
        return str(value in ("1", "true"))
    if cell_type == "d" and "-" in value:
        return (
            datetime.fromisoformat(value).replace(tzinfo=None).isoformat(" ", "seconds")
        )
    return value


def _format_serial_date(days: float, uses_1904_epoch: bool) -> str:
    """Format an Excel serial date. Out-of-range dates return an empty string, like error cells."""
    if uses_1904_epoch:
        epoch = datetime(1904, 1, 1)
    else:
        # Excel's 1900 leap year bug: day 60 is the nonexistent 29 February 1900.
        epoch = datetime(1899, 12, 31 if days < 60 else 30)
    try:
        timestamp = epoch + timedelta(milliseconds=round(days * 86_400_000))
    except OverflowError:
        return ""
    return timestamp.isoformat(" ", "seconds")


def _drop_merged_cells(rows: dict[int, SheetRow], merged_range: str) -> None:
    """Keep only the top-left cell of a merged range."""
    corners = merged_range.split(":")
    top = _parse_row_index(corners[0])
    left = _parse_column_index(corners[0])
    columns = range(left, _parse_column_index(corners[-1]) + 1)
    for row_idx in rows.keys() & range(top, _parse_row_index(corners[-1]) + 1):
        cells = rows[row_idx].cells
        for col_idx in cells.keys() & columns:
            if (row_idx, col_idx) != (top, left):
                del cells[col_idx]
