"""Test workbook queries on full archives against a per-file Python reference implementation."""

import pytest

from indexframe.conventions import FOODS_REPORT, GROUPS_REPORT, STANDARD_WORKBOOK
from indexframe.operators.intake import inspect_workbooks
from indexframe.plans import ingest, streams
from indexframe.plans.statements import load_statement
from indexframe.sources.lookups import LOOKUP_HEADERS
from indexframe.sources.tables import read_table
from tests.by_hand import Workbook
from tests.helpers import rows, run_sql, read_stored_rows

SHEET_KINDS = ("groups", "divisions")


@pytest.fixture(scope="module")
def books(any_archive):
    lookups = read_stored_rows(any_archive, "group_labels"), read_stored_rows(
        any_archive, "food_labels"
    )
    return [
        Workbook(file, *lookups)
        for file in read_stored_rows(any_archive, "workbook_files")
    ]


def deduplicate_by(records, column):
    return sorted(
        {row[column]: row for row in records if row[column] is not None}.values()
    )


def cells(book):
    return [
        (
            book.id,
            sheet,
            *position,
            *((value, None) if isinstance(value, str) else (None, value)),
        )
        for sheet in STANDARD_WORKBOOK.sheet_names
        for position, value in (book.sheets or {}).get(sheet, {}).items()
    ]


def expected_audit_rows(book):
    for kind in (*SHEET_KINDS, "foods"):
        table = book.readings[kind]
        counts = True, len(table), sum(reading.index is not None for reading in table)
        yield book.id, f"long_{kind}", *(
            counts if book.status == "ok" else (False, None, None)
        )
    for spec in (GROUPS_REPORT, FOODS_REPORT):
        table = book.wide(spec)
        counts = (
            True,
            len({cell[1] for cell in table}),
            sum(cell[-1] is not None for cell in table),
        )
        yield book.id, f"wide_{spec.kind}", *(counts if table else (False, None, None))


def expected_last_twelve_months(book):
    for spec in (GROUPS_REPORT, FOODS_REPORT):
        table = book.wide(spec)
        latest_months = sorted({cell[1] for cell in table})[-12:]
        yield from (
            (book.id, spec.kind, *cell[1:])
            for cell in table
            if cell[1] in latest_months
        )


def expected_readings(book):
    return [
        (
            book.id,
            kind,
            r.row,
            r.column,
            book.area_id,
            r.code,
            r.name,
            r.month,
            r.index,
            r.change,
        )
        for kind in SHEET_KINDS
        for r in book.readings[kind]
    ]


def expected_csv_exports(book):
    headers = {"divisions": LOOKUP_HEADERS["groups"][:2], **LOOKUP_HEADERS}
    headers["foods"] = ("name_food", "short_name_food", "code_food")
    for kind, label_columns in headers.items():
        header = ",".join([*label_columns, "date_month", "cpi_index", "pct_change"])
        for line_no, r in enumerate(book.readings[kind], start=1):
            labels = r.code or None, r.name, book.label(kind, r)[1]
            yield book.id, f"long_{kind}", line_no, header, *labels, r.month, r.index, r.change


@pytest.mark.parametrize(
    "query",
    [
        ingest.workbook_scan,
    ],
)
def test_results_are_independent_of_chunk_size(
    spark, hostile_archive, query, monkeypatch
):
    expected = rows(query(spark, hostile_archive))
    monkeypatch.setattr("indexframe.sources.workbooks.CHUNK_BYTES", 700)
    chunks_df = inspect_workbooks(read_table(spark, hostile_archive, "workbook_files"))
    assert not chunks_df.filter("chunk > 3").isEmpty()
    assert rows(query(spark, hostile_archive)) == expected


def test_span_check_uses_latest_claimed_date_range(spark, any_archive, books):
    metadata = run_sql(any_archive, load_statement("download_metadata_scan"))
    claims = dict.fromkeys(metadata["workbook_id"].to_pylist(), (None, None))
    order = "received_at", "claimed_last_month", "claimed_first_month", "workbook_id"
    claims |= {
        book_id: (first, last)
        for _, last, first, book_id in rows(metadata, *order)
        if first
    }
    spans = {book.id: book.intake()[-2:] for book in books}

    def build_expected_row(book_id):
        claimed = claims.get(book_id, (None, None))
        actual = spans.get(book_id, (None, None))
        statuses = {
            "no_file": book_id not in spans,
            "no_months": not actual[0],
            "no_claim": not claimed[0],
            "agrees": claimed == actual,
        }
        return (
            book_id,
            *claimed,
            *actual,
            next((s for s, applies in statuses.items() if applies), "differs"),
        )

    expected = map(build_expected_row, claims | spans)
    assert rows(ingest.metadata_span_check(spark, any_archive)) == rows(expected)
