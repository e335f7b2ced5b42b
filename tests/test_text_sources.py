"""Tests for parsing lookups, legacy reports and portal metadata. Malformed inputs are synthetic."""

import csv
import io
import re
from datetime import date, datetime

from indexframe.jobs import ingest as jobs
from indexframe.plans import ingest
from indexframe.sources.lookups import LOOKUP_HEADERS, read_lookup_folder
from tests.by_hand import number_of
from tests.helpers import make_df, rows, read_stored_rows

HEADER = ",".join(LOOKUP_HEADERS["foods"])


def parse_csv(content):
    """Parse CSV text into a header and records; both are empty for missing or malformed input."""
    buffer = io.StringIO((content or "").removeprefix("﻿"), newline="")
    try:
        header, *records = [
            fields for fields in csv.reader(buffer, strict=True) if fields
        ] or [[]]
    except csv.Error:
        return [], []
    return header, records


def parse_lookups(data_dir):
    kind_by_header = {header: kind for kind, header in LOOKUP_HEADERS.items()}
    for file in read_stored_rows(data_dir, "lookup_files"):
        header, records = parse_csv(file["content"])
        kind = (
            kind_by_header.get(tuple(header))
            if all(len(fields) == 3 for fields in records)
            else None
        )
        yield file["file_id"], kind, records if kind else []


def test_lookup_records_match_python_reference(spark, any_archive):
    expected = [
        (file_id, line_no, kind, *(field or None for field in fields))
        for file_id, kind, records in parse_lookups(any_archive)
        for line_no, fields in enumerate(records, start=1)
    ]
    assert rows(ingest.lookup_csv_scan(spark, any_archive)) == rows(expected)


def test_lookup_validation_matches_python_reference(spark, any_archive):
    def validate_lookup(file_id, kind, records):
        labels = [label.lower() for _, _, label in records if label]
        error_counts = (
            sum(not code for code, _, _ in records),
            len(records) - len(labels),
            len(records) - len({(code, name) for code, name, _ in records}),
            len(labels) - len(set(labels)),
        )
        counts = (len(records), *error_counts) if kind else [None] * 5
        return file_id, bool(records) and not any(error_counts), *counts

    expected = [validate_lookup(*lookup) for lookup in parse_lookups(any_archive)]
    assert rows(ingest.lookup_check(spark, any_archive)) == rows(expected)


def test_backfill_matches_python_reference(spark, any_archive):
    expected = []
    files = read_stored_rows(any_archive, "report_files")
    for report_id, area_id, kind, content in map(dict.values, files):
        header, records = parse_csv(content)
        expected += [
            (
                report_id,
                line_no,
                position,
                area_id,
                kind,
                label,
                month,
                number_of(raw_value),
            )
            for line_no, fields in enumerate(records, start=1)
            if header[:2] == ["date_month", "date_label"] and len(fields) == len(header)
            if re.fullmatch(r"\d{4}-\d\d-\d\d", fields[0])
            for month in [date.fromisoformat(fields[0]).replace(day=1)]
            for position, (label, raw_value) in enumerate(
                zip(header[2:], fields[2:]), start=1
            )
        ]
    assert rows(ingest.wide_report_backfill(spark, any_archive)) == rows(expected)


def test_lookup_scan_preserves_line_order_and_reports_rejection_reasons(
    spark, tmp_path
):
    file_contents = {
        "good": f'﻿{HEADER}\r\n\r\n0124,"Water, ""still""\n",вода \r\n0111,"",',
        "empty": "",
        "unclosed_quote": f'{HEADER}\n01,"Food,Food',
        "unknown_header": "a,b,c\n01,Food,Food",
        "wrong_field_count": f"{HEADER}\n01,Food,Food\n \n",
    }
    for name, text in file_contents.items():
        (tmp_path / f"{name}.csv").write_bytes(text.encode())
    records_df = jobs.scan_lookups(
        read_lookup_folder(spark, str(tmp_path)), str(tmp_path / "out")
    )

    assert rows(records_df.drop("file_id")) == [
        (1, "foods", "0124", 'Water, "still"\n', "вода "),
        (2, "foods", "0111", None, None),
    ]
    rejected_df = spark.read.parquet(str(tmp_path / "out" / "rejected"))
    assert rows(rejected_df, "file_name", "reason") == [
        (f"{n}.csv", n) for n in file_contents if n != "good"
    ]


def test_only_complete_json_objects_are_valid_and_malformed_fields_become_null(
    spark, tmp_path
):
    valid_payloads = [
        """{"id": "a", "microdata": true, "size": "1.5M", "last_modified": "2025-03-30T02:30:00.5",
            "description": "May 2024 - June 2025, July 2020 - May 2021 (2018 =100)", "x": [1]}""",
        """{"id": "b", "microdata": "maybe", "size": "1.5 M",
            "last_modified": "2025-02-30T00:00:00"}""",
    ]
    invalid_payloads = [
        None,
        "",
        "null",
        '[{"id": "a"}]',
        '{"id": "a"',
        '{"id": "a"} x',
        "{'id': 'a'}",
    ]
    invalid_payloads += ['{"id":"a"},null] junk', '{"id":"a"},{"id":"b"}] junk']
    received_at = datetime(2025, 1, 1)
    records = [
        (workbook_id, received_at, body)
        for workbook_id, body in enumerate(valid_payloads + invalid_payloads)
    ]
    duplicated_df = make_df(spark, "download_metadata", records * 2)
    catalogue_df = jobs.catalogue_downloads(duplicated_df, str(tmp_path))

    first_row, second_row, *invalid_rows = (row[2:] for row in rows(catalogue_df))
    assert first_row[:5] == (
        True,
        "a",
        None,
        True,
        datetime(2025, 3, 30, 2, 30, 0, 500_000),
    )
    assert first_row[5:] == (1.5 * 2**20, date(2024, 5, 1), date(2025, 6, 1), 2018)
    assert second_row == (True, "b", *[None] * 7)
    assert invalid_rows == [(False, *[None] * 8)] * len(invalid_payloads)
    assert rows(spark.read.parquet(str(tmp_path / "quarantine"))) == records[2:]
