"""Generate a small fuzzed archive with frequent ties, gaps, nulls and inconsistent spellings."""

import csv
import io
import json
import random
from dataclasses import astuple
from datetime import date, datetime, timedelta
from itertools import product

from indexframe.conventions import DIVISIONS_SHEET, GROUP_CODES, GROUPS_SHEET
from indexframe.sources.lookups import LOOKUP_HEADERS
from tests.helpers import reading, write_archive
from tests.workbook_builder import (
    FOOD_LABELS,
    GROUP_LABELS,
    make_workbook_file_row,
    build_xlsx_package,
    build_sheet_xml,
)

CODES = {
    "groups": ["0999", *GROUP_CODES, "12+13", " 03 ", "1", "Source: shops"],
    "divisions": [
        *(
            "0999",
            "09991",
            "099",
            "01",
            "0111",
            "0112",
            "01é9",
            "01111",
            "0111101",
            "121",
            "1311",
        ),
        *("0721", "0722", " 0111 ", "", "\N{GRINNING FACE}", "\N{FULLWIDTH DIGIT ONE}"),
    ],
}
NAMES = [
    None,
    "",
    "Food",
    "FOOD\N{NO-BREAK SPACE} ",
    "Fares ",
    "Fáres",
    'a,"b"\r\n\\',
    "Meat",
]
LEVELS = [None, 0.0, -5.0, 199.99, 200.0, 200.0, 2500.0]
CHANGES = [None, 0.0, -0.0, 10.0, -10.0, -100.0, 9.999]
CELLS = [
    *(None, "", "%", " INDEX\t", "% May 2024", "5/2024", "Jul.2024"),
    *("7.", "-", "1e999", "10.0", "1,234", "-0,5 %"),
]
VALUE_CELLS = [
    None,
    "-",
    "N/A",
    " 88.5 ",
    "1,234",
    0,
    100,
    100,
    99.99999999999999,
    -1e-7,
    2.5e12,
]
EDGE_CASE_LINES = [
    (None, "No code"),
    ("Source: shops", None),
    (10, "Meat"),
    ("0111.0", "Grain "),
]
ORDER_DATES = [None, *(datetime(year, 12, 31, 23, 30) for year in range(1995, 2004))]
START = datetime(2025, 9, 29)


def write_fuzzed_archive(archive_dir, seed=0):
    rng = random.Random(seed)
    timestamps = [
        datetime(2025, 12, 31, 22) + timedelta(hours=offset) for offset in range(4)
    ]
    cells = [
        (workbook_id, 1, sheet, row, column, rng.choice(CELLS))
        for workbook_id in range(8)
        for sheet in (GROUPS_SHEET.sheet, DIVISIONS_SHEET.sheet, "annex", "read me")
        for row in range(rng.choice([1, 6, 10, 10]))
        for column in rng.sample(range(12), 10)
    ]
    readings = list(_random_readings(rng))
    contents = [
        None,
        b"",
        b"<html>",
        build_xlsx_package({}),
        *(_random_workbook(rng) for _ in range(40)),
    ]
    descriptions = ("January 2023 - February 2025", "May 2024 - June 2024")
    metadata_payloads = [
        None,
        "{",
        "{}",
        *(json.dumps({"description": text}) for text in descriptions),
    ]
    weight_keys = list(product(range(5), (2021, 2023, 2024), GROUP_CODES))
    return write_archive(
        archive_dir,
        index_readings=rng.sample(readings, len(readings))
        + rng.choices(readings, k=2000),
        sheet_cells=cells + rng.choices(cells, k=300),
        sheet_layouts=[
            astuple(GROUPS_SHEET),
            astuple(DIVISIONS_SHEET),
            ("annex", 1, 0, 3, 2, 3),
        ],
        group_labels=GROUP_LABELS,
        food_labels=FOOD_LABELS,
        workbook_files=[
            make_workbook_file_row(
                workbook_id, content, workbook_id % 3, rng.choice(timestamps)
            )
            for workbook_id, content in enumerate(
                [*contents, *rng.choices(contents, k=10)]
            )
        ],
        download_metadata=[
            (rng.randrange(60), rng.choice(timestamps), rng.choice(metadata_payloads))
            for _ in range(90)
        ],
        lookup_files=[
            (file_id, "lookup.csv", _random_lookup(rng)) for file_id in range(30)
        ],
        report_files=[
            (file_id, file_id % 2, "foods", _random_report(rng))
            for file_id in range(30)
        ],
        basket_weights=[
            (
                weight_id,
                *key,
                rng.choice([None, 0.0, *range(1, 70)]),
                rng.choice(timestamps),
            )
            for weight_id, key in enumerate(2 * weight_keys)
        ],
        customer=list(enumerate([None, -1, 0, 1, 2, 3, 9])),
        orders=[
            (
                order_id,
                rng.choice([None, *range(8)]),
                rng.choice(LEVELS),
                rng.choice(ORDER_DATES),
            )
            for order_id in range(200)
        ],
    )


def _random_workbook(rng):
    def build_sheet(layout, labels):
        months = [
            date(2023 + offset // 12, offset % 12 + 1, 1)
            for offset in range(rng.choice([2, 14, 14]))
        ]
        dates = [
            *months,
            *rng.sample(["Jan.2023", "2/2025", "Average 2023", None, None], 2),
        ]
        dates = rng.sample(dates, len(dates)) if rng.random() < 0.95 else []
        if layout.header_row_idx == layout.date_row_idx:
            headers = [
                [
                    cell
                    for date_cell in dates
                    for cell in (date_cell, rng.choice(["%", "%", None]))
                ]
            ]
        else:
            headers = [rng.choices(["Index", "% change", None], k=len(dates)), dates]
        row_labels = [label[:2] for label in labels if rng.random() < 0.95]
        row_labels += rng.sample(
            [*EDGE_CASE_LINES, *row_labels], rng.choice([0, 0, 1, 3])
        )
        return build_sheet_xml(
            [
                *[[]] * layout.header_row_idx,
                *([None, None, None, *header] for header in headers),
                *(
                    [code, None, name, *rng.choices(VALUE_CELLS, k=len(headers[0]))]
                    for code, name in rng.sample(row_labels, len(row_labels))
                ),
            ]
        )

    division_labels = [*FOOD_LABELS, *((f"07{i}", f"Fare {i % 9}") for i in range(12))]
    labels_by_layout = {GROUPS_SHEET: GROUP_LABELS, DIVISIONS_SHEET: division_labels}
    return build_xlsx_package(
        {
            layout.sheet: build_sheet(layout, labels)
            for layout, labels in labels_by_layout.items()
        }
    )


def _random_lookup(rng):
    header = rng.choice([*LOOKUP_HEADERS.values(), ("code", "name", "label")])
    field_counts = rng.choices([3, 2], [20, 1], k=rng.randrange(5))
    return _fuzzed_csv_text(
        rng, [header, *(rng.choices(NAMES, k=count) for count in field_counts)]
    )


def _random_report(rng):
    header = [
        rng.choice(["date_month"] * 5 + ["month"]),
        "date_label",
        *rng.sample(NAMES[2:], 3),
    ]
    days = rng.choices(["2024-01-01", "2024-02-29", "2024-3-1", "Source: shops"], k=4)
    records = [
        [day, "A month", *rng.choices(VALUE_CELLS, k=rng.choice([2, 3, 3]))]
        for day in days
    ]
    return _fuzzed_csv_text(rng, [header, *records])


def _fuzzed_csv_text(rng, records):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n", "\n\n"])).writerows(
        records
    )
    text = buffer.getvalue()
    return rng.choice(
        [text, text, f"\N{BOM}{text}", text.rstrip(), f'{text}"', "", None]
    )


def _random_readings(rng):
    for release in range(1, 21):
        released_at = START + timedelta(days=rng.randrange(3))
        release_fields = {
            "release": release,
            "area_id": release % 5,
            "released_at": released_at,
            "loaded_at": released_at + timedelta(hours=rng.choice([0, 48, 49, 5000])),
        }
        month_offsets = range(rng.choice([0, 0, 20]), rng.choice([25, 40, 44]))
        num_duplicates = rng.choice([0, 2])
        for sheet_kind, codes in CODES.items():
            for code in rng.sample(codes, rng.randrange(len(codes))):
                names = rng.sample(NAMES + [f"Series {code}"] * 8, 2)
                anomaly_rate = rng.choice([0, 0.02, 0.5])
                is_constant = rng.random() < 0.3
                for offset in [
                    *month_offsets,
                    *rng.sample(month_offsets, num_duplicates),
                ]:
                    cpi_index = 200.0 if is_constant else rng.uniform(180, 220)
                    pct_change = (
                        0.1 if is_constant else offset % 5 + rng.uniform(-1.2, 1.2)
                    )
                    if rng.random() < anomaly_rate:
                        cpi_index = rng.choice(LEVELS)
                        pct_change = rng.choice(CHANGES)
                    if rng.random() >= anomaly_rate / 2:
                        labels = {"sheet_kind": sheet_kind, "name": rng.choice(names)}
                        yield reading(
                            code,
                            offset,
                            cpi_index,
                            pct_change,
                            **labels,
                            **release_fields,
                        )
