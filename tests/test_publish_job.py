"""Test the publish job's output files. All workbooks, including corrupt ones, are synthetic."""

import csv
from datetime import date

import pytest

from indexframe.cli import main
from indexframe.jobs.ingest import check_intake
from indexframe.operators.long_tables import long_groups
from tests.helpers import make_df, rows
from tests.workbook_builder import (
    FOOD_LABELS,
    GROUP_LABELS,
    make_workbook_file_row,
    build_xlsx_package,
    build_workbook,
    write_lookup,
)


def read_csv_files(folder):
    tables = []
    for path in sorted(folder.rglob("*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            tables.append(list(csv.reader(file)))
    return tables


def read_csv_records(folder):
    return [record for table in read_csv_files(folder) for record in table[1:]]


def make_workbook_files_df(spark, *contents):
    return make_df(
        spark,
        "workbook_files",
        [make_workbook_file_row(*pair) for pair in enumerate(contents)],
    )


@pytest.fixture
def inputs(tmp_path):
    folder = tmp_path / "new downloads"
    (folder / "area_id=7").mkdir(parents=True)
    (folder / "area_id=7" / "Prices [May] (2).XLSX").write_bytes(build_workbook())
    (folder / "failed.xlsx").write_bytes(b"")
    (folder / "notes.txt").write_text("not a workbook")
    group_lookup = write_lookup(tmp_path / "groups.csv", "groups", GROUP_LABELS)
    return (
        str(folder),
        group_lookup,
        write_lookup(tmp_path / "foods.csv", "foods", FOOD_LABELS),
    )


def test_publish_writes_five_tables_from_folder_and_csv_lookups(
    spark, inputs, tmp_path
):
    output = tmp_path / "out"
    folder, group_lookup, food_lookup = inputs
    lookup_args = f"--group-lookup={group_lookup}", f"--food-lookup={food_lookup}"
    main(["publish", folder, *lookup_args, f"--output={output}"])

    assert sorted(record[1:4] for record in read_csv_records(output / "workbooks")) == [
        ["0", "failed.xlsx", "unreadable"],
        ["7", "area_id=7/Prices [May] (2).XLSX", "ok"],
    ]
    [report] = (output / "wide_groups").rglob("*.csv")
    assert report.read_text() == (
        'date_month,date_label,All items,"Getting ""around""","Food, drink etc.",Miscellaneous\n'
        "2022-12-01,December 2022,100.0,,99.99999999999999,90.0\n"
        "2023-01-01,January 2023,102.0,120.5,110.0,300.0\n"
    )
    [[header, *_]] = read_csv_files(output / "wide_foods")
    assert header[2:] == ["All food and drink", "Meat", "Grain", "Other food products"]
    assert [record[1:] for record in read_csv_records(output / "long_groups")[2:5]] == [
        ["3", "07", "Fares ", 'Getting "around"', "2022-12-01", "", ""],
        ["4", "07", "Fares ", 'Getting "around"', "2023-01-01", "120.5", ""],
        ["5", "01", "Food", "Food, drink etc.", "2022-12-01", "99.99999999999999", ""],
    ]
    division_codes = [
        record[2] for record in read_csv_records(output / "long_divisions")[::2]
    ]
    assert division_codes == ["01", "0111", "01111", "0112", "0119"]
    food_lookup = [
        (record[4], record[6])
        for record in read_csv_records(output / "long_foods")[1::2]
    ]
    assert food_lookup == [
        ("01", "110.0"),
        ("0111", "105.0"),
        ("0112", "130.0"),
        ("0119", "400.0"),
    ]


def test_rejected_files_are_quarantined_unchanged(spark, tmp_path):
    undated = build_workbook(months=("Total", "2023"))
    contents = (
        build_workbook(),
        undated,
        build_xlsx_package({"read me": ""}),
        b"PK\3",
        None,
    )
    report_df = check_intake(make_workbook_files_df(spark, *contents), str(tmp_path))

    assert rows(report_df) == [
        (0, "ok", 2, 2, date(2022, 12, 1), date(2023, 1, 1)),
        (1, "no_months", 0, 0, None, None),
        (2, "missing_sheet", None, None, None, None),
        (3, "unreadable", None, None, None, None),
        (4, "unreadable", None, None, None, None),
    ]
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert (
        rows(quarantine_df, "workbook_id", "content") == list(enumerate(contents))[1:]
    )
