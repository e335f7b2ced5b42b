"""End-to-end CLI tests using synthetic workbooks and lookups."""

import csv
from datetime import date, datetime

import pytest

from indexframe.cli import main
from indexframe.plans.catalogue import get_all_queries, parse_parameters
from tests.helpers import reading, rows, write_archive
from tests.workbook_builder import (
    FOOD_LABELS,
    GROUP_LABELS,
    build_workbook,
    write_lookup,
)


@pytest.fixture
def run(spark, tmp_path):
    """Run a command and return its saved result."""

    def run_command(*args):
        main([*map(str, args), f"--output={tmp_path / 'out'}", f"--save={tmp_path}"])
        return spark.read.parquet(str(tmp_path / "result"))

    return run_command


@pytest.fixture
def downloads(tmp_path):
    folder = tmp_path / "downloads"
    folder.mkdir()
    (folder / "may.xlsx").write_bytes(build_workbook())
    return folder


@pytest.fixture
def lookups(tmp_path):
    return (
        f"--group-lookup={write_lookup(tmp_path / 'groups.csv', 'groups', GROUP_LABELS)}",
        f"--food-lookup={write_lookup(tmp_path / 'foods.csv', 'foods', FOOD_LABELS)}",
    )


def test_list_prints_all_queries_with_descriptions(capsys):
    main(["list"])
    listed = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(listed) == list(get_all_queries())


def test_describe_prints_query_parameters(capsys):
    main(["describe", "rebase_index"])
    assert "base_year=2024" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "row_count"),
    [
        (["intake"], 1),
        (["cells"], 62),
        (["merge", "--batch=../May 2025"], 20),
        (["watch"], 20),
    ],
)
def test_commands_process_workbook_folder(run, downloads, command, row_count):
    assert run(*command, downloads).count() == row_count


def test_publish_new_skips_already_published_files(run, downloads, lookups):
    run("publish-new", downloads, lookups[0])
    (downloads / "june.xlsx").write_bytes(build_workbook())
    assert rows(run("publish-new", downloads, lookups[0]), "run_no", "group_rows") == [
        (2, 10)
    ]


def test_config_file_overrides_sheet_and_report_layouts(
    run, downloads, lookups, tmp_path
):
    config = tmp_path / "publisher.toml"
    config.write_text("""
        [groups_sheet]
        data_start_row = 7
        [groups_report]
        first_label = "Spirits"
        unranked_codes = ["02", "07", "12+13"]
    """)
    run(
        "publish",
        downloads / "may.xlsx",
        *lookups,
        "--config",
        config,
        "--tables",
        "wide_groups",
    )

    [report] = (tmp_path / "out" / "wide_groups").rglob("*.csv")
    header = next(csv.reader(report.read_text().splitlines()))
    assert header[2:] == ["Spirits", "Food, drink etc.", "Miscellaneous"]
    assert not (tmp_path / "out" / "long_groups").exists()


def test_unknown_config_setting_is_reported(run, downloads, tmp_path, capsys):
    config = tmp_path / "publisher.toml"
    config.write_text("[groups_sheet]\ncode_column = 1")
    with pytest.raises(SystemExit):
        run("intake", downloads, "--config", config)
    assert "unknown settings: code_column" in capsys.readouterr().err


def test_only_labelled_tables_require_lookup(run, downloads):
    assert rows(
        run("publish", downloads, "--tables", "long_divisions"), "row_count"
    ) == [(10,)]
    with pytest.raises(ValueError, match="publishing foods needs their lookup"):
        run("publish", downloads, "--tables", "long_foods")


def test_query_accepts_key_value_parameters(run, tmp_path):
    readings = [
        reading(code, sheet_kind="divisions") for code in ("0111", "072", "0721")
    ]
    archive = write_archive(tmp_path / "archive", index_readings=readings)
    level_df = run("query", archive, "hierarchy_level", "prefix=07", "length=3")
    assert rows(level_df, "code_good_service") == [("072",)]


def test_parameters_are_cast_to_type_of_default():
    queries = get_all_queries()
    assert parse_parameters(queries["readings_as_of"], ["cut_off=2024-05-01"]) == {
        "cut_off": datetime(2024, 5, 1)
    }
    assert parse_parameters(queries["forecast_index"], ["first_month=2024-05-01"]) == {
        "first_month": date(2024, 5, 1)
    }
    with pytest.raises(ValueError, match="base_year"):
        parse_parameters(queries["rebase_index"], ["year=2023"])


def test_config_file_adds_month_formats(run, downloads, lookups, tmp_path):
    (downloads / "may.xlsx").write_bytes(build_workbook(months=("Dec-22", "2023-01")))
    config = tmp_path / "publisher.toml"
    config.write_text('month_formats = ["MMM-yy", "yyyy-MM"]')
    assert rows(run("intake", downloads), "status") == [("no_months",)]
    audit_df = run(
        "publish", downloads, *lookups, "--config", config, "--tables", "long_groups"
    )
    assert rows(audit_df, "row_count") == [(10,)]


def test_hand_out_exports_csv_files_per_workbook(run, downloads, lookups, tmp_path):
    (downloads / "may.xlsx").write_bytes(
        build_workbook([("07", "Fares ", 0.1, None, -2)], [])
    )
    run("hand-out", downloads, *lookups)
    [groups], [foods] = (
        (tmp_path / "out").glob(f"long_{k}/*/*") for k in ("groups", "foods")
    )
    assert groups.read_text().splitlines() == [
        "code_good_service,name_good_service,short_name_good_service,"
        "date_month,cpi_index,pct_change",
        '07,Fares ,"Getting ""around""",2022-12-01,0.1,',
        '07,Fares ,"Getting ""around""",2023-01-01,,-2.0',
    ]
    header = "name_food,short_name_food,code_food,date_month,cpi_index,pct_change\n"
    assert (foods.suffix, foods.read_text()) == (".csv", header)


def test_swapped_lookups_raise_error(run, downloads, lookups, tmp_path):
    path = f"{write_archive(tmp_path / 'archive', food_labels=FOOD_LABELS)}/food_labels.parquet"
    for food_lookup in (tmp_path / "foods.csv", path):
        with pytest.raises(ValueError, match="no lookup of groups"):
            run("publish", downloads, f"--group-lookup={food_lookup}", lookups[1])


def test_intake_quarantines_empty_and_hidden_files(spark, run, downloads, tmp_path):
    (downloads / "area_id=2").mkdir()
    (downloads / "area_id=2" / "_x.xlsx").write_bytes(build_workbook())
    (downloads / "a+b 100%.xlsx").touch()
    assert run("intake", downloads).count() == 3
    quarantine_df = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    assert rows(quarantine_df, "area_id", "file_name") == [
        (0, "a+b 100%.xlsx"),
        (2, "area_id=2/_x.xlsx"),
    ]
