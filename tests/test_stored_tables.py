"""Tests that stored tables stay consistent after job failures, reruns and out-of-order input."""

from datetime import datetime
from itertools import permutations
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from indexframe.jobs.archive import (
    export_archive,
    export_area_reports,
    export_cross_area_report,
)
from indexframe.jobs.incremental import TABLE_SCHEMAS, IncrementalPublisher
from indexframe.jobs.merge import (
    current_readings_table,
    merge_workbooks,
    upsert_by_load_year,
)
from indexframe.sinks.commit_log import CommitLog
from indexframe.sinks.merge_table import MergeTable, make_max_resolver
from indexframe.sources.tables import read_readings
from indexframe.storage import get_scratch_root, stage
from tests.helpers import (
    SimulatedCrash,
    make_df,
    reading,
    make_readings_df,
    rows,
    crash_at_commit,
)
from tests.workbook_builder import (
    FOOD_LABELS,
    GROUP_LABELS,
    GROUP_ROWS,
    make_workbook_file_row,
    build_workbook,
)


def test_merge_is_idempotent_and_order_independent(spark, tmp_path):
    old_batch = [reading(at=0, index=1.0), reading(at=1, index=2.0)]
    new_batch = [
        reading(at=1, index=None, release=2),
        reading(at=2, index=3.0, release=2),
    ]
    for case_id, batches in enumerate(permutations([old_batch, new_batch])):
        table = current_readings_table(spark, str(tmp_path / str(case_id)))
        for batch in (*batches, [], batches[0]):
            table.merge(make_readings_df(spark, batch))
        assert [row[1] for row in rows(table.read(), "date_month", "cpi_index")] == [
            1,
            None,
            3,
        ]


def test_merging_one_release_writes_only_that_release(spark, data_root, tmp_path):
    readings_df = read_readings(spark, str(data_root / "sf0.1"))
    is_new = col("workbook_id") == readings_df.first().workbook_id
    table = current_readings_table(spark, str(tmp_path))
    table.merge(readings_df.filter(~is_new))
    existing_files = set(tmp_path.rglob("*.parquet"))
    table.merge(readings_df.filter(is_new))

    new_files = set(tmp_path.rglob("*.parquet")) - existing_files
    rows_written = sum(pq.read_metadata(file).num_rows for file in new_files)
    assert 0 < rows_written <= readings_df.filter(is_new).count()
    assert table.unused_folders() == []


def test_compacts_small_layers_without_rewriting_large_layer(spark, tmp_path):
    def make_versioned_df(num_keys, version):
        return spark.range(num_keys, numPartitions=1).withColumn(
            "version", lit(version)
        )

    resolver = make_max_resolver(["id"], ["version"])
    table = MergeTable(
        spark, str(tmp_path), make_versioned_df(1, 0).schema, resolver, max_layers=3
    )
    large_layer_files = table.merge(make_versioned_df(50_000, 0)).inputFiles()
    for version in range(1, 7):
        table.merge(make_versioned_df(7 - version, version))

    assert [row[1] for row in rows(table.read().filter("id < 8"))] == [
        6,
        5,
        4,
        3,
        2,
        1,
        0,
        0,
    ]
    active_files = table.read().inputFiles()
    assert (
        set(large_layer_files) < set(active_files)
        and len({Path(file).parent for file in active_files}) <= 3
    )
    assert not any(
        folder in file for folder in table.unused_folders() for file in active_files
    )


def test_upsert_merges_changed_batch_with_same_row_count(spark, tmp_path):
    for release, index in ((1, 1.0), (2, 2.0), (2, 2.0)):
        batch_df = make_readings_df(
            spark, [reading(index=index, release=release, reading_id=release)]
        )
        assert rows(upsert_by_load_year(batch_df, str(tmp_path)), "cpi_index") == [
            (index,)
        ]
    assert len(current_readings_table(spark, str(tmp_path)).merged_batches()) == 2


def test_commit_log_finds_latest_of_many_commits(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path))
    for version in range(1, 19):
        assert log.latest()[0] == version - 1
        log.commit(version, {})


def test_interrupted_upsert_preserves_committed_state_and_resumes(spark, tmp_path):
    records = [
        reading(at=year % 2, release=year, loaded_at=datetime(year, 1, 1))
        for year in (2023, 2024, 2025)
    ]
    table = current_readings_table(spark, str(tmp_path))
    with crash_at_commit(2), pytest.raises(SimulatedCrash):
        upsert_by_load_year(make_readings_df(spark, records), str(tmp_path))
    assert rows(table.read(), "reading_id") == [(records[0]["reading_id"],)]

    resumed_df = upsert_by_load_year(make_readings_df(spark, records), str(tmp_path))
    assert rows(resumed_df, "reading_id") == [
        (record["reading_id"],) for record in records[1:]
    ]
    assert len(table.merged_batches()) == 3

    late_record = reading(at=5, loaded_at=datetime(2023, 12, 31, 23, 59, 59, 999_999))
    extended_df = make_readings_df(spark, [*records, late_record])
    assert upsert_by_load_year(extended_df, str(tmp_path)).count() == 3
    assert len(table.merged_batches()) == 4


def test_commit_log_rejects_stale_commit(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path))
    log.commit(1, {"by": "first"})
    with pytest.raises(FileExistsError):
        log.commit(1, {"by": "second"})
    assert log.latest() == (1, {"by": "first"})


def test_retried_run_reuses_run_number_without_duplicating_rows(spark, tmp_path):
    labels_df = make_df(spark, "group_labels", GROUP_LABELS)
    initial_files_df = make_df(
        spark,
        "workbook_files",
        [make_workbook_file_row(1, build_workbook()), make_workbook_file_row(2, None)],
    )
    # Modify the already processed files so that decoding them again would change the result.
    updated_files = [
        make_workbook_file_row(1, None),
        make_workbook_file_row(2, build_workbook()),
        make_workbook_file_row(3, build_workbook(GROUP_ROWS[:1])),
    ]
    publisher = IncrementalPublisher(spark, str(tmp_path))
    assert publisher.run(initial_files_df, labels_df) == 1
    snapshot = {name: rows(publisher.read(name)) for name in TABLE_SCHEMAS}

    with crash_at_commit(2), pytest.raises(SimulatedCrash):
        publisher.run(make_df(spark, "workbook_files", updated_files), labels_df)
    assert {name: rows(publisher.read(name)) for name in TABLE_SCHEMAS} == snapshot

    assert (
        publisher.run(make_df(spark, "workbook_files", updated_files), labels_df) == 2
    )
    assert rows(publisher.read("ledger")) == [
        (1, 1, "ok", 10, 10),
        (2, 1, "unreadable", 0, 0),
        (3, 2, "ok", 2, 10),
    ]
    assert publisher.read("long_groups").count() == 12


def test_backfill_does_not_overwrite_newer_download(spark, tmp_path):
    duplicate_code_workbook = build_workbook(
        [("01", "Food", 1, 2, None), ("01", "Food", 3, None, None)], []
    )
    recent_files = [
        make_workbook_file_row(
            1, duplicate_code_workbook, fetched_at=datetime(2026, 1, 1)
        ),
        make_workbook_file_row(2, b""),
    ]
    merge_workbooks(
        make_df(spark, "workbook_files", recent_files), str(tmp_path), "recent"
    )
    backfill_df = make_df(
        spark,
        "workbook_files",
        [make_workbook_file_row(3, build_workbook(GROUP_ROWS[:2], []))],
    )
    merged_df = merge_workbooks(backfill_df, str(tmp_path), "backfill")

    assert rows(merged_df, "code_good_service", "cpi_index", "workbook_id") == [
        ("01", None, 1),
        ("01", 3, 1),
        ("0999", 100, 3),
        ("0999", 102, 3),
    ]
    rejected_df = spark.read.parquet(str(tmp_path / "rejected"))
    assert rows(rejected_df, "workbook_id", "status", "batch") == [
        (2, "unreadable", "recent")
    ]


def test_exported_csv_is_sorted_with_standard_quoting(spark, tmp_path):
    records = [
        reading("073", 0, 0.1 + 0.2, name=' a "b", c ', reading_id=1),
        reading("07222", 1, None, name=None, reading_id=2),
        reading("07222", 0, 1e-7, -0.0, name="é", reading_id=3),
        reading(sheet_kind="divisions", reading_id=4),
    ]
    export_archive(make_readings_df(spark, records * 2), str(tmp_path))

    part_files = sorted((tmp_path / "readings" / "sheet_kind=groups").glob("*.csv"))
    assert [
        line for file in part_files for line in file.read_text("utf-8").splitlines()[1:]
    ] == [
        "3,1,1,07222,é,2022-01-01,1.0E-7,-0.0",
        "2,1,1,07222,,2022-02-01,,",
        '1,1,1,073," a ""b"", c ",2022-01-01,0.30000000000000004,',
    ]


def test_cross_area_report_header_uses_short_names(spark, tmp_path):
    records = [
        reading("01", index=1.0),
        reading("07", index=2.0),
        reading("01", area_id=2),
    ]
    labels_df = make_df(
        spark, "group_labels", [*GROUP_LABELS, ("03", "Boots", "ALL ITEMS", 6)]
    )
    export_cross_area_report(make_readings_df(spark, records), labels_df, str(tmp_path))

    header = min(tmp_path.rglob("*.csv")).read_text().splitlines()[0]
    assert header == (
        'area_id,date_month,date_label,All items,"Getting ""around""","Food, drink etc.",'
        "ALL ITEMS (03),04,05,06,08,09,10,11,Miscellaneous"
    )


def test_area_report_combines_months_from_all_releases(spark, tmp_path):
    records = [
        *(
            reading(code, index=1.0)
            for code in ("0999", "01", "12+13", "Source: shops")
        ),
        reading("01", 0, 2.0, release=2),
        reading("01", 1, 3.0, release=2),
    ]
    lookup_dfs = make_df(spark, "group_labels", GROUP_LABELS), make_df(
        spark, "food_labels", FOOD_LABELS
    )
    export_area_reports(make_readings_df(spark, records), *lookup_dfs, str(tmp_path))

    [report_path] = (tmp_path / "wide_groups" / "area_id=1").iterdir()
    assert report_path.read_text().splitlines() == [
        'date_month,date_label,All items,"Food, drink etc.",Miscellaneous',
        "2022-01-01,January 2022,1.0,2.0,1.0",
        "2022-02-01,February 2022,,3.0,",
    ]
    refused_df = spark.read.csv(str(tmp_path / "refused"), header=True)
    assert rows(refused_df) == [
        ("1", "foods", "pinned_label_absent", "Other food products")
    ]
    omitted_df = spark.read.csv(str(tmp_path / "omitted"), header=True)
    assert rows(omitted_df) == [
        ("1", "Source: shops", "Series Source: shops", "1", "groups")
    ]


def test_stage_writes_under_scratch_root(spark):
    assert all(
        get_scratch_root(spark).split(":")[-1] in f
        for f in stage(spark.range(3)).inputFiles()
    )


def test_scratch_root_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_root_warns_on_cluster_with_local_checkpoint_dir():
    context = SimpleNamespace(master="yarn")
    conf = {"spark.checkpoint.dir": "file:/scratch"}
    with pytest.warns(UserWarning, match="shared mount"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf=conf))
