"""Tests that streaming jobs resume after interruption and handle late and duplicate rows."""

import subprocess
import sys
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import assert_true, input_file_name

from indexframe.plans import streams
from indexframe.plans.catalogue import get_all_queries
from indexframe.plans.statements import list_sql_queries, load_statement
from indexframe.streaming import downloads, readings
from indexframe.streaming.sources import watch_table
from tests.helpers import (
    make_arrow_table,
    make_df,
    month,
    reading,
    rows,
    run_sql,
    crash_at_commit,
    write_archive,
)
from tests.workbook_builder import GROUP_LABELS, make_workbook_file_row, build_workbook


class FileStreamSource:
    """A streaming source that reads a table's input directory, one file per micro-batch."""

    def __init__(self, spark, root, table_name):
        self.table = table_name
        self.folder = root / table_name
        self.folder.mkdir()
        self.stream = watch_table(
            spark, str(self.folder), table_name, files_per_batch=1
        )

    def deliver(self, *records):
        file_number = len(list(self.folder.iterdir()))
        pq.write_table(
            make_arrow_table(self.table, records),
            self.folder / f"{file_number}.parquet",
        )


def remove_last_commit(output_dir):
    """Delete the last checkpoint commit to simulate a crash between a batch's write and commit."""
    last_commit = max((output_dir / "checkpoint" / "commits").glob("[0-9]*"))
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
    last_commit.unlink()


def fail_on_last_file():
    """Return a patch that makes a replayed stream fail on its last input file."""

    def failing_watch_table(spark, folder, *args):
        last_file = max(
            Path(folder).glob("*.parquet"), key=lambda file: file.stat().st_mtime_ns
        )
        is_earlier_file = ~input_file_name().endswith(last_file.name)
        stream_df = watch_table(spark, folder, *args)
        return stream_df.filter(
            assert_true(is_earlier_file, "stopped on purpose").isNull()
        )

    return patch("indexframe.streaming.sources.watch_table", failing_watch_table)


@pytest.fixture
def inbox(spark, tmp_path):
    return FileStreamSource(spark, tmp_path, "index_readings")


@pytest.fixture
def output(tmp_path):
    return tmp_path / "out"


def test_single_file_is_replayed_in_multiple_micro_batches(spark, tmp_path, output):
    archive = write_archive(
        tmp_path / "archive", index_readings=[reading(at=n) for n in range(9)]
    )
    latest_df = streams.stream_latest_readings(spark, archive, str(output))
    assert rows(latest_df, "date_month") == [(month(8),)]
    assert len(list((output / "checkpoint" / "commits").glob("[0-9]*"))) == 3
    assert not (output / "checkpoint" / "state").exists()


@pytest.mark.parametrize(
    "name", [name for name in get_all_queries() if name.startswith("stream_")]
)
def test_backfill_resumes_and_rerun_is_idempotent(spark, hostile_archive, output, name):
    run = partial(get_all_queries()[name], spark, hostile_archive)
    with fail_on_last_file(), pytest.raises(
        StreamingQueryException, match="stopped on purpose"
    ):
        run(str(output))
    assert any((output / "checkpoint" / "commits").glob("[0-9]*"))
    expected = (
        run_sql(hostile_archive, load_statement(name))
        if name in list_sql_queries()
        else run()
    )
    assert rows(run(str(output))) == rows(run(str(output))) == rows(expected)


def test_backfill_resumes_in_new_process(spark, hostile_archive, output, tmp_path):
    name = "stream_latest_readings"
    with crash_at_commit(2), pytest.raises(StreamingQueryException):
        streams.stream_latest_readings(spark, hostile_archive, str(output))
    options = f"--output={output}", f"--save={tmp_path}", "--master=local[2]"
    command = [
        sys.executable,
        "-m",
        "indexframe",
        "query",
        hostile_archive,
        name,
        *options,
    ]
    subprocess.run(command, check=True, timeout=300, cwd=Path(__file__).parents[1])
    actual = pq.read_table(tmp_path / "result")
    assert rows(actual) == rows(run_sql(hostile_archive, load_statement(name)))


def test_readings_are_labelled_exactly_once_across_restarts(spark, inbox, output):
    labels_df = make_df(spark, "group_labels", GROUP_LABELS)
    run = partial(readings.label_readings, inbox.stream, labels_df, str(output))
    first_reading = reading("02", name="Spirits")
    inbox.deliver(first_reading, first_reading, reading(sheet_kind="divisions"))
    run()
    remove_last_commit(output)
    inbox.deliver(first_reading, reading("02", name="Spirits "))
    assert rows(run(), "short_name_good_service", "line_no") == [
        (None, None),
        ("Spirits", 4),
    ]


def test_daily_counts_recover_from_checkpoint_and_sink_commit_failures(inbox, output):
    run = partial(readings.daily_intake, inbox.stream, str(output))
    first_reading = reading(index=None)
    inbox.deliver(first_reading)
    run()
    remove_last_commit(output)
    inbox.deliver(first_reading, reading(at=3, loaded_at=datetime(2030, 1, 1)))
    with crash_at_commit(3), pytest.raises(
        StreamingQueryException, match="stopped on purpose"
    ):
        run()
    assert rows(run()) == [
        (first_reading["released_at"].date(), "groups", 2, 1, 1, month(3))
    ]


def test_new_month_removes_stale_ranks_even_if_its_code_is_unranked(inbox, output):
    def refresh_ranking():
        ranking_df = readings.update_report_ranking(inbox.stream, str(output))
        return rows(ranking_df, "group_rank", "code_good_service")

    inbox.deliver(
        reading("01", index=1.0), reading("03", index=2.0), reading("04", index=None)
    )
    assert refresh_ranking() == [(1, "03"), (2, "01"), (3, "04")]
    inbox.deliver(reading("02", at=1))
    assert refresh_ranking() == []
    inbox.deliver(reading("04", at=1), reading("03", release=9))
    assert refresh_ranking() == [(1, "04")]


def test_revision_withdraws_alert_regardless_of_arrival_order(inbox, output):
    def refresh_alerts():
        alerts_df = readings.update_price_alerts(inbox.stream, str(output))
        return rows(
            alerts_df, "code_good_service", "first_change", "current_change", "status"
        )

    inbox.deliver(reading("01", change=10.0), reading("03", change=None, release=2))
    assert refresh_alerts() == [("01", 10, 10, "standing")]
    inbox.deliver(reading("01", change=9.0, release=2), reading("03", change=-12.0))
    assert refresh_alerts() == [
        ("01", 10, 9, "withdrawn"),
        ("03", -12, None, "withdrawn"),
    ]


def test_joins_files_to_metadata_regardless_of_arrival_order(spark, tmp_path, output):
    workbook_source = FileStreamSource(spark, tmp_path, "workbook_files")
    metadata_source = FileStreamSource(spark, tmp_path, "download_metadata")
    fetched_at = datetime(2025, 6, 1, 12)
    window_end = fetched_at + timedelta(hours=1)

    def refresh_matches():
        matches_df = downloads.match_metadata(
            workbook_source.stream, metadata_source.stream, str(output)
        )
        return rows(matches_df, "workbook_id", "received_at")

    workbook_source.deliver(
        make_workbook_file_row(1, None, fetched_at=fetched_at),
        make_workbook_file_row(3, None, fetched_at=fetched_at),
    )
    metadata_source.deliver((2, fetched_at, None))
    assert refresh_matches() == [(1, None), (3, None)]
    workbook_source.deliver(make_workbook_file_row(2, None, fetched_at=fetched_at))
    metadata_source.deliver(
        (1, window_end, "a"),
        (1, window_end, "b"),
        (3, window_end + timedelta(microseconds=1), None),
    )
    assert refresh_matches() == [(1, window_end), (2, fetched_at), (3, None)]


def test_publish_folder_appends_workbooks_once_and_quarantines_invalid_files(
    spark, tmp_path, output
):
    input_dir = tmp_path / "arrivals"
    input_dir.mkdir()
    run = partial(downloads.publish_folder, spark, str(input_dir), str(output))
    (input_dir / "may.xlsx").write_bytes(build_workbook())
    (input_dir / "failed.xlsx").touch()
    # Simulate an HTML error page saved in place of a workbook.
    (input_dir / "june.xlsx").write_bytes(b"<html>")
    assert run().count() == 20
    remove_last_commit(output)
    (input_dir / "may [again].xlsx").write_bytes(build_workbook())

    assert rows(run().groupBy("workbook_id").count(), "count") == [(20,), (20,)]
    quarantine_df = spark.read.parquet(str(output / "quarantine"))
    assert rows(quarantine_df, "file_name", "content") == [("june.xlsx", b"<html>")]
    assert rows(spark.read.parquet(str(output / "unread"))) == [("failed.xlsx",)]
