"""Streaming jobs, backfilled by replaying the archive in batches.

Each job resumes where it stopped when rerun with the same ``output``.
"""

from pyspark.sql import DataFrame, SparkSession

from indexframe.conventions import CODE, NAME
from indexframe.sources.tables import read_table
from indexframe.storage import new_scratch_path
from indexframe.streaming import downloads, readings
from indexframe.streaming.sources import replay_table


def stream_publish_workbooks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append readings from incoming workbooks to one long-format table."""
    output = output or new_scratch_path(spark, "arrivals")
    workbooks = replay_table(spark, data_dir, "workbook_files", output)
    return downloads.publish_workbooks(workbooks, output)


def stream_match_metadata(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join the download stream with the portal's metadata stream."""
    output = output or new_scratch_path(spark, "matches")
    unused_columns = ["file_name", "content"]
    files = replay_table(
        spark, data_dir, "workbook_files", output, without=unused_columns
    )
    metadata = replay_table(
        spark, data_dir, "download_metadata", output, without=["body"]
    )
    return downloads.match_metadata(files, metadata, output)


def stream_label_readings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Label and deduplicate incoming group readings."""
    output = output or new_scratch_path(spark, "labelled")
    unused_columns = ["released_at", "loaded_at"]
    stream = replay_table(
        spark, data_dir, "index_readings", output, without=unused_columns
    )
    return readings.label_readings(
        stream, read_table(spark, data_dir, "group_labels"), output
    )


def stream_latest_readings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest reading for each series into a continuously updated table."""
    output = output or new_scratch_path(spark, "latest")
    unused_columns = ["workbook_id", "loaded_at"]
    stream = replay_table(
        spark, data_dir, "index_readings", output, without=unused_columns
    )
    return readings.upsert_latest_readings(stream, output)


def stream_report_ranking(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Keep each area's ranking of report columns up to date."""
    output = output or new_scratch_path(spark, "ranking")
    unused_columns = ["workbook_id", NAME, "pct_change", "loaded_at"]
    stream = replay_table(
        spark, data_dir, "index_readings", output, without=unused_columns
    )
    return readings.update_report_ranking(stream, output)


def stream_daily_intake(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count total, empty and late incoming readings per release date."""
    output = output or new_scratch_path(spark, "daily")
    unused_columns = ["workbook_id", "area_id", CODE, NAME, "pct_change"]
    stream = replay_table(
        spark, data_dir, "index_readings", output, without=unused_columns
    )
    return readings.daily_intake(stream, output)


def stream_price_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Alert on monthly changes at a 10% threshold and retract alerts invalidated by a revision."""
    output = output or new_scratch_path(spark, "alerts")
    unused_columns = ["workbook_id", NAME, "cpi_index", "loaded_at"]
    stream = replay_table(
        spark, data_dir, "index_readings", output, without=unused_columns
    )
    return readings.update_price_alerts(stream, output)
