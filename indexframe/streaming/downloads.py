"""Streaming jobs over downloaded workbooks. See ``run_stream`` for ``interval``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from indexframe.conventions import STANDARD_WORKBOOK, WorkbookLayout
from indexframe.operators.intake import (
    inspect_workbooks,
    get_rejected_workbooks,
    workbook_readings,
)
from indexframe.operators.sheets import READING_COLUMNS
from indexframe.sinks.files import write_parquet
from indexframe.sources.folders import find_skipped_files
from indexframe.sources.tables import repartition_small_scan
from indexframe.storage import SharedPath, cached
from indexframe.streaming.runner import run_stream, upsert_stream
from indexframe.streaming.sources import watch_workbooks

_LONG_COLUMNS = (
    "workbook_id",
    "sheet_kind",
    "row_idx",
    "index_col",
    "area_id",
    *READING_COLUMNS,
)


def publish_workbooks(
    workbooks: DataFrame,
    output: str,
    layout: WorkbookLayout = STANDARD_WORKBOOK,
    interval: str | None = None,
) -> DataFrame:
    """Append readings from incoming workbooks to ``output/readings`` and return that table.

    Rejected files are written to ``output/quarantine`` with their raw content. Both outputs are
    partitioned by batch ID, so a micro-batch replayed after a restart overwrites its partition.
    """
    spark = workbooks.sparkSession

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            inspect_workbooks(
                repartition_small_scan(batch_df), layout, keep_content=True
            )
        ) as inspected:
            readings = workbook_readings(inspected).select(*_LONG_COLUMNS)
            rejected = get_rejected_workbooks(inspected, "content")
            write_parquet(readings, f"{output}/readings/batch={batch_id}")
            write_parquet(rejected, f"{output}/quarantine/batch={batch_id}")

    run_stream(
        workbooks, output, lambda writer: writer.foreachBatch(write_batch), interval
    )
    if SharedPath(spark, f"{output}/readings").is_folder():
        return spark.read.parquet(f"{output}/readings").select(*_LONG_COLUMNS)
    empty_df = spark.createDataFrame([], workbooks.schema)
    return workbook_readings(inspect_workbooks(empty_df, layout)).select(*_LONG_COLUMNS)


def publish_folder(
    spark: SparkSession,
    folder: str,
    output: str,
    layout: WorkbookLayout = STANDARD_WORKBOOK,
    interval: str | None = None,
) -> DataFrame:
    """Run ``publish_workbooks`` on the files that arrive in ``folder``.

    The file source skips empty and hidden files, so each run first lists them in ``output/unread``.
    """
    write_parquet(
        find_skipped_files(spark, folder, "xlsx").select("file_name"),
        f"{output}/unread",
    )
    return publish_workbooks(watch_workbooks(spark, folder), output, layout, interval)


def match_metadata(
    workbooks: DataFrame,
    metadata: DataFrame,
    output: str,
    within_minutes: int = 60,
    interval: str | None = None,
) -> DataFrame:
    """Join each download to its portal metadata received within ``within_minutes`` of the fetch.

    An unmatched file has one row with a null ``received_at`` until matching metadata arrives.
    Spark's stream-stream outer join requires a watermark and would drop late rows. The target
    table therefore serves as the join state and also stores metadata that has no matching file yet.
    """
    tolerance = f"INTERVAL {within_minutes} MINUTES"
    join_condition = f"""workbook_id = file_id
                  AND received_at BETWEEN fetched_at - {tolerance} AND fetched_at + {tolerance}"""

    def join_metadata(df: DataFrame) -> DataFrame:
        files = df.filter("fetched_at IS NOT NULL").drop("received_at").distinct()
        joined = (
            df.filter("received_at IS NOT NULL")
            .select("workbook_id", "received_at")
            .distinct()
            .join(
                files.withColumnRenamed("workbook_id", "file_id"),
                expr(join_condition),
                "left",
            )
        )
        matched_ids = joined.selectExpr("file_id AS workbook_id").distinct()
        unmatched_files = files.join(matched_ids, "workbook_id", "anti")
        return joined.unionByName(unmatched_files, allowMissingColumns=True)

    events = metadata.select("workbook_id", "received_at").unionByName(
        workbooks.select("workbook_id", "area_id", "fetched_at"),
        allowMissingColumns=True,
    )
    table = upsert_stream(events, output, join_metadata, interval)
    return table.filter("fetched_at IS NOT NULL")
