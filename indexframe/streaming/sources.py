"""File-based streaming sources."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from indexframe.sinks.files import write_parquet
from indexframe.sources.folders import FILE_SCHEMA, describe_files, build_reader_options
from indexframe.sources.tables import SCHEMAS, read_table
from indexframe.sources.workbooks import as_workbooks
from indexframe.storage import SharedPath


def watch_workbooks(
    spark: SparkSession, input_dir: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream XLSX files from a directory, using the ``workbook_files`` schema."""
    reader = spark.readStream.format("binaryFile").schema(FILE_SCHEMA)
    files = reader.load(
        input_dir, **build_reader_options("xlsx"), maxFilesPerTrigger=files_per_batch
    )
    return as_workbooks(describe_files(files, input_dir))


def watch_table(
    spark: SparkSession, input_dir: str, table: str, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files from a directory, using the declared schema of ``table``."""
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(input_dir)


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    output: str,
    without: Sequence[str] = (),
    num_batches: int = 3,
) -> DataFrame:
    """Replay a table in about ``num_batches`` micro-batches, dropping the columns in ``without``.

    This backfills the streaming job that writes to ``output``. Micro-batches consist of whole files
    and the checkpoint tracks them by name, so the first run snapshots the table into evenly sized
    files under ``output/replay``. Later runs resume from the same snapshot.
    """
    source_df = read_table(spark, data_dir, table).drop(*without)
    snapshot_dir = f"{output}/replay/{table}"
    completion_marker = SharedPath(spark, f"{snapshot_dir}.complete")
    if not completion_marker.is_file():
        target_file_count = num_batches * spark.sparkContext.defaultParallelism
        write_parquet(
            source_df,
            snapshot_dir,
            maxRecordsPerFile=math.ceil(source_df.count() / target_file_count),
        )
        completion_marker.create_text("")
    file_count = sum(
        name.endswith(".parquet") for name in SharedPath(spark, snapshot_dir).children()
    )
    return watch_table(
        spark, snapshot_dir, table, math.ceil(file_count / num_batches)
    ).select(source_df.columns)
