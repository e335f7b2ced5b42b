"""Helpers for running streaming queries that write to tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from indexframe.session import default_settings, get_fixed_partition_count
from indexframe.sinks.merge_table import MergeTable, Resolver

# State is unbounded without a watermark, so store it on disk in RocksDB, not on the executor heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def run_stream(
    stream: DataFrame,
    output: str,
    configure_sink: Callable[[DataStreamWriter], DataStreamWriter],
    interval: str | None = None,
) -> None:
    """Process all data that has arrived since the last run, then return.

    With a trigger ``interval`` such as ``"1 minute"``, keep running until the query is stopped.
    """
    spark = stream.sparkSession
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = configure_sink(stream.writeStream).option(
        "checkpointLocation", f"{output}/checkpoint"
    )
    settings = {
        **_STATE_SETTINGS,
        "spark.sql.shuffle.partitions": str(get_fixed_partition_count(spark)),
    }
    # A query copies the session config when it starts, so the config can be restored immediately.
    with default_settings(spark, settings):
        query = writer.trigger(**trigger).start()
    query.awaitTermination()


def append_stream(
    stream: DataFrame, output: str, interval: str | None = None
) -> DataFrame:
    """Append the stream exactly once to the Parquet table ``output/table`` and return the table."""
    path = f"{output}/table"
    run_stream(
        stream,
        output,
        lambda writer: writer.format("parquet").option("path", path),
        interval,
    )
    return stream.sparkSession.read.schema(stream.schema).parquet(path)


def upsert_stream(
    stream: DataFrame, output: str, resolver: Resolver, interval: str | None = None
) -> DataFrame:
    """Upsert each micro-batch into ``output/table`` and return the table.

    An interrupted micro-batch is replayed on restart, so ``resolver`` must be idempotent:
    merging the same rows again must not change the result.
    """
    table = MergeTable(stream.sparkSession, f"{output}/table", stream.schema, resolver)

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        table.merge(batch_df)

    run_stream(
        stream,
        output,
        lambda writer: writer.outputMode("update").foreachBatch(merge_batch),
        interval,
    )
    return table.read()
