"""DataFrame utilities shared by the corpus operators."""

import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
)

from indexframe import storage
from indexframe.session import default_settings

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def stage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint directory and return a DataFrame that reads it.

    The upstream shuffle files are no longer needed, so Spark deletes them immediately.
    """
    with default_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return storage.stage(df)


def document_key(id_col: str, text_col: str) -> Column:
    """Build a compact key from the id and text hash, distinguishing texts that share an id.

    Keys sort by ``id``, nulls first.
    """
    return struct(col(id_col).alias("id"), xxhash64(text_col).alias("version"))


def join_results(
    df: DataFrame,
    join_key: Column,
    results_df: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join ``df`` on ``join_key`` to the ``key`` of ``results_df`` and add derived columns.

    ``build_columns`` receives the matching result as a struct, or null if there is no match. The
    columns it returns overwrite those of the same name; no other column in ``df`` can collide.
    """
    key_col, result_col = (f"{name}_{uuid.uuid4().hex}" for name in ("wanted", "found"))
    packed_df = results_df.select(struct("*").alias(result_col))
    return (
        df.withColumn(key_col, join_key)
        .join(packed_df, col(key_col) == col(result_col)["key"], "left")
        .withColumns(dict(build_columns(col(result_col))))
        .drop(key_col, result_col)
    )


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], **amounts: Column
) -> DataFrame:
    """Add an inclusive cumulative sum for each of ``amounts``, ordered by ``order_by``.

    Rows are range-partitioned evenly. Each partition is summed independently and then offset by the
    totals of the preceding ones, so only one row per partition is ever gathered or broadcast.
    """
    position_cols = {
        "part": spark_partition_id(),
        "serial": monotonically_increasing_id(),
    }
    sorted_df = stage(
        df.withColumns(amounts).orderBy(*order_by).withColumns(position_cols)
    )
    preceding_window = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offset_cols = (
        coalesce(F.sum(name).over(preceding_window), lit(0)).alias(name)
        for name in amounts
    )
    offsets_df = (
        sorted_df.groupBy("part")
        .agg(*(F.sum(name).alias(name) for name in amounts))
        .select("part", struct(*offset_cols).alias("shift"))
    )
    running_window = (
        Window.partitionBy("part")
        .orderBy("serial")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        sorted_df.join(broadcast(offsets_df), "part")
        .withColumns(
            {
                name: col("shift")[name] + F.sum(name).over(running_window)
                for name in amounts
            }
        )
        .drop("part", "serial", "shift")
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda function references it."""
    return transform(array(value), body)[0]
