"""Skew-tolerant window functions for groups that may be too large for one task.

A plain window sends a whole group to one task. These functions partition each group, run the
window over one partial aggregate per partition, and join the result back. Those that take
``max_task_rows`` count first, and use a plain window if no group exceeds it. All scan their
input more than once, so pass a DataFrame that is staged or cheap to recompute.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    lag,
    monotonically_increasing_id,
    pmod,
    rank,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)

from indexframe.storage import stage

SALT_BUCKETS = 1024

# One task sorts this many rows in about a second, so splitting a smaller group gains nothing.
MAX_TASK_ROWS = 500_000


def with_group_totals(
    rows: DataFrame,
    by: Sequence[str],
    salt_by: str,
    **aggregations: tuple[Column, Callable[[str], Column]],
) -> DataFrame:
    """Add group-level aggregates to each row, salting groups with a hash of ``salt_by``.

    Each aggregation pairs a partial aggregate with the function that merges the partials, such as
    ``size=(F.count("*"), F.sum)``.
    """
    salted = rows.withColumn("salt", pmod(xxhash64(salt_by), SALT_BUCKETS))
    group_window = Window.partitionBy(*by)
    group_totals = (
        salted.groupBy(*by, "salt")
        .agg(*(partial.alias(name) for name, (partial, _) in aggregations.items()))
        .withColumns(
            {
                name: merge(name).over(group_window)
                for name, (_, merge) in aggregations.items()
            }
        )
    )
    return salted.join(group_totals, [*by, "salt"]).drop("salt")


def with_position(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    *,
    max_task_rows: int = MAX_TASK_ROWS,
) -> DataFrame:
    """Add ``position``, the 1-based row number within each group."""
    if _fits_tasks(rows, by, max_task_rows):
        ordered_window = Window.partitionBy(*by).orderBy(*order)
        return rows.withColumn("position", row_number().over(ordered_window))
    return _number_by_global_sort(rows, by, order).drop("group_size")


def with_ranks(
    rows: DataFrame,
    by: Sequence[str],
    value: str,
    tie_breakers: Sequence[str] = (),
    *,
    descending: bool = False,
    max_task_rows: int = MAX_TASK_ROWS,
) -> DataFrame:
    """Rank the rows of each group by ``value`` and then ``tie_breakers``.

    ``position`` runs from 1 to ``group_size``. Rows with the same value occupy the positions
    from ``first_tied``, which is their shared rank, to ``last_tied``. Nulls sort lowest.
    """
    sort_expr = desc(value) if descending else asc(value)
    if _fits_tasks(rows, by, max_task_rows):
        group_window = Window.partitionBy(*by)
        return rows.withColumns(
            {
                "position": row_number().over(
                    group_window.orderBy(sort_expr, *tie_breakers)
                ),
                "first_tied": rank().over(group_window.orderBy(sort_expr)),
                "last_tied": count("*").over(group_window.orderBy(sort_expr)),
                "group_size": count("*").over(group_window),
            }
        )
    # Wrap the value in a struct to make the join null-safe.
    numbered = _number_by_global_sort(rows, by, [sort_expr, *tie_breakers]).withColumn(
        "tie", struct(value)
    )
    return with_group_totals(
        numbered,
        [*by, "tie"],
        "position",
        first_tied=(F.min("position"), F.min),
        last_tied=(F.max("position"), F.max),
    ).drop("tie")


def with_neighbour(
    rows: DataFrame,
    by: Sequence[str],
    value: str,
    name: str,
    *,
    following: bool = False,
    max_task_rows: int = MAX_TASK_ROWS,
) -> DataFrame:
    """Add column ``name`` with the lag of ``value`` in each group, or its lead if ``following``.

    Rows are ordered by value, which must be unique per group. Also adds the 1-based ``position``.
    """
    offset = -1 if following else 1
    if _fits_tasks(rows, by, max_task_rows):
        ordered_window = Window.partitionBy(*by).orderBy(value)
        return rows.withColumns(
            {
                "position": row_number().over(ordered_window),
                name: lag(value, offset).over(ordered_window),
            }
        )
    numbered = _number_by_global_sort(rows, by, [value]).drop("group_size")
    shifted = numbered.select(
        *by, (col("position") + offset).alias("position"), col(value).alias(name)
    )
    return numbered.join(shifted, [*by, "position"], "left")


def find_large_groups(rows: DataFrame, by: Sequence[str], max_rows: int) -> DataFrame:
    """Return the groups with more than ``max_rows`` rows, along with their ``count``."""
    return rows.groupBy(*by).count().filter(col("count") > max_rows)


def _fits_tasks(rows: DataFrame, by: Sequence[str], max_task_rows: int) -> bool:
    return find_large_groups(rows, by, max_task_rows).isEmpty()


def _number_by_global_sort(
    rows: DataFrame, by: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add ``position`` and ``group_size`` using a single global sort.

    Spark range-partitions a global sort evenly, regardless of group skew. Row IDs are consecutive
    within a partition, so one offset per partition and group converts them to positions. Staging
    materializes the partition and row IDs, which could otherwise change on recomputation.
    """
    id_columns = {"part": spark_partition_id(), "serial": monotonically_increasing_id()}
    ordered = stage(rows.orderBy(*by, *order).withColumns(id_columns))
    group_window = Window.partitionBy(*by)
    last_position = F.sum("size").over(group_window.orderBy("part"))
    partition_offsets = (
        ordered.groupBy(*by, "part")
        .agg(count("*").alias("size"), F.max("serial").alias("last_serial"))
        .select(
            *by,
            "part",
            (last_position - col("last_serial")).alias("shift"),
            F.sum("size").over(group_window).alias("group_size"),
        )
    )
    return (
        ordered.join(partition_offsets, [*by, "part"])
        .withColumn("position", col("serial") + col("shift"))
        .drop("part", "serial", "shift")
    )
