"""Enrich readings with short names from a lookup table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, lit, when

from indexframe.conventions import CODE, NAME
from indexframe.functions.codes import is_food_series
from indexframe.sources.lookups import normalise_lookup


def attach_labels(readings: DataFrame, labels: DataFrame) -> DataFrame:
    """Left join the lookup on code and name to add ``short_name`` and ``line_no``.

    Both keys must match exactly, since official names that differ by a space may be different
    series. Unmatched readings are kept with nulls. Spark broadcasts the lookup if it is small
    enough and otherwise splits the skewed partitions of the shuffle join.
    """
    join_condition = expr(f"{CODE} = code AND {NAME} <=> name")
    return readings.join(normalise_lookup(labels), join_condition, "left").drop(
        "code", "name"
    )


def require_unique_labels(labels: DataFrame) -> None:
    """Raise ``ValueError`` on a missing or duplicate short name, as it breaks table ordering."""
    invalid_label = (
        normalise_lookup(labels)
        .groupBy("short_name")
        .agg(count("*").alias("uses"), F.min("code").alias("code"))
        .filter("uses > 1 OR short_name IS NULL OR short_name = ''")
        .first()
    )
    if invalid_label and not invalid_label.short_name:
        raise ValueError(
            f"the lookup has no short name for code {invalid_label.code!r}"
        )
    if invalid_label:
        raise ValueError(
            f"the lookup repeats the short name {invalid_label.short_name!r}"
        )


def with_lookup_kind(readings: DataFrame) -> DataFrame:
    """Return one row per reading and applicable ``lookup_kind``; the food total is in both."""
    kinds = array(
        when(col("sheet_kind") == "groups", "groups"), when(is_food_series(), "foods")
    )
    return readings.withColumn("lookup_kind", explode(kinds)).filter(
        "lookup_kind IS NOT NULL"
    )


def union_lookups(group_labels: DataFrame, food_labels: DataFrame) -> DataFrame:
    """Union the lookups, tagged by ``lookup_kind``, renaming code and name to match readings."""
    groups = normalise_lookup(group_labels).withColumn("lookup_kind", lit("groups"))
    foods = normalise_lookup(food_labels).withColumn("lookup_kind", lit("foods"))
    return groups.unionByName(foods).withColumnsRenamed({"code": CODE, "name": NAME})
