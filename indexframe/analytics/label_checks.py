"""Data quality checks for label lookup tables and readings with no matching label."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    col,
    count_distinct,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    length,
    levenshtein,
    lit,
    lower,
    regexp_replace,
    size,
    to_json,
    transform,
    trim,
    when,
)

from indexframe.conventions import CODE, NAME
from indexframe.operators.labels import union_lookups, with_lookup_kind

_LOOKUP_KEY = ("lookup_kind", CODE, NAME)


def check_lookup_files(parsed: DataFrame) -> DataFrame:
    """Count missing codes, missing labels, duplicate keys and duplicate labels per lookup file.

    These would leave series unlabelled, cause join fan-out or break a wide report. Takes the
    output of ``parse_lookup_files``; rejected files have null counts. Labels are compared
    case-insensitively, because labels that differ only in case would collide as column names.
    """

    def count_duplicates(values: Column) -> Column:
        return size(values) - size(array_distinct(values))

    records = col("records")
    codes = array_remove(transform(records, lambda fields: fields[0]), "")
    labels = array_remove(transform(records, lambda fields: lower(fields[2])), "")
    # Serialize keys to JSON: Spark deduplicates strings by hashing but compares arrays pairwise.
    keys = transform(records, lambda fields: to_json(F.slice(fields, 1, 2)))
    error_counts = {
        "missing_codes": size(records) - size(codes),
        "missing_labels": size(records) - size(labels),
        "repeated_keys": count_duplicates(keys),
        "repeated_labels": count_duplicates(labels),
    }
    counts = {
        name: when(isnull("reason"), count).cast("bigint")
        for name, count in {"record_count": size(records), **error_counts}.items()
    }
    is_usable = coalesce(
        (col("record_count") > 0) & (greatest(*error_counts) == 0), lit(False)
    )
    return parsed.withColumns(counts).select(
        "file_id", is_usable.alias("usable"), *counts
    )


def find_unmatched_labels(
    readings: DataFrame, group_labels: DataFrame, food_labels: DataFrame
) -> DataFrame:
    """Return unlabelled code and name pairs with counts of affected readings, workbooks and areas."""
    lookups = union_lookups(group_labels, food_labels)
    known_codes = lookups.selectExpr("lookup_kind", CODE, "true AS is_known").distinct()
    return (
        _find_unmatched_readings(readings, lookups)
        .groupBy(*_LOOKUP_KEY)
        .agg(
            count_distinct("reading_id").alias("reading_count"),
            count_distinct("workbook_id").alias("workbook_count"),
            count_distinct("area_id").alias("area_count"),
        )
        .join(known_codes, ["lookup_kind", CODE], "left")
        .selectExpr(
            *_LOOKUP_KEY,
            "IF(is_known, 'name_differs', 'unknown_code') AS reason",
            "reading_count",
            "workbook_count",
            "area_count",
        )
    )


def suggest_labels(
    readings: DataFrame,
    group_labels: DataFrame,
    food_labels: DataFrame,
    max_distance: int = 5,
) -> DataFrame:
    """Fuzzy-match each unmatched name to the closest lookup entry within ``max_distance``, if any.

    Uses Levenshtein distance after normalizing case and whitespace. Ties are broken by matching
    code, then by lowest line number.
    """
    lookups = union_lookups(group_labels, food_labels)
    # Edit distance bounds the difference in length, so name length can serve as a join key.
    lengths = expr(
        f"sequence(length(entry) - {max_distance}, length(entry) + {max_distance})"
    )
    candidates = lookups.select(
        "lookup_kind",
        _normalize_name(NAME).alias("entry"),
        col(CODE).alias("suggested_code"),
        col("short_name").alias("suggested_label"),
        "line_no",
    ).withColumn("length", explode(lengths))
    best_match = f"""min_by(
        struct(suggested_code, suggested_label, distance),
        struct(distance, suggested_code <> {CODE}, line_no)
    ) FILTER (WHERE distance >= 0) AS closest"""
    return (
        _find_unmatched_readings(readings.filter(isnotnull(NAME)), lookups)
        .select(*_LOOKUP_KEY)
        .distinct()
        .withColumn("typed", _normalize_name(NAME))
        .withColumn("length", length("typed"))
        .join(candidates, ["lookup_kind", "length"], "left")
        .withColumn("distance", levenshtein("typed", "entry", max_distance))
        .groupBy(*_LOOKUP_KEY)
        .agg(expr(best_match))
        .select(*_LOOKUP_KEY, "closest.*")
    )


def _find_unmatched_readings(readings: DataFrame, lookups: DataFrame) -> DataFrame:
    return with_lookup_kind(readings).join(lookups, list(_LOOKUP_KEY), "anti")


def _normalize_name(name_col: str) -> Column:
    return trim(regexp_replace(lower(name_col), r"[\s\x{A0}]+", " "))
