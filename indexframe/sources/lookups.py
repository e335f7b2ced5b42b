"""Read lookup tables that map official codes and names to short labels and a display order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    get,
    lit,
    posexplode,
    size,
    transform,
    when,
)

from indexframe.functions.csv_text import csv_fields, csv_records, has_open_quote
from indexframe.sources.folders import read_folder

LOOKUP_COLUMNS = ("code", "name", "short_name")

# Expected header for each kind of lookup file.
LOOKUP_HEADERS = {
    "groups": ("code_good_service", "name_good_service", "short_name_good_service"),
    "foods": ("code_food", "name_food", "short_name_food"),
}
LOOKUP_COLUMN_MAPPING = {
    source: target
    for header in LOOKUP_HEADERS.values()
    for source, target in zip(header, LOOKUP_COLUMNS)
}


def normalise_lookup(lookup_df: DataFrame) -> DataFrame:
    """Normalise a group or food lookup to the columns ``code, name, short_name, line_no``."""
    return lookup_df.withColumnsRenamed(LOOKUP_COLUMN_MAPPING).select(
        *LOOKUP_COLUMNS, "line_no"
    )


def read_lookup(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read a lookup from a ``.csv`` file, preserving row order, or from a Parquet table.

    Raises ``ValueError`` if it is malformed or does not match ``kind`` (``groups`` or ``foods``).
    """
    if path.lower().endswith(".csv"):
        parsed_df = parse_lookup_files(read_lookup_folder(spark, path))
        reason, actual_kind = parsed_df.select("reason", "lookup_kind").first() or (
            "empty",
            None,
        )
        if reason:
            raise ValueError(f"unusable lookup {path}: {reason}")
        lookup_df = explode_lookup_records(parsed_df)
        is_expected_kind = actual_kind == kind
    else:
        lookup_df = spark.read.parquet(path)
        is_expected_kind = set(LOOKUP_HEADERS[kind]) <= set(lookup_df.columns)
    if not is_expected_kind:
        raise ValueError(
            f"{path} is no lookup of {kind}, which has {LOOKUP_HEADERS[kind]}"
        )
    return normalise_lookup(lookup_df)


def read_lookup_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of CSV lookups into the ``lookup_files`` schema."""
    return read_folder(spark, folder, "csv").selectExpr(
        "xxhash64(file_name) AS file_id",
        "file_name",
        "CAST(content AS string) AS content",
    )


def parse_lookup_files(files_df: DataFrame) -> DataFrame:
    """Add each file's ``lookup_kind``, its ``records`` as strings, and any rejection ``reason``.

    One invalid record rejects the whole file, since dropping it would shift the display order.
    """
    content, lines = col("content"), col("lines")
    kind = coalesce(
        *(
            when(get(lines, 0) == lit(list(header)), name)
            for name, header in LOOKUP_HEADERS.items()
        )
    )
    reason = (
        when(content.isNull() | (content == ""), "empty")
        .when(has_open_quote(content), "unclosed_quote")
        .when(kind.isNull(), "unknown_header")
        .when(exists(lines, lambda line: size(line) != 3), "wrong_field_count")
    )
    return (
        files_df.withColumn("lines", transform(csv_records(content), csv_fields))
        .withColumns(
            {
                "lookup_kind": kind,
                "records": F.filter(lines, lambda _, i: i > 0),
                "reason": reason,
            }
        )
        .drop("lines")
    )


def explode_lookup_records(parsed_df: DataFrame) -> DataFrame:
    """Explode valid files into records, numbered in file order. Empty fields become null."""
    return (
        parsed_df.filter("reason IS NULL")
        .select(
            "file_id", "lookup_kind", posexplode("records").alias("offset", "fields")
        )
        .selectExpr(
            "file_id",
            "offset + 1 AS line_no",
            "lookup_kind",
            *(
                f"nullif(fields[{i}], '') AS {name}"
                for i, name in enumerate(LOOKUP_COLUMNS)
            ),
        )
    )


def get_rejected_lookups(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected files and their rejection reasons."""
    return parsed_df.filter("reason IS NOT NULL").select(
        "file_id", "file_name", "reason"
    )
