"""File sinks overwritten on every run: Parquet, long CSV, and one wide CSV file per report."""

import logging
from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_prepend,
    col,
    concat,
    concat_ws,
    first,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    row_number,
    size,
    transform,
)

from indexframe.functions.csv_text import csv_record
from indexframe.functions.months import month_label
from indexframe.session import default_settings
from indexframe.sources.old_reports import DATE_HEADER
from indexframe.sources.tables import repartition_small_scan
from indexframe.storage import SharedPath

logger = logging.getLogger(__name__)

# RFC 4180. By default Spark would trim fields and escape quotes with a backslash.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "emptyValue": "",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so each must be small enough for one task to read.
ROWS_PER_CSV_FILE = 1_000_000

# On a local filesystem Hadoop writes a hidden checksum file next to each output file. That doubles
# the file count and prevents Spark from reading a report after it has been edited by hand.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}

# For files whose header is already included in the data as the first record.
_WHOLE_FILE_OPTIONS = {
    **CSV_DIALECT,
    **_NO_CHECKSUM_OPTIONS,
    "header": False,
    "maxRecordsPerFile": 0,
}


def write_parquet(df: DataFrame, path: str, **options: object) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads it back."""
    _build_overwrite_writer(df, path).options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite the CSV table at ``path``, preserving row order, and read it back.

    Whitespace, quotes, line breaks, leading zeros and full double precision survive the round
    trip. The only loss is that empty strings are read back as null.
    """
    writer = _build_overwrite_writer(df, path, partition_by).options(
        **CSV_DIALECT, **_NO_CHECKSUM_OPTIONS
    )
    writer.option("maxRecordsPerFile", ROWS_PER_CSV_FILE).csv(path)
    reader = df.sparkSession.read.schema(df.schema).options(
        **CSV_DIALECT, multiLine=True
    )
    written_df = reader.csv(path)
    return written_df.select(df.columns) if partition_by else written_df


def write_long_table(df: DataFrame, path: str) -> DataFrame:
    """Write a long table as CSV, each partition sorted by workbook and position, and read it back."""
    return write_csv(df.sortWithinPartitions("workbook_id", "position"), path)


def write_workbook_files(
    df: DataFrame, workbooks_df: DataFrame, path: str
) -> DataFrame:
    """Write a long table as one CSV file per workbook, omitting the ID and position columns.

    A workbook with no rows gets a header-only file. Returns the records read back from the files,
    with their ``workbook_id``, 1-based ``line_no`` and their file's ``header_line``.
    """
    data_schema = df.drop("workbook_id", "position").schema
    string_cols = (col(name).cast("string") for name in data_schema.names)
    records_df = df.select("workbook_id", "position", *string_cols)
    headers_df = workbooks_df.select(
        "workbook_id", lit(0), *map(lit, data_schema.names)
    )
    lines_df = records_df.union(headers_df).repartition("workbook_id")
    sorted_df = lines_df.sortWithinPartitions("workbook_id", "position").drop(
        "position"
    )
    _build_overwrite_writer(sorted_df, path, ["workbook_id"]).options(
        **_WHOLE_FILE_OPTIONS
    ).csv(path)

    spark = df.sparkSession
    reader = spark.read.schema(
        ", ".join(f"{name} string" for name in data_schema.names)
    )
    with _limit_listing_parallelism(spark):
        raw_df = reader.options(**CSV_DIALECT).csv(
            path, header=False, multiLine=True, recursiveFileLookup=True
        )
    file_window = Window.partitionBy("workbook_id").orderBy("serial")
    window_cols = {
        "workbook_id": _extract_partition_value(col("_metadata.file_path")),
        "serial": monotonically_increasing_id(),
    }
    return (
        raw_df.withColumns(window_cols)
        .select(
            "workbook_id",
            (row_number().over(file_window) - 1).alias("line_no"),
            first(concat_ws(",", *data_schema.names))
            .over(file_window)
            .alias("header_line"),
            *(col(field.name).try_cast(field.dataType) for field in data_schema),
        )
        .filter("line_no > 0")
    )


def write_wide_reports(
    reports_df: DataFrame, path: str, by: str = "workbook_id"
) -> None:
    """Write each report as one CSV file with its own header, in ``path/<by>=<id>``.

    Each report is a single input row, so one task writes it to one file. Column counts vary, so
    records are preformatted and passed through the writer unchanged. This cannot handle embedded
    line breaks, so reports with a multiline label are written as columns, one write per column count.
    """

    def build_fields(line: Column) -> Column:
        date_fields = array(
            line["date_month"].cast("string"), month_label(line["date_month"])
        )
        return concat(date_fields, line["figures"].cast("array<string>"))

    header = concat(lit(DATE_HEADER), "labels")
    has_line_break = concat_ws("", "labels").rlike("[\r\n]")

    def explode_records(condition: Column, *columns: Column) -> DataFrame:
        lines = posexplode(array_prepend(transform("lines", build_fields), header))
        lines_df = repartition_small_scan(reports_df.filter(condition)).select(
            by, lines.alias("line_no", "fields")
        )
        return lines_df.sortWithinPartitions(by, "line_no").select(by, *columns)

    writer = _build_overwrite_writer(
        explode_records(~has_line_break, csv_record(col("fields"))), path, [by]
    )
    writer.options(**_WHOLE_FILE_OPTIONS).csv(
        path, sep="\r", quote="", escapeQuotes=False
    )
    for (num_cols,) in (
        reports_df.filter(has_line_break).select(size(header)).distinct().collect()
    ):
        columns = (col("fields")[i] for i in range(num_cols))
        records_df = explode_records(
            has_line_break & (size(header) == num_cols), *columns
        )
        records_df.write.mode("append").partitionBy(by).options(
            **_WHOLE_FILE_OPTIONS
        ).csv(path)


def read_wide_reports(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``workbook_id`` and ``content`` of each file from ``write_wide_reports``."""
    with _limit_listing_parallelism(spark):
        files_df = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    return files_df.select(
        _extract_partition_value(col("path")).alias("workbook_id"),
        col("content").cast("string"),
    )


def _limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager:
    """Limit file listing parallelism to avoid launching a task for each single-file folder."""
    config_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    return default_settings(
        spark, {config_key: str(spark.sparkContext.defaultParallelism)}
    )


def _extract_partition_value(file_path: Column) -> Column:
    return regexp_extract(file_path, "=([^/]+)/[^/]+$", 1).cast("bigint")


def _build_overwrite_writer(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrameWriter:
    """Return a writer that overwrites the entire table folder at ``path``.

    Raises ``FileExistsError`` if the path holds anything other than a table written by Spark,
    such as a download folder whose name collides with an output.
    """
    spark = df.sparkSession
    if not SharedPath(spark, f"{path}/_SUCCESS").is_file():
        target = SharedPath(spark, path)
        output_prefixes = (
            "part-",
            ".part-",
            "_temporary",
            *(f"{name}=" for name in partition_by),
        )
        if target.is_file() or not all(
            name.startswith(output_prefixes) for name in target.children()
        ):
            raise FileExistsError(f"{path} holds files that no earlier run wrote")
    logger.info("Writing %s", path)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    return writer.partitionBy(*partition_by)
