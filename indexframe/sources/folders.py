"""Read folders of raw files into DataFrames structured like the archive's file tables."""

from pyspark.sql import DataFrame, SparkSession

from indexframe.storage import SharedPath, list_input_files, stage

FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def build_reader_options(extension: str) -> dict[str, str]:
    """Return reader options for a recursive, case-insensitive match on the file extension."""
    extension_glob = "".join(
        f"[{letter.lower()}{letter.upper()}]" for letter in extension
    )
    return {"pathGlobFilter": f"*.{extension_glob}", "recursiveFileLookup": "true"}


def describe_files(files_df: DataFrame, folder: str) -> DataFrame:
    """Derive file metadata from a ``binaryFile`` scan, with names relative to ``folder``.

    ``area_id`` is parsed from a parent folder such as ``area_id=7`` and defaults to 0.
    ``modified_at`` is in UTC regardless of the session time zone.
    """
    root_length = len(SharedPath(files_df.sparkSession, folder).uri())
    return files_df.selectExpr(
        f"""coalesce(nullif(substring(path, {root_length + 2}), ''),
                     substring_index(path, '/', -1)) AS file_name""",
        "coalesce(try_cast(regexp_extract(path, '/area_id=([0-9]+)/') AS bigint), 0) AS area_id",
        """timestampadd(MICROSECOND, unix_micros(modificationTime),
                        TIMESTAMP_NTZ '1970-01-01 00:00:00') AS modified_at""",
        "content",
    )


def read_folder(spark: SparkSession, folder: str, extension: str) -> DataFrame:
    """Return ``file_name, area_id, modified_at, content`` for a folder or a single file.

    Includes files that Spark silently skips (see ``find_skipped_files``) so jobs can report them.
    """
    files_df = _scan(spark, folder, extension)
    return describe_files(
        files_df.unionByName(_build_skipped_file_rows(files_df, folder, extension)),
        folder,
    )


def find_skipped_files(spark: SparkSession, folder: str, extension: str) -> DataFrame:
    """Return the files that Spark skips, with empty content and the Unix epoch as their timestamp.

    Spark skips zero-byte files, which failed downloads often leave behind, and files whose names
    start with ``_`` or ``.``.
    """
    return describe_files(
        _build_skipped_file_rows(_scan(spark, folder, extension), folder, extension),
        folder,
    )


def _scan(spark: SparkSession, folder: str, extension: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .options(**build_reader_options(extension))
        .load(folder)
    )


def _build_skipped_file_rows(
    files_df: DataFrame, folder: str, extension: str
) -> DataFrame:
    spark = files_df.sparkSession
    hidden_paths = SharedPath(spark, folder).find(
        f"[_.]{build_reader_options(extension)['pathGlobFilter']}"
    )
    skipped_df = list_input_files(files_df).join(files_df, "path", "anti")
    if hidden_paths:
        skipped_df = skipped_df.union(
            spark.createDataFrame(zip(hidden_paths), "path string")
        )
    return stage(skipped_df).selectExpr(
        "path",
        "timestamp_seconds(0) AS modificationTime",
        "0L AS length",
        "X'' AS content",
    )
