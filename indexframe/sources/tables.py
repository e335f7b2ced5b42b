"""Schemas and readers for the archive's Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "workbook_files": """workbook_id bigint, area_id bigint, file_name string,
        fetched_at timestamp_ntz, content binary""",
    "download_metadata": "workbook_id bigint, received_at timestamp_ntz, body string",
    "sheet_layouts": """sheet string, code_col int, name_col int, header_row_idx int,
        date_row_idx int, data_start_row int""",
    "sheet_cells": """workbook_id bigint, area_id bigint, sheet string, row_idx int, col_idx int,
        cell_text string""",
    "index_readings": """reading_id bigint, workbook_id bigint, area_id bigint, sheet_kind string,
        code_good_service string, name_good_service string, date_month date, cpi_index double,
        pct_change double, released_at timestamp_ntz, loaded_at timestamp_ntz""",
    "group_labels": """code_good_service string, name_good_service string,
        short_name_good_service string, line_no bigint""",
    "food_labels": "code_food string, name_food string, short_name_food string, line_no bigint",
    "lookup_files": "file_id bigint, file_name string, content string",
    "report_files": "report_id bigint, area_id bigint, report_kind string, content string",
    "basket_weights": """weight_id bigint, area_id bigint, basket_year int,
        code_good_service string, weight double, published_at timestamp_ntz""",
    "orders": "o_orderkey bigint, o_custkey bigint, o_totalprice double, o_orderdate timestamp_ntz",
    "customer": "c_custkey bigint, c_nationkey int",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an archive table, which may be a single file or a folder."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the tables in ``SCHEMAS`` from the archive in ``data_dir``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row processing.

    Spark sizes splits by bytes, which underestimates the cost of files that still need decoding.
    A scan with at least one partition per core is returned as is to avoid shuffling large inputs.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores else df


def read_files(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with one file per row, repartitioning if needed for parallel decoding."""
    return repartition_small_scan(read_table(spark, data_dir, table_name))


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``index_readings``, the archive of all releases in long format."""
    return read_table(spark, data_dir, "index_readings")


def read_lookups(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the group and food lookup tables."""
    return read_table(spark, data_dir, "group_labels"), read_table(
        spark, data_dir, "food_labels"
    )
