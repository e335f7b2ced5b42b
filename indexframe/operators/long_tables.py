"""The three long-format tables of a workbook, and their summaries.

``position`` is the row number within a workbook's table. The detailed sheet holds most readings,
so it is numbered directly from ``inspect_workbooks``, without a shuffle. The two labelled tables
have about a dozen series each. They start from ``workbook_readings`` and are numbered after the
lookup join, using a window partitioned by workbook.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, isnotnull, row_number

from indexframe.conventions import CODE, NAME
from indexframe.functions.codes import is_food_series
from indexframe.operators.intake import get_ordered_readings
from indexframe.operators.labels import attach_labels, require_unique_labels
from indexframe.operators.series import keep_last_n_per_group, filter_by_sheet

MEASURES = ("date_month", "cpi_index", "pct_change")
GROUP_LABEL = "short_name_good_service"

# Aliases for the label columns of the food tables.
FOOD_COLUMNS = (
    f"{NAME} AS name_food",
    "short_name AS short_name_food",
    f"{CODE} AS code_food",
)


def long_divisions(inspected: DataFrame) -> DataFrame:
    """Return the detailed sheet, ordered lexicographically by code and then by month."""
    return get_ordered_readings(inspected, "divisions")


def long_groups(readings: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the groups sheet with short names, in lookup order with unmatched rows last.

    Raises ``ValueError`` if the lookup has missing or duplicate short names.
    """
    require_unique_labels(labels)
    labelled = attach_labels(filter_by_sheet(readings, "groups"), labels)
    return _with_position(
        labelled, asc_nulls_last("line_no"), "date_month", CODE
    ).selectExpr(
        "workbook_id", "position", CODE, NAME, f"short_name AS {GROUP_LABEL}", *MEASURES
    )


def long_foods(readings: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the food total and the food classes from their respective sheets, ordered by code."""
    labelled = attach_labels(readings.filter(is_food_series()), labels)
    return _with_position(labelled, CODE, "date_month").selectExpr(
        "workbook_id", "position", *FOOD_COLUMNS, *MEASURES
    )


def get_last_per_key(table: DataFrame, key: str) -> DataFrame:
    """Return the last row by ``position`` for each workbook and non-null ``key``."""
    non_null_rows = table.filter(isnotnull(key))
    return keep_last_n_per_group(
        non_null_rows, ["workbook_id", key], ["position"], 1
    ).drop("recency")


def get_last_named_series(table: DataFrame, n: int = 10) -> DataFrame:
    """Return the last row for each of the last ``n`` series names in each workbook's table."""
    last_per_name = get_last_per_key(table, NAME)
    return keep_last_n_per_group(last_per_name, ["workbook_id"], ["position"], n).drop(
        "recency"
    )


def _with_position(readings: DataFrame, *order: Column | str) -> DataFrame:
    workbook_window = Window.partitionBy("workbook_id").orderBy(
        *order, "index_col", "row_idx"
    )
    return readings.withColumn("position", row_number().over(workbook_window))
