"""Deflation of nominal amounts to real amounts in base-year prices."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, coalesce, col, lead, lit, when

from indexframe.analytics.repairs import get_corrected_indexes
from indexframe.conventions import OVERALL_CODE
from indexframe.operators.series import filter_by_sheet, select_series
from indexframe.storage import stage


def deflate(payments: DataFrame, readings: DataFrame, amount_col: str) -> DataFrame:
    """Add ``index_month``, ``deflator`` and ``real_amount`` by ``area_id`` and ``date_month``.

    The deflator is the area's latest usable overall index as of the payment month, after error
    correction. If there is none, all three columns are null. Indexes are forward-filled first, so
    the potentially much larger payments table needs only one equi-join and no sort.
    """
    overall = stage(
        get_corrected_indexes(
            select_series(filter_by_sheet(readings, "groups"), OVERALL_CODE)
        )
    )
    last_month = lit(overall.agg(F.max("date_month")).first()[0]).cast("date")
    next_month = lead("date_month").over(
        Window.partitionBy("area_id").orderBy("date_month")
    )
    deflators = overall.withColumn(
        "until", coalesce(add_months(next_month, -1), last_month)
    )
    monthly_deflators = deflators.selectExpr(
        "area_id AS index_area",
        "explode(sequence(date_month, until, INTERVAL 1 MONTH)) AS served_month",
        "date_month AS index_month",
        "cpi_index AS deflator",
    )
    join_month = when(col("date_month") > last_month, last_month).otherwise(
        col("date_month")
    )
    join_cond = (col("area_id") == col("index_area")) & (
        join_month == col("served_month")
    )
    return (
        payments.join(stage(monthly_deflators), join_cond, "left")
        .drop("index_area", "served_month")
        .withColumn("real_amount", 100 * col(amount_col) / col("deflator"))
    )
