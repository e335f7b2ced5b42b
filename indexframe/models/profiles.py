"""Fixed-length feature vectors of current values, shared by several models."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, isnotnull, size, sort_array, struct

from indexframe.conventions import OVERALL_CODE
from indexframe.operators.series import get_current_groups


def build_complete_vectors(
    df: DataFrame, by: Sequence[str], order_by: str, value: str, vector_size: int
) -> DataFrame:
    """Collect each group's values into ``vector`` in ``order_by`` order; drop incomplete groups."""
    return (
        df.filter(isnotnull(value))
        .groupBy(*by)
        .agg(sort_array(collect_list(struct(order_by, value)))[value].alias("vector"))
        .filter(size("vector") == vector_size)
    )


def get_overall_values(
    readings: DataFrame, months: Sequence[date], measure: str
) -> DataFrame:
    """Return the current ``measure`` of each area's overall index in the given months."""
    filtered_readings = readings.filter(col("date_month").isin(*months))
    return get_current_groups(filtered_readings, [OVERALL_CODE], measure)
