"""Approximate aggregations over the whole archive using mergeable sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    xxhash64,
)

from indexframe.conventions import SERIES_KEY
from indexframe.operators.series import deduplicate_readings

# With 2**14 registers a distinct count has a standard error of about 0.8%.
_LOG_REGISTERS = 14


def estimate_change_quantiles(
    readings: DataFrame, rank_error: float = 0.002
) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentile of all published changes per sheet and month."""
    changes = deduplicate_readings(
        readings.filter("pct_change IS NOT NULL"),
        "sheet_kind",
        "date_month",
        "pct_change",
    )
    quantiles = percentile_approx(
        "pct_change", [0.05, 0.5, 0.95], round(1 / rank_error)
    )
    return changes.groupBy("sheet_kind", "date_month").agg(
        count("*").alias("reading_count"),
        *(
            quantiles[offset].alias(name)
            for offset, name in enumerate(["p05", "p50", "p95"])
        ),
    )


def build_monthly_coverage_sketches(readings: DataFrame) -> DataFrame:
    """Build monthly HyperLogLog sketches of the series and workbooks with a non-null index."""
    return (
        readings.filter("cpi_index IS NOT NULL")
        .groupBy("date_month")
        .agg(
            hll_sketch_agg(xxhash64(*SERIES_KEY), _LOG_REGISTERS).alias(
                "series_sketch"
            ),
            hll_sketch_agg("workbook_id", _LOG_REGISTERS).alias("workbook_sketch"),
        )
    )


def estimate_coverage(sketches: DataFrame, *period_labels: Column) -> DataFrame:
    """Estimate distinct series and workbook counts per period.

    ``sketches`` is the output of ``build_monthly_coverage_sketches``. Each of ``period_labels``
    maps ``date_month`` to a period. By default these are the month, the year and ``all``.
    """
    labels = period_labels or (
        date_format("date_month", "yyyy-MM"),
        date_format("date_month", "yyyy"),
        lit("all"),
    )
    return (
        sketches.withColumn("period_label", explode(array(*labels)))
        .groupBy("period_label")
        .agg(
            hll_sketch_estimate(hll_union_agg("series_sketch")).alias("series_count"),
            hll_sketch_estimate(hll_union_agg("workbook_sketch")).alias(
                "workbook_count"
            ),
        )
    )
