"""Consistency checks within a single release."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    first,
    isnotnull,
    product,
    sort_array,
)

from indexframe.conventions import CODE, NAME, RELEASE_SERIES_KEY
from indexframe.functions.id_sets import get_bitmap_word_index, count_ids_in_bitmap_word
from indexframe.functions.months import month_number
from indexframe.functions.numbers import percent_change, snap_to_zero
from indexframe.operators.series import (
    deduplicate_readings,
    filter_by_sheet,
    lag_one_month,
    get_release_readings,
    run_start,
    with_month_no,
)
from indexframe.storage import stage


def find_duplicate_keys(readings: DataFrame) -> DataFrame:
    """Find duplicate (series, month) keys in each release and flag whether their values agree.

    Only a series with more rows than distinct months can contain duplicates. Pre-filtering to
    those series shuffles one row per series and skips the exact comparison for all other readings.
    """
    month_no = month_number("date_month")
    candidate_series = stage(
        readings.groupBy(*RELEASE_SERIES_KEY, get_bitmap_word_index(month_no))
        .agg((count("*") > count_ids_in_bitmap_word(month_no)).alias("has_spare_rows"))
        .filter("has_spare_rows")
    )
    candidate_readings = readings.join(
        candidate_series, list(RELEASE_SERIES_KEY), "semi"
    )
    key = [*RELEASE_SERIES_KEY, "date_month"]
    equality_checks = (
        f"count({measure}) IN (0, count(*)) AND min({measure}) <=> max({measure})"
        for measure in ("cpi_index", "pct_change")
    )
    return (
        deduplicate_readings(candidate_readings, *key, "cpi_index", "pct_change")
        .groupBy(*key)
        .agg(
            count("*").alias("reading_count"),
            F.min("cpi_index").alias("min_index"),
            F.max("cpi_index").alias("max_index"),
            expr(" AND ".join(equality_checks)).alias("values_agree"),
        )
        .filter("reading_count > 1")
    )


def shared_names(readings: DataFrame) -> DataFrame:
    """Find division names shared by multiple codes; a summary by name shows only the max code."""
    return (
        filter_by_sheet(readings, "divisions")
        .filter(isnotnull(NAME))
        .select("workbook_id", NAME, CODE)
        .distinct()
        .groupBy("workbook_id", NAME)
        .agg(
            count("*").alias("code_count"),
            sort_array(collect_list(CODE)).alias("codes"),
        )
        .filter("code_count > 1")
        .selectExpr(
            "workbook_id",
            NAME,
            "code_count",
            "element_at(codes, -1) AS shown_code",
            "slice(codes, 1, size(codes) - 1) AS hidden_codes",
        )
    )


def cross_sheet_check(readings: DataFrame) -> DataFrame:
    """Compare index values for codes that appear on both sheets of a release."""
    per_sheet_aggs = (
        expr(
            f"max_by(cpi_index, reading_id) FILTER (WHERE sheet_kind = '{kind}') AS on_{kind}"
        )
        for kind in ("groups", "divisions")
    )
    return (
        readings.groupBy("workbook_id", CODE, "date_month")
        .agg(*per_sheet_aggs)
        .groupBy("workbook_id", CODE)
        .agg(
            expr("count(on_groups - on_divisions) AS months_compared"),
            expr(
                "count_if(isnull(on_groups) <> isnull(on_divisions)) AS months_one_sided"
            ),
            expr("count_if(on_groups <> on_divisions) AS months_differing"),
            expr("max(abs(on_groups - on_divisions)) AS max_abs_gap"),
            expr("count(on_groups) > 0 AND count(on_divisions) > 0 AS is_on_both"),
        )
        .filter("is_on_both")
        .drop("is_on_both")
    )


def pct_change_check(readings: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Find published changes that differ from the recomputed ones beyond rounding tolerance."""
    computed_change = percent_change(col("cpi_index"), col("previous_index"))
    return (
        with_month_no(
            get_release_readings(readings, "cpi_index", "pct_change").filter(
                "cpi_index > 0"
            )
        )
        .withColumn("previous_index", lag_one_month("cpi_index", RELEASE_SERIES_KEY))
        .filter(F.abs(col("pct_change") - computed_change) > tolerance)
        .select(
            *RELEASE_SERIES_KEY,
            "date_month",
            "cpi_index",
            "previous_index",
            "pct_change",
            snap_to_zero(computed_change).alias("computed_change"),
        )
    )


def chain_published_changes(readings: DataFrame) -> DataFrame:
    """Rebuild index levels by compounding the published changes from an anchor month.

    A gap in the series or an invalid change starts a new chain, anchored on that month's
    published index.
    """
    has_previous_month = lag_one_month("month_no", RELEASE_SERIES_KEY).isNotNull()
    continues_chain = has_previous_month & expr("coalesce(pct_change > -100, false)")
    chain_window = Window.partitionBy(*RELEASE_SERIES_KEY, "anchor_month").orderBy(
        "month_no"
    )
    cumulative_growth = product(expr("IF(is_anchor, 1, 1 + pct_change / 100)")).over(
        chain_window
    )
    anchor_index = first(expr("IF(cpi_index > 0, cpi_index, NULL)")).over(chain_window)
    return (
        with_month_no(get_release_readings(readings, "cpi_index", "pct_change"))
        .withColumn("is_anchor", ~continues_chain)
        .withColumn("anchor_month", run_start("is_anchor", RELEASE_SERIES_KEY))
        .select(
            *RELEASE_SERIES_KEY,
            "date_month",
            "anchor_month",
            "cpi_index",
            (anchor_index * cumulative_growth).alias("chained_index"),
        )
    )
