"""Streaming jobs over ``index_readings``.

Each job writes under ``output`` and returns its table. Results are independent of batch
boundaries, arrival order and duplicate delivery. See ``run_stream`` for ``interval``.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, isnull, lit, struct, when
from pyspark.sql.types import StructType

from indexframe.conventions import CODE, GROUPS_REPORT, NAME, SERIES_KEY, ReportSpec
from indexframe.functions.id_sets import get_bitmap_word_index, count_ids_in_bitmap_word
from indexframe.operators.labels import attach_labels
from indexframe.operators.large_groups import with_position
from indexframe.operators.long_tables import GROUP_LABEL, MEASURES
from indexframe.operators.series import (
    RELEASE_ORDER,
    filter_latest_month,
    exclude_series,
    filter_by_sheet,
)
from indexframe.sinks.merge_table import MergeTable, make_max_resolver
from indexframe.storage import stage
from indexframe.streaming.runner import append_stream, run_stream, upsert_stream

_RECENCY_ORDER = ("date_month", *RELEASE_ORDER)
_RANKING_SCHEMA = f"""area_id bigint, group_rank int, {CODE} string, date_month date, cpi_index double,
    batch bigint"""


def label_readings(
    readings: DataFrame,
    group_labels: DataFrame,
    output: str,
    interval: str | None = None,
) -> DataFrame:
    """Deduplicate group readings and append them with their short name and display position."""
    source_columns = ("workbook_id", "area_id", CODE, NAME)
    deduplicated = filter_by_sheet(readings, "groups").dropDuplicates(["reading_id"])
    labelled = attach_labels(deduplicated, group_labels).selectExpr(
        "reading_id",
        *source_columns,
        f"short_name AS {GROUP_LABEL}",
        "line_no",
        *MEASURES,
    )
    return append_stream(labelled, output, interval)


def upsert_latest_readings(
    readings: DataFrame, output: str, interval: str | None = None
) -> DataFrame:
    """Upsert the most recently released reading for the latest month of each series."""
    updates = readings.select(*SERIES_KEY, NAME, *MEASURES, "reading_id", "released_at")
    return upsert_stream(
        updates, output, make_max_resolver(SERIES_KEY, _RECENCY_ORDER), interval
    )


def update_report_ranking(
    readings: DataFrame,
    output: str,
    spec: ReportSpec = GROUPS_REPORT,
    interval: str | None = None,
) -> DataFrame:
    """Maintain each area's ranking of report columns by index value in its latest month.

    ``output/latest`` stores the latest reading of every code, since unranked codes also advance
    the latest month. Each micro-batch re-ranks the affected areas and replaces all their rows in
    ``output/ranking``, so a code with no reading in the latest month loses its rank.
    """
    spark = readings.sparkSession
    key_columns = ["area_id", CODE]
    groups = filter_by_sheet(readings, "groups").select(
        *key_columns, *_RECENCY_ORDER, "cpi_index"
    )
    latest_table = MergeTable(
        spark,
        f"{output}/latest",
        groups.schema,
        make_max_resolver(key_columns, _RECENCY_ORDER),
    )
    ranking_table = MergeTable(
        spark,
        f"{output}/ranking",
        StructType.fromDDL(_RANKING_SCHEMA),
        _keep_latest_rankings,
    )

    def rerank_areas(batch_df: DataFrame, batch_id: int) -> None:
        affected_areas = latest_table.merge(batch_df).select("area_id").distinct()
        latest_readings = stage(
            latest_table.read().join(affected_areas, "area_id", "semi")
        )
        candidates = exclude_series(
            filter_latest_month(latest_readings, ["area_id"]), *spec.unranked_codes
        )
        ranked = with_position(
            candidates, ["area_id"], [desc_nulls_last("cpi_index"), CODE]
        )
        # A null-rank marker row clears the previous ranking even if an area has nothing to rank.
        updates = ranked.unionByName(affected_areas, allowMissingColumns=True)
        ranking_table.merge(
            updates.selectExpr(
                "*", "int(position) AS group_rank", f"{batch_id}L AS batch"
            )
        )

    run_stream(
        groups, output, lambda writer: writer.foreachBatch(rerank_areas), interval
    )
    return ranking_table.read().filter("group_rank IS NOT NULL").drop("batch")


def _keep_latest_rankings(rows: DataFrame) -> DataFrame:
    latest_batches = (
        rows.filter("group_rank IS NULL")
        .groupBy("area_id")
        .agg(F.max("batch").alias("batch"))
    )
    return rows.join(latest_batches, ["area_id", "batch"], "semi").distinct()


def daily_intake(
    readings: DataFrame, output: str, late_hours: int = 48, interval: str | None = None
) -> DataFrame:
    """Maintain counts of total, null-index and late readings per release day and sheet.

    To avoid counting duplicates, the streaming state tracks each reading ID as one bit in a bitmap.
    The table stores a subtotal per bitmap word, plus the daily total in a row with a null ``id_word``.
    """
    reading_id = col("reading_id")
    is_late = col("loaded_at") > col("released_at") + lit(timedelta(hours=late_hours))
    ids_by_metric = {
        "reading_count": reading_id,
        "missing_count": when(isnull("cpi_index"), reading_id),
        "late_count": when(is_late, reading_id),
    }
    day_key = ["release_day", "sheet_kind"]
    word_key = [*day_key, "id_word"]
    keep_max_count = make_max_resolver(word_key, ["reading_count"])

    def roll_up_subtotals(df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ids_by_metric)
        return (
            keep_max_count(df.filter("id_word IS NOT NULL"))
            .groupingSets([word_key, day_key], *word_key)
            .agg(*sums, F.max("latest_month").alias("latest_month"))
        )

    subtotals = readings.groupBy(
        col("released_at").cast("date").alias("release_day"),
        "sheet_kind",
        get_bitmap_word_index(reading_id),
    ).agg(
        *(
            count_ids_in_bitmap_word(ids).alias(name)
            for name, ids in ids_by_metric.items()
        ),
        F.max("date_month").alias("latest_month"),
    )
    table = upsert_stream(subtotals, output, roll_up_subtotals, interval)
    return table.filter("id_word IS NULL").drop("id_word")


def update_price_alerts(
    readings: DataFrame,
    output: str,
    min_change: float = 10.0,
    interval: str | None = None,
) -> DataFrame:
    """Raise one alert per series and month that rose or fell by at least ``min_change`` percent.

    The alert is withdrawn if the latest revision is below the threshold. Such a revision may
    arrive before the reading it corrects, so the streaming state also tracks months with no alert.
    Only alerts are written to the table.
    """
    key_columns = [*SERIES_KEY, "date_month"]
    meets_threshold = F.abs("current.pct_change") >= min_change

    def aggregate_alerts(df: DataFrame) -> DataFrame:
        aggregates = F.min("alarm").alias("alarm"), F.max("current").alias("current")
        return df.groupBy(*key_columns).agg(*aggregates).filter("alarm IS NOT NULL")

    revisions = readings.withColumn("current", struct(*RELEASE_ORDER, "pct_change"))
    alerts = aggregate_alerts(
        revisions.withColumn("alarm", when(meets_threshold, col("current")))
    )
    return upsert_stream(alerts, output, aggregate_alerts, interval).select(
        *key_columns,
        col("alarm.released_at").alias("raised_at"),
        col("alarm.pct_change").alias("first_change"),
        col("current.pct_change").alias("current_change"),
        when(meets_threshold, "standing").otherwise("withdrawn").alias("status"),
    )
