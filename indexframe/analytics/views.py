"""Reports and views over the long-format archive of overlapping releases."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    expr,
    first,
    lit,
    max_by,
    stack,
    when,
)

from indexframe.conventions import (
    CODE,
    COMBINED_CODE,
    FOODS_REPORT,
    GROUP_CODES,
    GROUPS_REPORT,
    NAME,
    OMITTED_GROUPS,
    OVERALL_CODE,
    SERIES_KEY,
    ReportSpec,
)
from indexframe.functions.codes import is_food_series
from indexframe.functions.id_sets import get_bitmap_word_index, count_ids_in_bitmap_word
from indexframe.functions.months import month_label
from indexframe.operators.labels import attach_labels, union_lookups, with_lookup_kind
from indexframe.operators.large_groups import with_position
from indexframe.operators.long_tables import FOOD_COLUMNS, GROUP_LABEL, MEASURES
from indexframe.operators.reports import wide_reports
from indexframe.operators.series import (
    filter_latest_month,
    get_current_readings,
    exclude_series,
    keep_max_per_key,
    keep_last_n_per_group,
    filter_by_sheet,
    select_series,
)
from indexframe.sources.lookups import normalise_lookup
from indexframe.storage import stage


def latest_snapshot(
    readings: DataFrame, excluded_codes: Sequence[str] = OMITTED_GROUPS
) -> DataFrame:
    """Return all areas' current group readings for the latest month in the whole archive."""
    latest_readings = exclude_series(
        filter_latest_month(filter_by_sheet(readings, "groups")), *excluded_codes
    )
    return get_current_readings(
        latest_readings, NAME, "cpi_index", "pct_change"
    ).select(
        "area_id",
        CODE,
        NAME,
        "date_month",
        month_label("date_month").alias("date_label"),
        "cpi_index",
        "pct_change",
    )


def get_latest_per_series(readings: DataFrame, num_months: int = 3) -> DataFrame:
    """Return the last ``num_months`` current readings per series, including discontinued series."""
    current_readings = get_current_readings(readings, NAME, "cpi_index", "pct_change")
    return keep_last_n_per_group(
        current_readings, SERIES_KEY, ["date_month"], num_months
    ).select(*SERIES_KEY, "recency", NAME, *MEASURES)


def current_food_table(readings: DataFrame, food_labels: DataFrame) -> DataFrame:
    """Return each area's full labelled food history, using the latest release for each month."""
    food_readings = get_current_readings(
        readings.filter(is_food_series()), NAME, "cpi_index", "pct_change"
    )
    return attach_labels(food_readings, food_labels).selectExpr(
        "area_id", *FOOD_COLUMNS, *MEASURES
    )


def build_area_reports(
    readings: DataFrame, labels: DataFrame, spec: ReportSpec
) -> DataFrame:
    """Return one report per area, like ``wide_reports``, from the current readings of all months.

    Names drift between releases, so labels are joined on code only. Unmatched codes are dropped;
    see ``find_unlabelled_series``. Report size is therefore bounded by the lookup size and the
    number of months, regardless of how many readings the area has.
    """
    short_names = normalise_lookup(labels).selectExpr(
        f"code AS {CODE}", f"short_name AS {GROUP_LABEL}"
    )
    labelled = get_current_readings(readings, "cpi_index").join(short_names, CODE)
    return wide_reports(labelled, spec, "area_id")


def find_unlabelled_series(readings: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each area's codes missing from the lookup, with their latest name and value count."""
    unmatched_readings = readings.join(
        normalise_lookup(labels), col(CODE) == col("code"), "anti"
    )
    return (
        get_current_readings(unmatched_readings, NAME, "cpi_index")
        .groupBy("area_id", CODE)
        .agg(
            max_by(NAME, "date_month").alias(NAME),
            count("cpi_index").alias("figure_count"),
        )
    )


def build_coded_report_history(
    report_readings: DataFrame, group_labels: DataFrame, food_labels: DataFrame
) -> DataFrame:
    """Deduplicate overlapping historical reports into one coded series per area and label.

    Reports have no release date, so the one covering the latest month takes precedence, and
    within a report the last line does. A null never overrides an older value. Labels missing
    from their lookup get a null code.
    """
    report_end_months = report_readings.groupBy("report_id").agg(
        F.max("date_month").alias("reach")
    )
    latest_readings = keep_max_per_key(
        report_readings.filter("cpi_index IS NOT NULL").join(
            report_end_months, "report_id"
        ),
        ["area_id", "report_kind", "column_label", "date_month"],
        ["reach", "report_id", "line_no", "column_position"],
        ["cpi_index", "report_id"],
    )
    code_lookup = union_lookups(group_labels, food_labels).selectExpr(
        "lookup_kind AS report_kind", "short_name AS column_label", CODE
    )
    return latest_readings.join(
        code_lookup, ["report_kind", "column_label"], "left"
    ).select(
        "area_id",
        "report_kind",
        "column_label",
        CODE,
        "date_month",
        "cpi_index",
        "report_id",
    )


def ranked_columns(
    readings: DataFrame,
    group_labels: DataFrame,
    food_labels: DataFrame,
    specs: Sequence[ReportSpec] = (GROUPS_REPORT, FOODS_REPORT),
) -> DataFrame:
    """Order both wide reports' columns per release: ranked series between two pinned columns."""
    report_key = ["workbook_id", "lookup_kind"]
    latest_readings = stage(
        filter_latest_month(with_lookup_kind(readings), report_key)
        .select(*report_key, "reading_id", CODE, NAME, "cpi_index")
        .dropDuplicates(["reading_id", "lookup_kind"])
    )

    def resolve_spec_value(getter: Callable[[ReportSpec], Column | str]) -> Column:
        kind = col("lookup_kind")
        return coalesce(*(when(kind == spec.kind, getter(spec)) for spec in specs))

    is_ranked = resolve_spec_value(lambda spec: ~col(CODE).isin(*spec.unranked_codes))
    order_cols = [desc_nulls_last("cpi_index"), CODE, "reading_id"]
    ranked_columns = (
        with_position(latest_readings.filter(is_ranked), report_key, order_cols)
        .join(
            union_lookups(group_labels, food_labels),
            ["lookup_kind", CODE, NAME],
            "left",
        )
        .select(*report_key, "position", "short_name", CODE, "cpi_index")
    )
    first_column = lit(0).cast("bigint"), resolve_spec_value(
        lambda spec: spec.first_label
    )
    last_column = col("ranked_count") + 1, resolve_spec_value(
        lambda spec: spec.last_label
    )
    pinned_columns = (
        latest_readings.groupBy(*report_key)
        .agg(count_if(is_ranked).alias("ranked_count"))
        .select(
            *report_key,
            stack(lit(2), *first_column, *last_column).alias("position", "short_name"),
        )
    )
    return ranked_columns.unionByName(
        pinned_columns, allowMissingColumns=True
    ).selectExpr(
        "workbook_id",
        "lookup_kind AS report_kind",
        "int(position + 1) AS column_position",
        "short_name AS column_label",
        CODE,
        "cpi_index",
    )


def pivot_releases(readings: DataFrame, codes: Sequence[str]) -> DataFrame:
    """Return a row per release and month with a column ``index_<code>`` for each of ``codes``.

    ``repeated_code`` holds a code with duplicate readings in that month, whether or not it is in
    ``codes``. Duplicates make the pivot ambiguous, so ``is_refused`` is set on every row of that
    release.
    """
    release_window = Window.partitionBy("workbook_id")
    return (
        readings.groupBy("workbook_id", "date_month", CODE)
        .agg(
            first("cpi_index").alias("cpi_index"),
            expr("min(reading_id) < max(reading_id) AS is_repeated"),
        )
        .groupBy("workbook_id", "date_month")
        .agg(
            month_label("date_month").alias("date_label"),
            *(
                _max_index_for_code(code).alias(f"index_{code.replace('+', '_')}")
                for code in codes
            ),
            expr(f"min({CODE}) FILTER (WHERE is_repeated) AS repeated_code"),
        )
        .withColumn("is_refused", count("repeated_code").over(release_window) > 0)
    )


def get_lead_area_order(
    readings: DataFrame, spec: ReportSpec = GROUPS_REPORT
) -> list[str]:
    """Rank the report's groups by their latest index in the area with the most group readings."""
    group_readings = filter_by_sheet(readings, "groups")
    codes = [code for code in GROUP_CODES if code not in spec.unranked_codes]
    largest_area = (
        group_readings.groupBy("area_id", get_bitmap_word_index(col("reading_id")))
        .agg(count_ids_in_bitmap_word(col("reading_id")).alias("size"))
        .groupBy("area_id")
        .agg(F.sum("size").alias("size"))
        .orderBy(desc("size"), "area_id")
        .first()
    )
    if largest_area is None:
        return codes
    latest_readings = select_series(
        filter_latest_month(
            group_readings.filter(col("area_id") == largest_area.area_id)
        ),
        *codes,
    )
    index_values = get_current_readings(latest_readings, "cpi_index").filter(
        "cpi_index IS NOT NULL"
    )
    ranked_codes = [
        row[CODE]
        for row in index_values.orderBy(desc("cpi_index"), CODE).take(len(codes))
    ]
    return ranked_codes + [code for code in codes if code not in ranked_codes]


def build_cross_area_report(
    readings: DataFrame, ranked_codes: Sequence[str]
) -> DataFrame:
    """Pivot current indexes to one row per area and month, with a column order shared by all."""
    ranked_columns = {
        f"rank_{rank:02d}": code for rank, code in enumerate(ranked_codes, start=1)
    }
    code_by_column = {
        "all_items": OVERALL_CODE,
        **ranked_columns,
        "miscellaneous": COMBINED_CODE,
    }
    return (
        get_current_readings(filter_by_sheet(readings, "groups"), "cpi_index")
        .groupBy("area_id", "date_month")
        .agg(
            month_label("date_month").alias("date_label"),
            *(
                _max_index_for_code(code).alias(name)
                for name, code in code_by_column.items()
            ),
        )
    )


def _max_index_for_code(code: str) -> Column:
    return F.max(when(col(CODE) == code, col("cpi_index")))
