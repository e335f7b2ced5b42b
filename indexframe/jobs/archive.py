"""Jobs that export the long-format archive as CSV."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from indexframe.analytics.views import (
    build_area_reports,
    build_cross_area_report,
    get_lead_area_order,
    find_unlabelled_series,
)
from indexframe.config import STANDARD_CONFIG, Config
from indexframe.conventions import CODE, COMBINED_CODE, OVERALL_CODE
from indexframe.functions.codes import is_food_series
from indexframe.operators.reports import report_cells, stack_reports
from indexframe.operators.series import deduplicate_readings, filter_by_sheet
from indexframe.operators.sheets import READING_COLUMNS
from indexframe.session import SORT_SETTINGS, default_settings
from indexframe.sinks.files import write_csv, write_wide_reports
from indexframe.sources.lookups import normalise_lookup
from indexframe.storage import stage


def export_archive(readings: DataFrame, output: str) -> DataFrame:
    """Write deduplicated, sorted readings as CSV partitioned by sheet kind, and read them back.

    The sort is range-partitioned on the full key, so even one very large workbook is spread
    over many files. Deduplication reuses that sort, so the archive is shuffled only once.
    """
    columns = ("workbook_id", "area_id", "sheet_kind", *READING_COLUMNS)
    sort_cols = ("sheet_kind", "workbook_id", CODE, "date_month")
    sorted_readings = deduplicate_readings(readings, *columns, order=sort_cols)
    with default_settings(readings.sparkSession, SORT_SETTINGS):
        return write_csv(
            sorted_readings, f"{output}/readings", partition_by=["sheet_kind"]
        )


def export_area_reports(
    readings: DataFrame,
    group_labels: DataFrame,
    food_labels: DataFrame,
    output: str,
    config: Config = STANDARD_CONFIG,
) -> DataFrame:
    """Write each area's full-history wide reports (groups and foods), and return their cells.

    ``output/omitted`` lists the series excluded because their code is missing from the lookup.
    """
    inputs = {
        "groups": (filter_by_sheet(readings, "groups"), group_labels),
        "foods": (readings.filter(is_food_series()), food_labels),
    }
    specs = {"groups": config.groups_report, "foods": config.foods_report}
    reports_by_kind = {
        kind: build_area_reports(*args, specs[kind]) for kind, args in inputs.items()
    }
    reports = stage(stack_reports(reports_by_kind))
    for kind in reports_by_kind:
        kind_reports = reports.filter(col("report_kind") == kind)
        write_wide_reports(kind_reports, f"{output}/wide_{kind}", "area_id")
    omitted = {kind: find_unlabelled_series(*args) for kind, args in inputs.items()}
    write_csv(stack_reports(omitted), f"{output}/omitted")
    rejected = reports.filter("refusal IS NOT NULL").select(
        "area_id", "report_kind", "refusal.*"
    )
    write_csv(rejected, f"{output}/refused")
    return report_cells(reports)


def export_cross_area_report(
    readings: DataFrame, group_labels: DataFrame, output: str
) -> DataFrame:
    """Write one wide cost-of-living table for all areas, in the lead area's column order.

    The CSV header uses short names for the series columns. The returned DataFrame has the same
    rows with fixed column names, and records the column order in ``ranked_codes``.
    """
    ranked_codes = get_lead_area_order(readings)
    report = build_cross_area_report(readings, ranked_codes)
    key_cols = report.columns[:3]
    series_cols = report.columns[3:]
    header = _build_header(
        key_cols, [OVERALL_CODE, *ranked_codes, COMBINED_CODE], group_labels
    )
    labelled = report.orderBy("area_id", "date_month").toDF(*header)
    written = write_csv(labelled, f"{output}/cross_area_report")
    return written.toDF(*report.columns).select(
        *key_cols, lit(",".join(ranked_codes)).alias("ranked_codes"), *series_cols
    )


def _build_header(
    key_cols: list[str], codes: list[str], labels: DataFrame
) -> list[str]:
    """Build a header from short names, falling back to the code and appending it to duplicates."""
    matching_labels = normalise_lookup(labels).filter(col("code").isin(codes))
    short_names = dict(
        matching_labels.groupBy("code").agg(F.min("short_name")).collect()
    )
    header = list(key_cols)
    for code in codes:
        label = short_names.get(code) or code
        is_duplicate = label.lower() in map(str.lower, header)
        header.append(f"{label} ({code})" if is_duplicate else label)
    return header
