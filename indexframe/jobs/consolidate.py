"""Consolidate the archive's four source types into one price history per area."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, struct, when

from indexframe.conventions import (
    CODE,
    FOOD_CODE,
    SERIES_KEY,
    STANDARD_WORKBOOK,
    WorkbookLayout,
)
from indexframe.jobs.merge import DOWNLOAD_ORDER
from indexframe.operators.intake import (
    inspect_workbooks,
    get_rejected_workbooks,
    workbook_readings,
)
from indexframe.operators.labels import union_lookups
from indexframe.operators.series import RELEASE_ORDER, keep_max_per_key
from indexframe.operators.sheets import (
    SHEET_KEY,
    load_sheets,
    find_unloadable_sheets,
    with_layout,
)
from indexframe.sinks.files import write_parquet
from indexframe.sources.old_reports import (
    parse_reports,
    report_readings,
    skipped_report_parts,
)
from indexframe.storage import cached, stage

_OBSERVATION_KEY = (*SERIES_KEY, "date_month")


def consolidate(output: str, **candidates: DataFrame) -> DataFrame:
    """Write the highest-priority positive index per series and month to ``output/consolidated``.

    ``candidates`` maps each ``source_kind`` to a ``get_*_candidates`` result, highest priority
    first. ``source_count``, ``min_index`` and ``max_index`` show how closely the sources agree.
    """
    tagged_sources = (
        df.withColumns({"source_kind": lit(kind), "preference": lit(priority)})
        for priority, (kind, df) in enumerate(candidates.items())
    )
    stats_cols = ("source_count", "min_index", "max_index")
    consolidated = (
        reduce(DataFrame.unionByName, tagged_sources)
        .filter("cpi_index > 0")
        .groupBy(*_OBSERVATION_KEY)
        .agg(
            F.min(struct("preference", "cpi_index", "source_kind", "source_id")).alias(
                "best"
            ),
            count("*").cast("int").alias("source_count"),
            F.min("cpi_index").alias("min_index"),
            F.max("cpi_index").alias("max_index"),
        )
        .select(
            *_OBSERVATION_KEY,
            "best.cpi_index",
            "best.source_kind",
            "best.source_id",
            *stats_cols,
        )
    )
    return write_parquet(consolidated, f"{output}/consolidated")


def get_archive_candidates(readings: DataFrame) -> DataFrame:
    """Return the most recently released value for each series and month."""
    return _select_candidates(readings, "workbook_id", *RELEASE_ORDER)


def get_download_candidates(
    workbooks: DataFrame, output: str, layout: WorkbookLayout = STANDARD_WORKBOOK
) -> DataFrame:
    """Return the most recently fetched values; write rejects to ``output/rejected_workbooks``."""
    with cached(inspect_workbooks(workbooks, layout)) as inspected:
        write_parquet(get_rejected_workbooks(inspected), f"{output}/rejected_workbooks")
        return stage(
            _select_candidates(
                workbook_readings(inspected), "workbook_id", *DOWNLOAD_ORDER
            )
        )


def get_cell_candidates(
    cells: DataFrame,
    layouts: DataFrame,
    output: str,
    layout: WorkbookLayout = STANDARD_WORKBOOK,
) -> DataFrame:
    """Return values from the two index sheets, preferring the highest ``workbook_id``.

    Sheets that cannot be loaded are listed in ``output/skipped_sheets``.
    """
    write_parquet(find_unloadable_sheets(cells, layouts), f"{output}/skipped_sheets")
    index_sheet_cells = cells.filter(col("sheet").isin(*layout.sheet_names))
    join_keys = [*SHEET_KEY, "row_idx"]
    code_cells = index_sheet_cells.join(layouts, "sheet").filter("col_idx = code_col")
    sheet_kind = when(col("sheet") == layout.groups.sheet, "groups").otherwise(
        "divisions"
    )
    readings = (
        load_sheets(with_layout(index_sheet_cells, layouts))
        .join(code_cells.select(*join_keys, "area_id").distinct(), join_keys)
        .withColumn("sheet_kind", sheet_kind)
    )
    return _select_candidates(
        readings, "workbook_id", "workbook_id", "index_col", "row_idx"
    )


def get_report_candidates(
    files: DataFrame, group_labels: DataFrame, food_labels: DataFrame, output: str
) -> DataFrame:
    """Return legacy report values with labels mapped to codes, preferring the highest ``report_id``.

    Unusable input is listed in ``output/skipped_reports`` and ``output/uncoded_labels``.
    """
    code_lookup = union_lookups(group_labels, food_labels).selectExpr(
        "lookup_kind AS report_kind", "short_name AS column_label", CODE
    )
    is_class = (col("report_kind") == "foods") & (col(CODE) != FOOD_CODE)
    with cached(parse_reports(files)) as parsed:
        write_parquet(skipped_report_parts(parsed), f"{output}/skipped_reports")
        readings = stage(
            report_readings(parsed)
            .join(code_lookup, ["report_kind", "column_label"], "left")
            .withColumn("sheet_kind", when(is_class, "divisions").otherwise("groups"))
        )
    unmatched = readings.filter(isnull(CODE)).groupBy("report_kind", "column_label")
    write_parquet(
        unmatched.agg(count("cpi_index").alias("figures")), f"{output}/uncoded_labels"
    )
    matched = readings.filter(isnotnull(CODE))
    return _select_candidates(
        matched, "report_id", "report_id", "line_no", "column_position"
    )


def _select_candidates(
    readings: DataFrame, source_id_col: str, *order_cols: str
) -> DataFrame:
    with_source = readings.withColumn("source_id", col(source_id_col))
    return keep_max_per_key(
        with_source, _OBSERVATION_KEY, order_cols, ["cpi_index", "source_id"]
    )
