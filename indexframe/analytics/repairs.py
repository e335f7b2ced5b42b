"""Suggested corrections for issues found by the data quality checks.

Publishing never applies heuristic fixes. These functions do, and return their suggestions
alongside the original values for manual review.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    get,
    log10,
    lower,
    median,
    rint,
    size,
    sort_array,
    trim,
    when,
)

from indexframe.analytics.release_checks import chain_published_changes
from indexframe.analytics.sheet_checks import detect_date_rows
from indexframe.conventions import RELEASE_SERIES_KEY, SERIES_KEY
from indexframe.functions.numbers import to_number_leniently
from indexframe.operators.series import (
    get_current_readings,
    keep_max_per_key,
    series_window,
)
from indexframe.operators.sheets import (
    SHEET_KEY,
    extract_value_cells,
    load_sheets,
    with_layout,
)
from indexframe.storage import stage

_LAYOUT_ROWS = ("header_row_idx", "date_row_idx", "data_start_row")


def recover_misplaced_sheets(raw_cells: DataFrame, layouts: DataFrame) -> DataFrame:
    """Load sheets that do not match a fixed layout because they were renamed or their rows shifted.

    Sheets are matched to layouts by name, ignoring case and surrounding spaces, and each layout is
    offset to the detected date row. The readings include the matched ``declared_sheet`` and the
    ``row_shift``. Sheets that need no adjustment produce no rows.
    """
    date_rows = detect_date_rows(raw_cells).select(
        *SHEET_KEY, col("date_row_idx").alias("found_row")
    )
    declared_layouts = layouts.withColumnRenamed("sheet", "declared_sheet")
    candidates = date_rows.join(
        declared_layouts,
        _normalize_sheet_name("sheet") == _normalize_sheet_name("declared_sheet"),
    ).withColumns(
        {
            "is_named_exactly": col("sheet") == col("declared_sheet"),
            "row_shift": col("found_row") - col("date_row_idx"),
        }
    )
    order_cols = ["is_named_exactly", "declared_sheet"]
    adjusted_layouts = stage(
        keep_max_per_key(
            candidates, SHEET_KEY, order_cols, [*declared_layouts.columns, "row_shift"]
        )
        .filter("row_shift <> 0 OR sheet <> declared_sheet")
        .withColumns(
            {col_name: col(col_name) + col("row_shift") for col_name in _LAYOUT_ROWS}
        )
    )
    readings = load_sheets(with_layout(raw_cells, adjusted_layouts))
    return readings.join(
        adjusted_layouts.select(*SHEET_KEY, "declared_sheet", "row_shift"),
        list(SHEET_KEY),
    )


def recover_formatted_numbers(cells: DataFrame) -> DataFrame:
    """Parse numbers the loader rejects only for their formatting, such as ``104.2*`` or ``3,21``.

    ``cells`` is the output of ``with_layout``.
    """
    return (
        extract_value_cells(cells)
        .filter("cell_number IS NULL")
        .drop("cell_number")
        .withColumn("salvaged_number", to_number_leniently(col("cell_text")))
        .filter("salvaged_number IS NOT NULL")
    )


def find_decimal_shifts(readings: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Find index values with a misplaced decimal point and suggest a ``corrected_index``.

    Expected values come from compounding the release's published changes. A value is flagged if
    it is off by a power of ten, within the relative ``tolerance``. The anchor month may itself be
    wrong, so the power shared by the majority of a chain's months is used as the baseline.
    """
    chain_window = Window.partitionBy(*RELEASE_SERIES_KEY, "anchor_month")
    log_ratio = log10("cpi_index") - log10("chained_index")
    matches_baseline = (col("power") == col("usual_power")).cast("int")
    return (
        chain_published_changes(readings)
        .filter("cpi_index > 0 AND chained_index > 0")
        .withColumn("power", rint(log_ratio))
        .withColumn("usual_power", median("power").over(chain_window))
        .withColumn("usual_share", avg(matches_baseline).over(chain_window))
        .filter("usual_share > 0.5 AND power <> usual_power")
        .filter(F.abs(F.pow(10.0, log_ratio - col("power")) - 1) <= tolerance)
        .selectExpr(
            *RELEASE_SERIES_KEY,
            "date_month",
            "cpi_index",
            "int(power - usual_power) AS places",
            "cpi_index * pow(10, usual_power - power) AS corrected_index",
        )
    )


def get_corrected_indexes(readings: DataFrame) -> DataFrame:
    """Return each series' positive current indexes, corrected using ``find_decimal_shifts``."""
    join_keys = [*RELEASE_SERIES_KEY, "date_month"]
    return (
        get_current_readings(readings, "workbook_id", "cpi_index")
        .filter("cpi_index > 0")
        .join(
            find_decimal_shifts(readings).select(*join_keys, "corrected_index"),
            join_keys,
            "left",
        )
        .selectExpr(
            *SERIES_KEY,
            "date_month",
            "coalesce(corrected_index, cpi_index) AS cpi_index",
        )
    )


def rescale_magnitude_outliers(
    usable_months: DataFrame, radius_months: int = 3, tolerance: float = 0.25
) -> DataFrame:
    """Rescale index values that differ from the centred rolling median by a power of ten.

    ``usable_months`` is the output of ``get_usable_months``, and the window extends
    ``radius_months`` in each direction. Unlike ``find_decimal_shifts``, this does not need
    published changes. ``tolerance`` is in log10 units. Persistent level shifts are left unchanged.
    """
    log_index = log10("cpi_index")
    window_values = sort_array(
        collect_list(log_index).over(
            series_window().rangeBetween(-radius_months, radius_months)
        )
    )
    log_ratio = log_index - get("nearby", ((size("nearby") - 1) / 2).cast("int"))
    is_outlier = (size("nearby") > 2) & (
        F.abs(log_ratio - rint(log_ratio)) <= tolerance
    )
    scale_factor = when(is_outlier, F.pow(10.0, rint(log_ratio))).otherwise(1.0)
    rescaled = col("cpi_index") / scale_factor
    return (
        usable_months.withColumn("nearby", window_values)
        .withColumn("cpi_index", rescaled)
        .drop("nearby")
    )


def _normalize_sheet_name(col_name: str) -> Column:
    return lower(trim(col_name))
