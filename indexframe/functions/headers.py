"""Column functions for parsing the header rows of an index sheet."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    coalesce,
    concat,
    lit,
    map_entries,
    map_filter,
    sort_array,
    struct,
    transform_values,
    try_element_at,
    when,
)

from indexframe.functions.months import parse_month, parse_month_as

MONTH_COLUMNS_TYPE = (
    "array<struct<date_month: date, index_col: int, pct_col: int, by_format: boolean>>"
)


def is_index_header(header: Column) -> Column:
    """Check whether a header is ``Index``, ignoring case and surrounding whitespace."""
    return coalesce(header.rlike(r"(?i)\A\s*index\s*\z"), lit(False))


def is_pct_header(header: Column) -> Column:
    """Check whether a header contains ``%``, which marks a percent change column."""
    return coalesce(header.contains("%"), lit(False))


def empty_month_columns() -> Column:
    """Return an empty array of type ``MONTH_COLUMNS_TYPE``."""
    return array().cast(MONTH_COLUMNS_TYPE)


def find_month_columns(
    headers: Column,
    dates: Column,
    last_label_col: Column,
    formats: Sequence[str] = (),
    numeric_cols: Column | None = None,
) -> Column:
    """Return a sheet's month columns from left to right, each paired with its ``%`` column.

    ``headers`` and ``dates`` map column positions to the cell text of the header row and the date
    row. A dated column to the right of ``last_label_col`` is an index column, unless it is already
    the previous month's ``%`` column. That depends on all preceding columns, so this uses a fold
    rather than comparing adjacent columns.

    Text that ``parse_month`` cannot parse falls back to the custom ``formats``, unless its column
    is one of the date row's ``numeric_cols``. Months parsed this way are flagged ``by_format``.
    """

    def parse_date_cell(position: Column, text: Column) -> Column:
        if not formats:
            return parse_month(text)
        is_text = (
            lit(True)
            if numeric_cols is None
            else ~array_contains(numeric_cols, position)
        )
        return coalesce(parse_month(text), when(is_text, parse_month_as(text, formats)))

    def append_month(acc: Column, entry: Column) -> Column:
        position = entry["key"]
        is_prev_pct_col = position.eqNullSafe(try_element_at(acc, lit(-1))["pct_col"])
        by_format = parse_month(dates[position]).isNull() if formats else lit(False)
        month = struct(
            entry["value"].alias("date_month"),
            position.alias("index_col"),
            when(is_pct_header(headers[position + 1]), position + 1).alias("pct_col"),
            by_format.alias("by_format"),
        )
        return when(is_prev_pct_col, acc).otherwise(concat(acc, array(month)))

    months = map_filter(
        transform_values(dates, parse_date_cell),
        lambda position, month: (position > last_label_col) & month.isNotNull(),
    )
    paired = aggregate(
        sort_array(map_entries(months)), empty_month_columns(), append_month
    )
    return coalesce(paired, empty_month_columns())
