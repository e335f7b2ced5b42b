"""Parse, index and format calendar months. A month is represented by the date of its first day."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    date_format,
    find_in_set,
    last_day,
    lit,
    lower,
    month,
    regexp_count,
    regexp_extract,
    regexp_replace,
    substring,
    translate,
    trim,
    trunc,
    try_to_date,
    when,
    year,
)

MONTH_NAMES = (
    "January February March April May June July August September October November December"
).split()
_SHORT_NAMES = [name[:3].lower() for name in MONTH_NAMES]

_ISO_DATE = r"\A *([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]|\z)"
_MONTH_DAY_YEAR = r"\A *([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) *\z"
_MONTH_YEAR = r"\A *([0-9]{1,2})/([0-9]{4}) *\z"
_MONTH_WORD = (
    rf"(?i)(?<![a-z])(?:{'|'.join([*MONTH_NAMES, *_SHORT_NAMES, 'sept'])})(?![a-z])"
)
_YEAR = r"(?<![0-9])[0-9]{4}(?![0-9])"
_PLAUSIBLE_DATE = r"\A(?:19|20|21).*"

# Spark datetime pattern fields supported in custom month formats.
_FIELD_PATTERNS = {
    "yyyy": "[0-9]{4}",
    "yy": "[0-9]{2}",
    "MMMM": "[A-Za-z]+",
    "MMM": "[A-Za-z]{3}",
    "MM": "[0-9]{2}",
    "M": "[0-9]{1,2}",
    "dd": "[0-9]{2}",
    "d": "[0-9]{1,2}",
}


def parse_month(text: Column) -> Column:
    """Parse a header cell as a month, returning null if it cannot be parsed.

    Supports ISO dates and timestamps, ``3/15/2024``, ``3/2024``, and any text with exactly one
    English month name and one year, such as ``Dec.2022`` or ``Index Sept. 2023*``. A missing
    month or year is not inferred from the current date. Invalid dates and years outside
    1900 to 2199 return null.
    """
    without_dots = translate(text, ".", "")
    has_one_year_and_month = (regexp_count(without_dots, lit(_YEAR)) == 1) & (
        regexp_count(without_dots, lit(_MONTH_WORD)) == 1
    )
    year_month = concat_ws(
        "-",
        regexp_extract(without_dots, _YEAR, 0),
        parse_month_name(regexp_extract(without_dots, _MONTH_WORD, 0)),
    )
    iso_text = (
        when(text.rlike(_ISO_DATE), regexp_extract(text, _ISO_DATE, 1))
        .when(
            text.rlike(_MONTH_DAY_YEAR),
            regexp_replace(text, _MONTH_DAY_YEAR, "$3-$1-$2"),
        )
        .when(text.rlike(_MONTH_YEAR), regexp_replace(text, _MONTH_YEAR, "$2-$1"))
        .when(has_one_year_and_month, year_month)
    )
    return month_start(regexp_extract(iso_text, _PLAUSIBLE_DATE, 0).try_cast("date"))


def parse_month_as(text: Column, formats: Sequence[str]) -> Column:
    """Parse text as a month using the first matching publisher-specific format, or return null.

    A format such as ``MMM-yy`` must match the entire trimmed string. Two-digit years map to
    2000 to 2099. Invalid dates and years outside 1900 to 2199 return null.
    """
    trimmed = trim(text)

    def parse(pattern: str) -> Column:
        date = try_to_date(
            when(trimmed.rlike(date_format_to_regex(pattern)), trimmed), pattern
        )
        return when(year(date).between(1900, 2199), date)

    return month_start(coalesce(*map(parse, formats), lit(None).cast("date")))


def date_format_to_regex(pattern: str) -> str:
    """Convert a date format to a regular expression that is stricter than Spark's parser.

    Raises ``ValueError`` if the format lacks a year or month, or contains unsupported fields.
    """
    fields = re.findall("y+|M+|d+|.", pattern)
    unknown = [
        field for field in fields if field.isalpha() and field not in _FIELD_PATTERNS
    ]
    if unknown or not {"y", "M"} <= set(pattern):
        raise ValueError(
            f"format {pattern!r} needs a year and a month from {[*_FIELD_PATTERNS]}"
        )
    return rf"\A{''.join(_FIELD_PATTERNS.get(field) or re.escape(field) for field in fields)}\z"


def parse_month_name(name: Column) -> Column:
    """Return 1 to 12 for an English month name, matched on its first three letters, else 0."""
    return find_in_set(lower(substring(name, 1, 3)), lit(",".join(_SHORT_NAMES)))


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")


def month_end(date: Column | str) -> Column:
    """Return the last day of a date's month."""
    return last_day(date)


def month_label(date: Column | str) -> Column:
    """Format a date as an English month name and year, such as ``December 2022``."""
    return date_format(date, "MMMM yyyy")


def month_number(date: Column | str) -> Column:
    """Return a sequential month number, so window range frames can use calendar month offsets."""
    return year(date) * 12 + month(date)
