"""Numeric parsing and arithmetic helpers shared across analyses."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_extract, translate, when

# Anything smaller than this is floating-point noise rather than a price movement.
EPSILON = 1e-9

_DECIMAL = r"\A *+[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"

# Typographic and Arabic numeric characters, and their ASCII equivalents.
_UNICODE_CHARS = (
    "\N{NO-BREAK SPACE}\N{MINUS SIGN}\N{ARABIC DECIMAL SEPARATOR}٠١٢٣٤٥٦٧٨٩"
)
_ASCII_CHARS = " -.0123456789"
_VALUE_WITH_OPTIONAL_SUFFIX = r"\A\s*+([^\s*%]++) *+(?:\*++|%)?\s*+\z"
_GROUPED_THOUSANDS = r"\A[+-]?[1-9][0-9]{0,2}(?:,[0-9]{3})++(?:\.[0-9]++)?\z"
_DECIMAL_COMMA = r"\A[+-]?[0-9]++,[0-9]++\z"


def to_number(text: Column) -> Column:
    """Parse text in decimal notation as a finite double, or return null.

    A plain cast would also accept ``NaN``, ``inf``, ``1d`` and ``0x1p3``, and NaN would then
    sort above every valid index value.
    """
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL) & (F.abs(number) < math.inf), number)


def to_number_leniently(text: Column) -> Column:
    """Like ``to_number``, but also parse ``104.2*``, ``5%``, ``1,234.5``, ``3,21`` and ``−1.5``.

    ``1,234`` returns null because the comma could be a thousands or a decimal separator.
    """
    cleaned = regexp_extract(
        translate(text, _UNICODE_CHARS, _ASCII_CHARS), _VALUE_WITH_OPTIONAL_SUFFIX, 1
    )
    has_thousands_sep = cleaned.rlike(_GROUPED_THOUSANDS)
    has_decimal_comma = cleaned.rlike(_DECIMAL_COMMA)
    return to_number(
        when(has_thousands_sep & ~has_decimal_comma, translate(cleaned, ",", ""))
        .when(has_decimal_comma & ~has_thousands_sep, translate(cleaned, ",", "."))
        .otherwise(cleaned)
    )


def percent_change(current: Column, previous: Column) -> Column:
    """Return the percent change from ``previous``, which must be positive, to ``current``."""
    return 100 * (current / previous - 1)


def snap_to_zero(value: Column) -> Column:
    """Replace values within ``EPSILON`` of zero with 0.0 to remove floating-point noise."""
    return when(F.abs(value) <= EPSILON, 0.0).otherwise(value)
