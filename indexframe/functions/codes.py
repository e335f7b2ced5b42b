"""Column functions for series codes. Codes are strings, so leading zeros and ``+`` matter."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, regexp_replace, substring

from indexframe.conventions import CLASS_CODE_LENGTH, CODE, FOOD_CODE, OVERALL_CODE


def normalize_code(code: Column) -> Column:
    """Strip the ``.0`` suffix that spreadsheets add to numeric codes. Never trims or pads."""
    return regexp_replace(code.cast("string"), r"\.0\z", "")


def is_at_level(code: Column, prefix: str, length: int) -> Column:
    """Check whether a code starts with ``prefix`` and has the given ``length`` (its level)."""
    return code.startswith(prefix) & (F.length(code) == length)


def is_class_code(code: Column) -> Column:
    """Check whether a code identifies a class of goods. There are fewer than 10,000 such codes."""
    return code.rlike(rf"\A[0-9]{{{CLASS_CODE_LENGTH}}}\z") & (code != OVERALL_CODE)


def is_good_code(code: Column) -> Column:
    """Check whether a code identifies a single good, the lowest level of the hierarchy."""
    return code.rlike(r"\A[0-9]{6,}\z")


def get_major_group(code: Column | str) -> Column:
    """Return the major group of a code, which is its first two characters."""
    return substring(code, 1, 2)


def is_food_series() -> Column:
    """Match readings for the food total (groups sheet) or a food class (divisions sheet)."""
    sheet_kind = col("sheet_kind")
    code = col(CODE)
    is_total = (sheet_kind == "groups") & (code == FOOD_CODE)
    is_class = (sheet_kind == "divisions") & is_at_level(
        code, FOOD_CODE, CLASS_CODE_LENGTH
    )
    return is_total | is_class
