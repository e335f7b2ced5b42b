"""Parse the JSON metadata that a data portal provides for each download."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    isnotnull,
    lit,
    make_date,
    md5,
    nullif,
    regexp_extract,
    when,
)

from indexframe.functions.months import MONTH_NAMES, parse_month_name

# Read every field as a string and cast later, so one malformed field does not invalidate the rest.
RECORD_SCHEMA = """struct<id: string, dataset_id: string, microdata: string, last_modified: string,
    size: string, description: string>"""
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_MONTH_YEAR_PATTERN = rf"({'|'.join(MONTH_NAMES)}) ([0-9]{{4}})"
_SPAN_PATTERN = f"{_MONTH_YEAR_PATTERN} - {_MONTH_YEAR_PATTERN}"
_BASE_YEAR_PATTERN = "([0-9]{4}) *= *100"
_TIMESTAMP_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?\z"
)
_SIZE_PATTERN = r"\A([0-9]+(?:\.[0-9]+)?)[KM]?\z"


def parse_metadata(metadata_df: DataFrame) -> DataFrame:
    """Deduplicate records and add typed columns, which are all null when ``is_valid`` is false."""
    # Spark ignores trailing content after a JSON value. To detect it, wrap the body in an array
    # followed by a sentinel element holding the body's checksum, which the body cannot forge.
    checksum = md5("body")
    wrapped_json = concat(lit("["), "body", lit(',{"id":"'), checksum, lit('"}]'))
    is_fully_parsed = (F.size("record") == 2) & (get("record", 1)["id"] == checksum)
    parsed_json = from_json(
        wrapped_json, f"array<{RECORD_SCHEMA}>", _STRICT_JSON_OPTIONS
    )
    size = col("record.size")
    description = col("record.description")
    bytes_per_unit = (
        when(size.endswith("K"), 1 << 10).when(size.endswith("M"), 1 << 20).otherwise(1)
    )
    typed_cols = {
        "is_valid": isnotnull("record"),
        "resource_id": col("record.id"),
        "dataset_id": col("record.dataset_id"),
        "microdata": _extract(
            col("record.microdata"), r"\A(?:true|false)\z", 0, "boolean"
        ),
        "last_modified": _extract(
            col("record.last_modified"), _TIMESTAMP_PATTERN, 0, "timestamp_ntz"
        ),
        "size_bytes": _extract(size, _SIZE_PATTERN, 1, "double") * bytes_per_unit,
        "claimed_first_month": _parse_claimed_month(description, 1),
        "claimed_last_month": _parse_claimed_month(description, 3),
        "base_year": _extract(description, _BASE_YEAR_PATTERN, 1, "int"),
    }
    return (
        metadata_df.distinct()
        .withColumn("record", parsed_json)
        .withColumn("record", when(is_fully_parsed, get("record", 0)))
        .withColumns(typed_cols)
        .drop("record")
    )


def _extract(text: Column, pattern: str, group_idx: int, data_type: str) -> Column:
    return nullif(regexp_extract(text, pattern, group_idx), lit("")).try_cast(data_type)


def _parse_claimed_month(description: Column, month_group_idx: int) -> Column:
    month = parse_month_name(
        _extract(description, _SPAN_PATTERN, month_group_idx, "string")
    )
    year = nullif(
        _extract(description, _SPAN_PATTERN, month_group_idx + 1, "int"), lit(0)
    )
    return make_date(year, month, lit(1))
