"""Helpers for building test data and comparing results."""

import math
from contextlib import contextmanager
from datetime import date, datetime
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from indexframe.sinks.commit_log import CommitLog
from indexframe.sources.tables import SCHEMAS, table_path

_reading_ids = count(1)


def month(offset):
    """Return the first day of the month ``offset`` months after January 2022."""
    return date(2022 + offset // 12, offset % 12 + 1, 1)


def reading(code="01", at=0, index=100.0, change=None, *, release=1, **others):
    """Build an ``index_readings`` row. IDs increase per call, and timestamps with ``release``."""
    released_at = datetime.fromordinal(date(2025, 1, 1).toordinal() + release)
    return {
        "reading_id": next(_reading_ids),
        "workbook_id": release,
        "area_id": 1,
        "sheet_kind": "groups",
        "code_good_service": code,
        "name_good_service": others.pop("name", f"Series {code}"),
        "date_month": month(at),
        "cpi_index": index,
        "pct_change": change,
        "released_at": released_at,
        "loaded_at": released_at,
        **others,
    }


def make_series(index_values, code="01", **others):
    """Build consecutive monthly readings from January 2022; ``...`` skips a month."""
    return [
        reading(code, offset, value, **others)
        for offset, value in enumerate(index_values)
        if value is not ...
    ]


def make_arrow_table(schema, records):
    """Build an Arrow table from dicts or tuples; ``schema`` is a table name or DDL string."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in records
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def make_df(spark, schema, records):
    return spark.createDataFrame(
        make_arrow_table(schema, records), SCHEMAS.get(schema, schema)
    )


def make_readings_df(spark, records):
    return make_df(spark, "index_readings", records)


def write_archive(folder, **tables):
    """Write an archive with the given rows per table, leaving all other tables empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), table_path(folder, name)
        )
    return str(folder)


def read_stored_rows(data_dir, table):
    return pq.read_table(table_path(data_dir, table)).to_pylist()


def run_sql(data_dir, query):
    """Run DuckDB SQL over an archive and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(query).to_arrow_table()


def rows(result, *columns):
    """Collect a DataFrame or Arrow table as sorted tuples, nulls first."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        projected = result.select(columns) if columns else result
        result = zip(*(column.to_pylist() for column in projected.columns))
    return sorted(map(tuple, result), key=_row_sort_key)


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that the rows are equal as multisets, comparing floats within ``tolerance``."""
    actual, expected = rows(actual), rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert len(actual_row) == len(expected_row)
            assert all(
                _is_close(*pair, tolerance) for pair in zip(actual_row, expected_row)
            ), (actual_row, expected_row)
    assert len(actual) == len(expected)


@contextmanager
def settings(spark, changes):
    """Override the session config for the duration of a ``with`` block."""
    original_values = {name: spark.conf.get(name) for name in changes}
    try:
        for name, value in changes.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def crash_at_commit(commit_number):
    """Return a patch that crashes the given commit after its data is written, before it is logged."""
    original_commit = CommitLog.commit

    def commit_or_crash(log, number, state):
        if number == commit_number:
            raise SimulatedCrash("stopped on purpose")
        original_commit(log, number, state)

    return patch.object(CommitLog, "commit", commit_or_crash)


def _row_sort_key(row):
    return [(value is not None, value) for value in row]


def _is_close(actual, expected, tolerance):
    if isinstance(actual, float) and isinstance(expected, float | int):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
