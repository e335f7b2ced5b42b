"""Tests for filtering readings by code, release and recency."""

import pytest
from pyspark.sql.functions import col

from indexframe.conventions import CODE
from indexframe.functions.id_sets import get_bitmap_word_index, count_ids_in_bitmap_word
from indexframe.operators import series
from tests.helpers import make_df, month, reading, make_readings_df, rows

CODES = ["01", "011", "0111", " 0111", "01111", "07222", "073", "111"]


@pytest.fixture(scope="module")
def readings(spark):
    records = [
        reading(code, month_offset, release=month_offset % 2)
        for month_offset, code in enumerate(CODES)
    ]
    return make_readings_df(spark, records)


def collect_codes(df):
    return [row[CODE] for row in df.collect()]


def test_codes_are_compared_exactly(readings):
    assert collect_codes(series.hierarchy_level(readings, "01", 4)) == ["0111"]
    assert collect_codes(series.select_series(readings, "1", "01")) == ["01"]
    assert collect_codes(series.exclude_series(readings, *CODES[:3], *CODES[4:])) == [
        " 0111"
    ]


def test_latest_month_is_computed_globally_or_per_group(readings):
    assert rows(series.get_latest_month(readings)) == [(month(7),)]
    assert collect_codes(series.filter_latest_month(readings)) == ["111"]
    assert sorted(
        collect_codes(series.filter_latest_month(readings, ["workbook_id"]))
    ) == ["073", "111"]


def test_tail_rows_sorts_ascending_with_codes_as_strings(readings):
    assert collect_codes(series.tail_rows(readings, [CODE, "date_month"], 3)) == [
        "07222",
        "073",
        "111",
    ]


def test_null_in_latest_release_does_not_fall_back_to_older_value(spark):
    readings_df = make_readings_df(
        spark, [reading(index=None, release=2), reading(index=5.0, release=1)]
    )
    assert rows(series.get_current_readings(readings_df, "cpi_index"), "cpi_index") == [
        (None,)
    ]
    assert rows(series.get_usable_months(readings_df)) == []


def test_bitmap_distinct_count_is_exact_across_bigint_range(spark):
    ids = [*range(-70, 200, 3), *range(64), -(2**63), 2**63 - 1, 2**40, 2**40 + 64]
    ids_df = make_df(spark, "id bigint", [(value,) for value in [*ids, *ids, None]])
    counts_df = ids_df.groupBy(get_bitmap_word_index(col("id"))).agg(
        count_ids_in_bitmap_word(col("id"))
    )
    assert sum(count for _, count in rows(counts_df)) == len(set(ids))
