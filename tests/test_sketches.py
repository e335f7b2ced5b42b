"""Tests that approximate aggregations stay within their stated error bounds."""

import math
from collections import Counter, defaultdict

import pytest

from indexframe.conventions import SERIES_KEY
from indexframe.plans.archive import approx_change_quantiles, approx_series_counts
from tests.helpers import rows, run_sql


def test_approx_quantiles_are_within_one_percent_rank_error(spark, any_archive):
    changes_by_key = defaultdict(list)
    query = "SELECT DISTINCT * FROM index_readings WHERE pct_change IS NOT NULL"
    distinct_readings = run_sql(any_archive, query)
    for *key, change in rows(
        distinct_readings, "sheet_kind", "date_month", "pct_change"
    ):
        changes_by_key[tuple(key)].append(change)
    estimates = rows(approx_change_quantiles(spark, any_archive))
    expected_counts = [(*key, len(values)) for key, values in changes_by_key.items()]
    assert [row[:3] for row in estimates] == expected_counts
    for sheet_kind, date_month, count, *quantiles in estimates:
        for probability, estimate in zip((0.05, 0.5, 0.95), quantiles):
            min_rank = math.floor((probability - 0.01) * count)
            max_rank = math.ceil((probability + 0.01) * count) + 1
            values = changes_by_key[sheet_kind, date_month]
            assert (
                values[max(min_rank, 1) - 1]
                <= estimate
                <= values[min(max_rank, count) - 1]
            )


def test_approx_distinct_counts_are_within_five_percent(spark, any_archive):
    non_null_readings = run_sql(
        any_archive, "SELECT * FROM index_readings WHERE cpi_index IS NOT NULL"
    )
    estimates = rows(approx_series_counts(spark, any_archive))
    for position, key_columns in enumerate((SERIES_KEY, ["workbook_id"]), start=1):
        distinct_keys = {
            (period, *key)
            for date_month, *key in set(
                rows(non_null_readings, "date_month", *key_columns)
            )
            for period in (f"{date_month:%Y-%m}", f"{date_month:%Y}", "all")
        }
        exact_counts = dict(Counter(period for period, *_ in distinct_keys))
        assert {row[0]: row[position] for row in estimates} == pytest.approx(
            exact_counts, rel=0.05, abs=2
        )
