"""Test group contributions and the core index on synthetic baskets with known weights."""

import numpy as np
import pytest

from indexframe.conventions import GROUP_CODES
from indexframe.plans import modelling
from tests.helpers import (
    assert_same_rows,
    month,
    reading,
    rows,
    make_series,
    write_archive,
)

MONTHS, HOLE = 30, 14
INDEX_LEVELS = np.random.default_rng(7).uniform(90, 150, (13, MONTHS))
WEIGHTS = np.arange(1, 14) / 91
OVERALL_INDEX = WEIGHTS @ INDEX_LEVELS


@pytest.fixture(
    scope="module", params=[1, 10], ids=["as measured", "with slipped decimals"]
)
def basket(spark, tmp_path_factory, request):
    """Write a two-area archive, with or without decimal-shift errors.

    Area 1 later retracts one reading of its last group. Area 2 has too little history to fit weights.
    """
    readings = make_series(OVERALL_INDEX, "0999") + make_series(
        OVERALL_INDEX[:20], "0999", area_id=2
    )
    for code, levels in zip(GROUP_CODES, INDEX_LEVELS):
        readings += make_series(levels, code) + make_series(
            levels[:20], code, area_id=2
        )
    readings += [
        reading("13", HOLE, None, release=2),
        reading("12+13", 20),
        *readings[:50],
    ]
    readings += [
        reading("0999", 17, OVERALL_INDEX[17] * request.param, release=2),
        reading("05", 0, INDEX_LEVELS[4, 0] / request.param, release=2),
    ]
    return write_archive(tmp_path_factory.mktemp("basket"), index_readings=readings)


def test_contributions_sum_to_inflation_except_for_missing_group(spark, basket):
    expected = []
    for t in range(12, MONTHS):
        contributions = (
            100
            * WEIGHTS
            * (INDEX_LEVELS[:, t] - INDEX_LEVELS[:, t - 12])
            / OVERALL_INDEX[t - 12]
        )
        inflation = 100 * (OVERALL_INDEX[t] / OVERALL_INDEX[t - 12] - 1)
        n_groups = 12 if HOLE in (t, t - 12) else 13
        for group in zip(GROUP_CODES[:n_groups], WEIGHTS, contributions):
            expected.append(
                (1, month(t), *group, inflation, 0, contributions[n_groups:].sum())
            )
    assert_same_rows(modelling.group_contributions(spark, basket), expected, 1e-7)


def test_core_index_reweights_remaining_groups_in_complete_months(spark, basket):
    core_weight = WEIGHTS[2:].sum()
    core_levels = {
        t: WEIGHTS[2:] @ INDEX_LEVELS[2:, t] / core_weight
        for t in range(MONTHS)
        if t != HOLE
    }
    yoy_pct = {
        t: 100 * (core_levels[t] / core_levels[t - 12] - 1)
        for t in core_levels
        if t - 12 in core_levels
    }
    expected = [
        (1, month(t), core_weight, level, yoy_pct.get(t), 0)
        for t, level in core_levels.items()
    ]
    assert_same_rows(modelling.core_index(spark, basket), expected, 1e-7)


def test_fitted_weights_explain_most_inflation_in_archive(spark, archive):
    contributions_df = modelling.group_contributions(spark, archive)
    result = rows(contributions_df, "unexplained_points", "overall_pct")
    unexplained, overall = np.median(np.abs(result), axis=0)
    assert unexplained < 0.2 * overall


def test_largest_area_fit_is_robust_to_decimal_shift_errors(spark, data_root):
    core_df = modelling.core_index(spark, str(data_root / "sf0.1")).filter(
        "area_id = 1"
    )
    assert core_df.first().fit_rmse < 1
