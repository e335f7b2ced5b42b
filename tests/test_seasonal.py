"""Tests for seasonal adjustment, using synthetic series with known seasonal components."""

import numpy as np
import pandas as pd
import pytest

from indexframe.conventions import CODE
from indexframe.models.seasonal import seasonally_adjust
from indexframe.plans import inflation, modelling
from tests.helpers import make_readings_df, rows, make_series

MONTHS = np.arange(60)
ANNUAL_SINE_WAVE = np.sin(MONTHS * np.pi / 6)
SEASONAL_PATTERNS = {
    "steady": 0.05 * ANNUAL_SINE_WAVE,
    "growing": np.linspace(0.02, 0.10, len(MONTHS)) * ANNUAL_SINE_WAVE,
    "january sale": np.where(MONTHS % 12 == 0, -0.11, 0.01),
    "crisis": 0.05 * ANNUAL_SINE_WAVE,
    "holes": 0.05 * ANNUAL_SINE_WAVE,
    "none": 0 * ANNUAL_SINE_WAVE,
}


@pytest.fixture(scope="module")
def adjusted(spark):
    rng = np.random.default_rng(6)
    levels = {
        name: 100 * np.exp(pattern + np.cumsum(rng.normal(0.004, 0.003, len(MONTHS))))
        for name, pattern in SEASONAL_PATTERNS.items()
    }
    levels["crisis"] *= 1.3 ** np.clip(MONTHS - 20, 0, 4)
    levels["crisis"][40] *= 10
    levels["holes"] = [*levels["holes"][:15], None, ..., 0.0, *levels["holes"][18:]]
    levels |= {"short": levels["steady"][:20], "fixed": [100.0] * 60, "single": [100.0]}
    levels["repriced"] = 100 * 1.2 ** np.isin(MONTHS, [7, 17, 31, 41, 53]).cumsum()
    records = [
        row for name, values in levels.items() for row in make_series(values, name)
    ]
    adjusted_pdf = (
        seasonally_adjust(make_readings_df(spark, records)).toArrow().to_pandas()
    )
    return dict(list(adjusted_pdf.sort_values("date_month").groupby(CODE)))


@pytest.mark.parametrize(
    "name", ["steady", "growing", "january sale", "crisis", "holes"]
)
def test_recovers_known_seasonal_factors(adjusted, name):
    expected = np.delete(
        SEASONAL_PATTERNS[name], [15, 16, 17] if name == "holes" else []
    )
    errors = np.log(adjusted[name].seasonal_factor) - expected
    assert adjusted[name].is_seasonal.all()
    assert np.sqrt(np.mean(errors**2)) < 0.25 * expected.std()


def test_factors_track_growing_seasonal_amplitude(adjusted):
    log_factors = np.log(adjusted["growing"].seasonal_factor)
    assert log_factors[-12:].std() > 1.4 * log_factors[:12].std()


def test_level_shifts_and_outliers_are_flagged_and_preserved(adjusted):
    crisis_pdf = adjusted["crisis"].reset_index()
    level_shifts = dict.fromkeys(range(21, 25), "level_shift")
    assert crisis_pdf.event.dropna().to_dict() == {**level_shifts, 40: "outlier"}
    assert crisis_pdf.adjusted_index[24] / crisis_pdf.adjusted_index[
        20
    ] == pytest.approx(1.3**4, rel=0.05)
    assert adjusted["january sale"].event.isna().all()


@pytest.mark.parametrize("name", ["none", "short", "fixed", "single", "repriced"])
def test_series_without_detectable_seasonality_are_unchanged(adjusted, name):
    assert not adjusted[name].is_seasonal.any()
    assert adjusted[name].adjusted_index.tolist() == adjusted[name].cpi_index.tolist()


def test_plan_sorts_only_before_and_after_gap_filling(spark):
    adjusted_df = seasonally_adjust(
        make_readings_df(spark, make_series([100.0, 101.0]))
    )
    physical_plan = adjusted_df._jdf.queryExecution().executedPlan().toString()
    last_stage, _, upstream_stages = physical_plan.partition("Exchange")
    assert "Window" not in upstream_stages
    assert last_stage.count("- Sort [") == 2


def test_adjusts_every_usable_month_in_archive(spark, archive, tmp_path):
    adjusted_df = modelling.model_seasonal_adjustment(spark, archive, str(tmp_path))
    plausible_df = adjusted_df.where("seasonal_factor BETWEEN 0.7 AND 1.4")
    shared_columns = adjusted_df.columns[:5]
    assert rows(plausible_df, *shared_columns) == rows(
        inflation.inflation_rates(spark, archive), *shared_columns
    )

    diagnostics_pdf = pd.read_parquet(tmp_path / "diagnostics")
    assert (diagnostics_pdf.query("not is_seasonal").seasonal_range == 1).all()
    assert diagnostics_pdf.query("is_seasonal").roughness_ratio.median() < 0.8
    assert diagnostics_pdf.roughness_ratio.max() <= 1
