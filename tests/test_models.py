"""Test models against brute-force results on archives and known results on synthetic data."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from indexframe.conventions import CODE, GROUP_CODES, SERIES_KEY
from indexframe.models.factors import compute_price_factors
from indexframe.models.forecast import forecast_index
from indexframe.models.pooled import fit_pooled_area_index
from indexframe.models.price_paths import cluster_price_paths
from indexframe.models.similarity import find_similar_areas
from indexframe.models.trend import smooth_trend
from indexframe.models.weights import implied_group_weights
from indexframe.plans import modelling
from indexframe.plans.statements import load_statement
from indexframe.sources.tables import read_readings
from tests.helpers import (
    assert_same_rows,
    month,
    reading,
    make_readings_df,
    rows,
    run_sql,
    make_series,
)


@pytest.fixture(scope="module")
def current(archive):
    return run_sql(archive, load_statement("upsert_current_readings")).to_pandas()


@pytest.fixture(scope="module")
def groups(current):
    return current[current.sheet_kind == "groups"]


def to_pandas(df):
    return df.toArrow().to_pandas()


def test_trend_matches_dense_solver(spark, archive, current):
    expected = []
    for key, pdf in current[current.cpi_index > 0].groupby(list(SERIES_KEY)):
        if len(pdf) >= 12:
            months = pd.date_range(
                pdf.date_month.min(), pdf.date_month.max(), freq="MS"
            ).date
            levels = pdf.set_index("date_month").cpi_index.reindex(months)
            second_diff = np.diff(np.eye(len(months)), 2, axis=0)
            system = np.diag(levels.notna()) + 14_400 * second_diff.T @ second_diff
            trend = np.exp(np.linalg.solve(system, np.log(levels.fillna(1))))
            expected += [
                (
                    *key,
                    period,
                    *((level, fit, level / fit) if level > 0 else (None, fit, None)),
                )
                for period, level, fit in zip(months, levels, trend)
            ]
    assert_same_rows(modelling.smooth_trend(spark, archive), expected, 1e-8)


def test_trend_preserves_constant_growth_across_gaps(spark):
    levels = [100 * 1.02**i for i in range(16)]
    readings = make_series([*levels[:3], None, ..., -1.0, *levels[6:]]) + make_series(
        levels[:11], "short"
    )
    trend = rows(
        smooth_trend(make_readings_df(spark, readings)), "date_month", "trend_index"
    )
    assert [level for _, level in trend] == pytest.approx(levels)


def test_pooled_index_matches_dummy_variable_regression(spark, archive, groups):
    expected = []
    pooled = groups[
        (groups.cpi_index > 0) & groups[CODE].isin(["0999", "12+13", *GROUP_CODES])
    ]
    for code, pdf in pooled.groupby(CODE):
        months = pd.get_dummies(pdf.date_month, dtype=float)
        design = np.hstack(
            [months.iloc[:, 1:], pd.get_dummies(pdf.area_id, dtype=float)]
        )
        effects = [0, *np.linalg.lstsq(design, np.log(pdf.cpi_index))[0]]
        expected += [
            (code, *item, 100 * math.exp(e))
            for item, e in zip(months.sum().items(), effects)
        ]
    assert_same_rows(modelling.pooled_area_index(spark, archive), expected)


def test_pooled_index_is_null_for_months_disconnected_from_base(spark):
    readings = [
        *make_series([50.0, 55.0]),
        *make_series([..., 700.0, 1400.0], area_id=2),
        *make_series([..., ..., ..., 1.0, 2.0], area_id=3),
        reading("02"),
    ]
    pooled = rows(fit_pooled_area_index(make_readings_df(spark, readings)))
    assert [row[-1] for row in pooled] == pytest.approx(
        [100, 110, 220, None, None, 100]
    )


def test_implied_weights_minimize_squared_error(spark, archive, groups):
    wide_pdf = groups[groups.cpi_index > 0].pivot(
        index=["area_id", "date_month"], columns=CODE, values="cpi_index"
    )
    complete = dict(list(wide_pdf[["0999", *GROUP_CODES]].dropna().groupby("area_id")))
    fitted = to_pandas(modelling.implied_group_weights(spark, archive)).sort_values(
        CODE
    )
    assert set(fitted.area_id) == {
        area for area, months in complete.items() if len(months) >= 24
    }
    for area, fit in fitted.groupby("area_id"):
        levels = complete[area].to_numpy()
        weights = fit.weight.to_numpy()
        deviations = levels[:, 1:] - levels[:, :1]
        residuals = deviations @ weights
        assert weights.min() >= 0 and weights.sum() == pytest.approx(1)
        assert set(fit.month_count) == {len(levels)}
        assert fit.rmse.tolist() == pytest.approx([np.sqrt(np.mean(residuals**2))] * 13)
        # At the optimum of a convex problem, shifting weight to any group cannot lower the error.
        assert (residuals @ deviations).min() >= residuals @ residuals * (
            1 - 1e-6
        ) - 1e-6


def test_implied_weights_recover_true_weights_and_handle_identical_groups(spark):
    levels = np.random.default_rng(4).uniform(90, 150, (13, 30))
    true_weights = np.array([0, 0, *range(1, 12)]) / 66
    readings = make_series(true_weights @ levels, "0999") + make_series(
        [100.0] * 30, "0999", area_id=2
    )
    for code, series in zip(GROUP_CODES, levels):
        readings += make_series(series, code) + make_series(
            [100.0] * 30, code, area_id=2
        )
    fitted = to_pandas(
        implied_group_weights(make_readings_df(spark, readings))
    ).sort_values(CODE)
    assert fitted[fitted.area_id == 1].weight.tolist() == pytest.approx(
        true_weights, abs=1e-9
    )
    assert fitted.weight.sum() == pytest.approx(2) and fitted.rmse.max() < 1e-9


def test_price_factors_match_svd(spark, archive, groups):
    wide_pdf = groups.pivot(
        index=["area_id", "date_month"], columns=CODE, values="pct_change"
    )
    changes = wide_pdf[list(GROUP_CODES)].dropna().to_numpy()
    _, sigma, vectors = np.linalg.svd(
        changes - changes.mean(axis=0), full_matrices=False
    )
    expected = [
        (factor_no, code, loading * np.sign(max(vector, key=abs)), share, len(changes))
        for factor_no, vector, share in zip(
            (1, 2, 3), vectors, sigma**2 / (sigma**2).sum()
        )
        for code, loading in zip(GROUP_CODES, vector)
    ]
    assert_same_rows(modelling.common_price_factors(spark, archive), expected)


@pytest.mark.parametrize(("months", "step"), [(13, 1), (20, 0)])
def test_price_factors_are_empty_for_insufficient_or_constant_data(spark, months, step):
    readings = [
        reading(code, i, change=0.1 + i * step)
        for code in GROUP_CODES
        for i in range(months)
    ]
    assert rows(compute_price_factors(make_readings_df(spark, readings))) == []


def test_similar_areas_match_exact_nearest_neighbours(spark, archive, groups):
    overall = groups[
        (groups[CODE] == "0999") & (pd.to_datetime(groups.date_month).dt.year == 2025)
    ]
    profiles = overall.pivot(
        index="area_id", columns="date_month", values="pct_change"
    ).dropna()
    expected = [
        (area, rank, *neighbour)
        for area, profile in profiles.iterrows()
        for distances in [((profiles.drop(area) - profile) ** 2).sum(axis=1) ** 0.5]
        for rank, neighbour in enumerate(distances.nsmallest(5).items(), start=1)
    ]
    assert_same_rows(modelling.similar_areas(spark, archive), expected)


def test_approximate_neighbour_search_reaches_90_percent_recall(spark, data_root):
    archive = str(data_root / "sf0.1")
    profiles_sql = f"""SELECT area_id, list(pct_change ORDER BY date_month)
        FROM ({load_statement("upsert_current_readings")})
        WHERE sheet_kind = 'groups' AND {CODE} = '0999' AND year(date_month) = 2025
        GROUP BY area_id HAVING count(pct_change) = 12"""
    areas, points = map(np.array, zip(*rows(run_sql(archive, profiles_sql))))
    kth_distance = dict(
        zip(areas, np.sort(np.linalg.norm(points[:, None] - points, axis=2))[:, 5])
    )
    actual = rows(modelling.similar_areas(spark, archive), "area_id", "distance")
    assert len(actual) == 5 * len(areas)
    assert (
        np.mean([distance <= kth_distance[area] + 1e-9 for area, distance in actual])
        >= 0.9
    )


def test_similar_areas_require_twelve_current_monthly_changes(spark):
    readings = [
        reading("0999", i, None, float(change), area_id=area)
        for area, change in enumerate([0, 0, 1, 0, 0])
        for i in range(11 if area == 3 else 12)
    ]
    withdrawn = reading("0999", 5, area_id=4, release=2)
    neighbours_df = find_similar_areas(
        make_readings_df(spark, [*readings, *readings, withdrawn]), 2022, count=1
    )
    assert_same_rows(neighbours_df, [(0, 1, 1, 0), (1, 1, 0, 0), (2, 1, 0, 12**0.5)])


def assert_converged(areas, profiles, cluster_count):
    areas = to_pandas(areas).set_index("area_id").sort_index()
    assert areas.index.tolist() == profiles.index.tolist()
    assert areas.cluster_no.unique().tolist() == list(range(1, cluster_count + 1))
    centroids = profiles.groupby(areas.cluster_no).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(areas)), areas.cluster_no - 1]
    assert areas.distance.tolist() == pytest.approx(assigned_distances, abs=1e-9)
    assert (assigned_distances - distances.min(axis=1)).max() <= 0.001
    return centroids


def test_clustering_converges_and_writes_cluster_summary(
    spark, archive, groups, tmp_path
):
    quarters = pd.date_range("2023-03-01", periods=12, freq="3MS").date
    overall = groups[(groups[CODE] == "0999") & (groups.cpi_index > 0)]
    levels = overall.pivot(index="area_id", columns="date_month", values="cpi_index")[
        quarters
    ]
    areas_df = modelling.cluster_price_paths(spark, archive, str(tmp_path))
    centroids = assert_converged(areas_df, np.log(levels.dropna() / 100), 4)
    _, sizes, written_centroids = zip(
        *rows(spark.read.parquet(str(tmp_path / "clusters")))
    )
    assert sum(sizes) == areas_df.count() and np.allclose(written_centroids, centroids)


@pytest.mark.parametrize(("distinct", "count"), [(90, 4), (3, 3), (1, 1)])
def test_clustering_converges_and_is_deterministic(spark, distinct, count):
    levels = np.resize(
        np.random.default_rng(5).uniform(80, 300, (distinct, 2)), (90, 2)
    )
    readings = [
        row
        for area, series in enumerate(levels)
        for row in make_series(series, "0999", area_id=area)
    ]
    forward_df, reversed_df = (
        cluster_price_paths(df, [month(0), month(1)]).areas
        for df in (
            make_readings_df(spark, readings),
            make_readings_df(spark, readings[::-1]),
        )
    )
    assert_converged(forward_df, pd.DataFrame(np.log(levels / 100)), count)
    assert rows(forward_df) == rows(reversed_df)


def test_forecast_outperforms_naive_baseline(spark, archive, current, tmp_path):
    valid_pdf = current[current.cpi_index > 0].sort_values("date_month")
    expected = []
    for key, pdf in valid_pdf.groupby(list(SERIES_KEY)):
        levels = dict(zip(pdf.date_month, pdf.cpi_index))
        history = [
            level for period, level in levels.items() if period < date(2025, 7, 1)
        ]
        horizon = [
            date(2025, month_no, 1) for month_no in range(7, 13) if len(history) >= 24
        ]
        expected += [
            (*key, period, history[-1], levels.get(period)) for period in horizon
        ]
    forecasts_df = modelling.forecast_index(spark, archive, str(tmp_path))

    assert rows(forecasts_df.drop("forecast_index")) == rows(expected)
    assert all(
        0 < value < math.inf for (value,) in rows(forecasts_df, "forecast_index")
    )
    errors = pd.read_parquet(tmp_path / "errors")
    assert sorted(errors.months_ahead) == [1, 2, 3, 4, 5, 6]
    assert errors.model_error @ errors.tested < 0.95 * (
        errors.naive_error @ errors.tested
    )


def test_forecast_has_no_future_data_leakage(spark, archive):
    readings_df = read_readings(spark, archive)
    start = date(2025, 7, 1)
    with_future, without_future = (
        rows(forecast_index(df, start).drop("actual_index"))
        for df in (readings_df, readings_df.where(col("date_month") < start))
    )
    assert with_future == without_future


def test_forecast_captures_seasonality_and_ignores_decimal_point_outlier(spark):
    seasonal = [100 * math.exp(0.05 * math.sin(i * math.pi / 6)) for i in range(43)]
    readings = [
        *make_series(seasonal[:37]),
        *make_series([100.0] * 36 + [1000.0], "02"),
        *make_series([100.0, ...] * 18, "03"),
    ]
    forecasts_df = forecast_index(
        make_readings_df(spark, readings), month(37), min_months=18
    )
    levels = [
        row[-1] for row in rows(forecasts_df, CODE, "date_month", "forecast_index")
    ]
    assert levels == pytest.approx(seasonal[37:] + [100] * 12)
