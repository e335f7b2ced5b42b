"""Models fitted to the archive."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from indexframe.models import (
    basket,
    factors,
    forecast,
    goods,
    item_names,
    pooled,
    price_paths,
    seasonal,
    similarity,
    trend,
    weights,
)
from indexframe.session import SORT_SETTINGS, default_settings
from indexframe.sinks.files import write_parquet
from indexframe.sources.tables import read_readings
from indexframe.storage import new_scratch_path, stage


def smooth_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Separate each series' trend from its short-term fluctuations.

    Applies the Hodrick-Prescott filter to the log index of series with at least twelve valid
    months. The trend is estimated across gaps.
    """
    return trend.smooth_trend(read_readings(spark, data_dir))


def model_seasonal_adjustment(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Adjust each series for time-varying seasonality, allowing for outliers and level shifts.

    Each valid month has a factor and an adjusted index, plus an ``event`` if it was excluded from
    estimation. Series without clear seasonality are unchanged. Results are written to
    ``output/adjusted``, and ``output/diagnostics`` reports how much smoother each series became.
    """
    output = output or new_scratch_path(spark, "seasonal")
    adjusted = seasonal.seasonally_adjust(read_readings(spark, data_dir))
    with default_settings(spark, SORT_SETTINGS):
        stored = write_parquet(adjusted, f"{output}/adjusted")
        write_parquet(
            seasonal.compute_adjustment_diagnostics(stored), f"{output}/diagnostics"
        )
    return stored


def forecast_index(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_month: date = date(2025, 7, 1),
) -> DataFrame:
    """Forecast each series six months ahead and report errors by forecast horizon.

    Training uses only months before ``first_month`` and requires two years of data per series.
    ``output/errors`` compares the model with a naive last-value baseline.
    """
    output = output or new_scratch_path(spark, "forecast")
    forecasts = forecast.forecast_index(read_readings(spark, data_dir), first_month)
    stored = write_parquet(forecasts, f"{output}/forecasts")
    write_parquet(
        forecast.compute_forecast_errors(stored, first_month), f"{output}/errors"
    )
    return stored


def pooled_area_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one pooled index per group across all areas, allowing for changes in area coverage.

    A simple average would jump whenever a high- or low-priced area enters or leaves the sample.
    This index starts at 100 and reflects only price changes.
    """
    return pooled.fit_pooled_area_index(read_readings(spark, data_dir))


def implied_group_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each area's basket weights by regressing its overall index on its group indexes.

    Each area requires two years of valid data for all thirteen groups. ``rmse`` is the fit error
    in index points.
    """
    return weights.implied_group_weights(read_readings(spark, data_dir))


def group_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each group's percentage-point contribution to an area's year-over-year inflation.

    Weights are fitted as in ``implied_group_weights``, but after correcting decimal shifts. Only
    areas with enough history are included. ``fit_rmse`` is the error in reconstructing the overall
    index, in index points.
    """
    basket_indexes = basket.get_basket_indexes(read_readings(spark, data_dir))
    return basket.compute_group_contributions(
        basket_indexes, weights.fit_group_weights(basket_indexes)
    )


def core_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each area's core index, which excludes food, drink and tobacco.

    It shows whether inflation has spread beyond the most volatile groups. The weights and
    ``fit_rmse`` are the same as in ``group_contributions``.
    """
    basket_indexes = basket.get_basket_indexes(read_readings(spark, data_dir))
    return basket.compute_core_index(
        basket_indexes, weights.fit_group_weights(basket_indexes)
    )


def common_price_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top three principal components of the groups' monthly changes.

    Returns each component's loading per group and its share of explained variance.
    """
    return factors.compute_price_factors(read_readings(spark, data_dir))


def similar_areas(spark: SparkSession, data_dir: str, year: int = 2025) -> DataFrame:
    """Find each area's five nearest neighbours by monthly inflation in the given year.

    Distances are exact, but the search is approximate and may occasionally miss a neighbour.
    """
    return similarity.find_similar_areas(read_readings(spark, data_dir), year)


def cluster_price_paths(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_year: int = 2023,
    last_year: int = 2025,
) -> DataFrame:
    """Group areas into four clusters by their quarterly cost of living and summarize each cluster.

    Each area requires data for every quarter-end month in the year range. ``output/clusters``
    contains each cluster's size and mean price path.
    """
    years = range(first_year, last_year + 1)
    quarter_ends = [date(year, month, 1) for year in years for month in (3, 6, 9, 12)]
    result = price_paths.cluster_price_paths(
        read_readings(spark, data_dir), quarter_ends
    )
    write_parquet(
        result.clusters, f"{output or new_scratch_path(spark, 'paths')}/clusters"
    )
    return result.areas


def classify_item_names(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train, evaluate and save a classifier that predicts an item's group from its name.

    Each name is held out from the model that predicts it, so a mismatch suggests a miscoded item.
    ``output/model`` can classify new names; ``output/accuracy`` has held-out accuracy per group.
    """
    output = output or new_scratch_path(spark, "classifier")
    examples = stage(item_names.get_labelled_names(read_readings(spark, data_dir)))
    model = write_parquet(item_names.train(examples), f"{output}/model")
    predictions = write_parquet(
        item_names.predict_held_out(model, examples), f"{output}/held_out"
    )
    write_parquet(item_names.accuracy_by_group(predictions), f"{output}/accuracy")
    return predictions


def match_goods_across_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match individual goods across areas that use different names and codes for them.

    Returns one row per individual good. Rows with the same ``good_key`` are the same product.
    """
    return goods.match_goods(read_readings(spark, data_dir))


def compare_matched_goods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the inflation of each matched good across areas.

    Returns one row per matched good, month and area. A ``relative_ratio`` above 1 means a larger
    year-over-year increase than is typical for that good.
    """
    readings = read_readings(spark, data_dir)
    return goods.compare_matched_goods(readings, goods.match_goods(readings))
