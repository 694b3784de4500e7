"""Estimation queries based on sketches, sampling, robust or adjusted fits, and machine learning models."""

from pyspark.sql import DataFrame, SparkSession

from thermatlas.operators import coverage, estimates, models
from thermatlas.operators.means import yearly_temperatures
from thermatlas.queries.inputs import read_mappable_monthly_means, read_reports


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each field's monthly median and tail quantiles, for outlier-resistant colour scales and limits."""
    return estimates.estimate_measure_quantiles(read_reports(spark, data_dir))


def approx_distinct_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of stations, locations and station-hours per period."""
    return estimates.estimate_distinct_coverage(read_reports(spark, data_dir))


def sampled_location_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each year's mean heatmap value and its standard error from a 10% random sample of locations."""
    return estimates.estimate_mean_from_sample(
        yearly_temperatures(read_reports(spark, data_dir))
    )


def clipped_monthly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly mean temperatures with three-sigma clipping, iterated until no outliers remain."""
    return estimates.clipped_monthly_means(read_reports(spark, data_dir))


def coverage_adjusted_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hemisphere's monthly temperatures, adjusted for bias from changing location coverage."""
    return coverage.coverage_adjusted_series(
        read_mappable_monthly_means(spark, data_dir)
    )


def climate_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster locations into six climate zones by temperature, seasonal range and humidity."""
    return models.cluster_climate_zones(read_reports(spark, data_dir))


def impute_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict temperature from dew point and humidity, for the held-out year and for missing values."""
    return models.impute_temperature(read_reports(spark, data_dir))


def forecast_next_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each station's mean temperature one day ahead for the held-out year."""
    return models.forecast_next_day(read_reports(spark, data_dir))


def classify_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the precipitation probability of each report in the held-out year, without its gauge reading."""
    return models.classify_precipitation(read_reports(spark, data_dir))
