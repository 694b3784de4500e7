"""Weather and climate queries per station or location."""

from pyspark.sql import DataFrame, SparkSession

from thermatlas.operators import climate, timeseries, weather
from thermatlas.operators.means import monthly_temperatures
from thermatlas.queries.inputs import read_reports


def hourly_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each station's temperatures to whole hours, filling gaps of up to six hours."""
    return timeseries.hourly_resample(
        timeseries.temperature_points(read_reports(spark, data_dir))
    )


def rolling_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with its station's mean, minimum and maximum over a trailing 24-hour window."""
    return timeseries.rolling_temperature(
        timeseries.temperature_points(read_reports(spark, data_dir))
    )


def heat_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of three or more consecutive days among each station's hottest 10%."""
    return climate.heat_waves(climate.daily_temperatures(read_reports(spark, data_dir)))


def monthly_climate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard monthly station summary from hourly temperatures."""
    return climate.monthly_climate_summary(
        climate.daily_temperatures(read_reports(spark, data_dir))
    )


def diurnal_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the diurnal temperature cycle per location and season."""
    return climate.diurnal_cycle(read_reports(spark, data_dir))


def year_over_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each location's temperature change from the same months of the previous year."""
    return climate.year_over_year_change(
        monthly_temperatures(read_reports(spark, data_dir))
    )


def seasonal_cycle_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each location's annual temperature cycle, estimating a yearly mean that is not biased by missing months."""
    return climate.fit_seasonal_cycle(
        monthly_temperatures(read_reports(spark, data_dir))
    )


def monthly_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each station's monthly precipitation, counting each hour once and reporting trace amounts separately."""
    return weather.monthly_precipitation(
        weather.hourly_precipitation(read_reports(spark, data_dir))
    )


def peak_rainfall_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the maximum precipitation over one-, two- and three-hour windows, per station and month."""
    return weather.peak_rainfall_windows(
        weather.hourly_precipitation(read_reports(spark, data_dir))
    )


def wind_vector_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each location's monthly resultant wind speed and direction."""
    return weather.wind_vector_means(read_reports(spark, data_dir))


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's wind frequency distribution by compass sector and speed class."""
    return weather.wind_rose(read_reports(spark, data_dir))


def present_weather_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hours and days with rain, snow, fog, thunder and other coded weather, per station and month."""
    return weather.present_weather_days(read_reports(spark, data_dir))


def cloud_cover_and_ceiling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly cloud cover and ceiling heights per station from the sky condition codes."""
    return weather.cloud_cover_and_ceiling(read_reports(spark, data_dir))
