"""Data quality checks for station files and reports."""

from pyspark.sql import DataFrame, SparkSession

from thermatlas.operators import quality, timeseries
from thermatlas.queries.inputs import read_reports
from thermatlas.sources.tables import read_table


def audit_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each file's header against the schema used to parse it."""
    return quality.audit_file_headers(read_table(spark, data_dir, "csv_lines"))


def profile_measure_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values included in the averages, and those excluded by reason, per station and field."""
    return quality.profile_measure_cells(read_reports(spark, data_dir))


def conflicting_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reports delivered more than once, either as exact duplicates or as conflicting versions."""
    return quality.find_duplicate_reports(read_reports(spark, data_dir))


def location_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find points where keying on raw coordinate strings merges distinct stations or splits one location."""
    return quality.find_location_key_conflicts(read_reports(spark, data_dir))


def monthly_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the completeness of temperature readings per station and month."""
    return quality.monthly_completeness(read_reports(spark, data_dir))


def implausible_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find numeric readings that are physically impossible but would still be included in averages."""
    return quality.find_implausible_readings(read_reports(spark, data_dir))


def reconcile_daily_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile published daily highs and lows with those derived from the hourly readings."""
    return quality.reconcile_daily_summaries(read_reports(spark, data_dir))


def station_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of each station's position and name, with validity periods."""
    return timeseries.station_history(read_reports(spark, data_dir))


def temperature_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find isolated spikes of more than 15 degrees relative to both the previous and the next reading."""
    return timeseries.temperature_spikes(
        timeseries.temperature_points(read_reports(spark, data_dir))
    )


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of six hours or more in which a sensor reported a constant temperature."""
    reports = read_reports(spark, data_dir)
    return timeseries.stuck_sensor_runs(
        timeseries.temperature_points(reports), count=reports.count()
    )
