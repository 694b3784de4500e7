"""Queries for monthly means, nested time series and their exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from thermatlas.operators import means, reports, series
from thermatlas.plans import analysis
from thermatlas.queries.inputs import read_reports
from thermatlas.schema import LOCATION, MEASURES, TEMPERATURE, WIND_SPEED, YEAR_LOCATION
from thermatlas.sources import results
from thermatlas.sources.tables import read_table
from thermatlas.sources.tuple_text import read_tuple_text, write_tuple_text
from thermatlas.workspace import checkpoint, new_folder

_SERIES_MEASURES = (TEMPERATURE, WIND_SPEED)
_MEASURE_ALIASES = {TEMPERATURE: "temperature", WIND_SPEED: "wind_speed"}


def _build_temperature_wind_series(reports_df: DataFrame) -> DataFrame:
    return series.monthly_series(
        means.monthly_means(reports_df, _SERIES_MEASURES), _SERIES_MEASURES
    )


def _explode_readings(series_df: DataFrame) -> DataFrame:
    readings = series.unnest(series_df, YEAR_LOCATION, "readings")
    return readings.selectExpr(*YEAR_LOCATION, "seq", "ts", f"{TEMPERATURE} AS cell")


def monthly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and mean of each of the 16 hourly fields, per location and month."""
    monthly = means.monthly_means(read_reports(spark, data_dir), MEASURES)
    return reports.unpivot_fields(
        monthly,
        [*LOCATION, "month"],
        MEASURES,
        {"readings": "{}_readings", "mean": "{}"},
    )


def location_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each location's yearly mean of monthly mean temperatures with the pooled mean of its readings."""
    monthly = means.monthly_means(read_reports(spark, data_dir), [TEMPERATURE])
    return means.compare_with_pooled_mean(monthly, TEMPERATURE)


def location_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's yearly series of raw temperature values, one row per reading."""
    readings = reports.select_location_readings(
        read_reports(spark, data_dir), [TEMPERATURE], YEAR_LOCATION
    )
    readings_with_id = checkpoint(
        readings.withColumn("origin", monotonically_increasing_id())
    )
    return _explode_readings(
        checkpoint(series.location_series(readings_with_id, [TEMPERATURE]))
    )


def monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's yearly series of monthly mean temperature and wind speed, one row per month."""
    return series.explode_monthly_series(
        _build_temperature_wind_series(read_reports(spark, data_dir))
    ).withColumnsRenamed(_MEASURE_ALIASES)


def write_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly series as Parquet partitioned by year, and return a summary of each record."""
    saved = results.write_results(
        _build_temperature_wind_series(read_reports(spark, data_dir)),
        new_folder(spark, "series"),
        ["year"],
    )
    return saved.selectExpr(
        *YEAR_LOCATION,
        "size(months) AS length",
        "element_at(months, 1).month AS first_month",
        "element_at(months, -1).month AS last_month",
    )


def read_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly series as JSON Lines and read them back, preserving missing means."""
    folder = new_folder(spark, "series")
    results.write_results(
        _build_temperature_wind_series(read_reports(spark, data_dir)),
        folder,
        file_format="json",
    )
    loaded = results.read_results(
        spark, folder, series.monthly_series_schema(_SERIES_MEASURES), "json"
    )
    return series.explode_monthly_series(loaded).withColumnsRenamed(_MEASURE_ALIASES)


def tuple_text_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly series as text with one tuple per line, and read them back."""
    folder = new_folder(spark, "tuples")
    # The text format cannot represent null coordinates, so they are grouped with empty strings.
    filled = (
        read_reports(spark, data_dir)
        .selectExpr(*LOCATION, "month", *_SERIES_MEASURES)
        .fillna("", list(LOCATION))
    )
    write_tuple_text(_build_temperature_wind_series(filled), _SERIES_MEASURES, folder)
    return read_tuple_text(spark, _SERIES_MEASURES, folder).withColumnsRenamed(
        _MEASURE_ALIASES
    )


def export_location_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export raw temperatures from the station files, one record per year and location. Return one row per reading."""
    lines = read_table(spark, data_dir, "csv_lines")
    return _explode_readings(
        analysis.export_location_series(spark, lines, new_folder(spark, "results"))
    )


def export_location_tuple_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export raw temperatures from the station files, one text line per year and location. Return line summaries."""
    lines = read_table(spark, data_dir, "csv_lines")
    return analysis.export_location_tuple_text(
        spark, lines, new_folder(spark, "results")
    )


def export_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the station files' monthly mean temperatures, one record per year and location. Return monthly rows."""
    lines = read_table(spark, data_dir, "csv_lines")
    saved = analysis.export_monthly_series(spark, lines, new_folder(spark, "results"))
    return series.explode_monthly_series(saved).selectExpr(
        *YEAR_LOCATION, "month", "seq", f"{TEMPERATURE} AS mean"
    )
