"""Queries for the individual steps that transform raw lines and observation rows into readings."""

from pyspark.sql import DataFrame, SparkSession

from thermatlas.operators import reports
from thermatlas.queries.inputs import read_reports
from thermatlas.schema import COLUMNS, LOCATION, MEASURES, TEMPERATURE, match_measures
from thermatlas.sources import station_files
from thermatlas.sources.tables import read_table


def parse_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each report line in the station files into its 125 columns."""
    return station_files.parse_observations(
        read_table(spark, data_dir, "csv_lines"), on_error="drop"
    )


def drop_header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop header rows from the observations and select the station and report identifier columns."""
    id_columns = COLUMNS[: COLUMNS.index(MEASURES[0])]
    return reports.drop_header_rows(
        read_table(spark, data_dir, "observations")
    ).selectExpr(*id_columns)


def month_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's station, timestamp, year and calendar month."""
    return read_reports(spark, data_dir).selectExpr("station", "ts", "year", "month")


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each report's sixteen hourly fields to numbers; non-numeric values become null."""
    return reports.coerce_numeric(
        read_reports(spark, data_dir).selectExpr("station", "ts", *MEASURES), MEASURES
    )


def location_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's location, timestamp and raw temperature value."""
    return reports.select_location_readings(
        read_reports(spark, data_dir), [TEMPERATURE]
    )


def monthly_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's location, month and raw temperature value."""
    return reports.select_monthly_readings(read_reports(spark, data_dir), [TEMPERATURE])


def select_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the raw wind and dry-bulb columns by name pattern, along with location and month."""
    patterns = ["wind", "SPEED", "DryBulb", "LATITUDE"]
    selected = reports.select_measures(
        read_reports(spark, data_dir), patterns, keep=[*LOCATION, "month"]
    )
    return selected.toDF(*(name.lower() for name in selected.columns))


def unpivot_numeric_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the three temperature fields to long format, with both the raw and the numeric value."""
    keys = ["station", *LOCATION, "ts"]
    measures = match_measures(["temperature"])
    unpivoted = reports.unpivot_fields(
        read_reports(spark, data_dir), keys, measures, {"cell": "{}"}
    )
    return reports.with_numeric_columns(unpivoted, value="cell")
