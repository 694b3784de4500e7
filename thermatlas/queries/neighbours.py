"""Spatial queries that relate locations to their neighbours."""

from pyspark.sql import DataFrame, SparkSession

from thermatlas.operators import (
    homogenization,
    nearest_weather,
    neighbours,
    proximity,
    sites,
)
from thermatlas.operators.heatmap import filter_mappable
from thermatlas.operators.reports import to_reports
from thermatlas.queries.inputs import read_mappable_monthly_means, read_reports
from thermatlas.schema import COLUMNS, LOCATION
from thermatlas.sources.station_files import as_lines, parse_observations
from thermatlas.sources.tables import read_table


def _locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_mappable(read_reports(spark, data_dir).select(*LOCATION).distinct())


def nearest_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each location's five nearest neighbours, with no distance limit."""
    return proximity.find_nearest_neighbours(_locations(spark, data_dir), LOCATION, 5)


def merge_nearby_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group locations into sites: the connected components formed by linking locations at most 5 km apart."""
    return sites.merge_nearby_locations(_locations(spark, data_dir))


def neighbour_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each monthly mean temperature's deviation from the median of the locations within 100 km."""
    return neighbours.neighbour_departures(read_mappable_monthly_means(spark, data_dir))


def neighbour_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each location's daily temperatures with those of its three nearest neighbours."""
    return neighbours.neighbour_correlation(read_reports(spark, data_dir))


def homogenize_station_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust each station's monthly mean temperatures for level shifts that its neighbours do not share."""
    return homogenization.homogenize_station_series(read_reports(spark, data_dir))


def homogenize_monthly_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust the long-term monthly records for level shifts that neighbouring stations do not share."""
    return homogenization.homogenize_monthly_records(
        read_table(spark, data_dir, "monthly_records")
    )


def attach_nearest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each incoming report with the nearest other station's temperature within a three-hour lookback."""
    lines = as_lines(spark, read_table(spark, data_dir, "csv_lines"))
    incoming = to_reports(
        parse_observations(
            lines, COLUMNS[: COLUMNS.index("REPORT_TYPE") + 1], on_error="drop"
        )
    )
    requests = incoming.select("file_id", "line_no", "ts", "station", *LOCATION)
    return nearest_weather.attach_nearest_weather(
        requests, read_reports(spark, data_dir)
    ).drop("station", *LOCATION)
