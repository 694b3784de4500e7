"""Queries that run a streaming job over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from thermatlas.operators.reports import to_reports
from thermatlas.schema import LOCATION, TEMPERATURE, WIND_SPEED
from thermatlas.sources.tables import read_table, stream_table
from thermatlas.streaming.archives import ArchiveIngestion
from thermatlas.streaming.job import StreamJob
from thermatlas.streaming.outages import StationOutages
from thermatlas.streaming.refresh import HeatmapRefresh, ResultRefresh
from thermatlas.streaming.reports import (
    DailySummaries,
    DistinctReports,
    LatestConditions,
    MonthlyMeans,
)
from thermatlas.workspace import new_folder


def _run_stream_job(
    job: type[StreamJob], spark: SparkSession, data_dir: str, table: str
) -> DataFrame:
    return job(spark, new_folder(spark, "stream")).catch_up(
        stream_table(spark, data_dir, table)
    )


def stream_monthly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each location's monthly mean temperature from the report stream."""
    return _run_stream_job(MonthlyMeans, spark, data_dir, "observations")


def stream_daily_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily station summaries with a 48-hour cutoff for late-arriving reports."""
    return _run_stream_job(DailySummaries, spark, data_dir, "observations")


def stream_latest_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's latest temperature reading, for a live map."""
    return _run_stream_job(LatestConditions, spark, data_dir, "observations")


def stream_station_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect when stations stopped reporting for more than a day, and when they resumed."""
    return _run_stream_job(StationOutages, spark, data_dir, "observations")


def stream_deduplicate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the report stream, dropping redeliveries but keeping corrections."""
    reports = to_reports(
        _run_stream_job(DistinctReports, spark, data_dir, "observations")
    )
    return reports.selectExpr(
        "station", "ts", "report_type", *LOCATION, f"{TEMPERATURE} AS cell"
    )


def stream_watch_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each finished archive in the archive table once, and return the ingestion log."""
    return _run_stream_job(ArchiveIngestion, spark, data_dir, "zip_archives").drop(
        "file_name", "problem"
    )


def stream_refresh_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh monthly means and heatmap values as new archive versions supersede old ones."""
    return _run_stream_job(ResultRefresh, spark, data_dir, "zip_archives")


def stream_redraw_heatmaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the temperature and wind heatmaps, including series and images, as new archive versions arrive."""
    outlines = read_table(spark, data_dir, "land_outlines")
    job = HeatmapRefresh(
        spark, new_folder(spark, "stream"), [TEMPERATURE, WIND_SPEED], outlines
    )
    points = job.catch_up(stream_table(spark, data_dir, "zip_archives"))
    return points.select(
        "year",
        "field",
        *LOCATION,
        "reports",
        "months",
        "value",
        "vmin",
        "vmax",
        "norm",
        "image",
    )
