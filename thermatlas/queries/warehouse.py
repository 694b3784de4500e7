"""Queries that load and maintain warehouse tables."""

from pyspark.sql import DataFrame, SparkSession

from thermatlas.plans import cleaning, warehouse
from thermatlas.queries.inputs import read_reports
from thermatlas.sources.tables import read_table
from thermatlas.workspace import new_folder


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid lines, recording each line's source position and rejection reason."""
    lines = read_table(spark, data_dir, "csv_lines")
    return warehouse.quarantine_bad_lines(spark, lines, new_folder(spark, "quarantine"))


def load_observation_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the station files into a typed table partitioned by month, and read its main columns back."""
    lines = read_table(spark, data_dir, "csv_lines")
    return warehouse.load_observation_table(
        spark, lines, new_folder(spark, "warehouse")
    ).selectExpr(
        "file_id",
        "line_no",
        "STATION AS station",
        "ts",
        "month",
        "LATITUDE AS lat",
        "LONGITUDE AS lon",
        "NAME AS name",
        "REPORT_TYPE AS report_type",
        "REM AS remark",
        "temperature",
        "wind_speed",
        "filled_cells",
    )


def upsert_delivered_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the observations, upsert the delivered station files, and return the changes."""
    store = warehouse.ReportStore(spark, new_folder(spark, "warehouse"))
    store.initialize(read_table(spark, data_dir, "observations"))
    store.merge(read_table(spark, data_dir, "csv_lines"), "station-files")
    return store.changes("station-files")


def incremental_monthly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update monthly mean temperatures in quarterly loads, and return each month's state after each load."""
    store = warehouse.MonthlyMeanStore(spark, new_folder(spark, "warehouse"))
    store.apply_by_quarter(read_reports(spark, data_dir))
    return store.changes()


def publish_clean_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the temperatures that pass quality control, and summarize excluded readings per location and month."""
    return cleaning.publish_clean_temperatures(
        read_reports(spark, data_dir), new_folder(spark, "clean")
    )
