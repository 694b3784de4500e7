"""Queries on long-term records of monthly means."""

from pyspark.sql import DataFrame, SparkSession

from thermatlas.operators.long_records import (
    with_station_position,
    get_latest_monthly_means,
    warming_trends,
)
from thermatlas.plans.publishing import publish_anomalies
from thermatlas.sources.tables import read_table
from thermatlas.workspace import new_folder


def climate_normals_and_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's yearly anomalies relative to its 1991-2020 climate normals, as map points."""
    return publish_anomalies(
        read_table(spark, data_dir, "monthly_records"), new_folder(spark, "normals")
    )


def station_warming_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's temperature trend as the median slope between means of the same calendar month."""
    records = read_table(spark, data_dir, "monthly_records")
    return with_station_position(
        warming_trends(get_latest_monthly_means(records)), records
    )
