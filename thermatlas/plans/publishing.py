"""Publish stored reports as zipped station files, heatmaps as images, and climate anomalies as map points."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, spark_partition_id

from thermatlas.functions.csv_text import HEADER_LINE, to_quoted_line
from thermatlas.operators.heatmap import with_coordinates
from thermatlas.operators.long_records import (
    BASE_PERIOD,
    with_station_position,
    climate_normals,
    get_latest_monthly_means,
    yearly_anomalies,
)
from thermatlas.operators.means import field_values, monthly_means
from thermatlas.operators.rendering import render_heatmaps
from thermatlas.operators.reports import filter_known_stations, to_reports
from thermatlas.schema import MEASURES
from thermatlas.sources.archives import SHARD_KEY, list_archives
from thermatlas.sources.packing import assign_next_version, pack_lines
from thermatlas.sources.results import write_results
from thermatlas.sources.unpacking import list_members
from thermatlas.workspace import checkpoint

# About half a gigabyte of text.
REPORTS_PER_SHARD = 1_000_000
MIN_SHARDS = 16


def pack_station_archives(
    observations: DataFrame, folder: str, shards: int | None = None
) -> DataFrame:
    """Write one CSV file per station and month into sharded yearly zips, superseding the folder's archives.

    To limit skew, files are sharded by both station and month, which spreads a high-volume station across archives.
    A high-volume month is sorted by multiple tasks.
    Returns ``station, month, member, archive, reports, size`` for each file, read back from the zips.
    """
    shards = shards or max(
        math.ceil(observations.count() / REPORTS_PER_SHARD), MIN_SHARDS
    )
    # Member names are flat, so percent-encode path separators in station ids, and any text that looks like an escape.
    escaped_station = r"replace(replace(regexp_replace(station, '%(?=2F|5C|25)', '%25'), '/', '%2F'), '\\', '%5C')"
    member = expr(f"{escaped_station} || '_' || month || '.csv' AS member")
    lines = (
        filter_known_stations(to_reports(observations))
        .withColumn("shard", expr(f"pmod(xxhash64(station, month), {shards})"))
        .select(
            *SHARD_KEY,
            member,
            "ts",
            spark_partition_id().alias("origin"),
            to_quoted_line().alias("content"),
        )
    )
    versioned, version = assign_next_version(lines, folder)
    pack_lines(versioned, folder, ["ts", "origin"], HEADER_LINE)

    new_archives = list_archives(observations.sparkSession, folder).filter(
        f"version = {version}"
    )
    return list_members(new_archives, ["file_name"]).selectExpr(
        r"replace(replace(replace(left(member, length(member) - 12), '%2F', '/'), '%5C', '\\'), '%25', '%') AS station",
        "substr(member, -11, 7) AS month",
        "member",
        "file_name AS archive",
        "line_ends - 1 AS reports",
        "size",
    )


def publish_heatmap_images(
    reports: DataFrame,
    outlines: DataFrame,
    folder: str,
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Write ``YEAR_FIELD_heatmap.png`` for every year and measure that has values, and return one row per image."""
    points = with_coordinates(field_values(monthly_means(reports, measures), measures))
    return render_heatmaps(points, outlines, folder)


def publish_anomalies(
    records: DataFrame, folder: str, period: tuple[int, int] = BASE_PERIOD
) -> DataFrame:
    """Save each station's base-period ``normals`` and yearly ``anomalies``, and return the anomalies as map points."""
    means = checkpoint(get_latest_monthly_means(records))
    normals = write_results(climate_normals(means, period), f"{folder}/normals")
    return write_results(
        with_station_position(yearly_anomalies(means, normals), records, "year"),
        f"{folder}/anomalies",
    )
