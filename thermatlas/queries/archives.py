"""Queries that read or write zip archives of station files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermatlas.operators import archive_audit
from thermatlas.operators.links import has_suffix
from thermatlas.plans import analysis, publishing, yearly
from thermatlas.plans.retention import MemberStore
from thermatlas.queries.inputs import read_archives, load_recorded_server
from thermatlas.sources.tables import read_table
from thermatlas.sources.unpacking import read_archive_lines, check_archives, current
from thermatlas.workspace import new_folder, get_shared_root

EXPECTED_YEARS = (2022, 2023, 2024)


def unpack_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every member of every readable archive and list the extracted files."""
    members = analysis.extract_members(
        spark, read_archives(spark, data_dir), new_folder(spark, "members")
    )
    return members.select("archive_id", "member", "size", "md5").withColumn(
        "is_csv", has_suffix("member")
    )


def scan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-empty lines of all station files in the current archives."""
    archives = read_archives(spark, data_dir)
    lines = read_archive_lines(archives, current(check_archives(archives)))
    return lines.filter("line != ''").select("archive_id", "member", "line_no", "line")


def audit_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each file in the download folder as current, superseded, unreadable or unfinished."""
    return archive_audit.audit_archives(read_archives(spark, data_dir))


def archive_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station files added, removed or changed in each archive version."""
    return archive_audit.diff_archive_versions(read_archives(spark, data_dir))


def pack_station_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored reports as zipped monthly station files, then read them back and list them."""
    return publishing.pack_station_archives(
        read_table(spark, data_dir, "observations"), new_folder(spark, "published")
    )


def analyze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full analysis on the current archives for the three temperature fields and wind speed."""
    patterns = ["Temperature", "WindSpeed"]
    return analysis.analyze(
        spark, read_archives(spark, data_dir), new_folder(spark, "results"), patterns
    )


def analyze_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full analysis on the current archives and return each year's temperature heatmap."""
    return analysis.analyze(
        spark, read_archives(spark, data_dir), new_folder(spark, "results")
    ).drop("months")


def listings_to_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run acquisition and analysis end to end, from index pages to each year's temperature heatmap."""
    folders = new_folder(spark, "downloads"), new_folder(spark, "results")
    return analysis.listings_to_heatmap(
        spark, load_recorded_server(spark, data_dir), *folders
    ).drop("months")


def await_and_publish_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish text results and a heatmap for each expected year whose archive arrives in time; return a summary."""
    load_archives = partial(read_archives, spark, data_dir)
    outlines = read_table(spark, data_dir, "land_outlines")
    return yearly.await_and_publish_years(
        spark, load_archives, EXPECTED_YEARS, new_folder(spark, "years"), outlines
    ).summary()


def expire_superseded_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each readable archive, apply the retention policy, and return the status of each.

    Extracted archives that were superseded a week before the latest arrival are deleted.
    """
    deliveries = read_table(spark, data_dir, "zip_archives")
    store = MemberStore(deliveries, get_shared_root(spark))
    if last_arrival := deliveries.agg(F.max("arrived_at")).first()[0]:
        store.expire(now=last_arrival)
    return store.account()
