"""Queries on index pages, links and downloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from thermatlas.operators import links
from thermatlas.plans import acquisition
from thermatlas.plans.mirror import FileMirror
from thermatlas.queries.inputs import load_recorded_server
from thermatlas.sources import servers
from thermatlas.sources.tables import read_table
from thermatlas.workspace import new_folder


def _read_successful_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return servers.keep_successful(read_table(spark, data_dir, "listing_responses"))


def fetch_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current index page for each network and year."""
    return load_recorded_server(spark, data_dir).fetch_listings()


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all links from successfully fetched index pages, flagging those that point to station files."""
    pages = _read_successful_fetches(spark, data_dir).select("listing_id", "html")
    return links.extract_links(pages).withColumn("is_csv", links.has_suffix("href"))


def filter_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station file links on the current index pages."""
    return acquisition.extract_station_links(fetch_listings(spark, data_dir))


def resolve_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full download manifest: each station link with its URL and file name."""
    return links.resolve_links(filter_links(spark, data_dir))


def sample_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample ten station links from each current index page."""
    return links.sample_links(filter_links(spark, data_dir))


def sample_links_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a reproducible manifest of ten station files per year, sampled across all of that year's pages."""
    candidates = filter_links(spark, data_dir)
    sampled = links.number_draws(
        links.sample_links(candidates, per=["year"]), per=["year"]
    )
    manifest = links.resolve_links(sampled).join(
        links.count_candidates(candidates, per=["year"]), "year"
    )
    return manifest.selectExpr(
        "year", "draw", "candidates", "url", "pos", "file_url", "file_name"
    )


def listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station files added to or removed from an index page between fetches."""
    return links.diff_listings(_read_successful_fetches(spark, data_dir))


def fetch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download every listed station file once and return each download's status."""
    server = load_recorded_server(spark, data_dir)
    folder = new_folder(spark, "downloads")
    return acquisition.fetch_files(server, resolve_links(spark, data_dir), folder).drop(
        "file"
    )


def sync_file_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every index page fetch into an empty mirror and return the status of each linked file."""
    mirror = FileMirror(spark, new_folder(spark, "mirror"))
    mirror.sync(load_recorded_server(spark, data_dir))
    return mirror.inventory().drop("file")


def keep_successful(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and checksum of each listed station file served with HTTP status 200."""
    responses = load_recorded_server(spark, data_dir).responses(
        resolve_links(spark, data_dir)
    )
    body = "coalesce(content, X'')"
    successful = servers.keep_successful(responses)
    return successful.selectExpr(
        "file_url", f"bigint(length({body})) AS size", f"md5({body}) AS md5"
    )


def pack_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack each year's station files from all networks into zips sharded by file name, and list the zips."""
    server = load_recorded_server(spark, data_dir)
    return acquisition.pack_by_year(
        server, resolve_links(spark, data_dir), new_folder(spark, "downloads")
    )


def acquire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive ten sampled station files per index page and return each archive's member count and total size."""
    acquired = acquisition.acquire(
        spark, load_recorded_server(spark, data_dir), new_folder(spark, "downloads")
    )
    members = acquired.listings.join(acquired.members().drop("year"), "url", "left")
    return members.groupBy("url", "year", "archive").agg(
        expr("count(member) AS members"), expr("coalesce(sum(size), 0) AS member_bytes")
    )


def acquire_sampled_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive ten sampled station files per index page and return the status of each sampled link."""
    acquired = acquisition.acquire(
        spark, load_recorded_server(spark, data_dir), new_folder(spark, "downloads")
    )
    packed = acquired.members().selectExpr(
        "url", "member AS file_name", "true AS is_packed", "md5"
    )
    sampled = links.number_draws(acquired.links).join(
        packed, ["url", "file_name", "is_packed"], "left"
    )
    return sampled.selectExpr(
        "url", "draw", "year", "candidates AS csv_links", "pos", "href", "status", "md5"
    )


def acquire_all_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror every listed station file into one zip per index page, and list the members."""
    server = load_recorded_server(spark, data_dir)
    folder = new_folder(spark, "downloads")
    return acquisition.acquire(
        spark, server, folder, sample_size=None, resume=True
    ).members()
