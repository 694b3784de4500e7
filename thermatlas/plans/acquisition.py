"""Download the station files listed on a server's index pages into zip archives in a download folder.

Alongside the archives, the folder holds the ``_plan`` table of links to fetch. During a run, and after one that was
interrupted or could not reach a file, ``_downloads`` holds the completed downloads that are not yet archived.
"""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from thermatlas.operators.links import (
    SAMPLE_SIZE,
    extract_links,
    filter_links,
    resolve_links,
    sample_links,
)
from thermatlas.sources.archives import (
    archive_name,
    list_archives,
    list_target_archives,
)
from thermatlas.sources.batches import BatchTable
from thermatlas.sources.downloads import (
    DownloadStore,
    delete_downloads,
    look_up_receipts,
)
from thermatlas.sources.files import OwnedFolder, list_names, qualify_path
from thermatlas.sources.packing import (
    assign_next_version,
    get_next_version,
    pack_archives,
)
from thermatlas.sources.results import new_run, read_results, write_results
from thermatlas.sources.servers import Server, keep_successful
from thermatlas.sources.staging import staged_file_ref
from thermatlas.sources.unpacking import list_members
from thermatlas.workspace import checkpoint, run_concurrently, create_scratch_folder

# Archives are built in batches of about this many files, to limit the downloads waiting to be packed.
FILES_PER_BATCH = 500_000
SHARD_SLOTS = 1_000_000
# A station-year is a few megabytes, so this makes zips of about a gigabyte.
FILES_PER_SHARD = 200

DOWNLOADS_DIR = "_downloads"

_PLAN_SCHEMA = (
    "url string, year int, shard bigint, version bigint, run int, choice string, candidates bigint, pos int,"
    " href string"
)
# The plan has an extra row for each listing itself, so that a listing without links still gets an archive.
_IS_LISTING = "(pos IS NULL)"


@dataclass(frozen=True)
class AcquisitionResult:
    """The result of :func:`acquire`.

    ``listings`` has ``url, year, archive`` for every listing of the requested years. ``links`` has the links
    that this run requested, with the ``status`` or ``error`` of each and whether it ``is_packed``.
    """

    folder: str
    listings: DataFrame
    links: DataFrame

    def require_complete(self) -> None:
        """Raise ``ConnectionError`` if an archive was deferred because one of its files was unreachable."""
        if failed := self.links.filter("error IS NOT NULL").first():
            raise ConnectionError(
                f"{failed.archive} is held back until a resumed run gets {failed.file_url}"
            )

    def archives(self) -> DataFrame:
        """Return a DataFrame of the listings' archives that exist in the folder, each with its listing ``url``."""
        archive_names = self.listings.selectExpr("url", "archive AS file_name")
        return list_archives(self.listings.sparkSession, self.folder).join(
            archive_names, "file_name"
        )

    def members(self) -> DataFrame:
        """Return ``url, member, year, file_url, size, md5`` for every file, read back from the archives."""
        members = list_members(self.archives(), ["url", "year"])
        return members.selectExpr(
            "url", "member", "year", "comment AS file_url", "size", "md5"
        )


def extract_station_links(pages: DataFrame) -> DataFrame:
    """Extract links to station files from index pages."""
    return filter_links(extract_links(pages))


def acquire(
    spark: SparkSession,
    server: Server,
    folder: str,
    years: Sequence[int] | None = None,
    sample_size: int | None = SAMPLE_SIZE,
    seed: int = 0,
    resume: bool = False,
    files_per_wave: int = FILES_PER_BATCH,
) -> AcquisitionResult:
    """Download ``sample_size`` random station files per listing, or all if it is None, into one zip per listing.

    The links to fetch and each listing's archive name are recorded in the folder before any download.
    A new run gives every listing a new archive that supersedes its previous one. With ``resume``, listings
    already recorded with the same sample size and seed are not fetched again, only missing archives are
    built, and only files with no response from a previous run are requested.
    A listing with an unreachable file has its archive deferred, so an incomplete one cannot supersede a complete one.
    """
    existing_archives = list_target_archives(
        spark, folder := qualify_path(spark, folder)
    )
    plan = _open_plan_table(spark, folder)

    sampling_key = "all" if sample_size is None else f"{sample_size} by seed {seed}"
    pages = server.fetch_listings(
        years,
        skip=plan.read().filter(col("choice") == sampling_key) if resume else None,
    )
    version = get_next_version(
        existing_archives.select("version").union(plan.read().select("version"))
    )
    run_id = plan.batch_count() + 1
    metadata_exprs = (
        f"{version}L AS version",
        f"{run_id} AS run",
        f"'{sampling_key}' AS choice",
    )
    plan.merge(
        f"run-{run_id}",
        _select_links(pages, sample_size, seed).selectExpr("*", *metadata_exprs),
        _assign_shards,
    )

    planned = plan.read(
        None if years is None else {str(year) for year in years}
    ).withColumn("archive", archive_name())
    pending = checkpoint(
        resolve_links(
            planned.join(
                existing_archives.selectExpr("file_name AS archive"), "archive", "anti"
            )
        )
    )
    pending_count, oldest_run_id = pending.selectExpr(
        "count(*)", f"coalesce(min(run), {run_id})"
    ).first()
    previous_stores = _ledgers_since(folder, oldest_run_id)
    num_batches = max(math.ceil(pending_count / files_per_wave), 1)
    batch_results = []
    for batch_index in range(num_batches):
        staging_folder = OwnedFolder(f"{folder}/{DOWNLOADS_DIR}", f"run-{run_id}")
        batch_results.append(
            _download_and_pack(
                server,
                pending.filter(f"shard % {num_batches} = {batch_index}"),
                folder,
                staging_folder,
                previous_stores,
            )
        )
    listings = planned.filter(_IS_LISTING).select("url", "year", "archive")
    return AcquisitionResult(folder, listings, reduce(DataFrame.union, batch_results))


def has_unfinished_archives(spark: SparkSession, folder: str) -> bool:
    """Return whether a planned archive is missing from the download folder, so a resumed run has work to do."""
    planned = (
        _open_plan_table(spark, folder)
        .read()
        .filter(_IS_LISTING)
        .select(archive_name().alias("file_name"))
    )
    return not planned.join(list_archives(spark, folder), "file_name", "anti").isEmpty()


def _open_plan_table(spark: SparkSession, folder: str) -> BatchTable:
    return BatchTable(spark, f"{folder}/_plan", _PLAN_SCHEMA, partition_by="year")


def _select_links(pages: DataFrame, sample_size: int | None, seed: int) -> DataFrame:
    """Return the links to download, plus one row for each page itself."""
    links = extract_station_links(pages).selectExpr(
        "*", "count(*) OVER (PARTITION BY url) AS candidates"
    )
    selected = links if sample_size is None else sample_links(links, sample_size, seed)
    return selected.unionByName(pages.select("url", "year"), allowMissingColumns=True)


def _assign_shards(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Replace each listing's stored links with its ``updates``, keeping its shard or assigning an unused one.

    Each URL hashes to one of a million slots, and colliding URLs are numbered in the order in which
    they were first seen. This keeps shards unique and stable without a global counter.
    """
    slot_expr = f"pmod(xxhash64(url), {SHARD_SLOTS}) AS slot"
    listing_window = "OVER (PARTITION BY year, slot, url)"
    rank_in_slot = "dense_rank() OVER (PARTITION BY year, slot ORDER BY known_shard NULLS LAST, url)"
    return (
        stored.unionByName(updates, allowMissingColumns=True)
        .selectExpr("*", slot_expr)
        .repartition("year", "slot")
        .selectExpr(
            "*",
            f"max(shard) {listing_window} AS known_shard",
            f"max(version) {listing_window} AS latest",
        )
        .filter("version = latest")
        .withColumn("shard", expr(f"slot + {SHARD_SLOTS} * ({rank_in_slot} - 1)"))
    )


def _ledgers_since(folder: str, run: int) -> list[DownloadStore]:
    """Return the download stores left by ``run`` and later runs. Older downloads predate the plan and may be stale."""
    names = list_names(f"{folder}/{DOWNLOADS_DIR}")
    run_matches = (
        (name, re.fullmatch("run-([0-9]+)-[0-9a-f]+", name)) for name in names
    )
    return [
        DownloadStore(f"{folder}/{DOWNLOADS_DIR}/{name}")
        for name, match in run_matches
        if match and int(match[1]) >= run
    ]


def _download(
    server: Server,
    links: DataFrame,
    target_store: DownloadStore,
    previous_stores: Sequence[DownloadStore],
) -> DataFrame:
    """Fetch the response for each distinct ``file_url``, reusing one recorded by a previous run if available."""
    if not previous_stores:
        return server.fetch_files(links, target_store)
    cached_responses = look_up_receipts(
        links.select("file_url").distinct(), previous_stores
    )
    new_responses = server.fetch_files(
        cached_responses.filter("status IS NULL"), target_store
    )
    return new_responses.drop("links").unionByName(
        cached_responses.filter("status IS NOT NULL")
    )


def _download_and_pack(
    server: Server,
    planned: DataFrame,
    folder: str,
    staging_folder: OwnedFolder,
    previous_stores: Sequence[DownloadStore],
) -> DataFrame:
    """Download the planned links into their archives, and return them with their outcomes.

    If an archive's successful links share a file name, the last on the page is kept. Each member's comment
    is its source URL. A downloaded file is deleted once packed; until then it is retained for a resumed run.
    """
    links = planned.filter(f"NOT {_IS_LISTING}")
    responses = _download(
        server, links, DownloadStore(staging_folder.path), previous_stores
    )
    outcomes = links.join(responses.select("file_url", "status", "error"), "file_url")

    unique_links = links.groupBy("archive", "file_name", "file_url").agg(
        expr("max(pos) AS pos")
    )
    stored = (
        keep_successful(responses)
        .hint("merge")
        .join(unique_links, "file_url")
        .select("*", staged_file_ref())
    )
    files = stored.selectExpr(
        "archive", "file_name AS member", "pos", "file_url AS comment", "staged"
    )
    archive_placeholders = planned.filter(_IS_LISTING).select("archive")
    deferred_archives = (
        outcomes.filter("error IS NOT NULL")
        .selectExpr("archive", "true AS is_held")
        .distinct()
    )
    if all_reachable := responses.filter("error IS NOT NULL").isEmpty():
        # The limit lets the optimizer eliminate the joins below.
        deferred_archives = deferred_archives.limit(0)
    ready_to_pack = files.unionByName(
        archive_placeholders, allowMissingColumns=True
    ).join(deferred_archives, "archive", "anti")
    pack_archives(ready_to_pack, folder, ["pos"])
    if all_reachable:
        staging_folder.discard()
    else:
        delete_downloads(
            responses.join(
                links.join(deferred_archives, "archive", "semi"), "file_url", "anti"
            ),
            staging_folder,
        )

    is_last_successful = (
        "pos <=> max(if(status = 200, pos, NULL)) OVER (PARTITION BY url, file_name)"
    )
    flagged = outcomes.join(deferred_archives, "archive", "left")
    return flagged.selectExpr(
        "*", f"is_held IS NULL AND {is_last_successful} AS is_packed"
    ).drop("is_held")


def fetch_files(server: Server, links: DataFrame, folder: str) -> DataFrame:
    """Request each distinct ``file_url`` of resolved links once, and return the outcomes.

    Writes all outcomes to ``downloads`` and the URLs to retry to ``failed``. For a successful request, ``file``
    points to the response body in the same run's directory.
    """
    spark = links.sparkSession
    outcome_expr = "CASE WHEN status = 200 THEN 'ok' WHEN status IS NULL THEN 'unanswered' ELSE 'refused' END AS outcome"
    with new_run(spark, f"{folder}/downloads") as run:
        responses = server.fetch_files(links, DownloadStore(f"{run}/_files"))
        outcomes = responses.selectExpr(
            "file_url",
            "links",
            "retried",
            "status",
            outcome_expr,
            "size",
            "md5",
            "file",
        )
        failed = outcomes.filter("outcome != 'ok'").select(
            "file_url", "status", "outcome"
        )
        run_concurrently(
            spark,
            lambda: outcomes.write.mode("append").parquet(run),
            lambda: write_results(failed, f"{folder}/failed"),
        )
    return read_results(spark, f"{folder}/downloads", outcomes.schema)


def pack_by_year(
    server: Server, links: DataFrame, folder: str, shards: int | None = None
) -> DataFrame:
    """Download resolved links into one set of zips per year, superseding the folder's archives for those years.

    Files are sharded by name, so even one huge listing is packed in parallel. If a year's successful links share
    a file name, the last by page URL and position is kept. A year with an unreachable file is left unchanged.
    Returns ``archive, members, member_bytes``.
    """
    unique_links = checkpoint(
        links.groupBy("year", "url", "file_name", "file_url").agg(
            expr("max(pos) AS pos")
        )
    )
    shards = shards or unique_links.count() // FILES_PER_SHARD + 1
    with create_scratch_folder(links.sparkSession, "downloads") as staging_folder:
        responses = (
            server.fetch_files(unique_links, DownloadStore(staging_folder))
            .hint("merge")
            .join(unique_links, "file_url")
        )
        years = [
            year
            for year, error_count in responses.groupBy("year")
            .agg(count("error"))
            .collect()
            if not error_count
        ]
        files = keep_successful(responses.filter(col("year").isin(years))).selectExpr(
            "*",
            f"pmod(xxhash64(file_name), {shards}) AS shard",
            "file_name AS member",
            "file_url AS comment",
        )
        versioned_files, _ = assign_next_version(
            files.select("*", staged_file_ref()), folder, years
        )
        return pack_archives(versioned_files, folder, ["url", "pos"])
