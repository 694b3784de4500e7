"""Incrementally mirror the station files linked from a server's index pages, requesting only missing files.

The mirror folder contains:

- ``files``: every downloaded file, unmodified, with its download metadata
- ``links``: the files linked from each fetch of an index page
- ``ledger``: the cumulative request count and latest outcome for every requested file
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from thermatlas.operators.links import resolve_links
from thermatlas.plans.acquisition import extract_station_links
from thermatlas.skew import top_n_per_group
from thermatlas.sources.batches import BatchTable, KeyedTable
from thermatlas.sources.downloads import DownloadStore, with_checksums
from thermatlas.sources.files import qualify_path
from thermatlas.sources.servers import Server

_FETCH_COLUMNS = ["url", "listing_id", "fetched_at"]


class FileMirror:
    """A new or existing mirror in a folder. Stored files are never replaced or deleted."""

    def __init__(self, spark: SparkSession, folder: str):
        self.files = DownloadStore(
            qualify_path(spark, f"{folder}/files"), keeps_refusals=False
        )
        self.links = BatchTable(
            spark,
            f"{folder}/links",
            "url string, listing_id bigint, fetched_at timestamp_ntz, file_url string",
            partition_by="if(file_url IS NULL, 'pages', 'files')",
        )
        self.ledger = KeyedTable(
            spark,
            f"{folder}/ledger",
            "file_url string, requests bigint, status int, listing_id bigint, file string",
            partition_by="'all'",
            key=["file_url"],
        )

    def sync(self, server: Server, years: Sequence[int] | None = None) -> None:
        """Update the mirror from all unprocessed fetches of the given years' index pages.

        For each fetch, in chronological order, linked files that are still missing are requested; a timeout is
        retried once. A live server has one new fetch per page. A recording may have many, which are replayed together.
        An interrupted sync is completed first.
        """
        self._download(server)
        new_pages = server.listing_history(years).join(
            self.links.read(["pages"]), _FETCH_COLUMNS, "anti"
        )
        file_links = (
            resolve_links(extract_station_links(new_pages))
            .select(*_FETCH_COLUMNS, "file_url")
            .distinct()
        )
        fetches = file_links.unionByName(
            new_pages.select(_FETCH_COLUMNS), allowMissingColumns=True
        )
        self.links.append(f"sync-{self.links.batch_count() + 1}", fetches)
        self._download(server)

    def inventory(self) -> DataFrame:
        """Return one row per file linked in any sync.

        Each row has the number of ``syncs`` that linked the file, its number of ``requests``, the latest ``status``,
        and whether it is still ``listed`` in its page's latest fetch. A stored file also has the ``listing_id`` of the
        sync that stored it, and the current ``size`` and ``md5`` of the ``file``, read back from storage.
        """
        latest = top_n_per_group(
            self.links.read(["pages"]),
            ["url"],
            [desc("fetched_at"), desc("listing_id")],
        )
        link_stats = (
            self.links.read(["files"])
            .join(
                latest.selectExpr(*_FETCH_COLUMNS, "true AS is_latest"),
                _FETCH_COLUMNS,
                "left",
            )
            .groupBy("file_url")
            .agg(expr("count(*) AS syncs"), expr("count(is_latest) > 0 AS listed"))
        )
        files = with_checksums(
            link_stats.join(self.ledger.read(), "file_url", "left").fillna(
                0, "requests"
            )
        )
        return files.select(
            "file_url",
            "syncs",
            "requests",
            "status",
            "listing_id",
            "size",
            "md5",
            "listed",
            "file",
        )

    def _download(self, server: Server) -> None:
        """Download the missing files of the latest recorded sync, unless that sync is already complete."""
        label = next(
            (
                label
                for label in reversed(self.links.labels())
                if label.startswith("sync-")
            ),
            None,
        )
        if label is None or self.ledger.has(label):
            return
        file_links = self.links.written_by(label).filter("file_url IS NOT NULL")
        attempt_limits = file_links.groupBy("file_url").agg(expr("count(*) AS chances"))
        missing = attempt_limits.join(self.ledger.read(), "file_url", "left").filter(
            "file IS NULL"
        )
        pending = missing.selectExpr(
            "file_url", "chances", "coalesce(requests, 0) AS sent"
        )
        outcomes = server.fetch_until_stored(pending, self.files)

        last_attempt = outcomes.agg(F.max("chance")).first()[0] or 1
        ranked = top_n_per_group(
            file_links,
            ["file_url"],
            ["fetched_at", "listing_id", "url"],
            last_attempt,
            rank="chance",
        )
        self.ledger.restate(
            label, outcomes, outcomes.join(ranked, ["file_url", "chance"], "left")
        )
