"""Clients for file servers that publish one index page per year: live HTTP, or a replay of recorded responses."""

import math
import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from http.client import HTTPException, IncompleteRead
from typing import BinaryIO, Protocol
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr
from pyspark.sql.pandas.types import from_arrow_schema

from thermatlas.skew import (
    broadcast_if_small,
    core_count,
    top_n_per_group,
    has_too_few_splits,
    repartition_by_cores,
)
from thermatlas.sources.downloads import CHUNK_BYTES, DownloadStore, with_responses
from thermatlas.sources.files import list_names
from thermatlas.workspace import checkpoint, create_scratch_folder

# The yearly index pages of NOAA's Local Climatological Data.
DEFAULT_LISTING = (
    "https://www.ncei.noaa.gov/data/local-climatological-data/access/{year}/"
)
TIMEOUT_SECONDS = 30

# Sends one request with a timeout. Returns the status and the body, either as bytes or as lazily read chunks.
Transport = Callable[[str, float], tuple[int, bytes | Iterable[bytes]]]

_PAGE_SCHEMA = pa.schema(
    {
        "url": pa.string(),
        "year": pa.int32(),
        "error": pa.string(),
        "content": pa.binary(),
    }
)


class Server(Protocol):
    """The server interface for data acquisition. Re-evaluating a returned DataFrame never resends requests."""

    def fetch_listings(
        self, years: Sequence[int] | None, skip: DataFrame | None = None
    ) -> DataFrame:
        """Return ``url, year, html`` for the given years' index pages with status 200, excluding URLs in ``skip``."""

    def listing_history(self, years: Sequence[int] | None) -> DataFrame:
        """Return every available successful fetch of the index pages, with ``listing_id`` and ``fetched_at``."""

    def fetch_files(self, requests: DataFrame, store: DownloadStore) -> DataFrame:
        """Download each distinct ``file_url``, returning its response and the number of ``links`` that reference it.

        The response has ``retried, status, error``, plus the stored ``file``, ``size`` and ``md5`` for status 200.
        A request that gets no response is retried once. If the retry also fails, ``status`` is null and ``error``
        holds the connection error, or null for a timeout.
        """

    def fetch_until_stored(
        self, downloads: DataFrame, store: DownloadStore
    ) -> DataFrame:
        """Try to download each ``file_url`` up to ``chances`` times. ``sent`` counts requests from earlier calls.

        Returns the total number of ``requests`` and the last ``status``. For status 200, also returns the ``file``
        and ``chance``, the 1-based download round that succeeded.
        """


def keep_successful(responses: DataFrame) -> DataFrame:
    """Filter to responses with status exactly 200."""
    return responses.where("status = 200")


def _count_links_per_url(requests: DataFrame) -> DataFrame:
    return requests.groupBy("file_url").agg(expr("count(*) AS links"))


def _exclude_pages(pages: DataFrame, skip: DataFrame | None) -> DataFrame:
    return (
        pages
        if skip is None
        else pages.join(skip.select("url").distinct(), "url", "anti")
    )


def _filter_years(pages: DataFrame, years: Sequence[int] | None) -> DataFrame:
    return pages if years is None else pages.where(col("year").isin(list(years)))


@dataclass(frozen=True)
class RecordedServer:
    """A server backed by tables of recorded responses, for replays and offline use.

    Attempts are selected using metadata only, and bodies are then joined in for just the selected attempts.
    """

    listing_responses: DataFrame
    file_responses: DataFrame

    def fetch_listings(
        self, years: Sequence[int] | None = None, skip: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest successful fetch of each URL, for all recorded years unless ``years`` is given."""
        latest_first = [desc("fetched_at"), desc("listing_id")]
        pages = _filter_years(
            top_n_per_group(
                keep_successful(self.listing_responses), ["url"], latest_first
            ),
            years,
        )
        return _exclude_pages(pages.select("url", "year", "html"), skip)

    def listing_history(self, years: Sequence[int] | None = None) -> DataFrame:
        return _filter_years(keep_successful(self.listing_responses), years).drop(
            "status"
        )

    def responses(self, requests: DataFrame) -> DataFrame:
        """Return ``file_url, status, content`` for the responses :meth:`fetch_files` would get, without storing them."""
        selected = self._first_answers(requests).where("status IS NOT NULL")
        return self._picked(selected.select("response_id")).drop("response_id")

    def fetch_files(self, requests: DataFrame, store: DownloadStore) -> DataFrame:
        """Replay each URL's first recorded attempt, or its second if the first timed out."""
        selected = self._first_answers(requests)
        stored = self._stored(
            selected.where("status IS NOT NULL").select(
                "response_id", "links", "retried"
            ),
            store,
        )
        return stored.unionByName(
            selected.where("status IS NULL"), allowMissingColumns=True
        ).drop("response_id")

    def fetch_until_stored(
        self, downloads: DataFrame, store: DownloadStore
    ) -> DataFrame:
        """Replay a URL's nth recorded attempt for its nth request, treating missing attempts as timeouts.

        All download rounds (``chances``) are replayed at once. A round ends with a response or its second timeout,
        so a request starts a new round if an even number of timeouts separate it from the last response.
        """
        downloads = checkpoint(downloads)
        max_attempts = downloads.selectExpr(
            "coalesce(max(sent + 2 * chances), 1)"
        ).first()[0]
        preceding_window = "OVER (PARTITION BY file_url ORDER BY attempt ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        last_response_attempt = (
            f"coalesce(max(if(status IS NULL, NULL, attempt)) {preceding_window}, sent)"
        )
        last_attempts = (
            top_n_per_group(
                self._attempts(downloads, "inner"),
                ["file_url"],
                ["response_id"],
                max_attempts,
                rank="attempt",
            )
            .where("attempt > sent")
            .selectExpr(
                "*",
                f"(attempt - {last_response_attempt}) % 2 AS opens",
                f"count_if(status = 200) {preceding_window} AS stored",
            )
            .selectExpr(
                "*", f"opens + coalesce(sum(opens) {preceding_window}, 0) AS chance"
            )
            .where("chance <= chances AND stored = 0")
            .groupBy("file_url")
            .agg(
                expr("max(struct(attempt, chance, opens, status, response_id)) AS last")
            )
        )
        unrecorded_attempts = "2 * (chances - coalesce(last.chance, 0)) + if(last.status IS NULL, coalesce(last.opens, 0), 0)"
        outcomes = checkpoint(
            downloads.join(last_attempts, "file_url", "left")
            .selectExpr(
                "*", f"if(last.status = 200, 0, {unrecorded_attempts}) AS timeouts"
            )
            .selectExpr(
                "file_url",
                "coalesce(last.attempt, sent) + timeouts AS requests",
                "if(timeouts = 0, last.status, NULL) AS status",
                "if(last.status = 200, last.chance, NULL) AS chance",
                "last.opens = 0 AS retried",
                "last.response_id",
            )
        )
        files = self._stored(
            keep_successful(outcomes).select("response_id", "retried"), store
        )
        return outcomes.join(files.select("file_url", "file"), "file_url", "left").drop(
            "retried", "response_id"
        )

    def _attempts(self, urls: DataFrame, how: str) -> DataFrame:
        return urls.join(
            self.file_responses.select("file_url", "response_id", "status"),
            "file_url",
            how,
        )

    def _first_answers(self, requests: DataFrame) -> DataFrame:
        url_window = "OVER (PARTITION BY file_url ORDER BY response_id)"
        return checkpoint(
            top_n_per_group(
                self._attempts(_count_links_per_url(requests), "left"),
                ["file_url"],
                ["response_id"],
                2,
                "attempt",
            )
            .selectExpr(
                "*",
                f"response_id IS NOT NULL AND first(status) {url_window} IS NULL AS retried",
            )
            .selectExpr("*", f"lead(attempt) {url_window} IS NULL AS is_last")
            .where("if(retried, is_last, attempt = 1)")
            .select("file_url", "links", "retried", "status", "response_id")
        )

    def _picked(self, selected: DataFrame) -> DataFrame:
        return self.file_responses.drop("requested_at").join(
            broadcast_if_small(selected), "response_id"
        )

    def _stored(self, selected: DataFrame, store: DownloadStore) -> DataFrame:
        def store_responses(rows: list[dict]) -> Iterator[dict]:
            for row in rows:
                yield store.record(
                    row["file_url"],
                    row["retried"],
                    row["status"],
                    [row["content"] or b""],
                )

        bodies = self._picked(selected)
        if has_too_few_splits(self.file_responses):
            bodies = repartition_by_cores(bodies, "response_id")
        return checkpoint(
            with_responses(
                bodies, store_responses, drop=["retried", "status", "content"]
            )
        )


def http_get(url: str, timeout: float) -> tuple[int, Iterable[bytes]]:
    """Send a GET request and return the status and body chunks. The body of a non-200 response is not read."""
    try:
        response = urlopen(quote(url, safe="%/:=&?~#+!$,;'@()*[]"), timeout=timeout)
    except HTTPError as http_error:
        response = http_error
    if (status := response.status or 200) == 200:
        return status, _iter_response_chunks(response)
    response.close()
    return status, ()


def _iter_response_chunks(response: BinaryIO) -> Iterator[bytes]:
    with response:
        yield from iter(partial(response.read, CHUNK_BYTES), b"")
        # Reading in chunks does not raise if the connection closes before Content-Length bytes have arrived.
        if missing_bytes := getattr(response, "length", None):
            raise IncompleteRead(b"", missing_bytes)


class _NetworkError(Exception):
    """A network failure, as distinct from a storage failure. Its argument is the error text, or None for a timeout."""


@contextmanager
def _wrap_network_errors() -> Iterator[None]:
    try:
        yield
    except (OSError, HTTPException) as error:
        timed_out = isinstance(getattr(error, "reason", error), TimeoutError)
        raise _NetworkError(None if timed_out else repr(error)) from error


def _request_with_retry(
    url: str, transport: Transport, timeout: float, keep: Callable[..., dict]
) -> dict:
    """Request a URL and return ``keep(url, retried, status, chunks)``, or an error record after two network failures."""

    def iter_chunks(body: bytes | Iterable[bytes]) -> Iterator[bytes]:
        with _wrap_network_errors():
            yield from [body] if isinstance(body, bytes) else body

    for retried in (False, True):
        try:
            with _wrap_network_errors():
                status, body = transport(url, timeout)
            return keep(url, retried, status, iter_chunks(body))
        except _NetworkError as network_error:
            (error,) = network_error.args
    return {"retried": True, "error": error}


@dataclass(frozen=True)
class HttpServer:
    """Sends HTTP requests from the executors, with at most ``concurrency`` in flight across the cluster.

    ``listings`` are URL templates for the index pages, with a ``{year}`` placeholder.

    Each task downloads about ``files_per_task`` files, regardless of ``concurrency``. Spark cannot limit a stage's
    concurrent tasks, so they are launched in groups. If ``concurrency`` exceeds the core count, tasks use threads.
    """

    spark: SparkSession
    listings: Sequence[str] = (DEFAULT_LISTING,)
    concurrency: int = 16
    timeout: float = TIMEOUT_SECONDS
    transport: Transport = http_get
    files_per_task: int = 1000

    def fetch_listings(
        self, years: Sequence[int] | None, skip: DataFrame | None = None
    ) -> DataFrame:
        """Fetch each listing for each year. Raise ``ConnectionError`` on a network failure other than a timeout."""
        if years is None:
            raise ValueError(
                "A live server cannot tell which years it has; name the years"
            )
        send_request = partial(
            _request_with_retry, transport=self.transport, timeout=self.timeout
        )

        def read_body(
            url: str, retried: bool, status: int, chunks: Iterable[bytes]
        ) -> dict:
            return {"content": b"".join(chunks)} if status == 200 else {}

        def fetch_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for page in (page for batch in batches for page in batch.to_pylist()):
                yield pa.RecordBatch.from_pylist(
                    [page | send_request(page["url"], keep=read_body)], _PAGE_SCHEMA
                )

        url_year_pairs = {
            (template.replace("{year}", str(year)), year)
            for template in self.listings
            for year in years
        }
        pages = _exclude_pages(
            self.spark.createDataFrame(sorted(url_year_pairs), "url string, year int"),
            skip,
        )
        num_tasks = max(min(self.concurrency, len(url_year_pairs)), 1)
        responses = checkpoint(
            pages.repartition(num_tasks).mapInArrow(
                fetch_pages, from_arrow_schema(_PAGE_SCHEMA)
            )
        )
        if failed_page := responses.where("error IS NOT NULL").first():
            raise ConnectionError(f"{failed_page.url}: {failed_page.error}")
        html_expr = "make_valid_utf8(string(content)) AS html"
        return responses.where("content IS NOT NULL").selectExpr(
            "url", "year", html_expr
        )

    def listing_history(self, years: Sequence[int] | None) -> DataFrame:
        """Fetch the current listings, as a live server has no history. The ID is the fetch time in microseconds."""
        now_micros = time.time_ns() // 1000
        fetched_at_expr = f"TIMESTAMP_NTZ '1970-01-01' + INTERVAL {now_micros} MICROSECONDS AS fetched_at"
        return self.fetch_listings(years).selectExpr(
            "*", f"{now_micros}L AS listing_id", fetched_at_expr
        )

    def fetch_files(self, requests: DataFrame, store: DownloadStore) -> DataFrame:
        """Eagerly stream response bodies to storage. URLs that already have a receipt are not requested again."""
        send_request = partial(
            _request_with_retry,
            transport=self.transport,
            timeout=self.timeout,
            keep=store.record,
        )
        urls = checkpoint(_count_links_per_url(requests))
        num_tasks = min(self.concurrency, core_count(urls))
        num_threads = self.concurrency // num_tasks
        num_groups = math.ceil(urls.count() / (num_tasks * self.files_per_task))

        def download(rows: list[dict]) -> list[dict]:
            with ThreadPoolExecutor(num_threads) as pool:
                return list(
                    pool.map(
                        lambda row: store.receipt(row["file_url"])
                        or send_request(row["file_url"]),
                        rows,
                    )
                )

        if num_groups <= 1:
            return checkpoint(with_responses(urls.repartition(num_tasks), download))
        with create_scratch_folder(self.spark, "requests") as folder:
            grouped_urls = urls.selectExpr(
                "*", f"pmod(xxhash64(file_url), {num_groups}) AS turn"
            ).hint("rebalance", "turn")
            grouped_urls.write.partitionBy("turn").parquet(f"{folder}/asked")
            for group in (
                name
                for name in list_names(f"{folder}/asked")
                if name.startswith("turn=")
            ):
                urls_in_group = self.spark.read.schema(urls.schema).parquet(
                    f"{folder}/asked/{group}"
                )
                with_responses(
                    urls_in_group.repartition(num_tasks), download
                ).write.mode("append").parquet(f"{folder}/answers")
            return checkpoint(self.spark.read.parquet(f"{folder}/answers"))

    def fetch_until_stored(
        self, downloads: DataFrame, store: DownloadStore
    ) -> DataFrame:
        pending = checkpoint(downloads)
        outcomes = None
        round_number = 0
        while outcomes is None or not pending.isEmpty():
            round_number += 1
            attempted = pending.join(
                self.fetch_files(pending, store), "file_url"
            ).selectExpr(
                "file_url",
                "chances",
                "sent + if(retried, 2, 1) AS sent",
                "status",
                "file",
            )
            should_retry = expr(f"file IS NULL AND chances > {round_number}")
            success_round_expr = f"if(file IS NULL, NULL, {round_number}L) AS chance"
            finished = attempted.where(~should_retry).selectExpr(
                "file_url", "sent AS requests", "status", success_round_expr, "file"
            )
            outcomes = finished if outcomes is None else outcomes.union(finished)
            pending = checkpoint(
                attempted.where(should_retry).select("file_url", "chances", "sent")
            )
        return outcomes
