"""Data retention: find superseded output and the time it was superseded, so that storage can be reclaimed.

The library deletes only files created by the running job. A :class:`MemberStore` can therefore expire its own
runs. For the output of earlier jobs, :func:`find_expired` lists the paths to delete with external storage tools.
"""

from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    isnull,
    lit,
    regexp_extract,
    struct,
    substr,
    when,
)

from thermatlas.plans.acquisition import DOWNLOADS_DIR, has_unfinished_archives
from thermatlas.skew import repartition_by_cores
from thermatlas.sources.archives import SHARD_KEY, archives_from_table, filter_finished
from thermatlas.sources.batches import MARKERS, open_table
from thermatlas.sources.files import OwnedFolder, qualify_path
from thermatlas.sources.listing import list_files_in_roots, list_files
from thermatlas.sources.results import COMPLETE_MARKER
from thermatlas.sources.unpacking import check_archives, readable, unpack_archives
from thermatlas.workspace import checkpoint

RETENTION = timedelta(days=7)
# Bucket size: each window partition covers this many version or run numbers of one shard or result.
STRETCH = 1024

# Path patterns for each kind of job output. The first match determines a file's retention unit.
_UNIT_PATTERNS = {
    "run": "(.*?/run-[0-9]{8})/",
    "batch": "(.*/batch=[0-9]+-[0-9a-f]{8}/[^/]+)/",
    "downloads": f"(.*/{DOWNLOADS_DIR}/run-[0-9]+-[0-9a-f]{{32}})/",
    "draft": r"(.*/_drafts-[0-9a-f]{32}(?=/)|.*/\.[^/]+\.[0-9a-f]{32}\.tmp$)",
}


class MemberStore:
    """The members of all readable archives in a table, extracted into a new folder with one run per archive.

    ``deliveries`` has ``archive_id, file_name, arrived_at, content``. Within a year and shard, a run is superseded
    once a run with a higher version, or the same version and a greater id, has also arrived.
    """

    def __init__(self, deliveries: DataFrame, parent_folder: str):
        self.folder = OwnedFolder(
            qualify_path(deliveries.sparkSession, parent_folder), "members"
        )
        archives = filter_finished(archives_from_table(deliveries))
        valid = readable(check_archives(archives))
        run_name = expr("'run-' || md5(string(archive_id))")
        unpack_archives(archives, valid, self.folder.path, sub_folder=run_name)

        arrivals = deliveries.groupBy("archive_id").agg(
            expr("min(arrived_at) AS arrived_at")
        )
        runs = valid.select(
            "archive_id", *SHARD_KEY, "version", run_name.alias("run")
        ).join(arrivals, "archive_id")
        runs = with_superseded_at(
            runs, SHARD_KEY, ["version", "archive_id"], "arrived_at"
        )
        root = concat(lit(f"{self.folder.path}/"), "run")
        self._runs = checkpoint(
            runs.withColumns({"root": root, "bytes_freed": lit(None).cast("long")})
        )

    def expire(self, now: datetime, retention: timedelta = RETENTION) -> None:
        """Delete runs superseded at least ``retention`` before ``now``, which must use the ``arrived_at`` clock.

        Each run's size is recorded before deletion starts, so the call is idempotent: a retry completes an
        interrupted call with the same ``bytes_freed``, and is a no-op after a successful one.
        """
        is_expired = col("superseded_at") <= lit((now - retention).isoformat()).cast(
            "timestamp_ntz"
        )
        sizes = _summarize_run_files(
            self._runs.filter(is_expired & isnull("bytes_freed"))
        )
        bytes_freed = coalesce(
            "bytes_freed", when(is_expired, coalesce("bytes", lit(0)))
        )
        updated_runs = self._runs.join(sizes, "root", "left").withColumn(
            "bytes_freed", bytes_freed
        )
        self._runs = checkpoint(updated_runs.select(self._runs.columns))
        _delete_runs(
            self._runs.filter("bytes_freed IS NOT NULL").select("run"), self.folder
        )

    def account(self) -> DataFrame:
        """Return each run's ``state`` and ``bytes_freed``, with ``members_left`` and ``bytes_left`` from storage."""
        state = when(isnull("superseded_at"), "current").when(
            isnull("bytes_freed"), "retained"
        )
        runs = self._runs.withColumn("state", state.otherwise("expired"))
        run_stats = runs.join(_summarize_run_files(runs), "root", "left").fillna(
            0, ["bytes_freed", "files", "bytes"]
        )
        metrics = "bytes_freed", "files AS members_left", "bytes AS bytes_left"
        return run_stats.selectExpr(
            "archive_id", *SHARD_KEY, "superseded_at", "state", *metrics
        )


def with_superseded_at(
    runs: DataFrame, keys: Sequence[str], order_by: Sequence[str], ready_at: str
) -> DataFrame:
    """Add ``superseded_at``: when both a run and a higher-ranked run in its group were first ready, or null.

    The first ``order_by`` column must be numeric. Long histories are bucketed by it to bound window partition size,
    and each bucket's earliest time is then compared across buckets.
    """
    runs = runs.selectExpr("*", f"{order_by[0]} DIV {STRETCH} AS stretch")
    key_sql = ", ".join(keys)
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    buckets = runs.groupBy(*keys, "stretch").agg(expr(f"min({ready_at}) AS earliest"))
    higher_buckets_min = f"min(earliest) OVER (PARTITION BY {key_sql} ORDER BY stretch DESC {frame}) AS above"
    in_bucket_min = f"min({ready_at}) OVER (PARTITION BY {key_sql}, stretch ORDER BY struct({', '.join(order_by)}) DESC {frame})"
    return (
        runs.join(
            buckets.selectExpr(*keys, "stretch", higher_buckets_min), [*keys, "stretch"]
        )
        .selectExpr("*", f"least(above, {in_bucket_min}) AS outranked_at")
        .selectExpr(
            "*",
            f"if(outranked_at IS NULL, NULL, greatest({ready_at}, outranked_at)) AS superseded_at",
        )
        .drop("stretch", "above", "outranked_at")
    )


def _summarize_run_files(runs: DataFrame) -> DataFrame:
    files = list_files_in_roots(repartition_by_cores(runs.select("root")))
    return files.groupBy("root").agg(
        expr("count(*) AS files"), expr("sum(size) AS bytes")
    )


def _delete_runs(runs: DataFrame, folder: OwnedFolder) -> None:
    def delete_run_dirs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch["run"].to_pylist():
                folder.remove(name)
            yield batch

    repartition_by_cores(runs).mapInArrow(delete_run_dirs, runs.schema).count()


def find_expired(
    spark: SparkSession,
    folder: str,
    retention: timedelta = RETENTION,
    now: datetime | None = None,
) -> DataFrame:
    """Return ``path, kind, since, files, bytes`` for job output under a folder, obsolete for at least ``retention``.

    - ``run``: a saved result or set of images superseded by a later, complete run
    - ``batch``: a table folder whose rows were superseded by a later batch or a compaction
    - ``downloads``: files staged by an interrupted acquisition, once all planned archives exist
    - ``draft``: a partial file left by a killed job

    Archives, current results, files not written by these jobs, and anything modified within ``retention``
    are never listed. Nothing is deleted.
    """
    folder = qualify_path(spark, folder).rstrip("/")
    files = list_files(spark, folder, recursive=True)
    units = checkpoint(
        files.select(
            _extract_retention_unit(folder).alias("unit"),
            "path",
            "size",
            expr("modified_ns DIV 1000 AS written"),
        )
        .filter("unit IS NOT NULL")
        .groupBy("unit.kind", "unit.name")
        .agg(
            expr("count(*) AS files"),
            expr("sum(size) AS bytes"),
            expr("max(written) AS written"),
            expr(
                f"max(written) FILTER (WHERE path = unit.name || '/{COMPLETE_MARKER}') AS completed"
            ),
        )
    )
    candidates = [
        _find_superseded_runs(units),
        _find_superseded_batches(files),
        _find_packed_downloads(units),
        units.filter("kind = 'draft'").selectExpr("name", "written AS superseded_at"),
    ]
    cutoff = round(((now or datetime.now()) - retention).timestamp() * 1e6)
    obsolete_since = "greatest(written, superseded_at)"
    expired = units.join(reduce(DataFrame.union, candidates), "name").filter(
        f"{obsolete_since} <= {cutoff}"
    )
    return expired.selectExpr(
        "name AS path",
        "kind",
        f"timestamp_micros({obsolete_since}) AS since",
        "files",
        "bytes",
    )


def _extract_retention_unit(folder: str) -> Column:
    """Extract a file's retention unit from its relative path, so that ``folder`` itself never matches as a unit."""
    relative_path = substr("path", lit(len(folder) + 1))
    units = []
    for kind, pattern in _UNIT_PATTERNS.items():
        name = concat(lit(folder), regexp_extract(relative_path, pattern, 1))
        units.append(
            when(
                relative_path.rlike(f"^{pattern}"),
                struct(lit(kind).alias("kind"), name.alias("name")),
            )
        )
    return coalesce(*units)


def _find_superseded_runs(units: DataFrame) -> DataFrame:
    name_parts = (
        "left(name, length(name) - 8) AS result",
        "int(right(name, 8)) AS number",
    )
    runs = units.filter("kind = 'run'").selectExpr("name", "completed", *name_parts)
    return (
        with_superseded_at(runs, ["result"], ["number"], "completed")
        .select("name", "superseded_at")
        .dropna()
    )


def _find_superseded_batches(files: DataFrame) -> DataFrame:
    """Return each table's superseded folders. A job has only a few tables, so they are opened on the driver."""
    spark = files.sparkSession
    first_marker = f"/{MARKERS}/0.json"
    marker_rows = (
        files.filter(col("path").endswith(first_marker)).select("path").collect()
    )
    folders_per_table = (
        open_table(spark, path.removesuffix(first_marker)).superseded_folders()
        for (path,) in marker_rows
    )
    rows = [
        (name, round(timestamp * 1e6))
        for folders in folders_per_table
        for name, timestamp in folders.items()
    ]
    return spark.createDataFrame(rows, "name string, superseded_at bigint")


def _find_packed_downloads(units: DataFrame) -> DataFrame:
    download_folder = regexp_extract("name", f"(.*)/{DOWNLOADS_DIR}/", 1)
    downloads = units.filter("kind = 'downloads'")
    folders = [
        folder for (folder,) in downloads.select(download_folder).distinct().collect()
    ]
    complete_folders = [
        folder
        for folder in folders
        if not has_unfinished_archives(units.sparkSession, folder)
    ]
    return downloads.filter(download_folder.isin(complete_folders)).selectExpr(
        "name", "written AS superseded_at"
    )
