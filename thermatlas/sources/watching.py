"""Watch a download folder for new or overwritten archives.

Spark's file source processes each path once, so it misses overwritten files. This feed only emits polling ticks.
On each tick an executor lists the folder, and files that differ from the arrival log form the backlog. The backlog
is ingested oldest first in bounded batches, so an interruption during a long backlog costs at most one batch.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number, struct

from thermatlas.skew import top_n_per_group
from thermatlas.sources.archives import archives_from_files, filter_finished
from thermatlas.sources.batches import BatchTable
from thermatlas.sources.files import make_folder, qualify_path
from thermatlas.sources.listing import list_files
from thermatlas.sources.tables import BATCH_BYTES
from thermatlas.workspace import checkpoint

BATCH_ARCHIVES = 100_000

_ARRIVAL_SCHEMA = (
    "archive_id bigint, file_name string, archive_bytes bigint, path string, modified_ns bigint,"
    " year int, shard bigint, version bigint"
)
_FILE_STATE_COLUMNS = ["path", "modified_ns", "archive_bytes"]
_OLDEST_FIRST = ["modified_ns", "path"]


def watch_archives(
    spark: SparkSession,
    folder: str,
    plain_names: bool = False,
    max_bytes: int = BATCH_BYTES,
    max_archives: int = BATCH_ARCHIVES,
) -> DataFrame:
    """Create a feed for the archive jobs from a folder, which need not exist yet. See :func:`archives_from_files`.

    A batch has at most ``max_archives`` archives and ``max_bytes`` bytes. An oversized archive gets its own batch.
    """
    if max_bytes < 1 or max_archives < 1:
        raise ValueError("A batch must have room for at least one archive and one byte")
    folder = qualify_path(spark, folder)
    make_folder(folder)
    config = dict(
        watched_folder=folder,
        plain_names=plain_names,
        max_bytes=max_bytes,
        max_archives=max_archives,
    )
    ticks = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    return ticks.select(*(lit(value).alias(name) for name, value in config.items()))


def is_watch_feed(feed: DataFrame) -> bool:
    """Return whether a feed, or one of its micro-batches, comes from :func:`watch_archives`."""
    return "watched_folder" in feed.columns


class ArrivalLog:
    """Log of the archives a job has picked up from a watched folder. Later arrivals have higher ids.

    A file is a new arrival if its size or modification time does not match the latest entry for its path. The log
    is read once after startup; from then on each listing is compared with the cached latest state of every path.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = BatchTable(spark, path, _ARRIVAL_SCHEMA)
        self._known_after: dict[int, DataFrame] = {}

    def last_label(self) -> str | None:
        """Return the label of the latest logged batch. An interrupted job may not have finished processing it."""
        return next(
            (
                label
                for label in reversed(self.table.labels())
                if label.startswith("arrivals-")
            ),
            None,
        )

    def admit(self, config: Row) -> Iterator[str]:
        """List the watched folder and log its backlog one batch at a time. Yields each batch's label."""
        known_files = self._known()
        listing = filter_finished(
            archives_from_files(
                list_files(self.table.spark, config.watched_folder), config.plain_names
            )
        )
        pending = backlog = checkpoint(
            listing.join(known_files, _FILE_STATE_COLUMNS, "anti")
        )
        if not (remaining := backlog.count()):
            return
        while remaining:
            batch_id = self.table.batch_count() + 1
            self.table.append(
                label := f"arrivals-{batch_id}",
                _select_next_batch(pending, config, first_id=batch_id << 32),
            )
            yield label
            count, last = (
                self.table.written_by(label)
                .agg(F.count("*"), F.max(struct(*_OLDEST_FIRST)))
                .first()
            )
            mtime, path = map(col, _OLDEST_FIRST)
            pending = backlog.filter(
                (mtime > last.modified_ns)
                | ((mtime == last.modified_ns) & (path > last.path))
            )
            remaining -= count
        latest_state = known_files.join(backlog, "path", "anti").union(
            backlog.select(_FILE_STATE_COLUMNS)
        )
        self._known_after = {
            self.table.batch_count(): checkpoint(latest_state.hint("rebalance"))
        }

    def _known(self) -> DataFrame:
        if (batch_count := self.table.batch_count()) not in self._known_after:
            latest_state = top_n_per_group(
                self.table.read(), ["path"], [desc("archive_id")]
            )
            self._known_after = {
                batch_count: checkpoint(latest_state.select(_FILE_STATE_COLUMNS))
            }
        return self._known_after[batch_count]


def _select_next_batch(pending: DataFrame, config: Row, first_id: int) -> DataFrame:
    """Select the oldest pending archives within the batch limits. ``max_archives`` bounds the window size."""
    window = Window.partitionBy(lit(first_id)).orderBy(*_OLDEST_FIRST)
    rank = row_number().over(window)
    running_bytes = F.sum("archive_bytes").over(window)
    oldest = pending.orderBy(*_OLDEST_FIRST).limit(config.max_archives)
    ranked = oldest.withColumns(
        {
            "archive_id": rank + first_id,
            "fits": (rank == 1) | (running_bytes <= config.max_bytes),
        }
    )
    return ranked.filter("fits")
