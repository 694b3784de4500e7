"""Streaming jobs that consume archives from a table of archive bytes or a watched download folder."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnull

from thermatlas.schema import COLUMNS, build_string_schema
from thermatlas.sources.archives import as_archives, filter_finished
from thermatlas.sources.station_files import IS_BAD, IS_REPORT, classify_lines
from thermatlas.sources.unpacking import read_archive_lines, check_archives, readable
from thermatlas.sources.watching import ArrivalLog, is_watch_feed
from thermatlas.streaming.job import StreamJob


class ArchiveJob(StreamJob):
    """Base class for jobs that process batches of finished archives from a table or a watched folder.

    New files in a watched folder are first logged in ``arrivals``, so a restart replays the same batch.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.arrivals = ArrivalLog(spark, f"{folder}/arrivals")

    def prepare(self, feed: DataFrame) -> DataFrame:
        return (
            feed
            if is_watch_feed(feed)
            else filter_finished(as_archives(self.spark, feed))
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        if is_watch_feed(batch):
            self._take_arrivals(self.arrivals.last_label())
            for watch in batch.collect():
                for arrival_label in self.arrivals.admit(watch):
                    self._take_arrivals(arrival_label)
        elif not self.has_taken(label):
            self.take(batch, label)

    @abstractmethod
    def has_taken(self, label: str) -> bool:
        """Return whether the batch has been committed to all of the job's tables."""

    @abstractmethod
    def take(self, batch: DataFrame, label: str) -> None:
        """Write a batch of archives to each of the job's tables that has not yet committed ``label``."""

    def _take_arrivals(self, label: str | None) -> None:
        if label and not self.has_taken(label):
            self.take(self.arrivals.table.written_by(label), label)


class ArchiveIngestion(ArchiveJob):
    """Ingests every finished archive exactly once and logs a summary of its contents.

    The ``lines`` table stores reports, with all 125 columns, partitioned by archive year. Quarantined
    lines go to the ``bad`` partition.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.lines = self._table(
            "lines",
            f"archive_id bigint, year int, member string, line_no bigint, kind string, {build_string_schema(COLUMNS)},"
            " bad_line string",
            partition_by=f"if({IS_REPORT}, string(year), 'bad')",
        )
        self.log = self._table(
            "log",
            "archive_id bigint, year int, shard bigint, version bigint, readable boolean, csv_members int,"
            " reports bigint, bad_lines bigint, file_name string, problem string",
            partition_by="year",
        )

    def has_taken(self, label: str) -> bool:
        return self.log.has(label)

    def take(self, batch: DataFrame, label: str) -> None:
        checked = check_archives(batch)
        # Only table feeds can redeliver an archive; every arrival in a watched folder gets a unique ID.
        if "content" in batch.columns:
            checked = checked.join(self.log.read(), "archive_id", "anti")
        lines = classify_lines(
            read_archive_lines(batch, readable(checked), ["archive_id", "year"]),
            COLUMNS,
        )
        output_lines = lines.filter(f"{IS_REPORT} OR {IS_BAD}").selectExpr(
            "*", f"if({IS_BAD}, line, NULL) AS bad_line"
        )
        self.lines.append(label, output_lines)

        # Count the committed rows to keep the log consistent with the table and avoid parsing the lines twice.
        counts = (
            self.lines.written_by(label)
            .groupBy("archive_id")
            .agg(
                expr(f"count_if({IS_REPORT}) AS reports"),
                expr(f"count_if({IS_BAD}) AS bad_lines"),
            )
        )
        metrics = {
            name: expr(f"if(problem IS NULL, coalesce({name}, 0), NULL)")
            for name in ("csv_members", "reports", "bad_lines")
        }
        entries = checked.join(counts, "archive_id", "left").withColumns(
            metrics | {"readable": isnull("problem")}
        )
        self.log.append(label, entries)

    def reports(self) -> DataFrame:
        """Return all ingested reports with their source archive, member and line number."""
        return self.lines.read().filter(IS_REPORT).drop("kind", "bad_line")

    def result(self) -> DataFrame:
        return self.log.read()
