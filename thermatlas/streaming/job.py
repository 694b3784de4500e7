"""Base class for streaming jobs.

Reports can arrive months late and must still be counted, so no watermark could safely evict Spark's own state.
These jobs keep their state in their output tables instead. Each micro-batch is pre-aggregated and then
merged into only the affected partitions. Each table commits a batch at most once, so replay after a
restart is idempotent: the batch is written only to the tables that have not yet committed it.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from thermatlas.sources.batches import BatchTable


class StreamJob(ABC):
    """A restartable job that stores its tables and streaming checkpoint in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(self, feed: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. ``"1 minute"``), or ``availableNow`` if omitted."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(feed)
            .writeStream.foreachBatch(self._on_batch)
            .option("checkpointLocation", f"{self.folder}/_checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, feed: DataFrame) -> DataFrame:
        """Process all new data since the last run and return :meth:`result`."""
        self.start(feed).awaitTermination()
        return self.result()

    @abstractmethod
    def prepare(self, feed: DataFrame) -> DataFrame:
        """Select the rows and columns that the job needs from the feed."""

    @abstractmethod
    def apply(self, batch: DataFrame, label: str) -> None:
        """Commit one micro-batch of prepared rows to the job's tables under ``label``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        # The stream has its own session, so set this here. It lets AQE coalesce the partitions of a cached batch.
        batch.sparkSession.conf.set(
            "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true"
        )
        self.apply(batch, f"batch-{batch_id}")

    def _table(self, name: str, schema: str, partition_by: str) -> BatchTable:
        return BatchTable(self.spark, f"{self.folder}/{name}", schema, partition_by)
