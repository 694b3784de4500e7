"""Cache archive validation results, so that a rerun does not unzip unchanged archives just to revalidate them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from thermatlas.skew import broadcast_if_small, top_n_per_group
from thermatlas.sources.archives import IDENTITY_COLUMNS
from thermatlas.sources.batches import BatchTable
from thermatlas.sources.unpacking import REPLACED_MESSAGE, check_archives
from thermatlas.workspace import checkpoint

_SCHEMA = "content_id string, problem string, csv_members int, text_bytes bigint, largest_slice bigint"


class ValidationCache:
    """Persistent cache of validation results, keyed by archive fingerprint.

    Inline content is identified by its SHA-256, even if it is redelivered under a different name or id. A file is
    identified by its path, size and modification time, so a lookup does not need to open it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = BatchTable(spark, path, _SCHEMA)

    def check(self, archives: DataFrame) -> DataFrame:
        """Like :func:`~thermatlas.sources.unpacking.check_archives`, but unzip an archive only on a cache miss."""
        key_sql = (
            "content"
            if "content" in archives.columns
            else "concat_ws(' ', archive_bytes, modified_ns, path)"
        )
        keyed_archives = archives.selectExpr("*", f"sha2({key_sql}, 256) AS content_id")
        if self.table.is_empty():
            return self._check_and_keep(keyed_archives)

        delivery_counts = keyed_archives.groupBy(*IDENTITY_COLUMNS, "content_id").agg(
            expr("count(*) AS copies")
        )
        joined = checkpoint(
            delivery_counts.join(self.table.read(), "content_id", "left")
        )
        is_cached = expr("problem IS NOT NULL OR csv_members IS NOT NULL")
        hits = joined.filter(is_cached)
        misses = joined.filter(~is_cached).select("archive_id")
        if not (miss_count := misses.count()):
            return hits
        new_results = self._check_and_keep(
            keyed_archives.join(
                broadcast_if_small(misses, miss_count), "archive_id", "semi"
            )
        )
        return new_results.unionByName(hits)

    def _check_and_keep(self, keyed_archives: DataFrame) -> DataFrame:
        results = check_archives(keyed_archives, also=["content_id"])
        cacheable = results.filter(~col("problem").eqNullSafe(REPLACED_MESSAGE))
        if not cacheable.isEmpty():
            label = f"check-{self.table.batch_count() + 1}"
            self.table.append(
                label, top_n_per_group(cacheable, ["content_id"], ["archive_id"])
            )
        return results
