"""SparkSession setup with the settings the jobs are tuned for. The jobs also run on any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

# These settings do not affect query plans. They reduce the fixed overhead of a job's many small queries.
DRIVER_TUNING_SETTINGS = {
    # A micro-batch uses more generated classes than the default codegen cache holds, which forces recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The jobs add no session JARs, and artifact isolation makes the compiler call the driver for every class lookup.
    "spark.sql.artifact.isolation.enabled": "false",
    # Adaptive query execution renders the plan as text after every stage.
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SETTINGS = DRIVER_TUNING_SETTINGS | {
    _ARROW_BATCH_BYTES: "2m",
    # Auto-broadcast only on runtime statistics. Size estimates from compressed 125-column files are far too low.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32m",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Station data compresses more than 20x, so Spark's default input splits are too large for one task.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def get_spark(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("thermatlas").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def prefer_small_arrow_batches(spark: SparkSession) -> None:
    """Reduce the size of the Arrow batches sent to Python workers, unless the session already sets it.

    File contents fill Spark's default 64 MB batches, which cost about ten times as much per byte to transfer.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, SETTINGS[_ARROW_BATCH_BYTES])
