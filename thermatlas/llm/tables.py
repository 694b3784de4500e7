"""Parquet tables in shared storage for models, indexes and results that are reused across pipeline steps."""

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Spark's bucket limit per table. Above this, each task processes several groups sequentially.
MAX_PARTITIONS = 100_000

# Parquet v2 delta-encodes sorted integers.
_PARQUET_WRITE_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def partition_count(
    spark: SparkSession, n_items: int = 0, items_per_partition: int = 1
) -> int:
    """Return the session's shuffle partition count, or more if needed to fit ``n_items``."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(n_items / items_per_partition),
    )


def partition_count_for_groups(n_groups: int) -> int:
    """Return the partition count for task-sized groups: one per group, capped at ``MAX_PARTITIONS``."""
    return min(n_groups, MAX_PARTITIONS)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back. ``path`` must not already exist."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        df.write.options(**_PARQUET_WRITE_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_partitioned(df: DataFrame, path: str, key: str, n_groups: int) -> DataFrame:
    """Write a table like :func:`write_table`, bucketed by ``key`` so that grouping on it avoids a shuffle."""
    spark = df.sparkSession
    n_buckets = partition_count_for_groups(n_groups)
    with _temporary_table_name(spark) as name, _shuffle_cleanup_enabled(spark):
        df.write.format("parquet").options(
            path=path, **_PARQUET_WRITE_OPTIONS
        ).bucketBy(n_buckets, key).saveAsTable(name)
        return spark.table(name)


def read_partitioned(
    spark: SparkSession, path: str, schema: str, key: str, n_groups: int
) -> DataFrame:
    """Read a bucketed table written by :func:`write_partitioned` with the same ``key`` and ``n_groups``."""
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table_name(spark) as name:
        storage_clause = f"USING parquet CLUSTERED BY ({key}) INTO {partition_count_for_groups(n_groups)} BUCKETS"
        spark.sql(
            f"CREATE TABLE {name} ({schema}) {storage_clause} LOCATION '{location}'"
        )
        return spark.table(name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Bucketing metadata requires a catalog table. Dropping an external table leaves its files and DataFrames intact.
    """
    name = f"thermatlas_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily let Spark delete shuffle files as soon as a write finishes, since they are no longer needed."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
