"""List folders on the executors, so that file listings are never collected to the driver.

Unlike Spark's built-in listing, this includes empty files and files whose names start with ``_`` or a dot.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import from_arrow_schema

from thermatlas.skew import core_count
from thermatlas.sources.files import exists, list_entries, qualify_path
from thermatlas.workspace import checkpoint

FOLDERS_PER_TASK = 1000

_ENTRY_SCHEMA = pa.schema(
    {
        "root": pa.string(),
        "path": pa.string(),
        "file_name": pa.string(),
        "size": pa.int64(),
        "modified_ns": pa.int64(),
    }
)


def list_files(spark: SparkSession, folder: str, recursive: bool = False) -> DataFrame:
    """Return ``path, file_name, size, modified_ns`` for a folder's files. As with Spark's readers, listing is eager."""
    folder = qualify_path(spark, folder)
    if not exists(folder):
        raise FileNotFoundError(f"There is no folder {folder}")
    return list_files_in_roots(
        spark.range(1, numPartitions=1).select(lit(folder).alias("root")), recursive
    ).drop("root")


def empty_file_listing(spark: SparkSession) -> DataFrame:
    """Return an empty DataFrame with the :func:`list_files` schema. The limit lets Spark prune joins and unions."""
    return (
        spark.createDataFrame([], from_arrow_schema(_ENTRY_SCHEMA))
        .drop("root")
        .limit(0)
    )


def list_files_in_roots(roots: DataFrame, recursive: bool = False) -> DataFrame:
    """Like :func:`list_files`, but for every folder in the ``root`` column. Missing folders produce no rows.

    The tree is traversed breadth-first, with each level's folders distributed across tasks.
    """
    levels = [_list_folder_entries(roots.selectExpr("root", "root AS path"))]
    while recursive and (
        num_folders := (folders := levels[-1].where("size IS NULL")).count()
    ):
        num_tasks = max(
            min(num_folders, core_count(roots)), num_folders // FOLDERS_PER_TASK
        )
        levels.append(
            _list_folder_entries(folders.select("root", "path").repartition(num_tasks))
        )
    return reduce(DataFrame.union, levels).where("size IS NOT NULL")


def _list_folder_entries(folders: DataFrame) -> DataFrame:
    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder_rows = (folder for batch in batches for folder in batch.to_pylist())
        entries = (
            folder | entry
            for folder in folder_rows
            for entry in list_entries(folder["path"])
        )
        while chunk := list(islice(entries, 10_000)):
            yield pa.RecordBatch.from_pylist(chunk, _ENTRY_SCHEMA)

    return checkpoint(
        folders.mapInArrow(list_partition, from_arrow_schema(_ENTRY_SCHEMA))
    )
