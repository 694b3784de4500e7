"""Parquet tables with atomic, idempotent batch writes.

Spark writes each batch to its own ``batch=N`` folder, and a small marker file then commits it. Data is never
rewritten in the background, so a table gains a folder with every batch until it is compacted. Concurrent writers
are not supported.
"""

import json
import time
import uuid
from collections.abc import Callable, Collection, Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from thermatlas.skew import broadcast_if_small, join_null_safe
from thermatlas.sources.files import (
    exists,
    escape_glob,
    list_names,
    publish,
    qualify_path,
    read_json,
)
from thermatlas.workspace import cached

MARKERS = "_markers"


class BatchTable:
    """A table at ``path`` written in labelled batches. A batch whose label is already committed is skipped.

    ``partition_by`` is a low-cardinality SQL expression, such as a month. A batch appends to partitions or
    overwrites them. The partition expression is fixed by the first commit.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partition_by: str = "'all'"
    ):
        self.spark = spark
        self.path = qualify_path(spark, path)
        self.schema = self._stored_schema = StructType.fromDDL(schema)
        self._layout = {"schema": schema, "partition_by": partition_by}
        self._read_markers: dict[int, dict] = {}
        if exists(f"{self.path}/commits"):
            raise ValueError(
                f"{path} has an older layout; rebuild the table in a new folder"
            )

    def labels(self) -> list[str]:
        """Return the labels of the committed batches, oldest first."""
        return [marker["label"] for marker in self._markers()]

    def batch_count(self) -> int:
        """Return the number of committed batches."""
        return len(self._markers())

    def has(self, label: str) -> bool:
        """Return whether a batch with this label has been committed."""
        return label in self.labels()

    def is_empty(self) -> bool:
        """Return whether the table has no active data folders."""
        return not self._folders()

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current rows, optionally limited to the given partitions."""
        return self._load(
            folder
            for folders in self._folders(partitions).values()
            for folder in folders
        )

    def written_by(self, *labels: str) -> DataFrame:
        """Read the rows written by the given batches, including any that later batches replaced."""
        markers = (marker for marker in self._markers() if marker["label"] in labels)
        return self._load(
            folder for marker in markers for folder in marker["added"].values()
        )

    def partition(self) -> str:
        """Return the SQL expression for a row's partition name."""
        layout = self._markers()[0]["layout"] if self.batch_count() else self._layout
        return f"string({layout['partition_by']})"

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition names of ``rows``."""
        return [
            name for (name,) in rows.selectExpr(self.partition()).distinct().collect()
        ]

    def append(self, label: str, rows: DataFrame) -> None:
        """Append ``rows`` as a new batch."""
        self.replace(label, (), rows)

    def merge(
        self,
        label: str,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        affected_partitions: Collection[str] | None = None,
    ) -> None:
        """Overwrite the partitions affected by ``changes`` with ``merge_fn(existing rows, changes)``.

        Pass ``affected_partitions``, if known, to avoid an extra scan of the changes.
        """
        if self.has(label):
            return
        if affected_partitions is None and not self.is_empty():
            with cached(changes):
                self.merge(label, changes, merge_fn, self.partitions_of(changes))
        else:
            self.replace(
                label,
                affected_partitions or (),
                merge_fn(self.read(affected_partitions), changes),
            )

    def replace(self, label: str, partitions: Collection[str], rows: DataFrame) -> None:
        """Atomically truncate the given partitions and append ``rows``."""
        self._write(label, partitions, rows)

    def skip(self, label: str) -> None:
        """Commit an empty batch to record ``label`` as processed."""
        if not self.has(label):
            self._mark(self.batch_count(), label, (), {})

    def compact(self) -> list[str]:
        """Rewrite partitions that span multiple folders and return their names. Do not run while a job is writing."""
        if fragmented := [
            name for name, folders in self._folders().items() if len(folders) > 1
        ]:
            self.replace(
                f"compaction-{self.batch_count()}", fragmented, self.read(fragmented)
            )
        return fragmented

    def superseded_folders(self) -> dict[str, float]:
        """Map each superseded folder to the Unix time at which its rows were replaced."""
        superseded, truncated_at = {}, {}
        for marker in reversed(self._markers()):
            for name in marker["added"].keys() & truncated_at:
                superseded[f"{self.path}/{marker['added'][name]}"] = truncated_at[name]
            truncated_at |= dict.fromkeys(marker["emptied"], marker["at"])
        return superseded

    def _write(self, label: str, emptied: Collection[str], rows: DataFrame) -> None:
        if not self.has(label):
            batch_df = rows.selectExpr(
                *self._stored_schema.names, f"{self.partition()} AS part"
            )
            self._store(label, emptied, batch_df.hint("rebalance", "part"))

    def _store(self, label: str, emptied: Collection[str], batch_df: DataFrame) -> None:
        batch_id = self.batch_count()
        # The random suffix avoids collisions with files left by an interrupted attempt.
        folder = f"batch={batch_id}-{uuid.uuid4().hex[:8]}"
        batch_df.write.partitionBy("part").parquet(f"{self.path}/{folder}")

        dirs = (
            name
            for name in list_names(f"{self.path}/{folder}")
            if name.startswith("part=")
        )
        self._mark(
            batch_id,
            label,
            emptied,
            {unquote(name.removeprefix("part=")): f"{folder}/{name}" for name in dirs},
        )

    def _mark(
        self, batch_id: int, label: str, emptied: Collection[str], added: dict[str, str]
    ) -> None:
        marker = {
            "label": label,
            "at": time.time(),
            "emptied": sorted(emptied),
            "added": added,
        }
        if self.batch_count() != batch_id:
            raise RuntimeError(f"Another job wrote to {self.path} in the meantime")
        with publish(f"{self.path}/{MARKERS}/{batch_id}.json") as stream:
            stream.write(
                json.dumps(
                    marker if batch_id else marker | {"layout": self._layout}
                ).encode()
            )

    def _markers(self) -> list[dict]:
        while exists(
            marker_path := f"{self.path}/{MARKERS}/{(batch_id := len(self._read_markers))}.json"
        ):
            self._read_markers[batch_id] = read_json(marker_path)
        return list(self._read_markers.values())

    def _folders(
        self, partitions: Collection[str] | None = None
    ) -> dict[str, list[str]]:
        """Return each partition's active folders, oldest first."""
        active = {}
        for marker in self._markers():
            for name in marker["emptied"]:
                active.pop(name, None)
            for name, folder in marker["added"].items():
                active.setdefault(name, []).append(folder)
        return (
            active
            if partitions is None
            else {name: active[name] for name in partitions if name in active}
        )

    def _load(self, folders: Iterable[str]) -> DataFrame:
        if paths := [
            escape_glob(f"{self.path}/{folder}") for folder in sorted(folders)
        ]:
            return self.spark.read.load(paths, "parquet", self._stored_schema)
        # limit(0) lets the optimizer eliminate joins and unions with the empty table.
        return self.spark.createDataFrame([], self._stored_schema).limit(0)


class KeyedTable(BatchTable):
    """A merge-on-read table whose batches replace rows by key. Reads return the latest version of each key.

    A batch writes only tombstones for the replaced keys and their new rows. Older rows are filtered out on read and
    dropped by compaction. ``partition_by`` must depend only on the ``key`` columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str,
        key: Sequence[str],
    ):
        super().__init__(spark, path, schema, partition_by)
        self.key = self._layout["key"] = list(key)
        self._stored_schema = (
            StructType([*self.schema]).add("_batch", "long").add("_is_key", "boolean")
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        rows = super().read(partitions).filter("NOT _is_key")
        if deltas := [
            folder
            for folders in self._folders(partitions).values()
            for folder in folders[1:]
        ]:
            tombstones = (
                self._load(deltas)
                .filter("_is_key")
                .groupBy(*self.key)
                .agg(expr("max(_batch) AS _latest"))
            )
            rows = join_null_safe(
                rows, broadcast_if_small(tombstones), self.key, "left"
            )
            rows = rows.filter("_latest IS NULL OR _batch >= _latest")
        return rows.select(self.schema.names)

    def written_by(self, *labels: str) -> DataFrame:
        return (
            super().written_by(*labels).filter("NOT _is_key").select(self.schema.names)
        )

    def restate(
        self,
        label: str,
        keys: DataFrame,
        rows: DataFrame,
        emptied: Collection[str] = (),
    ) -> None:
        """Atomically delete the rows matching ``keys``, truncate the ``emptied`` partitions and append ``rows``."""
        changes = rows.selectExpr(*self.schema.names, "false AS _is_key")
        if not self.is_empty():
            changes = changes.unionByName(
                keys.selectExpr(*self.key, "true AS _is_key"), allowMissingColumns=True
            )
        self._write(
            label, emptied, changes.selectExpr("*", f"{self.batch_count()}L AS _batch")
        )

    def replace(self, label: str, partitions: Collection[str], rows: DataFrame) -> None:
        self.restate(label, rows.limit(0), rows, partitions)


def open_table(spark: SparkSession, path: str) -> BatchTable:
    """Open an existing table using the layout recorded in its first commit marker."""
    layout = read_json(qualify_path(spark, f"{path}/{MARKERS}/0.json"))["layout"]
    return (KeyedTable if "key" in layout else BatchTable)(spark, path, **layout)


def compact_tables(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """Compact every table directly under a stopped job's folder. Return the rewritten partitions by table."""
    folder = qualify_path(spark, folder)
    table_names = (
        name
        for name in list_names(folder)
        if exists(f"{folder}/{name}/{MARKERS}/0.json")
    )
    return {
        name: open_table(spark, f"{folder}/{name}").compact() for name in table_names
    }
