"""Storage for downloaded files, with completion tracked per file.

Each response body is streamed to its own file, which is published only once complete. A small JSON sidecar (the
receipt) then records the response metadata. Both file names are derived from the URL, so any task can check whether a
download is complete without listing the folder. After a task or job failure, only in-flight requests are repeated.
"""

import hashlib
import json
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from thermatlas.session import prefer_small_arrow_batches
from thermatlas.skew import repartition_by_cores
from thermatlas.sources.files import OwnedFolder, exists, open_file, publish, read_json
from thermatlas.workspace import checkpoint

CHUNK_BYTES = 1 << 20

# The outcome of a request. `file` is set only for status 200, and `error` only when the server is unreachable.
RESPONSE_SCHEMA = pa.schema(
    {"retried": pa.bool_(), "status": pa.int32(), "error": pa.string()}
    | {"file": pa.string(), "size": pa.int64(), "md5": pa.string()}
)

_RowFunction = Callable[[list[dict]], Iterable[dict]]


@dataclass(frozen=True)
class DownloadStore:
    """A folder of downloads, accessed from executors. Non-200 responses count as complete if ``keeps_refusals``."""

    folder: str
    keeps_refusals: bool = True

    def receipt(self, url: str) -> dict | None:
        """Return the stored :data:`RESPONSE_SCHEMA` record for a URL, or None if its download is not complete."""
        path = f"{self.folder}/{_url_to_file_name(url)}"
        return (
            _attach_file_path(read_json(f"{path}.json"), path)
            if exists(f"{path}.json")
            else None
        )

    def record(
        self, url: str, retried: bool, status: int, body: Iterable[bytes]
    ) -> dict:
        """Stream a successful response to storage, write the receipt, and return the :data:`RESPONSE_SCHEMA` record."""
        path = f"{self.folder}/{_url_to_file_name(url)}"
        receipt = {"file_url": url, "retried": retried, "status": status}
        if status == 200:
            with publish(path) as stream:
                receipt |= _write_with_checksum(body, stream.write)
        if status == 200 or self.keeps_refusals:
            with publish(f"{path}.json") as stream:
                stream.write(json.dumps(receipt).encode())
        return _attach_file_path(receipt, path)


def with_responses(
    df: DataFrame, get_responses: _RowFunction, drop: Sequence[str] = ()
) -> DataFrame:
    """Drop the ``drop`` columns and add the :data:`RESPONSE_SCHEMA` columns, calling ``get_responses`` per batch."""
    return _with_computed_columns(df, get_responses, RESPONSE_SCHEMA, drop)


def look_up_receipts(urls: DataFrame, stores: Sequence[DownloadStore]) -> DataFrame:
    """Add the first receipt found in ``stores`` to each ``file_url``. The status is null if there is none."""

    def find_receipts(rows: list[dict]) -> Iterator[dict]:
        for row in rows:
            yield next(
                filter(None, (store.receipt(row["file_url"]) for store in stores)), {}
            )

    return checkpoint(with_responses(repartition_by_cores(urls), find_receipts))


def delete_downloads(urls: DataFrame, folder: OwnedFolder) -> None:
    """Delete the downloaded file and receipt for each ``file_url`` from a folder owned by this run."""

    def delete_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in map(_url_to_file_name, batch["file_url"].to_pylist()):
                folder.remove(f"{name}.json")
                folder.remove(name)
            yield batch

    repartition_by_cores(urls.select("file_url")).mapInArrow(
        delete_files, "file_url string"
    ).count()


def with_checksums(files: DataFrame) -> DataFrame:
    """Read each row's ``file`` in full and add its ``size`` and ``md5``. Both are null when ``file`` is null."""

    def compute_checksums(rows: list[dict]) -> Iterator[dict]:
        for row in rows:
            if row["file"] is None:
                yield {}
                continue
            with open_file(row["file"], buffer_bytes=1 << 14) as stream:
                yield _write_with_checksum(iter(lambda: stream.read(CHUNK_BYTES), b""))

    return _with_computed_columns(
        repartition_by_cores(files),
        compute_checksums,
        pa.schema(map(RESPONSE_SCHEMA.field, ["size", "md5"])),
    )


def _url_to_file_name(url: str) -> str:
    """Map a URL to a relative path, hashed for uniqueness and sanitized to prevent path traversal."""
    digest = hashlib.sha256(url.encode()).hexdigest()
    return f"{digest[:2]}/{digest[2:32]}_{re.sub('[^A-Za-z0-9._-]', '_', url.rpartition('/')[2])[-100:]}"


def _attach_file_path(receipt: dict, path: str) -> dict:
    return receipt | {"file": path} if receipt["status"] == 200 else receipt


def _write_with_checksum(
    chunks: Iterable[bytes], write: Callable[[bytes], object] | None = None
) -> dict:
    digest = hashlib.md5(usedforsecurity=False)
    size = 0
    for chunk in chunks:
        digest.update(chunk)
        size += len(chunk)
        if write:
            write(chunk)
    return {"size": size, "md5": digest.hexdigest()}


def _with_computed_columns(
    df: DataFrame,
    compute: _RowFunction,
    added_schema: pa.Schema,
    drop: Sequence[str] = (),
) -> DataFrame:
    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            retained = batch.drop_columns(drop)
            computed = pa.RecordBatch.from_pylist(
                list(compute(batch.to_pylist())), added_schema
            )
            yield pa.record_batch(
                retained.columns + computed.columns,
                retained.column_names + added_schema.names,
            )

    prefer_small_arrow_batches(df.sparkSession)
    return df.mapInArrow(
        append_columns,
        StructType([*df.drop(*drop).schema, *from_arrow_schema(added_schema)]),
    )
