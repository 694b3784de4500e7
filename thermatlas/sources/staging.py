"""Assemble files that are too large for a single row from parts produced by many tasks.

Tasks append their rows' bytes to staging files in a scratch folder. Only the small rows that reference those
files are then shuffled and sorted, and the task that writes an output file only copies bytes. Sorted text is
compressed when staged, so it uses a fraction of the space of the final output files.
"""

import struct
import uuid
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, spark_partition_id
from pyspark.sql.pandas.types import from_arrow_type

from thermatlas.session import prefer_small_arrow_batches
from thermatlas.sources.files import create_file, open_file
from thermatlas.workspace import checkpoint

_COPY_BYTES = 4 << 20
_CODEC = "zstd"
# Header of a compressed block: compressed size, then uncompressed size.
_BLOCK_HEADER_FORMAT = "<QQ"


def staged_file_ref(file_col: str = "file", size_col: str = "size") -> Column:
    """Build a ``staged`` reference to an entire existing file, such as a downloaded response body."""
    return expr(
        f"struct({file_col} AS file, 0L AS start, {size_col} AS stop) AS staged"
    )


def stage_content(df: DataFrame, folder: str) -> DataFrame:
    """Eagerly write each row's ``content`` to a scratch folder and replace it with a ``staged`` reference."""
    return checkpoint(_append_to_staging_files(df, folder))


def stage_in_order(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], folder: str
) -> DataFrame:
    """Sort and stage the ``content`` of each group of rows, spreading large groups across tasks.

    Returns the keys, ``run`` and ``staged``. A group's content is the concatenation of its runs, ordered by ``run``.
    ``start`` and ``stop`` are uncompressed byte offsets, and callers may narrow the range. The compressed blocks
    that cover it begin at file offset ``blocks_at``, which corresponds to the uncompressed offset ``blocks_start``.
    """
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    blocks = _write_compressed_blocks(
        sorted_df.select(*keys, spark_partition_id().alias("run"), "content"), folder
    )
    aggs = "min(file) AS file, min(start) AS start, max(stop) AS stop, min(blocks_at) AS blocks_at"
    return checkpoint(
        blocks.groupBy(*keys, "run").agg(
            expr(f"struct({aggs}, min(start) AS blocks_start) AS staged")
        )
    )


def copy_staged(parts: Iterable[dict], target: BinaryIO) -> None:
    """Copy the byte ranges referenced by ``staged`` values to ``target``. Runs inside a task."""
    for path, ranges in groupby(filter(None, parts), itemgetter("file")):
        with open_file(path, buffer_bytes=1 << 14) as source:
            for part in ranges:
                for chunk in (
                    _read_decompressed_blocks
                    if "blocks_at" in part
                    else _read_raw_chunks
                )(source, part):
                    target.write(chunk)


def _read_raw_chunks(source: BinaryIO, part: dict) -> Iterator[bytes]:
    source.seek(part["start"])
    for offset in range(part["start"], part["stop"], _COPY_BYTES):
        yield source.read(min(_COPY_BYTES, part["stop"] - offset))


def _read_decompressed_blocks(source: BinaryIO, part: dict) -> Iterator[bytes]:
    source.seek(part["blocks_at"])
    offset = part["blocks_start"]
    while offset < part["stop"]:
        compressed_size, size = struct.unpack(
            _BLOCK_HEADER_FORMAT, source.read(struct.calcsize(_BLOCK_HEADER_FORMAT))
        )
        data = pa.decompress(source.read(compressed_size), size, _CODEC, asbytes=True)
        yield data[max(part["start"] - offset, 0) : part["stop"] - offset]
        offset += size


def _concat_content(content: pa.Array) -> pa.Buffer:
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(content)], content),
        pa.scalar(b"", content.type),
    )
    return joined[0].as_buffer()


def _cast_content_to_binary(df: DataFrame) -> DataFrame:
    prefer_small_arrow_batches(df.sparkSession)
    return df.withColumn("content", expr("coalesce(binary(content), X'')"))


def _write_compressed_blocks(df: DataFrame, folder: str) -> DataFrame:
    """Write consecutive rows of a batch that differ only in ``content`` as one block. Returns one row per block."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, offset = f"{folder}/{uuid.uuid4().hex}", 0
        with create_file(path) as stream:
            for batch in filter(len, batches):
                keys, refs = batch.drop_columns("content"), []
                codes = [
                    key.dictionary_encode(null_encoding="encode").indices.to_numpy()
                    for key in keys.columns
                ]
                group_starts = np.flatnonzero(np.diff(codes, prepend=-1).any(axis=0))
                for start, end in pairwise([*group_starts, len(batch)]):
                    data = _concat_content(batch["content"][start:end])
                    refs.append(
                        {
                            "file": path,
                            "start": offset,
                            "stop": offset + len(data),
                            "blocks_at": stream.tell(),
                        }
                    )
                    if len(data):
                        block = pa.compress(data, _CODEC, asbytes=True)
                        stream.write(
                            struct.pack(_BLOCK_HEADER_FORMAT, len(block), len(data))
                            + block
                        )
                        offset += len(data)
                yield keys.take(group_starts).append_column(
                    "place", pa.array(refs, ref_type)
                )

    ref_type = pa.struct(
        {
            "file": pa.string(),
            "start": pa.int64(),
            "stop": pa.int64(),
            "blocks_at": pa.int64(),
        }
    )
    schema = (
        df.drop("content")
        .withColumn("place", lit(None).cast(from_arrow_type(ref_type)))
        .schema
    )
    return (
        _cast_content_to_binary(df)
        .mapInArrow(write_partition, schema)
        .select("*", "place.*")
        .drop("place")
    )


def _append_to_staging_files(df: DataFrame, folder: str) -> DataFrame:
    """Write ``content`` to one staging file per task attempt, so a retry cannot invalidate existing references."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = f"{folder}/{uuid.uuid4().hex}"
        with create_file(path) as stream:
            for batch in batches:
                content = batch["content"]
                sizes = pc.binary_length(content).cast(pa.int64())
                stops = pc.cumulative_sum(sizes, start=stream.tell())
                stream.write(_concat_content(content))
                refs = {
                    "file": pa.repeat(path, len(batch)),
                    "start": pc.subtract(stops, sizes),
                    "stop": stops,
                }
                yield batch.drop_columns("content").append_column(
                    "staged", pa.record_batch(refs).to_struct_array()
                )

    ref_sql = (
        "cast(NULL AS struct<file: string, start: bigint, stop: bigint>) AS staged"
    )
    return _cast_content_to_binary(df).mapInArrow(
        write_partition, df.drop("content").selectExpr("*", ref_sql).schema
    )
