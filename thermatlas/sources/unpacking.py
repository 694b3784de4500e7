"""Read zip archives in two passes: validate all of them, then read the members of the selected ones."""

import io
import sys
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, desc, expr, lit

from thermatlas.session import prefer_small_arrow_batches
from thermatlas.skew import (
    broadcast_if_small,
    core_count,
    top_n_per_group,
    has_too_few_splits,
    repartition_by_cores,
)
from thermatlas.sources.archives import IDENTITY_COLUMNS, SHARD_KEY, filter_finished
from thermatlas.sources.files import StorageError, is_unchanged, open_file, qualify_path
from thermatlas.sources.zip_tasks import (
    describe_members,
    extract_members,
    find_damage,
    member_texts,
)
from thermatlas.workspace import checkpoint

# Files larger than this are split across tasks, each reading the members that start in its slice.
SLICE_BYTES = 128 << 20
# Approximate size of the chunks of member text passed to the parser.
PIECE_BYTES = 4 << 20

REPLACED_MESSAGE = "Replaced or removed before it was read"

_ARROW_TYPES = {"string": pa.string(), "bigint": pa.int64()}


def check_archives(archives: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Eagerly verify all checksums. Returns each archive's identity columns and ``problem`` (null if readable).

    Also collects the statistics used to plan the second pass: ``csv_members``, their total ``text_bytes``, the
    text bytes in the ``largest_slice``, and the number of ``copies`` of the archive that the feed delivered.
    Columns listed in ``also`` are treated as additional identity columns.
    """
    columns = {"problem": "string", "csv_members": "bigint", "text_bytes": "bigint"}
    results = _read_slices(
        archives,
        [*IDENTITY_COLUMNS, *also, "_start"],
        columns,
        find_damage,
        (),
        {"problem": REPLACED_MESSAGE},
    )
    copies_sql = "count_if(_start = 0)"
    return checkpoint(
        results.groupBy(*IDENTITY_COLUMNS, *also).agg(
            expr("min(problem) AS problem"),
            expr(f"int(sum(csv_members) DIV {copies_sql}) AS csv_members"),
            expr(f"sum(text_bytes) DIV {copies_sql} AS text_bytes"),
            expr("max(text_bytes) AS largest_slice"),
            expr(f"{copies_sql} AS copies"),
        )
    )


def readable(validation_results: DataFrame) -> DataFrame:
    """Return the archives that passed validation."""
    return validation_results.filter("problem IS NULL")


def unreadable(validation_results: DataFrame) -> DataFrame:
    """Return the archives that failed validation, with the failure reason."""
    return validation_results.filter("problem IS NOT NULL").select(
        "archive_id", "file_name", "problem"
    )


def current(validation_results: DataFrame) -> DataFrame:
    """Return the readable archive with the highest version per year and shard, breaking ties by highest id."""
    return top_n_per_group(
        readable(filter_finished(validation_results)),
        SHARD_KEY,
        [desc("version"), desc("archive_id")],
    )


def unpack_archives(
    archives: DataFrame,
    selection: DataFrame,
    folder: str,
    keep: Sequence[str] = ("archive_id",),
    sub_folder: Column | str = "archive_id",
) -> DataFrame:
    """Extract the validated archives in ``selection`` under ``folder``, streaming members of any size to files.

    Each archive has its own ``sub_folder``. Returns ``member, size, md5`` and the output ``file`` of each member.
    If member names are duplicated, the last occurrence is kept.
    """
    columns = {"member": "string", "size": "bigint", "md5": "string", "file": "string"}
    target_dir = concat(
        lit(f"{qualify_path(archives.sparkSession, folder)}/"), sub_folder
    )
    selected = _select_archives(archives, selection)[0].withColumn(
        "_target", target_dir
    )
    return checkpoint(
        _read_slices(selected, keep, columns, extract_members, arguments=["_target"])
    )


def read_archive_lines(
    archives: DataFrame, selection: DataFrame, keep: Sequence[str] = ("archive_id",)
) -> DataFrame:
    """Read the CSV members of the validated archives in ``selection`` as ``member, line_no, line``.

    Nothing is extracted to disk. Lines from a member's last chunk also carry its ``size`` and ``md5``.
    An empty member produces one empty line, so that every member appears in the output.
    """
    columns = {
        "member": "string",
        "first_line": "bigint",
        "content": "string",
        "size": "bigint",
        "md5": "string",
    }
    selected, stats = _select_archives(archives, selection)
    chunks = _read_slices(
        selected, keep, columns, partial(member_texts, piece_bytes=PIECE_BYTES)
    )
    # Parsing costs far more than unzipping, so repartition if a skewed slice holds several cores' share of the text.
    if stats.archives and stats.largest_slice > 2 * max(
        stats.text_bytes / core_count(archives), PIECE_BYTES
    ):
        chunks = repartition_by_cores(chunks, *keep, "member", "first_line")
    return chunks.selectExpr(
        "*", r"posexplode(split(content, '\n')) AS (place, line)"
    ).selectExpr(
        *keep, "member", "first_line + place AS line_no", "line", "size", "md5"
    )


def list_members(
    archives: DataFrame, keep: Sequence[str] = ("archive_id",)
) -> DataFrame:
    """Return ``member, size, md5, line_ends, comment`` for every member. The archives must be valid."""
    columns = {
        "member": "string",
        "size": "bigint",
        "md5": "string",
        "line_ends": "bigint",
        "comment": "string",
    }
    return _read_slices(archives, keep, columns, describe_members)


def _select_archives(
    archives: DataFrame, selection: DataFrame
) -> tuple[DataFrame, Row]:
    """Return the archives in ``selection``, deduplicated by id, along with their workload statistics.

    Archive bytes are shuffled only if there are too many ids to broadcast, an archive is duplicated, or the
    table has too few splits for the cluster.
    """
    stats = selection.selectExpr(
        "count(*) AS archives",
        "max(copies) AS copies",
        "sum(text_bytes) AS text_bytes",
        "max(largest_slice) AS largest_slice",
    ).first()
    selected = archives.join(
        broadcast_if_small(selection.select("archive_id"), stats.archives),
        "archive_id",
        "semi",
    )
    if _has_inline_content(archives) and has_too_few_splits(archives):
        selected = repartition_by_cores(selected, "archive_id")
    if stats.archives and stats.copies > 1:
        selected = selected.dropDuplicates(["archive_id"])
    return selected, stats


def _has_inline_content(archives: DataFrame) -> bool:
    return "content" in archives.columns


def _split_into_slices(archives: DataFrame) -> DataFrame:
    """Return one row per slice to read, with the byte range in which its members start."""
    if _has_inline_content(archives):
        return archives.selectExpr(
            "*", "content AS _source", "0L AS _start", f"{sys.maxsize}L AS _stop"
        )
    stop_sql = f"if(_start + {SLICE_BYTES} < archive_bytes, _start + {SLICE_BYTES}, {sys.maxsize}L)"
    # These rows are tiny but expensive to process, so derive the partition count from the total file size.
    total_bytes = archives.agg(F.sum("archive_bytes")).first()[0] or 0
    num_partitions = max(total_bytes // (4 * SLICE_BYTES), core_count(archives))
    return (
        archives.selectExpr(
            "*",
            f"explode(sequence(0L, greatest(archive_bytes - 1, 0), {SLICE_BYTES}L)) AS _start",
        )
        .selectExpr(
            "*",
            "struct(path, archive_bytes, modified_ns) AS _source",
            f"{stop_sql} AS _stop",
        )
        .repartition(num_partitions)
    )


def _read_slices(
    archives: DataFrame,
    keep: Sequence[str],
    columns: dict[str, str],
    read_fn: Callable[..., Iterator[dict]],
    arguments: Sequence[str] = (),
    fallback_row: dict | None = None,
) -> DataFrame:
    """Apply ``read_fn(stream, span, *arguments)`` to every slice and return its rows with the ``keep`` columns.

    A file that has changed since it was listed produces ``fallback_row``, or fails the job if none is given.
    """
    row_schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in columns.items()]
    )
    keep, input_columns, batch_bytes = (
        list(keep),
        ["_source", "_start", "_stop", *arguments],
        PIECE_BYTES,
    )

    def build_batch(
        batch: pa.RecordBatch, source_indices: list[int], rows: list[dict]
    ) -> pa.RecordBatch:
        passthrough = batch.select(keep).take(pa.array(source_indices, pa.int64()))
        return pa.record_batch(
            passthrough.columns + pa.RecordBatch.from_pylist(rows, row_schema).columns,
            keep + row_schema.names,
        )

    def read_slice(
        source: bytes | dict, start: int, stop: int, *args: object
    ) -> Iterator[dict]:
        if isinstance(source, bytes):
            yield from read_fn(io.BytesIO(source), range(start, stop), *args)
        elif is_unchanged(*source.values()):
            with open_file(source["path"]) as stream:
                yield from read_fn(stream, range(start, stop), *args)
        elif fallback_row:
            yield fallback_row
        else:
            raise StorageError(
                f"{source['path']} changed while it was being read; run the job again"
            )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            source_indices, rows, buffered_bytes = [], [], 0
            for index in range(len(batch)):
                for row in read_slice(
                    *(batch[name][index].as_py() for name in input_columns)
                ):
                    source_indices.append(index)
                    rows.append(row)
                    buffered_bytes += len(row.get("content", "")) + 256
                    if buffered_bytes >= batch_bytes:
                        yield build_batch(batch, source_indices, rows)
                        source_indices, rows, buffered_bytes = [], [], 0
            if rows:
                yield build_batch(batch, source_indices, rows)

    prefer_small_arrow_batches(archives.sparkSession)
    slices = _split_into_slices(archives).select(
        *dict.fromkeys([*keep, *input_columns])
    )
    dtypes = dict(slices.dtypes) | columns
    schema = ", ".join(f"{name} {dtypes[name]}" for name in (*keep, *columns))
    return slices.mapInArrow(read_partition, schema)
