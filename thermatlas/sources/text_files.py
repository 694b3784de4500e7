"""Read a folder of station files as numbered lines using Spark's text source.

A typical file is read as a single row, so its lines are numbered in the reading task, in one pass and without a
shuffle. A larger file is read in splits by many tasks, and line numbers are derived from per-split line counts.
Only the files that Spark treats as hidden are read in Python.
"""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    substr,
)

from thermatlas.skew import broadcast_if_small, repartition_by_cores
from thermatlas.sources.files import escape_glob, open_file, qualify_path
from thermatlas.sources.listing import list_files
from thermatlas.workspace import checkpoint

# Files up to this size are read as a single row.
WHOLE_FILE_BYTES = 32 << 20
# Approximate chunk size for reading hidden files.
PIECE_BYTES = 4 << 20

# Spark skips files and folders that start with a dot, or with "_" unless they contain "=", as well as in-progress
# copies. It does descend into folders named like Parquet summary files. Hadoop cannot open a name with a colon.
_HIDDEN_PATH_PATTERN = r"/\.|/_(?![^/]*=|(common_)?metadata[^/]*/)|\._COPYING_/|:[^/]*$"


def scan_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all ``*.csv`` files under a folder as ``file_id, file_path, delivered_at, line_no, line``.

    ``file_id`` is a hash of the path, and ``delivered_at`` is the file's modification time at millisecond precision.
    Lines end in LF or CRLF, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    folder = qualify_path(spark, folder).rstrip("/")
    files = list_files(spark, folder, recursive=True).filter(
        "endswith(file_name, '.csv') AND size > 0"
    )
    is_hidden = substr("path", lit(len(folder) + 1)).rlike(_HIDDEN_PATH_PATTERN)
    is_large = ~is_hidden & (col("size") > WHOLE_FILE_BYTES)
    hidden_count, large_count = files.agg(
        count_if(is_hidden), count_if(is_large)
    ).first()

    scans = [_scan_whole_files(_read_text_source(spark, folder, wholetext=True))]
    if large_count:
        scans.append(_scan_split_files(_read_text_source(spark, folder, lineSep="\n")))
    if hidden_count:
        scans.append(_scan_hidden_files(files.filter(is_hidden)))
    lines = reduce(DataFrame.union, scans)
    return lines.selectExpr("xxhash64(file_path) AS file_id", *lines.columns)


def decode_lines(content: bytes) -> str:
    """Decode complete lines from a station file or zip member into LF-separated text."""
    return content.decode("utf-8", "replace").replace("\r\n", "\n").removesuffix("\n")


def _read_text_source(spark: SparkSession, folder: str, **options: object) -> DataFrame:
    source = spark.read.text(
        escape_glob(folder), pathGlobFilter="*.csv", recursiveFileLookup=True, **options
    )
    return source.filter("NOT contains(_metadata.file_name, ':')").selectExpr(
        "value",
        "_metadata.file_path AS uri",
        "_metadata.file_modification_time AS delivered_at",
        "_metadata.file_size AS size",
        "_metadata.file_block_start AS start",
    )


def _with_file_path(rows: DataFrame) -> DataFrame:
    path_sql = "url_decode(replace(uri, '+', '%2B'))"
    return rows.selectExpr(
        "*", f"regexp_replace({path_sql}, '^file:/+', 'file:/') AS file_path"
    )


def _scan_whole_files(source: DataFrame) -> DataFrame:
    files = _with_file_path(source.filter(f"size BETWEEN 1 AND {WHOLE_FILE_BYTES}"))
    text_sql = r"replace(make_valid_utf8(value), '\r\n', '\n')"
    line_arrays = files.selectExpr("*", rf"split({text_sql}, '\n') AS pieces")
    lines_sql = r"slice(pieces, 1, size(pieces) - int(endswith(value, '\n')))"
    exploded = line_arrays.selectExpr(
        "file_path", "delivered_at", f"posexplode({lines_sql}) AS (place, line)"
    )
    return exploded.selectExpr(
        "file_path", "delivered_at", "place + 1L AS line_no", "line"
    )


def _scan_split_files(source: DataFrame) -> DataFrame:
    """Number the lines of large files that are read in splits.

    The lines are checkpointed so that counting and numbering see the same splits and the files are read only once.
    """
    raw_lines = source.filter(f"size > {WHOLE_FILE_BYTES}")
    lines = checkpoint(
        _with_file_path(raw_lines)
        .drop("uri")
        .withColumn("id", monotonically_increasing_id())
    )
    split_stats = lines.groupBy("file_path", "size", "start").agg(
        expr("min(id) AS first_id"),
        expr("count(*) AS lines"),
        expr("sum(octet_length(value) + 1) AS bytes"),
    )
    # The reader silently drops a byte order mark (BOM) and does not report whether the last line ends in LF. Infer
    # both from the file size minus the total line bytes: a BOM adds three, and a missing final LF subtracts one.
    file_window = "OVER (PARTITION BY file_path)"
    offsets = split_stats.selectExpr(
        "file_path",
        "start",
        "sum(lines) OVER (PARTITION BY file_path ORDER BY start) - lines + 1 - first_id AS shift",
        f"size - sum(bytes) {file_window} > 0 AS has_mark",
        f"if(size - sum(bytes) {file_window} IN (-1, 2), sum(lines) {file_window}, 0) AS unended_line",
    )
    strip_cr_sql = r"if(id + shift != unended_line AND endswith(text, '\r'), left(text, length(text) - 1), text)"
    line_sql = (
        f"if(has_mark AND id + shift = 1, '\ufeff', '') || {strip_cr_sql} AS line"
    )
    return (
        lines.join(broadcast_if_small(checkpoint(offsets)), ["file_path", "start"])
        .withColumn("text", make_valid_utf8("value"))
        .selectExpr("file_path", "delivered_at", "id + shift AS line_no", line_sql)
    )


def _scan_hidden_files(files: DataFrame) -> DataFrame:
    chunk_bytes = PIECE_BYTES

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (
            batch.slice(index, 1) for batch in batches for index in range(len(batch))
        ):
            with open_file(file["file_path"][0].as_py()) as stream:
                first_line = 1
                while content := stream.read(chunk_bytes) + stream.readline():
                    yield file.append_column("first_line", [first_line]).append_column(
                        "text", [decode_lines(content)]
                    )
                    first_line += content.count(b"\n")

    paths = repartition_by_cores(
        files.selectExpr(
            "regexp_replace(path, '^file:/+', 'file:/') AS file_path", "modified_ns"
        )
    )
    chunks = paths.mapInArrow(
        read_partition,
        "file_path string, modified_ns bigint, first_line bigint, text string",
    )
    lines = chunks.selectExpr("*", r"posexplode(split(text, '\n')) AS (place, line)")
    delivered_at_sql = "timestamp_millis(modified_ns DIV 1000000) AS delivered_at"
    return lines.selectExpr(
        "file_path", delivered_at_sql, "first_line + place AS line_no", "line"
    )
