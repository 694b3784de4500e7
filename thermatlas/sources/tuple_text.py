"""Read and write series as text, one Python tuple per line.

Monthly means look like ``('40.0', '-75.0', [[20.0, 6.0], [50.0, nan]])``, and a location's raw readings like
``('40.0', '-75.0', [['12'], [''], ['13s']])``.
"""

import hashlib
import re
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    format_string,
    from_json,
    lit,
    raise_error,
    regexp_extract,
    replace,
    spark_partition_id,
    split,
    transform,
    when,
)

from thermatlas.schema import LOCATION, YEAR_LOCATION
from thermatlas.skew import repartition_by_cores
from thermatlas.sources.files import open_file, publish
from thermatlas.sources.listing import list_files
from thermatlas.sources.results import get_current_run, new_run
from thermatlas.sources.staging import copy_staged, stage_in_order
from thermatlas.workspace import create_scratch_folder

SHARD_BYTES = 128 << 20
# Lines longer than this are read in chunks.
READ_BYTES = 4 << 20

# Characters that must be escaped inside quotes, in addition to the backslash itself.
_ESCAPES = {"'": r"\'", "\n": r"\n", "\r": r"\r"}
_QUOTED_PATTERN = r"'((?:[^'\\]++|\\.)*+)'"
_LINE_PATTERN = rf"(?s)\A\({_QUOTED_PATTERN}, {_QUOTED_PATTERN}, (\[.*\])\)\z"
_LINE_PREFIX_PATTERN = re.compile(
    rf"(?s)\({_QUOTED_PATTERN}, {_QUOTED_PATTERN}, ".encode()
)
_SEPARATOR = ", "


@dataclass(frozen=True)
class ShardLayout:
    """Output layout: shard files under ``folder``, named by formatting ``pattern`` with the year and shard number.

    ``at_least`` is the minimum shard count. Every shard file is written for each year in ``years``, even if empty.
    """

    folder: str
    pattern: str = "year=%d/part-%05d.txt"
    years: Collection[int] = ()
    at_least: int = 1


def _escape(text: str) -> Column:
    escaped = replace(coalesce(text, lit("")), lit("\\"), lit("\\\\"))
    for char, escape_sequence in _ESCAPES.items():
        escaped = replace(escaped, lit(char), lit(escape_sequence))
    return escaped


def _unescape(text: Column) -> Column:
    def unescape_segment(segment: Column) -> Column:
        for char, escape_sequence in _ESCAPES.items():
            segment = replace(segment, lit(escape_sequence), lit(char))
        return segment

    # Split on escaped backslashes first so they cannot form an escape sequence with the next character.
    return array_join(transform(split(text, r"\\\\"), unescape_segment), "\\")


def _format_means_sql(measures: Sequence[str]) -> str:
    return f"'[' || array_join(array({', '.join(f'string({measure})' for measure in measures)}), ', ', 'nan') || ']'"


def write_tuple_text(series: DataFrame, measures: Sequence[str], folder: str) -> None:
    """Write monthly series as sharded text partitioned by year, replacing the previous output."""
    months_sql = f"transform(months, m -> {_format_means_sql([f'm.{measure}' for measure in measures])})"
    line = format_string(
        "('%s', '%s', [%s])",
        _escape("lat"),
        _escape("lon"),
        expr(f"array_join({months_sql}, ', ')"),
    )
    with new_run(series.sparkSession, folder) as run_dir:
        series.select(line.alias("value"), "year").write.partitionBy("year").text(
            run_dir
        )


def read_tuple_text(
    spark: SparkSession, measures: Sequence[str], folder: str
) -> DataFrame:
    """Read saved text as ``year, lat, lon, seq`` and one double per measure. Fails on a malformed line."""
    lines = spark.read.text(get_current_run(spark, folder))
    year_sql = "int(year)" if "year" in lines.columns else "int(NULL)"
    return parse_mean_lines(lines.selectExpr(f"{year_sql} AS year", "value"), measures)


def parse_mean_lines(lines: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Like :func:`read_tuple_text`, but for a DataFrame with ``year`` and the line text in ``value``."""
    lat, lon, months_text = (
        regexp_extract("value", _LINE_PATTERN, group) for group in (1, 2, 3)
    )
    parse_error = raise_error(concat(lit("Not a series line: "), "value"))
    months_json = when(months_text == "", parse_error).otherwise(
        replace(months_text, lit("nan"), lit("null"))
    )
    records = lines.select(
        "year",
        _unescape(lat).alias("lat"),
        _unescape(lon).alias("lon"),
        from_json(months_json, "array<array<double>>", {"mode": "FAILFAST"}).alias(
            "months"
        ),
    )
    mean_exprs = [
        f"get(means, {index}) AS {measure}" for index, measure in enumerate(measures)
    ]
    return records.selectExpr("*", "posexplode(months) AS (place, means)").selectExpr(
        "year", "lat", "lon", "place + 1 AS seq", *mean_exprs
    )


def write_reading_tuples(
    readings: DataFrame, measures: Sequence[str], folder: str
) -> None:
    """Write one line per year and location to ``year=Y/part-N.txt``, with raw cells sorted by time, then by value.

    Nulls are treated as empty strings. Line length is unbounded, because many tasks stage the parts of a line and
    none holds all of it in memory.
    """
    with new_run(readings.sparkSession, folder) as run_dir:
        write_reading_lines(readings, measures, ShardLayout(run_dir))


def write_reading_lines(
    readings: DataFrame, measures: Sequence[str], shards: ShardLayout
) -> None:
    """Write readings to the given shards in the :func:`write_reading_tuples` format."""
    item = concat(lit("['"), concat_ws("', '", *map(_escape, measures)), lit("']"))
    filled = readings.fillna("", [*LOCATION, *measures]).withColumn(
        "task", spark_partition_id()
    )
    _write_lines(filled, item, ["ts", *measures, "task"], shards)


def write_mean_lines(
    monthly_means: DataFrame, measures: Sequence[str], shards: ShardLayout
) -> None:
    """Write means (one row per location and month) to the given shards in the :func:`write_tuple_text` format."""
    _write_lines(monthly_means, expr(_format_means_sql(measures)), ["month"], shards)


def _write_lines(
    rows: DataFrame, item: Column, order: Sequence[str], shards: ShardLayout
) -> None:
    """Write one line per year and location, listing each row's ``item`` sorted by ``order``."""
    spark, folder = rows.sparkSession, shards.folder

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, runs in groupby(
            (run for batch in batches for run in batch.to_pylist()), itemgetter("file")
        ):
            with publish(f"{folder}/{name}") as stream:
                for prefix, parts in groupby(
                    filter(itemgetter("staged"), runs), itemgetter("head")
                ):
                    first_ref = next(parts)["staged"]
                    first_ref["start"] += len(_SEPARATOR)
                    stream.write(prefix.encode())
                    copy_staged(
                        chain([first_ref], map(itemgetter("staged"), parts)), stream
                    )
                    stream.write(b"])\n")
            yield pa.record_batch({"file": [name]})

    with create_scratch_folder(spark, "staged") as staging_dir:
        items = rows.select(
            *YEAR_LOCATION, *order, concat(lit(_SEPARATOR), item).alias("content")
        )
        runs = stage_in_order(items, YEAR_LOCATION, order, staging_dir)
        total_bytes = runs.selectExpr("sum(staged.stop - staged.start)").first()[0] or 0
        num_shards = max(total_bytes // SHARD_BYTES + 1, shards.at_least)
        years = explode(lit(list(shards.years)).cast("array<int>")).alias("year")
        required_shards = spark.range(num_shards, numPartitions=1).select(
            col("id").alias("shard"), years
        )
        sharded_runs = runs.selectExpr(
            "*", f"pmod(xxhash64(lat, lon), {num_shards}) AS shard"
        )
        file_parts = sharded_runs.unionByName(
            required_shards, allowMissingColumns=True
        ).select(
            format_string(shards.pattern, "year", "shard").alias("file"),
            format_string("('%s', '%s', [", _escape("lat"), _escape("lon")).alias(
                "head"
            ),
            "run",
            "staged",
        )
        sorted_parts = repartition_by_cores(file_parts, "file").sortWithinPartitions(
            "file", "head", "run"
        )
        sorted_parts.mapInArrow(write_partition, "file string").count()


def describe_reading_tuples(
    spark: SparkSession, measures: Sequence[str], folder: str
) -> DataFrame:
    """Compute ``year, lat, lon, readings, size, md5`` from the text of each saved line. Fails on a malformed line."""
    files = list_files(spark, get_current_run(spark, folder), recursive=True).filter(
        "file_name LIKE 'part-%.txt'"
    )
    year_sql = "int(regexp_extract(path, 'year=([0-9]+)/[^/]+$')) AS year"
    return describe_reading_lines(files.selectExpr("path", year_sql), measures)


def describe_reading_lines(files: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Like :func:`describe_reading_tuples`, but for a DataFrame with each file's ``path`` and ``year``."""

    def describe_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for file in (file for batch in batches for file in batch.to_pylist()):
            with open_file(file.pop("path")) as stream:
                records = (
                    file | stats
                    for stats in iter(partial(_describe_line, stream), None)
                )
                while batch_records := list(islice(records, 1000)):
                    yield pa.RecordBatch.from_pylist(batch_records)

    schema = (
        "year bigint, lat string, lon string, cells bigint, size bigint, md5 string"
    )
    line_stats = repartition_by_cores(files.select("path", "year")).mapInArrow(
        describe_partition, schema
    )
    year = expr("int(year) AS year")
    location = (_unescape(col(name)).alias(name) for name in LOCATION)
    return line_stats.select(
        year, *location, expr(f"cells DIV {len(measures)} AS readings"), "size", "md5"
    )


def _describe_line(stream: BinaryIO) -> dict | None:
    digest = hashlib.md5(usedforsecurity=False)
    size = 0
    quote_count = 0
    prefix = b""
    prefix_match = None
    chunk = b""
    while not chunk.endswith(b"\n") and (chunk := stream.readline(READ_BYTES)):
        # An escape sequence must not be split across chunks.
        if (len(chunk) - len(chunk.rstrip(b"\\"))) % 2:
            chunk += stream.read(1)
        if not prefix_match:
            prefix += chunk
            prefix_match = _LINE_PREFIX_PATTERN.match(prefix)
        digest.update(chunk.removesuffix(b"\n"))
        size += len(chunk)
        quote_count += re.sub(rb"\\.", b"", chunk).count(b"'")
    if not size:
        return None
    if not prefix_match or quote_count % 2 or not chunk.endswith(b"\n"):
        raise ValueError(f"Not a series line: {prefix[:100]!r}")
    location = {"lat": prefix_match[1].decode(), "lon": prefix_match[2].decode()}
    return location | {
        "cells": quote_count // 2 - 2,
        "size": size - 1,
        "md5": digest.hexdigest(),
    }
