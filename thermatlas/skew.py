"""Joins and per-group operations that tolerate data skew."""

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lag, lit, row_number

from thermatlas.workspace import checkpoint

# Broadcast limits for a narrow DataFrame: maximum row count, and maximum bytes in variable-width columns.
BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES = 64 << 20
# Number of salt buckets per group when the group size is unknown.
NUM_SALTS = 256
# Target number of narrow rows per sort or aggregation task.
TASK_ROWS = 1_000_000


def fits_broadcast(count: int, text_bytes: int = 0) -> bool:
    """Return whether the row count and text size are within the broadcast limits."""
    return count <= BROADCAST_ROWS and text_bytes <= BROADCAST_BYTES


def broadcast_if_small(
    rows: DataFrame, count: int | None = None, text_bytes: int = 0
) -> DataFrame:
    """Hint a broadcast join for checkpointed rows within the broadcast limits, and a sort-merge join otherwise.

    The size is measured eagerly, unless the caller passes upper bounds as ``count`` and ``text_bytes``.
    """
    if count is None:
        count, text_bytes = measure_size(rows)
    return rows.hint("broadcast" if fits_broadcast(count, text_bytes) else "merge")


def measure_size(rows: DataFrame) -> tuple[int, int]:
    """Return the row count and the total bytes of the variable-width columns when cast to strings."""
    variable_width_cols = [
        name
        for name, dtype in rows.dtypes
        if re.search("string|binary|array|map", dtype)
    ]
    size_exprs = (
        f"coalesce(sum(octet_length(string(`{name}`))), 0)"
        for name in variable_width_cols
    )
    count, *text_bytes = rows.selectExpr("count(*)", *size_exprs).first()
    return count, sum(text_bytes)


def bloom_filter_rows(
    rows: DataFrame, build_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose keys occur in ``build_df``, plus some false positives, without shuffling ``rows``.

    The Bloom filter uses at most ``BROADCAST_ROWS`` 64-bit words, regardless of the number or length of the keys.
    """
    return split_by_bloom_filter(rows, build_df, keys)[0]


def split_by_bloom_filter(
    rows: DataFrame, build_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches (see :func:`bloom_filter_rows`) and definite non-matches."""
    key_hash = f"xxhash64({', '.join(keys)})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftrightunsigned({key_hash}, {shift}) & 63))"
        for shift in (46, 52, 58)
    )
    hash_exprs = f"pmod({key_hash}, {BROADCAST_ROWS}) AS _word", f"{bitmask} AS _bits"
    bloom_filter = (
        build_df.selectExpr(*hash_exprs)
        .groupBy("_word")
        .agg(F.expr("bit_or(_bits) AS _set"))
    )
    probed = rows.selectExpr("*", *hash_exprs).join(
        broadcast(bloom_filter), "_word", "left"
    )
    candidates = probed.filter("_bits & _set = _bits")
    unmatched = probed.filter("_set IS NULL OR _bits & _set != _bits")
    return candidates.drop("_word", "_bits", "_set"), unmatched.drop(
        "_word", "_bits", "_set"
    )


def core_count(rows: DataFrame) -> int:
    """Return the cluster's default parallelism, used as its number of concurrent tasks."""
    return rows.sparkSession.sparkContext.defaultParallelism


def repartition_by_cores(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition to one partition per core, for steps that are expensive relative to their input size."""
    return rows.repartition(core_count(rows), *keys)


def in_bounded_tasks(rows: DataFrame, count: int, *keys: str) -> DataFrame:
    """Repartition by ``keys``, targeting ``TASK_ROWS`` rows per task. ``count`` is an upper bound on the row count.

    Spark sizes tasks by compressed bytes and caps their number at the session's shuffle partition count. By default,
    a single task can therefore receive many millions of rows if they compress well.
    """
    if count <= TASK_ROWS:
        return rows.repartition(*keys)
    return rows.repartition(max(core_count(rows), math.ceil(count / TASK_ROWS)), *keys)


def has_too_few_splits(scan: DataFrame) -> bool:
    """Return whether a scan has too few splits to use half of the cores, as is common with highly compressed text."""
    return 2 * scan.rdd.getNumPartitions() < core_count(scan)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on shared key columns using null-safe equality. The output key columns come from the left side."""
    aliases = {key: f"_right_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    count: int = 1,
    rank: str | None = None,
) -> DataFrame:
    """Return the first ``count`` rows of each group, with a 1-based row number in the column ``rank`` if given.

    Spark also applies the limit before the shuffle, so each task shuffles at most ``count`` rows per group.
    """
    ranked = rows.withColumn(
        rank or "_rank", row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(f"{rank or '_rank'} <= {count}").drop("_rank")


def find_skewed_keys(
    rows: DataFrame, keys: Sequence[str], threshold: int
) -> DataFrame | None:
    """Return the keys with more than ``threshold`` rows, with ``group_rows`` and a join hint, or None if none exist."""
    group_sizes = rows.groupBy(*keys).agg(F.expr("count(*) AS group_rows"))
    skewed_keys = checkpoint(group_sizes.filter(f"group_rows > {threshold}"))
    return None if skewed_keys.isEmpty() else broadcast_if_small(skewed_keys)


def split_crowded(
    rows: DataFrame,
    probe_df: DataFrame,
    keys: Sequence[str],
    threshold: int,
    salt_col: str,
    at_most: float = math.inf,
) -> tuple[DataFrame, DataFrame]:
    """Salt the skewed keys of distinct ``rows``, and replicate the matching ``probe_df`` rows to every salt bucket.

    Buckets hold about ``threshold`` rows, and both outputs get the bucket number in ``salt_col``. ``at_most`` is an
    upper bound on the rows per key; skew detection is skipped if it does not exceed ``threshold``.
    """
    skewed_keys = (
        find_skewed_keys(rows, keys, threshold) if at_most > threshold else None
    )
    if skewed_keys is None:
        return rows.withColumn(salt_col, lit(0)), probe_df.withColumn(salt_col, lit(0))
    num_salts = f"coalesce(ceil(group_rows / {threshold}), 1)"
    row_salt = F.expr(f"pmod(xxhash64({', '.join(rows.columns)}), {num_salts})")
    all_salts = F.expr(f"explode(sequence(0L, {num_salts} - 1))")
    return (
        rows.join(skewed_keys, list(keys), "left")
        .withColumn(salt_col, row_salt)
        .drop("group_rows"),
        probe_df.join(skewed_keys, list(keys), "left")
        .withColumn(salt_col, all_salts)
        .drop("group_rows"),
    )


def salted_join(
    probe_df: DataFrame,
    rows: DataFrame,
    keys: Sequence[str],
    threshold: int,
    at_most: float = math.inf,
) -> DataFrame:
    """Inner join ``probe_df`` to ``rows``, salting the skewed keys of ``rows`` with :func:`split_crowded`."""
    rows, probe_df = split_crowded(rows, probe_df, keys, threshold, "_salt", at_most)
    # Force a sort-merge join: Spark's size estimates ignore exploded rows and could trigger an oversized broadcast.
    return probe_df.hint("merge").join(rows, [*keys, "_salt"]).drop("_salt")


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    **totals: tuple[str, str],
) -> DataFrame:
    """Add group aggregates to each row, like a window function but without shuffling a whole group to one task.

    Each aggregate is ``name=(function, SQL expression)``, where the function is ``sum``, ``min`` or ``max``. Groups
    are salted by a hash of the ``salt_by`` columns, and only the partial aggregates are combined across buckets.
    """
    salted = rows.withColumn(
        "_salt", F.expr(f"pmod(xxhash64({', '.join(salt_by)}), {NUM_SALTS})")
    )
    subtotals = salted.groupBy(*keys, "_salt").agg(
        *[
            F.expr(f"{function}({expr}) AS {name}")
            for name, (function, expr) in totals.items()
        ]
    )
    over_clause = f"OVER (PARTITION BY {', '.join(keys)})"
    total_exprs = [
        f"{function}({name}) {over_clause} AS {name}"
        for name, (function, _) in totals.items()
    ]
    return join_null_safe(
        salted, subtotals.selectExpr(*keys, "_salt", *total_exprs), [*keys, "_salt"]
    ).drop("_salt")


def pair_consecutive_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], bucket_expr: str
) -> DataFrame:
    """Pair consecutive rows in each group, as ``earlier`` and ``later`` structs of the ``order`` columns.

    ``bucket_expr`` is a SQL expression that must be non-decreasing in the sort order, such as a timestamp's date.
    Rows are paired within each bucket, and then across the boundaries of adjacent buckets.
    """
    bucketed = rows.selectExpr(
        *keys, f"{bucket_expr} AS stretch", f"struct({', '.join(order)}) AS later"
    )
    previous = lag("later").over(Window.partitionBy(*keys, "stretch").orderBy("later"))
    within_bucket_pairs = bucketed.select(*keys, previous.alias("earlier"), "later")

    bounds = bucketed.groupBy(*keys, "stretch").agg(
        F.expr("min(later) AS later"), F.expr("max(later) AS last")
    )
    previous = lag("last").over(Window.partitionBy(*keys).orderBy("stretch"))
    cross_bucket_pairs = bounds.select(*keys, previous.alias("earlier"), "later")
    return within_bucket_pairs.union(cross_bucket_pairs).filter("earlier IS NOT NULL")
