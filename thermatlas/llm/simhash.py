"""SimHash near-duplicate detection using a grid range join on per-segment popcounts.

Each fingerprint maps to a point whose coordinates are the popcounts of its segments. Flipping a bit changes one
coordinate by one, so the Manhattan distance between points is a lower bound on the fingerprints' Hamming distance.
Points that share a grid cell and are within the distance threshold are candidate pairs, which are verified exactly.

The unit grid boundaries are partitioned into families. A path of d steps crosses boundaries from at most d families,
so both endpoints share a cell in the grid that omits those families. There is one grid for each combination of
d omitted families, so there are no false negatives.

Near duplicates can make a cell arbitrarily large. Points in oversized cells are joined recursively on finer grids,
with one-bit segments and twice as many families, until a cell can hold only a few points. This keeps the work
linear in the number of points.
"""

import json
import math
from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    call_function,
    coalesce,
    col,
    explode,
    from_json,
    lit,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from thermatlas.llm.batches import run_start_mask
from thermatlas.llm.components import find_component_roots, union_pairs
from thermatlas.llm.documents import row_key, prepare_udf_input
from thermatlas.llm.tables import partition_count
from thermatlas.skew import (
    find_skewed_keys,
    top_n_per_group,
    salted_join,
    split_by_bloom_filter,
    with_group_totals,
)
from thermatlas.workspace import checkpoint

HASH_SEED = 42
# Larger cells are split into blocks of about this many points, and each pair of blocks becomes a separate tile.
TILE_POINTS = 2048

_COPIES_PER_TASK = 100_000
# Probability that two random two-bit segments have equal popcounts, and the cost of shuffling a row, in comparisons.
_EQUAL_COUNT_PROBABILITY = 3 / 8
_COMPARISONS_PER_ROW = 100
_BYTE_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


def compute_fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute the signed 64-bit SimHash of UTF-8 text. A bit is set if it is set in over half of the shingle hashes.

    Only ASCII letters are lowercased. Text shorter than ``shingle_words`` words is treated as a single shingle,
    and text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    byte_lanes = hashes.view(np.uint8).reshape(-1, 8).T
    bit_counts = (
        np.array([np.bincount(lane, minlength=256) for lane in byte_lanes], np.float64)
        @ _BYTE_BITS
    )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little"),
        "little",
        signed=True,
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the minimum id in its connected component).

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, so null and empty texts form
    one group. Null ids are ignored when choosing ``component_id``, which is null only if all ids in the group are.
    """
    hashed_docs = _fingerprint_documents(docs, shingle_words).selectExpr(
        "key.doc_id", "fingerprint"
    )
    fingerprints = checkpoint(
        hashed_docs.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    with_roots = _with_component_roots(fingerprints, max_distance)
    groups = with_group_totals(
        with_roots, ["root"], ["fingerprint"], component_id=("min", "first_id")
    )
    members = salted_join(
        groups.select("fingerprint", "component_id"),
        hashed_docs,
        ["fingerprint"],
        _COPIES_PER_TASK,
    )
    return members.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, choosing the lowest id (nulls last) and preserving all columns.

    A Bloom filter lets rows that are definitely retained bypass the shuffle, so few non-duplicate texts are shuffled.
    """
    hashed_docs = _fingerprint_documents(docs, shingle_words)
    fingerprints = checkpoint(
        hashed_docs.groupBy("fingerprint").agg(F.min("key").alias("key"))
    )
    retained_keys = checkpoint(
        _with_component_roots(fingerprints, max_distance)
        .groupBy("root")
        .agg(F.min("key").alias("key"))
        .select("key")
    )
    count_deltas = hashed_docs.selectExpr("key", "1 AS copies").union(
        retained_keys.selectExpr("key", "-1 AS copies")
    )
    duplicate_keys = checkpoint(
        count_deltas.groupBy("key")
        .agg(F.sum("copies").alias("copies"))
        .filter("copies > 0")
    )

    candidates, passthrough = split_by_bloom_filter(
        docs.select(row_key().alias("key"), struct("*").alias("row")),
        duplicate_keys,
        ["key"],
    )
    deduplicated = top_n_per_group(
        candidates, ["key"], [xxhash64(col("row").cast("string"))]
    )
    return passthrough.union(
        deduplicated.join(retained_keys.hint("merge"), "key", "left_semi")
    ).select("row.*")


def build_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int = 3,
    spare_families: int = 3,
    segment_bits: int = 2,
) -> DataFrame:
    """Build (``node``, ``other``) edges between distinct fingerprints.

    The edges yield the same connected components as all pairs within ``max_distance``. Each task reduces its
    edges to star graphs, so the edge count of a dense cluster is linear in its size.
    """
    cells = _assign_cells(
        fingerprints,
        build_grid_masks(max_distance, spare_families, segment_bits),
        segment_bits,
    )
    if (skewed_cells := find_skewed_keys(cells, ["cell"], TILE_POINTS)) is None:
        return _find_edges_in_cells(cells, max_distance, segment_bits)

    n_families = max_distance + spare_families
    n_finer_families = min(2 * n_families, 64)
    # Tiling replicates each point once per block. Above this many blocks, the finer grids need less replication.
    max_blocks = (
        math.comb(n_finer_families, max_distance) / math.comb(n_families, max_distance)
        if n_finer_families > n_families
        else math.inf
    )
    is_oversized = col("group_rows") > max_blocks * TILE_POINTS
    sized_cells = cells.join(skewed_cells, "cell", "left").fillna({"group_rows": 1})
    edges = _find_edges_in_cells(
        _split_cells_into_tiles(sized_cells.filter(~is_oversized)),
        max_distance,
        segment_bits,
    )
    if skewed_cells.filter(is_oversized).isEmpty():
        return edges
    dense_fingerprints = checkpoint(
        sized_cells.filter(is_oversized).select("fingerprint").distinct()
    )
    dense_fingerprints = dense_fingerprints.repartition(
        partition_count(dense_fingerprints.sparkSession), "fingerprint"
    )
    return edges.union(
        build_fingerprint_edges(
            dense_fingerprints,
            max_distance,
            n_finer_families - max_distance,
            segment_bits=1,
        )
    )


def _assign_cells(
    fingerprints: DataFrame, grid_masks: list[int], segment_bits: int
) -> DataFrame:
    """Assign each fingerprint to one ``cell`` per grid."""
    points = fingerprints.select(
        "fingerprint",
        unary_segment_popcounts(col("fingerprint"), segment_bits).alias("point"),
    )
    grid_mask = explode(from_json(lit(json.dumps(grid_masks)), "array<bigint>")).alias(
        "walls"
    )
    return points.select("*", grid_mask).selectExpr(
        "xxhash64(walls, point & walls) AS cell", "fingerprint"
    )


def _split_cells_into_tiles(cells: DataFrame) -> DataFrame:
    """Split cells of ``group_rows`` points into blocks, and give each pair of blocks its own cell id."""
    n_blocks = f"ceil(group_rows / {TILE_POINTS})"
    own_block = f"pmod(xxhash64(fingerprint), {n_blocks}) AS own"
    other_block = f"explode(sequence(0L, {n_blocks} - 1)) AS other"
    block_pairs = cells.selectExpr("cell", "fingerprint", own_block, other_block)
    return block_pairs.selectExpr(
        "xxhash64(cell, least(own, other), greatest(own, other)) AS cell", "fingerprint"
    )


def _find_edges_in_cells(
    cells: DataFrame, max_distance: int, segment_bits: int
) -> DataFrame:
    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_star_edges(*columns, max_distance)
            for columns in _rebatch_by_cell(batches)
        )

    partitioned = cells.repartition(
        partition_count(cells.sparkSession), "cell"
    ).sortWithinPartitions("cell")
    partitioned = partitioned.withColumn(
        "point", unary_segment_popcounts(col("fingerprint"), segment_bits)
    )
    return partitioned.mapInArrow(build_edges, "node bigint, other bigint")


def unary_segment_popcounts(bits: Column, segment_bits: int = 2) -> Column:
    """Replace each segment of a 64-bit integer with its unary-encoded popcount.

    Each output bit indicates which side of a grid boundary the point lies on, so the Manhattan distance between
    two points equals the Hamming distance between their encodings.
    """
    if segment_bits == 1:
        return bits

    def encode_segment(start: int) -> Column:
        count = bit_count(
            shiftrightunsigned(bits, start).bitwiseAND((1 << segment_bits) - 1)
        )
        return shiftleft(
            call_function("shiftleft", lit(1).cast("long"), count) - 1, start
        )

    return reduce(
        lambda acc, segment: acc.bitwiseOR(segment),
        map(encode_segment, range(0, 64, segment_bits)),
    )


def build_grid_masks(
    max_distance: int, spare_families: int, segment_bits: int
) -> list[int]:
    """Return a signed bitmask of each grid's boundaries.

    Each grid uses ``spare_families`` of the ``max_distance + spare_families`` families. A higher value produces
    more grids with sparser cells, but the same matches.
    """
    n_families = max_distance + spare_families
    if max_distance < 0 or spare_families < 1 or n_families * segment_bits > 64:
        raise ValueError(
            "There must be at least one spare family, and a segment for every family"
        )
    family_masks = [
        sum(1 << bit for bit in range(64) if bit // segment_bits % n_families == family)
        for family in range(n_families)
    ]
    return (
        np.array(
            [sum(masks) for masks in combinations(family_masks, spare_families)],
            np.uint64,
        )
        .view(np.int64)
        .tolist()
    )


def choose_spare_families(n_points: int, max_distance: int) -> int:
    """Choose the spare family count that minimizes the cost of shuffling rows and comparing random cell collisions."""

    def estimate_cost(n_spare: int) -> float:
        expected_collisions = n_points * _EQUAL_COUNT_PROBABILITY ** (
            32 * n_spare / (max_distance + n_spare)
        )
        return math.comb(max_distance + n_spare, n_spare) * (
            1 + expected_collisions / _COMPARISONS_PER_ROW
        )

    return min(range(3, 9), key=estimate_cost)


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_fingerprint(text, shingle_words) for text in texts.to_pylist()],
            pa.int64(),
        )

    fingerprint = simhash(col("text").cast("binary")).alias("fingerprint")
    return checkpoint(
        prepare_udf_input(docs).select(row_key().alias("key"), fingerprint)
    )


def _with_component_roots(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    spare_families = choose_spare_families(fingerprints.count(), max_distance)
    roots = find_component_roots(
        build_fingerprint_edges(fingerprints, max_distance, spare_families)
    )
    joined = fingerprints.join(
        roots.withColumnRenamed("node", "fingerprint").hint("merge"),
        "fingerprint",
        "left",
    )
    return joined.withColumn("root", coalesce("root", "fingerprint"))


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch input sorted by its first column (the cell id) so that no cell spans two batches."""
    buffer = np.empty((3, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        complete_cells, buffer = np.hsplit(
            buffer, [np.searchsorted(buffer[0], buffer[0, -1])]
        )
        yield complete_cells
    yield buffer


def _build_star_edges(
    cells: np.ndarray, fingerprints: np.ndarray, points: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Compare all pairs within each cell, and emit an edge from each non-root point to its component root."""
    is_cell_start = run_start_mask(cells)
    cell_ends = np.append(np.flatnonzero(is_cell_start)[1:], len(cells))[
        np.cumsum(is_cell_start) - 1
    ]
    roots = np.arange(len(cells))
    left = np.arange(len(cells))
    for offset in range(1, len(cells)):
        left = left[left + offset < cell_ends[left]]
        if not len(left):
            break
        candidates = left[
            np.bitwise_count((points[left] ^ points[left + offset]).view(np.uint64))
            <= max_distance
        ]
        distances = np.bitwise_count(
            (fingerprints[candidates] ^ fingerprints[candidates + offset]).view(
                np.uint64
            )
        )
        matches = candidates[distances <= max_distance]
        union_pairs(roots, matches, matches + offset)
    is_leaf = roots != np.arange(len(cells))
    return pa.record_batch(
        {"node": fingerprints[is_leaf], "other": fingerprints[roots[is_leaf]]}
    )
