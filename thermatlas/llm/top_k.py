"""Exact top-k search by inner product, with the three-phase uniform threshold method (Cao and Wang, 2004).

Dimensions are assigned round-robin to a few slices. For a query, each slice of a block of vectors yields a list of
partial scores, and a vector's score is the sum of its entries in those lists.

1. Each list nominates its top entries as candidates. The k-th highest full score among them is the query's
   *top-k threshold*, a lower bound on the scores of its true results.
2. The top-k threshold is broadcast and determines a uniform per-list threshold. Each list reports the entries that
   meet it. Unreported entries are below that threshold, which gives an upper bound on the vector's score. Only
   vectors whose upper bound meets the top-k threshold are collected.
3. Vectors reported by all lists tighten the top-k threshold. The rest are scored exactly if their upper bound still
   meets it, and the top k are returned.

Vectors are never shuffled. Queries are broadcast in rounds of bounded size, and each round scans the vectors twice.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from thermatlas.llm.batches import run_start_mask
from thermatlas.llm.vectors import (
    MAX_PRODUCT,
    inner_products,
    iter_quantized_blocks,
    lists_to_matrix,
    pad_or_truncate,
    require_exact_products,
    matrix_to_lists,
    prepare_vectors_for_udf,
)
from thermatlas.skew import top_n_per_group
from thermatlas.workspace import checkpoint, new_folder

# Approximate size of the queries broadcast in each round.
ROUND_BYTES = 32 << 20
# Tile dimensions: the number of queries and vectors a task scores at a time.
TILE_QUERIES, TILE_VECTORS = 128, 2048
# Any per-list threshold up to top-k threshold / lists safely prunes vectors that no list reports. A lower one costs
# nothing here, because a block's lists are merged within the task, and it makes the upper bounds much tighter.
THRESHOLD_DIVISOR = 4
# A query with more than this factor times k candidates in one tile is scored exactly within that tile.
MAX_CANDIDATE_FACTOR = 8

_NO_THRESHOLD = -MAX_PRODUCT
_SCORED_SCHEMA = "query bigint, vec_id bigint, score bigint"


class _QueryBatch(NamedTuple):
    ids: np.ndarray
    matrix: np.ndarray


class _Scored(NamedTuple):
    """Query-vector pairs with an exact score or an upper bound. ``query`` is an index into the query batch."""

    query: np.ndarray
    vec_id: np.ndarray
    score: np.ndarray

    def take(self, selection: np.ndarray) -> "_Scored":
        return _Scored(*(column[selection] for column in self))

    def batch(self, **extra_columns: pa.Array | np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(self._asdict() | extra_columns)


class _TopKThresholds(NamedTuple):
    """The score and id of the k-th best vector found so far for each query."""

    score: np.ndarray
    vec_id: np.ndarray

    def reached_by(self, pairs: _Scored) -> np.ndarray:
        score = self.score[pairs.query]
        vec_id = self.vec_id[pairs.query]
        return (pairs.score > score) | (
            (pairs.score == score) & (pairs.vec_id <= vec_id)
        )


def top_k_search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    scale: float = 256,
    lists: int = 4,
) -> DataFrame:
    """Return each query's top ``k`` vectors as ``query_id, rank, vec_id, score``, with ranks starting at 1.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Each component ``x`` is quantized to
    ``floor(scale * x)``, and scores are exact integer inner products. ``lists`` affects performance only.

    - Ties are broken by ascending id. A query with fewer than ``k`` candidates returns all of them.
    - Rows with the query's own id are excluded from its candidates.
    - Rows with a null id, a null vector, or a null or non-finite component are dropped.
    - Shorter vectors, including empty ones, are zero-padded.
    - Duplicate rows in ``vectors`` are ranked separately. ``queries`` is deduplicated by id, keeping the
      lexicographically smallest vector.
    - The result is empty if either input is empty. Scores that could exceed 2^60 raise an error.
    """
    if k < 1 or lists < 1:
        raise ValueError(f"k and lists must be positive, not {k} and {lists}")
    spark = vectors.sparkSession
    search = _Search(k, scale, lists)
    candidates, query_df = (
        prepare_vectors_for_udf(df).filter("vec_id IS NOT NULL")
        for df in (vectors, queries)
    )
    query_df = query_df.mapInArrow(search.scaled, "vec_id bigint, vector array<bigint>")
    query_df = checkpoint(top_n_per_group(query_df, ["vec_id"], ["vector"]))
    count, width = query_df.selectExpr(
        "count(*)", "coalesce(max(size(vector)), 0)"
    ).first()

    folder = new_folder(spark, "top-k")
    rounds = max(math.ceil(8 * count * (width + 1) / ROUND_BYTES), 1)
    for round_index in range(rounds):
        batch = query_df.filter(
            f"pmod(xxhash64(vec_id), {rounds}) = {round_index}"
        ).toArrow()
        _search_query_batch(
            candidates,
            _QueryBatch(batch["vec_id"].to_numpy(), lists_to_matrix(batch["vector"])),
            search,
            folder,
        )
    return spark.read.schema(
        "query_id bigint, rank int, vec_id bigint, score bigint"
    ).parquet(folder)


def _search_query_batch(
    candidates: DataFrame, queries: _QueryBatch, search: "_Search", folder: str
) -> None:
    """Run all three phases for one broadcast-sized query batch and append the results to ``folder``."""
    sc = candidates.sparkSession.sparkContext
    rank_order = [desc("score"), "vec_id"]

    def tighten_thresholds(current: _TopKThresholds, scored: DataFrame) -> Broadcast:
        kth = (
            top_n_per_group(scored, ["query"], rank_order, search.k, "rank")
            .filter(col("rank") == search.k)
            .toArrow()
        )
        updated = _TopKThresholds(*map(np.copy, current))
        for name, column in updated._asdict().items():
            column[kth["query"].to_numpy()] = kth[name].to_numpy()
        return sc.broadcast(updated)

    queries_bc = sc.broadcast(queries)
    initial_scores = candidates.mapInArrow(
        partial(search.nominate, queries_bc), _SCORED_SCHEMA
    )
    thresholds_bc = tighten_thresholds(
        _TopKThresholds(np.full_like(queries.ids, _NO_THRESHOLD), queries.ids),
        initial_scores,
    )

    collect = partial(search.collect, queries_bc, thresholds_bc)
    candidate_pairs = checkpoint(
        candidates.mapInArrow(collect, f"{_SCORED_SCHEMA}, vector array<bigint>")
    )
    final_thresholds_bc = tighten_thresholds(
        thresholds_bc.value, candidate_pairs.filter("vector IS NULL").drop("vector")
    )

    resolve = partial(search.resolve, queries_bc, final_thresholds_bc)
    scores = candidate_pairs.mapInArrow(
        resolve, "query_id bigint, vec_id bigint, score bigint"
    )
    top_n_per_group(scores, ["query_id"], rank_order, search.k, "rank").write.mode(
        "append"
    ).parquet(folder)
    for broadcast in (queries_bc, thresholds_bc, final_thresholds_bc):
        broadcast.destroy()


@dataclass(frozen=True)
class _Search:
    """Executor-side logic for each search phase."""

    k: int
    scale: float
    lists: int

    def scaled(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, matrix in iter_quantized_blocks(batches, self.scale, TILE_VECTORS):
            yield rows.append_column("vector", matrix_to_lists(matrix))

    def nominate(
        self, queries_bc: Broadcast, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Phase 1: fully score the top entries of each list and yield the partition's top k per query."""
        queries, top_pairs = queries_bc.value, []
        for ids, block in self._blocks(batches, queries):
            # Take k + 1 entries because the query's own row may be among them.
            depth = min(self.k + 1, len(ids))
            for offset, tile in _iter_query_tiles(queries, block.shape[1]):
                is_candidate = np.zeros((len(tile), len(ids)), bool)
                for scores in self._partial_scores(tile, block):
                    np.put_along_axis(
                        is_candidate,
                        np.argpartition(scores, -depth)[:, -depth:],
                        True,
                        axis=1,
                    )
                query, row = np.nonzero(is_candidate)
                pairs = _Scored(
                    offset + query,
                    ids[row],
                    np.einsum("ij,ij->i", tile[query], block[row]),
                )
                top_pairs.append(pairs.take(pairs.vec_id != queries.ids[pairs.query]))
            top_pairs = self._best(top_pairs)
        yield from map(_Scored.batch, top_pairs)

    def collect(
        self,
        queries_bc: Broadcast,
        thresholds_bc: Broadcast,
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Phase 2: yield pairs whose upper bound meets the top-k threshold, with ``vector`` if the bound is inexact."""
        queries, exact_pairs = queries_bc.value, []
        for ids, block in self._blocks(batches, queries):
            for offset, tile in _iter_query_tiles(queries, block.shape[1]):
                threshold = thresholds_bc.value.score[offset : offset + len(tile), None]
                upper, is_exact = self._upper_bounds(tile, block, threshold)
                query, row = np.nonzero(upper >= threshold)
                pairs = _Scored(offset + query, ids[row], upper[query, row])
                is_exact = is_exact[query, row]
                is_candidate = thresholds_bc.value.reached_by(pairs) & (
                    pairs.vec_id != queries.ids[pairs.query]
                )
                exact_pairs += self._best([pairs.take(is_candidate & is_exact)])
                if (needs_scoring := is_candidate & ~is_exact).any():
                    yield pairs.take(needs_scoring).batch(
                        vector=matrix_to_lists(block[row[needs_scoring]])
                    )
            exact_pairs = self._best(exact_pairs)
        for pairs in exact_pairs:
            yield pairs.batch(vector=pa.nulls(len(pairs.query), pa.list_(pa.int64())))

    def resolve(
        self,
        queries_bc: Broadcast,
        thresholds_bc: Broadcast,
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Phase 3: yield exact scores for the collected pairs that meet the tightened top-k threshold."""
        queries = queries_bc.value
        for batch in batches:
            pairs = _Scored(*(batch[name].to_numpy() for name in _Scored._fields))
            is_candidate = thresholds_bc.value.reached_by(pairs)
            pairs = pairs.take(is_candidate)
            vector_column = batch["vector"].filter(is_candidate)
            needs_scoring = vector_column.is_valid().to_numpy(zero_copy_only=False)
            vectors = pad_or_truncate(
                lists_to_matrix(vector_column.drop_null()), queries.matrix.shape[1]
            )
            pairs.score[needs_scoring] = np.einsum(
                "ij,ij->i", queries.matrix[pairs.query[needs_scoring]], vectors
            )
            query, vec_id, score = pairs.take(thresholds_bc.value.reached_by(pairs))
            yield pa.record_batch(
                {"query_id": queries.ids[query], "vec_id": vec_id, "score": score}
            )

    def _upper_bounds(
        self, tile: np.ndarray, block: np.ndarray, threshold: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        list_threshold = (
            np.minimum(threshold, threshold // THRESHOLD_DIVISOR) // self.lists
        )
        upper = np.zeros((len(tile), len(block)), np.int64)
        is_exact = np.ones((len(tile), len(block)), bool)
        for scores in self._partial_scores(tile, block):
            is_exact &= scores >= list_threshold
            upper += np.maximum(scores, list_threshold - 1, out=scores)
        # Near-duplicates have almost identical bounds. Scoring them exactly here limits the tile's output size.
        if (
            over_limit := np.count_nonzero(upper >= threshold, axis=1)
            > MAX_CANDIDATE_FACTOR * self.k
        ).any():
            upper[over_limit], is_exact[over_limit] = (
                inner_products(tile[over_limit], block),
                True,
            )
        return upper, is_exact

    def _blocks(
        self, batches: Iterable[pa.RecordBatch], queries: _QueryBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for rows, matrix in iter_quantized_blocks(batches, self.scale, TILE_VECTORS):
            block = matrix[:, : queries.matrix.shape[1]]
            require_exact_products(block, queries.matrix)
            yield rows["vec_id"].to_numpy(), block

    def _partial_scores(
        self, tile: np.ndarray, block: np.ndarray
    ) -> Iterator[np.ndarray]:
        for list_index in range(self.lists):
            yield inner_products(
                tile[:, list_index :: self.lists], block[:, list_index :: self.lists]
            )

    def _best(self, parts: list[_Scored]) -> list[_Scored]:
        """Merge partial results into a single one containing the top k pairs per query."""
        if not parts:
            return []
        pairs = _Scored(*map(np.concatenate, zip(*parts)))
        pairs = pairs.take(np.lexsort((pairs.vec_id, -pairs.score, pairs.query)))
        positions = np.arange(len(pairs.query))
        return [
            pairs.take(
                positions
                - np.maximum.accumulate(positions * run_start_mask(pairs.query))
                < self.k
            )
        ]


def _iter_query_tiles(
    queries: _QueryBatch, width: int
) -> Iterator[tuple[int, np.ndarray]]:
    for offset in range(0, len(queries.ids), TILE_QUERIES):
        yield offset, queries.matrix[offset : offset + TILE_QUERIES, :width]
