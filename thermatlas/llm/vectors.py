"""Helpers for quantizing embeddings to integer matrices within a task and computing exact inner products."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from thermatlas.llm.batches import to_list_array, lengths_to_offsets
from thermatlas.session import prefer_small_arrow_batches

# Inner products must stay below this limit so that adding or subtracting a few of them cannot overflow int64.
MAX_PRODUCT = 1 << 60
# float64 represents every integer up to this value exactly.
_MAX_EXACT_DOUBLE_INT = 1 << 53


def prepare_vectors_for_udf(df: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``vec_id``, ``extra_columns`` and ``embedding``, drop null embeddings, and use small Arrow batches."""
    prefer_small_arrow_batches(df.sparkSession)
    vectors = df.select(
        col("vec_id").cast("long").alias("vec_id"), *extra_columns, "embedding"
    )
    return vectors.filter("embedding IS NOT NULL")


def iter_quantized_blocks(
    batches: Iterable[pa.RecordBatch], scale: float, max_rows: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield blocks of equal-length vectors as their non-embedding columns and a matrix of ``floor(scale * x)``.

    Vectors with a null or non-finite component are dropped.
    """
    for batch in batches:
        values = (
            batch["embedding"]
            .flatten()
            .cast(pa.float64())
            .to_numpy(zero_copy_only=False)
        )
        lengths = pc.list_value_length(batch["embedding"]).to_numpy()
        offsets = lengths_to_offsets(lengths)
        other_columns = batch.drop_columns("embedding")
        is_finite = np.diff(lengths_to_offsets(~np.isfinite(values))[offsets]) == 0
        for length in np.unique(lengths[is_finite]):
            same_length_rows = np.flatnonzero(is_finite & (lengths == length))
            for rows in np.split(
                same_length_rows, range(max_rows, len(same_length_rows), max_rows)
            ):
                quantized = np.floor(
                    scale * values[offsets[rows, None] + np.arange(length)]
                )
                _check_overflow(_max_abs(quantized))
                yield other_columns.take(rows), quantized.astype(np.int64)


def pad_or_truncate(matrix: np.ndarray, width: int) -> np.ndarray:
    """Zero-pad or truncate a matrix to ``width`` columns."""
    padding = width - matrix.shape[1]
    return np.pad(matrix, ((0, 0), (0, padding))) if padding > 0 else matrix[:, :width]


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert integer lists to a matrix, zero-padding shorter lists."""
    lengths = pc.list_value_length(lists).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        lists
    ).to_numpy()
    return matrix


def require_exact_products(left: np.ndarray, right: np.ndarray) -> float:
    """Return a bound on the inner products of two matrices' rows. Raise ``OverflowError`` if it is too large."""
    bound = left.shape[1] * _max_abs(left) * _max_abs(right)
    _check_overflow(bound)
    return bound


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the exact inner product of every left row with every right row, using float64 when it is lossless."""
    if require_exact_products(left, right) < _MAX_EXACT_DOUBLE_INT:
        return (left.astype(np.float64) @ right.T.astype(np.float64)).astype(np.int64)
    return left @ right.T


def _max_abs(matrix: np.ndarray) -> float:
    return float(np.abs(matrix).max(initial=0))


def _check_overflow(bound: float) -> None:
    if bound >= MAX_PRODUCT:
        raise OverflowError(
            "The scaled vectors are too large for exact 64-bit arithmetic; choose a smaller scale"
        )
