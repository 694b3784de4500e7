"""Product quantization: encode each vector as one byte per subvector, using k-means codebooks trained on all vectors.

Vectors are packed once into integer blocks and are never shuffled. Each k-means round reads the blocks with the
:mod:`~thermatlas.llm.distance_bounds` from the previous round and writes them back with updated bounds. Only the
partial sums per centroid are aggregated across tasks. Each round's table is written to the shared folder, so losing
an executor costs only one task, and is deleted as soon as the next table is complete.
"""

import io
import math
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, struct
from pyspark.sql.types import ArrayType, StructField, StructType

from thermatlas.llm import distance_bounds
from thermatlas.llm.batches import to_list_array
from thermatlas.llm.distance_bounds import OUTCOMES, Bounds, squared_distances
from thermatlas.llm.tables import write_table
from thermatlas.llm.vectors import (
    iter_quantized_blocks,
    lists_to_matrix,
    pad_or_truncate,
    require_exact_products,
    matrix_to_lists,
    prepare_vectors_for_udf,
)
from thermatlas.workspace import new_folder, create_scratch_folder

BLOCK_ROWS = 4096

# Each block stores its ``rows`` with their quantized vectors and bounds. A task's last row holds only its ``totals``.
_STATE_SCHEMA = "first_id bigint, width bigint, matrix binary, bounds array<binary>, totals array<bigint>"
_STATE_ARROW_TYPES = {
    "first_id": pa.int64(),
    "width": pa.int64(),
    "matrix": pa.binary(),
    "bounds": pa.list_(pa.binary()),
    "totals": pa.list_(pa.int64()),
}
_MAX_ID = np.iinfo(np.int64).max


@dataclass(frozen=True)
class VectorCodes:
    """The result of product quantization.

    ``codes`` has ``vec_id``, the struct ``kept``, the binary ``code`` and the squared ``error`` of every vector.
    ``codebooks`` is indexed by subvector, centroid and dimension. ``work`` holds each round's subvector counts by
    assignment outcome (see :data:`~thermatlas.llm.distance_bounds.OUTCOMES`).
    """

    codes: DataFrame
    codebooks: np.ndarray
    work: list[dict[str, int]]

    def decode(self, code: bytes) -> np.ndarray:
        """Reconstruct the scaled integer vector that a code represents."""
        return self.codebooks[np.arange(len(code)), list(code)].ravel()


def compress_vectors(
    vectors: DataFrame,
    parts: int = 4,
    entries: int = 256,
    rounds: int = 4,
    scale: float = 1024,
    keep: Sequence[str] = (),
) -> VectorCodes:
    """Split ``embedding`` into ``parts`` contiguous subvectors, train a codebook for each, and encode every vector.

    Each component ``x`` is quantized to ``floor(scale * x)``. Codebooks are initialized from the ``entries`` vectors
    with the smallest ``vec_id``. Each round assigns every subvector to its nearest centroid (lowest index on ties)
    and updates each centroid to the floored mean of its subvectors. Unused centroids are unchanged. The ``keep``
    columns are passed through in ``kept``; other columns are ignored.

    - Rows with a null vector, or a null or non-finite component, are dropped.
    - All other rows, including duplicates, are used in training and encoded. Null ids sort last, equal ids by vector.
    - Vectors, including empty ones, are zero-padded to the maximum length, rounded up to a multiple of ``parts``.
    - With fewer vectors than ``entries``, codebooks have one centroid per vector. Empty input produces no codes.
    - Squared norms that could exceed 2^60 raise an error.
    """
    if parts < 1 or rounds < 0 or not 1 <= entries <= 256:
        raise ValueError(
            "There must be at least one part, no negative rounds, and from 1 to 256 entries"
        )
    spark = vectors.sparkSession
    input_df = prepare_vectors_for_udf(
        vectors, struct(*(keep or ["vec_id"])).alias("kept")
    )
    row_schema = StructType(input_df.schema.fields[:-1])
    schema = StructType(
        [StructField("rows", ArrayType(row_schema)), *StructType.fromDDL(_STATE_SCHEMA)]
    )

    scratch = create_scratch_folder(spark, "vector-codes")
    with scratch as folder:
        state = write_table(
            input_df.mapInArrow(partial(_pack_state, scale), schema),
            f"{folder}/round-0",
        )
        step, round_stats = _Step(_init_codebooks(state, parts, entries)), []
        for round_number in range(1, rounds + 1):
            state = write_table(
                _blocks(state).mapInArrow(step.learn, schema),
                f"{folder}/round-{round_number}",
            )
            scratch.remove(f"round-{round_number - 1}")
            outcomes, sums = np.split(
                _sum_block_totals(state, step.total_count), [len(OUTCOMES)]
            )
            step = step.moved(sums)
            round_stats.append(dict(zip(OUTCOMES, outcomes.tolist())))
        codes_schema = StructType(
            [*row_schema, *StructType.fromDDL("code binary, error bigint")]
        )
        codes = write_table(
            _blocks(state).mapInArrow(step.encode, codes_schema),
            new_folder(spark, "codes"),
        )
    return VectorCodes(codes, step.codebooks, round_stats)


def _blocks(state: DataFrame) -> DataFrame:
    return state.filter("matrix IS NOT NULL").drop("totals")


def _init_codebooks(state: DataFrame, parts: int, entries: int) -> np.ndarray:
    """Seed the codebooks from the lowest-id vectors, using ``first_id`` to skip blocks that cannot contain them."""
    width = parts * math.ceil((state.agg(F.max("width")).first()[0] or 0) / parts)
    cutoff_id = (
        state.select("first_id")
        .orderBy("first_id")
        .limit(entries)
        .agg(F.max("first_id"))
        .first()[0]
    )

    def select_seed_candidates(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, matrix, _ in _unpack_state(batches):
            ids = _id_sort_keys(rows)
            matrix = pad_or_truncate(matrix, width)
            mask = ids <= np.sort(ids)[:entries][-1]
            yield pa.record_batch(
                {
                    "vec_id": rows["vec_id"].filter(mask),
                    "vector": matrix_to_lists(matrix[mask]),
                }
            )

    candidate_blocks = _blocks(state).filter(col("first_id") <= cutoff_id)
    seeds = candidate_blocks.mapInArrow(
        select_seed_candidates, "vec_id bigint, vector array<bigint>"
    )
    matrix = lists_to_matrix(
        seeds.orderBy(asc_nulls_last("vec_id"), "vector")
        .limit(entries)
        .toArrow()["vector"]
    )
    return np.stack(np.split(matrix, parts, axis=1))


def _sum_block_totals(state: DataFrame, count: int) -> np.ndarray:
    exploded = state.selectExpr("posexplode(totals) AS (place, value)")
    sums = exploded.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    totals = np.zeros(count, np.int64)
    totals[sums["place"].to_numpy()] = sums["value"].to_numpy()
    return totals


@dataclass(frozen=True)
class _Step:
    """One k-means assignment step. Any bounds stored in the blocks refer to the ``earlier`` codebooks."""

    codebooks: np.ndarray
    earlier: np.ndarray | None = None

    @property
    def total_count(self) -> int:
        return len(OUTCOMES) + self._no_sums().size

    def learn(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the blocks with updated bounds, then the task's outcome counts and per-centroid sums and counts."""
        sums, outcomes, rows = self._no_sums(), Counter(), None
        for rows, matrix, prev_bounds in _unpack_state(batches):
            serialized_bounds = []
            for part, (points, bounds, part_outcomes) in enumerate(
                self._assign(matrix, prev_bounds)
            ):
                np.add.at(
                    sums[part],
                    bounds.nearest,
                    np.column_stack((points, np.ones(len(points), np.int64))),
                )
                serialized_bounds += map(_to_bytes, bounds)
                outcomes += part_outcomes
            yield _build_state_row(
                rows, matrix=_to_bytes(matrix), bounds=serialized_bounds
            )
        if rows is not None:
            yield _build_state_row(
                rows[:0],
                totals=np.concatenate(
                    ([outcomes[name] for name in OUTCOMES], sums.ravel())
                ),
            )

    def moved(self, totals: np.ndarray) -> "_Step":
        sums, counts = np.split(totals.reshape(self._no_sums().shape), [-1], axis=2)
        return _Step(
            np.where(counts > 0, sums // np.maximum(counts, 1), self.codebooks),
            self.codebooks,
        )

    def encode(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, matrix, prev_bounds in _unpack_state(batches):
            indexes, error = [], 0
            for codebook, (points, bounds, _) in zip(
                self.codebooks, self._assign(matrix, prev_bounds)
            ):
                indexes.append(bounds.nearest.astype(np.uint8))
                error = error + squared_distances(points, codebook[bounds.nearest])
            packed = pa.py_buffer(np.column_stack(indexes).tobytes())
            codes = pa.Array.from_buffers(
                pa.binary(len(indexes)), len(rows), [None, packed]
            ).cast(pa.binary())
            yield rows.append_column("code", codes).append_column(
                "error", pa.array(error)
            )

    def _assign(
        self, matrix: np.ndarray, prev_bounds: list[Bounds]
    ) -> Iterator[tuple[np.ndarray, Bounds, Counter]]:
        parts, _, width = self.codebooks.shape
        for part, points in enumerate(
            np.split(pad_or_truncate(matrix, parts * width), parts, axis=1)
        ):
            if prev_bounds:
                yield points, *distance_bounds.update(
                    points, self.earlier[part], self.codebooks[part], prev_bounds[part]
                )
            else:
                yield points, distance_bounds.search(
                    points, self.codebooks[part]
                ), Counter(searched=len(points))

    def _no_sums(self) -> np.ndarray:
        parts, entries, width = self.codebooks.shape
        return np.zeros((parts, entries, width + 1), np.int64)


def _pack_state(
    scale: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows, matrix in iter_quantized_blocks(batches, scale, BLOCK_ROWS):
        require_exact_products(matrix, matrix)
        yield _build_state_row(
            rows,
            first_id=_id_sort_keys(rows).min(),
            width=matrix.shape[1],
            matrix=_to_bytes(matrix),
        )


def _unpack_state(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, list[Bounds]]]:
    n_fields = len(Bounds._fields)
    for batch in batches:
        for rows, matrix, serialized_bounds in zip(
            batch["rows"], batch["matrix"], batch["bounds"]
        ):
            arrays = [_from_bytes(data) for data in serialized_bounds.as_py() or ()]
            bounds = [
                Bounds(*arrays[start : start + n_fields])
                for start in range(0, len(arrays), n_fields)
            ]
            yield pa.RecordBatch.from_struct_array(rows.values), _from_bytes(
                matrix.as_py()
            ), bounds


def _build_state_row(rows: pa.RecordBatch, **values: object) -> pa.RecordBatch:
    columns = {
        name: pa.array([values.get(name)], arrow_type)
        for name, arrow_type in _STATE_ARROW_TYPES.items()
    }
    return pa.record_batch(
        {"rows": to_list_array(rows.to_struct_array(), [len(rows)])} | columns
    )


def _id_sort_keys(rows: pa.RecordBatch) -> np.ndarray:
    return rows["vec_id"].fill_null(_MAX_ID).to_numpy()


def _to_bytes(integers: np.ndarray) -> bytes:
    """Serialize an integer array using the narrowest dtype that holds its values."""
    stream = io.BytesIO()
    min_value = integers.min(initial=0)
    max_value = integers.max(initial=0)
    np.save(
        stream,
        integers.astype(
            np.min_scalar_type(
                min(min_value, -max_value - 1) if min_value else max_value
            )
        ),
    )
    return stream.getvalue()


def _from_bytes(data: bytes) -> np.ndarray:
    return np.load(io.BytesIO(data)).astype(np.int64)
