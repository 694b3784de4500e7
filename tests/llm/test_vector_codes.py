import hashlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from tests.llm.support import INVALID_VECTORS, make_embeddings_df, quantize_vectors
from tests.support import assert_same_rows, read_table_rows
from thermatlas.llm import distance_bounds, queries
from thermatlas.llm.vector_codes import compress_vectors
from thermatlas.workspace import get_shared_root


def pairwise_squared_distances(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    return ((points[:, None] - codebook) ** 2).sum(axis=2)


def moved(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    assignments = pairwise_squared_distances(points, codebook).argmin(axis=1)
    clusters = (points[assignments == index] for index in range(len(codebook)))
    return np.array(
        [
            cluster.sum(axis=0) // len(cluster) if len(cluster) else centroid
            for cluster, centroid in zip(clusters, codebook)
        ]
    )


def brute_force_kmeans(
    rows: list[tuple],
    num_subspaces: int,
    num_centroids: int,
    num_iterations: int,
    scale: int,
) -> tuple[list[tuple], list]:
    """Run reference k-means on each subspace, computing every distance in every iteration."""
    quantized = quantize_vectors(rows, scale)
    padded_dim = (
        -(-max(len(vector) for _, vector in quantized) // num_subspaces) * num_subspaces
    )
    quantized = sorted(
        (vec_id is None, vec_id or 0, vector + [0] * (padded_dim - len(vector)))
        for vec_id, vector in quantized
    )
    codebooks, squared_distances = [], []
    for points in np.split(
        np.array([vector for *_, vector in quantized]), num_subspaces, axis=1
    ):
        codebook = points[:num_centroids]
        for _ in range(num_iterations):
            codebook = moved(points, codebook)
        codebooks.append(codebook.tolist())
        squared_distances.append(pairwise_squared_distances(points, codebook))
    ids = [None if is_null else vec_id for is_null, vec_id, _ in quantized]
    codes = np.argmin(squared_distances, axis=2).T.tolist()
    errors = np.min(squared_distances, axis=2).sum(axis=0).tolist()
    return list(zip(ids, map(bytes, codes), errors)), codebooks


def test_sample_codes_match_brute_force_kmeans(spark, sample_dir):
    rows = read_table_rows(sample_dir, "embeddings")
    codes, codebooks = brute_force_kmeans(
        [(row["vec_id"], row["embedding"]) for row in rows], 4, 256, 4, 1024
    )
    labels = {row["vec_id"]: row["label"] for row in rows}
    error_by_label = Counter()
    for vec_id, _, error in codes:
        error_by_label[labels[vec_id]] += error
    serialized = ",".join(
        str(value)
        for codebook in codebooks
        for centroid in codebook
        for value in centroid
    )
    checksum = hashlib.sha256(serialized.encode()).hexdigest()
    expected = [
        (vec_id, code.hex(), error, error_by_label[labels[vec_id]], checksum)
        for vec_id, code, error in codes
    ]
    assert_same_rows(queries.embedding_codes(spark, sample_dir), expected)


@pytest.mark.parametrize("entries, rounds", [(1, 1), (20, 5), (256, 0)])
def test_handles_edge_case_rows_ties_and_duplicate_vectors(spark, entries, rounds):
    rows = list(enumerate(np.random.default_rng(0).normal(0, 1, (150, 6)).tolist()))
    rows += [(-n, rows[3][1]) for n in range(5)] + [
        (1000 + n, rows[3][1]) for n in range(70)
    ]
    rows += [
        *INVALID_VECTORS,
        (None, [2.0] * 6),
        (-50, []),
        (-40, [0.9]),
        (1 << 60, [1.0] * 7),
        rows[9],
        rows[9],
    ]
    compressed = compress_vectors(
        make_embeddings_df(spark, rows).repartition(3),
        3,
        entries,
        rounds,
        scale=2,
        keep=["code"],
    )
    codes, codebooks = brute_force_kmeans(rows, 3, entries, rounds, scale=2)
    assert compressed.codebooks.tolist() == codebooks
    assert_same_rows(compressed.codes.filter("kept.code = 'extra'").drop("kept"), codes)


def test_reconstruction_error_matches_and_bounds_prune_most_searches(spark):
    rng = np.random.default_rng(2)
    matrix = np.tile(rng.normal(0, 1, (32, 8)), (60, 1)) + rng.normal(
        0, 0.2, (32 * 60, 8)
    )
    compressed = compress_vectors(
        make_embeddings_df(spark, enumerate(matrix.tolist())), parts=2, entries=32
    )
    for row in compressed.codes.collect():
        assert (
            (compressed.decode(row.code) - np.floor(1024 * matrix[row.vec_id])) ** 2
        ).sum() == row.error
    first_stats, *_, last_stats = compressed.work
    assert first_stats == {"bounded": 0, "verified": 0, "searched": 2 * len(matrix)}
    assert last_stats["bounded"] > last_stats["verified"] > last_stats[
        "searched"
    ] and sum(last_stats.values()) == 2 * len(matrix)
    assert not list(
        Path(get_shared_root(spark).removeprefix("file:")).glob("vector-codes-*")
    )


@pytest.mark.parametrize("rows", [[], INVALID_VECTORS])
def test_returns_no_codes_without_valid_vectors(spark, rows):
    compressed = compress_vectors(make_embeddings_df(spark, rows), rounds=1)
    assert compressed.codes.isEmpty() and compressed.codes.columns == [
        "vec_id",
        "kept",
        "code",
        "error",
    ]
    assert compressed.codebooks.size == 0


@pytest.mark.parametrize(
    "spread, width, entries",
    [(3, 2, 40), (50, 3, 64), (1000, 16, 30), (1 << 27, 2, 25), (9, 1, 3)],
)
def test_distance_bounds_remain_valid_as_bound_count_adapts(spread, width, entries):
    rng = np.random.default_rng(spread)
    points = rng.integers(-spread, spread, (1500, width))
    codebook, candidate_counts = points[:entries], []
    bounds = distance_bounds.search(points, codebook)
    for step in range(60):
        # Periodically perturb the centroids so that points need the candidate centroids they stopped tracking.
        jitter = rng.integers(-1 - spread // 8, 2 + spread // 8, codebook.shape) * (
            step % 20 > 15
        )
        previous_codebook = codebook
        codebook = moved(points, codebook) + jitter
        bounds, _ = distance_bounds.update(points, previous_codebook, codebook, bounds)
        candidate_counts.append(bounds.rivals.shape[1])

        squared_distances = pairwise_squared_distances(points, codebook)
        point_indices = np.arange(len(points))
        assert (bounds.nearest == squared_distances.argmin(axis=1)).all() and (
            bounds.upper**2 >= squared_distances.min(axis=1)
        ).all()
        assert (np.diff(bounds.lower) >= 0).all()
        for excluded_indices, lower in zip(
            [bounds.nearest, *bounds.rivals.T], bounds.lower.T
        ):
            squared_distances[point_indices, excluded_indices] = 1 << 62
            assert (lower**2 <= squared_distances.min(axis=1)).all()
    if spread in (50, 1 << 27):
        assert min(np.diff(candidate_counts)) < 0 < max(np.diff(candidate_counts))
