"""Incremental nearest-centroid assignment with adaptive distance bounds (Drake and Hamerly, 2012).

Each point stores an upper bound on the distance to its centroid, its ``b`` next closest centroids (the candidates)
with ascending lower bounds, and one outer bound for all others. When centroids move, the bounds are loosened using
the triangle inequality, and distances are recomputed only for centroids that can no longer be pruned.

Bounds are integers, rounded outwards, and prune a centroid only if it is strictly farther. All remaining cases,
including ties, are resolved with exact integer squared distances.
"""

from collections import Counter
from typing import NamedTuple

import numpy as np

from thermatlas.llm.vectors import inner_products, require_exact_products

MIN_RIVALS, MAX_RIVALS = 2, 16
# Double the number of candidates if the outer bound fails for more than this fraction of the points.
OVERFLOW_SHARE = 0.1
# How a point was assigned: from its bounds alone, by checking some of its candidates, or by searching all centroids.
OUTCOMES = ("bounded", "verified", "searched")

_MAX_DISTANCE = 1 << 62


class Bounds(NamedTuple):
    """Distance bounds, one row per point. ``lower`` has a column per candidate in ``rivals``, then the outer bound."""

    nearest: np.ndarray
    upper: np.ndarray
    rivals: np.ndarray
    lower: np.ndarray


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Compute exact squared distances along the last axis."""
    differences = points - others
    return np.einsum("...i,...i->...", differences, differences)


def search(points: np.ndarray, codebook: np.ndarray, b: int = MAX_RIVALS) -> Bounds:
    """Compute new bounds with up to ``b`` candidates by exhaustive search. Ties go to the lower index."""
    b = min(b, len(codebook) - 1)
    for vectors in (points, codebook):
        require_exact_products(vectors, vectors)
    sq_dists = squared_distances(points, 0)[:, None] + squared_distances(codebook, 0)
    sq_dists -= 2 * inner_products(points, codebook)
    nearest_idx = np.arange(len(points)), sq_dists.argmin(axis=1)
    upper, sq_dists[nearest_idx] = _ceil_sqrt(sq_dists[nearest_idx]), _MAX_DISTANCE
    candidates = np.argpartition(sq_dists, b)[:, : b + 1]
    candidates = _take_per_row(
        candidates, np.argsort(_take_per_row(sq_dists, candidates))
    )
    return Bounds(
        nearest_idx[1],
        upper,
        candidates[:, :b],
        _floor_sqrt(_take_per_row(sq_dists, candidates)),
    )


def update(
    points: np.ndarray,
    prev_codebook: np.ndarray,
    codebook: np.ndarray,
    prev_bounds: Bounds,
) -> tuple[Bounds, Counter]:
    """Update bounds that are valid for ``prev_codebook`` to ``codebook``, and count the :data:`OUTCOMES`."""
    bounds = _loosen_bounds(
        prev_bounds, _ceil_sqrt(squared_distances(prev_codebook, codebook))
    )
    ambiguous = np.flatnonzero(bounds.lower[:, 0] <= bounds.upper)
    bounds.upper[ambiguous] = _ceil_sqrt(
        squared_distances(points[ambiguous], codebook[bounds.nearest[ambiguous]])
    )

    n_candidates = np.count_nonzero(bounds.lower <= bounds.upper[:, None], axis=1)
    needs_search = n_candidates > bounds.rivals.shape[1]
    n_candidates[needs_search] = 0
    for count in np.unique(n_candidates[n_candidates > 0]):
        _verify(points, codebook, bounds, np.flatnonzero(n_candidates == count), count)

    target_b = (
        2 * bounds.rivals.shape[1]
        if needs_search.mean() > OVERFLOW_SHARE
        else n_candidates.max()
    )
    b = min(np.clip(target_b, MIN_RIVALS, MAX_RIVALS), len(codebook) - 1)
    bounds = _resize_bounds(_sort_bounds(bounds), b)
    for field, recomputed in zip(bounds, search(points[needs_search], codebook, b)):
        field[needs_search] = recomputed
    verified = np.count_nonzero(n_candidates)
    searched = np.count_nonzero(needs_search)
    return bounds, Counter(
        bounded=len(points) - verified - searched, verified=verified, searched=searched
    )


def _loosen_bounds(bounds: Bounds, centroid_shifts: np.ndarray) -> Bounds:
    lower_shifts = np.column_stack(
        (
            centroid_shifts[bounds.rivals],
            np.full(len(bounds.nearest), centroid_shifts.max()),
        )
    )
    upper = bounds.upper + centroid_shifts[bounds.nearest]
    lower = np.maximum(bounds.lower - lower_shifts, 0)
    return _sort_bounds(Bounds(bounds.nearest.copy(), upper, bounds.rivals, lower))


def _sort_bounds(bounds: Bounds) -> Bounds:
    """Sort candidates by lower bound, capped at the outer bound so that each also holds for all later centroids."""
    order = np.argsort(bounds.lower[:, :-1])
    outer = bounds.lower[:, -1:]
    lower = np.hstack((np.minimum(_take_per_row(bounds.lower, order), outer), outer))
    return bounds._replace(rivals=_take_per_row(bounds.rivals, order), lower=lower)


def _verify(
    points: np.ndarray,
    codebook: np.ndarray,
    bounds: Bounds,
    rows: np.ndarray,
    count: int,
) -> None:
    """Reassign ``rows`` in place to the nearest of their current centroid and first ``count`` candidates."""
    candidates = np.column_stack((bounds.nearest[rows], bounds.rivals[rows, :count]))
    sq_dists = squared_distances(points[rows, None], codebook[candidates])
    order = np.lexsort((candidates, sq_dists))
    candidates = _take_per_row(candidates, order)
    sq_dists = _take_per_row(sq_dists, order)
    bounds.nearest[rows], bounds.upper[rows] = candidates[:, 0], _ceil_sqrt(
        sq_dists[:, 0]
    )
    bounds.rivals[rows, :count], bounds.lower[rows, :count] = candidates[
        :, 1:
    ], _floor_sqrt(sq_dists[:, 1:])


def _resize_bounds(bounds: Bounds, b: int) -> Bounds:
    """Resize to ``b`` candidates.

    When shrinking, the next lower bound becomes the outer bound. When growing, the last candidate is repeated with
    the outer bound as its lower bound.
    """
    padding = (0, 0), (0, max(b - bounds.rivals.shape[1], 0))
    candidates = np.pad(bounds.rivals[:, :b], padding, "edge")
    lower = np.pad(bounds.lower[:, : b + 1], padding, "edge")
    return bounds._replace(rivals=candidates, lower=lower)


def _take_per_row(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    return np.take_along_axis(values, indices, axis=1)


def _floor_sqrt(squares: np.ndarray) -> np.ndarray:
    roots = np.sqrt(squares).astype(np.int64)
    return roots - (roots**2 > squares) + ((roots + 1) ** 2 <= squares)


def _ceil_sqrt(squares: np.ndarray) -> np.ndarray:
    roots = _floor_sqrt(squares)
    return roots + (roots**2 < squares)
