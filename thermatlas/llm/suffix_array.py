"""Find repeated substrings in concatenated token streams using a suffix array."""

import numpy as np

from thermatlas.llm.batches import run_start_mask


def sort_suffixes(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``depth`` tokens using prefix doubling, and return their offsets and interval ids.

    Suffixes share a zero-based interval id if their first ``depth`` tokens are equal.
    """
    ranks = tokens.astype(np.int64) + 1
    prefix_length = 1
    while True:
        step = min(prefix_length, depth - prefix_length)
        keys, next_ranks = ranks << 32, ranks[step:]
        keys[: len(next_ranks)] |= next_ranks
        order = np.argsort(keys)
        intervals = np.cumsum(run_start_mask(keys[order]))
        prefix_length += step
        if prefix_length >= depth:
            return order, intervals - 1
        ranks[order] = intervals


def count_shared_substrings(
    tokens: np.ndarray, stream_ids: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one start offset per distinct substring of ``length`` tokens, and the number of streams it starts in.

    Longer repeats consist of overlapping substrings of this length, so suffixes only need sorting to that depth.
    """
    order, intervals = sort_suffixes(tokens, length)
    pairs = np.sort(intervals << 32 | stream_ids[order])
    starts = order[run_start_mask(intervals)]
    counts = np.bincount(pairs[run_start_mask(pairs)] >> 32)
    in_bounds = starts + length <= len(tokens)
    return starts[in_bounds], counts[in_bounds]
