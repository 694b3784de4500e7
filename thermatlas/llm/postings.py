"""Match phrases by intersecting the positional posting lists of one index segment."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from thermatlas.llm.batches import lengths_to_offsets, concat_ranges, run_start_mask

# Number of candidate positions to intersect per batch.
CANDIDATES_PER_STEP = 1 << 19

_POSITION_MASK = (1 << 32) - 1
_INVALID_POSITION = 1 << 31


class Segment:
    """The posting lists fetched from a segment, packed into one sorted array of (term, position) pairs."""

    def __init__(self, stored: pa.Table):
        self.terms = stored["term"].combine_chunks()
        posting_lists = stored["positions"].combine_chunks()
        self.sizes = posting_lists.value_lengths().to_numpy()
        self.starts = lengths_to_offsets(self.sizes)
        self.pairs = (
            np.repeat(np.arange(len(posting_lists)) << 32, self.sizes)
            | posting_lists.flatten().to_numpy()
        )
        self.document_ends = posting_lists[
            self.terms.index("").as_py()
        ].values.to_numpy()

    def search(self, queries: pa.Table, slop: int) -> pa.Table:
        """Return the spans that match each query's ``terms``, merged per document ``slot`` and ``item_id``."""
        terms = queries["terms"].combine_chunks()
        items = (
            queries["item_id"]
            .combine_chunks()
            .dictionary_encode(null_encoding="encode")
        )
        term_ids = (
            pc.index_in(terms.flatten(), self.terms)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        lengths = terms.value_lengths().to_numpy()
        offsets = lengths_to_offsets(lengths)[:-1]

        matches = np.empty((3, 0), np.int64)
        for length in np.unique(lengths):
            query_indices = np.flatnonzero(lengths == length)
            phrases = term_ids[offsets[query_indices, None] + np.arange(length)]
            has_all_terms = (phrases >= 0).all(axis=1)
            item_codes = items.indices.to_numpy()[query_indices[has_all_terms]]
            for phrase_idx, start, end in self._occurrences(
                phrases[has_all_terms], slop
            ):
                matches = _merge_intervals(
                    np.hstack([matches, [item_codes[phrase_idx], start, end]])
                )

        item, start, end = matches
        slot = self._slots(start)
        document_start = np.append(0, self.document_ends)[slot]
        span_columns = {"start": start - document_start, "end": end - document_start}
        return pa.table(
            {"slot": slot, "item_id": items.dictionary.take(item), **span_columns}
        )

    def _occurrences(
        self, phrases: np.ndarray, slop: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (phrase index, start, earliest exclusive end) for matches of equal-length phrases."""
        rarity_order = np.argsort(self.sizes[phrases], axis=1, kind="stable")
        rarest_terms = phrases[np.arange(len(phrases)), rarity_order[:, 0]]
        batch_ids = (
            lengths_to_offsets(self.sizes[rarest_terms])[:-1]
            * (slop + 1)
            // CANDIDATES_PER_STEP
        )
        for batch in np.split(
            np.arange(len(phrases)), np.flatnonzero(run_start_mask(batch_ids))[1:]
        ):
            sizes = self.sizes[rarest_terms[batch]]
            phrase_idx = np.repeat(batch, sizes)
            start = (
                self.pairs[concat_ranges(self.starts[rarest_terms[batch]], sizes)]
                & _POSITION_MASK
            ) - rarity_order[phrase_idx, 0]
            for offsets in rarity_order.T[1:]:
                expected = start + offsets[phrase_idx]
                within_slop = (
                    self._next(
                        phrases[phrase_idx, offsets[phrase_idx]], expected - slop
                    )
                    <= expected + slop
                )
                phrase_idx = phrase_idx[within_slop]
                start = start[within_slop]

            # Extra words before the rarest term shift the start earlier. Match greedily from each possible start.
            phrase_idx = np.repeat(phrase_idx, slop + 1)
            start = (start[:, None] - np.arange(slop + 1)).ravel()
            start = end = self._next(phrases[phrase_idx, 0], start)
            for column in phrases.T[1:]:
                end = self._next(column[phrase_idx], end + 1)
            is_match = end < np.minimum(
                start + phrases.shape[1] + slop, _INVALID_POSITION
            )
            is_match &= self._slots(start) == self._slots(end)
            yield phrase_idx[is_match], start[is_match], end[is_match] + 1

    def _next(self, term_ids: np.ndarray, min_positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after ``min_positions``, or ``_INVALID_POSITION`` if none exists."""
        search_keys = term_ids << 32 | np.maximum(min_positions, 0)
        pairs = self.pairs.take(np.searchsorted(self.pairs, search_keys), mode="clip")
        return np.where(
            (pairs >> 32 == term_ids) & (pairs >= search_keys),
            pairs & _POSITION_MASK,
            _INVALID_POSITION,
        )

    def _slots(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.document_ends, positions, side="right")


def _merge_intervals(intervals: np.ndarray) -> np.ndarray:
    """Merge overlapping intervals per item. Each array column is an (item, start, end) triple."""
    item, start, end = intervals[:, np.lexsort(intervals[1::-1])]
    running_max_end = np.maximum.accumulate(item << 32 | end)
    is_group_start = (item << 32 | start) >= np.append(0, running_max_end)[:-1]
    return np.array(
        [
            item[is_group_start],
            start[is_group_start],
            running_max_end[np.roll(is_group_start, -1)] & _POSITION_MASK,
        ]
    )
