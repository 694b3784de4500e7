"""Vectorised helpers for the Arrow batches that tasks work on."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext

# Byte translations for ``split_words``: none, A-Z to a-z, and that with spaces for ASCII punctuation and controls.
IDENTITY_TABLE = bytes(range(256))
LOWERCASE_TABLE = IDENTITY_TABLE.lower()
STRIP_PUNCTUATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in LOWERCASE_TABLE
)

# What a row counts for beside its text, so that a run of empty texts also fills a block.
_ROW_BYTES = 32


class EncodedWords(NamedTuple):
    """The words of several texts: each distinct word once, every occurrence as its index, and each text's count."""

    distinct: pa.Array
    codes: np.ndarray
    lengths: np.ndarray

    def owners(self) -> np.ndarray:
        """For each occurrence, the index of its text."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)


def iter_blocks(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.Table]:
    """Regroup batches into tables with about ``max_bytes`` of ``text``. No text is cut, however long."""
    held, room = [], max_bytes
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + _ROW_BYTES
        while len(sizes):
            taken = int(np.searchsorted(np.cumsum(sizes), room)) + 1
            held.append(batch[:taken])
            room -= sizes[:taken].sum()
            batch, sizes = batch[taken:], sizes[taken:]
            if room <= 0:
                yield pa.Table.from_batches(held)
                held, room = [], max_bytes
    if held:
        yield pa.Table.from_batches(held)


def iter_blocks_with_ids(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[tuple[int, pa.Table]]:
    """Like :func:`blocks_of`, with a number that no other block of the stage has."""
    return enumerate(
        iter_blocks(batches, max_bytes), TaskContext.get().partitionId() << 32
    )


def split_words(
    texts: pa.Array | pa.ChunkedArray, translation: bytes = LOWERCASE_TABLE
) -> EncodedWords:
    """Translate the bytes of non-null texts, and then cut them at ASCII white space."""
    texts = texts.cast(pa.large_string())
    texts = pa.concat_arrays(
        texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]
    )
    _, offsets, data = texts.buffers()
    translated = pa.py_buffer(data.to_pybytes().translate(translation))
    pieces = pc.ascii_split_whitespace(
        pa.Array.from_buffers(texts.type, len(texts), [None, offsets, translated])
    )
    return dictionary_encode_words(pieces)


def dictionary_encode_words(pieces: pa.ListArray) -> EncodedWords:
    """Number the non-empty strings in lists of strings."""
    flat = pieces.flatten()
    filled = pc.binary_length(flat).to_numpy() > 0
    coded = flat.filter(filled).dictionary_encode()
    return EncodedWords(
        coded.dictionary,
        coded.indices.to_numpy(),
        np.diff(lengths_to_offsets(filled)[pieces.offsets.to_numpy()]),
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string that is the same in every task."""
    raw = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, raw), np.uint64, len(raw))


def chain_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The hash of each ordered pair of 64-bit hashes, stirred with the SplitMix64 constants."""
    mixed = first * np.uint64(0x9E3779B97F4A7C15) + second
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs starts, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the row before it in any column."""
    starts = np.arange(len(columns[0])) == 0
    for column in columns:
        starts[1:] |= column[1:] != column[:-1]
    return starts


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: int = 0
) -> np.ndarray:
    """Look ``wanted`` up among sorted ``keys``."""
    if not len(keys):
        return np.full(len(wanted), missing, values.dtype)
    places = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[places] == wanted, values[places], missing)


def to_list_array(
    values: pa.Array | np.ndarray, lengths: np.ndarray | list[int]
) -> pa.ListArray:
    """Cut ``values`` into consecutive lists."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )
