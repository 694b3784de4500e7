"""Byte-level BPE encoding and decoding with Spark's higher-order functions.

Blocks of documents are pre-tokenized into words, and their distinct words are hash-partitioned into shards. Each
shard applies the BPE merges to its distinct words, looking up ranks in a literal map. The token ids are shuffled
back to the blocks and concatenated per document. Decoding concatenates the tokens' bytes.

Merging is quadratic in word length, so long words are processed in windows, which gives the same result.

For a large corpus, blocks are hashed into pools, each with its own shards. A word is then encoded once per pool, but
shard requests stay large and the shard of a frequent word receives requests from a bounded number of blocks.
"""

import base64
import json
import math
import zlib
from collections.abc import Callable, Iterator, Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_position,
    array_repeat,
    coalesce,
    concat,
    crc32,
    expr,
    flatten,
    from_json,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    sequence,
    shiftleft,
    split,
    str_to_map,
    struct,
    substring,
    transform,
    transform_keys,
    unhex,
    when,
)

from thermatlas.llm.batches import (
    EncodedWords,
    iter_blocks,
    hash_strings,
    to_list_array,
    lengths_to_offsets,
)
from thermatlas.llm.split_patterns import SplitPattern
from thermatlas.llm.tables import partition_count, partition_count_for_groups
from thermatlas.llm.word_blocks import (
    to_single_row_list,
    compress_numbers,
    store_word_blocks,
    decompress_numbers,
    read_block_words,
)

Ranks = Mapping[bytes, int]
# Maps the start and end of a span within a word to the end positions of its tokens. Positions are 1-based.
_Fold = Callable[[Column, Column], Column]

# Pre-tokenization regex for GPT-2 style vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Window and section sizes for merging long words. Windows are grouped into sections to avoid copying the whole word's
# tokens for every window.
WINDOW_BYTES, SECTION_BYTES = 128, 1 << 14

_REQUEST_SCHEMA = "shard bigint, block bigint, lengths binary, letters binary"
_SHARD_SCHEMA = "shard bigint, words array<binary>, parcels array<struct<block: bigint, slots: array<int>>>"
_ENCODED_SCHEMA = "doc_id bigint, ids array<int>, packed binary"
_SHARD_WORDS, _SHARD_BYTES = 500_000, 16 << 20
_POOL_SHARDS = 512
_BATCH_ROWS = 256
_SPLIT_BYTES = 1 << 20
_BUCKETS = 1 << 15
# While merging, each part is packed into one integer: its merge rank with the next part (high bits) and its position.
_POSITION_BITS = 30
_NO_MERGE = (1 << 31) - 1


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file with one base64 token and its rank per line. The rank is also the token id."""
    lines = filter(None, Path(path).read_bytes().splitlines())
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


def encode(
    docs: DataFrame,
    ranks: Ranks,
    pattern: str = SPLIT_PATTERN,
    block_bytes: int = 32 << 20,
) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of each row's full text. Null and empty texts produce no ids.

    ``packed`` holds the same ids as little-endian 32-bit integers, the format that training loaders memory-map.
    Each match of ``pattern`` is encoded independently, regardless of length. Rank ties go to the leftmost pair, and
    there are no special tokens. ``block_bytes`` trades memory against shuffle size and never affects the ids.
    """
    if (
        any(bytes([byte]) not in ranks for byte in range(256))
        or max(ranks.values()) >= _NO_MERGE
    ):
        raise ValueError(
            f"The vocabulary needs a token for each of the 256 bytes, and ranks below {_NO_MERGE}"
        )
    spark = docs.sparkSession
    splitter = SplitPattern(pattern)
    blocks = store_word_blocks(
        docs, lambda texts: _pretokenize(texts, splitter), block_bytes
    )
    n_words, n_bytes = (
        total or 0
        for total in blocks.agg(F.sum("n_distinct"), F.sum("distinct_bytes")).first()
    )
    total_shards = max(
        partition_count(spark, n_words, _SHARD_WORDS),
        partition_count(spark, n_bytes, _SHARD_BYTES),
    )
    n_pools = math.ceil(total_shards / _POOL_SHARDS)
    shards_per_pool = math.ceil(total_shards / n_pools)

    def encode_words(rank_map: Column) -> Column:
        return transform("words", lambda word: _encode_word(word, rank_map))

    def build_responses(word_ids: Column) -> Column:
        def build_response(request: Column) -> Column:
            ids = flatten(transform(request.slots, lambda slot: word_ids[slot]))
            sizes = transform(request.slots, lambda slot: F.size(word_ids[slot]))
            return struct(
                request.block.alias("asker"), ids.alias("ids"), sizes.alias("sizes")
            )

        return transform("parcels", build_response)

    responses = (
        blocks.select("block", "words")
        .mapInArrow(
            lambda batches: _build_shard_requests(batches, shards_per_pool),
            _REQUEST_SCHEMA,
        )
        .withColumn(
            "shard",
            expr(f"shard + {shards_per_pool} * pmod(xxhash64(block), {n_pools})"),
        )
        # Encoding is far more expensive than the input size suggests, so these partitions must not be coalesced.
        .repartition(partition_count_for_groups(total_shards), "shard")
        .groupBy("shard")
        .applyInArrow(_deduplicate_words, _SHARD_SCHEMA)
        .select(
            "shard",
            inline(_let(_let(_build_rank_map(ranks), encode_words), build_responses)),
        )
    )
    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("asker"))
        .applyInArrow(
            lambda block, results: _encode_block(block, results, shards_per_pool),
            _ENCODED_SCHEMA,
        )
    )


def decode(ids: Column, ranks: Ranks) -> Column:
    """Decode an array of token ids to bytes. Null input returns null, and unknown ids decode to U+FFFD."""
    tokens = {rank: token for token, rank in ranks.items()}
    tokens_b64 = [
        base64.b64encode(tokens[rank]).decode() if rank in tokens else None
        for rank in range(max(tokens) + 1)
    ]
    # Only strings can be joined in linear time. Casting to string and back preserves all bytes.
    vocabulary = from_json(lit(json.dumps(tokens_b64)), "array<binary>").cast(
        "array<string>"
    )
    return array_join(
        transform(ids, lambda token_id: get(vocabulary, token_id)), "", "\ufffd"
    ).cast("binary")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once by using it to seed an aggregate over an empty array."""
    return aggregate(array(), value, lambda acc, _: acc, lambda acc: body(acc))


def _build_rank_map(ranks: Ranks) -> Column:
    """Build a literal rank lookup with one small map per CRC-32 bucket, since Spark map lookups are linear scans."""
    buckets = [[] for _ in range(_BUCKETS)]
    for token, rank in ranks.items():
        buckets[zlib.crc32(token) % _BUCKETS].append(f"{token.hex()}:{rank}")

    def parse_bucket(bucket: Column) -> Column:
        return transform_keys(
            str_to_map(bucket).cast("map<string, int>"), lambda token, _: unhex(token)
        )

    return transform(split(lit(";".join(map(",".join, buckets))), ";"), parse_bucket)


def _encode_word(word: Column, rank_map: Column) -> Column:
    """Return a word's token ids, skipping the BPE merges if the whole word is in the vocabulary."""
    first, size = lit(1), length(word)

    def lookup_rank(piece: Column) -> Column:
        return rank_map[crc32(piece).bitwiseAND(_BUCKETS - 1)][piece]

    def get_span_rank(start: Column, end: Column) -> Column:
        return _let(substring(word, start, end - start), lookup_rank)

    def fold(start: Column, end: Column) -> Column:
        return _merge_parts(start, end, get_span_rank)

    def to_token_ids(ends: Column) -> Column:
        return transform(
            ends,
            lambda end, index: get_span_rank(
                coalesce(get(ends, index - 1), first), end
            ),
        )

    windowed_fold = _make_windowed_fold(
        _make_windowed_fold(fold, WINDOW_BYTES), SECTION_BYTES
    )
    ends = when(size <= WINDOW_BYTES, fold(first, size + 1)).otherwise(
        windowed_fold(first, size + 1)
    )
    return when(lookup_rank(word).isNull(), _let(ends, to_token_ids)).otherwise(
        array(lookup_rank(word))
    )


def _merge_parts(
    first: Column, last: Column, get_span_rank: Callable[[Column, Column], Column]
) -> Column:
    """Split a span into single bytes and merge the lowest-ranked adjacent pair until no pair has a rank.

    A leading null and a trailing end marker act as sentinels, so the first and last parts need no special case.
    """
    position_limit = 1 << _POSITION_BITS
    unmergeable = _NO_MERGE << _POSITION_BITS

    def pack_part(start: Column, next_end: Column) -> Column:
        rank = coalesce(get_span_rank(start, next_end), lit(_NO_MERGE))
        return shiftleft(rank.cast("long"), _POSITION_BITS).bitwiseOR(start)

    def unpack_position(part: Column) -> Column:
        return part.bitwiseAND(position_limit - 1).cast("int")

    def merge_at(parts: Column, index: Column) -> Column:
        prev_start, start, end, next_end = (
            unpack_position(get(parts, index + offset)) for offset in (-2, -1, 1, 2)
        )
        reranked = array(pack_part(prev_start, end), pack_part(start, next_end))
        return concat(
            F.slice(parts, 1, index - 2),
            reranked,
            F.slice(parts, index + 2, position_limit),
        )

    def merge_best(parts: Column, _: Column) -> Column:
        def merge(best: Column) -> Column:
            merged = _let(
                array_position(parts, best).cast("int"),
                lambda index: merge_at(parts, index),
            )
            return when(best < unmergeable, merged).otherwise(parts)

        return _let(array_min(parts), merge)

    pairs = array_repeat(lit(0), last - first - 1)
    initial_parts = concat(
        array(lit(None).cast("long")),
        transform(pairs, lambda _, index: pack_part(first + index, first + index + 2)),
        array(last + (unmergeable - 1), last + unmergeable),
    )
    return aggregate(
        pairs,
        initial_parts,
        merge_best,
        lambda parts: transform(F.slice(parts, 3, position_limit), unpack_position),
    )


def _make_windowed_fold(fold: _Fold, width: int) -> _Fold:
    """Return an equivalent fold that processes only ``width`` new bytes at a time.

    A token sequence is the BPE encoding of its bytes if and only if the same holds for every adjacent pair: the first
    merge across a boundary would also occur for that pair in isolation. Each window is therefore re-encoded with the
    last few preceding tokens. If the first of those is unchanged, all pairs are valid. Otherwise the lookback doubles.
    """

    def append_window(boundaries: Column, end: Column) -> Column:
        def reencode_suffix(prefix_len: Column) -> Column:
            def concat_if_valid(ends: Column) -> Column:
                is_valid = (prefix_len == 1) | (ends[0] == get(boundaries, prefix_len))
                return when(is_valid, concat(F.slice(boundaries, 1, prefix_len), ends))

            return _let(fold(boundaries[prefix_len - 1], end), concat_if_valid)

        def try_lookback(acc: Column, lookback: Column) -> Column:
            return coalesce(
                acc,
                _let(greatest(F.size(boundaries) - lookback, lit(1)), reencode_suffix),
            )

        lookbacks = lit([2 << step for step in range(_POSITION_BITS)])
        return aggregate(lookbacks, lit(None).cast("array<int>"), try_lookback)

    def fold_windows(start: Column, end: Column) -> Column:
        ends = transform(
            sequence(start, end - 1, lit(width)),
            lambda first: least(first + width, end),
        )
        return aggregate(
            ends, array(start), append_window, lambda acc: F.slice(acc, 2, F.size(acc))
        )

    return fold_windows


def _pretokenize(texts: pa.ChunkedArray, splitter: SplitPattern) -> EncodedWords:
    """Split texts into words. The default pattern never matches across phrases, so it runs once per distinct phrase."""
    if splitter.pattern != SPLIT_PATTERN:
        return _regex_tokenize(texts, splitter)
    phrases = _dictionary_encode(*zip(*map(_split_phrases, texts.chunks)))
    words = _regex_tokenize(phrases.distinct, splitter)
    codes = _expand_word_lists(phrases, to_list_array(words.codes, words.lengths))
    return EncodedWords(
        words.distinct,
        codes.values.to_numpy(),
        codes.value_lengths().to_numpy().astype(np.int64),
    )


def _split_phrases(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before each space that follows a character from ``!`` to DEL or U+00C0 to U+07FF (all non-whitespace).

    Returns the phrases as a zero-copy view of the texts, and the number of phrases per text.
    """
    texts = texts.cast(pa.string())
    _, offsets, buffer = texts.buffers()
    starts = np.frombuffer(offsets, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(buffer, np.uint8)[starts[0] : starts[-1]]
    is_boundary = np.zeros(len(data) + 1, bool)
    follows_non_space = (data[1:-1] > 32) & (data[1:-1] < 128) | (data[:-2] >= 0xC3) & (
        data[:-2] < 0xE0
    )
    is_boundary[2:-1] = follows_non_space & (data[2:] == 32)
    is_boundary[starts - starts[0]] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32) + starts[0]
    phrases = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), buffer
    )
    return phrases, np.diff(np.searchsorted(boundaries, starts))


def _dictionary_encode(
    chunks: Sequence[pa.Array], lengths: Sequence[np.ndarray]
) -> EncodedWords:
    encoded = pa.chunked_array(chunks).dictionary_encode().combine_chunks()
    return EncodedWords(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.concatenate(lengths).astype(np.int64),
    )


def _regex_tokenize(
    texts: pa.Array | pa.ChunkedArray, splitter: SplitPattern
) -> EncodedWords:
    chunks = [pa.array([], pa.binary())]
    lengths = [np.empty(0)]
    for block in iter_blocks(pa.table({"text": texts}).to_batches(), _SPLIT_BYTES):
        words = splitter.words(block["text"])
        chunks.append(words.values)
        lengths.append(words.value_lengths().to_numpy())
    return _dictionary_encode(chunks, lengths)


def _expand_word_lists(words: EncodedWords, lists: pa.ListArray) -> pa.ListArray:
    """Replace each word with its entry in ``lists`` and concatenate the results per text."""
    expanded = lists.take(words.codes)
    return to_list_array(
        expanded.values,
        np.diff(expanded.offsets.to_numpy()[lengths_to_offsets(words.lengths)]),
    )


def _partition_words(words: pa.Array, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash-partition words, returning the indices that sort them by shard and the sorted shard ids."""
    shard_ids = (hash_strings(words) % np.uint64(shards)).astype(np.int64)
    order = np.argsort(shard_ids, kind="stable")
    return order, shard_ids[order]


def _build_shard_requests(
    batches: Iterator[pa.RecordBatch], shards: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block, words in zip(batch["block"], batch["words"]):
            order, shard_ids = _partition_words(words.values, shards)
            shard_ids, sizes = np.unique(shard_ids, return_counts=True)
            requests = to_list_array(words.values.take(order), sizes)
            lengths = (
                compress_numbers(
                    pc.binary_length(request.values).to_numpy().astype(np.int32)
                )
                for request in requests
            )
            payloads = map(
                zstandard.compress,
                pc.binary_join(
                    requests, pa.scalar(b"", requests.values.type)
                ).to_pylist(),
            )
            columns = {
                "lengths": pa.array(lengths, pa.binary()),
                "letters": pa.array(payloads, pa.binary()),
            }
            yield pa.record_batch(
                {
                    "shard": shard_ids,
                    "block": pa.repeat(block, len(shard_ids)),
                    **columns,
                }
            )


def _deduplicate_words(parcels: pa.Table) -> pa.Table:
    """Return one row with a shard's distinct words and each request's indices into that list."""
    lengths = [
        decompress_numbers(compressed, np.int32)
        for compressed in parcels["lengths"].to_pylist()
    ]
    data = b"".join(map(zstandard.decompress, parcels["letters"].to_pylist()))
    offsets = lengths_to_offsets(np.concatenate(lengths)).astype(np.int32)
    words = pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
    encoded = words.dictionary_encode()
    slots = to_list_array(encoded.indices, list(map(len, lengths)))
    requests = pa.StructArray.from_arrays(
        [parcels["block"].combine_chunks(), slots], ["block", "slots"]
    )
    return pa.table(
        {
            "shard": parcels["shard"][:1],
            "words": to_single_row_list(encoded.dictionary),
            "parcels": to_single_row_list(requests),
        }
    )


def _encode_block(block: pa.Table, responses: pa.Table, shards: int) -> pa.Table:
    """Replace each word in a block's documents with its token ids."""
    words = read_block_words(block, 0)
    inverse_order = np.argsort(_partition_words(words.distinct, shards)[0]).astype(
        np.int32
    )
    ids, sizes = (
        column.combine_chunks().flatten()
        for column in responses.sort_by("shard").select(["ids", "sizes"])
    )
    ids = _expand_word_lists(
        words, to_list_array(ids, sizes.to_numpy()).take(inverse_order)
    )
    buffers = 4 * ids.offsets.to_numpy(), ids.values.to_numpy().astype(
        "<i4", copy=False
    )
    packed = pa.Array.from_buffers(
        pa.binary(), len(ids), [None, *map(pa.py_buffer, buffers)]
    )
    encoded = pa.table(
        {"doc_id": block["doc_ids"][0].values, "ids": ids, "packed": packed}
    )
    return pa.Table.from_batches(encoded.to_batches(_BATCH_ROWS))
