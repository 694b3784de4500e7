"""Storage for a tokenized corpus as dictionary-encoded blocks.

Each block deduplicates its word or n-gram lookups and batches them into one request per shard.
This avoids skew from frequent words: no task receives a word more than once per block, and texts are never shuffled.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from thermatlas.llm.batches import EncodedWords, to_list_array, iter_blocks_with_ids
from thermatlas.llm.documents import prepare_udf_input
from thermatlas.llm.tables import partition_count, write_partitioned
from thermatlas.workspace import new_folder

_SCHEMA = (
    "block bigint, doc_ids array<bigint>, marks array<boolean>, lengths array<bigint>, "
    "n_distinct bigint, distinct_bytes bigint, words array<binary>, codes binary"
)


def store_word_blocks(
    docs: DataFrame,
    tokenizer: Callable[[pa.ChunkedArray], EncodedWords],
    block_bytes: int,
    flag: Column | None = None,
    text_bytes: int = 0,
) -> DataFrame:
    """Tokenize documents and store them in blocks of about ``block_bytes`` of text.

    ``flag`` is a boolean expression evaluated per document and stored in ``marks``. If ``text_bytes``, the total
    text size, is given, the table has about one partition per block.
    """

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, block in iter_blocks_with_ids(batches, block_bytes):
            words = tokenizer(block["text"])
            yield pa.record_batch(
                {
                    "block": [block_id],
                    "doc_ids": to_single_row_list(block["doc_id"].combine_chunks()),
                    "marks": to_single_row_list(block["mark"].combine_chunks()),
                    "lengths": to_single_row_list(words.lengths),
                    "n_distinct": [len(words.distinct)],
                    "distinct_bytes": [words.distinct.nbytes],
                    "words": to_single_row_list(words.distinct.cast(pa.binary())),
                    "codes": [compress_numbers(words.codes)],
                }
            )

    spark = docs.sparkSession
    texts = prepare_udf_input(
        docs, (lit(False) if flag is None else flag.eqNullSafe(True)).alias("mark")
    )
    blocks = texts.mapInArrow(tokenize, _SCHEMA)
    partitions = partition_count(spark, text_bytes, block_bytes)
    return write_partitioned(
        blocks, new_folder(spark, "word-blocks"), "block", partitions
    )


def read_block_words(blocks: pa.RecordBatch | pa.Table, row: int) -> EncodedWords:
    """Read the dictionary-encoded words of one stored block."""
    codes = decompress_numbers(blocks["codes"][row].as_py(), np.int32)
    return EncodedWords(
        blocks["words"][row].values, codes, blocks["lengths"][row].values.to_numpy()
    )


def to_single_row_list(values: pa.Array | np.ndarray) -> pa.ListArray:
    """Wrap ``values`` in a single-row list array."""
    return to_list_array(values, [len(values)])


def compress_numbers(numbers: np.ndarray) -> bytes:
    """Compress an array with Zstandard, splitting it into byte planes first so that small values compress well."""
    return zstandard.compress(
        numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes(), 1
    )


def decompress_numbers(compressed: bytes, dtype: type) -> np.ndarray:
    """Restore an array compressed by :func:`compress_numbers`."""
    planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(
        np.dtype(dtype).itemsize, -1
    )
    return planes.T.ravel().view(dtype)
