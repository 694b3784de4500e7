"""Small corpora and helpers for testing the document operators."""

import math
import random
import re
import string
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Extra columns whose names collide with the operators' internal columns.
CONFLICTING_COLUMNS = "key row label example score words names ids mark block term fingerprint digest host shards spans".split()

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def prose(seed: int, words: int, vocab_size: int = 400) -> str:
    """Generate synthetic sentences with a Zipf-like word frequency distribution."""
    rng = random.Random(seed)
    syllables = "ba de ki lo mu na po re si tu".split()
    vocab = [
        "".join(syllables[int(digit)] for digit in str(word_id))
        for word_id in range(vocab_size)
    ]
    sampled_words = rng.choices(
        vocab, [1 / (rank + 5) for rank in range(vocab_size)], k=words
    )
    return "".join(
        word + rng.choices([" ", ". ", ".\n"], [30, 3, 1])[0] for word in sampled_words
    ).strip()


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "one"),
    (5, "Two WORDS"),
    (
        6,
        "Ünï İstanbul ΣΑΣ 漢字 🙂 no\u00a0break\u2003em \x00 nul \x1c\x85 it's 12,5 ² e\u0301",
    ),
    (7, prose(7, 80)),
    (7, prose(7, 80)),
    (7, prose(8, 80)),
    (None, prose(9, 70)),
    (None, None),
    (-8, "same " * 3000),
    (1 << 60, prose(10, 60_000)),
]


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def table(
    spark: SparkSession, rows: Iterable[tuple], **columns: pa.DataType
) -> DataFrame:
    records = [dict(zip(columns, row)) for row in rows]
    return with_conflicting_columns(
        spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(columns)))
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())


def items(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, item_id=pa.int64(), text=pa.string())


def labels(spark: SparkSession, label_col: str, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, doc_id=pa.int64(), **{label_col: pa.int32()})


def make_embeddings_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    conflicting_cols = (
        f"'extra' AS {name}"
        for name in ("vector", "query", "rank", "kept", "rows", "code", "error")
    )
    return table(
        spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float64())
    ).selectExpr("*", *conflicting_cols)


def quantize_vectors(
    rows: Iterable[tuple], scale: int
) -> list[tuple[int | None, list[int]]]:
    """Scale and floor each component, dropping rows whose vector is null or has null or non-finite components."""
    valid_rows = (
        row
        for row in rows
        if row[1] is not None
        and all(x is not None and math.isfinite(x) for x in row[1])
    )
    return [
        (vec_id, [math.floor(scale * x) for x in vector])
        for vec_id, vector in valid_rows
    ]


INVALID_VECTORS = [
    (900, None),
    (901, [1.0, None]),
    (902, [math.nan, 1.0]),
    (903, [1.0, -math.inf]),
]


def reference_tokenize(
    text: str | None, pattern: str = r"[^\x20\x09-\x0D]+"
) -> list[str]:
    return re.findall(pattern, (text or "").translate(_ASCII_LOWER))


def junk(seed: int, words: int) -> str:
    """Generate synthetic low-quality text: all caps, symbol noise, menu separators or a single repeated word."""
    tokens = prose(seed, words).split()
    noise_fns = [
        lambda word: word.upper() + "!!",
        lambda word: word + "###",
        lambda word: word + " |",
        lambda _: tokens[0],
    ]
    return " ".join(map(noise_fns[seed % len(noise_fns)], tokens))


def make_labelled_corpus(count: int) -> list[tuple[int, str, int]]:
    """Return ``(doc_id, text, quality)`` rows in which every fifth document is low quality."""
    return [
        (n, (prose if n % 5 else junk)(n, 60 + n % 200), int(n % 5 > 0))
        for n in range(count)
    ]
