"""Classify document quality with gradient-boosted trees over language-independent statistics of the full text."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from thermatlas.llm.batches import (
    EncodedWords,
    to_list_array,
    dictionary_encode_words,
    run_start_mask,
    split_words,
)
from thermatlas.llm.boosting import Forest, fit_forest
from thermatlas.llm.documents import labelled_sample, prepare_udf_input, sanitize_text
from thermatlas.session import prefer_small_arrow_batches

# Byte classes whose relative frequencies in a text are used as features.
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode() + bytes(range(128, 256)),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": string.whitespace.encode(),
    "stops": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+<=>@\\^_`{|}~",
}
STATISTICS = (
    *(f"share_of_{byte_class}" for byte_class in _BYTE_CLASSES),
    "byte_entropy",
    "log_words",
    "bytes_per_word",
    "log_words_per_line",
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "distinct_word_pairs",
    "distinct_lines",
)


def compute_document_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``STATISTICS`` for each non-null text. Ratios with a zero denominator are 0."""
    text_bytes = texts.cast(pa.large_binary()).to_pylist()
    histograms = np.array(
        [
            np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            for text in text_bytes
        ]
    ).reshape(-1, 256)
    sizes = histograms.sum(axis=1)
    byte_freqs = histograms / np.maximum(sizes, 1)[:, None]

    words = split_words(texts)
    lines = dictionary_encode_words(pc.split_pattern(texts, "\n"))
    doc_indices = words.owners()
    n_words = np.maximum(words.lengths, 1)
    n_lines = np.maximum(lines.lengths, 1)
    previous_codes = np.where(run_start_mask(doc_indices), -1, np.roll(words.codes, 1))
    bigrams = pa.array(
        previous_codes.astype(np.int64) << 32 | words.codes
    ).dictionary_encode()
    distinct_words, mode_counts = _distinct_and_mode_counts(words)
    return np.column_stack(
        [
            *(
                byte_freqs[:, list(byte_values)].sum(axis=1)
                for byte_values in _BYTE_CLASSES.values()
            ),
            -(byte_freqs * np.log2(np.where(byte_freqs > 0, byte_freqs, 1))).sum(
                axis=1
            ),
            np.log1p(words.lengths),
            sizes / n_words,
            np.log1p(words.lengths / n_lines),
            distinct_words / n_words,
            mode_counts / n_words,
            np.bincount(doc_indices, words.codes == previous_codes, len(texts))
            / n_words,
            _distinct_and_mode_counts(
                EncodedWords(
                    bigrams.dictionary, bigrams.indices.to_numpy(), words.lengths
                )
            )[0]
            / n_words,
            _distinct_and_mode_counts(lines)[0] / n_lines,
        ]
    )


def fit_quality_classifier(
    docs: DataFrame, labels: DataFrame, max_rows: int = 50_000
) -> Forest:
    """Train a classifier for ``labels.quality`` on the statistics of at most ``max_rows`` labelled documents.

    See :func:`labelled_sample` for which labels are used. If there are none, every text scores 0.5 and is accepted.
    """

    @arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return to_list_array(
            compute_document_statistics(texts).ravel(), [len(STATISTICS)] * len(texts)
        )

    prefer_small_arrow_batches(docs.sparkSession)
    sample = (
        labelled_sample(
            docs, labels, "quality", extract_features(sanitize_text()), max_rows
        )
        .toArrow()
        .sort_by("doc_id")
    )
    features = (
        sample["example"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(STATISTICS))
    )
    return fit_forest(features, sample["label"].to_numpy())


def score_quality(docs: DataFrame, forest: Forest) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability of good quality. Null text is scored as empty."""
    return prepare_udf_input(docs).select(
        "doc_id", _quality_score(col("text"), forest).alias("score")
    )


def drop_low_quality(
    docs: DataFrame, forest: Forest, min_score: float = 0.5
) -> DataFrame:
    """Keep the rows that score at least ``min_score``, preserving all columns."""
    prefer_small_arrow_batches(docs.sparkSession)
    return docs.filter(_quality_score(sanitize_text(), forest) >= min_score)


def _quality_score(text: Column, forest: Forest) -> Column:
    @arrow_udf("double")
    def predict_quality(texts: pa.Array) -> pa.Array:
        return pa.array(forest.probabilities(compute_document_statistics(texts)))

    return predict_quality(text)


def _distinct_and_mode_counts(items: EncodedWords) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of distinct items and the count of the most frequent item in each text."""
    pairs, counts = np.unique(items.owners() << 32 | items.codes, return_counts=True)
    mode_counts = np.zeros(len(items.lengths), np.int64)
    np.maximum.at(mode_counts, pairs >> 32, counts)
    return np.bincount(pairs >> 32, minlength=len(items.lengths)), mode_counts
