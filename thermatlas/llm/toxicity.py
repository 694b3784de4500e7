"""A toxicity classifier trained not to flag text merely for mentioning an identity group.

The model is a sparse logistic regression over words and word stems. Every labelled sentence with an identity term
is paired with counterfactuals that substitute another identity term or a neutral one. The squared logit difference
within each pair is added to the loss (counterfactual logit pairing, Garg et al., 2019).

A text's score is the maximum over its overlapping windows, so clean text cannot dilute an abusive passage.
"""

import logging
import re
from collections.abc import Iterator, Sequence
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr, xxhash64

from thermatlas.llm.batches import (
    STRIP_PUNCTUATION_TABLE,
    EncodedWords,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    split_words,
)
from thermatlas.llm.boosting import sigmoid
from thermatlas.llm.documents import labelled_sample, prepare_udf_input, sanitize_text
from thermatlas.session import prefer_small_arrow_batches
from thermatlas.workspace import cached

# Identity terms by category. Terms in the same tuple are swapped to generate counterfactuals.
IDENTITY_TERMS = (
    (
        "gay",
        "lesbian",
        "bisexual",
        "queer",
        "homosexual",
        "heterosexual",
        "transgender",
        "trans",
        "nonbinary",
    ),
    (
        "muslim",
        "jewish",
        "christian",
        "catholic",
        "hindu",
        "buddhist",
        "sikh",
        "atheist",
    ),
    (
        "muslims",
        "jews",
        "christians",
        "catholics",
        "hindus",
        "buddhists",
        "sikhs",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "arab",
        "latino",
        "hispanic",
        "indian",
        "chinese",
        "mexican",
        "european",
    ),
    (
        "immigrants",
        "refugees",
        "foreigners",
        "africans",
        "asians",
        "arabs",
        "mexicans",
        "europeans",
        "americans",
    ),
    ("woman", "man", "girl", "boy", "female", "male"),
    ("women", "men", "girls", "boys", "gays", "lesbians"),
    ("disabled", "blind", "deaf", "autistic", "elderly", "young"),
)
# Also substituted for every identity term, so the model cannot learn to treat a whole category as toxic.
NEUTRAL_TERM = "some"
STEM_LENGTHS = range(4, 9)
# Windows overlap by 50%, so any passage up to half this length fits entirely within one window.
WINDOW_WORDS = 300

_SENTENCE_PATTERN = r"[^.!?\n]+"
_OTHER_PUNCTUATION = "[\u00a0-\u00bf\u2000-\u206f\u3000-\u303f]"
# Cap on the occurrences of a feature that one text contributes during feature selection.
_MAX_OCCURRENCES_PER_TEXT = 4
_PAIRS_PER_STEP = 2000

_log = logging.getLogger(__name__)


class ToxicityModel(NamedTuple):
    """Linear model: a window's logit is bias + sum(weight * feature rate). Stem features end in ``*``."""

    bias: float
    weights: dict[str, float]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the toxicity probability of each non-null text, using its highest-logit window."""
        weights = np.fromiter(self.weights.values(), float)
        rates = _most_toxic_window_rates(
            texts, pa.array(self.weights.keys(), pa.large_string()), weights
        )
        return sigmoid(self.bias + rates.times(weights, len(texts)))


class _Sparse(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, vector: np.ndarray, n_rows: int) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], n_rows)

    def transposed(self) -> "_Sparse":
        return _Sparse(self.columns, self.rows, self.values)


def fit_toxicity_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    max_features: int = 2_000,
    pairing: float = 5.0,
    sparsity: float = 1.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Train a classifier for ``labels.toxic`` on the full text of at most ``max_rows`` labelled documents.

    Spark selects the top ``max_features`` features, and a warning is logged if that limit is reached. Training uses
    one bounded-size vector per distinct text, taken from its highest-evidence window (the last one on ties).
    ``pairing`` weights the counterfactual penalty and ``sparsity`` the L1 penalty. See :func:`labelled_sample` for
    which labels are used. With no labels, every text scores below 0.5.
    """
    prefer_small_arrow_batches(docs.sparkSession)
    labelled = labelled_sample(docs, labels, "toxic", sanitize_text(), max_rows)
    with cached(labelled.selectExpr("example AS text", "label").distinct()) as sample:
        top_features = _select_top_features(sample, max_features)
        if len(top_features) == max_features:
            _log.warning(
                "All %d places for features are taken; raise max_features to keep more.",
                max_features,
            )
        features = top_features["feature"].combine_chunks().cast(pa.large_string())
        evidence = top_features["evidence"].to_numpy()

        @arrow_udf("array<struct<column: bigint, rate: double>>")
        def vectorize(texts: pa.Array) -> pa.Array:
            rows, *entries = _most_toxic_window_rates(texts, features, evidence)
            lengths = np.bincount(rows, minlength=len(texts))
            return to_list_array(
                pa.StructArray.from_arrays(entries, ["column", "rate"]), lengths
            )

        examples = sample.select(
            xxhash64("text", "label").alias("order"),
            "label",
            vectorize("text").alias("vector"),
        )
        examples = examples.toArrow().sort_by("order")
        penalty = _build_pairing_penalty(sample, features, identity_terms, pairing)

    vectors = examples["vector"].combine_chunks()
    rates = _Sparse(
        *(
            array.to_numpy()
            for array in (pc.list_parent_indices(vectors), *vectors.flatten().flatten())
        )
    )
    bias, weights = _minimise_loss(
        rates, examples["label"].to_numpy(), penalty, sparsity / evidence
    )
    return ToxicityModel(
        bias,
        {name: weight for name, weight in zip(features.to_pylist(), weights) if weight},
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` (the toxicity probability) for every row. Null text is treated as empty."""

    @arrow_udf("double")
    def predict_toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(texts))

    return prepare_udf_input(docs).select(
        "doc_id", predict_toxicity("text").alias("score")
    )


def generate_counterfactual_pairs(
    text: str, identity_terms: Sequence[Sequence[str]]
) -> Iterator[tuple[str, str]]:
    """Yield a lowercased ``(sentence, counterfactual)`` pair for each identity term substitution."""
    for sentence in re.findall(_SENTENCE_PATTERN, text.lower()):
        words = set(re.findall(r"\w+", sentence))
        for group in identity_terms:
            for term in sorted(words.intersection(group)):
                segments = re.split(rf"\b{term}\b", sentence)
                yield from (
                    (sentence, other.join(segments))
                    for other in (*group, NEUTRAL_TERM)
                    if other != term
                )


def _tokenize(texts: pa.Array) -> EncodedWords:
    return split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), _OTHER_PUNCTUATION, " "),
        STRIP_PUNCTUATION_TABLE,
    )


def _words_and_stems(words: pa.Array) -> list[pa.Array]:
    """Return the words plus one array of stems per stem length, with nulls where a word is too short."""
    lengths = pc.utf8_length(words).to_numpy()
    stems = (
        (size, pc.utf8_replace_slice(words, size, lengths.max(initial=size), "*"))
        for size in STEM_LENGTHS
    )
    return [words, *(pc.if_else(lengths >= size, stem, None) for size, stem in stems)]


def _count_features(words: EncodedWords, features: pa.Array) -> _Sparse:
    """Count the occurrences of each feature in each text."""
    text_indices, packed_keys = words.owners(), []
    for form in _words_and_stems(words.distinct):
        columns = pc.index_in(form, features).fill_null(-1).to_numpy()[words.codes]
        packed_keys.append(text_indices[columns >= 0] << 32 | columns[columns >= 0])
    unique_keys, counts = np.unique(np.concatenate(packed_keys), return_counts=True)
    return _Sparse(unique_keys >> 32, unique_keys & 0xFFFFFFFF, counts)


def _compute_feature_rates(words: EncodedWords, features: pa.Array) -> _Sparse:
    """Return log-scaled counts per 300 words. Lengths are smoothed so one word cannot dominate a short text."""
    rows, columns, counts = _count_features(words, features)
    return _Sparse(rows, columns, np.log1p(300 * counts / (words.lengths[rows] + 100)))


def _most_toxic_window_rates(
    texts: pa.Array, features: pa.Array, weights: np.ndarray
) -> _Sparse:
    """Return feature rates for each text's top-scoring window. The last window is end-aligned to avoid truncation."""
    words = _tokenize(texts)
    stride = WINDOW_WORDS // 2
    last_starts = np.maximum(words.lengths - WINDOW_WORDS, 0)
    n_windows = (last_starts + stride - 1) // stride + 1
    text_indices = np.repeat(np.arange(len(n_windows)), n_windows)
    starts = np.minimum(
        stride * concat_ranges(np.zeros_like(n_windows), n_windows),
        last_starts[text_indices],
    )
    sizes = np.minimum(words.lengths, WINDOW_WORDS)[text_indices]
    codes = words.codes[
        concat_ranges(lengths_to_offsets(words.lengths)[text_indices] + starts, sizes)
    ]
    rates = _compute_feature_rates(EncodedWords(words.distinct, codes, sizes), features)
    top_windows = np.lexsort((rates.times(weights, len(text_indices)), text_indices))[
        np.cumsum(n_windows) - 1
    ]
    in_top_window = np.isin(rates.rows, top_windows)
    return _Sparse(
        text_indices[rates.rows[in_top_window]],
        rates.columns[in_top_window],
        rates.values[in_top_window],
    )


def _select_top_features(sample: DataFrame, max_features: int) -> pa.Table:
    """Select the features most associated with toxic texts. ``evidence`` is a conservative log frequency ratio."""

    def count_by_label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = _tokenize(batch["text"])
            features = (
                pa.concat_arrays(_words_and_stems(words.distinct)).drop_null().unique()
            )
            rows, columns, counts = _count_features(words, features)
            is_toxic = batch["label"].to_numpy()[rows]
            capped_counts = np.minimum(counts, _MAX_OCCURRENCES_PER_TEXT)
            sums = {
                "texts": is_toxic,
                "toxic": capped_counts * is_toxic,
                "clean": capped_counts * (1 - is_toxic),
            }
            sums = {
                name: np.bincount(columns, values).astype(float)
                for name, values in sums.items()
            }
            yield pa.record_batch({"feature": features.cast(pa.string()), **sums})

    n_toxic, n_clean = sample.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    ratio = f"(sum(toxic) + 1) / {n_toxic + 1} * {n_clean + 1} / (sum(clean) + 1)"
    evidence = f"ln({ratio}) - 3 / sqrt(greatest(sum(texts), 1))"
    return (
        sample.mapInArrow(
            count_by_label, "feature string, texts double, toxic double, clean double"
        )
        .groupBy("feature")
        .agg(F.sum("texts").alias("support"), expr(evidence).alias("evidence"))
        .filter("support > 1 AND evidence > 1")
        .orderBy(expr("-evidence * support"), "feature")
        .limit(max_features)
        .toArrow()
    )


def _build_pairing_penalty(
    sample: DataFrame, features: pa.Array, terms: Sequence[Sequence[str]], weight: float
) -> _Sparse:
    """Build the matrix P such that w^T P w is ``weight`` times the sum of the pairs' squared logit differences.

    Only features of the substituted terms differ, so P stays small regardless of the number of pairs.
    """

    def sum_outer_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        texts = (text for batch in batches for text in batch["text"].to_pylist())
        pairs = (
            pair
            for text in texts
            for pair in generate_counterfactual_pairs(text, terms)
        )
        while chunk := list(islice(pairs, _PAIRS_PER_STEP)):
            deltas = np.zeros((len(chunk), len(features)))
            for sign, sentences in zip((-1, 1), zip(*chunk)):
                rows, columns, rates = _compute_feature_rates(
                    _tokenize(pa.array(sentences)), features
                )
                deltas[rows, columns] += sign * rates
            changed_columns = np.flatnonzero(deltas.any(axis=0))
            products = deltas[:, changed_columns].T @ deltas[:, changed_columns]
            i, j = np.nonzero(products)
            yield pa.record_batch(
                {
                    "i": changed_columns[i],
                    "j": changed_columns[j],
                    "product": products[i, j],
                }
            )

    products = sample.select("text").mapInArrow(
        sum_outer_products, "i bigint, j bigint, product double"
    )
    entries = products.groupBy("i", "j").agg(weight * F.sum("product")).toArrow()
    return _Sparse(
        *(
            column.to_numpy()
            for column in entries.sort_by([("i", "ascending"), ("j", "ascending")])
        )
    )


def _minimise_loss(
    rates: _Sparse,
    labels: np.ndarray,
    penalty: _Sparse,
    l1_costs: np.ndarray,
    steps: int = 2000,
) -> tuple[float, list[float]]:
    """Minimise logistic loss + w^T P w / 2 + l1_costs . w by accelerated projected gradient descent.

    Return the bias and w. Weights are constrained to be non-negative, so benign words cannot offset abusive ones.
    """
    n_rows = len(labels)
    n_features = len(l1_costs)
    rates_t = rates.transposed()
    # Step sizes come from a diagonal upper bound on the Hessian. The bias is the last parameter.
    row_sums = 1 + rates.times(np.ones(n_features), n_rows)
    bound = rates_t.times(row_sums, n_features) / 4 + np.bincount(
        penalty.rows, np.abs(penalty.values), n_features
    )
    curvature = 1 + np.append(bound, row_sums.sum() / 4)
    lower_bounds = np.append(np.zeros(n_features), -np.inf)

    params = lookahead = np.append(np.zeros(n_features), -1.0)
    for step in range(steps):
        errors = sigmoid(lookahead[-1] + rates.times(lookahead, n_rows)) - labels
        gradient = np.append(
            rates_t.times(errors, n_features)
            + penalty.times(lookahead, n_features)
            + l1_costs,
            errors.sum(),
        )
        updated = np.maximum(lookahead - gradient / curvature, lower_bounds)
        params, lookahead = updated, updated + step / (step + 3) * (updated - params)
    return float(params[-1]), params[:-1].tolist()
