"""An n-gram language model with Good-Turing discounting and Katz backoff.

    P(w | h) = discounted count(h w) / count(h)     if h w was seen
             = backoff(h) * P(w | h shortened)      otherwise

backoff(h) redistributes exactly the discounted probability mass to unseen words, so each context's probabilities sum
to 1. Unigrams back off in the same way to a byte-level spelling model, so an out-of-vocabulary word gets only its own
share of that mass. In the spelling model, a word ends after each byte with a fixed probability, and all bytes are
equally likely.

Counts and weights cover all training text without pruning, and are stored in tables partitioned by a 60-bit hash of
the n-gram. Each block of documents looks up the entries it needs and evaluates the recursion for each of its tokens.
"""

import json
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, inline, least, lit

from thermatlas.llm.batches import (
    chain_hashes,
    hash_strings,
    lengths_to_offsets,
    run_start_mask,
    split_words,
)
from thermatlas.llm.parcels import (
    REQUESTS_SCHEMA,
    PARTIAL_SUMS_SCHEMA,
    Route,
    assemble_responses,
    lookup_by_key,
    plan_route,
    sum_by_key,
)
from thermatlas.llm.tables import partition_count, read_partitioned, write_partitioned
from thermatlas.llm.word_blocks import store_word_blocks, read_block_words
from thermatlas.workspace import new_folder

# Standard Katz backoff does not discount counts above this limit.
DISCOUNT_LIMIT = 5
# This model still subtracts this amount from them, so that no context gives unseen words zero probability.
RESERVED_PROBABILITY = 0.01
# Probability that a word ends after each byte in the spelling model.
WORD_END_PROBABILITY = 1 / 6

# Each table has one row per shard, holding the shard's sorted keys and their values.
_SCHEMAS = {
    "counts": "shard bigint, keys array<bigint>, values array<bigint>",
    "backoffs": "shard bigint, keys array<bigint>, values array<double>",
}
# Defaults for missing keys: an unseen n-gram has count 0, and an unseen context has backoff weight 1.
_UNSEEN_DEFAULTS = {"counts": np.int64(0), "backoffs": np.float64(1)}
_SCORES_SCHEMA = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, add_one_score double, score double"
_SHARD_TOKENS = 2_000_000
# The lowest bits of a key hold the n-gram's order. The empty context's key is 0.
_ORDER_BITS = 3
_START, _END = np.uint64(1), np.uint64(2)


class ModelSummary(NamedTuple):
    """Model metadata. ``losses[n - 1][c]`` is the discount subtracted from an n-gram with count c.

    ``unknown`` is the backoff weight from unigrams to the spelling model.
    """

    order: int
    shards: int
    documents: int
    tokens: int
    vocabulary: int
    unknown: float
    losses: list[list[float]]


@dataclass(frozen=True)
class KatzModel:
    """A fitted model, with tables of n-gram ``counts`` and per-context backoff weights (``backoffs``)."""

    summary: ModelSummary
    counts: DataFrame
    backoffs: DataFrame

    def score(self, corpus: DataFrame) -> DataFrame:
        """Score each document of a tokenized corpus, which may differ from the training corpus.

        ``score`` is the log10 probability of the text including its end token, and is always finite.
        ``add_one_score`` is the same under a unigram model with add-one smoothing, and ``n_known`` counts the
        in-vocabulary tokens. A model fitted on an empty training set gives 0 for both.
        """
        summary = self.summary
        route = plan_route(self.summary.shards)

        def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
            tokens = _Tokens(block, 0)
            probability = summary.unknown
            unigram_counts = None
            for step in _iter_backoff_steps(tokens, responses, summary):
                probability = np.where(
                    step.counts > 0, step.seen, step.backoff * probability
                )
                unigram_counts = (
                    step.counts if unigram_counts is None else unigram_counts
                )
            add_one_probability = (unigram_counts + 1) / (
                summary.tokens + summary.vocabulary + 1
            )
            token_metrics = {
                "n_known": np.sign(unigram_counts),
                "add_one_score": np.log10(add_one_probability),
                "score": np.log10(probability),
            }
            if summary.tokens:
                token_metrics["score"][unigram_counts == 0] += tokens.spellings(
                    unigram_counts == 0
                )
            return pa.table(
                {
                    "doc_id": block["doc_ids"][0].values,
                    "held_out": block["marks"][0].values,
                    "n_tokens": tokens.lengths,
                }
                | {
                    name: np.add.reduceat(values, tokens.starts)
                    for name, values in token_metrics.items()
                }
            )

        responses = _lookup_ngrams(corpus, self.counts, "counts", summary.order, route)
        if summary.order > 1:
            responses = responses.union(
                _lookup_ngrams(
                    corpus, self.backoffs, "backoffs", summary.order - 1, route
                )
            )
        return (
            corpus.groupBy("block")
            .cogroup(responses.groupBy("asker"))
            .applyInArrow(score_block, _SCORES_SCHEMA)
        )


def tokenize(
    docs: DataFrame, held_out: Column | None = None, block_bytes: int = 10 << 20
) -> DataFrame:
    """Tokenize the documents, lowercasing A-Z, and store the result for :func:`fit` and :meth:`KatzModel.score`.

    Every text gets an end token, so a null or empty text has only that token. Rows where ``held_out`` is true are
    scored but excluded from training. Rows are not deduplicated. The total text size is computed first, so that
    each task gets only a few blocks regardless of corpus size.
    """
    text_bytes = docs.selectExpr(
        "coalesce(sum(octet_length(string(text))), 0)"
    ).first()[0]
    return store_word_blocks(docs, split_words, block_bytes, held_out, text_bytes)


def fit(corpus: DataFrame, order: int = 2, folder: str | None = None) -> KatzModel:
    """Fit a model on a tokenized corpus and write it to a new ``folder``, by default in the shared workspace."""
    if not 1 <= order < 1 << _ORDER_BITS:
        raise ValueError(f"The order must be from 1 to {(1 << _ORDER_BITS) - 1}")
    spark = corpus.sparkSession
    folder = folder or new_folder(spark, "language-model")
    training_docs = corpus.select(inline(arrays_zip("marks", "lengths"))).filter(
        "NOT marks"
    )
    num_documents, num_tokens = training_docs.selectExpr(
        "count(*)", "coalesce(sum(lengths + 1), 0)"
    ).first()
    num_shards = partition_count(spark, num_tokens * order, _SHARD_TOKENS)

    counts = write_partitioned(
        _count_ngrams(corpus, order, plan_route(num_shards)),
        f"{folder}/counts",
        "shard",
        num_shards,
    )
    entries = counts.select(inline(arrays_zip("keys", "values")))
    by_order_and_count = entries.groupBy(
        col("keys") % (1 << _ORDER_BITS), least("values", lit(DISCOUNT_LIMIT + 2))
    )
    counts_of_counts = [{} for _ in range(order)]
    for n, count, num_ngrams in by_order_and_count.count().collect():
        counts_of_counts[n - 1][count] = num_ngrams
    discounts = [good_turing_discounts(histogram) for histogram in counts_of_counts]
    summary = ModelSummary(
        order,
        num_shards,
        num_documents,
        num_tokens,
        sum(counts_of_counts[0].values()),
        1.0,
        discounts,
    )

    backoffs = write_partitioned(
        _compute_backoff_weights(corpus, counts, summary),
        f"{folder}/backoffs",
        "shard",
        num_shards,
    )
    for (weight,) in (
        backoffs.filter("get(keys, 0) = 0").select(col("values")[0]).collect()
    ):
        summary = summary._replace(unknown=weight)
    spark.range(1, numPartitions=1).select(
        lit(json.dumps(summary._asdict()))
    ).write.text(f"{folder}/summary")
    return KatzModel(summary, counts, backoffs)


def load(spark: SparkSession, folder: str) -> KatzModel:
    """Load a model written by :func:`fit`."""
    summary = ModelSummary(
        **json.loads(spark.read.text(f"{folder}/summary").first()[0])
    )
    tables = {
        name: read_partitioned(
            spark, f"{folder}/{name}", schema, "shard", summary.shards
        )
        for name, schema in _SCHEMAS.items()
    }
    return KatzModel(summary, **tables)


def good_turing_discounts(counts_of_counts: Mapping[int, int]) -> list[float]:
    """Return the discount for each count from 0 to ``DISCOUNT_LIMIT`` + 1, given the number of n-grams per count.

    With sparse data, the estimated discount ratios can fall outside (0, 1). The limit is then lowered until they
    are valid. If no limit works, singletons are discounted by 0.5.
    """
    for limit in range(DISCOUNT_LIMIT, 1, -1):
        mass = [count * counts_of_counts.get(count, 0) for count in range(limit + 2)]
        if all(mass[1:]) and (correction := mass[limit + 1] / mass[1]) < 1:
            discount_ratios = [
                (mass[count + 1] / mass[count] - correction) / (1 - correction)
                for count in range(1, limit + 1)
            ]
            if all(0 < ratio < 1 for ratio in discount_ratios):
                discounts = [
                    count * (1 - ratio)
                    for count, ratio in enumerate(discount_ratios, 1)
                ]
                return [0.0, *discounts] + [RESERVED_PROBABILITY] * (
                    DISCOUNT_LIMIT + 1 - limit
                )
    return [0.0, 0.5] + [RESERVED_PROBABILITY] * DISCOUNT_LIMIT


class _Tokens:
    """The tokens of one stored block, with an end token after each document."""

    def __init__(self, blocks: pa.RecordBatch | pa.Table, row: int):
        words = read_block_words(blocks, row)
        self.block = blocks["block"][row].as_py()
        self.lengths = words.lengths + 1
        self.starts = lengths_to_offsets(self.lengths)[:-1]
        self.training = ~np.repeat(
            blocks["marks"][row].values.to_numpy(zero_copy_only=False), self.lengths
        )
        self._hashes = np.append(hash_strings(words.distinct), [_END, _START])
        self._codes = np.append(
            np.insert(words.codes, np.cumsum(words.lengths), -2), -1
        )
        self._sizes = np.append(
            pc.binary_length(words.distinct).to_numpy(), [np.inf, np.inf]
        )

    def spellings(self, mask: np.ndarray) -> np.ndarray:
        """Return the selected tokens' log10 probabilities under the spelling model. End tokens have probability 0."""
        byte_lengths = self._sizes[self._codes[:-1][mask]]
        return np.log10(
            WORD_END_PROBABILITY / (1 - WORD_END_PROBABILITY)
        ) + byte_lengths * np.log10((1 - WORD_END_PROBABILITY) / 256)

    def before(self, values: np.ndarray, fill_value: float) -> np.ndarray:
        """Lag ``values`` by one token within each document, using ``fill_value`` for its first token."""
        shifted = np.roll(values, 1)
        shifted[self.starts] = fill_value
        return shifted

    def ngrams(self, order: int) -> Iterator[tuple[np.ndarray, np.ndarray | slice]]:
        """Yield ``(keys, indices)`` for each n from 1 to ``order``.

        ``keys[indices]`` holds the key of the n-gram ending at each token, followed by one extra key for the n-gram
        made up only of start tokens.
        """
        hashes, indices = self._hashes, self._codes
        for n in range(1, order + 1):
            if n > 1:
                context_hashes = np.append(
                    self.before(hashes[indices][:-1], hashes[-1]), hashes[-1]
                )
                hashes = chain_hashes(context_hashes, self._hashes[self._codes])
                indices = slice(None)
            yield (hashes >> np.uint64(_ORDER_BITS + 1)).view(
                np.int64
            ) << _ORDER_BITS | n, indices


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[_Tokens]:
    return (_Tokens(batch, row) for batch in batches for row in range(len(batch)))


class _Step(NamedTuple):
    """One level of the backoff recursion for all tokens in a block. ``keys[places]`` gives their n-gram keys."""

    keys: np.ndarray
    places: np.ndarray
    counts: np.ndarray
    loss: np.ndarray
    seen: np.ndarray
    backoff: np.ndarray | float


def _iter_backoff_steps(
    tokens: _Tokens, responses: pa.Table, summary: ModelSummary
) -> Iterator[_Step]:
    """Yield one step per n-gram order, starting with unigrams.

    ``seen`` (the discounted count) and ``loss`` (the discount) are both normalized by the context count.
    """
    context_counts = max(summary.tokens, 1)
    backoff = 1.0
    for n, (keys, indices) in enumerate(tokens.ngrams(summary.order), 1):
        keys, key_indices = np.unique(keys, return_inverse=True)
        key_indices = key_indices.astype(np.int32)[indices]
        counts = assemble_responses(responses, np.int64, f"counts {n}")[
            key_indices[:-1]
        ]
        discount_mass = (
            np.take(summary.losses[n - 1], counts, mode="clip") / context_counts
        )
        yield _Step(
            keys,
            key_indices,
            counts,
            discount_mass,
            counts / context_counts - discount_mass,
            backoff,
        )

        if n < summary.order:
            context_counts = np.maximum(tokens.before(counts, summary.documents), 1)
        if f"backoffs {n}" in responses["topic"].unique().to_pylist():
            backoff = assemble_responses(responses, np.float64, f"backoffs {n}")[
                tokens.before(key_indices[:-1], key_indices[-1])
            ]


def _count_ngrams(corpus: DataFrame, order: int, route: Route) -> DataFrame:
    def count_per_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in _blocks(batches):
            for keys, indices in tokens.ngrams(order):
                unique_keys, counts = np.unique(
                    keys[indices][:-1][tokens.training], return_counts=True
                )
                yield route.summands(
                    tokens.block, unique_keys, [counts.astype(np.float64)]
                )

    partial_sums = corpus.mapInArrow(count_per_block, PARTIAL_SUMS_SCHEMA)
    return sum_by_key(
        partial_sums, route, lambda counts: counts.astype(np.int64), _SCHEMAS["counts"]
    )


def _compute_backoff_weights(
    corpus: DataFrame, counts: DataFrame, summary: ModelSummary
) -> DataFrame:
    """Compute each context's backoff weight: its leftover mass divided by the lower-order mass of its unseen words."""
    route = plan_route(summary.shards)

    def compute_partial_sums(block: pa.Table, responses: pa.Table) -> pa.Table:
        tokens = _Tokens(block, 0)
        steps = _iter_backoff_steps(tokens, responses, summary)
        lower_order = next(steps)
        # Weight each of an n-gram's c occurrences by 1/c, so that it contributes exactly once across the corpus.
        weights = 1 / lower_order.counts[tokens.training]
        unigram_masses = (
            lower_order.loss[tokens.training] @ weights,
            10 ** tokens.spellings(tokens.training) @ weights,
        )
        keys = np.zeros(int(tokens.training.any()), np.int64)
        batches = [
            route.summands(
                tokens.block,
                keys,
                [np.full(len(keys), mass) for mass in unigram_masses],
            )
        ]
        for step in steps:
            context_indices = tokens.before(
                lower_order.places[:-1], lower_order.places[-1]
            )
            weights = tokens.training / np.maximum(step.counts, 1)
            leftover_mass, lower_order_seen_mass = (
                np.bincount(context_indices, mass * weights)
                for mass in (step.loss, lower_order.seen)
            )
            nonzero = np.flatnonzero(leftover_mass)
            batches.append(
                route.summands(
                    tokens.block,
                    lower_order.keys[nonzero],
                    [leftover_mass[nonzero], lower_order_seen_mass[nonzero]],
                )
            )
            lower_order = step
        return pa.Table.from_batches(batches)

    def compute_weight(
        leftover_mass: np.ndarray, lower_order_seen_mass: np.ndarray
    ) -> np.ndarray:
        return leftover_mass / np.maximum(
            1 - lower_order_seen_mass, np.finfo(float).eps
        )

    responses = _lookup_ngrams(corpus, counts, "counts", summary.order, route)
    partial_sums = (
        corpus.groupBy("block")
        .cogroup(responses.groupBy("asker"))
        .applyInArrow(compute_partial_sums, PARTIAL_SUMS_SCHEMA)
    )
    return sum_by_key(partial_sums, route, compute_weight, _SCHEMAS["backoffs"])


def _lookup_ngrams(
    corpus: DataFrame, table: DataFrame, table_name: str, order: int, route: Route
) -> DataFrame:
    """Look up each block's distinct n-grams up to ``order`` in ``table``, and return the values sorted by key."""

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in _blocks(batches):
            for n, (keys, _) in enumerate(tokens.ngrams(order), 1):
                keys.sort()
                yield route.requests(
                    tokens.block, keys[run_start_mask(keys)], f"{table_name} {n}"
                )

    return lookup_by_key(
        corpus.mapInArrow(build_requests, REQUESTS_SCHEMA),
        route,
        table,
        _UNSEEN_DEFAULTS[table_name],
    )
