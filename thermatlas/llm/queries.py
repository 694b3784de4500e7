"""Predefined queries. Each takes ``(spark, data_dir)`` and applies an operator to a full input table."""

import hashlib
import logging
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, format_string, length, lit, sha2, size

from thermatlas.llm import bpe, katz
from thermatlas.llm.boosting import Forest
from thermatlas.llm.decontamination import build_index, measure_contamination
from thermatlas.llm.documents import in_fold
from thermatlas.llm.main_text import extract_main_text
from thermatlas.llm.quality_classifier import fit_quality_classifier, score_quality
from thermatlas.llm.quality_rules import (
    apply_quality_rules,
    learn_quality_rules,
    compute_text_statistics,
)
from thermatlas.llm.simhash import find_near_duplicate_groups
from thermatlas.llm.surrogates import replace_personal_data
from thermatlas.llm.top_k import top_k_search
from thermatlas.llm.toxicity import fit_toxicity_classifier, score_toxicity
from thermatlas.llm.vector_codes import compress_vectors
from thermatlas.skew import with_group_totals
from thermatlas.workspace import checkpoint

VOCABULARY = "byte_bpe_50k.tiktoken"
# Spark config that holds the surrogate key. The default is public, so set your own for real data.
SURROGATE_KEY_SETTING = "spark.thermatlas.surrogate.secret"
# (number of folds, held-out fold). Labels or texts in the held-out fold are excluded from training.
QUALITY_FOLD = (3, 1)
TOXICITY_FOLD = (5, 0)
LANGUAGE_MODEL_FOLD = (7, 2)

# DuckDB reference query for validating ``nearest_embeddings`` on small datasets.
NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""

_DEFAULT_SURROGATE_KEY = "thermatlas"
_log = logging.getLogger(__name__)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark``, ``pages``, ``embeddings`` or ``conversations``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_vocabulary(tokenizer_dir: str | None = None) -> dict[bytes, int]:
    """Load the default vocabulary from ``tokenizer_dir``, falling back to the ``TOKENIZER_DIR`` env variable."""
    if not (directory := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {VOCABULARY}")
    return bpe.read_ranks(Path(directory) / VOCABULARY)


def train_quality_model(docs: DataFrame, data_dir: str) -> Forest:
    """Train the quality classifier on the labelled documents, excluding the held-out fold."""
    return fit_quality_classifier(
        docs,
        read_table(docs.sparkSession, data_dir, "labels").filter(
            ~in_fold(*QUALITY_FOLD)
        ),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded bytes."""
    ranks, ids = read_vocabulary(), col("ids")
    return bpe.encode(read_table(spark, data_dir, "documents"), ranks).select(
        "doc_id",
        size(ids).cast("long").alias("n_tokens"),
        sha2("packed", 256).alias("ids_sha256"),
        sha2(bpe.decode(ids, ranks), 256).alias("decoded_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the minimum id in its connected component of near duplicates."""
    groups = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def katz_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a bigram Katz backoff model and an add-one baseline."""
    corpus = katz.tokenize(
        read_table(spark, data_dir, "documents"), held_out=in_fold(*LANGUAGE_MODEL_FOLD)
    )
    model = katz.fit(corpus, order=2)
    count_exprs = "n_tokens", "n_known", f"{model.summary.tokens}L AS train_tokens"
    return model.score(corpus).selectExpr(
        "doc_id", "held_out", *count_exprs, "add_one_score AS base_score", "score"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matching benchmark items.

    ``n_near`` and ``n_near_items`` also count near matches with up to two inserted words.
    """
    index = build_index(read_table(spark, data_dir, "documents"))
    return measure_contamination(
        index, read_table(spark, data_dir, "benchmark"), window=10, near_slop=2
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
        "n_near",
        "bigint(size(near_item_ids)) AS n_near_items",
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each web page's main text and the word counts removed as template and as other boilerplate."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return texts.select(
        "page_id", "url", "text", n_chars, "template_words", "furniture_words"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted probability that each document is high quality."""
    docs = read_table(spark, data_dir, "documents")
    return _to_predictions(
        score_quality(docs, train_quality_model(docs, data_dir)), QUALITY_FOLD
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted probability that each document is toxic."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity_classifier(
        docs, read_table(spark, data_dir, "labels").filter(~in_fold(*TOXICITY_FOLD))
    )
    return _to_predictions(score_toxicity(docs, model), TOXICITY_FOLD)


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates."""
    if (
        key := spark.conf.get(SURROGATE_KEY_SETTING, _DEFAULT_SURROGATE_KEY)
    ) == _DEFAULT_SURROGATE_KEY:
        _log.warning(
            "The surrogates come from a public key. Set %s before using real data.",
            SURROGATE_KEY_SETTING,
        )
    return replace_personal_data(read_table(spark, data_dir, "documents"), key)


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, whether it passes the fixed and learned rules, and any rejecting rule."""
    statistics = checkpoint(
        compute_text_statistics(read_table(spark, data_dir, "documents"))
    )
    results = apply_quality_rules(
        statistics,
        learn_quality_rules(statistics, read_table(spark, data_dir, "labels")),
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return results.select("doc_id", *count_cols, "base_failed", "kept", "rejected_by")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbors of every 50th embedding by integer inner product, excluding self-matches."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_k_search(vectors, vectors.filter("vec_id % 50 = 0"), k=5, scale=256)


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's four-byte code and squared error, its label's total error, and a codebook checksum."""
    vectors = read_table(spark, data_dir, "embeddings")
    compressed = compress_vectors(
        vectors, parts=4, entries=256, rounds=4, scale=1024, keep=["label"]
    )
    checksum = hashlib.sha256(
        ",".join(map(str, compressed.codebooks.ravel())).encode()
    ).hexdigest()
    codes = compressed.codes.selectExpr(
        "vec_id", "kept.label", "lower(hex(code)) AS code", "error"
    )
    with_totals = with_group_totals(
        codes, ["label"], ["vec_id"], label_error=("sum", "error")
    )
    return with_totals.select(
        "vec_id",
        "code",
        "error",
        "label_error",
        lit(checksum).alias("codebooks_sha256"),
    )


def _to_predictions(scores: DataFrame, fold: tuple[int, int]) -> DataFrame:
    return scores.select(
        "doc_id",
        in_fold(*fold).alias("held_out"),
        "score",
        expr("int(score >= 0.5) AS predicted"),
    )
