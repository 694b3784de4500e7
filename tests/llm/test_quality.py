import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import EDGE_CASE_ROWS, documents, make_labelled_corpus, labels
from tests.support import assert_same_rows, collect_rows
from thermatlas.llm import queries
from thermatlas.llm.boosting import fit_forest, sigmoid
from thermatlas.llm.decision_list import Condition, first_matching_rule, learn_rules
from thermatlas.llm.documents import labelled_sample, sanitize_text
from thermatlas.llm.quality_classifier import (
    STATISTICS,
    compute_document_statistics,
    fit_quality_classifier,
    score_quality,
)
from thermatlas.llm.quality_rules import (
    apply_quality_rules,
    learn_quality_rules,
    compute_text_statistics,
)


def make_two_box_dataset(
    num_rows: int, seed: int, noise: float = 0.0
) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    rows = rng.random((num_rows, 4))
    in_box = (rows[:, 0] > 0.6) & (rows[:, 1] <= 0.5) | (rows[:, 2] > 0.9)
    return rows, in_box ^ (rng.random(num_rows) < noise)


def reference_counts(text: str | None) -> tuple[int, ...]:
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(word_pattern, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_labelled_sample_is_bounded_deterministic_and_skips_invalid_labels(spark):
    docs_df = documents(
        spark,
        [(1, "b"), (1, "a"), (2, "c"), (3, "d"), (4, None), (5, "e"), (None, "f")],
    )
    labels_df = labels(
        spark,
        "quality",
        [(1, 1), (1, 1), (2, None), (3, 0), (3, 1), (4, 0), (5, 7), (None, 1), (6, 1)],
    )
    assert_same_rows(
        labelled_sample(docs_df, labels_df, "quality", sanitize_text(), 9),
        [(1, 1, "a"), (4, 0, "")],
    )
    large_df = spark.range(2000).selectExpr(
        "id AS doc_id", "'x' AS text", "1 AS quality"
    )
    samples = [
        collect_rows(
            labelled_sample(
                large_df,
                large_df.repartition(num_partitions),
                "quality",
                sanitize_text(),
                25,
            )
        )
        for num_partitions in (1, 5)
    ]
    assert len(samples[0]) == 25 and sorted(samples[0]) == sorted(samples[1])


def test_boosting_learns_interactions_and_vectorised_traversal_matches_recursive():
    forest = fit_forest(*make_two_box_dataset(3000, seed=1, noise=0.03))
    rows, targets = make_two_box_dataset(300, seed=2)
    assert ((forest.probabilities(rows) >= 0.5) == targets).mean() > 0.97

    def traverse_tree(tree: int, row: np.ndarray, node: int = 0) -> float:
        if node >= forest.features.shape[1]:
            return forest.leaves[tree, node - forest.features.shape[1]]
        goes_right = row[forest.features[tree, node]] > forest.thresholds[tree, node]
        return traverse_tree(tree, row, 2 * node + 1 + goes_right)

    expected_logits = [
        forest.bias
        + sum(traverse_tree(tree, row) for tree in range(len(forest.leaves)))
        for row in rows
    ]
    assert forest.probabilities(rows) == pytest.approx(
        sigmoid(np.array(expected_logits))
    )


def test_document_statistics_match_known_values_and_are_batch_independent():
    texts = ["a", "A a b!\nA a b!", "", "b! b!"]
    batch_stats = compute_document_statistics(pa.array(texts))
    assert batch_stats == pytest.approx(
        np.vstack([compute_document_statistics(pa.array([text])) for text in texts])
    )
    expected = {
        "share_of_upper_case": 2 / 13,
        "distinct_words": 2 / 6,
        "commonest_word": 4 / 6,
    }
    expected |= {"doubled_words": 2 / 6, "distinct_lines": 1 / 2}
    assert {
        name: batch_stats[1, STATISTICS.index(name)] for name in expected
    } == pytest.approx(expected)


def test_classifier_scores_unlabelled_and_edge_case_rows(spark):
    corpus = make_labelled_corpus(300)
    docs_df = documents(spark, [row[:2] for row in corpus])
    forest = fit_quality_classifier(
        docs_df, labels(spark, "quality", [(n, label) for n, _, label in corpus[:150]])
    )
    predictions_df = score_quality(docs_df, forest).selectExpr(
        "doc_id", "int(score >= 0.5)"
    )
    assert_same_rows(predictions_df, [(n, label) for n, _, label in corpus])
    scores = collect_rows(score_quality(documents(spark, EDGE_CASE_ROWS), forest))
    assert (
        len(scores) == len(EDGE_CASE_ROWS)
        and all(0 <= score <= 1 for _, score in scores)
        and dict(scores)[1] == dict(scores)[2]
    )


def test_keeps_all_documents_without_labels(spark):
    docs_df = documents(spark, [row[:2] for row in make_labelled_corpus(2)])
    empty_labels_df = labels(spark, "quality", [])
    assert_same_rows(
        score_quality(docs_df, fit_quality_classifier(docs_df, empty_labels_df)),
        [(0, 0.5), (1, 0.5)],
    )
    assert learn_quality_rules(compute_text_statistics(docs_df), empty_labels_df) == []
    assert (
        apply_quality_rules(compute_text_statistics(docs_df), []).filter("kept").count()
        == 2
    )
    assert (
        apply_quality_rules(compute_text_statistics(documents(spark, [])), []).collect()
        == []
    )


def test_held_out_accuracy_on_sample_data(
    spark, sample_dir, sample_rows, sample_labels
):
    report = queries.quality_scores(spark, sample_dir).collect()
    assert len(report) == len(sample_rows)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in report
    )
    held_out_rows = [
        row for row in report if row.held_out and row.doc_id in sample_labels
    ]
    assert (
        np.mean(
            [
                row.predicted == sample_labels[row.doc_id]["quality"]
                for row in held_out_rows
            ]
        )
        >= 0.98
    )


def test_sequential_covering_finds_conjunctions_and_pruning_ignores_noise():
    rows, targets = make_two_box_dataset(4000, seed=3, noise=0.03)
    rules = learn_rules(dict(zip("abcd", rows.T)), targets)
    actual = [
        {(cond.statistic, cond.above, round(cond.threshold, 1)) for cond in rule}
        for rule in rules
    ]
    assert (
        {("a", True, 0.6), ("b", False, 0.5)} in actual[:2]
        and {("c", True, 0.9)} in actual[:2]
        and len(rules) <= 4
    )


def test_first_matching_rule_takes_precedence(spark):
    rules = [
        (Condition("id", True, 1), Condition("id", False, 2)),
        (Condition("id", True, 0),),
    ]
    expected = [(0, None), (1, "id > 0"), (2, "id > 1 AND id <= 2"), (3, "id > 0")]
    assert_same_rows(spark.range(4).select("id", first_matching_rule(rules)), expected)


def test_text_statistics_match_reference_on_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (20, "a b c\na b c\r\n\n \n \na b c\n<#> x A b c"),
        (21, "x x x x"),
        (22, "x x x"),
    ]
    counts_df = compute_text_statistics(documents(spark, rows))
    counts_df = counts_df.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert_same_rows(
        counts_df, [(doc_id, *reference_counts(text)) for doc_id, text in rows]
    )


def test_learned_rules_reject_unlabelled_low_quality_docs_without_udfs_or_shuffle(
    spark, capsys
):
    corpus = make_labelled_corpus(300)
    stats_df = compute_text_statistics(documents(spark, [row[:2] for row in corpus]))
    rules = learn_quality_rules(
        stats_df, labels(spark, "quality", [(n, label) for n, _, label in corpus[:200]])
    )
    predictions_df = apply_quality_rules(stats_df, rules)
    assert_same_rows(
        predictions_df.select("doc_id", "kept"),
        [(n, bool(label)) for n, _, label in corpus],
    )
    predictions_df.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)


def test_rule_verdicts_on_sample_data(spark, sample_dir, sample_rows, sample_labels):
    report = queries.rule_verdicts(spark, sample_dir).collect()
    assert_same_rows(
        [row[:6] for row in report],
        [(doc_id, *reference_counts(text)) for doc_id, text in sample_rows],
    )
    assert all(
        row.base_failed == (row.n_words < 50 or 2 * row.n_repeat_words > row.n_words)
        for row in report
    )
    for row in (row for row in report if row.doc_id in sample_labels):
        assert row.kept == (
            sample_labels[row.doc_id]["quality"] == 1 and not row.base_failed
        )


def test_sequential_covering_learns_all_required_rules():
    categories = np.arange(3000) % 100
    statistics = {
        f"flag{category}": (categories == category).astype(float)
        for category in range(31)
    }
    assert len(learn_rules(statistics, categories < 31)) == 31


def test_rules_generalise_to_held_out_labels(spark, sample_rows, sample_labels):
    train_labels = [
        (doc_id, row["quality"]) for doc_id, row in sample_labels.items() if doc_id % 3
    ]
    stats_df = compute_text_statistics(documents(spark, sample_rows))
    predictions_df = apply_quality_rules(
        stats_df, learn_quality_rules(stats_df, labels(spark, "quality", train_labels))
    )
    held_out_rows = collect_rows(
        predictions_df.filter("doc_id % 3 = 0 AND NOT base_failed").select(
            "doc_id", "kept"
        )
    )
    assert (
        np.mean(
            [
                is_kept == sample_labels[n]["quality"]
                for n, is_kept in held_out_rows
                if n in sample_labels
            ]
        )
        >= 0.95
    )
