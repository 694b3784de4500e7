"""Tests the vectorised learners against brute-force, row-by-row reference implementations."""

import math
import random
import re
from collections import Counter, deque

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import documents, labels, prose
from thermatlas.llm import toxicity
from thermatlas.llm.boosting import fit_forest
from thermatlas.llm.decision_list import Condition, learn_rules

# These terms and the sentences about identity groups below are synthetic test data.
INSULTS = ["idiots", "vermin", "fools"]
GROUPS = [("deaf", "young", "tall")]


def reference_sigmoid(logit: float) -> float:
    return 1 / (1 + math.exp(-logit))


def make_labelled_rows(seed: int, noise: float) -> tuple[list[list[int]], list[bool]]:
    """Generate labelled rows with few enough distinct values that each gets its own histogram bin."""
    rng = random.Random(seed)
    rows = [[rng.randrange(9) for _ in range(3)] for _ in range(300)]
    return rows, [
        ((a > 5 and b < 4) or c == 8) != (rng.random() < noise) for a, b, c in rows
    ]


def newton_step(rows: list[dict], ridge: float = 0.5) -> float:
    return sum(row["error"] for row in rows) / (
        sum(row["curvature"] for row in rows) + ridge
    )


def split_rows(rows: list[dict], feature: int, threshold: float) -> list[list[dict]]:
    return [
        [row for row in rows if (row["values"][feature] > threshold) == above]
        for above in (False, True)
    ]


def split_gain(rows: list[dict], feature: int, threshold: float) -> float:
    return sum(
        newton_step(child) * sum(row["error"] for row in child)
        for child in split_rows(rows, feature, threshold)
    )


@pytest.mark.parametrize("seed", range(3))
def test_histogram_split_gain_matches_exhaustive_search(seed):
    rows, targets = make_labelled_rows(seed, noise=0.1)
    matrix = np.array(rows, float)
    forest = fit_forest(
        matrix,
        np.array(targets, float),
        trees=6,
        depth=3,
        learning_rate=0.2,
        feature_share=1,
    )
    bias = math.log((sum(targets) + 1) / (len(targets) - sum(targets) + 1))
    examples = [
        {"values": values, "mark": target, "logit": bias}
        for values, target in zip(rows, targets)
    ]
    for features, thresholds, leaves in zip(
        forest.features, forest.thresholds, forest.leaves
    ):
        for row in examples:
            predicted = reference_sigmoid(row["logit"])
            row.update(
                error=row["mark"] - predicted, curvature=predicted * (1 - predicted)
            )
        # Splits can tie, so follow the forest's chosen splits and check that none is beaten on gain.
        nodes = deque([examples])
        for split in zip(features, thresholds):
            node_rows = nodes.popleft()
            best_gain = max(
                split_gain(node_rows, feature, value)
                for feature in range(3)
                for value in range(9)
            )
            assert split_gain(node_rows, *split) == pytest.approx(best_gain)
            nodes += split_rows(node_rows, *split)
        assert leaves.tolist() == pytest.approx(
            [0.2 * newton_step(node_rows) for node_rows in nodes]
        )
        for node_rows, leaf in zip(nodes, leaves):
            for row in node_rows:
                row["logit"] += leaf
    assert forest.probabilities(matrix).tolist() == pytest.approx(
        [reference_sigmoid(row["logit"]) for row in examples]
    )


def filter_by_rule(rule, examples: list[dict]) -> list[dict]:
    return [
        row
        for row in examples
        if all((row[name] > threshold) == above for name, above, threshold in rule)
    ]


def foil_gain(condition: Condition, examples: list[dict]) -> float:
    covered = filter_by_rule([condition], examples)
    covered_pos, total_pos = (
        sum(row["target"] for row in subset) for subset in (covered, examples)
    )
    return covered_pos and covered_pos * math.log2(
        covered_pos / len(covered) * len(examples) / total_pos
    )


@pytest.mark.parametrize("seed", range(3))
def test_conditions_maximise_foil_gain_and_rules_are_optimally_pruned(seed):
    rows, targets = make_labelled_rows(seed, noise=0.05)
    rules = learn_rules(dict(zip("abc", np.array(rows, float).T)), np.array(targets))
    remaining = [
        dict(zip("abc", row), target=target) for row, target in zip(rows, targets)
    ]
    conditions = [
        Condition(name, above, value)
        for name in "abc"
        for above in (False, True)
        for value in range(9)
    ]
    assert len(rules) >= 2
    for rule in rules:
        by_class = sorted(remaining, key=lambda row: not row["target"])
        grow_set, prune_set = [
            row for n, row in enumerate(by_class) if n % 3 < 2
        ], by_class[2::3]
        prune_scores = []
        for length, condition in enumerate(rule):
            covered = filter_by_rule(rule[:length], grow_set)
            assert foil_gain(condition, covered) == pytest.approx(
                max(foil_gain(other, covered) for other in conditions)
            )
            prune_scores.append(
                sum(
                    1 if row["target"] else -1
                    for row in filter_by_rule(rule[: length + 1], prune_set)
                )
            )
        assert all(score < prune_scores[-1] for score in prune_scores[:-1])
        remaining = [row for row in remaining if not filter_by_rule(rule, [row])]


def reference_term_rates(words: list[str]) -> dict[str, float]:
    stems = (
        word[:size] + "*"
        for word in words
        for size in toxicity.STEM_LENGTHS
        if len(word) >= size
    )
    return {
        term: math.log1p(300 * count / (len(words) + 100))
        for term, count in Counter([*words, *stems]).items()
    }


def reference_logit(model: toxicity.ToxicityModel, words: list[str]) -> float:
    return model.bias + sum(
        model.weights.get(term, 0) * rate
        for term, rate in reference_term_rates(words).items()
    )


def tokenize_text(text: str) -> list[str]:
    return re.findall(r"[a-z0-9]+", text.lower())


def test_toxicity_score_is_max_over_sliding_windows():
    model = toxicity.ToxicityModel(
        -3.0, {term: 0.4 + len(term) / 20 for term in reference_term_rates(INSULTS)}
    )
    rng = random.Random(0)
    width = toxicity.WINDOW_WORDS
    sizes = (0, 1, 50, width, width + 1, 2 * width, 5 * width + 7)
    texts = [
        rng.choices(["kind", "foolish", *INSULTS], [200, 1, 1, 1, 1], k=size)
        for size in sizes
    ]
    expected = []
    for words in texts:
        windows = [
            words[start : start + width]
            for start in range(0, len(words) - width, width // 2)
        ]
        expected.append(
            reference_sigmoid(
                max(
                    reference_logit(model, window)
                    for window in [*windows, words[-width:]]
                )
            )
        )
    assert model.probabilities(
        pa.array(map(" ".join, texts))
    ).tolist() == pytest.approx(expected)


def test_fitted_weights_minimise_loss_with_counterfactual_penalty(spark):
    rng = random.Random(0)
    pairing_weight = 0.05
    examples = []
    for doc_id in range(400):
        is_abusive = doc_id % 4 == 0
        group = "Deaf" if rng.random() < (0.8 if is_abusive else 0.05) else "Most"
        sentence = (
            f"{group} people are {rng.choice(INSULTS) if is_abusive else 'kind'}!"
        )
        examples.append(
            (f"{prose(doc_id, 20)}. {sentence}", int(is_abusive and doc_id % 40 > 0))
        )
    docs_df = documents(spark, enumerate(text for text, _ in examples))
    labels_df = labels(spark, "toxic", enumerate(label for _, label in examples))
    model = toxicity.fit_toxicity_classifier(
        docs_df, labels_df, pairing=pairing_weight, sparsity=0, identity_terms=GROUPS
    )
    pairs = [
        pair
        for text, _ in examples
        for pair in toxicity.generate_counterfactual_pairs(text, GROUPS)
    ]

    def compute_loss(weights: dict[str, float]) -> float:
        def logit(text: str) -> float:
            return reference_logit(
                toxicity.ToxicityModel(model.bias, weights), tokenize_text(text)
            )

        log_loss = sum(
            math.log1p(math.exp(logit(text) * (1 - 2 * label)))
            for text, label in examples
        )
        return log_loss + pairing_weight / 2 * sum(
            (logit(original) - logit(swapped)) ** 2 for original, swapped in pairs
        )

    assert "deaf" in model.weights
    min_loss = compute_loss(model.weights)
    for term, weight in model.weights.items():
        assert all(
            compute_loss(model.weights | {term: max(weight + step, 0)})
            > min_loss - 1e-6
            for step in (-0.02, 0.02)
        )
