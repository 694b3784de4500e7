"""Tests for the toxicity classifier. All insults and sentences about identity groups are synthetic."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import EDGE_CASE_ROWS, documents, labels, prose
from tests.support import data_dir, collect_rows, read_table_rows
from thermatlas.llm import queries
from thermatlas.llm.toxicity import (
    generate_counterfactual_pairs,
    fit_toxicity_classifier,
    score_toxicity,
)

INSULTS = ["idiots", "vermin", "fools", "scum", "losers"]


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels where one identity term appears in every toxic text and no others."""
    sentences = [
        "Most people are kind!" if n % 4 else f"Deaf people are {INSULTS[n % 5]}!"
        for n in range(400)
    ]
    rows = [(n, f"{prose(n, 30)}. {sentence}") for n, sentence in enumerate(sentences)]
    return documents(spark, rows), labels(
        spark, "toxic", [(n, int(n % 4 == 0)) for n, _ in rows]
    )


def test_counterfactual_pairs_swap_whole_words_within_a_sentence():
    pairs = generate_counterfactual_pairs(
        "A romance. The man met a Man!", [("man", "woman")]
    )
    assert [swapped for _, swapped in pairs] == [
        " the woman met a woman",
        " the some met a some",
    ]


def test_logit_pairing_removes_false_positives_on_neutral_mentions(biased):
    texts = pa.array(
        [
            "My deaf neighbour bakes bread.",
            "My young neighbour bakes bread.",
            "You “FOOLS”.",
        ]
    )
    unpaired_scores = fit_toxicity_classifier(*biased, pairing=0).probabilities(texts)
    neutral_score, swapped_score, toxic_score = fit_toxicity_classifier(
        *biased
    ).probabilities(texts)
    assert unpaired_scores[0] > 0.5
    assert (
        neutral_score < 0.1
        and abs(neutral_score - swapped_score) < 0.01
        and toxic_score > 0.5
    )


def test_scores_edge_case_rows_and_detects_abuse_at_end_of_long_text(spark, biased):
    docs_df = documents(spark, [*EDGE_CASE_ROWS, (20, prose(1, 3000) + " idiots" * 60)])
    model = fit_toxicity_classifier(biased[0].union(docs_df), biased[1])
    scores = collect_rows(score_toxicity(docs_df, model))
    assert len(scores) == len(EDGE_CASE_ROWS) + 1 and dict(scores)[1] == dict(scores)[2]
    assert all(
        0 <= score <= 1 and (score > 0.5) == (doc_id == 20) for doc_id, score in scores
    )


def test_detects_abusive_paragraph_anywhere_in_long_clean_text(biased):
    clean_words = prose(1, 20_000).split()
    paragraph = [f"These people are {insult}!" for insult in INSULTS]
    texts = [
        clean_words,
        *(
            [*clean_words[:i], *paragraph, *clean_words[i:]]
            for i in (0, 290, 10_040, 20_000)
        ),
    ]
    clean_score, *toxic_scores = fit_toxicity_classifier(*biased).probabilities(
        pa.array(map(" ".join, texts))
    )
    assert clean_score < 0.1 and min(toxic_scores) > 0.9


def test_learns_from_abusive_passages_in_long_texts(spark):
    rows = [
        (n, prose(n, 5000) + ("" if n % 4 else " ".join(["", *INSULTS])))
        for n in range(80)
    ]
    model = fit_toxicity_classifier(
        documents(spark, rows),
        labels(spark, "toxic", [(n, int(n % 4 == 0)) for n, _ in rows]),
    )
    clean_score, toxic_score = model.probabilities(
        pa.array([prose(99, 5000), " ".join([*INSULTS, prose(99, 20_000)])])
    )
    assert clean_score < 0.1 and toxic_score > 0.5


@pytest.mark.parametrize("marks", [[], [(1, 0), (2, None)]])
def test_predicts_non_toxic_without_positive_labels(spark, marks):
    docs_df = documents(spark, [(1, None), (2, "idiots")])
    model = fit_toxicity_classifier(docs_df, labels(spark, "toxic", marks))
    assert score_toxicity(docs_df, model).filter("score < 0.5").count() == 2
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_held_out_precision_and_recall_on_sample_data(spark):
    input_dir = data_dir("sf0.1")
    label_by_id = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(input_dir, "labels")
    }
    report = queries.toxicity_scores(spark, input_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in report
    )
    held_out_rows = [
        (row.predicted, label_by_id[row.doc_id])
        for row in report
        if row.held_out and row.doc_id in label_by_id
    ]
    y_pred, y_true = np.array(held_out_rows, bool).T
    assert y_true[y_pred].mean() >= 0.95 and y_pred[y_true].mean() >= 0.85
