"""Interpretable quality rules: two fixed rules followed by a decision list learned from labelled documents.

Statistics and rules are native Spark expressions. No Python runs on the executors, and no text is shuffled.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    expr,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    when,
)

from thermatlas.llm.decision_list import Rule, first_matching_rule, learn_rules
from thermatlas.llm.documents import labelled_sample, sanitize_text

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Fixed rejection rules, as SQL predicates over the statistics.
BASE_RULES = ("n_words < 50", "100 * n_repeat_words > 50 * n_words")
# Ratio features available to learned rules, as (numerator, denominator) pairs.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "stops_per_word": ("n_stops", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}

_CHARACTER_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_exclamations": "!?",
    "n_stops": ".,;:",
    "n_capitals": "A-Z",
    "n_digits": "0-9",
}


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and counts over each row's full text, with characters measured in code points.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts the words covered
    by any word trigram that occurs more than once in the text. All counts are 0 for null or empty text.
    """
    text = sanitize_text()
    tokenized = docs.select(
        "doc_id",
        regexp_extract_all(text, lit(WORD_PATTERN), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        regexp_replace(text, f"[^{''.join(_CHARACTER_CLASSES.values())}]+", "").alias(
            "marks"
        ),
    )
    return _with_repeated_trigrams(tokenized).select(
        "doc_id",
        *(
            expr(count_sql).cast("long").alias(name)
            for name, count_sql in {
                "n_words": "size(words)",
                "word_chars": "length(array_join(words, ''))",
                "n_lines": "size(lines)",
                "n_dup_lines": "size(lines) - size(array_distinct(lines))",
                "n_repeat_words": "size(array_distinct(flatten(transform(repeats, at -> array(at, at + 1, at + 2)))))",
                **{
                    name: f"length(regexp_replace(marks, '[^{char_class}]+', ''))"
                    for name, char_class in _CHARACTER_CLASSES.items()
                },
            }.items()
        ),
    )


def learn_quality_rules(
    statistics: DataFrame, labels: DataFrame, max_rows: int = 50_000
) -> list[Rule]:
    """Learn rules that reject documents with ``labels.quality`` 0, from up to ``max_rows`` that pass the fixed rules.

    See :func:`labelled_sample` for which labels are used. No rules are returned unless both classes are present.
    """
    passing_docs = _with_ratios(statistics).filter(f"NOT ({' OR '.join(BASE_RULES)})")
    sample = sorted(
        labelled_sample(
            passing_docs, labels, "quality", array(*RATIOS), max_rows
        ).collect()
    )
    ratios = np.array([row.example for row in sample]).reshape(-1, len(RATIOS))
    return learn_rules(
        dict(zip(RATIOS, ratios.T)), np.array([row.label == 0 for row in sample], bool)
    )


def apply_quality_rules(statistics: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``base_failed``, ``kept`` and ``rejected_by``, which holds the text of the first rule that rejects the row."""
    failed_base_rule = coalesce(*(when(expr(rule), rule) for rule in BASE_RULES))
    rejected_by = coalesce(failed_base_rule, first_matching_rule(rules))
    result_columns = {
        "base_failed": failed_base_rule.isNotNull(),
        "kept": rejected_by.isNull(),
        "rejected_by": rejected_by,
    }
    return _with_ratios(statistics).withColumns(result_columns).drop(*RATIOS)


def _with_ratios(statistics: DataFrame) -> DataFrame:
    ratios = {
        name: expr(f"{numerator} / greatest({denominator}, 1)")
        for name, (numerator, denominator) in RATIOS.items()
    }
    return statistics.withColumns(ratios)


def _with_repeated_trigrams(df: DataFrame) -> DataFrame:
    """Add ``repeats``, the start offsets of the trigrams that occur more than once in ``words``.

    Trigrams are first sorted as integers that pack a hash and a start offset. Only those with a duplicate hash are
    then compared as text, so the result is exact and takes O(n log n) time.
    """
    sorted_hashes_sql = """
        sort_array(transform(slice(words, 3, size(words)),
            (third, at) -> shiftleft(xxhash64(words[at], words[at + 1], third), 32) | at))
    """
    candidate_starts_sql = """
        transform(
            filter(hashed, (key, at) -> key >> 32 IN (get(hashed, at - 1) >> 32, get(hashed, at + 1) >> 32)),
            key -> int(key & 2147483647))
    """
    candidate_trigrams_sql = f"""
        sort_array(transform({candidate_starts_sql},
            at -> named_struct('text', concat_ws(' ', words[at], words[at + 1], words[at + 2]), 'start', at)))
    """
    repeats_sql = "filter(spelled, (one, at) -> one.text IN (get(spelled, at - 1).text, get(spelled, at + 1).text)).start"
    for name, expression in {
        "hashed": sorted_hashes_sql,
        "spelled": candidate_trigrams_sql,
        "repeats": repeats_sql,
    }.items():
        df = df.withColumn(name, expr(expression))
    return df
