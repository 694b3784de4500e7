"""Detect person names in text using only Spark expressions.

Candidates are sequences of capitalised words. After a title or a known given name, the rest of the sequence is a
name. Other sequences are classified by document frequency: a word is a common word if it appears in lower case in
at least half as many texts as it appears in a candidate sequence. Two or three consecutive words that are not
common words form a name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    explode,
    expr,
    lit,
    lower,
    regexp_extract_all,
    upper,
    when,
    xxhash64,
)

from thermatlas.llm.personal_data import (
    INITIALS_PATTERN,
    NAME,
    WORD_START_PATTERN,
    TITLE_PATTERN,
    normalize_name,
)
from thermatlas.skew import broadcast_if_small, bloom_filter_rows
from thermatlas.workspace import checkpoint

# Titles that indicate a gender.
_TITLES = {"female": "Mrs|Ms|Miss|Sra|Frau|Madame", "male": "Mr|Sr|Herr|Monsieur"}
# Words that indicate the name of a place, an institution or a licence.
_NON_PERSON_WORDS = (
    "Avenue Bank City College Company Corporation East Foundation Inc Institute Licence License Ltd New North "
    "Republic River Road School South States Street United University West"
).split()

_NAME_SEQUENCE_PATTERN = rf"(?=\p{{Lu}}){WORD_START_PATTERN}(?:(?:{TITLE_PATTERN} )++|{NAME} ){INITIALS_PATTERN}{NAME}(?: {INITIALS_PATTERN}{NAME})*+"
# Exclude parts of addresses and paths, where names are also written in lower case.
_LOWERCASE_WORD_PATTERN = r"(?<![^\s(\"'])\p{Ll}++(?![\p{L}\d@_/]|\.\w)"


def has_name_candidate(text: Column) -> Column:
    """Return whether the text contains a sequence of capitalised words."""
    return text.rlike(_NAME_SEQUENCE_PATTERN)


def find_names(
    candidates: DataFrame, corpus: DataFrame, given_names: DataFrame
) -> DataFrame:
    """Return the names detected in ``candidates`` as rows of ``key, identity, kind, gender``.

    ``candidates`` and ``corpus`` need a ``text`` column, and ``given_names`` needs an ``identity`` column. ``kind``
    is ``given_name`` for names in ``given_names`` and ``surname`` otherwise. ``gender`` is set for a name that
    occurs as the first of several names after a gendered title.
    """
    words = checkpoint(_extract_candidate_words(candidates))
    given_name_flags = given_names.selectExpr("identity", "true AS is_given")
    word_features = checkpoint(
        _compute_word_usage(words, corpus)
        .join(given_name_flags, "identity", "left")
        .fillna(False)
    )

    running_window = "OVER (PARTITION BY key, run ORDER BY place)"
    segment_window = "OVER (PARTITION BY key, run, stretch)"
    proper_noun = "if(is_ordinary, NULL, identity)"
    is_inferred_name = (
        f"NOT is_ordinary AND count({proper_noun}) {segment_window} <= 3 AND min({proper_noun}) {segment_window} != max({proper_noun}) {segment_window}"
        f" AND NOT max(rules_out) {segment_window}"
    )
    names = (
        words.drop("gender")
        .join(broadcast_if_small(word_features), "identity")
        .selectExpr(
            "*",
            f"has_title OR max(is_given AND NOT is_last) {running_window} AS is_introduced",
        )
        .selectExpr("*", f"count_if(is_ordinary) {running_window} AS stretch")
        .selectExpr("*", f"is_introduced OR {is_inferred_name} AS is_name")
    )
    kind = "if(is_given, 'given_name', 'surname') AS kind"
    return (
        names.filter("is_name").selectExpr("key", "identity", kind, "gender").distinct()
    )


def _extract_candidate_words(candidates: DataFrame) -> DataFrame:
    sequences = candidates.select(
        "key",
        explode(regexp_extract_all("text", lit(_NAME_SEQUENCE_PATTERN), 0)).alias(
            "run"
        ),
    ).distinct()
    gender = coalesce(
        *(
            when(col("run").rlike(rf"^(?:{titles})\b"), label)
            for label, titles in _TITLES.items()
        )
    )
    tokenized = sequences.select(
        "key",
        xxhash64("run").alias("run"),
        col("run").rlike(f"^{TITLE_PATTERN} ").alias("has_title"),
        gender.alias("gender"),
        regexp_extract_all("run", lit(WORD_START_PATTERN + NAME), 0).alias("words"),
    )
    words = tokenized.selectExpr(
        "*", "size(words) AS length", "posexplode(words) AS (place, word)"
    ).drop("words")
    word = col("word")
    is_last = expr("place = length - 1")
    return words.withColumns(
        {
            "identity": normalize_name(word),
            "is_last": is_last,
            "gender": when(expr("place = 0") & ~is_last, col("gender")),
            # An all-caps word is not evidence of a name.
            "rules_out": (word == upper(word)) | word.isin(_NON_PERSON_WORDS),
        }
    )


def _compute_word_usage(words: DataFrame, corpus: DataFrame) -> DataFrame:
    """Flag common words as ``is_ordinary`` and infer each word's ``gender`` from its usage in the corpus."""
    candidate_counts = words.groupBy("identity").agg(
        expr("count(DISTINCT key) AS texts"), expr("min(gender) AS gender")
    )
    candidate_counts = checkpoint(
        candidate_counts.withColumn("word", lower("identity"))
    )
    lowercase_word = explode(
        array_distinct(regexp_extract_all("text", lit(_LOWERCASE_WORD_PATTERN), 0))
    ).alias("word")
    lowercase_counts = (
        bloom_filter_rows(corpus.select(lowercase_word), candidate_counts, ["word"])
        .groupBy("word")
        .count()
    )
    usage = candidate_counts.join(lowercase_counts.hint("merge"), "word", "left")
    return usage.selectExpr("identity", "gender", "2 * count >= texts AS is_ordinary")
