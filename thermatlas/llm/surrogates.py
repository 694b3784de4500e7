"""Pseudonymize PII with synthetic values of the same type and format, using only native Spark expressions.

Each entity maps to one surrogate across the corpus regardless of formatting, and no two entities share a surrogate.
Surrogates are derived from a secret key, so reruns are deterministic and guesses cannot be verified without the key.
The key appears in query plans, and detected values are written to the shared checkpoint directory. Treat both as
being as sensitive as the input.
"""

import hmac
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_sort,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    decode,
    element_at,
    expr,
    first,
    format_string,
    get,
    greatest,
    inline,
    lead,
    left,
    lit,
    lower,
    lpad,
    make_valid_utf8,
    overlay,
    pmod,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sha2,
    size,
    split,
    str_to_map,
    struct,
    substring,
    transform,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from thermatlas.functions.evaluation import once
from thermatlas.llm.documents import row_key
from thermatlas.llm.person_names import find_names, has_name_candidate
from thermatlas.llm.personal_data import (
    ALL_PII_PATTERN,
    STRUCTURED_PII_PATTERN,
    GIVEN_NAMES,
    MONTHS,
    SURROGATE_NAMES,
    split_characters,
    iban_checksum,
    normalize_mention,
    classify_mention,
    luhn_checksum,
    normalize_name,
)
from thermatlas.skew import broadcast_if_small, top_n_per_group, salted_join
from thermatlas.workspace import checkpoint

# Characters are substituted within their own alphabet to preserve the script and keep names pronounceable.
ALPHABETS = (
    "0123456789",
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "àáâäèéêëìíîïòóôöùúûü",
    "аеёиоуыэюя",
    "бвгджзйклмнпрстфхцчшщъь",
    "αεηιουω",
    "άέήίόύώ",
    "βγδζθκλμνξπρσςτφχψ",
)
# Inclusive code point ranges for the letters of additional scripts.
SCRIPT_RANGES = {
    "armenian": (0x0561, 0x0586),
    "hebrew": (0x05D0, 0x05EA),
    "arabic, first half": (0x0621, 0x063A),
    "arabic, second half": (0x0641, 0x064A),
    "devanagari": (0x0905, 0x0939),
    "thai": (0x0E01, 0x0E2E),
    "georgian": (0x10D0, 0x10F0),
    "hiragana": (0x3041, 0x3096),
    "katakana": (0x30A1, 0x30FA),
    "han": (0x4E00, 0x9FA5),
    "hangul": (0xAC00, 0xD7A3),
}
# (prefix, suffix) patterns that a surrogate preserves for each PII kind: phone region, street type, card network,
# country code, top-level domain, and gendered surname endings.
_PRESERVED_PATTERNS = {
    "phone": (r"^\d", "$"),
    "street": ("^", r" \S+$"),
    "card": (r"^\d", "$"),
    "iban": ("^..", "$"),
    "email": ("^", r"\.[^.]+$"),
    "surname": ("^", r"(?<=..)(?:[оеё]ва?|ина?|ская|ский|ου|ος|ης|ας|sk[ai]|ová)$"),
}
_MENTIONS_PER_TASK = 100_000
# Names of known gender sample from SURROGATE_NAMES this many times, then get a synthetic name with a gendered ending.
_EXTRA_CANDIDATES = 4
_GENDER_ENDINGS = {"female": "a", "male": "o"}


def replace_personal_data(
    docs: DataFrame,
    key: str,
    max_attempts: int = 12,
    given_names: DataFrame | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, pseudonymized ``text``, ``n_replaced`` and the sorted PII ``kinds`` found.

    Null texts and texts without PII are unchanged. Duplicate rows produce identical results. If all ``max_attempts``
    candidates for an entity collide, e.g. when a short format's values are exhausted, it gets a keyed hash tag.

    ``given_names`` extends the built-in names. It has ``name``, ``gender`` and ``script``, as in ``GIVEN_NAMES``.
    """
    spark = docs.sparkSession
    texts = docs.select(
        row_key().alias("key"),
        make_valid_utf8(col("text").cast("string")).alias("text"),
    )
    texts = texts.withColumn("has_run", has_name_candidate(col("text")))
    # Only checkpoint and shuffle texts that may contain PII.
    may_have_pii = col("has_run") | (
        col("text").rlike("[0-9@]") & col("text").rlike(STRUCTURED_PII_PATTERN)
    )
    candidates = checkpoint(texts.filter(may_have_pii))
    successors = checkpoint(_build_given_name_cycles(spark, given_names, key))
    mentions = checkpoint(
        _find_mentions(
            candidates, find_names(candidates.filter("has_run"), texts, successors)
        )
    )
    entities = mentions.filter("kind IS NOT NULL")
    surrogates = assign_surrogates(
        entities.select("kind", "identity", "gender").distinct(),
        key,
        max_attempts,
        successors,
    )
    replaced = salted_join(
        surrogates, entities, ["kind", "identity"], _MENTIONS_PER_TASK
    )
    doc_replacements = (
        replaced.select(
            "key",
            "place",
            "kind",
            _match_format(col("mention"), col("surrogate")).alias("mention"),
        )
        .unionByName(mentions.filter("kind IS NULL").drop("identity", "gender"))
        .groupBy("key")
        .agg(
            expr("array_sort(collect_list(struct(place, mention))).mention AS fillers"),
            count("kind").alias("n_replaced"),
            array_sort(collect_set("kind")).alias("kinds"),
        )
    )
    segments = when(col("has_run"), split("text", ALL_PII_PATTERN)).otherwise(
        split("text", STRUCTURED_PII_PATTERN)
    )
    new_text = array_join(
        zip_with(
            segments,
            "fillers",
            lambda segment, replacement: concat_ws("", segment, replacement),
        ),
        "",
    )
    joined = candidates.join(doc_replacements.hint("merge"), "key", "left")
    return joined.unionByName(
        texts.filter(~may_have_pii.eqNullSafe(True)), allowMissingColumns=True
    ).select(
        "key.doc_id",
        when(col("fillers").isNull(), col("text")).otherwise(new_text).alias("text"),
        expr("coalesce(n_replaced, 0) AS n_replaced"),
        expr("coalesce(kinds, array()) AS kinds"),
    )


def assign_surrogates(
    entities: DataFrame,
    key: str,
    max_attempts: int = 12,
    successors: DataFrame | None = None,
) -> DataFrame:
    """Assign a ``surrogate`` to distinct (``kind``, ``identity``) rows. The ``gender`` column is optional.

    Given names map to their successor in a keyed cyclic permutation of names with the same script and gender, and
    initials do the same within their alphabet. ``successors`` supplies these cycles for names beyond the built-in
    ones. All other entities use rejection sampling: a candidate is rejected if it matches a real entity or an
    assigned surrogate. When candidates collide, the lowest ``identity`` wins and the others retry.
    """
    kind = col("kind")
    identity = col("identity")
    next_name = col("successor")
    if successors is None:
        successors = _build_given_name_cycles(entities.sparkSession, None, key)
    if "gender" not in entities.columns:
        entities = entities.withColumn("gender", lit(None).cast("string"))
    entities = entities.join(broadcast_if_small(successors), "identity", "left")
    next_initial = _build_successor_map(map(str.upper, ALPHABETS), key)[identity]
    permuted = when(kind == "given_name", next_name).when(
        kind == "initial", next_initial
    )
    entities = entities.withColumn("surrogate", permuted).drop("successor")
    assigned = [entities.filter("surrogate IS NOT NULL")]
    pending = entities.filter("surrogate IS NULL").drop("surrogate")
    reserved = entities.selectExpr(
        "kind", "explode(array_compact(array(identity, surrogate))) AS surrogate"
    )
    for attempt in range(max_attempts):
        seeded = pending.withColumn(
            "seed", once(_derive_seed(key, attempt))
        ).withColumn("drawn", once(_generate_candidate()))
        candidates = seeded.select(
            "kind", "identity", _match_gender(col("drawn"), attempt).alias("surrogate")
        )
        by_surrogate = candidates.unionByName(
            reserved, allowMissingColumns=True
        ).groupBy("kind", "surrogate")
        by_surrogate = by_surrogate.agg(
            F.min("identity").alias("identity"),
            expr("bool_and(identity IS NOT NULL) AS is_free"),
        )
        accepted = checkpoint(by_surrogate.filter("is_free").drop("is_free"))
        assigned.append(accepted)
        reserved = reserved.union(accepted.select("kind", "surrogate"))
        pending = checkpoint(
            pending.join(accepted.hint("merge"), ["kind", "identity"], "left_anti")
        )
        if not pending.count():
            break
    fallback_tag = format_string(
        "[%s:%s]", "kind", substring(_derive_seed(key, max_attempts), 1, 32)
    )
    assigned.append(pending.withColumn("surrogate", fallback_tag))
    return reduce(
        DataFrame.union, (df.select("kind", "identity", "surrogate") for df in assigned)
    )


def _find_mentions(texts: DataFrame, names: DataFrame) -> DataFrame:
    """Extract and classify candidate PII mentions.

    A name detected in a text also matches its standalone occurrences there. Initials only match before such a name.
    """
    mention, next_word = (
        regexp_extract_all("text", lit(ALL_PII_PATTERN), group) for group in (0, 1)
    )
    mention = when(col("has_run"), mention).otherwise(
        regexp_extract_all("text", lit(STRUCTURED_PII_PATTERN), 0)
    )
    next_word = when(col("has_run"), next_word).otherwise(array())
    matches = texts.select(
        "key",
        posexplode(arrays_zip(mention.alias("mention"), next_word.alias("before"))),
    )
    mentions = matches.selectExpr(
        "key", "pos AS place", "col.mention", "nullif(col.before, '') AS before"
    ).distinct()
    mentions = mentions.withColumn(
        "identity", normalize_name(coalesce("before", "mention"))
    )
    name_kind = expr("if(before IS NULL OR kind IS NULL, kind, 'initial')")
    with_names = mentions.join(names.hint("merge"), ["key", "identity"], "left")
    classified = with_names.withColumn(
        "kind", once(coalesce(name_kind, classify_mention(col("mention"))))
    )
    return classified.withColumn(
        "identity", normalize_mention(col("mention"), col("kind"))
    ).drop("before")


def _build_given_name_cycles(
    spark: SparkSession, given_names: DataFrame | None, key: str
) -> DataFrame:
    """Map each built-in or custom name (``identity``) to a ``successor`` of the same script and gender, if any.

    The successor is null for a name that is alone in its group. Names are deduplicated: custom entries take
    precedence over built-in ones, and ties are broken by sort order.
    """
    rows = [
        (name, *group, True)
        for group, names in GIVEN_NAMES.items()
        for name in names.split()
    ]
    all_names = spark.range(1).select(
        inline(array(*(struct(*map(lit, row)) for row in rows)))
    )
    all_names = all_names.toDF("identity", "script", "gender", "is_common")
    if given_names is not None:
        custom_cols = (
            normalize_name(col("name")),
            lower("script"),
            lower("gender"),
            lit(False),
        )
        all_names = all_names.union(
            given_names.filter("name IS NOT NULL").select(*custom_cols)
        )
    names = top_n_per_group(
        all_names, ["identity"], ["is_common", "script", "gender"]
    ).withColumn("kind", lit("given_name"))
    window = Window.partitionBy("script", "gender").orderBy(_derive_seed(key, 0))
    successor = coalesce(lead("identity").over(window), first("identity").over(window))
    names = names.select("identity", successor.alias("successor"))
    return names.withColumn("successor", expr("nullif(successor, identity)"))


def _build_successor_map(groups: Iterable[Iterable[str]], key: str) -> Column:
    pairs = []
    for members in groups:
        cycle = sorted(
            set(members),
            key=lambda member: hmac.digest(key.encode(), member.encode(), "sha256"),
        )
        pairs += map(":".join, zip(cycle, cycle[1:] + cycle[:1]))
    return str_to_map(lit(",".join(pairs)))


def _derive_seed(key: str, attempt: int) -> Column:
    """Derive the entity's seed with an HMAC-style nested, keyed SHA-256."""
    derived_key = hmac.digest(key.encode(), str(attempt).encode(), "sha512").hex()
    inner_key = lit(derived_key[:64])
    outer_key = lit(derived_key[64:])
    return sha2(
        concat(outer_key, sha2(concat_ws(":", inner_key, "kind", "identity"), 256)), 256
    )


def _seeded_random_int(limit: Column, place: Column) -> Column:
    return pmod(xxhash64("seed", place), limit).cast("int")


def _generate_candidate() -> Column:
    """Generate a candidate surrogate for ``identity`` from ``seed``, preserving any checksum."""
    kind, identity = col("kind"), col("identity")

    def extract_affix(index: int) -> Column:
        by_kind = (
            when(kind == name, regexp_extract(identity, patterns[index], 0))
            for name, patterns in _PRESERVED_PATTERNS.items()
        )
        return coalesce(*by_kind, lit(""))

    prefix = extract_affix(0)
    suffix = extract_affix(1)
    middle = substring(
        identity,
        F.length(prefix) + 1,
        F.length(identity) - F.length(prefix) - F.length(suffix),
    )
    randomized = concat(
        prefix,
        array_join(transform(split_characters(middle), _substitute_character), ""),
        suffix,
    )

    def randomize_octet(octet: Column, place: Column) -> Column:
        min_value, n_values = (
            element_at(lit(values), F.length(octet))
            for values in ([1, 10, 100], [9, 90, 155])
        )
        return (min_value + _seeded_random_int(n_values, place)).cast("string")

    def randomize_hex_digit(character: Column, place: Column) -> Column:
        return when(character == ":", character).otherwise(
            lower(F.hex(_seeded_random_int(lit(16), place)))
        )

    def randomize_date_part(part: Column, place: Column) -> Column:
        number = lpad(
            (1 + _seeded_random_int(when(F.length(part) == 1, 9).otherwise(12), place)),
            F.length(part),
            "0",
        )
        return (
            when(
                part.rlike(r"\d{4}"),
                (1930 + _seeded_random_int(lit(80), place)).cast("string"),
            )
            .when(part.rlike(r"\d"), number)
            .when(
                part.isin(MONTHS),
                get(lit(MONTHS), _seeded_random_int(lit(len(MONTHS)), place)),
            )
            .otherwise(part)
        )

    iban_check_digits = format_string(
        "%02d", 98 - iban_checksum(overlay(randomized, lit("00"), 3))
    )
    card_body = left(randomized, F.length(identity) - 1)
    card_check_digit = pmod(
        luhn_checksum(identity) - luhn_checksum(concat(card_body, lit("0"))), lit(10)
    ).cast("string")
    return (
        when(
            kind == "ip",
            array_join(transform(split(identity, r"\."), randomize_octet), "."),
        )
        .when(
            kind == "ipv6",
            array_join(transform(split_characters(identity), randomize_hex_digit), ""),
        )
        .when(
            kind == "birth_date",
            array_join(transform(split(identity, r"\b"), randomize_date_part), ""),
        )
        .when(kind == "iban", overlay(randomized, iban_check_digits, 3))
        .when(kind == "card", concat(card_body, card_check_digit))
        .otherwise(randomized)
    )


def _match_gender(candidate: Column, attempt: int) -> Column:
    """Replace a Latin-script candidate with a name of the same length and ``gender``, if the gender is known."""
    length, choices = F.length("identity"), []
    for gender, names in SURROGATE_NAMES.items():
        name_pool = split(lit(names if attempt < _EXTRA_CANDIDATES else ""), " ")
        same_length = F.filter(name_pool, lambda name: F.length(name) == length)
        sampled = get(
            same_length, _seeded_random_int(greatest(size(same_length), lit(1)), lit(0))
        )
        synthetic = concat(left(candidate, length - 1), lit(_GENDER_ENDINGS[gender]))
        choices.append(
            when(
                (col("gender") == gender) & candidate.rlike(r"^\p{IsLatin}"),
                coalesce(sampled, synthetic),
            )
        )
    return coalesce(*choices, candidate)


def _substitute_character(character: Column, place: Column) -> Column:
    """Sample a character from the same alphabet, preserving case. Letters of unsupported scripts map to Latin."""
    code_point = F.ascii(lower(character))
    script_ranges = lit([list(bounds) for bounds in SCRIPT_RANGES.values()])
    script_range = get(
        F.filter(
            script_ranges, lambda bounds: code_point.between(bounds[0], bounds[1])
        ),
        0,
    )
    sampled_code_point = script_range[0] + _seeded_random_int(
        script_range[1] - script_range[0] + 1, place
    )
    from_range = decode(unhex(lpad(F.hex(sampled_code_point), 4, "0")), "UTF-16BE")

    alphabet = coalesce(
        get(
            F.filter(
                lit(list(ALPHABETS)), lambda letters: letters.contains(lower(character))
            ),
            0,
        ),
        when(character.rlike(r"\p{L}"), ALPHABETS[2]).otherwise(character),
    )
    from_alphabet = substring(
        alphabet, _seeded_random_int(F.length(alphabet), place) + 1, 1
    )
    return _match_case(
        character, coalesce(when(code_point > 127, from_range), from_alphabet)
    )


def _match_case(original: Column, replacement: Column) -> Column:
    return when(original != lower(original), upper(replacement)).otherwise(replacement)


def _match_format(mention: Column, surrogate: Column) -> Column:
    """Format a surrogate to match the mention's separators and country code, or its capitalization."""

    def replace_character(character: Column, place: Column) -> Column:
        offset_from_end = regexp_count(
            substring(mention, place + 1, F.length(mention)), lit(r"\w")
        )
        is_replaced = character.rlike(r"\w") & (offset_from_end <= F.length(surrogate))
        return when(is_replaced, substring(surrogate, -offset_from_end, 1)).otherwise(
            character
        )

    kind = col("kind")
    mention_chars = split_characters(mention)
    surrogate_chars = split_characters(surrogate)
    return (
        when(surrogate.startswith("["), surrogate)
        .when(
            kind.isin("phone", "card", "ssn", "iban"),
            array_join(transform(mention_chars, replace_character), ""),
        )
        .when(
            kind.isin("email", "surname"),
            array_join(zip_with(mention_chars, surrogate_chars, _match_case), ""),
        )
        .when((kind == "given_name") & (mention == upper(mention)), upper(surrogate))
        .when(kind == "ipv6", _match_case(mention, surrogate))
        .otherwise(surrogate)
    )
