"""Detect personally identifiable information (PII) in text using only Spark expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    concat,
    conv,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    substr,
    substring,
    transform,
    when,
)

# Common given names, by script and gender.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): "Alice Anna Barbara Camille Carmen Claire Elena Elizabeth Emily Emma Isabel Jane Jennifer "
    "Julia Laura Linda Lucía Maria Marie Mary Olivia Patricia Sarah Sophie Susan",
    (
        "latin",
        "male",
    ): "Andrew Antonio Bob Carlos Charles Daniel David Hans Jacques James Javier John José Joseph "
    "Juan Klaus Luis Michael Paul Peter Pierre Richard Robert Thomas William",
    (
        "cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Сергей",
    ("greek", "female"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία",
    ("greek", "male"): "Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος",
}
# Surrogates for given names that are not listed above but whose gender is known.
SURROGATE_NAMES = {
    "female": "Amy Eva Ida Mia Cora Nora Ruth Vera Agnes Clara Diana Irene Amelia Bianca Judith Teresa Cecilia Eleanor "
    "Miranda Rebecca Beatrice Caroline Florence Victoria",
    "male": "Ian Leo Max Tom Adam Carl Hugo Owen Felix Henry Oscar Simon Arthur Edward Martin Victor Bernard Gregory "
    "Patrick Vincent Benjamin Jonathan Nicholas Theodore",
}
MONTHS = "January February March April May June July August September October November December".split()
STREET_SUFFIXES = "Avenue|Ave|Boulevard|Drive|Lane|Road|Rd|Street|St|Terrace"

_MONTH_PATTERN = f"(?:{'|'.join(MONTHS)})"
_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET_PATTERN = "[0-9A-Fa-f]{1,4}"
_NUMBER_END_PATTERN = r"(?![\p{L}\d])"
# PII types that can be recognised by their format, in order of precedence.
PATTERNS = {
    "email": r"(?<![._%+-])[\p{L}\d._%+-]++@[\p{L}\d-]++(?:\.[\p{L}\d-]++){1,8}",
    "ip": rf"(?<!\d\.)(?:{_OCTET_PATTERN}\.){{3}}{_OCTET_PATTERN}(?!\.\d){_NUMBER_END_PATTERN}",
    "ipv6": rf"(?<!:)(?={_HEXTET_PATTERN}:)(?:(?:{_HEXTET_PATTERN}:){{7}}{_HEXTET_PATTERN}|(?:{_HEXTET_PATTERN}:){{2,6}}(?::{_HEXTET_PATTERN}){{1,5}}){_NUMBER_END_PATTERN}",
    "iban": rf"[A-Z]{{2}}\d\d(?: ?[A-Z\d]{{4}}){{2,7}}(?: ?[A-Z\d]{{1,3}})?{_NUMBER_END_PATTERN}",
    "card": rf"(?<!\d\.)(?:\d{{16}}|\d{{4}}(?:[ -]\d{{4}}){{3}}|[2-6]\d{{12,18}}|3\d{{3}}[ -]\d{{6}}[ -]\d{{5}})"
    + _NUMBER_END_PATTERN,
    "ssn": rf"\d{{3}}-\d\d-\d{{4}}{_NUMBER_END_PATTERN}",
    "phone": r"(?:(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
    r"|(?<!\d[ -])0\d{1,4}[ -]\d{3,4}[ -]\d{4}(?![ -]\d)"
    rf"|\+\d{{1,3}}(?:[ .-]?\(\d{{1,4}}\))?(?:[ .-]?\d){{7,12}}){_NUMBER_END_PATTERN}",
    "street": rf"\d{{1,5}}(?: \p{{Lu}}\p{{Ll}}++){{1,3}} (?:{STREET_SUFFIXES})(?!\p{{L}})",
    "birth_date": rf"(?:\d{{4}}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{{4}}|(?:\d\d? {_MONTH_PATTERN}|{_MONTH_PATTERN} \d\d?,) \d{{4}})(?!\d)",
}
# Required preceding context for types that are not PII on their own.
_CONTEXT_PATTERNS = {
    "birth_date": r"(?=[\dA-S])(?<=(?i:born|born on|birth|birthday|dob):? )"
}

# Words that often begin a sentence but are never names.
_FUNCTION_WORDS = (
    "an and are as at but by dear for from he her his if in is it my no not of on or our she so thanks that the "
    "their then there these they this those to we what when with you your"
).split()

WORD_START_PATTERN = r"(?<![\p{L}\d])"
TITLE_PATTERN = r"(?:(?:Mrs?|Ms|Dr|Prof|Sra?)\.?|Miss|Herr|Frau|Madame|Monsieur)"
NAME = (
    rf"(?!(?:{TITLE_PATTERN}|(?i:{'|'.join(_FUNCTION_WORDS)}))(?!\p{{L}}))"
    r"(?:O'|Ma?c)?\p{Lu}(?:\p{Ll}++|\p{Lu}++)(?:-\p{Lu}\p{L}++)?(?![\p{L}\d])"
)
INITIALS_PATTERN = r"(?:\p{Lu}\. ?){0,8}+"

_STRUCTURED_PII_ALTERNATIVES = "|".join(
    _CONTEXT_PATTERNS.get(kind, "") + pattern for kind, pattern in PATTERNS.items()
)
# ALL_PII_PATTERN extends structured PII with candidate names and initials. Group 1 captures the name after an initial.
STRUCTURED_PII_PATTERN = f"{WORD_START_PATTERN}(?:{_STRUCTURED_PII_ALTERNATIVES})"
ALL_PII_PATTERN = rf"{WORD_START_PATTERN}(?:{_STRUCTURED_PII_ALTERNATIVES}|(?=\p{{Lu}})(?:{NAME}|\p{{Lu}}(?=\. ?{INITIALS_PATTERN}({NAME}))))"
_YEAR_SEQUENCE_PATTERN = r"^(?:(?:1[5-9]|20)\d\d(?:[ -]|$)){4}$"


def classify_mention(mention: Column) -> Column:
    """Return a mention's PII type from ``PATTERNS``, or null if none matches or the checksum is invalid.

    A 16-digit number counts as a card regardless of its checksum, because a mistyped number still leaks most of
    the real one. Sequences of four years are excluded.
    """
    digits = extract_digits(mention)
    is_card = (
        (length(digits) == 16) | (luhn_checksum(digits) % 10 == 0)
    ) & ~mention.rlike(_YEAR_SEQUENCE_PATTERN)
    checks = {"card": is_card, "iban": iban_checksum(_remove_spaces(mention)) == 1}
    kind = when(~mention.rlike("[0-9@:]"), lit(None))
    for name, pattern in PATTERNS.items():
        kind = kind.when(
            mention.rlike(f"^(?:{pattern})$"), when(checks.get(name, lit(True)), name)
        )
    return kind


def normalize_name(word: Column) -> Column:
    """Normalize a capitalised name by lowercasing everything after the first letter."""
    return concat(substring(word, 1, 1), substr(lower(word), lit(2)))


def normalize_mention(mention: Column, kind: Column) -> Column:
    """Return the canonical form of a mention, such as a lowercased address or a number's digits.

    Phone numbers are reduced to their last nine digits, which are the same with or without a country code.
    """
    return (
        when(kind.isin("email", "ipv6"), lower(mention))
        .when(kind == "iban", _remove_spaces(mention))
        .when(kind == "phone", right(extract_digits(mention), lit(9)))
        .when(kind.isin("card", "ssn"), extract_digits(mention))
        .when(kind.isin("given_name", "surname"), normalize_name(mention))
        .otherwise(mention)
    )


def extract_digits(text: Column) -> Column:
    """Remove all non-digit characters from the text."""
    return regexp_replace(text, r"\D", "")


def split_characters(text: Column) -> Column:
    """Split the text into an array of strings, one per code point."""
    return regexp_extract_all(text, lit("(?s)."), 0)


def luhn_checksum(digits: Column) -> Column:
    """Compute the Luhn checksum, which is a multiple of ten for a valid card number."""

    def weight_digit(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(split_characters(reverse(digits)), weight_digit)
    return aggregate(terms, lit(0), lambda total, term: total + term)


def iban_checksum(iban: Column) -> Column:
    """Compute the mod-97 checksum, which is 1 for a valid IBAN."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            concat(remainder.cast("string"), conv(character, 36, 10)).cast("int") % 97
        )

    return aggregate(
        split_characters(regexp_replace(iban, "^(.{4})(.*)$", "$2$1")),
        lit(0),
        update_remainder,
    )


def _remove_spaces(text: Column) -> Column:
    return replace(text, lit(" "))
