"""Tests PII surrogate replacement against a sequential reference implementation. All values are synthetic."""

import hashlib
import hmac
import random
import re

import xxhash

from tests.llm.support import documents, prose
from tests.support import assert_same_rows
from thermatlas.llm.surrogates import ALPHABETS, replace_personal_data

KEY = "test key"


def luhn_checksum(number: str) -> int:
    return (
        sum(
            sum(divmod(int(digit) * (1 + position % 2), 10))
            for position, digit in enumerate(number[::-1])
        )
        % 10
    )


def normalize_mention(pii_type: str, mention: str) -> str:
    digits = re.sub(r"\D", "", mention)
    return {"email": mention.lower(), "ip": mention, "phone": digits[-9:]}.get(
        pii_type, digits
    )


def derive_seed(pii_type: str, value: str, attempt: int) -> str:
    derived_key = hmac.digest(KEY.encode(), str(attempt).encode(), "sha512").hex()
    inner_hash = hashlib.sha256(
        f"{derived_key[:64]}:{pii_type}:{value}".encode()
    ).hexdigest()
    return hashlib.sha256((derived_key[64:] + inner_hash).encode()).hexdigest()


def generate_candidate(pii_type: str, value: str, attempt: int) -> str:
    seed = xxhash.xxh64_intdigest(derive_seed(pii_type, value, attempt).encode(), 42)

    def choose(choices: str | range, position: int) -> str:
        hash_value = int.from_bytes(
            xxhash.xxh64_digest(position.to_bytes(4, "little"), seed), signed=True
        )
        return str(choices[hash_value % len(choices)])

    def substitute_chars(text: str) -> str:
        alphabets = (
            next((alphabet for alphabet in ALPHABETS if char in alphabet), char)
            for char in text
        )
        return "".join(
            choose(alphabet, position) for position, alphabet in enumerate(alphabets)
        )

    if pii_type == "ip":
        ranges_by_length = {1: range(1, 10), 2: range(10, 100), 3: range(100, 255)}
        return ".".join(
            choose(ranges_by_length[len(octet)], position)
            for position, octet in enumerate(value.split("."))
        )
    if pii_type == "email":
        prefix, _, tld = value.rpartition(".")
        return f"{substitute_chars(prefix)}.{tld}"
    if pii_type == "card":
        payload = value[0] + substitute_chars(value[1:-1])
        return next(
            payload + digit
            for digit in ALPHABETS[0]
            if luhn_checksum(payload + digit) == luhn_checksum(value)
        )
    return (
        value[0] + substitute_chars(value[1:])
        if pii_type == "phone"
        else substitute_chars(value)
    )


def reference_surrogates(
    entities: set[tuple[str, str]], max_attempts: int
) -> dict[tuple[str, str], str]:
    surrogates, reserved = {}, set(entities)
    for attempt in range(max_attempts):
        for pii_type, value in sorted(entities - surrogates.keys()):
            if (
                pii_type,
                candidate := generate_candidate(pii_type, value, attempt),
            ) not in reserved:
                reserved.add((pii_type, candidate))
                surrogates[pii_type, value] = candidate
    return {
        entity: f"[{entity[0]}:{derive_seed(*entity, max_attempts)[:32]}]"
        for entity in entities
    } | surrogates


def format_like_mention(pii_type: str, mention: str, surrogate: str) -> str:
    if pii_type == "ip" or surrogate.startswith("["):
        return surrogate
    if pii_type == "email":
        return "".join(
            new.upper() if old.isupper() else new
            for old, new in zip(mention, surrogate)
        )
    digits = list(surrogate)
    return "".join(
        digits.pop() if char.isdigit() and digits else char for char in mention[::-1]
    )[::-1]


def test_replaced_texts_match_reference_despite_collisions(spark):
    rng, max_attempts = random.Random(0), 2

    def generate_mentions() -> list[tuple[str, str]]:
        number = rng.randrange(1000, 1030)
        return [
            (
                "email",
                rng.choice(
                    [
                        f"jo.ann{number}@mail.example.org",
                        f"Jo.Ann{number}@MAIL.example.org",
                    ]
                ),
            ),
            ("phone", rng.choice([f"+1 (908) 555-{number}", f"908.555.{number}"])),
            ("card", rng.choice([f"4111 1111 1111 {number}", f"411111111111{number}"])),
            ("ssn", f"078-05-{number}"),
            # Only 6,561 addresses have this format, so their surrogate candidates often collide.
            *(("ip", ".".join(rng.choices("123456789", k=4))) for _ in range(8)),
        ]

    mentions_by_doc = [
        rng.sample(generate_mentions(), doc_id % 13) for doc_id in range(200)
    ]
    entities = {
        (pii_type, normalize_mention(pii_type, mention))
        for mentions in mentions_by_doc
        for pii_type, mention in mentions
    }
    surrogates = reference_surrogates(entities, max_attempts)
    rows = []
    expected = []
    for doc_id, mentions in enumerate(mentions_by_doc):
        template = prose(doc_id, 20) + " then {} said," * len(mentions)
        replacements = (
            format_like_mention(
                pii_type,
                mention,
                surrogates[pii_type, normalize_mention(pii_type, mention)],
            )
            for pii_type, mention in mentions
        )
        rows.append((doc_id, template.format(*(mention for _, mention in mentions))))
        expected.append((doc_id, template.format(*replacements), len(mentions)))
    assert any(surrogate.startswith("[") for surrogate in surrogates.values())
    result_df = replace_personal_data(documents(spark, rows), KEY, max_attempts)
    assert_same_rows(result_df.select("doc_id", "text", "n_replaced"), expected)
