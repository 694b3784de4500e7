import random
import struct
from hashlib import sha256
from string import ascii_letters

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.llm.support import EDGE_CASE_ROWS, documents, prose
from tests.support import assert_same_rows
from thermatlas.llm import bpe, queries
from thermatlas.llm.batches import to_list_array
from thermatlas.llm.split_patterns import SplitPattern, all_characters

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def ranks():
    return queries.read_vocabulary()


def make_tiktoken_encoder(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def with_packed_ids(ids: list[int]) -> tuple[list[int], bytes]:
    return ids, struct.pack(f"<{len(ids)}I", *ids)


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, ranks):
    lengths = (255, 256, 257, 20_000)
    rows = [*EDGE_CASE_ROWS, (20, "<|endoftext|> don't  DON'T\n\n  x ")]
    rows += [
        (size, word)
        for size in lengths
        for word in ("a" * size, "ab" * (size // 2) + "é")
    ]
    encoded_df = bpe.encode(
        documents(spark, rows).repartition(3), ranks, block_bytes=600
    )
    encode = make_tiktoken_encoder(ranks)
    expected = [
        (doc_id, *with_packed_ids(encode(text or "")), (text or "").encode())
        for doc_id, text in rows
    ]
    assert_same_rows(
        encoded_df.withColumn("decoded", bpe.decode(col("ids"), ranks)), expected
    )


def test_block_pooling_preserves_token_ids(spark, ranks, monkeypatch):
    monkeypatch.setattr(bpe, "_POOL_SHARDS", 3)
    rows = [*EDGE_CASE_ROWS, *((n, prose(n, 100)) for n in range(100, 130))]
    encode = make_tiktoken_encoder(ranks)
    expected = [(doc_id, *with_packed_ids(encode(text or ""))) for doc_id, text in rows]
    assert_same_rows(
        bpe.encode(documents(spark, rows).repartition(3), ranks, block_bytes=600),
        expected,
    )


def test_encodes_words_spanning_multiple_windows_and_sections(spark, ranks):
    rng = random.Random(2)
    alphabets = {
        "ACGT": 100_000,
        "etaoinshr": 10_000,
        "0123456789": 10_000,
        "-=*_.": 10_000,
        "的一是不了人我在": 4000,
    }
    words = [
        "".join(rng.choices(letters, k=size)) for letters, size in alphabets.items()
    ]
    words += [
        char * (bpe.WINDOW_BYTES + delta)
        for char in "=-a"
        for delta in (-1, 0, 1, 2000)
    ]
    words += ["z" * (bpe.SECTION_BYTES + delta) for delta in (-1, 0, 1)]
    encode = make_tiktoken_encoder(ranks)
    expected = [
        (doc_id, *with_packed_ids(encode(word))) for doc_id, word in enumerate(words)
    ]
    assert_same_rows(bpe.encode(documents(spark, enumerate(words)), ranks), expected)


def test_last_byte_can_change_all_preceding_tokens(spark, monkeypatch):
    monkeypatch.setattr(bpe, "WINDOW_BYTES", 3)
    monkeypatch.setattr(bpe, "SECTION_BYTES", 17)
    # Later pairs merge first, so the word's length determines how its first letters are merged.
    pairs = [
        ascii_letters[start : start + 2].encode()
        for start in reversed(range(len(ascii_letters) - 1))
    ]
    ranks = SINGLE_BYTE_RANKS | {pair: rank for rank, pair in enumerate(pairs, 256)}
    rows = [(size, ascii_letters[:size]) for size in range(len(ascii_letters) + 1)]
    encode = make_tiktoken_encoder(ranks)
    expected = [(doc_id, *with_packed_ids(encode(text))) for doc_id, text in rows]
    assert_same_rows(bpe.encode(documents(spark, rows), ranks), expected)


@pytest.mark.parametrize("pattern", [r"\p{L}", r"\p{N}", r"\s", r"\S"])
def test_character_classes_match_tiktoken_for_all_code_points(pattern):
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=SINGLE_BYTE_RANKS, special_tokens={}
    )
    text = all_characters()
    matched_chars = b"".join(
        SplitPattern(pattern).words(pa.array([text])).values.to_pylist()
    ).decode()
    assert (
        set(matched_chars) ^ set(encoding.decode(encoding.encode_ordinary(text)))
        == set()
    )


def test_recently_assigned_unicode_letters_match_tiktoken(spark, ranks):
    rows = [
        (cp, f"so {chr(cp)}'s a{chr(cp)}1")
        for cp in (*range(0x550, 0x590), *range(0x323A8, 0x323B8))
    ]
    encode = make_tiktoken_encoder(ranks)
    expected = [(doc_id, *with_packed_ids(encode(text))) for doc_id, text in rows]
    assert_same_rows(bpe.encode(documents(spark, rows), ranks), expected)


@pytest.mark.parametrize(
    "window, section", [(bpe.WINDOW_BYTES, bpe.SECTION_BYTES), (2, 7)]
)
def test_merge_ties_and_arbitrary_ranks_match_tiktoken(
    spark, monkeypatch, window, section
):
    monkeypatch.setattr(bpe, "WINDOW_BYTES", window)
    monkeypatch.setattr(bpe, "SECTION_BYTES", section)
    rng = random.Random(1)
    tokens = sorted({bytes(rng.choices(b"ab", k=rng.randint(2, 6))) for _ in range(90)})
    rng.shuffle(tokens)
    ranks = SINGLE_BYTE_RANKS | {token: rank for rank, token in enumerate(tokens, 256)}
    rows = [
        (n, "".join(rng.choices("aab", k=rng.choice([1, 2, 3, 5, 9, 30, 300]))))
        for n in range(300)
    ]
    encode = make_tiktoken_encoder(ranks)
    expected = [(doc_id, *with_packed_ids(encode(text))) for doc_id, text in rows]
    assert_same_rows(bpe.encode(documents(spark, rows), ranks), expected)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text("  \n'sa1!é\u00a0\u0085\u2003\x1c漢", max_size=12),
        min_size=1,
        max_size=4,
    )
)
def test_pretokenizing_by_phrase_matches_full_text_regex(texts):
    words = bpe._pretokenize(pa.chunked_array([texts]), SplitPattern(bpe.SPLIT_PATTERN))
    expected = [
        [word.encode() for word in regex.findall(bpe.SPLIT_PATTERN, text)]
        for text in texts
    ]
    assert (
        to_list_array(words.distinct.take(words.codes), words.lengths).to_pylist()
        == expected
    )


def test_encodes_empty_tables_and_null_or_empty_texts(spark):
    assert bpe.encode(documents(spark, []), SINGLE_BYTE_RANKS).collect() == []
    assert_same_rows(
        bpe.encode(documents(spark, [(1, None), (2, "")]), SINGLE_BYTE_RANKS),
        [(1, [], b""), (2, [], b"")],
    )


def test_decode_preserves_invalid_utf8_and_replaces_unknown_ids(spark):
    ids_df = spark.createDataFrame(
        [([0xC3],), ([65, 999, -1],), (None,)], "ids array<int>"
    )
    decoded_df = ids_df.select(bpe.decode(col("ids"), SINGLE_BYTE_RANKS).alias("bytes"))
    assert_same_rows(decoded_df, [(b"\xc3",), ("A\ufffd\ufffd".encode(),), (None,)])


def test_rejects_vocabulary_with_missing_bytes(spark):
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.encode(documents(spark, []), {b"a": 0})


def test_round_trip_report_on_sample_data(spark, sample_dir, sample_rows, ranks):
    encode = make_tiktoken_encoder(ranks)
    expected = []
    for doc_id, text in sample_rows:
        ids, packed = with_packed_ids(encode(text))
        digests = (sha256(data).hexdigest() for data in (packed, text.encode()))
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(queries.bpe_round_trip(spark, sample_dir), expected)
