import random
from collections import defaultdict
from hashlib import sha256

import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    items,
    reference_tokenize,
    prose,
)
from tests.support import assert_same_rows, read_table_rows
from thermatlas.llm import decontamination, postings, queries
from thermatlas.llm.decontamination import (
    build_index,
    measure_contamination,
    drop_contaminated,
    find_passages,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def reference_contamination(
    rows: list[tuple], benchmark: list[tuple], window: int = 10, slop: int = 0
) -> list[tuple]:
    phrases_by_first_word = defaultdict(set)
    for item_id, text in benchmark:
        words = reference_tokenize(text, WORD_PATTERN)
        for start in range(max(len(words) - window + 1, bool(words))):
            phrases_by_first_word[words[start]].add(
                (item_id, tuple(words[start : start + window]))
            )
    report = []
    for doc_id, text in rows:
        words = reference_tokenize(text, WORD_PATTERN)
        matched_positions = set()
        matched_item_ids = set()
        for start, word in enumerate(words):
            for item_id, phrase in phrases_by_first_word[word]:
                n_matched = 0
                for end, doc_word in enumerate(
                    words[start : start + len(phrase) + slop], start + 1
                ):
                    n_matched += doc_word == phrase[n_matched]
                    if n_matched == len(phrase):
                        matched_positions.update(range(start, end))
                        matched_item_ids.add(item_id)
                        break
        report.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(map(str, matched_item_ids - {None})),
            )
        )
    return report


def test_edge_case_documents_and_items_match_reference(spark, tmp_path):
    tail = " ".join(prose(10, 60_000).split()[-14:]).upper()
    benchmark = [
        (10, tail),
        (9, tail),
        (9, tail),
        (2, "two... words!"),
        (3, None),
        (4, "?!"),
        (None, "one"),
    ]
    benchmark += [
        (5, "same " * 12),
        (6, "ünï İstanbul"),
        (7, "漢字 🙂"),
        (8, "one two words"),
    ]
    build_index(documents(spark, EDGE_CASE_ROWS), str(tmp_path / "index"))
    result_df = measure_contamination(
        spark.read.parquet(str(tmp_path / "index")), items(spark, benchmark)
    )
    assert_same_rows(result_df, reference_contamination(EDGE_CASE_ROWS, benchmark))


@pytest.mark.parametrize("slop", [0, 1, 3])
def test_dense_overlaps_across_segments_batches_and_steps(spark, monkeypatch, slop):
    monkeypatch.setattr(decontamination, "BATCH_WINDOWS", 15)
    monkeypatch.setattr(postings, "CANDIDATES_PER_STEP", 200)
    rng = random.Random(slop)
    rows = [
        (n, " ".join(rng.choices("aaabbcde", k=rng.randint(0, 50)))) for n in range(120)
    ]
    benchmark = [
        (n, " ".join(rng.choices("aabbcdez", k=rng.randint(3, 9)))) for n in range(20)
    ]
    index = build_index(documents(spark, rows).repartition(2), segment_bytes=2000)
    result_df = measure_contamination(index, items(spark, benchmark), 5, slop)
    assert_same_rows(result_df, reference_contamination(rows, benchmark, 5, slop))


def test_finds_passage_offsets_for_exact_and_proximity_matches(spark):
    index = build_index(
        documents(spark, [(1, "x a b c d x a b c"), (2, "a x b c"), (3, "c b a")])
    )
    exact_matches = [(1, "7", 1, 5), (1, "7", 6, 9)]
    assert_same_rows(
        find_passages(index, items(spark, [(7, "a b c d")]), 3), exact_matches
    )
    assert_same_rows(
        find_passages(index, items(spark, [(7, "a b c d")]), 3, slop=1),
        [*exact_matches, (2, "7", 0, 4)],
    )
    result_df = measure_contamination(
        index, items(spark, [(7, "a b c d")]), 3, near_slop=1
    )
    assert_same_rows(
        result_df,
        [(1, 9, 7, ["7"], 7, ["7"]), (2, 4, 0, [], 4, ["7"]), (3, 3, 0, [], 0, [])],
    )


def test_drops_only_contaminated_rows_for_duplicate_ids(spark):
    leaked_texts = {prose(7, 80), prose(9, 70)}
    clean_df = drop_contaminated(
        documents(spark, EDGE_CASE_ROWS), items(spark, enumerate(leaked_texts))
    )
    assert_same_rows(
        clean_df,
        documents(spark, [row for row in EDGE_CASE_ROWS if row[1] not in leaked_texts]),
    )


def test_empty_tables(spark):
    assert (
        measure_contamination(
            build_index(documents(spark, [])), items(spark, [(1, "a")])
        ).collect()
        == []
    )
    assert_same_rows(
        measure_contamination(
            build_index(documents(spark, [(1, None)])), items(spark, [])
        ),
        [(1, 0, 0, [])],
    )


def test_benchmark_overlap_report_on_sample_data(spark, sample_dir, sample_rows):
    benchmark = [
        (row["item_id"], row["text"])
        for row in read_table_rows(sample_dir, "benchmark")
    ]
    expected = [
        (
            doc_id,
            n_words,
            n_matched,
            len(ids),
            sha256(",".join(ids).encode()).hexdigest(),
            n_matched > 0,
        )
        for doc_id, n_words, n_matched, ids in reference_contamination(
            sample_rows, benchmark
        )
    ]
    assert any(row[-1] for row in expected)
    near_matches = reference_contamination(sample_rows, benchmark, 10, 2)
    expected = [
        (*row, n_near, len(ids))
        for row, (*_, n_near, ids) in zip(expected, near_matches)
    ]
    assert_same_rows(queries.benchmark_overlap(spark, sample_dir), expected)
