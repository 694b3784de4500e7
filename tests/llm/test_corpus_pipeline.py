import pytest
import tiktoken
from pyspark.sql.functions import col, length, lit

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    make_labelled_corpus,
    items,
    labels,
    prose,
)
from tests.support import assert_same_rows, collect_rows
from thermatlas.llm import bpe, queries

# Fake password, used only for testing.
LEAKED_SECRET = "password=hunter2hunter2"


def write_inputs(spark, folder, rows, label_rows, benchmark) -> str:
    documents(spark, rows).withColumn("n_chars", length("text")).write.parquet(
        f"{folder}/documents.parquet"
    )
    labels(spark, "quality", label_rows).write.parquet(f"{folder}/labels.parquet")
    items(spark, benchmark).write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_applies_every_stage_and_keeps_clean_documents(spark, tmp_path):
    corpus = make_labelled_corpus(200)
    question = prose(900, 25)
    base_text = prose(901, 400)
    injected = [
        (500, corpus[1][1]),
        (2, corpus[2][1]),
        (501, f"{prose(902, 90)} {question}"),
        (502, f"{base_text} {LEAKED_SECRET}"),
    ]
    label_rows = [(doc_id, quality) for doc_id, _, quality in corpus]
    folder = write_inputs(
        spark,
        tmp_path,
        [*(row[:2] for row in corpus), *injected],
        label_rows,
        [(1, question)],
    )

    ranks = queries.read_vocabulary()
    decode = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).decode
    texts = [
        (doc_id, decode(ids))
        for doc_id, ids, _ in collect_rows(corpus_pipeline.run(spark, folder))
    ]
    assert_same_rows(
        texts,
        [
            *(row[:2] for row in corpus if row[2]),
            (502, f"{base_text} password=[REDACTED]"),
        ],
    )


@pytest.mark.parametrize(
    "rows, survivors", [(EDGE_CASE_ROWS, 8), ([], 0)], ids=["odd", "empty"]
)
def test_stages_preserve_schema_for_edge_case_and_empty_tables(
    spark, tmp_path, rows, survivors
):
    folder = write_inputs(spark, tmp_path, rows, [], [(1, "two words"), (None, None)])
    docs = input_df = queries.read_table(spark, folder, "documents")
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    assert docs.count() == survivors


def test_masking_updates_n_chars_only_for_changed_texts(spark):
    docs = documents(spark, [(1, LEAKED_SECRET), (2, "clean"), (3, None)]).withColumn(
        "n_chars", lit(99)
    )
    redacted_df = corpus_pipeline.mask_secrets(spark, docs, "unused").select(
        "text", "n_chars"
    )
    assert_same_rows(
        redacted_df, [("password=[REDACTED]", 19), ("clean", 99), (None, 99)]
    )


def test_restart_skips_completed_stages_unless_input_changed(
    spark, tmp_path, monkeypatch
):
    folder = write_inputs(
        spark, tmp_path / "input", [(1, "a"), (2, "b"), (3, "c")], [], []
    )
    calls = []

    def make_drop_stage(doc_id: int):
        def stage(spark, docs, sf_dir):
            calls.append(doc_id)
            if calls == [1, 2]:
                raise InterruptedError
            return docs.filter(col("doc_id") != doc_id)

        return stage

    def run_pipeline() -> list[int]:
        return sorted(
            row.doc_id
            for row in corpus_pipeline.run_with_checkpoints(
                spark, folder, f"{tmp_path}/out"
            )["second"].collect()
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", make_drop_stage(1)), ("second", make_drop_stage(2))],
    )
    with pytest.raises(InterruptedError):
        run_pipeline()
    assert run_pipeline() == run_pipeline() == [3] and calls == [1, 2, 2]
    documents(spark, [(4, "d")]).withColumn("n_chars", lit(1)).write.parquet(
        f"{folder}/documents.parquet", "append"
    )
    assert run_pipeline() == [3, 4] and calls == [1, 2, 2, 1, 2]
