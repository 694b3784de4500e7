"""Convert raw documents to token ids for training: filter, deduplicate, decontaminate, redact secrets, tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``, ``labels`` and ``benchmark``
tables. Every stage except the last preserves its input columns, regardless of their names. Null text is evaluated
as an empty string, and every stage accepts an empty table.
"""

import argparse
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when, xxhash64

from thermatlas.llm import bpe
from thermatlas.llm.decontamination import drop_contaminated
from thermatlas.llm.documents import unique_column_name
from thermatlas.llm.quality_classifier import drop_low_quality
from thermatlas.llm.queries import train_quality_model, read_table, read_vocabulary
from thermatlas.llm.secret_scan import redact_secrets
from thermatlas.llm.simhash import drop_near_duplicates
from thermatlas.llm.tables import write_table
from thermatlas.session import get_spark
from thermatlas.sources.results import new_run, read_results
from thermatlas.workspace import new_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Without training labels, all documents are kept."""
    return drop_low_quality(docs, train_quality_model(docs, sf_dir))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates, keeping the row with the lowest id per group. Identical rows are also deduplicated."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets without dropping rows. ``n_chars`` is recomputed only where the text changed."""
    if "n_chars" not in docs.columns:
        return redact_secrets(docs)
    digest_col = unique_column_name(docs, "digest")
    redacted_df = redact_secrets(docs.withColumn(digest_col, xxhash64("text")))
    n_chars = when(xxhash64("text") == col(digest_col), col("n_chars")).otherwise(
        length("text")
    )
    return redacted_df.withColumn(
        "n_chars", n_chars.cast(docs.schema["n_chars"].dataType)
    ).drop(digest_col)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return its ``doc_id``, token ``ids`` and ``n_tokens``."""
    return bpe.encode(docs, read_vocabulary()).selectExpr(
        "doc_id", "ids", "bigint(size(ids)) AS n_tokens"
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("secret_scan", mask_secrets),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each stage's output to the shared folder and reading it back."""
    folder = new_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{folder}/{name}")
    return docs


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, folder: str
) -> dict[str, DataFrame]:
    """Like :func:`run`, but checkpoint each stage in ``folder`` and return all outputs keyed by stage name.

    A restart resumes after the last completed stage. Checkpoints are keyed by a checksum of the input files' paths,
    sizes and modification times, so changed input triggers a full rerun. Use a new folder if the stages or the
    vocabulary change.
    """
    folder = f"{folder}/input-{_input_checksum(spark, sf_dir)}"
    docs = read_table(spark, sf_dir, "documents")
    results = {}
    for name, stage in STAGES:
        try:
            docs = read_results(spark, f"{folder}/{name}")
        except FileNotFoundError:
            with new_run(spark, f"{folder}/{name}") as output_path:
                docs = write_table(stage(spark, docs, sf_dir), output_path)
        results[name] = docs
    return results


def _input_checksum(spark: SparkSession, sf_dir: str) -> str:
    digest = xxhash64(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    ).alias("stamp")
    digest_dfs = (
        read_table(spark, sf_dir, name).select(digest)
        for name in ("documents", "labels", "benchmark")
    )
    return (
        reduce(DataFrame.union, digest_dfs)
        .distinct()
        .selectExpr("hex(coalesce(bit_xor(stamp), 0))")
        .first()[0]
    )


def main() -> None:
    """Build a corpus from the command line and print the document count after each stage."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids. A second start resumes."
    )
    parser.add_argument(
        "--data",
        required=True,
        help="the folder with the documents, labels and benchmark tables",
    )
    parser.add_argument(
        "--output", required=True, help="the folder for the stages' results"
    )
    args = parser.parse_args()
    for name, docs in run_with_checkpoints(get_spark(), args.data, args.output).items():
        print(f"{name}: {docs.count()} documents")


if __name__ == "__main__":
    main()
