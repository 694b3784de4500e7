"""Shared helpers for reading documents and their labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)

from thermatlas.session import prefer_small_arrow_batches

_HASH_RANGE = 1 << 40


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls in a text column with the empty string, and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def prepare_udf_input(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, the full ``text`` and ``extra_cols``, and configure small Arrow batches for Python workers."""
    prefer_small_arrow_batches(docs.sparkSession)
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        sanitize_text().alias("text"),
        *extra_cols
    )


def row_key() -> Column:
    """Build a non-null join key that distinguishes different texts with the same id. It sorts by id, nulls last."""
    doc_id = col("doc_id").cast("long")
    return struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        xxhash64(sanitize_text()).alias("digest"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the id's decimal string modulo ``n_folds`` is ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, example: Column, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``label`` and ``example`` for up to ``max_rows`` labelled documents, sampled by id hash.

    Labels other than 0 and 1, null ids and ids with conflicting labels are skipped. Documents are deduplicated by id,
    keeping the smallest example. ``example`` is evaluated only for the sampled documents.
    """
    valid_labels = (
        labels.select("doc_id", col(label_col).cast("int").alias("label"))
        .filter("label IN (0, 1)")
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
    )
    id_hash = pmod(xxhash64("doc_id"), lit(_HASH_RANGE))
    # Downsample first to keep the final sort small regardless of the number of input partitions.
    fraction = (2 * max_rows + 100) / max(valid_labels.count(), 1)
    sampled = (
        valid_labels.filter(id_hash < fraction * _HASH_RANGE)
        .orderBy(id_hash, "doc_id")
        .limit(max_rows)
    )

    temp_label_col = unique_column_name(docs, "label")
    examples = docs.join(
        broadcast(sampled.select("doc_id", col("label").alias(temp_label_col))),
        "doc_id",
    )
    examples = examples.select(
        "doc_id", col(temp_label_col).alias("label"), example.alias("example")
    )
    return examples.groupBy("doc_id", "label").agg(F.min("example").alias("example"))
