"""Detect benchmark passages in training documents with a positional inverted index.

The index is partitioned into segments of a few megabytes of text. Each segment stores its own term positions, so
posting lists stay short even for the most frequent terms. To match a window of benchmark words, the search starts
from the positions of the window's rarest term and intersects them, offset by offset, with those of the next rarest.
Segments that do not contain the rarest term are skipped.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    regexp_extract_all,
    translate,
    xxhash64,
)

from thermatlas.llm.batches import (
    STRIP_PUNCTUATION_TABLE,
    to_list_array,
    iter_blocks_with_ids,
    split_words,
)
from thermatlas.llm.documents import (
    row_key,
    prepare_udf_input,
    unique_column_name,
    sanitize_text,
)
from thermatlas.llm.postings import Segment
from thermatlas.llm.tables import (
    partition_count,
    partition_count_for_groups,
    write_table,
)
from thermatlas.skew import broadcast_if_small, measure_size
from thermatlas.workspace import checkpoint, new_folder

# A word is a run of characters other than ASCII punctuation, control characters and spaces.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Approximate number of windows per search batch for large benchmarks. An item is never split across batches.
BATCH_WINDOWS = 100_000

_INDEX_SCHEMA = (
    "segment bigint, term string, occurrences bigint, positions array<int>, "
    "documents array<struct<doc_id: bigint, digest: bigint, n_words: bigint>>"
)
_MATCHES_SCHEMA = (
    "segment bigint, slop bigint, slot bigint, item_id string, start bigint, end bigint"
)


def build_index(
    docs: DataFrame, folder: str | None = None, segment_bytes: int = 16 << 20
) -> DataFrame:
    """Index all words, with A-Z lowercased, and write Parquet to a new ``folder`` that can be read back for reuse.

    Positions are relative to the start of the segment. Each segment has a row for the empty term that holds its
    ``documents`` and their end positions, including documents with null or empty text.
    """

    def build_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment, block in iter_blocks_with_ids(batches, segment_bytes):
            words = split_words(block["text"], STRIP_PUNCTUATION_TABLE)
            occurrences = np.bincount(words.codes, minlength=len(words.distinct))
            term_positions = np.sort(
                words.codes.astype(np.int64) << 32 | np.arange(len(words.codes))
            ).astype(np.int32)
            positions = np.concatenate(
                [np.cumsum(words.lengths, dtype=np.int32), term_positions]
            )
            documents = (
                block.select(["doc_id", "digest"])
                .append_column("n_words", [words.lengths])
                .to_struct_array()
            )
            yield pa.record_batch(
                {
                    "segment": pa.repeat(segment, len(occurrences) + 1),
                    "term": pa.concat_arrays(
                        [pa.array([""]), words.distinct.cast(pa.string())]
                    ),
                    "occurrences": np.append(0, occurrences),
                    "positions": to_list_array(
                        positions, np.append(len(block), occurrences)
                    ),
                    "documents": to_list_array(
                        documents.combine_chunks(),
                        np.append(len(block), 0 * occurrences),
                    ),
                }
            )

    postings = prepare_udf_input(docs, row_key().digest.alias("digest")).mapInArrow(
        build_postings, _INDEX_SCHEMA
    )
    return write_table(postings, folder or new_folder(docs.sparkSession, "word-index"))


def find_passages(
    index: DataFrame, items: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and the ``start`` and ``end`` word offsets of each span that matches an item.

    ``items`` has ``item_id`` and ``text``. Every run of ``window`` words in an item is searched for. A shorter item
    forms a single window, and an item with no words matches nothing. Words must appear in order, with at most
    ``slop`` other words between them in total. Overlapping matches of the same item are merged.
    """
    matches = _find_matches(index, items, window, {slop}).join(
        _get_indexed_documents(index).hint("merge"), ["segment", "slot"]
    )
    return matches.select("doc_id", "item_id", "start", "end")


def measure_contamination(
    index: DataFrame,
    items: DataFrame,
    window: int = 10,
    slop: int = 0,
    near_slop: int | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit`` (words covered by matches) and matched ``item_ids`` per indexed row.

    Item ids are deduplicated and sorted as strings. Items with a null id count towards ``n_hit`` but are not listed.
    With ``near_slop``, ``n_near`` and ``near_item_ids`` report the same metrics for that slop in the same index pass.
    """
    coverage_sql = """
        aggregate(array_sort({}), named_struct('words', 0L, 'reach', 0L),
            (sum, span) -> named_struct(
                'words', sum.words + greatest(span.end - greatest(span.start, sum.reach), 0L),
                'reach', greatest(sum.reach, span.end))).words
    """
    slops = {("n_hit", "item_ids"): slop} | (
        {} if near_slop is None else {("n_near", "near_item_ids"): near_slop}
    )
    agg_exprs, metric_exprs = [], []
    for (count_col, ids_col), max_slop in slops.items():
        slop_filter = f"FILTER (WHERE slop = {max_slop})"
        agg_exprs += (
            f"collect_set(struct(start, end)) {slop_filter} AS {count_col}",
            f"collect_set(item_id) {slop_filter} AS {ids_col}",
        )
        metric_exprs += (
            f"coalesce({coverage_sql.format(count_col)}, 0L) AS {count_col}",
            f"coalesce(array_sort({ids_col}), array()) AS {ids_col}",
        )
    hits = (
        _find_matches(index, items, window, set(slops.values()))
        .groupBy("segment", "slot")
        .agg(*map(expr, agg_exprs))
    )
    report = _get_indexed_documents(index).join(
        hits.hint("merge"), ["segment", "slot"], "left"
    )
    return report.selectExpr("doc_id", "n_words", *metric_exprs)


def drop_contaminated(
    docs: DataFrame, items: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Drop rows that match any window of an item, preserving all columns. Duplicates are kept or dropped together."""
    index = build_index(docs)
    key_col = unique_column_name(docs, "key")
    matched_slots = (
        _find_matches(index, items, window, {slop}).select("segment", "slot").distinct()
    )
    contaminated = _get_indexed_documents(index).join(
        matched_slots.hint("merge"), ["segment", "slot"], "left_semi"
    )
    contaminated = checkpoint(
        contaminated.selectExpr(
            f"struct(doc_id IS NULL AS unnamed, doc_id, digest) AS {key_col}"
        ).distinct()
    )
    return (
        docs.withColumn(key_col, row_key())
        .join(broadcast_if_small(contaminated), key_col, "left_anti")
        .drop(key_col)
    )


def _get_indexed_documents(index: DataFrame) -> DataFrame:
    exploded = index.select(
        "segment", posexplode("documents").alias("slot", "document")
    )
    return exploded.selectExpr("segment", "bigint(slot) AS slot", "document.*")


def _build_item_windows(items: DataFrame, window: int) -> DataFrame:
    lowercased = translate(
        sanitize_text(), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    words = regexp_extract_all(lowercased, lit(WORD_PATTERN), 0).alias("words")
    tokenized = items.select(
        col("item_id").cast("string").alias("item_id"), words
    ).filter("size(words) > 0")
    windows_sql = f"transform(sequence(1, greatest(size(words) - {window - 1}, 1)), start -> slice(words, start, {window}))"
    return tokenized.selectExpr(
        "item_id", f"explode({windows_sql}) AS terms"
    ).distinct()


def _find_matches(
    index: DataFrame, items: DataFrame, window: int, slops: set[int]
) -> DataFrame:
    if window < 1 or min(slops) < 0:
        raise ValueError("The window must be positive and the slop not negative")
    windows = checkpoint(_build_item_windows(items, window))
    n_windows, text_bytes = measure_size(windows)
    n_batches = max(math.ceil(n_windows / BATCH_WINDOWS), 1)
    batch_id = pmod(xxhash64("item_id"), lit(n_batches))
    window_terms = windows.select(
        batch_id.alias("batch"),
        "item_id",
        "terms",
        explode(array_distinct("terms")).alias("term"),
    )

    def join_index(df: DataFrame) -> DataFrame:
        return index.join(
            broadcast_if_small(df, n_windows * (window + 1), 2 * text_bytes), "term"
        )

    frequencies = (
        join_index(window_terms.select("term").distinct())
        .groupBy("term")
        .agg(F.sum("occurrences").alias("total"))
    )
    # A term missing from the corpus has a null total and sorts first, so its window joins to no segment.
    rarest_term = expr("min(struct(total, term)).term AS term")
    with_frequencies = window_terms.join(
        broadcast_if_small(frequencies, n_windows * window, text_bytes), "term", "left"
    )
    anchored_windows = with_frequencies.groupBy("batch", "item_id", "terms").agg(
        rarest_term
    )
    probes = join_index(anchored_windows).selectExpr(
        "segment AS place", "batch AS part", "item_id", "terms"
    )

    required_terms = window_terms.selectExpr(
        "batch", "explode(array(term, '')) AS term"
    ).distinct()
    postings = join_index(required_terms).select(
        "segment", "batch", "term", "positions"
    )

    def search_segment(
        segment_postings: pa.Table, segment_probes: pa.Table
    ) -> pa.Table:
        segment = Segment(segment_postings)
        by_slop = ((slop, segment.search(segment_probes, slop)) for slop in slops)
        matches = pa.concat_tables(
            rows.add_column(0, "slop", pa.repeat(slop, len(rows)))
            for slop, rows in by_slop
        )
        return matches.add_column(
            0, "segment", pa.repeat(segment_postings["segment"][0], len(matches))
        )

    # Each index file was written by one task, so one task per file and batch bounds task input as the corpus grows.
    n_partitions = partition_count_for_groups(
        partition_count(index.sparkSession, len(index.inputFiles()) * n_batches)
    )
    grouped_postings = postings.repartition(n_partitions, "segment", "batch").groupBy(
        "segment", "batch"
    )
    grouped_probes = probes.repartition(n_partitions, "place", "part").groupBy(
        "place", "part"
    )
    return grouped_postings.cogroup(grouped_probes).applyInArrow(
        search_segment, _MATCHES_SCHEMA
    )
