"""Extract the main text of web pages by removing boilerplate repeated across pages of the same host.

The token streams of a host's distinct pages are concatenated, and a suffix array finds long token runs shared by
several pages. A run is boilerplate if it appears on a large fraction of the host's pages, or in a layout slot that
holds mostly repeated text, such as rotating ads. Text matching boilerplate is removed and unique runs are kept. Page
chrome that never repeats, such as reader comments, cannot be detected this way and is removed based on its markup.
Markup that only hints at page chrome is resolved last, against the remaining text, and never removes the page's main
unique text.

Large hosts are split into shards, each with its own suffix array, and the per-shard counts are summed. A shard
reports every run inside a slot. Other runs must appear on a minimum fraction of the host's pages. A shard reports
those that reach a quarter of that threshold, so a run that meets it host-wide has a reported count of at least three
quarters of the threshold. If any shard omitted such a candidate, it is recounted in all shards. The counts used for
classification are therefore exact, regardless of how the host is sharded.

Each page is parsed once and stored with adjacent input rows in a bundle of bounded size. Each bundle looks up the
boilerplate it contains, so removal shuffles no pages, and neither large hosts nor duplicate pages cause skew.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    inline,
    lower,
    octet_length,
    regexp_extract,
)

from thermatlas.llm.batches import (
    IDENTITY_TABLE,
    chain_hashes,
    hash_strings,
    iter_blocks_with_ids,
    lengths_to_offsets,
    run_start_mask,
    split_words,
    lookup_sorted,
)
from thermatlas.llm.documents import sanitize_text
from thermatlas.llm.html_blocks import (
    ARTICLE,
    BODY,
    FURNITURE,
    MAIN,
    Block,
    pack_blocks,
    resolve_hints,
    extract_text_blocks,
    unpack_blocks,
)
from thermatlas.llm.suffix_array import count_shared_substrings
from thermatlas.llm.tables import (
    partition_count,
    partition_count_for_groups,
    write_partitioned,
    write_table,
)
from thermatlas.llm.word_blocks import to_single_row_list
from thermatlas.session import prefer_small_arrow_batches
from thermatlas.skew import broadcast_if_small
from thermatlas.workspace import checkpoint, new_folder

# Approximate size of the HTML parsed into each bundle.
BUNDLE_BYTES = 8 << 20

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"
# Separator token between blocks. It never occurs inside a block, because parsing collapses it as whitespace.
_BLOCK_SEPARATOR = " \x1f "
# Sentinel slot for article text and for runs that span multiple slots.
_NO_SLOT = 0
# Fraction of the frequency threshold that a run without a slot must reach in a shard to be reported in the first pass.
_REPORTED = 0.25
# Boilerplate strength levels: on some of a host's pages, on many of them, and on enough to be removed from articles.
_RECURRING, _FIXED, _IN_ARTICLE = 1, 2, 3
# Maximum number of pages from a bundle that a task processes per batch.
_BATCH_PAGES = 512
_PARSED_SCHEMA = "page_id bigint, url string, host string, bundle bigint, lines string, layout binary"
_STREAMS_SCHEMA = "host string, shards bigint, shard bigint, digest bigint, stream binary, slots binary"
_SHARDS_SCHEMA = "host string, shards bigint, figures array<struct<slot: bigint, run: bigint, pages: bigint>>"
_RUNS_SCHEMA = "host string, shards bigint, slot bigint, run bigint, pages bigint"
_BUNDLE_RUNS_SCHEMA = "bundle bigint, host string, run bigint"
_TEXTS_SCHEMA = "page_id bigint, url string, text string, template_words bigint, furniture_words bigint"


class TemplateRules(NamedTuple):
    """Thresholds for classifying a repeated run as boilerplate. Pages that differ only in page chrome count once.

    A run has at least ``min_run`` tokens, counting words and block separators. Three fields are pairs of a minimum
    page count and a minimum fraction of the host's pages, both of which must be met:

    - ``fixed`` applies anywhere outside an ``<article>``.
    - ``rotating`` applies in slots where such runs make up at least ``slot_share``, on hosts with at least
      ``slot_pages`` pages.
    - ``in_article`` is stricter, because articles quote and copy each other, and it removes only whole blocks.

    A run on at least ``widespread`` pages is boilerplate in any slot, regardless of the host's size.
    """

    min_run: int = 8
    fixed: tuple[int, float] = (3, 0.4)
    rotating: tuple[int, float] = (2, 0.0)
    in_article: tuple[int, float] = (5, 0.8)
    slot_share: float = 0.6
    slot_pages: int = 5
    widespread: int = 100


def extract_main_text(
    pages: DataFrame, rules: TemplateRules = TemplateRules(), shard_bytes: int = 4 << 20
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` of each row's full ``html``, with one block per line.

    ``template_words`` counts the words removed as repeated boilerplate, and ``furniture_words`` those then removed
    based on markup. Null and empty pages produce empty text. A page whose URL is null or has no host is not compared
    with any other page. Duplicate rows produce identical results, and other columns are ignored.
    """
    spark = pages.sparkSession
    prefer_small_arrow_batches(spark)
    host = regexp_extract(lower(sanitize_text("url")), _HOST_PATTERN, 1).alias("host")
    html = sanitize_text("html").alias("text")
    pages = pages.select(
        col("page_id").cast("long"), col("url").cast("string"), host, html
    )
    host_sizes = checkpoint(
        pages.groupBy("host").agg(F.sum(octet_length("text") + 64).alias("size"))
    )
    num_partitions = partition_count(
        spark, host_sizes.selectExpr("coalesce(sum(size), 0)").first()[0], BUNDLE_BYTES
    )
    parsed = pages.mapInArrow(partial(_parse_pages, BUNDLE_BYTES), _PARSED_SCHEMA)
    parsed = write_partitioned(
        parsed, new_folder(spark, "pages"), "bundle", num_partitions
    )

    pages_with_host = parsed.filter("host != ''")
    sharded_hosts = host_sizes.selectExpr(
        "host", f"ceil(size / {shard_bytes}) AS shards"
    ).filter("shards > 1")
    pages_with_shards = pages_with_host.join(
        broadcast_if_small(sharded_hosts), "host", "left"
    ).fillna({"shards": 1})
    boilerplate = checkpoint(
        _find_boilerplate(
            pages_with_shards, rules, partition_count_for_groups(num_partitions)
        )
    )

    def extract_bundle(bundle: pa.Table, template: pa.Table) -> pa.Table:
        return _extract_bundle_text(bundle, template, rules)

    templates = _build_bundle_templates(
        pages_with_host, boilerplate, rules
    ).repartition(partition_count_for_groups(num_partitions), "holder")
    return (
        parsed.groupBy("bundle")
        .cogroup(templates.groupBy("holder"))
        .applyInArrow(extract_bundle, _TEXTS_SCHEMA)
    )


def _build_bundle_templates(
    pages: DataFrame, boilerplate: DataFrame, rules: TemplateRules
) -> DataFrame:
    """Return the boilerplate runs for each bundle, with the bundle ID in ``holder``.

    The number of runs in a host's slots is unbounded, so each bundle receives only those it contains.
    """
    packed_pages = pages.select("bundle", "host", "lines", "layout")
    bundle_runs = packed_pages.mapInArrow(
        lambda batches: (_runs_in_slots(batch, rules) for batch in batches),
        _BUNDLE_RUNS_SCHEMA,
    )
    slotted_runs, unslotted_runs = (
        broadcast_if_small(
            boilerplate.filter(f"slot {op} {_NO_SLOT}").select(
                "host", "run", "strength"
            )
        )
        for op in ("!=", "=")
    )
    # Runs without a slot must meet the ``fixed`` threshold, which limits each host to a few pages' worth of them.
    host_runs = pages.select("bundle", "host").distinct().join(unslotted_runs, "host")
    return (
        bundle_runs.join(slotted_runs, ["host", "run"])
        .unionByName(host_runs)
        .withColumnRenamed("bundle", "holder")
    )


def _find_boilerplate(
    pages: DataFrame, rules: TemplateRules, num_partitions: int
) -> DataFrame:
    """Return one row per host and boilerplate ``run``, with its ``slot`` and ``strength``."""

    def count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _count_runs(batches, rules)

    def meets_threshold(threshold: tuple[int, float]) -> str:
        return f"pages >= greatest({threshold[0]}, {threshold[1]} * total)"

    shard_counts = (
        _shard_token_streams(pages, rules, num_partitions)
        .groupBy("host", "shard")
        .applyInArrow(count_runs, _SHARDS_SCHEMA)
    )
    shard_counts = write_table(
        shard_counts, new_folder(pages.sparkSession, "host-shards")
    )
    grouped_counts = shard_counts.select("host", "shards", inline("figures")).groupBy(
        "host", "shards", "slot", "run"
    )
    merged_counts = grouped_counts.agg(
        F.sum("pages").alias("pages"), count("*").alias("reports")
    )
    merged_counts = checkpoint(
        merged_counts.filter(f"run IS NULL OR slot = {_NO_SLOT} OR pages > 1")
    )
    host_totals = merged_counts.filter("slot IS NULL").selectExpr(
        "host", "pages AS total"
    )
    slot_totals = merged_counts.filter("slot IS NOT NULL AND run IS NULL").selectExpr(
        "host", "slot", "pages AS in_slot"
    )
    runs = checkpoint(
        _compute_exact_counts(merged_counts, pages, rules, num_partitions).join(
            broadcast_if_small(host_totals), "host"
        )
    )

    is_rotating_candidate = f"slot != {_NO_SLOT} AND total >= {rules.slot_pages} AND {meets_threshold(rules.rotating)}"
    repeated_counts = (
        runs.filter(is_rotating_candidate)
        .groupBy("host", "slot")
        .agg(F.sum("pages").alias("repeated"))
    )
    rotating_slots = repeated_counts.join(
        slot_totals.hint("merge"), ["host", "slot"]
    ).filter(f"repeated / in_slot >= {rules.slot_share}")
    rotating_slots = checkpoint(
        rotating_slots.selectExpr("host", "slot", "true AS rotates")
    )
    is_widespread = f"slot != {_NO_SLOT} AND pages >= {rules.widespread}"
    strength = f"if({meets_threshold(rules.in_article)}, {_IN_ARTICLE}, if({meets_threshold(rules.fixed)}, {_FIXED}, {_RECURRING}))"
    return (
        runs.join(broadcast_if_small(rotating_slots), ["host", "slot"], "left")
        .filter(
            f"{meets_threshold(rules.fixed)} OR {is_widespread} OR rotates AND {is_rotating_candidate}"
        )
        .selectExpr("host", "slot", "run", f"{strength} AS strength")
    )


def _shard_token_streams(
    pages: DataFrame, rules: TemplateRules, num_partitions: int
) -> DataFrame:
    """Build the pages' token streams, deduplicate them map-side, and repartition by host and shard."""
    packed_pages = pages.select("host", "shards", "lines", "layout")
    streams = packed_pages.mapInArrow(
        lambda batches: _deduplicate_streams(batches, rules), _STREAMS_SCHEMA
    )
    return streams.repartition(num_partitions, "host", "shard")


def _compute_exact_counts(
    merged_counts: DataFrame,
    pages: DataFrame,
    rules: TemplateRules,
    num_partitions: int,
) -> DataFrame:
    """Return the exact page count of each candidate boilerplate run, including shards that did not report it."""

    def recount_shard(shard: pa.Table, requests: pa.Table) -> pa.Table:
        return _recount_runs(shard, requests, rules)

    runs = merged_counts.filter("run IS NOT NULL")
    columns = ["host", "shards", "slot", "run", "pages"]
    sharded_hosts = merged_counts.filter("slot IS NULL AND shards > 1").selectExpr(
        "host", "pages AS total", "reports AS filled"
    )
    is_complete = f"shards = 1 OR slot != {_NO_SLOT}"
    candidates = runs.filter(f"NOT ({is_complete})").join(
        broadcast_if_small(sharded_hosts), "host"
    )
    candidates = candidates.filter(
        f"pages >= {1 - _REPORTED} * {rules.fixed[1]} * total"
    )
    complete_runs = (
        runs.filter(is_complete)
        .select(columns)
        .union(candidates.filter("reports = filled").select(columns))
    )
    incomplete_runs = checkpoint(
        candidates.filter("reports < filled").select(columns[:-1])
    )
    if incomplete_runs.isEmpty():
        return complete_runs

    requests = incomplete_runs.withColumn(
        "shard", expr("explode(sequence(0L, shards - 1))")
    ).groupBy("host", "shard")
    pages = pages.join(
        broadcast_if_small(incomplete_runs.select("host").distinct()), "host", "semi"
    )
    shard_counts = (
        _shard_token_streams(pages, rules, num_partitions)
        .groupBy("host", "shard")
        .cogroup(requests)
        .applyInArrow(recount_shard, _RUNS_SCHEMA)
    )
    recounted_runs = shard_counts.groupBy(columns[:-1]).agg(
        F.sum("pages").alias("pages")
    )
    return complete_runs.union(
        write_table(recounted_runs, new_folder(pages.sparkSession, "recounts"))
    )


def _parse_pages(
    bundle_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for bundle_id, bundle in iter_blocks_with_ids(batches, bundle_bytes):
        for batch in bundle.to_batches():
            lines, layouts = zip(
                *(
                    pack_blocks(extract_text_blocks(html))
                    for html in batch["text"].to_pylist()
                )
            )
            parsed = {
                "bundle": pa.repeat(bundle_id, len(batch)),
                "lines": pa.array(lines),
                "layout": pa.array(layouts),
            }
            yield pa.record_batch(
                {name: batch[name] for name in ("page_id", "url", "host")} | parsed
            )


def _unpack_batch_blocks(batch: pa.RecordBatch) -> list[list[Block]]:
    return list(
        map(unpack_blocks, batch["lines"].to_pylist(), batch["layout"].to_pylist())
    )


def _build_token_stream(
    blocks: list[Block], rules: TemplateRules
) -> tuple[bytes, bytes]:
    """Encode a page's token stream and the slots of its blocks.

    Padding lets a short menu at the top of the page form a full run, and keeps adjacent pages separate.
    """
    padding = _BLOCK_SEPARATOR * (rules.min_run - 1)
    slots = np.array(
        [_NO_SLOT if block.zone == ARTICLE else block.slot for block in blocks],
        np.uint32,
    )
    return (
        padding + _BLOCK_SEPARATOR.join(block.text for block in blocks) + padding
    ).encode(), slots.tobytes()


class _Tokens:
    """The concatenated token streams of several pages. The same word hashes differently in different slots."""

    def __init__(self, streams: Sequence[tuple[bytes, bytes]], run_length: int):
        texts, slots = zip(*streams)
        self.words = split_words(pa.array(texts, pa.large_binary()), IDENTITY_TABLE)
        self._run_length = run_length
        self._is_word = self.words.codes != self.words.codes[0]
        self._blocks = np.cumsum(self._is_word & run_start_mask(self._is_word))
        self._slots = np.pad(
            np.frombuffer(b"".join(slots), np.uint32), 1, constant_values=_NO_SLOT
        )
        self.hashes = (
            hash_strings(self.words.distinct)[self.words.codes]
            + self._slots[self._blocks] * self._is_word
        )

    def runs(self, starts: np.ndarray | slice) -> np.ndarray:
        """Return the hash of the run at each start offset. Hashes are deterministic across tasks."""
        windows = np.lib.stride_tricks.sliding_window_view(
            self.hashes, self._run_length
        )[starts]
        return reduce(chain_hashes, windows.T).view(np.int64)

    def slots(self, starts: np.ndarray) -> np.ndarray:
        """Return the slot containing all words of the run at each start offset, or ``_NO_SLOT`` if there is none."""
        first_block = self._blocks[starts] + ~self._is_word[starts]
        last_block = self._blocks[starts + self._run_length - 1]
        segment_ids = np.cumsum(run_start_mask(self._slots))
        in_single_slot = (first_block <= last_block) & (
            segment_ids[first_block] == segment_ids[last_block]
        )
        return np.where(in_single_slot, self._slots[first_block], _NO_SLOT).astype(
            np.int64
        )


def _deduplicate_streams(
    batches: Iterator[pa.RecordBatch], rules: TemplateRules
) -> Iterator[pa.RecordBatch]:
    min_checksums = {}
    for batch in batches:
        rows = []
        for page, blocks in zip(
            batch.select(["host", "shards"]).to_pylist(), _unpack_batch_blocks(batch)
        ):
            content_lines = (
                block.text for block in resolve_hints(blocks) if block.zone != FURNITURE
            )
            content = "\n".join([page["host"], *content_lines])
            digest, (stream, slots) = xxhash.xxh3_64_intdigest(
                content.encode()
            ) >> 1, _build_token_stream(blocks, rules)
            stream = zstandard.compress(stream)
            # Keep the duplicate with the lowest checksum, so that the result does not depend on partitioning.
            if blocks and (
                checksum := xxhash.xxh3_64_intdigest(stream + slots)
            ) < min_checksums.get(digest, math.inf):
                min_checksums[digest] = checksum
                rows.append(
                    page
                    | dict(
                        shard=digest % page["shards"],
                        digest=digest,
                        stream=stream,
                        slots=slots,
                    )
                )
        if rows:
            yield pa.RecordBatch.from_pylist(rows)


def _load_shard_tokens(
    batches: Iterable[pa.RecordBatch], rules: TemplateRules
) -> tuple[dict, _Tokens]:
    """Return a representative row from the shard and the tokens of its deduplicated pages."""
    pages_by_digest = {}
    for page in (page for batch in batches for page in batch.to_pylist()):
        candidate = (
            xxhash.xxh3_64_intdigest(page["stream"] + page["slots"]),
            page["stream"],
            page["slots"],
        )
        pages_by_digest[page["digest"]] = min(
            candidate, pages_by_digest.get(page["digest"], candidate)
        )
    streams = [
        (zstandard.decompress(stream), slots)
        for _, stream, slots in pages_by_digest.values()
    ]
    return page, _Tokens(streams, rules.min_run)


def _count_runs(
    batches: Iterator[pa.RecordBatch], rules: TemplateRules
) -> pa.RecordBatch:
    """Count the pages containing each run in a shard, and return the counts as a single row.

    ``figures`` holds the page count per run. Entries with a null run are per-slot totals, and the entry with a null
    slot is the number of distinct pages.
    """
    page, tokens = _load_shard_tokens(batches, rules)
    num_pages = len(tokens.words.lengths)
    codes = pa.array(tokens.hashes).dictionary_encode().indices.to_numpy()
    starts, counts = count_shared_substrings(
        codes, tokens.words.owners(), rules.min_run
    )

    slots = tokens.slots(starts)
    should_report = (slots != _NO_SLOT) | (
        counts >= num_pages * _REPORTED * rules.fixed[1]
    )
    if page["shards"] == 1:
        should_report &= counts > 1
    slot_totals = (
        pa.table({"slot": slots, "pages": counts})
        .group_by("slot")
        .aggregate([("pages", "sum")])
    )
    stats = {
        "slot": [
            None,
            *slot_totals["slot"].to_pylist(),
            *slots[should_report].tolist(),
        ],
        "run": [None] * (len(slot_totals) + 1)
        + tokens.runs(starts[should_report]).tolist(),
        "pages": [
            num_pages,
            *slot_totals["pages_sum"].to_pylist(),
            *counts[should_report].tolist(),
        ],
    }
    stats = pa.record_batch(
        {name: pa.array(values, pa.int64()) for name, values in stats.items()}
    )
    host_columns = {name: [page[name]] for name in ("host", "shards")}
    return pa.record_batch(
        host_columns | {"figures": to_single_row_list(stats.to_struct_array())}
    )


def _recount_runs(
    shard: pa.Table, requests: pa.Table, rules: TemplateRules
) -> pa.Table:
    """Count the pages in a shard that contain each requested run."""
    requested_runs = requests["run"].to_numpy()
    page_counts = np.zeros(len(requested_runs), np.int64)
    if len(shard) and len(requests):
        _, tokens = _load_shard_tokens(shard.to_batches(), rules)
        run_hashes = tokens.runs(slice(None))
        starts = np.flatnonzero(pc.is_in(run_hashes, pa.array(requested_runs)))
        runs, run_indices = np.unique(run_hashes[starts], return_inverse=True)
        page_counts = lookup_sorted(
            runs,
            np.bincount(
                np.unique(run_indices << 32 | tokens.words.owners()[starts]) >> 32
            ),
            requested_runs,
        )
    return requests.drop_columns("shard").append_column("pages", pa.array(page_counts))


def _runs_in_slots(batch: pa.RecordBatch, rules: TemplateRules) -> pa.RecordBatch:
    """Return the distinct (bundle, host, run) rows for runs inside a slot."""
    # Article blocks have no slot, so each can be replaced with a one-word placeholder.
    pages = _unpack_batch_blocks(batch)
    pages = (
        [Block("-", *block[1:]) if block.zone == ARTICLE else block for block in blocks]
        for blocks in pages
    )
    tokens = _Tokens(
        [_build_token_stream(blocks, rules) for blocks in pages], rules.min_run
    )
    starts = np.flatnonzero(
        tokens.slots(np.arange(len(tokens.hashes) - rules.min_run + 1)) != _NO_SLOT
    )
    bundle_runs = pa.table(
        batch.select(["bundle", "host"]).take(tokens.words.owners()[starts])
    )
    bundle_runs = bundle_runs.append_column("run", pa.array(tokens.runs(starts)))
    distinct_runs = bundle_runs.group_by(
        bundle_runs.column_names, use_threads=False
    ).aggregate([])
    return pa.record_batch(
        {
            name: distinct_runs[name].combine_chunks()
            for name in bundle_runs.column_names
        }
    )


def _extract_bundle_text(
    bundle: pa.Table, template: pa.Table, rules: TemplateRules
) -> pa.Table:
    """Extract the main text of each page in a bundle. Runs in ``template`` match only pages from the same host."""
    keys = chain_hashes(
        hash_strings(template["host"].combine_chunks()),
        template["run"].to_numpy().view(np.uint64),
    )
    keys, first_indices = np.unique(keys, return_index=True)
    strengths = template["strength"].to_numpy().astype(np.int8)[first_indices]
    results = []
    for batch in bundle.to_batches(_BATCH_PAGES):
        pages = _unpack_batch_blocks(batch)
        tokens = _Tokens(
            [_build_token_stream(blocks, rules) for blocks in pages], rules.min_run
        )
        run_hashes, coverage = tokens.runs(slice(None)).view(np.uint64), np.zeros(
            len(tokens.hashes), np.int8
        )
        host_hashes = np.repeat(hash_strings(batch["host"]), tokens.words.lengths)[
            : len(run_hashes)
        ]
        run_strengths = lookup_sorted(
            keys, strengths, chain_hashes(host_hashes, run_hashes)
        )
        for coverage_view in (
            coverage[offset : offset + len(run_strengths)]
            for offset in range(rules.min_run)
        ):
            np.maximum(coverage_view, run_strengths, out=coverage_view)
        for blocks, page_coverage in zip(
            pages, np.split(coverage, lengths_to_offsets(tokens.words.lengths)[1:-1])
        ):
            results.append(
                _remove_boilerplate(
                    blocks,
                    _compute_boilerplate_coverage(
                        blocks, page_coverage[rules.min_run - 1 :].tobytes(), rules
                    ),
                    rules,
                )
            )
    columns = [bundle["page_id"], bundle["url"], *map(pa.array, zip(*results))]
    return pa.table(
        columns, ["page_id", "url", "text", "template_words", "furniture_words"]
    )


def _compute_boilerplate_coverage(
    blocks: list[Block], cover: bytes, rules: TemplateRules
) -> list[bytes]:
    """Return the boilerplate strength of each word in each block.

    A page is a near-duplicate if it has no unique run, or if its unique words are outnumbered by the ``_RECURRING``
    words in its largest slot. In that case, those recurring words are treated as its main text.
    """
    block_coverages, start = [], 0
    for block in blocks:
        block_coverages.append(cover[start : start + block.text.count(" ") + 1])
        start += len(block_coverages[-1]) + 1
    unique_counts = Counter()
    recurring_counts = Counter()
    has_unique_run = False
    for block, resolved_block, coverage in zip(
        blocks, resolve_hints(blocks), block_coverages
    ):
        if resolved_block.zone != FURNITURE:
            unique_counts[block.zone, block.slot] += coverage.count(0)
            recurring_counts[block.zone, block.slot] += coverage.count(_RECURRING)
            has_unique_run |= bytes(rules.min_run) in coverage
    main_slot = max(
        unique_counts, key=(unique_counts + recurring_counts).__getitem__, default=None
    )
    if has_unique_run and recurring_counts[main_slot] <= unique_counts.total():
        return block_coverages
    return [
        (
            coverage.replace(bytes([_RECURRING]), b"\0")
            if (block.zone, block.slot) == main_slot
            else coverage
        )
        for block, coverage in zip(blocks, block_coverages)
    ]


def _remove_boilerplate(
    blocks: list[Block], block_coverages: list[bytes], rules: TemplateRules
) -> tuple[str, int, int]:
    """Remove blocks that are entirely boilerplate, and long boilerplate runs within other blocks.

    Short matches that only border on boilerplate are kept. Unmarked text outside ``<article>`` or ``<main>`` is
    treated as page chrome only if those elements contain most of the remaining text.
    """
    retained_blocks = []
    template_words = 0
    words_per_zone = [0] * (ARTICLE + 1)
    for (text, zone, *layout_fields), coverage in zip(blocks, block_coverages):
        num_words = num_retained = len(coverage)
        if 0 not in coverage and (zone != ARTICLE or min(coverage) == _IN_ARTICLE):
            num_retained = 0
        elif zone != ARTICLE and num_words - coverage.count(0) >= rules.min_run:
            runs = (
                list(run)
                for _, run in groupby(
                    zip(text.split(" "), coverage), lambda pair: pair[1] > 0
                )
            )
            retained_words = [
                word
                for run in runs
                if not run[0][1] or len(run) < rules.min_run
                for word, _ in run
            ]
            text, num_retained = " ".join(retained_words), len(retained_words)
        template_words += num_words - num_retained
        if num_retained:
            retained_blocks.append(Block(text, zone, *layout_fields))
    for block in (resolved_blocks := resolve_hints(retained_blocks)):
        words_per_zone[block.zone] += block.text.count(" ") + 1
    min_zone = next(
        (
            zone
            for zone in (ARTICLE, MAIN)
            if 2 * sum(words_per_zone[zone:]) > sum(words_per_zone[BODY:])
        ),
        BODY,
    )
    return (
        "\n".join(line.text for line in resolved_blocks if line.zone >= min_zone),
        template_words,
        sum(words_per_zone[:min_zone]),
    )
