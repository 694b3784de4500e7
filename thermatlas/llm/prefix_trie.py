"""Build a trie of conversation prefixes to measure what a prefix cache or packed training could share.

Each text is hashed once and then dropped. Conversations are split into blocks with a fixed number of turns, and a
block's ``key`` is a digest of all turns up to its end. Grouping by key therefore builds every level of the block
trie in one aggregation, regardless of depth. When all conversations that extend a prefix share the next block, its
nodes have the same members and are stored as one *run*. Only blocks with diverging siblings are split into single
turns.

Subtree totals need no bottom-up traversal either. Each node is owned by the member with the smallest id, so two
values can be computed per conversation: whether it ends in a leaf it owns, and how many of its prefix bytes are
owned by others. A second aggregation, over the shared turns only, sums both values over each node's members.

Everything runs in Spark SQL. Duplicates are merged before each shuffle, siblings are aggregated through salted
subtotals, and very long conversations are numbered in chunks.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, expr, struct

from thermatlas.llm.tables import write_table
from thermatlas.skew import broadcast_if_small, with_group_totals
from thermatlas.workspace import checkpoint, new_folder, create_scratch_folder

BLOCK_TURNS = 4
# Chunk size: a window partition covers this many turn numbers, or blocks, of one conversation.
STRETCH = 4096

_ROOT_KEY = "named_struct('high', 0L, 'low', 0L)"
_ROOT_PARENT_KEY = "named_struct('high', -1L, 'low', -1L)"
_COMBINE_OPERATORS = {"sum": "+", "bit_xor": "^"}
# Columns shared by all members of a block or run: the key, depth and byte size of the preceding prefix, and the turns.
_POSITION_COLUMNS = ("parent", "above", "bytes_above", "turns")
_MEMBER_AGGREGATES = {"conv_id": "min", "n_convs": "sum", "n_ends": "sum"}
_SUBTREE_AGGREGATES = {"n_leaves": "sum", "borrowed": "sum", "least_borrowed": "min"}


@dataclass(frozen=True)
class PrefixTrie:
    """The node and conversation tables of a prefix trie.

    ``nodes`` has one row per distinct prefix of turns, identified by its smallest member ``conv_id`` and its
    ``depth``. Each row holds ``parent_conv_id`` and the counts of members (``n_convs``), members that end at the
    node (``n_ends``) and children (``n_children``). Two totals cover its subtree, including the node itself:
    ``n_leaves``, the leaf count, and ``saved_bytes``, the UTF-8 bytes of text saved by storing each node once.

    ``conversations`` has one row per ``conv_id``, with ``n_turns``, ``shared_turns`` (the length of the longest
    prefix shared with another conversation) and ``borrowed_bytes`` (the prefix bytes shared with a conversation
    that has a smaller id). ``end_key`` is the key of its final node, and is null for nodes where no conversation ends.
    """

    nodes: DataFrame
    conversations: DataFrame


def build_trie(
    turns: DataFrame, conv_ids: DataFrame | None = None, block_turns: int = BLOCK_TURNS
) -> PrefixTrie:
    """Build a trie from rows with ``conv_id``, an integer ``turn``, ``role`` and ``text``. Other columns are ignored.

    ``conv_ids`` may list additional conversations; those without turns end at the root, which has depth 0.
    ``block_turns`` affects performance but not the result.

    - Two turns are equal if their role and text match. A null role or text counts as empty. Length is not limited.
    - Turns are ordered by ``turn``, nulls first. Ties are broken deterministically by content hash.
    - Duplicate rows count as repeated turns. Rows with a null ``conv_id`` are dropped.
    - If there are no conversations, the trie has no nodes, not even a root.
    - Prefixes are identified by 128-bit digests, which resist accidental collisions but not adversarial ones.
    """
    if block_turns < 1:
        raise ValueError(f"A block needs at least one turn, not {block_turns}")
    output_dir = new_folder(turns.sparkSession, "trie")
    with create_scratch_folder(turns.sparkSession, "trie") as scratch_dir:
        blocks = write_table(
            _blocks(turns, conv_ids, block_turns, scratch_dir), f"{scratch_dir}/blocks"
        )
        conversations = write_table(
            _summarize_conversations(blocks), f"{output_dir}/conversations"
        )
        shared_runs = _runs(
            _select_shared_blocks(blocks, conversations),
            _MEMBER_AGGREGATES | _SUBTREE_AGGREGATES,
        )
        runs = write_table(
            _summarize_shared_runs(shared_runs).unionByName(
                _build_unique_suffix_runs(conversations)
            ),
            f"{output_dir}/runs",
        )
    output_columns = (
        "conv_id",
        "n_turns",
        "greatest(shared_turns, 0) AS shared_turns",
        "borrowed AS borrowed_bytes",
    )
    return PrefixTrie(
        _expand_runs_to_nodes(runs),
        conversations.selectExpr(*output_columns, "end_key"),
    )


def _digest_sql(depth: str, turns: str) -> str:
    """Return SQL that hashes a block's leading turns with their depth. Digests of successive blocks combine by XOR."""
    high, low = (f"xxhash64({salt}, {depth}, {turns}.digest)" for salt in (1, 2))
    return f"named_struct('high', {high}, 'low', {low})"


def _prefix_key_sql(count: str) -> str:
    """Return SQL for the key of the node reached after the first ``count`` turns of a block."""
    digest = _digest_sql("above", f"slice(turns, 1, {count})")
    combined_key = f"named_struct('high', parent.high ^ {digest}.high, 'low', parent.low ^ {digest}.low)"
    return f"if({count} = 0, parent, {combined_key})"


def _total_bytes_sql(sizes: str) -> str:
    return f"aggregate({sizes}, 0L, (total, size) -> total + size)"


def _blocks(
    turns: DataFrame, conv_ids: DataFrame | None, block_turns: int, scratch_dir: str
) -> DataFrame:
    """Return one row per conversation and block, with its ``key``, position and ``n_ends`` (1 for the last block).

    Every conversation also gets a root block that holds a single empty turn.
    """
    hashed_turns = (
        turns.selectExpr(
            "bigint(conv_id) AS conv_id",
            "bigint(turn) AS turn",
            "coalesce(string(role), '') AS role",
            "coalesce(string(text), '') AS text",
        )
        .filter("conv_id IS NOT NULL")
        .selectExpr(
            "conv_id",
            "turn",
            "unhex(left(sha2(concat(octet_length(role), ':', role, text), 256), 32)) AS digest",
            "octet_length(text) AS size",
        )
    )
    numbered_turns = _with_running_totals(
        write_table(hashed_turns, f"{scratch_dir}/turns"),
        ["turn", "digest"],
        before=("sum", "1L"),
    )
    sorted_turns_sql = "sort_array(collect_list(struct(before, digest, size)))"
    blocks = (
        numbered_turns.groupBy(
            "conv_id", expr(f"before - before % {block_turns} AS above")
        )
        .agg(
            expr(
                f"transform({sorted_turns_sql}, turn -> struct(turn.digest AS digest, turn.size AS size)) AS turns"
            )
        )
        .selectExpr(
            "*",
            f"{_digest_sql('above', 'turns')} AS own",
            f"{_total_bytes_sql('turns.size')} AS bytes",
        )
    )
    totals = {
        "high": ("bit_xor", "own.high"),
        "low": ("bit_xor", "own.low"),
        "bytes_above": ("sum", "bytes"),
    }
    blocks = write_table(blocks, f"{scratch_dir}/cut")
    keyed_blocks = _with_running_totals(blocks, ["above"], **totals).selectExpr(
        "conv_id",
        "named_struct('high', high ^ own.high, 'low', low ^ own.low) AS key",
        "struct(high, low) AS parent",
        *_POSITION_COLUMNS[1:],
        "bigint(is_last) AS n_ends",
    )

    id_dfs = [blocks.filter("above = 0").selectExpr("conv_id", "0L AS n_ends")]
    if conv_ids is not None:
        id_dfs.append(
            conv_ids.selectExpr("bigint(conv_id) AS conv_id", "1L AS n_ends").filter(
                "conv_id IS NOT NULL"
            )
        )
    roots = (
        reduce(DataFrame.union, id_dfs)
        .groupBy("conv_id")
        .agg(expr("min(n_ends) AS n_ends"))
    )
    root_columns = (
        f"{_ROOT_KEY} AS key",
        f"{_ROOT_PARENT_KEY} AS parent",
        "-1L AS above",
        "0L AS bytes_above",
    )
    return keyed_blocks.unionByName(
        roots.selectExpr(
            "*", *root_columns, "array(struct(X'' AS digest, 0 AS size)) AS turns"
        )
    )


def _with_running_totals(
    rows: DataFrame, order: list[str], **totals: tuple[str, str]
) -> DataFrame:
    """Add running totals over the preceding rows of each conversation, and flag its final row with ``is_last``.

    Specify each total as ``name=(function, SQL expression)``. Windows are partitioned into chunks of the first
    ``order`` column, and only conversations that span several chunks need totals carried over from earlier ones.
    """
    rows = rows.selectExpr("*", f"greatest({order[0]}, 0) DIV {STRETCH} AS stretch")
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    chunk_window = f"PARTITION BY conv_id, stretch ORDER BY {', '.join(order)}"
    conv_window = "PARTITION BY conv_id ORDER BY stretch"

    long_conv_ids = checkpoint(
        rows.filter(f"{order[0]} >= {STRETCH}").select("conv_id").distinct()
    )
    chunk_totals = (
        rows.join(broadcast_if_small(long_conv_ids), "conv_id", "semi")
        .groupBy("conv_id", "stretch")
        .agg(
            *(
                expr(f"{function}({value}) AS {name}")
                for name, (function, value) in totals.items()
            )
        )
    )
    carried_totals = chunk_totals.selectExpr(
        "conv_id",
        "stretch",
        f"lead(true) OVER ({conv_window}) AS goes_on",
        *(
            f"{function}({name}) OVER ({conv_window} {preceding_frame}) AS carried_{name}"
            for name, (function, _) in totals.items()
        ),
    )
    running_totals = (
        f"coalesce({function}({value}) OVER ({chunk_window} {preceding_frame}), 0) {_COMBINE_OPERATORS[function]} coalesce(carried_{name}, 0)"
        f" AS {name}"
        for name, (function, value) in totals.items()
    )
    is_last = f"coalesce(goes_on, lead(true) OVER ({chunk_window})) IS NULL AS is_last"
    joined = rows.join(
        broadcast_if_small(checkpoint(carried_totals)), ["conv_id", "stretch"], "left"
    )
    return joined.selectExpr(*rows.columns, *running_totals, is_last)


def _aggregate_by_key(rows: DataFrame, totals: dict[str, str]) -> DataFrame:
    """Aggregate to one row per key. A one-element ``collect_set`` allows hash aggregation, unlike ``first`` on an array."""
    agg_exprs = (
        expr(f"{function}({name}) AS {name}") for name, function in totals.items()
    )
    aggregated = rows.groupBy("key").agg(
        collect_set(struct(*_POSITION_COLUMNS))[0].alias("place"), *agg_exprs
    )
    return aggregated.select("key", "place.*", *totals)


def _runs(blocks: DataFrame, totals: dict[str, str]) -> DataFrame:
    """Aggregate blocks into runs with their ``totals``, splitting blocks with diverging siblings into single turns."""
    distinct_blocks = _aggregate_by_key(blocks.selectExpr("*", "1L AS n_convs"), totals)
    with_sibling_counts = with_group_totals(
        checkpoint(distinct_blocks), ["parent"], ["key"], siblings=("sum", "1L")
    )
    unsplit_blocks = with_sibling_counts.filter("siblings = 1").drop("siblings")
    exploded_blocks = with_sibling_counts.filter("siblings > 1").selectExpr(
        "*", "explode(sequence(1, size(turns))) AS step"
    )
    single_turns = exploded_blocks.selectExpr(
        f"{_prefix_key_sql('step')} AS key",
        f"{_prefix_key_sql('step - 1')} AS parent",
        "above + step - 1 AS above",
        f"bytes_above + {_total_bytes_sql('slice(turns.size, 1, step - 1)')} AS bytes_above",
        "slice(turns, step, 1) AS turns",
        "if(step = size(turns), n_ends, 0) AS n_ends",
        *(name for name in totals if name != "n_ends"),
    )
    return unsplit_blocks.unionByName(_aggregate_by_key(single_turns, totals))


def _summarize_conversations(blocks: DataFrame) -> DataFrame:
    """Compute each conversation's end node, divergence point and contribution to the subtree totals on its path.

    The nodes it owns (as their smallest member) form a suffix of its path, so all earlier bytes count as ``borrowed``.
    """
    ownership_stats = (
        _runs(blocks, _MEMBER_AGGREGATES)
        .groupBy("conv_id")
        .agg(
            expr("min(bytes_above) AS borrowed"),
            expr("count_if(n_ends = n_convs) AS n_leaves"),
            expr("min(struct(above, parent)) FILTER (WHERE n_convs = 1) AS fork"),
        )
    )
    end_nodes = blocks.filter("n_ends = 1").selectExpr(
        "conv_id",
        "key AS end_key",
        "above + size(turns) AS n_turns",
        f"bytes_above + {_total_bytes_sql('turns.size')} AS bytes",
    )
    return end_nodes.join(ownership_stats, "conv_id", "left").selectExpr(
        "conv_id",
        "end_key",
        "n_turns",
        "coalesce(fork.above, n_turns) AS shared_turns",
        "fork.parent AS fork_key",
        "coalesce(borrowed, bytes) AS borrowed",
        "coalesce(n_leaves, 0) AS n_leaves",
    )


def _select_shared_blocks(blocks: DataFrame, conversations: DataFrame) -> DataFrame:
    """Return each conversation's blocks up to its divergence point, with its contribution to their subtree totals."""
    conv_stats = conversations.select("conv_id", "shared_turns", "borrowed", "n_leaves")
    shared_blocks = blocks.join(conv_stats, "conv_id").filter("above < shared_turns")
    return shared_blocks.selectExpr(
        "*", "int(least(shared_turns - above, size(turns))) AS kept"
    ).selectExpr(
        "conv_id",
        f"if(kept = size(turns), key, {_prefix_key_sql('kept')}) AS key",
        *_POSITION_COLUMNS[:-1],
        "slice(turns, 1, kept) AS turns",
        "if(kept = size(turns), n_ends, 0) AS n_ends",
        "n_leaves",
        "borrowed",
        "borrowed AS least_borrowed",
    )


def _summarize_shared_runs(shared: DataFrame) -> DataFrame:
    """Compute the length, turn sizes and ``saved_bytes`` of each shared run.

    The smallest member has the fewest ``borrowed`` bytes. The subtree's savings are the ``borrowed`` bytes of all
    other members, counted from the start of the run.
    """
    saved_bytes = (
        "borrowed - least_borrowed - (n_convs - 1) * bytes_above AS saved_bytes"
    )
    size_columns = "bigint(size(turns)) AS length", "turns.size AS sizes"
    return shared.selectExpr(
        "key",
        "parent",
        "above",
        *size_columns,
        *_MEMBER_AGGREGATES,
        "n_leaves",
        saved_bytes,
    )


def _build_unique_suffix_runs(conversations: DataFrame) -> DataFrame:
    """Build a single run for each conversation's unshared suffix, regardless of its length."""
    return conversations.filter("shared_turns < n_turns").selectExpr(
        "end_key AS key",
        "fork_key AS parent",
        "shared_turns AS above",
        "n_turns - shared_turns AS length",
        "cast(array() AS array<int>) AS sizes",
        "conv_id",
        "1L AS n_convs",
        "1L AS n_ends",
        "1L AS n_leaves",
        "0L AS saved_bytes",
    )


def _expand_runs_to_nodes(runs: DataFrame) -> DataFrame:
    """Add each run's parent id and child count, then explode it into one row per node."""
    parents = runs.filter("n_convs > n_ends").selectExpr("key AS parent", "conv_id")
    runs_and_parents = runs.unionByName(parents, allowMissingColumns=True)
    child_counts = runs.groupBy(col("parent").alias("key")).agg(
        expr("count(*) AS children")
    )
    linked_runs = with_group_totals(
        runs_and_parents, ["parent"], ["conv_id"], parent_id=("min", "conv_id")
    ).filter("length > 0")
    preceding_bytes = _total_bytes_sql("slice(sizes, 1, least(step - 1, size(sizes)))")
    return (
        linked_runs.join(child_counts, "key", "left")
        .selectExpr("*", f"explode(sequence(1, length, {STRETCH})) AS start")
        .selectExpr(
            "*",
            f"explode(sequence(start, least(start + {STRETCH - 1}, length))) AS step",
        )
        .selectExpr(
            "conv_id",
            "above + step AS depth",
            "CASE WHEN step > 1 THEN conv_id WHEN above >= 0 THEN parent_id END AS parent_conv_id",
            "n_convs",
            "if(step = length, n_ends, 0) AS n_ends",
            "if(step = length, coalesce(children, 0), 1) AS n_children",
            "n_leaves",
            f"saved_bytes - (n_convs - 1) * {preceding_bytes} AS saved_bytes",
            "if(step = length AND n_ends > 0, key, NULL) AS end_key",
        )
    )
