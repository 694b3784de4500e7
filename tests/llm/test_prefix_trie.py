"""Tests for the conversation prefix trie. All chat turns are synthetic."""

import random
import re
from collections import defaultdict

import pyarrow as pa
import pytest

from tests.llm.plain_trie import Node, build_reference_trie
from tests.llm.support import table
from tests.support import assert_same_rows, collect_rows
from thermatlas.llm import prefix_trie
from thermatlas.llm.prefix_trie import PrefixTrie, build_trie


def make_turns_df(spark, rows):
    turns_df = table(
        spark,
        rows,
        conv_id=pa.int64(),
        turn=pa.int64(),
        role=pa.string(),
        text=pa.string(),
    )
    return turns_df.selectExpr(
        "*",
        *(
            f"'extra' AS {name}"
            for name in ("size", "above", "parent", "stretch", "turns")
        ),
    )


def make_trie(spark, conversations: dict, **options) -> PrefixTrie:
    rows = [
        (n, 3 * position - 4, *turn)
        for n, turns in conversations.items()
        for position, turn in enumerate(turns)
    ]
    ids_df = table(
        spark,
        [(n,) for n in [*conversations, *conversations, None]],
        conv_id=pa.int64(),
    )
    return build_trie(
        make_turns_df(spark, random.Random(0).sample(rows, len(rows))),
        ids_df,
        **options,
    )


def collect_nodes(trie: PrefixTrie) -> list[tuple]:
    ids_by_end_key = defaultdict(list)
    for row in trie.conversations.orderBy("conv_id").collect():
        ids_by_end_key[row.end_key].append(row.conv_id)
    nodes = trie.nodes.collect()
    assert all(node.n_ends == len(ids_by_end_key[node.end_key]) for node in nodes)
    return [
        (
            *(node[name] for name in Node._fields[:-1]),
            tuple(ids_by_end_key[node.end_key]),
        )
        for node in nodes
    ]


def make_branching_conversations(count: int) -> dict:
    """Generate conversations that each extend a prefix of an earlier one with turns from a small fixed pool."""
    rng, conversations = random.Random(1), [[]]
    turn_pool = [
        (role, text)
        for role in ("user", "assistant")
        for text in ("", "ja", "é🙂", "a longer turn")
    ]
    for _ in range(count):
        source = rng.choice(conversations)
        conversations.append(
            source[: rng.randint(0, 30)]
            + rng.choices(turn_pool, k=rng.choice([0, 0, 1, 2, 9]))
        )
    return dict(
        zip(rng.sample(range(-50, 9 * count), len(conversations)), conversations)
    )


@pytest.mark.parametrize("block_turns, stretch", [(1, 4096), (4, 4096), (3, 5)])
def test_branching_conversations_match_reference_at_any_block_size(
    spark, monkeypatch, block_turns, stretch
):
    monkeypatch.setattr(prefix_trie, "STRETCH", stretch)
    conversations = make_branching_conversations(300)
    conversations |= {
        (1 << 40) + n: max(conversations.values(), key=len) for n in range(150)
    }
    assert_same_rows(
        collect_nodes(make_trie(spark, conversations, block_turns=block_turns)),
        build_reference_trie(conversations),
    )


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "word " * 400_000
    rows = [
        (1, None, None, None),
        (1, 0, "user", long_text),
        (1, 1, "ab", "c"),
        (1, 1, "ab", "c"),
    ]
    rows += [
        (2, -7, "", ""),
        (2, 5, "user", long_text),
        (2, 9, "a", "bc"),
        (None, 0, "user", "nobody's"),
    ]
    rows += [(3, 0, "x", "p"), (3, 0, "x", "q"), (4, 8, "x", "q"), (4, 8, "x", "p")]
    prefix = [("", ""), ("user", long_text)]
    tied_turns = [("x", "p"), ("x", "q")]
    expected = {
        1: [*prefix, ("ab", "c"), ("ab", "c")],
        2: [*prefix, ("a", "bc")],
        3: tied_turns,
        4: tied_turns,
    }
    trie = build_trie(make_turns_df(spark, rows))
    assert_same_rows(collect_nodes(trie), build_reference_trie(expected))
    expected_stats = [
        (1, 4, 2, 0),
        (2, 3, 2, len(long_text)),
        (3, 2, 2, 0),
        (4, 2, 2, 2),
    ]
    assert_same_rows(trie.conversations.drop("end_key"), expected_stats)


@pytest.mark.parametrize(
    "conversations",
    [{}, {5: []}, {5: [("user", "hi")] * 6}],
    ids=["none", "turnless", "one"],
)
def test_empty_and_single_conversation_tries_match_reference(spark, conversations):
    assert_same_rows(
        collect_nodes(make_trie(spark, conversations)),
        build_reference_trie(conversations),
    )


def test_only_blocks_whose_siblings_diverge_are_refined(spark, tmp_path, capsys):
    rows = [
        (n, turn, "user", f"{turn} {n if turn >= 9 else ''}")
        for n in range(3)
        for turn in range(16)
    ]
    runs_df = prefix_trie._runs(
        prefix_trie._blocks(make_turns_df(spark, rows), None, 4, str(tmp_path)),
        prefix_trie._MEMBER_AGGREGATES,
    )
    common = [(-1, 1, 3), (0, 4, 3), (4, 4, 3), (8, 1, 3)]
    diverging = [(9, 1, 1), (10, 1, 1), (11, 1, 1), (12, 4, 1)]
    assert sorted(
        collect_rows(runs_df.selectExpr("above", "size(turns)", "n_convs"))
    ) == sorted(common + 3 * diverging)
    runs_df.explain()
    assert not re.search(
        r"Python|Arrow|Cartesian|NestedLoop|\btext#", capsys.readouterr().out
    )
