"""A reference prefix trie, built one prefix at a time, for validating the distributed implementation."""

from collections import defaultdict
from typing import NamedTuple


class Node(NamedTuple):
    conv_id: int
    depth: int
    parent_conv_id: int | None
    n_convs: int
    n_children: int
    n_leaves: int
    saved_bytes: int
    ends: tuple[int, ...]


def build_reference_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[Node]:
    ids_by_prefix = defaultdict(list)
    children_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    nodes = []
    for prefix in sorted(ids_by_prefix, key=len, reverse=True):
        ids, children = ids_by_prefix[prefix], children_by_prefix[prefix]
        parent_id, turn_bytes = (
            (ids_by_prefix[prefix[:-1]][0], len(prefix[-1][1].encode()))
            if prefix
            else (None, 0)
        )
        n_leaves = sum(child.n_leaves for child in children) or 1
        saved_bytes = (len(ids) - 1) * turn_bytes + sum(
            child.saved_bytes for child in children
        )
        terminal_ids = tuple(
            conv_id for conv_id in ids if len(conversations[conv_id]) == len(prefix)
        )
        nodes.append(
            Node(
                ids[0],
                len(prefix),
                parent_id,
                len(ids),
                len(children),
                n_leaves,
                saved_bytes,
                terminal_ids,
            )
        )
        children_by_prefix[prefix[:-1]].append(nodes[-1])
    return nodes
