"""Aggregate and look up values by hashed key in sharded tables, which store one row per key range (shard).

Keys are shuffled in batches ("parcels"), one per sender and receiver, because the overhead of a row per key would
far exceed the size of the key. With very many shards, a batch would hold a single key, and the shard of a hot key
would receive a batch from every sender. In that case batches are routed through intermediate relays, which merge
the batches for a range of shards and split them into narrower ranges. Regardless of table size or key skew, each
group therefore handles at most about ``FAN_OUT`` senders and receivers.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from thermatlas.llm.batches import run_start_mask, lookup_sorted
from thermatlas.llm.tables import partition_count_for_groups
from thermatlas.llm.word_blocks import (
    to_single_row_list,
    compress_numbers,
    decompress_numbers,
)

FAN_OUT = 1024

PARTIAL_SUMS_SCHEMA = "shard bigint, keys binary, values array<binary>"
REQUESTS_SCHEMA = "shard bigint, keys binary, asker bigint, topic string"
_RESPONSES_SCHEMA = "asker bigint, topic string, shard bigint, values binary"


class Route(NamedTuple):
    """A routing plan for a table's ``shards``. ``widths`` holds the number of shards a batch covers at each hop."""

    shards: int
    widths: tuple[int, ...]

    def onward(self) -> "Route | None":
        """Return the remaining route after the first hop, or None if that hop reaches the shards."""
        return Route(self.shards, self.widths[1:]) if len(self.widths) > 1 else None

    def summands(
        self, sender_id: int, keys: np.ndarray, columns: Sequence[np.ndarray]
    ) -> pa.RecordBatch:
        """Partition sorted, non-negative keys and their values into one row per receiver."""
        width = self.widths[0]
        range_ids = keys // (np.iinfo(np.int64).max // self.shards * width)
        np.minimum(range_ids, (self.shards - 1) // width, out=range_ids)
        starts = np.flatnonzero(run_start_mask(range_ids))
        slices = [
            slice(start, end) for start, end in zip(starts, [*starts[1:], len(keys)])
        ]
        # A shard range has one relay per shard, and a given sender always hashes to the same relay.
        receivers = (
            range_ids[starts] * width
            + xxhash.xxh3_64_intdigest(sender_id.to_bytes(8)) % width
        )
        return pa.record_batch(
            {
                "shard": receivers,
                "keys": pa.array(
                    [
                        compress_numbers(np.diff(keys[span], prepend=0))
                        for span in slices
                    ],
                    pa.binary(),
                ),
                "values": pa.array(
                    [
                        [compress_numbers(column[span]) for column in columns]
                        for span in slices
                    ],
                    pa.list_(pa.binary()),
                ),
            }
        )

    def requests(
        self, requester_id: int, keys: np.ndarray, topic: str = ""
    ) -> pa.RecordBatch:
        """Build lookup requests for sorted keys. Responses echo the request's ``asker`` and ``topic`` columns."""
        batch = self.summands(requester_id, keys, []).drop_columns("values")
        batch = batch.append_column("asker", pa.repeat(requester_id, len(batch)))
        return batch.append_column("topic", pa.repeat(topic, len(batch)))


def plan_route(shards: int) -> Route:
    """Return the route with the fewest hops, using the same fan-out at every hop."""
    hops = 1
    while FAN_OUT**hops < shards:
        hops += 1
    fan_out = min(math.ceil(shards ** (1 / hops)), FAN_OUT)
    return Route(shards, tuple(fan_out**hop for hop in reversed(range(hops))))


def sum_by_key(
    partial_sums: DataFrame,
    route: Route,
    finalize: Callable[..., np.ndarray],
    schema: str,
) -> DataFrame:
    """Sum floats by key into a table of ``shard``, sorted ``keys`` and ``values`` (``finalize`` applied to the sums)."""
    next_route = route.onward()

    def merge_and_forward(parcels: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [
                next_route.summands(
                    parcels["shard"][0].as_py(), *_merge_partial_sums(parcels)
                )
            ]
        )

    def build_shard(parcels: pa.Table) -> pa.Table:
        keys, sums = _merge_partial_sums(parcels)
        return pa.table(
            {
                "shard": parcels["shard"][:1],
                "keys": to_single_row_list(keys),
                "values": to_single_row_list(finalize(*sums)),
            }
        )

    grouped = partial_sums.repartition(
        partition_count_for_groups(route.shards), "shard"
    ).groupBy("shard")
    if next_route is None:
        return grouped.applyInArrow(build_shard, schema)
    return sum_by_key(
        grouped.applyInArrow(merge_and_forward, PARTIAL_SUMS_SCHEMA),
        next_route,
        finalize,
        schema,
    )


def lookup_by_key(
    requests: DataFrame, route: Route, table: DataFrame, default: np.number
) -> DataFrame:
    """Look up the requested keys in a table built by :func:`sum_by_key`.

    Missing keys get ``default``, which must have the same type as the values. Use :func:`assemble_responses` to
    combine a requester's responses.
    """
    next_route = route.onward()

    def build_responses(
        keys: np.ndarray, values: np.ndarray, shard_requests: pa.Table
    ) -> pa.Table:
        packed_values = [
            compress_numbers(lookup_sorted(keys, values, requested_keys, default))
            for requested_keys in _unpack_keys(shard_requests)
        ]
        return shard_requests.select(["asker", "topic", "shard"]).append_column(
            "values", pa.array(packed_values, pa.binary())
        )

    def lookup_in_shard(shard: pa.Table, shard_requests: pa.Table) -> pa.Table:
        return build_responses(
            *(
                shard[column].combine_chunks().flatten().to_numpy()
                for column in ("keys", "values")
            ),
            shard_requests
        )

    def forward_requests(shard_requests: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [
                next_route.requests(
                    shard_requests["shard"][0].as_py(), _distinct_keys(shard_requests)
                )
            ]
        )

    def relay_responses(responses: pa.Table, shard_requests: pa.Table) -> pa.Table:
        return build_responses(
            _distinct_keys(shard_requests),
            assemble_responses(responses, type(default)),
            shard_requests,
        )

    if next_route is None:
        return (
            table.groupBy("shard")
            .cogroup(requests.groupBy("shard"))
            .applyInArrow(lookup_in_shard, _RESPONSES_SCHEMA)
        )
    next_hop_responses = lookup_by_key(
        requests.groupBy("shard").applyInArrow(forward_requests, REQUESTS_SCHEMA),
        next_route,
        table,
        default,
    )
    return (
        next_hop_responses.groupBy("asker")
        .cogroup(requests.groupBy("shard"))
        .applyInArrow(relay_responses, _RESPONSES_SCHEMA)
    )


def assemble_responses(responses: pa.Table, kind: type, topic: str = "") -> np.ndarray:
    """Return one requester's values for a ``topic``, in the order of the requested keys."""
    return _unpack_and_concat(
        responses.filter(pc.equal(responses["topic"], topic))
        .sort_by("shard")["values"]
        .to_pylist(),
        kind,
    )


def _merge_partial_sums(parcels: pa.Table) -> tuple[np.ndarray, list[np.ndarray]]:
    keys = np.concatenate(_unpack_keys(parcels))
    sort_order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(run_start_mask(keys[sort_order]))
    columns = (
        _unpack_and_concat(buffers, np.float64)[sort_order]
        for buffers in zip(*parcels["values"].to_pylist())
    )
    return keys[sort_order[starts]], [
        np.add.reduceat(column, starts) for column in columns
    ]


def _unpack_keys(parcels: pa.Table) -> list[np.ndarray]:
    return [
        np.cumsum(decompress_numbers(packed, np.int64))
        for packed in parcels["keys"].to_pylist()
    ]


def _distinct_keys(parcels: pa.Table) -> np.ndarray:
    keys = np.sort(np.concatenate(_unpack_keys(parcels)))
    return keys[run_start_mask(keys)]


def _unpack_and_concat(buffers: Sequence[bytes], kind: type) -> np.ndarray:
    return np.concatenate([decompress_numbers(packed, kind) for packed in buffers])
