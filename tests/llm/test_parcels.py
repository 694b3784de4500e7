from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from thermatlas.llm import parcels

MAX_KEY = np.iinfo(np.int64).max


@pytest.mark.parametrize(
    "shards, hops", [(1, 1), (1024, 1), (1025, 2), (10**6, 2), (2 * 10**7, 3)]
)
def test_every_hop_respects_fan_out_limit(shards, hops):
    widths = parcels.plan_route(shards).widths
    assert len(widths) == hops and widths[-1] == 1
    assert all(
        prev_width <= width * parcels.FAN_OUT
        for prev_width, width in zip((shards, *widths), widths)
    )


def test_hot_key_is_distributed_across_relays():
    route = parcels.plan_route(4000)
    requests = (route.requests(sender << 32, np.array([7])) for sender in range(4000))
    shard_counts = Counter(batch["shard"][0].as_py() for batch in requests)
    assert (
        len(shard_counts) == route.widths[0]
        and max(shard_counts.values()) < 2 * route.widths[0]
    )


def test_sums_and_lookups_are_exact_over_three_hops(spark, monkeypatch):
    monkeypatch.setattr(parcels, "FAN_OUT", 3)
    route = parcels.plan_route(20)
    rng = np.random.default_rng(0)
    key_pool = np.append(rng.integers(1, MAX_KEY, 300), [0, MAX_KEY])
    keys_by_sender = [
        np.unique(np.append(rng.choice(key_pool, 60), [0, MAX_KEY])) for _ in range(12)
    ]
    expected = Counter(np.concatenate(keys_by_sender).tolist())

    partial_sums = [
        route.summands(sender, keys, [np.ones(len(keys))])
        for sender, keys in enumerate(keys_by_sender)
    ]
    partial_sums = spark.createDataFrame(pa.Table.from_batches(partial_sums))
    sums_df = parcels.sum_by_key(
        partial_sums,
        route,
        lambda sums: sums,
        "shard long, keys array<long>, values array<double>",
    )
    lookup_keys = [
        np.unique(np.append(keys, rng.integers(1, MAX_KEY, 5)))
        for keys in keys_by_sender
    ]
    requests = pa.Table.from_batches(
        [route.requests(requester, keys) for requester, keys in enumerate(lookup_keys)]
    )
    responses = parcels.lookup_by_key(
        spark.createDataFrame(requests), route, sums_df, np.float64(-1)
    ).toArrow()

    assert len(route.widths) == 3
    for requester, keys in enumerate(lookup_keys):
        actual = parcels.assemble_responses(
            responses.filter(pc.equal(responses["asker"], requester)), np.float64
        )
        assert actual.tolist() == [expected.get(key, -1) for key in keys.tolist()]
