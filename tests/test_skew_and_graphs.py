"""Tests for skew handling and graph traversal operators against brute-force implementations."""

import random
from collections import deque

import pytest

from feedlake.operators import cdc, graphs, skew
from tests.support.build import make_df, explain_plan, settings
from tests.support.compare import collect_tuples

SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


@pytest.fixture(scope="module")
def ticks():
    rng = random.Random(4)
    return [(rng.choice("aab"), rng.randrange(-300, 300), n) for n in range(250)]


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_merge_uses_skew_join_for_hot_key(spark, hot_key):
    skewed_df = spark.range(60_000).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) AS ID",
        "md5(string(id)) AS val",
        "timestamp_seconds(id) AS _metadata_timestamp",
        "false AS _metadata_deleted",
    )
    with settings(spark, SKEW_JOIN_CONF):
        merged_df = cdc.apply_changes(skewed_df, skewed_df, cdc.MergeRules())
        assert len(merged_df.toArrow()) == 60_000 + (hot_key == "NULL")
        assert "skew=true" in explain_plan(merged_df)


@pytest.mark.parametrize("bucket_width", [1, 16, 10_000])
def test_with_next_finds_next_row_across_buckets(spark, ticks, bucket_width):
    distinct_ticks = sorted({(key, time) for key, time, _ in ticks})
    ticks_df = make_df(spark, "key STRING, time BIGINT", distinct_ticks)
    result_df = skew.with_next(
        ticks_df, ["key"], "time", "time", bucket_width=bucket_width
    )
    assert sorted(collect_tuples(result_df)) == [
        (
            key,
            time,
            min(
                (
                    ts
                    for tick_key, ts in distinct_ticks
                    if tick_key == key and ts > time
                ),
                default=None,
            ),
        )
        for key, time in distinct_ticks
    ]


@pytest.mark.parametrize("bucket_width", [1, 16, 10_000])
def test_values_as_of_finds_latest_value_across_buckets(spark, ticks, bucket_width):
    ticks_df = make_df(spark, "key STRING, time BIGINT, n INT", ticks)
    result_df = skew.values_as_of(
        ticks_df,
        ["key"],
        "time",
        "if(n < 30, n, NULL)",
        "n >= 20",
        bucket_width=bucket_width,
    )

    def get_latest_value(key, time):
        candidates = [
            (ts, n) for tick_key, ts, n in ticks[:30] if tick_key == key and ts <= time
        ]
        return max(candidates, default=(None, None))[1]

    assert set(collect_tuples(result_df)) == {
        (key, time, get_latest_value(key, time)) for key, time, _ in ticks[20:]
    }


def test_find_chain_roots_resolves_long_chains_and_returns_null_for_cycles(spark):
    rng = random.Random(5)
    targets = {node: node + 1 for node in range(300)} | {400: 400}
    targets |= {node: rng.randrange(500, 605) for node in range(500, 600)}

    def find_root(node):
        for hops in range(len(targets) + 1):
            if node not in targets:
                return node, hops
            node = targets[node]
        return None, None

    roots_df = graphs.find_chain_roots(
        make_df(spark, "node INT, target INT", targets.items())
    )
    assert set(collect_tuples(roots_df)) == {
        (node, *find_root(node)) for node in targets
    }


@pytest.mark.parametrize("links_per_node", [1, 6])
def test_shortest_distances_match_bfs_on_sparse_and_dense_graphs(spark, links_per_node):
    rng = random.Random(6)
    chain_end = 200 if links_per_node == 1 else 65
    edges = [
        (node, rng.randrange(60)) for node in range(60) for _ in range(links_per_node)
    ]
    edges += [(node, node + 1) for node in range(60, chain_end)] + [
        (0, 60),
        (62, 64),
        (64, 0),
    ]
    distances, queue = {0: 0, 1: 0}, deque([0, 1])
    while queue:
        node = queue.popleft()
        for target in {
            target for source, target in edges if source == node
        } - distances.keys():
            distances[target] = distances[node] + 1
            queue.append(target)
    start_nodes_df = make_df(spark, "node INT", [(0,), (1,)])
    result_df = graphs.shortest_distances(
        start_nodes_df, make_df(spark, "source INT, target INT", edges)
    )
    assert sorted(collect_tuples(result_df)) == sorted(distances.items())
