"""Graph traversal to any depth, in a number of iterations logarithmic in the path length.

Each iteration is materialized to the shared work folder. This truncates lineage, tolerates
executor loss, and gives Spark accurate size statistics for both sides of the next join.
"""

from functools import partial

from pyspark.sql import DataFrame

from feedlake.operators.frames import aggregate, union_all
from feedlake.operators.skew import join_lookup
from feedlake.session import run_concurrently
from feedlake.sources.workspace import materialize, materialize_counting, scratch_folder

MAX_LINK_GROWTH = 4
"""Longer walks are only computed while their count is at most this multiple of the edge count."""
_MAX_LEVEL_TABLES = 16


def find_chain_roots(pointers: DataFrame) -> DataFrame:
    """Follow each ``node``'s chain of ``target`` pointers and return its ``root`` and ``hops``.

    A root is a target with no outgoing pointer. Root and hops are NULL for a chain that enters a
    cycle. Uses pointer jumping: each iteration points every unfinished node at its target's target,
    doubling the stride. Depths along a chain are contiguous, so once an iteration finishes no node,
    only chains that enter a cycle remain.
    """
    with scratch_folder(pointers.sparkSession, "chains") as folder:
        checkpoint = partial(
            materialize_counting, folder=folder, unfinished="NOT finished"
        )
        initial_state = pointers.selectExpr(
            "node", "target", "1L AS hops", "false AS finished"
        )
        state, counts = checkpoint(initial_state)
        previous_counts = None
        while counts["unfinished"] and counts != previous_counts:
            previous_counts = counts
            state, counts = checkpoint(_advance_pointers(state))
        root = "if(finished, target, NULL)"
        hops = "int(if(finished, hops, NULL))"
        return materialize(
            state.selectExpr("node", f"{root} AS root", f"{hops} AS hops")
        )


def _advance_pointers(state: DataFrame) -> DataFrame:
    next_pointers = state.selectExpr(
        "node AS target", "struct(target, hops, finished) AS onward"
    )
    advanced = join_lookup(
        state.where("NOT finished"), next_pointers, ["target"]
    ).selectExpr(
        "node",
        "coalesce(onward.target, target) AS target",
        "hops + coalesce(onward.hops, 0) AS hops",
        "coalesce(onward.finished, true) AS finished",
    )
    return state.where("finished").union(advanced).hint("rebalance")


def shortest_distances(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` to each ``node`` reachable over ``source``-to-``target`` edges.

    Uses breadth-first search with a doubling stride. Given walks of exactly s edges, the last s
    levels expand to the next s levels in one iteration. If the branching factor is so high that
    longer walks would far outnumber the edges, the stride stops growing and the search continues
    at that stride until no new nodes are found.
    """
    with scratch_folder(start_nodes.sparkSession, "search") as folder:
        return materialize(_breadth_first_search(start_nodes, edges, folder))


def _breadth_first_search(
    start_nodes: DataFrame, edges: DataFrame, folder: str
) -> DataFrame:
    level_tables = [materialize(start_nodes.selectExpr("node", "0 AS hops"), folder)]
    excluded_targets = level_tables[0].selectExpr("node AS target")
    pruned_edges = join_lookup(
        edges.select("source", "target"), excluded_targets, ["target"], "left_anti"
    )
    walks, counts = materialize_counting(pruned_edges.distinct(), folder, links="true")
    walk_limit = MAX_LINK_GROWTH * counts["links"]
    level_count = 1
    stride = 1
    while True:
        visited = union_all(level_tables)
        expanded = _expand_frontier(
            visited, visited.where(f"hops >= {level_count - stride}"), walks, stride
        )
        (new_nodes, counts), doubled_walks = run_concurrently(
            start_nodes.sparkSession,
            [
                partial(materialize_counting, expanded, folder, new="true"),
                partial(_double_walks, walks, walk_limit, folder),
            ],
        )
        if not counts["new"]:
            return visited
        if len(level_tables) == _MAX_LEVEL_TABLES:
            level_tables = [materialize(visited, folder)]
        level_tables.append(new_nodes)
        level_count += stride
        if doubled_walks is None:
            walk_limit = 0
        else:
            walks, stride = doubled_walks, 2 * stride


def _expand_frontier(
    visited: DataFrame, frontier: DataFrame, walks: DataFrame, stride: int
) -> DataFrame:
    frontier_walks = join_lookup(
        walks, frontier.withColumnRenamed("node", "source"), ["source"], "inner"
    )
    candidates = aggregate(
        frontier_walks.withColumnRenamed("target", "node"),
        ["node"],
        {"hops": f"min(hops) + {stride}"},
    )
    return candidates.join(visited, "node", "left_anti")


def _double_walks(walks: DataFrame, limit: int, folder: str) -> DataFrame | None:
    """Return walks of twice the length, or None if their precomputed count exceeds ``limit``."""
    if not limit:
        return None
    endpoints = walks.selectExpr(
        "stack(2, target, 1D, 0D, source, 0D, 1D) AS (middle, enter, leave)"
    )
    walk_counts = aggregate(endpoints, ["middle"], {"walks": "sum(enter) * sum(leave)"})
    if walk_counts.selectExpr("coalesce(sum(walks), 0)").first()[0] > limit:
        return None
    left, right = (
        walks.withColumnRenamed(endpoint, "middle") for endpoint in ("target", "source")
    )
    return materialize(
        left.join(right, "middle").select("source", "target").distinct(), folder
    )
