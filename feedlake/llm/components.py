"""Distributed connected components for graphs of any size.

Alternating large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and
Beyond", 2014) reduce each component to a star rooted at its minimum node. Before each iteration,
every task contracts its local edges, which resolves most components without a shuffle. No step
increases the edge count, and a node's neighbours are only aggregated, never collected.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feedlake.operators.frames import aggregate
from feedlake.operators.skew import join_lookup
from feedlake.sources.workspace import materialize_counting

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges_df: DataFrame, folder: str, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each connected ``node`` and its ``root``, the minimum node in its component.

    ``edges_df`` has BIGINT columns ``source`` and ``target``. Edge direction, duplicate edges,
    self-loops and edges with a NULL endpoint are ignored. Each iteration is materialized under
    ``folder``, and the result is read from there.
    """
    oriented_df = edges_df.where("source != target").selectExpr(
        "greatest(source, target) AS node", "least(source, target) AS root"
    )
    stars_df, num_edges = _contract_edges(oriented_df, folder, edges_per_task)
    while num_edges:
        num_partitions = -(-num_edges // edges_per_task)
        partitioned_df = (
            stars_df.repartitionByRange(num_partitions, "root", "node")
            if num_partitions > 1
            else stars_df.coalesce(1)
        )
        stars_df, num_edges = _contract_edges(partitioned_df, folder, edges_per_task)
        if num_partitions == 1 or _is_star_forest(stars_df):
            break
        stars_df, num_edges = _contract_edges(
            _large_star(stars_df), folder, edges_per_task
        )
        stars_df, num_edges = _contract_edges(
            _small_star(stars_df), folder, edges_per_task
        )
    return stars_df.union(stars_df.selectExpr("root AS node", "root").distinct())


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that node's minimum neighbour, if it is smaller."""
    min_neighbour_df = aggregate(
        edges_df, ["node"], {"least": "min(root)"}
    ).withColumnRenamed("node", "root")
    return join_lookup(edges_df, min_neighbour_df, ["root"]).selectExpr(
        "node", "coalesce(least, root) AS root"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbour_df = aggregate(edges_df, ["node"], {"least": "min(root)"})
    joined_df = join_lookup(edges_df, min_neighbour_df, ["node"], "inner")
    return joined_df.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) AS (node, down, up)"
    )
    return (
        aggregate(endpoints_df, ["node"], {"ways": "sum(down) + max(up)"})
        .where("ways > 1")
        .isEmpty()
    )


def _contract_edges(
    edges_df: DataFrame, folder: str, chunk_size: int
) -> tuple[DataFrame, int]:
    """Contract each chunk of about ``chunk_size`` edges into stars.

    Return the materialized star edges and their count.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, num_edges = [], 0
        for batch in batches:
            buffer.append(np.column_stack([batch["node"], batch["root"]]))
            num_edges += len(batch)
            if num_edges >= chunk_size:
                yield _build_local_stars(np.concatenate(buffer))
                buffer, num_edges = [], 0
        if num_edges:
            yield _build_local_stars(np.concatenate(buffer))

    stars_df = edges_df.mapInArrow(contract_partition, "node BIGINT, root BIGINT")
    materialized_df, counts = materialize_counting(stars_df, folder, links="true")
    return materialized_df, counts["links"]


def _build_local_stars(edges: np.ndarray) -> pa.RecordBatch:
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = nodes[find_local_roots(len(nodes), *endpoints.reshape(-1, 2).T)]
    return pa.record_batch(
        {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
    )


def find_local_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Map each node in ``range(num_nodes)`` to the minimum node reachable via task-local edges."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
    return roots
