import random

import pytest

from feedlake.llm.components import connected_components
from tests.llm.support import find_connected_components
from tests.support.build import make_df
from tests.support.compare import collect_tuples


def make_skewed_edges():
    """Return edges for a long shuffled chain, a hub with a third of the edges, and random pairs."""
    rng = random.Random(1)
    chain_nodes = rng.sample(range(300), 300)
    hub_edges = [(450, spoke) for spoke in range(300, 500)]
    random_edges = [
        (rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(100)
    ]
    return [
        *zip(chain_nodes, chain_nodes[1:], strict=False),
        *hub_edges,
        *random_edges,
        *hub_edges[:5],
    ]


@pytest.mark.parametrize("links_per_task", [100, 100_000])
def test_components_match_reference_implementation(spark, tmp_path, links_per_task):
    edges = make_skewed_edges()
    edges_df = make_df(
        spark, "source BIGINT, target BIGINT", [*edges, (5, None), (900, 900)]
    )
    result_df = connected_components(edges_df, str(tmp_path), links_per_task)
    components = enumerate(find_connected_components(700, edges))
    expected = [
        (node, min(component)) for node, component in components if len(component) > 1
    ]
    assert sorted(collect_tuples(result_df)) == expected


def test_empty_input_returns_no_components(spark, tmp_path):
    edges_df = make_df(spark, "source BIGINT, target BIGINT", [])
    assert connected_components(edges_df, str(tmp_path)).isEmpty()
