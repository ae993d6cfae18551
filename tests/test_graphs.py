import itertools
import random

import pyarrow as pa
import pytest

from cardloom.operators import graphs
from tests.support import to_sorted_tuples


@pytest.fixture(scope="module")
def links() -> list[tuple[int, int]]:
    """Return (child, parent) edges: a long chain, a cycle with a tail, a cycle with an exit, a star and a random graph."""
    rng = random.Random(5)
    edges = {*itertools.pairwise(range(1000)), (300, 700)}
    edges |= {*itertools.pairwise(range(1000, 1060)), (1059, 1021)}
    edges |= {*itertools.pairwise(range(1100, 1140)), (1139, 1100), (1120, 1141)}
    edges |= {(child, 1200) for child in range(1201, 1400)}
    edges |= {tuple(rng.sample(range(1500, 1560), 2)) for _ in range(70)}
    node_ids = rng.sample(range(2000), 2000)
    return [(node_ids[child], node_ids[parent]) for child, parent in sorted(edges)]


@pytest.fixture
def passes(monkeypatch) -> list:
    original_staged, staged_dfs = graphs.staged, []
    monkeypatch.setattr(
        graphs, "staged", lambda df: staged_dfs.append(df) or original_staged(df)
    )
    return staged_dfs


def make_edges_df(spark, edges):
    return spark.createDataFrame(pa.table(list(zip(*edges)), names=["node", "parent"]))


def test_connected_components_converges_in_few_passes_on_long_chain(
    spark, links, passes
):
    components = {node: {node} for edge in links for node in edge}
    for child, parent in links:
        merged = components[child] | components[parent]
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )

    assert (
        to_sorted_tuples(graphs.connected_components(make_edges_df(spark, links)))
        == expected
    )
    assert len(passes) <= 12


def test_root_distances_match_breadth_first_search(spark, links, passes):
    children = {child for child, _ in links}
    distances = {parent: 0 for _, parent in links if parent not in children}
    while frontier := {
        child: distances[parent] + 1
        for child, parent in links
        if parent in distances and child not in distances
    }:
        distances |= frontier

    assert to_sorted_tuples(
        graphs.compute_root_distances(make_edges_df(spark, links))
    ) == sorted((child, distances.get(child)) for child in children)
    assert max(distances.values()) > 500 and children - set(distances)
    assert len(passes) <= 14
