"""Tests for connected components (against a pure-Python reference) and keyword clustering."""

import random
from collections import defaultdict

import pytest

from tests.support import make_feed_df
from tillwise.operators.components import connected_components
from tillwise.operators.topics import cluster_keywords


def reference_connected_components(edges):
    component_by_node = {}
    for store_id, src, dst in edges:
        endpoints = [(store_id, src), (store_id, dst)]
        merged = frozenset(endpoints).union(
            *(component_by_node.get(node, ()) for node in endpoints)
        )
        component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


@pytest.mark.parametrize("edges_per_task", [100, 100_000])
def test_components_of_chain_star_and_random_graphs(
    spark, without_broadcasts, edges_per_task
):
    rng = random.Random(0)
    edges = [(1, f"chain {n:03}", f"chain {n + 1:03}") for n in range(300)]
    edges += [(1, "hub", f"spoke {n}") for n in range(200)]
    edges += [(1, f"pair {n}", f"pair {n}'") for n in range(50)]
    edges += [(2, str(rng.randrange(300)), str(rng.randrange(300))) for _ in range(220)]
    edges += [(3, "hub", "chain 000"), (3, "秋", "")]
    edges_df = spark.createDataFrame(
        edges, "store_id bigint, node string, other string"
    )

    labels = connected_components(edges_df, edges_per_task).collect()
    components = defaultdict(set)
    for store_id, node, component in labels:
        components[store_id, component].add((store_id, node))
    assert set(map(frozenset, components.values())) == reference_connected_components(
        edges
    )
    assert len(labels) == sum(map(len, components.values()))
    assert all(label in members for label, members in components.items())


def test_keyword_clustering_uses_only_edges_with_clicks(spark):
    edges = [
        ("B ", "/1#x", 1),
        ("b", "/2", 2),
        ("c", "/2", 4),
        ("c", "/3", 8),
        ("a", "/3", 16),
    ]
    edges += [
        ("/1", "/4", 32),
        ("unclicked", "/1", 0),
        ("/1", "/1", None),
        (None, "/1", 5),
    ]
    edges += [("a", "#top", 5), ("", "/4", 5)]
    rows = [dict(zip(("query", "page", "clicks"), edge)) for edge in edges]
    topics_df = cluster_keywords(make_feed_df(spark, "organic_search", rows)).drop(
        "store_id"
    )
    expected = [
        ("/1", "/1", 1, 1, 32),
        *((keyword, "a", 3, 3, 31) for keyword in "abc"),
    ]
    assert sorted(topics_df.collect()) == expected
