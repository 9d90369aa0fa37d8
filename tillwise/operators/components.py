"""Connected components of per-store graphs of any size or diameter."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillwise.operators.relational import (
    STORE_KEY,
    project,
    union_by_name,
    aggregate_by,
)
from tillwise.operators.skew import lookup
from tillwise.sources.scratch import materialize

MAX_EDGES_PER_TASK = 200_000


def connected_components(
    edges: DataFrame, edges_per_task: int = MAX_EDGES_PER_TASK, seed: int = 0
) -> DataFrame:
    """Label each node in the edges ``(store_id, node, other)`` with its component's representative.

    A graph with at most ``edges_per_task`` edges is labelled in a single task. Larger graphs are
    first contracted across the cluster: every node merges into the neighbour with the smallest
    hash, which removes a constant fraction of the nodes per iteration (randomised contraction;
    Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    edges = materialize(edges)
    edge_counts = aggregate_by(edges, STORE_KEY, edge_count="count(*)")
    large_stores = edge_counts.filter(f"edge_count > {edges_per_task}").select(
        *STORE_KEY
    )
    if large_stores.isEmpty():
        return _label_components_locally(edges)

    large_stores = materialize(large_stores)
    small_graphs, large_graphs = (
        lookup(edges, large_stores, STORE_KEY, ["node"], how)
        for how in ("anti", "semi")
    )
    parents = materialize(_select_parents(large_graphs, seed))
    labels = materialize(
        connected_components(
            _contract_edges(large_graphs, parents), edges_per_task, seed + 1
        )
    )
    # An unlabelled parent has no remaining edges: its whole component was contracted into it.
    propagated_labels = project(
        _lookup_node_values(parents, "parent", labels, spread_by="node"),
        "store_id",
        "node",
        component="coalesce(component, parent)",
    )
    return union_by_name(_label_components_locally(small_graphs), propagated_labels)


def _select_parents(edges: DataFrame, seed: int) -> DataFrame:
    def hash_rank_sql(column: str) -> str:
        return f"named_struct('rank', xxhash64({seed}, {column}), 'name', {column})"

    endpoints = project(
        edges,
        "store_id",
        best=f"least({hash_rank_sql('node')}, {hash_rank_sql('other')})",
        end_node="explode(array(node, other))",
    )
    candidates = endpoints.withColumnRenamed("end_node", "node")
    return aggregate_by(candidates, ["store_id", "node"], parent="min(best).name")


def _contract_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    with_src_parent = _lookup_node_values(
        edges, "node", parents, spread_by="other"
    ).withColumnRenamed("parent", "one")
    with_both_parents = _lookup_node_values(
        with_src_parent, "other", parents, spread_by="node"
    ).filter("one <> parent")
    return project(
        with_both_parents,
        "store_id",
        node="least(one, parent)",
        other="greatest(one, parent)",
    ).distinct()


def _lookup_node_values(
    df: DataFrame, node_column: str, node_values: DataFrame, spread_by: str
) -> DataFrame:
    renamed_values = node_values.withColumnRenamed("node", node_column)
    return lookup(df, renamed_values, ["store_id", node_column], [spread_by], salts=2)


def _label_components_locally(edges: DataFrame) -> DataFrame:
    # A nested function is pickled by value, so executors don't need this package installed.
    def label_components(graph: pa.Table) -> pa.Table:
        endpoints = pa.concat_arrays(
            [*graph["node"].chunks, *graph["other"].chunks]
        ).dictionary_encode()
        src, dst = endpoints.indices.to_numpy().reshape(2, -1)
        roots = np.arange(len(endpoints.dictionary))
        while (roots[src] != roots[dst]).any():
            lower, higher = np.sort([roots[src], roots[dst]], axis=0)
            np.minimum.at(roots, higher, lower)
            while (roots != roots[roots]).any():
                roots = roots[roots]
        return pa.table(
            {
                "store_id": pa.repeat(graph["store_id"][0], len(roots)),
                "node": endpoints.dictionary,
                "component": endpoints.dictionary.take(roots),
            }
        )

    node_type = dict(edges.dtypes)["node"]
    schema = f"store_id bigint, node {node_type}, component {node_type}"
    return edges.groupBy(*STORE_KEY).applyInArrow(label_components, schema)
