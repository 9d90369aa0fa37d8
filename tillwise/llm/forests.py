"""Spanning forests, which let a task emit one edge per node instead of all its edges."""

import numpy as np


def union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Union new edges into ``roots`` and return the smallest node in each node's component."""
    roots = roots.copy()
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Return one edge from the smallest node of each component to each of its other nodes."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = union_components(np.arange(len(nodes)), *endpoints)
    return np.stack([nodes[roots], nodes])[:, nodes[roots] != nodes]
