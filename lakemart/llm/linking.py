"""Group linked near-duplicates into connected components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.operators.components import connected_components
from lakemart.operators.joins import salted_join


def union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Run union-find over task-local edges, updating `roots` in place.

    `roots` holds the minimum index in each row's component. This lets a task emit one edge per row,
    to its root, regardless of how many pairs it found.
    """
    while len(src):
        src, dst = roots[src], roots[dst]
        needs_merge = src != dst
        src, dst = src[needs_merge], dst[needs_merge]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def with_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `component`, the minimum node id reachable from each `node` via (`node`, `leader`) edges."""
    components = connected_components(edges, "node", "leader", salted_join)
    joined = nodes.join(components, "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))
