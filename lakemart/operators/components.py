"""Connected components using the large-star/small-star algorithm of Kiveris et al. (2014)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.operators.joins import lookup_join
from lakemart.session import materialize

Join = Callable[..., DataFrame]


def connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str, join: Join = lookup_join
) -> DataFrame:
    """Label each `node` with the minimum node of its connected component, as `component`.

    The minimum node of each component is omitted from the result. The number of iterations is
    logarithmic in the longest path, and no task collects a node's adjacency list. Pass
    `salted_join` as `join` to also avoid broadcasting any part of the graph.
    """
    edges = materialize(
        input_edges.filter(F.col(src_col) != F.col(dst_col))
        .select(
            F.greatest(src_col, dst_col).alias("high"),
            F.least(src_col, dst_col).alias("low"),
        )
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges, join)), join))
    return edges.toDF("node", "component")


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_col)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame, join: Join) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node of its neighbourhood."""
    joined_df = join(edges, _min_neighbours(edges, "low"), ["low"], "left")
    return joined_df.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame, join: Join) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined_df = join(edges, _min_neighbours(edges, "high"), ["high"])
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined_df.select(
        new_high.alias("high"), F.col("least").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("links"), F.max("is_high").alias("leaf")
    )
    return degrees.filter("leaf = 1 AND links > 1").isEmpty()
