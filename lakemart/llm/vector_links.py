"""Find similar pairs of distinct vectors using proximity graphs on overlapping shards.

Each shard builds a graph. A vector's edges are merged across shards, every vector is queried in
each of its shards, and candidates are verified in double precision. Vectors with a match in any
shard are then compared exactly within each, so no pair depends on the search of a single shard.
Pairs are only counted, in their lowest-numbered common shard, and are never materialized as rows.

An oversized shard is split into tiles, which are compared pairwise. In a dense core, all vectors
lie within half the threshold angle of their centroid, so all match by the triangle inequality.
Its tiles need not be compared with each other, so a huge group of near-duplicates has linear cost.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.llm import vector_graph as graphs
from lakemart.llm.frames import materialize_and_clean_shuffle, get_shuffle_partitions
from lakemart.llm.linking import union_components
from lakemart.llm.vector_shards import assign_overlapping_shards
from lakemart.operators.joins import lookup_join, salted_join
from lakemart.session import materialize

# The search runs in single precision, so its threshold is relaxed by this much.
_ROUNDING_TOLERANCE = 1e-4


@dataclass(frozen=True)
class GraphIndexConfig:
    """Minimum shards per vector, target shard size, graph degree per shard, and beam width."""

    overlap: int = 4
    shard_rows: int = 1024
    degree: int = 16
    beam: int = 16


def find_links(
    nodes: DataFrame, threshold: float, index: GraphIndexConfig
) -> DataFrame:
    """Count the similarity links between distinct vectors (`node`, `vector`, `copies`).

    Summed over a `node`'s rows, `partners` is the number of matching nodes and `links` is their
    total `copies`. The `leader` in each row is a node in the same connected component.
    """
    sharded_nodes = assign_overlapping_shards(
        nodes, index.overlap, index.shard_rows, threshold
    )
    sharded_nodes = _with_dense_cores(sharded_nodes, threshold, index)
    members = sharded_nodes.withColumn("shard", F.explode("shards"))
    members = members.withColumn("part", F.xxhash64("shard", "core"))
    num_tiles = F.ceil(F.count("*") / (2 * index.shard_rows)).alias("tiles")
    parts = materialize(members.groupBy("part", "shard", "core").agg(num_tiles))
    members = lookup_join(members, parts.select("part", "tiles"), ["part"]).selectExpr(
        "xxhash64(part, pmod(xxhash64(node), tiles)) AS tile",
        *("shard", "shards", "node", "vector", "copies"),
    )
    # These stages are CPU-heavy per byte, so fix the partition count to prevent AQE coalescing.
    num_partitions = get_shuffle_partitions(nodes)
    edges = (
        members.select(
            "tile", "node", "vector", F.xxhash64("tile", "node").alias("draw")
        )
        .repartition(num_partitions, "tile")
        .groupBy("tile")
        .applyInArrow(
            lambda tile: _build_tile_edges(tile, index),
            "node long, neighbours array<long>",
        )
        .groupBy("node")
        .agg(
            F.expr(
                "sort_array(array_distinct(flatten(collect_list(neighbours)))) AS neighbours"
            )
        )
    )
    tile_pairs = _build_tile_pairs(parts)

    def apply_per_tile_pair(rows: DataFrame, func: Callable, schema: str) -> DataFrame:
        joined = salted_join(tile_pairs, rows, ["tile"]).repartition(
            num_partitions, "meeting"
        )
        return joined.groupBy("meeting").applyInArrow(func, schema)

    matched_nodes = apply_per_tile_pair(
        members.join(edges, "node"),
        lambda rows: _search(rows, threshold, index.beam),
        "node long",
    )
    tile_links = apply_per_tile_pair(
        members.join(
            materialize_and_clean_shuffle(matched_nodes.distinct()), "node", "semi"
        ),
        lambda rows: _link_tile_pair(rows, threshold),
        "node long, partners long, links long, leader long",
    )
    core_links = sharded_nodes.filter("core IS NOT NULL").selectExpr(
        "node",
        "core_nodes - 1 AS partners",
        "core_copies - copies AS links",
        "core AS leader",
    )
    return materialize_and_clean_shuffle(tile_links.unionByName(core_links))


def _with_dense_cores(
    sharded_nodes: DataFrame, threshold: float, index: GraphIndexConfig
) -> DataFrame:
    """Label the vectors of each large dense core with its minimum node id (`core`) and its size."""
    half_angle_cosine = math.cos(math.acos(threshold) / 2) + 1e-9
    nearest_shard = F.col("homes")[0]
    with_centroid = sharded_nodes.withColumn(
        "centre",
        F.when(nearest_shard.closeness >= half_angle_cosine, nearest_shard.shard),
    )
    cores = (
        with_centroid.filter("centre IS NOT NULL")
        .groupBy("centre")
        .agg(
            *map(
                F.expr,
                ("min(node) core", "count(*) core_nodes", "sum(copies) core_copies"),
            )
        )
        .filter(F.col("core_nodes") > index.shard_rows)
    )
    with_cores = lookup_join(with_centroid, materialize(cores), ["centre"], "left")
    return with_cores.withColumn("shards", F.col("homes.shard"))


def _build_tile_pairs(parts: DataFrame) -> DataFrame:
    """List each shard's tile pairs by `meeting` id, including self-pairs, but none within a core."""
    pairs = parts.alias("a").join(parts.alias("b"), "shard")
    return materialize(
        pairs.filter("a.part < b.part OR a.part = b.part AND a.core IS NULL")
        .withColumn("first", F.expr("explode(sequence(0, a.tiles - 1))"))
        .withColumn(
            "second",
            F.expr("explode(sequence(IF(a.part = b.part, first, 0), b.tiles - 1))"),
        )
        .selectExpr("array(xxhash64(a.part, first), xxhash64(b.part, second)) AS tiles")
        .selectExpr(
            "xxhash64(tiles) AS meeting",
            "tiles[0] != tiles[1] AS between_tiles",
            "explode(array_distinct(tiles)) AS tile",
        )
        .repartition("meeting")
    )


def _build_tile_edges(tile: pa.Table, index: GraphIndexConfig) -> pa.Table:
    tile = tile.sort_by("draw")
    vectors = graphs.normalize_vectors(tile["vector"]).astype(np.float32)
    graph = graphs.build_graph(vectors, index.degree, index.beam)
    sources, slots = np.nonzero(graph != graphs.NO_EDGE)
    offsets = np.searchsorted(sources, np.arange(len(tile) + 1))
    neighbours = pa.ListArray.from_arrays(
        offsets, tile["node"].to_numpy()[graph[sources, slots]]
    )
    return pa.table({"node": tile["node"], "neighbours": neighbours})


class _Tile:
    """A tile's vectors, sorted by node id, and the subgraph of merged edges between them."""

    def __init__(self, rows: pa.Table) -> None:
        nodes = rows["node"].to_numpy()
        self.exact = graphs.normalize_vectors(rows["vector"])
        self.vectors = self.exact.astype(np.float32)
        sources, neighbour_ids = _explode_lists(rows["neighbours"])
        targets = np.searchsorted(nodes, neighbour_ids) % len(nodes)
        in_tile = nodes[targets] == neighbour_ids
        self.graph = graphs.build_adjacency(
            sources[in_tile], targets[in_tile], len(nodes)
        )

    def search(self, queries: _Tile, threshold: float, beam: int) -> np.ndarray:
        """Run a range search from the medoid and, for a self-search, from each query's own node."""
        entry_points = np.full((len(queries.vectors), 2), graphs.NO_EDGE)
        entry_points[:, 0] = medoid = graphs.find_medoid(self.vectors)
        if queries is self:
            entry_points[:, 1] = np.arange(len(entry_points))
            entry_points[medoid, 1] = graphs.NO_EDGE
        min_cosine = threshold - _ROUNDING_TOLERANCE
        return graphs.range_search(
            self.vectors, self.graph, queries.vectors, entry_points, beam, min_cosine
        )


def _explode_lists(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    return pc.list_parent_indices(lists).to_numpy(), pc.list_flatten(lists).to_numpy()


def _sort_by_tile(rows: pa.Table) -> tuple[pa.Table, int]:
    """Return a tile pair's rows sorted by tile and node, and the offset of the last tile."""
    rows = rows.sort_by([("tile", "ascending"), ("node", "ascending")])
    tile_ids = rows["tile"].to_numpy()
    return rows, int(np.searchsorted(tile_ids, tile_ids[-1]))


def _search(rows: pa.Table, threshold: float, beam: int) -> pa.Table:
    """Return the nodes with a verified match within one tile, or between two tiles."""
    rows, split = _sort_by_tile(rows)
    second = _Tile(rows[split:])
    first = _Tile(rows[:split]) if split else second
    candidates = second.search(first, threshold, beam)
    candidates |= (first.search(second, threshold, beam) if split else candidates).T
    left_idx, right_idx = _verify_candidates(
        first, second, candidates if split else np.triu(candidates, 1), threshold
    )
    return rows.select(["node"]).take(np.union1d(left_idx, right_idx + split))


def _verify_candidates(
    first: _Tile, second: _Tile, candidates: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each tile, the indices of vectors in candidate pairs that meet the threshold."""
    rows = np.flatnonzero(candidates.any(axis=1))
    columns = np.flatnonzero(candidates.any(axis=0))
    cosines = first.exact[rows] @ second.exact[columns].T
    is_match = candidates[np.ix_(rows, columns)] & (cosines >= threshold)
    return rows[is_match.any(axis=1)], columns[is_match.any(axis=0)]


def _link_tile_pair(rows: pa.Table, threshold: float) -> pa.Table:
    """Connect all matches in a tile pair, counting only those that share no lower-numbered shard."""
    rows, split = _sort_by_tile(rows)
    num_nodes = len(rows)
    copies = rows["copies"].to_numpy()
    vectors = graphs.normalize_vectors(rows["vector"])
    if rows["between_tiles"][0].as_py():
        left_idx, right_idx = np.nonzero(
            vectors[:split] @ vectors[split:].T >= threshold
        )
    else:
        left_idx, right_idx = np.nonzero(np.triu(vectors @ vectors.T >= threshold, 1))
    right_idx = right_idx + split
    union_components(roots := np.arange(num_nodes), left_idx, right_idx)

    row_idx, shards = _explode_lists(rows["shards"])
    is_lower = shards < rows["shard"][0].as_py()
    lower_shards, columns = np.unique(shards[is_lower], return_inverse=True)
    membership = np.zeros((num_nodes, len(lower_shards)), np.float32)
    membership[row_idx[is_lower], columns] = 1
    should_count = (membership @ membership.T)[left_idx, right_idx] == 0
    left_idx = left_idx[should_count]
    right_idx = right_idx[should_count]

    match_counts = np.bincount(left_idx, minlength=num_nodes) + np.bincount(
        right_idx, minlength=num_nodes
    )
    link_counts = np.bincount(left_idx, copies[right_idx], num_nodes) + np.bincount(
        right_idx, copies[left_idx], num_nodes
    )
    counts = {"partners": match_counts, "links": link_counts.astype(np.int64)}
    node_links = pa.table(
        {"node": rows["node"], **counts, "leader": rows["node"].take(roots)}
    )
    return node_links.filter((match_counts > 0) | (roots != np.arange(num_nodes)))
