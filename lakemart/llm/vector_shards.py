"""Partition vectors into overlapping shards, so that similar vectors are likely to share a shard.

Shards are split hierarchically, each by k-means on a bounded sample of its own vectors. After each
level, a vector stays in the shards with the nearest centroids; the overlap grows with the number of
levels and shards. No machine holds all centroids, and work per vector grows slowly with their count.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.llm.frames import materialize_and_clean_shuffle
from lakemart.llm.vector_graph import normalize_vectors
from lakemart.operators.joins import lookup_join
from lakemart.session import materialize

MAX_CHILDREN = 512
SAMPLE_PER_CHILD = 40

_ROUNDS = 6
_ROWS_PER_PART = 8192


def assign_overlapping_shards(
    nodes: DataFrame, overlap: int, shard_rows: int, merge_threshold: float
) -> DataFrame:
    """Add `homes`, the (`closeness`, `shard`) assignments of each `node`'s `vector`, nearest first.

    Shards hold about `shard_rows` vectors of equal dimension. Centroids with a cosine similarity of
    at least `merge_threshold` are merged, so a dense group of near-duplicates is not split up.
    `overlap` is the number of shards per vector for a small table.
    """
    count = nodes.count()
    overlap = compute_shard_overlap(count, overlap, shard_rows)
    num_leaves = max(count * overlap / shard_rows, 2)
    num_levels = math.ceil(math.log(num_leaves, MAX_CHILDREN))
    members = nodes.select(
        "node", "vector", F.size("vector").cast("long").alias("shard")
    )
    for level in range(num_levels):
        rows_per_child = shard_rows * num_leaves ** (
            (num_levels - 1 - level) / num_levels
        )
        # Only the first level replicates rows; later levels just choose among more shards.
        replication, min_children = (overlap, 2 * overlap) if level == 0 else (1, 1)
        num_children = F.greatest(
            F.ceil(F.col("count") * replication / rows_per_child), F.lit(min_children)
        )
        num_children = F.least(num_children, F.lit(2 * MAX_CHILDREN))
        shard_sizes = materialize(
            members.groupBy("shard").count().withColumn("children", num_children)
        )
        candidates = _assign_nearest_subshards(
            lookup_join(members, shard_sizes, ["shard"]), overlap, merge_threshold
        )
        candidate = F.struct("closeness", F.xxhash64("shard", "child").alias("shard"))
        nearest_shards = F.slice(
            F.sort_array(F.collect_list(candidate), asc=False), 1, overlap
        )
        sharded_nodes = materialize_and_clean_shuffle(
            nodes.join(
                candidates.groupBy("node").agg(nearest_shards.alias("homes")), "node"
            )
        )
        members = sharded_nodes.select(
            "node", "vector", F.explode("homes.shard").alias("shard")
        )
    return sharded_nodes


def compute_shard_overlap(count: int, min_overlap: int, shard_rows: int) -> int:
    """Return the number of shards per vector, adding one per level whenever the shard count doubles.

    Finer shards separate more similar pairs, and every level is another chance to separate them.
    """
    doublings = math.ceil(
        math.log2(max(2 * count * min_overlap / shard_rows / MAX_CHILDREN, 1))
    )
    num_levels = 1
    while (
        count * (min_overlap + num_levels * doublings) / shard_rows
        > MAX_CHILDREN**num_levels
    ):
        num_levels += 1
    return min_overlap + num_levels * doublings


def _assign_nearest_subshards(
    members: DataFrame, overlap: int, merge_threshold: float
) -> DataFrame:
    """Split each shard with k-means and return the nearest child shards for each of its vectors."""

    def fit_centroids(sample: pa.Table) -> pa.Table:
        vectors = normalize_vectors(sample.sort_by("draw")["vector"])
        centroids = _fit_spherical_kmeans(
            vectors, sample["children"][0].as_py(), merge_threshold
        )
        return sample.select(["shard", "parts"])[:1].append_column(
            "centres", [[centroids.tobytes()]]
        )

    def find_nearest_centroids(part: pa.Table, model: pa.Table) -> pa.Table:
        if not len(part):
            return part.select([])
        vectors = normalize_vectors(part["vector"])
        centroids = np.frombuffer(model["centres"][0].as_py()).reshape(
            -1, vectors.shape[1]
        )
        cosines = vectors @ centroids.T
        children = np.argsort(-cosines, axis=1)[:, :overlap]
        rows = np.repeat(np.arange(len(part)), children.shape[1])
        candidates = {
            "child": children.ravel(),
            "closeness": cosines[rows, children.ravel()],
        }
        return pa.table(
            {name: part[name].take(rows) for name in ("node", "shard")} | candidates
        )

    members = members.withColumns(
        {
            "draw": F.xxhash64("node", "shard"),
            "parts": F.ceil(F.col("count") / _ROWS_PER_PART),
        }
    )
    sample = members.filter(f"pmod(draw, count) < children * {SAMPLE_PER_CHILD}")
    models = sample.groupBy("shard").applyInArrow(
        fit_centroids, "shard long, parts long, centres binary"
    )
    replicated_models = materialize(models).withColumn(
        "part", F.expr("explode(sequence(0, parts - 1))")
    )
    salted_members = members.selectExpr(
        "node", "vector", "shard", "pmod(hash(node), parts) AS part"
    )
    cogrouped = salted_members.groupBy("shard", "part").cogroup(
        replicated_models.groupBy("shard", "part")
    )
    return cogrouped.applyInArrow(
        find_nearest_centroids, "node long, shard long, child long, closeness double"
    )


def _fit_spherical_kmeans(
    vectors: np.ndarray, max_clusters: int, merge_threshold: float
) -> np.ndarray:
    """Fit unit-length centroids, initialised from the first `max_clusters` vectors."""
    centroids = _deduplicate_centroids(vectors[:max_clusters], merge_threshold)
    for _ in range(_ROUNDS):
        blocks = np.array_split(vectors, len(vectors) // _ROWS_PER_PART + 1)
        assignments = np.concatenate(
            [np.argmax(block @ centroids.T, axis=1) for block in blocks]
        )
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, vectors)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = _deduplicate_centroids(
            np.divide(sums, norms, out=centroids, where=norms > 0), merge_threshold
        )
    return centroids


def _deduplicate_centroids(centroids: np.ndarray, merge_threshold: float) -> np.ndarray:
    return centroids[
        ~np.tril(centroids @ centroids.T >= merge_threshold, -1).any(axis=1)
    ]
