"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard has many virtual nodes on a 64-bit hash ring. A key is assigned to the shard of the next
virtual node clockwise, skipping shards that are at capacity.

All keys on the arc before a virtual node share a probe sequence, so the allocation is computed from
per-arc key counts, whose number is bounded by the ring size. The keys themselves are sorted once
and assigned with SQL expressions.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.functions.literals import long_array
from lakemart.llm.frames import count_below, with_planned_columns, with_global_rank

# The ring is embedded in the query plan; this limit keeps the plan to a few megabytes.
MAX_RING_POINTS = 1 << 18


class _SlotRange(NamedTuple):
    """A range of consecutive ring ranks mapped to consecutive slots in one shard."""

    first_rank: int
    shard: int
    first_slot: int


def assign_shards(
    df: DataFrame,
    shards: int,
    key: str = "doc_id",
    virtual_nodes: int = 128,
    slack: float = 0.0,
) -> DataFrame:
    """Add each row's `shard` and `slot`, a contiguous zero-based index within the shard.

    Capacity is split evenly across shards and exceeds the row count by the fraction `slack`. With no
    slack, shard sizes differ by at most one. With more, fewer rows move when a shard is added.

    The result is deterministic regardless of row order. Null keys are treated like any other key.
    Rows with the same key, including duplicate rows, each get a slot and overflow into other shards
    as usual. Empty input returns an empty DataFrame.
    """
    if (
        min(shards, virtual_nodes) < 1
        or shards * virtual_nodes > MAX_RING_POINTS
        or slack < 0
    ):
        raise ValueError(
            f"A ring has 1 to {MAX_RING_POINTS} points, and no negative slack"
        )
    ring_points, ring_shards = _build_hash_ring(df.sparkSession, shards, virtual_nodes)

    def plan_assignments(keys: DataFrame) -> DataFrame:
        arc_counts = dict(
            keys.groupBy(count_below(ring_points, F.col("position"))).count().collect()
        )
        total_capacity = math.ceil(sum(arc_counts.values()) * (1 + slack))
        capacities = [
            total_capacity // shards + (shard < total_capacity % shards)
            for shard in range(shards)
        ]
        ranges = sorted(_allocate_slot_ranges(arc_counts, ring_shards, capacities))
        return (
            with_global_rank(keys, "position", "content", "serial")
            .withColumn(
                "run",
                count_below([r.first_rank for r in ranges], F.col("rank") + 1) - 1,
            )
            .selectExpr(
                "serial",
                f"int({long_array(r.shard for r in ranges)}[run]) AS shard",
                f"{long_array(r.first_slot - r.first_rank for r in ranges)}[run] + rank AS slot",
            )
        )

    return with_planned_columns(df, F.xxhash64(key).alias("position"), plan_assignments)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by `shard` and sorted by `slot`."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _build_hash_ring(
    spark: SparkSession, shards: int, virtual_nodes: int
) -> tuple[list[int], list[int]]:
    """Return the sorted ring points and their shards. Adding a shard never moves existing points."""
    nodes = spark.range(0, shards, 1, 1).selectExpr(
        "id AS shard", f"explode(sequence(1, {virtual_nodes})) AS node"
    )
    ring = sorted(nodes.select(F.xxhash64("shard", "node"), "shard").collect())
    return [point for point, _ in ring], [shard for _, shard in ring]


def _allocate_slot_ranges(
    arc_counts: Mapping[int, int], ring_shards: Sequence[int], capacities: Sequence[int]
) -> Iterator[_SlotRange]:
    """Allocate slots for each arc's keys, probing clockwise one ring point at a time.

    An oversubscribed shard accepts the same fraction of keys from each arc, so that its overflow is
    spread across many successors.
    """
    pending = dict(sorted(arc_counts.items()))
    next_rank = dict(zip(pending, accumulate(pending.values(), initial=0)))
    loads, probe_offset = [0] * len(capacities), 0
    while pending:
        arcs_by_shard = defaultdict(list)
        for arc in pending:
            arcs_by_shard[ring_shards[(arc + probe_offset) % len(ring_shards)]].append(
                arc
            )
        for shard, source_arcs in arcs_by_shard.items():
            demand = sum(pending[arc] for arc in source_arcs)
            for arc in source_arcs:
                available = min(capacities[shard] - loads[shard], demand)
                allocated = pending[arc] * available // demand
                demand -= pending[arc]
                if allocated:
                    yield _SlotRange(next_rank[arc], shard, loads[shard])
                    next_rank[arc] += allocated
                    loads[shard] += allocated
                    pending[arc] -= allocated
        pending = {arc: count for arc, count in pending.items() if count}
        probe_offset += 1
