from __future__ import annotations

from bisect import bisect_left
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from lakemart.llm.sharding import assign_shards, write_shards
from tests.llm.samples import EDGE_CASE_TEXTS, assert_columns_preserved, make_corpus
from tests.support import plan_of, collect_sorted_tuples


def keys(spark, count, num_partitions=3):
    return spark.range(0, count, 1, num_partitions).toDF("doc_id")


def assert_balanced_and_contiguous(result, num_shards):
    assignments = sorted(map(tuple, result.select("shard", "slot").collect()))
    expected_sizes = [
        len(assignments) // num_shards + (shard < len(assignments) % num_shards)
        for shard in range(num_shards)
    ]
    assert assignments == [
        (shard, slot)
        for shard, size in enumerate(expected_sizes)
        for slot in range(size)
    ]


def test_shards_are_balanced_regardless_of_partitioning(spark):
    result = assign_shards(keys(spark, 10_007), 40)
    assert not any(word in plan_of(result) for word in ("Python", "Arrow", "Pandas"))
    assert_balanced_and_contiguous(result, 40)
    assert collect_sorted_tuples(result) == collect_sorted_tuples(
        assign_shards(keys(spark, 10_007, 7), 40)
    )


def test_hash_ring_lookup_skips_only_full_shards(spark):
    virtual_nodes_df = spark.range(8).select(
        "id", F.explode(F.lit([1, 2, 3])).alias("node")
    )
    ring_hashes, ring_shards = zip(
        *sorted(virtual_nodes_df.select(F.xxhash64("id", "node"), "id").collect())
    )
    result = assign_shards(keys(spark, 800), 8, virtual_nodes=3, slack=0.25)
    rows = result.select(F.xxhash64("doc_id"), "shard").collect()
    shard_sizes = Counter(shard for _, shard in rows)
    skipped_shards = set()
    for key_hash, shard in rows:
        probe_order = (ring_shards * 2)[bisect_left(ring_hashes, key_hash) :]
        skipped_shards.update(probe_order[: probe_order.index(shard)])
    assert max(shard_sizes.values()) == 125
    assert skipped_shards and all(shard_sizes[shard] == 125 for shard in skipped_shards)


def test_adding_a_shard_reassigns_few_rows(spark):
    before, after = (
        collect_sorted_tuples(assign_shards(keys(spark, 40_000), num_shards))
        for num_shards in (40, 41)
    )
    assert sum(old[1] != new[1] for old, new in zip(before, after)) < 3 * 40_000 / 41


def test_handles_edge_cases_and_hot_key(spark, tmp_path):
    result = assign_shards(make_corpus(spark, EDGE_CASE_TEXTS + [(7, "copy")] * 200), 4)
    assert_balanced_and_contiguous(result, 4)
    assert_columns_preserved(result, "shard")
    write_shards(result, str(tmp_path / "shards"))
    assert pq.read_table(tmp_path / "shards" / "shard=3")["slot"].to_pylist() == list(
        range(52)
    )


def test_handles_fewer_rows_than_shards_and_empty_input(spark):
    assert_balanced_and_contiguous(assign_shards(keys(spark, 3), 40), 40)
    assert assign_shards(make_corpus(spark, []), 40).collect() == []
