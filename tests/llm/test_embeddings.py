from __future__ import annotations

import numpy as np
import pytest

from lakemart.llm import embeddings as audits
from lakemart.llm import vector_graph, vector_shards
from lakemart.llm.embeddings import LowRecallError, cluster_by_embedding
from lakemart.llm.vector_links import GraphIndexConfig
from tests.llm.graphs import min_reachable_nodes
from tests.llm.samples import with_conflicting_columns
from tests.support import table_of, collect_sorted_tuples


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(vectors, cosine, rng):
    noise = rng.normal(size=vectors.shape)
    orthogonal = unit(noise - (noise * vectors).sum(axis=-1, keepdims=True) * vectors)
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def make_synthetic_vectors():
    """Build pairs just above and below the threshold, chains, duplicates, and tight and loose clusters."""
    rng = np.random.default_rng(3)
    base = unit(rng.normal(size=(500, 32)))
    above_threshold = make_vectors_at_cosine(base[:100], 0.900001, rng)
    return np.vstack(
        [
            base,
            above_threshold,
            make_vectors_at_cosine(above_threshold[:30], 0.92, rng),
            make_vectors_at_cosine(base[100:150], 0.899999, rng),
            np.tile(base[:2], (40, 1)),
            make_vectors_at_cosine(np.tile(base[200], (300, 1)), 0.995, rng),
            make_vectors_at_cosine(np.tile(base[200], (20, 1)), 0.905, rng),
            make_vectors_at_cosine(np.tile(base[201], (200, 1)), 0.95, rng),
        ]
    )


def embeddings(spark, rows):
    return with_conflicting_columns(
        table_of(spark, "vec_id long, embedding array<double>", *rows)
    )


@pytest.mark.parametrize(("shard_rows", "max_children"), [(1024, 512), (80, 12)])
def test_links_have_no_false_positives_and_high_recall(
    spark, monkeypatch, shard_rows, max_children
):
    monkeypatch.setattr(vector_shards, "MAX_CHILDREN", max_children)
    vectors = make_synthetic_vectors()
    adjacency = vectors @ vectors.T >= 0.9
    result_df = cluster_by_embedding(
        embeddings(spark, enumerate(vectors)), index=GraphIndexConfig(4, shard_rows)
    )
    ids, link_counts, components, is_kept, recall = map(
        np.array, zip(*collect_sorted_tuples(result_df))
    )
    true_link_counts = adjacency.sum(axis=1) - 1
    true_components = np.array(min_reachable_nodes(adjacency))
    assert ids.tolist() == list(range(len(vectors)))
    assert (
        link_counts <= true_link_counts
    ).all() and link_counts.sum() >= 0.99 * true_link_counts.sum()
    assert (true_components[components] == true_components).all()
    assert (components == true_components).mean() >= 0.99
    assert (is_kept == (ids == components)).all() and recall[0] >= 0.95


def test_audit_rejects_low_recall_index(spark):
    low_recall_config = GraphIndexConfig(overlap=1, shard_rows=8, degree=2, beam=1)
    with pytest.raises(LowRecallError):
        cluster_by_embedding(
            embeddings(spark, enumerate(make_synthetic_vectors()[:630])),
            index=low_recall_config,
            retries=0,
        )


def test_similar_pairs_share_a_shard_after_multilevel_partitioning(spark, monkeypatch):
    monkeypatch.setattr(vector_shards, "MAX_CHILDREN", 64)
    rng = np.random.default_rng(5)
    base = unit(rng.normal(size=(10_000, 64)))
    rows = enumerate(
        np.vstack([base, make_vectors_at_cosine(base[:500], 0.900001, rng)])
    )
    nodes_df = table_of(spark, "node long, vector array<double>", *rows)
    sharded_df = vector_shards.assign_overlapping_shards(nodes_df, 4, 128, 0.9)
    shards_by_node = dict(sharded_df.select("node", "homes.shard").collect())
    colocated_count = sum(
        bool(set(shards_by_node[n]) & set(shards_by_node[len(base) + n]))
        for n in range(500)
    )
    assert colocated_count >= 0.98 * 500


def test_audit_sample_scales_with_table_size(spark, monkeypatch):
    monkeypatch.setattr(audits, "_AUDITED_AT_ONCE", 50)
    base = np.random.default_rng(5).normal(size=(3000, 64))
    nodes_df = table_of(
        spark, "node long, vector array<double>", *enumerate([*base, *2 * base])
    )
    ground_truth_df, is_conclusive = audits._sample_ground_truth(
        nodes_df, 0.9, audit_rows=1
    )
    sampled_nodes, true_link_counts, _ = zip(*ground_truth_df.collect())
    assert (
        is_conclusive
        and 90 < len(set(sampled_nodes)) == len(sampled_nodes) < 150
        and set(true_link_counts) == {1}
    )


def test_large_cluster_does_not_mask_missed_pairs(spark):
    true_counts = [(n, 999, False) for n in range(1000)] + [
        (-n, 1, True) for n in range(1, 5)
    ]
    found_counts = [(n, 999) for n in range(1000)] + [(-1, 1)]
    ground_truth_df = table_of(spark, "node long, due long, few boolean", *true_counts)
    assert (
        audits._estimate_recall(
            table_of(spark, "node long, partners long", *found_counts), ground_truth_df
        )
        == 0.25
    )


def test_recall_is_null_when_sample_has_too_few_links(spark):
    vectors = np.random.default_rng(5).normal(size=(300, 32))
    result_df = cluster_by_embedding(
        embeddings(spark, enumerate(vectors)), audit_rows=5
    )
    assert {row.recall for row in result_df.collect()} == {None}


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        None,
        [],
        [0.0, 0.0],
        [0.0, -0.0],
        [1.0, None],
        [1.0, None],
    ]
    invalid_vectors += [[1.0, float("nan")], [float("inf"), 0.0], [float("inf"), 0.0]]
    rows = [
        *enumerate(invalid_vectors),
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1.0, 0.0]),
        (22, [1e300, 1e299]),
        (-(2**62), [1e-320, 0.0]),
        (23, [-1.0, 0.0]),
        (24, [1.0, 0.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    actual = {
        row[0]: row[1:3]
        for row in cluster_by_embedding(embeddings(spark, rows)).collect()
    }
    singletons = {n: (0, n) for n in (*range(len(invalid_vectors)), 23, 24)}
    assert actual == singletons | dict.fromkeys((20, 21, 22, -(2**62)), (3, -(2**62)))


def test_robust_prune_drops_edge_occluded_by_closer_neighbour():
    angles = np.radians([0, 10, 12, -40])
    vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    neighbours = vector_graph.robust_prune(
        vectors, np.array([0]), np.array([[3, 2, 1]]), degree=3
    )
    assert neighbours.tolist() == [[1, 3, vector_graph.NO_EDGE]]


def test_empty_table(spark):
    assert cluster_by_embedding(embeddings(spark, [])).collect() == []
