from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
import xxhash

from lakemart.llm import simhash
from lakemart.llm.bit_slices import find_hamming_pairs
from lakemart.llm.linking import union_components
from tests.llm.graphs import min_reachable_nodes
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_corpus,
    random_text,
)
from tests.support import table_of


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def clustered_fingerprints(count, num_clusters):
    rng = np.random.default_rng(count)
    fingerprints = rng.integers(0, 2**64, num_clusters, np.uint64)[
        rng.integers(0, num_clusters, count)
    ]
    for _ in range(4):
        fingerprints ^= rng.integers(0, 2, count, np.uint64) << rng.integers(
            0, 64, count, np.uint64
        )
    return np.unique(np.append(fingerprints, np.array([0, 1], np.uint64)))


def hamming_distances(fingerprints):
    return np.bitwise_count(fingerprints[:, None] ^ fingerprints)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 20])
@pytest.mark.parametrize("mask", [0, 0xF00F])
def test_bit_sliced_search_matches_pairwise_hamming_distances(radius, mask):
    fingerprints = np.tile(clustered_fingerprints(600, 5), 2)
    matched = np.eye(len(fingerprints), dtype=bool)
    for left, right in find_hamming_pairs(fingerprints, mask, radius):
        matched[left, right] = matched[right, left] = True
    within_radius = hamming_distances(fingerprints) <= radius
    assert not (matched & ~within_radius).any()
    assert matched[within_radius & (hamming_distances(fingerprints & mask) == 0)].all()


def test_union_components_merges_long_chain():
    chain = np.random.default_rng(1).permutation(500)
    roots = np.arange(501)
    union_components(roots, chain[1:], chain[:-1])
    assert roots.tolist() == [0] * 500 + [500]


@pytest.mark.parametrize(("tile_rows", "rows_per_key"), [(8, 1024), (1000, 0)])
def test_tiling_and_wider_masks_preserve_connected_components(
    spark, monkeypatch, tile_rows, rows_per_key
):
    monkeypatch.setattr(simhash, "_ROWS_PER_KEY", rows_per_key)
    fingerprints = clustered_fingerprints(200, 6)
    nodes_df = table_of(
        spark, "node long, fingerprint long", *enumerate(fingerprints.view(np.int64))
    )
    adjacency = np.eye(len(fingerprints), dtype=bool)
    for left, right in simhash.find_fingerprint_links(nodes_df, 3, tile_rows).collect():
        adjacency[left, right] = adjacency[right, left] = True
    assert min_reachable_nodes(adjacency) == min_reachable_nodes(
        hamming_distances(fingerprints) <= 3
    )


def test_clusters_match_brute_force(spark):
    texts = [
        (n, f"{random_text(n % 8, 300)} {random_text((n, 'edit'), n // 8)}")
        for n in range(120)
    ]
    texts += [
        (200, "Two  WORDS"),
        (201, "two\nwords"),
        (202, "É"),
        (203, "é"),
        *EDGE_CASE_TEXTS,
    ]
    rows_with_id = sorted(
        (row for row in texts if row[0] is not None), key=lambda row: row[0]
    )
    fingerprints = np.array(
        [reference_simhash(text) for _, text in rows_with_id], np.uint64
    )
    roots = min_reachable_nodes(hamming_distances(fingerprints) <= 3)
    expected = [
        (row[0], int(f), rows_with_id[root][0])
        for row, f, root in zip(rows_with_id, fingerprints, roots)
    ]
    expected += [
        (None, reference_simhash(text), None)
        for doc_id, text in texts
        if doc_id is None
    ]
    actual = simhash.cluster_by_simhash(make_corpus(spark, texts)).collect()
    assert Counter(
        (r.doc_id, r.fingerprint % 2**64, r.component_id) for r in actual
    ) == Counter(expected)
    assert all(row.kept == (row.doc_id == row.component_id) for row in actual)
    assert len(set(roots)) < len(set(fingerprints))


def test_keeps_one_document_id_per_cluster(spark):
    duplicates = [(n, random_text("hot", 40)) for n in range(300)]
    result = simhash.drop_near_duplicates(
        make_corpus(spark, duplicates + EDGE_CASE_TEXTS)
    ).cache()
    id_counts = Counter(row.doc_id for row in result.select("doc_id").collect())
    assert id_counts == {0: 1, -(2**62): 1, 9001: 1, 9004: 2, None: 2, 2**62 + 1: 1}
    assert_columns_preserved(result)


def test_empty_table(spark):
    assert simhash.drop_near_duplicates(make_corpus(spark, [])).collect() == []
