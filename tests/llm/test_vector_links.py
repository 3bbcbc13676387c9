from __future__ import annotations

import numpy as np

from lakemart.llm import vector_links
from tests.support import table_of


def test_pair_missed_in_lowest_shard_is_linked_and_counted_once(spark, monkeypatch):
    original_search = vector_links._search

    def search_excluding_lowest_shard(rows, threshold, beam):
        filtered_rows = rows.filter(
            [row["shard"] != min(row["shards"]) for row in rows.to_pylist()]
        )
        return original_search(
            filtered_rows if len(filtered_rows) else rows[:1], threshold, beam
        )

    monkeypatch.setattr(vector_links, "_search", search_excluding_lowest_shard)
    base_vectors = np.random.default_rng(5).normal(size=(50, 32))
    rows = [
        (node, vector, 1)
        for node, vector in enumerate([*base_vectors, *2 * base_vectors])
    ]
    nodes_df = table_of(spark, "node long, vector array<double>, copies long", *rows)
    link_stats = vector_links.find_links(
        nodes_df, 0.9, vector_links.GraphIndexConfig()
    ).toPandas()
    assert link_stats.groupby("node").links.sum().to_dict() == dict.fromkeys(
        range(100), 1
    )
    assert (link_stats.leader == link_stats.node % 50).all()
