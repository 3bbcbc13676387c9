"""Test that corpus operators return the same rows after lost shuffle output is recomputed."""

from __future__ import annotations

import pytest

from lakemart.llm import queries
from tests.losses import assert_recovers_from_shuffle_loss
from tests.support import data_folder


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write the sample corpus as three files per table so that only part of a shuffle is lost."""
    output_dir = tmp_path_factory.mktemp("split")
    for table in ("documents", "embeddings", "labels", "pages"):
        df = spark.read.parquet(f"{data_folder('sf0.001')}/{table}.parquet")
        df.repartition(3).write.parquet(f"{output_dir}/{table}.parquet")
    return str(output_dir)


@pytest.mark.parametrize(
    "query",
    [
        queries.embedding_near_dedup,
        queries.source_mixing,
        queries.substring_dedup,
        queries.ring_sharding,
        queries.warc_archive,
        queries.simhash_near_dedup,
        queries.line_dedup,
        queries.toxicity_scores,
        queries.best_fit_packing,
    ],
)
def test_query_recovers_from_shuffle_loss(spark, folder, query):
    assert_recovers_from_shuffle_loss(spark, lambda: query(spark, folder))
