"""End-to-end tests for the query entry points on a sample corpus."""

from __future__ import annotations

import duckdb
import pytest

from lakemart.definitions import get_sql_definition
from lakemart.llm import queries
from tests.support import assert_same_rows, data_folder, sample


@pytest.mark.parametrize(
    "query", [queries.line_dedup, queries.substring_dedup, queries.warc_archive]
)
def test_query_matches_sql_definition(spark, sample_folder, query):
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.register(table, sample(table, "sf0.01"))
        expected = (
            connection.sql(get_sql_definition(query)).to_arrow_table().to_pylist()
        )
    assert_same_rows(query(spark, sample_folder), expected)


@pytest.mark.parametrize(
    "query",
    [
        queries.source_mixing,
        queries.ring_sharding,
        queries.simhash_near_dedup,
        queries.best_fit_packing,
    ],
)
def test_query_preserves_all_document_ids(spark, query):
    doc_ids = query(spark, data_folder("sf0.001")).toArrow()["doc_id"]
    assert set(doc_ids.to_pylist()) == set(sample("documents")["doc_id"].to_pylist())


def test_toxicity_precision_and_recall_on_held_out_documents(spark):
    scores = queries.toxicity_scores(spark, data_folder("sf0.1")).toPandas()
    held_out_pdf = scores[scores.held_out].merge(sample("labels", "sf0.1").to_pandas())
    true_positives = (held_out_pdf.predicted & held_out_pdf.toxic).sum()
    assert scores.score.between(0, 1).all()
    assert (
        true_positives >= 0.97 * held_out_pdf.predicted.sum()
        and true_positives >= 0.88 * held_out_pdf.toxic.sum()
    )
