"""Test that every query with a SQL definition matches it, including on edge-case rows."""

from __future__ import annotations

import pytest

from lakemart.definitions import get_sql_definition
from lakemart.registry import all_queries
from tests.support import query_duckdb, assert_same_rows, write_tables

QUERIES = all_queries()
QUERIES_WITH_DEFINITIONS = [
    name for name, query in QUERIES.items() if get_sql_definition(query)
]
SORTED_QUERIES = {
    "report_computers_mean",
    "report_income_median",
    "report_internet_median",
    "report_phones_median",
    "report_template",
}


@pytest.mark.parametrize("name", QUERIES_WITH_DEFINITIONS)
def test_query_matches_sql_definition(spark, odd_folder, name):
    query = QUERIES[name]
    expected = query_duckdb(odd_folder, get_sql_definition(query))
    assert expected
    assert_same_rows(
        query(spark, odd_folder), expected, in_order=name in SORTED_QUERIES
    )


@pytest.mark.parametrize(
    "name",
    [
        "bronze_ingest_files",
        "candidate_erasure",
        "city_adjusted_scores",
        "city_alias_groups",
        "frequent_answer_sets",
        "item_difficulty_fit",
        "item_group_bias",
        "item_year_linking",
        "lake_from_raw_files",
        "lake_full_refresh",
        "report_template",
    ],
)
def test_query_handles_empty_input(spark, tmp_path, name):
    folder = write_tables(tmp_path)
    sql = get_sql_definition(QUERIES[name])
    assert_same_rows(
        QUERIES[name](spark, folder), query_duckdb(folder, sql) if sql else []
    )


def test_every_query_has_a_docstring():
    assert all(query.__doc__ for query in QUERIES.values())
