from __future__ import annotations

import pytest

from lakemart.registry import all_queries
from lakemart.sources.lake import Lake
from lakemart.sources.tables import DeliveredTables
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import (
    data_folder,
    start_session,
    collect_sorted_tuples,
    write_tables,
)


@pytest.fixture(scope="session")
def spark():
    return start_session()


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"), "education")


@pytest.fixture
def result(spark, tmp_path_factory):
    """A helper that runs a query on only the given input rows and returns its sorted output."""

    def run_query(name, **rows_by_table):
        folder = write_tables(tmp_path_factory.mktemp(name), **rows_by_table)
        return collect_sorted_tuples(all_queries()[name](spark, folder))

    return run_query


@pytest.fixture(scope="session")
def small(spark):
    """The smallest sample dataset."""
    return DeliveredTables(spark, data_folder("sf0.001"))


@pytest.fixture(scope="session")
def sample_folder():
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    """A folder containing the sample dataset plus all edge-case rows."""
    return write_tables(tmp_path_factory.mktemp("odd"), "sf0.01", **EDGE_CASE_ROWS)
