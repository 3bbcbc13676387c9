"""Table statistics, stored in a sidecar file and valid until the table's files change."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from lakemart.sources.lake import Lake, Table

# Maps each column name to its statistics. Values must be JSON-serializable.
Statistics = Mapping[str, Mapping[str, object]]


def save_statistics(
    lake: Lake, table: Table, compute_stats: Callable[[DataFrame], Statistics]
) -> None:
    """Compute statistics on the table's current data and write them to its folder."""
    sidecar = {
        "usage": _storage_usage(lake, table),
        "columns": compute_stats(lake.read(table)),
    }
    lake.files.write_text(_statistics_path(lake, table), json.dumps(sidecar))


def read_with_statistics(lake: Lake, table: Table) -> DataFrame:
    """Read a complete table and attach its statistics as column metadata.

    Statistics are ignored if the file count or total size has changed since they were saved.
    """
    df = lake.read_complete(table)
    sidecar_json = lake.files.read_text(_statistics_path(lake, table))
    if sidecar_json and (sidecar := json.loads(sidecar_json))[
        "usage"
    ] == _storage_usage(lake, table):
        for column, statistics in sidecar["columns"].items():
            df = df.withMetadata(column, statistics)
    return df


def _statistics_path(lake: Lake, table: Table) -> str:
    return f"{lake.path(table)}/_statistics.json"


def _storage_usage(lake: Lake, table: Table) -> list[int]:
    """Return the table's file count and total bytes, excluding the statistics file."""
    (file_count, size), stats_path = lake.files.usage(
        lake.path(table)
    ), _statistics_path(lake, table)
    return (
        [file_count - 1, size - lake.files.size(stats_path)]
        if lake.files.exists(stats_path)
        else [file_count, size]
    )
