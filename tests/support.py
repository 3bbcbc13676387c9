"""Helpers for comparing query results and building small test tables."""

from __future__ import annotations

import io
import json
import math
import os
import tempfile
from collections.abc import Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager, redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession

from lakemart.definitions import prepend_shared_ctes
from lakemart.layouts import PRESENCE
from lakemart.session import build_session, create_literal_table

TABLES = (
    "exam_candidates",
    "exam_candidates_old",
    "exam_items",
    "school_census",
    "code_labels",
    "raw_lines",
    "landing_files",
    "linking_answers",
)
DEFAULT_LANDED_AT = datetime(2022, 3, 1)

_EVENT_LOG_DIR = tempfile.TemporaryDirectory(prefix="lakemart-events-")
_PLAN_EVENTS = (
    "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
)


def start_session() -> SparkSession:
    spark = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": _EVENT_LOG_DIR.name,
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
            "spark.eventLog.excludedPatterns": ",".join(_PLAN_EVENTS),
        }
    )
    spark.sparkContext.setLogLevel("OFF")
    return spark


def data_folder(scale: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in the folder."""
    connection = duckdb.connect()
    for table in TABLES:
        path = Path(folder, f"{table}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
    return connection


def query_duckdb(folder: str, sql: str) -> list[dict]:
    """Run a SQL query in DuckDB. The query may reference the shared CTEs."""
    with connect_duckdb(folder) as connection:
        return connection.sql(prepend_shared_ctes(sql)).to_arrow_table().to_pylist()


def collect_dicts(result: DataFrame | Iterable[Mapping]) -> list[dict]:
    return (
        result.toArrow().to_pylist() if isinstance(result, DataFrame) else list(result)
    )


def collect_sorted_tuples(result: DataFrame) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with nulls first."""
    return sorted(map(tuple, result.collect()), key=_value_sort_key)


def assert_same_rows(
    actual, expected, in_order: bool = False, tolerance: float = 2e-9
) -> None:
    """Assert that column names and rows match, with a float tolerance for summation order."""
    actual = collect_dicts(actual)
    expected = collect_dicts(expected)
    if not in_order:
        actual.sort(key=_row_sort_key)
        expected.sort(key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(expected_row)
        for column, value in expected_row.items():
            assert _is_close(
                actual_row[column], value, tolerance
            ), f"{column}: {actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected and type(actual) is type(expected)


def _row_sort_key(row: Mapping):
    non_floats = [value for value in row.values() if not isinstance(value, float)]
    return _value_sort_key(non_floats), _value_sort_key(
        [round(v, 5) for v in row.values() if isinstance(v, float)]
    )


def _value_sort_key(value):
    if isinstance(value, Mapping):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return "list", [_value_sort_key(element) for element in value]
    return ("", 0) if value is None else (type(value).__name__, value)


def sample(table: str, scale: str = "sf0.001") -> pa.Table:
    return pq.read_table(f"{data_folder(scale)}/{table}.parquet")


def write_tables(
    folder: Path, base_scale: str | None = None, **rows: list[dict]
) -> str:
    """Write all tables to `folder`, appending `rows` to the sample data at `base_scale`.

    Without `base_scale`, tables contain only the given rows, except for `code_labels`,
    which always includes the sample data.
    """
    folder.mkdir(parents=True, exist_ok=True)
    for table in TABLES:
        base_rows = sample(table, base_scale or "sf0.001")
        extra_rows = pa.Table.from_pylist(rows.get(table, []), base_rows.schema)
        parts = (
            [base_rows, extra_rows]
            if base_scale or table == "code_labels"
            else [extra_rows]
        )
        pq.write_table(pa.concat_tables(parts), folder / f"{table}.parquet")
    return str(folder)


def table_of(spark: SparkSession, schema: str, *rows: tuple) -> DataFrame:
    return create_literal_table(spark, rows, schema)


def evaluate(
    spark: SparkSession, expression: Column, schema: str, rows: Iterable[tuple]
) -> list:
    """Evaluate an expression with generated code in a Spark task, preserving input row order."""
    indexed_df = create_literal_table(
        spark, [(n, *row) for n, row in enumerate(rows)], f"n int, {schema}"
    )
    return [
        value
        for _, value in sorted(
            indexed_df.repartition(1).select("n", expression).collect()
        )
    ]


def plan_of(result: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        result.explain("formatted")
    return buffer.getvalue()


def track_records_read(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Yield a list that is populated on exit with the number of records each task read from files."""
    return _track_task_metric(spark, "Input Metrics", "Records Read")


def track_bytes_read(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Like `track_records_read`, but track bytes read from files and cached data."""
    return _track_task_metric(spark, "Input Metrics", "Bytes Read")


def track_bytes_shuffled(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Like `track_records_read`, but track shuffle bytes written."""
    return _track_task_metric(spark, "Shuffle Write Metrics", "Shuffle Bytes Written")


@contextmanager
def _track_task_metric(
    spark: SparkSession, metric_group: str, metric_name: str
) -> Iterator[list[int]]:
    def flush_event_log() -> Path:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return next(
            Path(_EVENT_LOG_DIR.name).glob(f"{spark.sparkContext.applicationId}*")
        )

    metric_values = []
    start_offset = flush_event_log().stat().st_size
    yield metric_values
    with flush_event_log().open("rb") as log:
        log.seek(start_offset)
        task_metrics = (
            event["Task Metrics"]
            for event in map(json.loads, log)
            if "Task Metrics" in event
        )
        metric_values += (
            metrics[metric_group][metric_name] for metrics in task_metrics
        )


def data_files(folder: str) -> dict[str, bytes]:
    """Return the contents of every Parquet file under `folder`, keyed by path."""
    return {str(path): path.read_bytes() for path in Path(folder).rglob("*.parquet")}


def make_candidate(registration_id: object, year: object = "2019", **fields) -> dict:
    """Build an exam record that is eligible for the fact table unless overridden by `fields`."""
    return {
        "nu_inscricao": str(registration_id),
        "nu_ano": str(year),
        "no_municipio_esc": "Vila Nova",
        "sg_uf_esc": "XA",
        **dict.fromkeys(PRESENCE, "1"),
        "landed_at": DEFAULT_LANDED_AT,
        **fields,
    }


def make_school(school_code: object, year: object = "2019", **fields) -> dict:
    """Build a census record with the same default city as `make_candidate`."""
    return {
        "co_entidade": str(school_code),
        "nu_ano_censo": str(year),
        "no_municipio": "Vila Nova",
        "sg_uf": "XA",
        "landed_at": DEFAULT_LANDED_AT,
        **fields,
    }


def make_file_lines(file_name: str, *lines: str) -> list[dict]:
    """Build the `raw_lines` rows for a file containing the given lines."""
    return [
        {
            "file_name": file_name,
            "line_no": line_no,
            "line_bytes": line.encode("latin-1"),
        }
        for line_no, line in enumerate(lines, start=1)
    ]
