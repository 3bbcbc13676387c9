from __future__ import annotations

from functools import partial
from itertools import permutations
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from lakemart.functions.checks import WrongYearError
from lakemart.session import (
    run_concurrently,
    create_scratch_folder,
    get_shared_folder,
    apply_tuning,
)
from lakemart.sources import keyed
from lakemart.sources.filesystem import FileSystem
from lakemart.sources.keyed import UpsertTable, AggregateTable
from lakemart.sources.lake import IncompleteTableError, Lake, SchemaChangeError, Table
from tests.support import data_files, plan_of, table_of, collect_sorted_tuples

YEARLY = Table("silver", "yearly", ("year",))


@pytest.fixture
def rows(spark):
    return partial(table_of, spark, "year string, text string")


@pytest.fixture
def two_years(lake, rows):
    lake.replace_years(
        rows(("2019", "old"), ("2020", "old")), YEARLY, ["2019", "2020"], "first"
    )
    return lake


def test_table_path_combines_root_namespace_layer_and_name(spark):
    assert (
        Lake(spark, "s3a://root/", "space").path(YEARLY)
        == "s3a://root/space/silver/yearly"
    )
    with pytest.raises(ValueError, match="layer"):
        Table("platinum", "yearly")


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_strings_round_trip_in_every_format(lake, rows, file_format):
    table = Table("bronze", "texts", ("year",), file_format)
    first_batch = [("2019", ' São, "x"; \\ '), ("2019", None)]
    second_batch = [("0999", "007")]
    lake.write(rows(("2000", "overwritten")), table)
    lake.write(rows(*first_batch), table)
    lake.write(rows(*second_batch), table, "append")
    assert collect_sorted_tuples(lake.read(table)) == collect_sorted_tuples(
        rows(*first_batch, *second_batch)
    )
    assert lake.read(table, "year int").dtypes == [("year", "int")]


def test_save_modes(spark, two_years, rows):
    two_years.write(rows(("2021", "new")), YEARLY, "ignore")
    with pytest.raises(AnalysisException):
        two_years.write(rows(("2021", "new")), YEARLY, "error")
    new_schema_df = table_of(spark, "year string, number int", ("2021", 1))
    with pytest.raises(SchemaChangeError):
        two_years.write(new_schema_df, YEARLY, "append")
    assert two_years.read(YEARLY).count() == 2

    two_years.write(new_schema_df, YEARLY)
    assert collect_sorted_tuples(two_years.read(YEARLY)) == [("2021", 1)]


def test_csv_write_rejects_string_equal_to_null_marker(lake, rows):
    with pytest.raises(PySparkException, match="nullValue"):
        lake.write(rows(("2019", r"\N")), Table("bronze", "texts", format="csv"))


def test_failed_overwrite_preserves_existing_rows(spark, two_years):
    files_before = data_files(two_years.path(YEARLY))
    failing_df = spark.range(100).selectExpr(
        "'2021' AS year", "if(id < 99, 'new', raise_error('lost'))"
    )
    with pytest.raises(PySparkException, match="lost"):
        two_years.write(failing_df.toDF("year", "text"), YEARLY)
    assert data_files(two_years.path(YEARLY)) == files_before
    assert collect_sorted_tuples(two_years.read_complete(YEARLY)) == [
        ("2019", "old"),
        ("2020", "old"),
    ]


@pytest.mark.parametrize("renames", [1, 2])
def test_crash_between_renames_leaves_table_readable(
    two_years, rows, monkeypatch, renames
):
    allowed_moves = iter([FileSystem.move_folder] * renames)
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(
            FileSystem, "move_folder", lambda *args: next(allowed_moves)(*args)
        )
        two_years.write(rows(("2021", "new")), YEARLY)
    assert two_years.read(YEARLY).count() == {1: 2, 2: 1}[renames]
    two_years.write(rows(("2022", "more")), YEARLY, "append")
    assert collect_sorted_tuples(two_years.read(YEARLY)) == [
        ("2021", "new"),
        ("2022", "more"),
    ]


def test_empty_table_preserves_schema(lake, rows):
    lake.replace_years(rows(), YEARLY, [])
    assert lake.read_complete(YEARLY).dtypes == rows().dtypes
    assert lake.read(YEARLY).count() == 0


def test_replace_years_leaves_other_partitions_unchanged(two_years, rows):
    other_partition = f"{two_years.path(YEARLY)}/year=2019"
    files_before = data_files(other_partition)
    for _ in range(2):
        two_years.replace_years(rows(("2020", "new")), YEARLY, ["2020"])
        assert collect_sorted_tuples(two_years.read_complete(YEARLY)) == [
            ("2019", "old"),
            ("2020", "new"),
        ]
    assert data_files(other_partition) == files_before


def test_replace_years_truncates_partition_without_input_rows(two_years, rows):
    two_years.replace_years(rows(), YEARLY, ["2020", "2021"])
    assert collect_sorted_tuples(two_years.read_complete(YEARLY)) == [("2019", "old")]


@pytest.mark.parametrize("stray", ["2019", None, "../x"])
def test_replace_years_rejects_unexpected_year_without_modifying_table(
    two_years, rows, stray
):
    files_before = data_files(two_years.base)
    with pytest.raises(WrongYearError, match="2020"):
        two_years.replace_years(rows(("2020", "new"), (stray, "new")), YEARLY, ["2020"])
    assert data_files(two_years.base) == files_before
    assert two_years.years_written_by(YEARLY, "first") == {"2019", "2020"}


def test_year_must_be_four_digits(two_years, rows):
    with pytest.raises(ValueError, match="four digits"):
        two_years.replace_years(rows(), YEARLY, ["../.."])


def test_failed_write_blocks_readers_until_retried(two_years, rows):
    failing_df = rows(("2020", "new")).withColumn(
        "text", F.raise_error("lost").cast("string")
    )
    with pytest.raises(PySparkException, match="lost"):
        two_years.replace_years(failing_df, YEARLY, ["2020"])
    with pytest.raises(IncompleteTableError, match="2020"):
        two_years.read_complete(YEARLY)

    two_years.replace_years(rows(("2020", "new")), YEARLY, ["2020"])
    assert collect_sorted_tuples(two_years.read_complete(YEARLY)) == [
        ("2019", "old"),
        ("2020", "new"),
    ]


BATCHES = [
    [("2019", 1, 1, "first"), ("2019", 1, 1, "first"), ("2020", 1, 5, "other year")],
    [("2019", 1, 3, None), ("2019", 2, 1, "only")],
]
LATEST_RECORDS = [
    ("2019", 1, 3, None),
    ("2019", 2, 1, "only"),
    ("2020", 1, 5, "other year"),
]


def upsert(lake: Lake, batch: list[tuple]) -> UpsertTable:
    table = UpsertTable(lake, YEARLY, ("year", "key"), "version")
    table.upsert(
        table_of(lake.spark, "year string, key int, version int, text string", *batch)
    )
    return table


@pytest.mark.parametrize("batches", list(permutations(BATCHES)))
def test_upserts_are_order_independent_and_idempotent(lake, batches):
    for batch in (*batches, [], batches[0]):
        table = upsert(lake, batch)
    assert collect_sorted_tuples(table.read()) == LATEST_RECORDS


def test_upsert_preserves_existing_files_and_appends_one_per_year(spark, lake):
    table = upsert(lake, BATCHES[0])
    files_before = data_files(lake.path(YEARLY))
    multi_partition_df = spark.range(0, 500, 1, 25).selectExpr(
        "'2020'", "int(id)", "9", "'late'"
    )
    table.upsert(multi_partition_df.toDF("year", "key", "version", "text"))
    files_after = data_files(lake.path(YEARLY))
    assert (
        files_before.items() < files_after.items()
        and len(files_after) == len(files_before) + 1
    )


def test_table_is_compacted_when_size_doubles(lake, monkeypatch):
    monkeypatch.setattr(keyed, "SLACK_BYTES", 0)
    for batch in BATCHES * 3:
        table = upsert(lake, batch)
    assert collect_sorted_tuples(table.read()) == LATEST_RECORDS
    assert lake.read(YEARLY).count() < 3 * 4


def test_replayed_batch_is_aggregated_exactly_once(spark, lake):
    table = AggregateTable(lake, YEARLY, ("year",), minima=("least",))
    make_batch = partial(table_of, spark, "year string, least int, total long")
    table.add(make_batch(("2019", 5, 10)), 0)
    table.add(make_batch(("2019", 7, -3)), 1)
    # Compaction drops the last batch's commit marker, simulating an interrupted write.
    table.compact()
    for _ in range(2):
        table.add(make_batch(("2019", 7, -3), ("2020", 1, 1)), 1)
    assert collect_sorted_tuples(table.totals()) == [("2019", 5, 7), ("2020", 1, 1)]


def test_totals_use_single_sort_without_hash_aggregate_and_preserve_nulls(spark, lake):
    table = AggregateTable(lake, Table("gold", "totals"), ("name",), minima=("least",))
    make_batch = partial(table_of, spark, "name string, least int, total long")
    table.add(make_batch((None, 5, 1), ("", None, None), ("a", 2, 4)), 0)
    table.add(make_batch((None, 7, 2), ("a", None, None)), 1)
    plan = plan_of(table.totals())
    assert plan.count(") Sort\n") == 1 and "Aggregate" not in plan
    assert collect_sorted_tuples(table.totals()) == [
        (None, 5, 3),
        ("", None, None),
        ("a", 2, 4),
    ]


def test_scratch_folders_are_unique_and_under_shared_folder(spark):
    first_folder = create_scratch_folder(spark)
    second_folder = create_scratch_folder(spark)
    assert first_folder != second_folder
    assert first_folder.startswith(get_shared_folder(spark))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_tuning_preserves_user_config(spark):
    session = spark.newSession()
    conf_key = "spark.sql.codegen.hugeMethodLimit"
    session.conf.set(conf_key, 9000)
    assert apply_tuning(session).conf.get(conf_key) == "9000"


def test_run_concurrently_returns_results_in_order_and_raises_first_failure(spark):
    assert run_concurrently(spark, [partial(abs, -n) for n in range(20)]) == list(
        range(20)
    )
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1, lambda: 1 / 0, lambda: 3], at_once=1)
