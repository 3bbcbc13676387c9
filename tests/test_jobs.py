"""Tests for the stored output of lake jobs after reruns, interruptions and incremental loads."""

from __future__ import annotations

from pathlib import Path
from random import Random

import pytest
from pyspark.errors import AnalysisException, PySparkException

from lakemart.layouts import NEW_EXAM
from lakemart.operators import joins
from lakemart.plans import (
    catalog,
    current,
    database,
    erasure,
    gold,
    refresh,
    reload,
    silver,
)
from lakemart.plans.queries import gold_database_publish, lake_storage_report
from lakemart.reports import star
from lakemart.sources.lake import IncompleteTableError, Lake
from lakemart.sources.tables import DeliveredTables
from tests.odd_rows import exam_line, item
from tests.support import (
    assert_same_rows,
    track_bytes_shuffled,
    make_candidate,
    data_files,
    make_file_lines,
    track_records_read,
    make_school,
    table_of,
    collect_sorted_tuples,
    write_tables,
)

YEARS = ["2016", "2019"]
TABLES = (*silver.TABLES, *gold.TABLES)


@pytest.fixture(scope="module")
def unbroken(spark, small, tmp_path_factory):
    lake = Lake(spark, str(tmp_path_factory.mktemp("unbroken")))
    refresh.refresh(lake, small, YEARS)
    return lake


def test_resumed_refresh_skips_completed_steps_and_matches_uninterrupted_run(
    lake, small, unbroken, monkeypatch
):
    original_adopt_year = Lake.adopt_year

    def fail_after_partial_write(self, stage, table, year, run_id):
        if (table, year) != (silver.EXAM, YEARS[-1]):
            return original_adopt_year(self, stage, table, year, run_id)
        df = self.read_year(stage, year)
        self.overwrite_partitions(df.limit(5), table)
        self.replace_years(
            df.where("assert_true(nu_inscricao = '') IS NULL"), table, [year]
        )

    with monkeypatch.context() as patch, pytest.raises(PySparkException):
        patch.setattr(Lake, "adopt_year", fail_after_partial_write)
        refresh.refresh(lake, small, YEARS, "run")
    with pytest.raises(IncompleteTableError):
        gold.build_star(lake, small.labels)
    assert not Path(lake.base, "gold").exists()

    census_files = data_files(lake.path(silver.CENSUS))
    refresh.refresh(lake, small, YEARS, "run")
    assert data_files(lake.path(silver.CENSUS)) == census_files
    for table in TABLES:
        assert_same_rows(lake.read_complete(table), unbroken.read(table))


def test_repeated_refresh_does_not_duplicate_rows(small, unbroken):
    counts_before = collect_sorted_tuples(refresh.row_counts(unbroken))
    refresh.refresh(unbroken, small, YEARS)
    assert collect_sorted_tuples(refresh.row_counts(unbroken)) == counts_before


def test_refresh_reads_same_record_count_for_six_years_as_for_two(spark, small):
    def count_records_read(years):
        with track_records_read(spark) as counts, pytest.MonkeyPatch.context() as patch:
            patch.setattr(gold, "build", lambda lake, labels: None)
            refresh.refresh(Lake.scratch(spark), small, years)
        return sum(counts)

    # The census is read twice, once for the few columns whose maxima replace a sentinel value.
    expected = small.exam().count() + 2 * small.census().count() + small.items().count()
    assert (
        small.labels
        and count_records_read(small.years()) == count_records_read(YEARS) == expected
    )


def test_rebuild_from_cache_does_not_rescan_or_shuffle(spark, small, unbroken):
    def snapshot_gold_tables():
        dfs = map(unbroken.read, gold.TABLES)
        return [(collect_sorted_tuples(df), len(df.inputFiles())) for df in dfs]

    snapshot_before = snapshot_gold_tables()
    conf_before = spark.conf.getAll
    with gold.reusing_rows(unbroken, small.labels):
        gold.build(unbroken, small.labels)
        with track_records_read(spark) as records_read, track_bytes_shuffled(
            spark
        ) as shuffle_bytes:
            gold.build_star(unbroken, small.labels)
            gold.build_city_years(unbroken, small.labels)
        gold.compute_star_statistics(unbroken)

    # Spark counts a batch of cached rows as one record.
    assert max(records_read) == 1 and sum(shuffle_bytes) == 0
    assert (
        snapshot_gold_tables() == snapshot_before and spark.conf.getAll == conf_before
    )


def test_cache_preserves_nulls_and_duplicates_and_is_unpersisted_on_exit(
    spark, lake, tmp_path
):
    exam = [make_candidate(1)] * 2 + [
        make_candidate(2, no_municipio_esc=""),
        make_candidate(3, sg_uf_esc=None),
    ]
    census = [make_school(1)] * 2 + [make_school(2, no_municipio=None, sg_uf=None)]
    folder = write_tables(tmp_path / "odd", exam_candidates=exam, school_census=census)
    source = DeliveredTables(spark, folder)
    refresh.refresh(lake, source, ["2019"])
    rows_before = [collect_sorted_tuples(lake.read(table)) for table in gold.TABLES]

    with pytest.raises(InterruptedError), gold.reusing_rows(lake, source.labels):
        for _ in range(2):
            gold.build(lake, source.labels)
        raise InterruptedError

    assert [
        collect_sorted_tuples(lake.read(table)) for table in gold.TABLES
    ] == rows_before
    assert list(map(len, rows_before)) == [3, 1, 1, 2]
    for df in gold.build_star_tables(lake.read(silver.EXAM), source.labels).values():
        assert not df.storageLevel.useDisk


def test_report_does_not_use_stale_views_from_another_lake(
    spark, lake, small, unbroken
):
    gold.register_views(unbroken)
    gold.register_views(lake)
    with pytest.raises(AnalysisException, match="TABLE_OR_VIEW_NOT_FOUND"):
        star.answer_report(spark, star.INCOME, small.labels)


def test_report_with_salted_joins_matches_broadcast_joins(spark, unbroken, monkeypatch):
    gold.register_views(unbroken)
    broadcast_rows = collect_sorted_tuples(
        star.score_report(spark, "q002", "tipo_escola")
    )
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_ROWS", 1)
    assert joins.hot_key_hashes(
        unbroken.read(gold.FACT), [gold.PROFILE_DIMENSION.id_column]
    )
    assert (
        collect_sorted_tuples(star.score_report(spark, "q002", "tipo_escola"))
        == broadcast_rows
    )


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_reports_skip_eager_scans_when_star_statistics_exist(
    spark, lake, small, monkeypatch, broadcast_bytes
):
    def run_reports():
        gold.register_views(lake)
        with track_records_read(spark) as eager_reads:
            income_df = star.answer_report(spark, star.INCOME, small.labels)
            scores_df = star.score_report(spark, "q002", "tipo_escola")
        return (
            sum(eager_reads),
            collect_sorted_tuples(income_df),
            collect_sorted_tuples(scores_df),
        )

    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(joins, "HOT_ROWS", 1)
    gold.write_star(lake, silver.build_table_rows(silver.EXAM, small), small.labels)
    records_scanned, *expected = run_reports()
    gold.compute_star_statistics(lake)
    assert records_scanned > 0 and run_reports() == (0, *expected)

    households_df = spark.table(gold.view_name(gold.HOUSEHOLDS))
    column_stats = [field.metadata for field in households_df.schema]
    assert sum(stats["bytes"] for stats in column_stats) == joins.estimate_table_bytes(
        households_df
    )
    assert column_stats[0]["rows"] == households_df.count()

    lake.write(households_df.limit(1), gold.HOUSEHOLDS, "append")
    assert run_reports()[0] > 0


def test_published_tables_match_last_successfully_published_lake(
    spark, lake, small, unbroken
):
    statistics = gold_database_publish(spark, small.folder, "exams").collect()
    assert len(statistics) == 60
    tables = {
        name: spark.table(name).toPandas() for name in {row[0] for row in statistics}
    }
    for name, column, _, *counts in statistics:
        values = tables[name][column]
        max_frequency = max(values.value_counts(), default=0)
        assert counts == [
            len(values),
            values.isna().sum(),
            values.nunique(),
            max_frequency,
        ]

    names = database.publish(unbroken, "exams")
    with pytest.raises(IncompleteTableError, match="enem-fact"):
        database.publish(lake, "exams")
    for table, name in zip(gold.TABLES, names):
        assert_same_rows(
            spark.table(name).select(unbroken.schema(table).names), unbroken.read(table)
        )


def test_erasure_matches_rebuild_without_erased_candidates(
    spark, lake, small, tmp_path
):
    retained = [make_candidate(1), make_candidate(2, 2020)]
    erased = [
        make_candidate(2),
        make_candidate(2),
        make_candidate(2, q006="Q", tp_sexo="F"),
        make_candidate(3, 2021),
    ]
    expected_lake = Lake.scratch(spark)
    for target, name, records in (
        (lake, "all", retained + erased),
        (expected_lake, "rest", retained),
    ):
        source = DeliveredTables(
            spark, write_tables(tmp_path / name, exam_candidates=records)
        )
        silver.load(target, silver.EXAM, source)
        gold.build_star(target, small.labels)
    gold.build_star(lake, small.labels)
    unaffected_files = data_files(f"{lake.path(silver.EXAM)}/ano_prova=2020")

    erasure_keys = [
        ("2019", "2"),
        ("2019", "2"),
        ("2021", "3"),
        ("2020", "unknown"),
        (None, "1"),
    ]
    for _ in range(2):
        requests_df = table_of(
            spark, "nu_ano string, nu_inscricao string", *erasure_keys
        )
        erasure.erase_candidates(lake, requests_df, small.labels)

    assert unaffected_files.items() < data_files(lake.base).items()
    for table in (silver.EXAM, *gold.EXAM_TABLES):
        assert_same_rows(lake.read_complete(table), expected_lake.read(table))
    spare_paths = list(Path(lake.base, "transient").glob("*-spare"))
    assert sorted(spark.read.parquet(str(path)).count() for path in spare_paths) == [
        1,
        1,
        2,
    ]


def test_erasure_shuffles_keys_but_not_whole_records(spark, lake, small, tmp_path):
    # Synthetic city names, long and random so that they dominate the record size.
    rng = Random(1)
    records = [
        make_candidate(n, no_municipio_prova=rng.randbytes(1000).hex())
        for n in range(500)
    ]
    source = DeliveredTables(
        spark, write_tables(tmp_path / "all", exam_candidates=records)
    )
    silver.load(lake, silver.EXAM, source)
    gold.build_star(lake, small.labels)

    requests_df = source.exam().where("int(nu_inscricao) % 7 = 0")
    with track_bytes_shuffled(spark) as shuffle_bytes:
        erasure.erase_candidates(lake, requests_df, small.labels)

    assert sum(shuffle_bytes) < 200 * len(records)
    remaining_ids = collect_sorted_tuples(
        lake.read(silver.EXAM).selectExpr("int(nu_inscricao)")
    )
    assert remaining_ids == [(n,) for n in range(500) if n % 7]


def test_storage_query_lists_all_seven_tables(spark, small):
    report = lake_storage_report(spark, small.folder).collect()
    assert {(row.layer, row.table_name) for row in report} == {
        (t.layer, t.name) for t in TABLES
    }
    assert report[0].size_bytes > report[-1].size_bytes > 0


def test_storage_report_counts_data_files_only(unbroken):
    report = catalog.storage_report(unbroken).collect()
    sizes = {
        t.name: sum(map(len, data_files(unbroken.path(t)).values())) for t in TABLES
    }
    assert {row.table_name: row.size_bytes for row in report} == sizes
    assert [row.size_gb * 1024**3 for row in report] == sorted(
        sizes.values(), reverse=True
    )


def test_add_year_is_idempotent_and_matches_full_rebuild(lake, small, unbroken):
    first_year, second_year = YEARS
    silver.load(lake, silver.EXAM, small, [first_year])
    gold.build_star(lake, small.labels)
    files_before = data_files(f"{lake.base}/gold")

    silver.load(lake, silver.EXAM, small, [second_year])
    for _ in range(2):
        gold.add_year(lake, small.labels, second_year)

    assert files_before.items() <= data_files(f"{lake.base}/gold").items()
    for table in gold.EXAM_TABLES:
        assert_same_rows(lake.read_complete(table), unbroken.read(table))


def test_reload_replaces_truncates_rejects_or_keeps_each_year(
    spark, lake, small, tmp_path
):
    # Synthetic redelivered files; the 2018 file contains a 2017 record.
    record = exam_line(NEW_EXAM, nu_inscricao=1, nu_ano=2017, nu_nota_ch=2.5)
    raw_lines = [
        *make_file_lines("enem_2017.csv", "HEAD", record, record),
        *make_file_lines("enem_2018.csv", "HEAD", record),
        *make_file_lines("enem_2019.csv", "HEAD"),
    ]
    lines_df = DeliveredTables(
        spark, write_tables(tmp_path / "again", raw_lines=raw_lines)
    ).lines()
    silver.load(lake, silver.EXAM, small, ["2017", "2018", "2019", "2020"])
    unaffected_partitions = [
        f"{lake.path(silver.EXAM)}/ano_prova={year}" for year in (2018, 2020)
    ]
    files_before = list(map(data_files, unaffected_partitions))

    for _ in range(2):
        outcomes = reload.reload_exam(lake, lines_df, small.labels)

    replaced, rejected, truncated, unchanged = collect_sorted_tuples(
        reload.reload_summary(lake, outcomes)
    )
    assert replaced == ("2017", "replaced", 2, 1, 5.0)
    assert truncated == ("2019", "replaced", 0, 0, 0.0)
    assert (rejected[1], unchanged[1]) == ("refused", "kept")
    assert list(map(data_files, unaffected_partitions)) == files_before


def test_items_can_be_ordered_lexicographically_or_numerically(spark, tmp_path):
    records = [item("2", "30"), item("10", "30"), item("1", "7")]
    items_df = DeliveredTables(
        spark, write_tables(tmp_path, exam_items=records)
    ).items()
    text_order, numeric_order = (
        collect_sorted_tuples(
            silver.item_rows(items_df, numeric).select(
                "co_item", "info_item.co_posicao"
            )
        )
        for numeric in (False, True)
    )
    assert text_order == [("1", "10"), ("2", "1")]
    assert numeric_order == [("1", "1"), ("2", "2")]


def test_delivery_periods_contain_each_record_exactly_once(small):
    exam_df = small.exam().select("nu_inscricao", "landed_at")
    periods = [
        collect_sorted_tuples(period)
        for period in current.split_into_periods(exam_df, 3)
    ]
    assert len(periods) == 3
    assert all(periods)
    assert sorted(sum(periods, [])) == collect_sorted_tuples(exam_df)
