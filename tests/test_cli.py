from __future__ import annotations

import pyarrow.csv
import pytest

from lakemart.cli import STREAMS, main
from lakemart.definitions import get_sql_definition
from lakemart.layouts import NEW_EXAM
from lakemart.registry import all_queries
from lakemart.reports.queries import report_income_median
from tests.odd_rows import exam_line, score_fields
from tests.support import (
    query_duckdb,
    assert_same_rows,
    make_candidate,
    data_folder,
    sample,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def tables():
    return data_folder("sf0.001")


@pytest.fixture(scope="module")
def root(spark, tables, tmp_path_factory):
    """Build a lake through the CLI and return its root path."""
    root = str(tmp_path_factory.mktemp("lake"))
    main(["refresh", "--lake", root, "--tables", tables, "--years", "2019"])
    main(["silver", "exam", "--lake", root, "--tables", tables])
    main(["gold", "--lake", root, "--tables", tables])
    return root


@pytest.fixture
def run(spark, tmp_path):
    def run_command(*args: str):
        main([*args, "--output", str(tmp_path / "result")])
        return spark.read.parquet(str(tmp_path / "result"))

    return run_command


def test_standard_report(run, root, tables):
    report_df = run("report", "income", "--lake", root, "--tables", tables)
    assert_same_rows(
        report_df, query_duckdb(tables, get_sql_definition(report_income_median))
    )


@pytest.mark.parametrize(
    ("options", "keys", "statistic"),
    [
        (["--metric=mean"], "ano_prova", "avg({})"),
        (
            ["--metric=0.9", "--by=SEXO"],
            "ano_prova, tp_sexo AS sexo",
            "quantile_cont({}, 0.9)",
        ),
    ],
)
def test_general_report(run, root, tables, options, keys, statistic):
    subject_aggs = (
        statistic.format(f"nu_nota_{name}")
        for name in ("cn", "ch", "lc", "mt", "redacao")
    )
    sql = f"""-- uses: eligible
        SELECT {keys}, q005 AS pessoas_na_residencia, ({" + ".join(subject_aggs)}) / 5 AS nota
        FROM eligible GROUP BY ALL"""
    report_df = run("report", "q005", *options, "--lake", root, "--tables", tables)
    assert_same_rows(report_df, query_duckdb(tables, sql))


def test_unknown_question_raises(root, tables):
    with pytest.raises(ValueError, match="q099"):
        main(["report", "q099", "--lake", root, "--tables", tables])


def test_sql_resolves_gold_tables_by_name(run, root, tables):
    join_clause = "enem_fact JOIN enem_dimension_participante USING (id_participante)"
    count_df = run("sql", f"SELECT count(*) AS n FROM {join_clause}", "--lake", root)
    assert_same_rows(
        count_df,
        query_duckdb(tables, "-- uses: eligible\nSELECT count(*) AS n FROM eligible"),
    )


def test_raw_files_load_through_bronze_to_silver(spark, tables, tmp_path):
    landing_dir = tmp_path / "landing"
    lake_args = ["--lake", str(tmp_path / "lake")]
    landing_dir.mkdir()
    (landing_dir / "Itens 2019.csv").write_text(
        "HEAD\r\n1;MT;77;É\r\n", encoding="latin-1"
    )
    main(["route", str(landing_dir), *lake_args, "--strict"])
    main(["ingest", *lake_args, "--tables", tables, "--files", str(landing_dir)])
    main(
        [
            "silver",
            "items",
            *lake_args,
            "--tables",
            tables,
            "--source",
            "bronze",
            "--years",
            "2019",
        ]
    )
    (silver_row,) = spark.read.parquet(
        str(tmp_path / "lake/silver/itens-prova")
    ).collect()
    assert (silver_row.co_item, silver_row.info_item.tx_gabarito) == ("1", "É")


def test_report_runs_from_csv_files_only(run, tmp_path, capsys):
    records = [
        make_candidate(n, q006="A", **score_fields(score))
        for n, score in enumerate((400, 500, 900))
    ]
    (tmp_path / "files").mkdir()
    lines = ["HEAD", *(exam_line(NEW_EXAM, **record) for record in records)]
    (tmp_path / "files" / "ENEM 2019.csv").write_text("\r\n".join(lines))
    (tmp_path / "header.csv").write_text(
        ";".join(sample("school_census").column_names).upper()
    )
    (tmp_path / "leaving.csv").write_text("nu_ano,nu_inscricao\n2019,0\n")
    pyarrow.csv.write_csv(sample("code_labels"), tmp_path / "labels.csv")
    lake_arg = f"--lake={tmp_path}/lake"
    labels_arg = f"--labels={tmp_path}/labels.csv"

    file_args = [f"--files={tmp_path}/files", f"--census-fields={tmp_path}/header.csv"]
    main(["deliver", lake_arg, labels_arg, *file_args])
    assert collect_sorted_tuples(run("report", "income", lake_arg, labels_arg)) == [
        ("2019", "(A) Nenhuma renda", 500)
    ]
    main(["erase", f"{tmp_path}/leaving.csv", lake_arg, labels_arg])
    main(
        [
            "sql",
            "SELECT avg(nota_mt) FROM plain.enem_fact",
            lake_arg,
            "--database=plain",
        ]
    )
    assert "700.0" in capsys.readouterr().out


def test_describe_prints_result(root, capsys):
    main(["describe", "storage", "--lake", root])
    assert "censo-escolar-dimension" in capsys.readouterr().out


@pytest.mark.parametrize("job", STREAMS)
def test_each_stream_starts_and_writes_a_table(spark, tmp_path, tables, job):
    main(["stream", job, "--lake", str(tmp_path), "--tables", tables])
    assert any(tmp_path.rglob("*.parquet"))


def test_queries_are_listed_and_run_by_name(run, tables, capsys):
    main(["queries"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_queries()
    )
    assert run("query", "gold_filter_funnel", "--tables", tables).count() > 0
