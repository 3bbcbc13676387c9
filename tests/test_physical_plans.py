"""Tests for physical plan properties that determine performance at scale."""

from __future__ import annotations

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lakemart.plans import gold, silver
from lakemart.records import filter_eligible
from lakemart.reports import candidates, cities
from tests.support import plan_of


def test_silver_exam_has_no_shuffle_join_or_python_udf(small):
    plan = plan_of(silver.exam_rows(small.exam(), small.labels))
    assert not re.search("Exchange|Join|Python", plan)
    assert "q050" not in plan


def test_silver_census_shuffles_only_yearly_maxima(small):
    plan = plan_of(
        silver.census_rows(small.census(), small.labels, small.census_layout)
    )
    main_plan, maxima_plan = plan.split("===== Subqueries =====")
    assert not re.search("Exchange|Join|Python", main_plan)
    assert maxima_plan.count("ReadSchema") == 1
    assert "in_internet" not in maxima_plan.partition("ReadSchema")[2]


def test_silver_census_nests_columns_immediately_after_scan(small):
    plan = plan_of(
        silver.census_rows(small.census(), small.labels, small.census_layout)
    )
    projection_widths = re.findall(
        r"^\(\d+\) Project.*\nOutput \[(\d+)\]", plan, re.MULTILINE
    )
    groups = small.census_layout.groups
    sentinel_columns = (*groups["equipamentos"], *groups["profissionais"])
    assert max(map(int, projection_widths)) == len(groups) + len(sentinel_columns)


@pytest.mark.parametrize(
    ("table", "keys"),
    [
        (silver.EXAM, {"nu_inscricao"}),
        (silver.CENSUS, {"endereco_escola.sg_uf", "dados_escola.co_entidade"}),
    ],
)
def test_silver_writes_parquet_statistics_for_key_columns_only(
    lake, small, table, keys
):
    silver.load(lake, table, small, ["2019"])
    footer = pq.read_metadata(next(Path(lake.path(table)).rglob("*.parquet")))
    columns = footer.row_group(0).to_dict()["columns"]
    assert {
        column["path_in_schema"] for column in columns if column["is_stats_set"]
    } == keys


def test_gold_pushes_down_filters_on_nested_columns(lake, small):
    silver.load(lake, silver.EXAM, small, ["2019"])
    star_tables = gold.build_star_tables(lake.read(silver.EXAM), small.labels)
    fact_plan = plan_of(star_tables[gold.FACT])
    profile_plan = plan_of(star_tables[gold.PROFILES])
    assert "EqualTo(presenca_prova.tp_presenca_mt" in fact_plan
    assert "Exchange" not in fact_plan
    assert "q001" not in profile_plan


def test_add_year_does_not_broadcast_existing_ids(lake, small, monkeypatch):
    silver.load(lake, silver.EXAM, small, ["2019"])
    gold.build_star(lake, small.labels)
    appended_dfs = []
    monkeypatch.setattr(
        type(lake), "write", lambda _, df, *args: appended_dfs.append(df)
    )
    gold.add_year(lake, small.labels, "2019")
    assert len(appended_dfs) == len(gold.DIMENSIONS)
    for plan in map(plan_of, appended_dfs):
        assert "SortMergeJoin" in plan
        assert not re.search("Broadcast|sha2", plan)


def test_reports_push_down_eligibility_filter_and_prune_columns(small):
    plan = plan_of(filter_eligible(small.exam()).select("city"))
    assert "EqualTo(tp_presenca_mt,1)" in plan
    assert "tx_respostas" not in plan


@pytest.mark.parametrize("report", [candidates.state_distribution, cities.score_trend])
def test_medians_aggregate_before_shuffle_and_sort(small, report):
    operators = re.findall(
        r"^\(\d+\) (\w+)", plan_of(report(small.exam())), re.MULTILINE
    )
    assert (
        operators.index("HashAggregate")
        < operators.index("Exchange")
        < operators.index("Sort")
    )
