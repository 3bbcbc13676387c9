"""Rebuild the lake: every silver table year by year, then gold."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.functions.counting import sum_columns
from lakemart.layouts import area_fields
from lakemart.operators.structure import union_all
from lakemart.plans import gold, silver
from lakemart.session import run_concurrently
from lakemart.sources.lake import Lake, Table


def refresh(
    lake: Lake,
    source: silver.RawRecordSource,
    years: Sequence[str],
    run_id: str | None = None,
) -> None:
    """Overwrite the given years in the three silver tables, then rebuild the four gold tables.

    Each table is staged in one pass over the source, then committed year by year. To resume an
    interrupted run, call again with the same `run_id`: committed years are skipped. Gold is built
    only once every silver year is complete.
    """
    run_id = run_id or uuid.uuid4().hex

    def load_table(table: Table) -> None:
        pending = sorted(set(years) - lake.years_written_by(table, run_id))
        if pending:
            with lake.staged(
                silver.build_table_rows(table, source, pending), table
            ) as stage:
                commits = [
                    partial(lake.adopt_year, stage, table, year, run_id)
                    for year in pending
                ]
                run_concurrently(lake.spark, commits)
        elif lake.schema(table) is None:
            silver.load(lake, table, source, [])

    run_concurrently(
        lake.spark, [partial(load_table, table) for table in silver.TABLES]
    )
    gold.build(lake, source.labels)


def row_counts(lake: Lake) -> DataFrame:
    """Return row counts per year for each silver table, and in total for each gold table."""
    count_dfs = []
    for table in (*silver.TABLES, *gold.TABLES):
        by_year = table.layer == "silver"
        count_df = (
            lake.read(table).groupBy(*(table.partition_by if by_year else ())).count()
        )
        count_dfs.append(
            count_df.select(
                F.lit(table.layer).alias("layer"),
                F.lit(table.name).alias("table_name"),
                (count_df[0] if by_year else F.lit(None).cast("string")).alias("year"),
                F.col("count").alias("row_count"),
            )
        )
    return union_all(count_dfs)


def yearly_totals(lake: Lake) -> DataFrame:
    """Return yearly control totals of the silver and fact tables, for reconciling two runs."""
    num_correct = sum_columns(area_fields("acertos")).alias("fact_correct")
    dfs = [
        lake.read(silver.EXAM).selectExpr("ano_prova AS year", "1 AS exam_rows"),
        lake.read(silver.CENSUS).selectExpr("ano_censo AS year", "1 AS census_rows"),
        lake.read(silver.ITEMS).selectExpr("ano_prova AS year", "1 AS item_rows"),
        lake.read(gold.FACT).select(
            F.expr("ano_prova AS year"), F.expr("1 AS fact_rows"), num_correct
        ),
    ]
    union_df = union_all(dfs, allow_missing=True)
    totals = [
        F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in union_df.columns[1:]
    ]
    return union_df.groupBy("year").agg(*totals)
