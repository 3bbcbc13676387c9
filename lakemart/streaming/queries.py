"""One-shot query wrappers that run the streaming jobs over a folder of source tables.

Each processes all available data into a scratch lake and returns the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakemart.plans import gold
from lakemart.reports.star import COMPUTERS
from lakemart.sources.lake import Lake
from lakemart.sources.tables import DeliveredTables
from lakemart.streaming import jobs


def stream_landing_volumes(spark: SparkSession, folder: str) -> DataFrame:
    """Return file counts and total bytes per landing day and dataset."""
    source = DeliveredTables.open(spark, folder)
    lake = Lake.scratch(spark)
    jobs.landing_volumes(lake, source.landing_files_stream()).awaitTermination()
    return lake.read(jobs.LANDING_VOLUMES)


def stream_silver_exam(spark: SparkSession, folder: str) -> DataFrame:
    """Return deduplicated exam record versions with their main cleaned and graded fields."""
    source = DeliveredTables.open(spark, folder)
    lake = Lake.scratch(spark)
    jobs.exam_versions(lake, source.exam_stream(), source.labels).awaitTermination()
    return lake.read(jobs.EXAM_VERSIONS).selectExpr(
        "ano_prova",
        "nu_inscricao",
        "landed_at",
        "escola.no_municipio_esc",
        "escola.sg_uf_esc",
        "questionario_socio_economico.q006 AS renda_familiar",
        "acertos.*",
        "redacao.nu_nota_redacao AS nota_redacao",
    )


def stream_census_city_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return school resource totals per city and year, counting each school once."""
    source = DeliveredTables.open(spark, folder)
    lake = Lake.scratch(spark)
    jobs.city_totals(
        lake, source.census_stream(), source.census_layout
    ).awaitTermination()
    return jobs.current_city_totals(lake)


def stream_computers_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean overall score by year and number of computers at home."""
    source = DeliveredTables.open(spark, folder)
    lake = Lake.scratch(spark)
    jobs.mean_report(
        lake, source.exam_stream(), source.labels, COMPUTERS
    ).awaitTermination()
    return lake.read(jobs.report_table(COMPUTERS))


def stream_questionnaire_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Return each household answer set with its first landing time and candidate count."""
    source = DeliveredTables.open(spark, folder)
    lake = Lake.scratch(spark)
    jobs.household_dimension(
        lake, source.exam_stream(), source.labels
    ).awaitTermination()
    return jobs.answer_sets(lake).totals().drop(*gold.QUESTION_NAMES)


def stream_census_match_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Count incoming candidates and those whose city is in the census, per month, year and state."""
    source = DeliveredTables.open(spark, folder)
    lake = Lake.scratch(spark)
    jobs.census_matches(lake, source.exam_stream(), source.census()).awaitTermination()
    return jobs.match_counts(lake).totals()
