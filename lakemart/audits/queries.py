"""Standalone audit queries over a folder of delivered tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lakemart.audits import cities, corrections, files, star, values
from lakemart.operators.structure import union_all
from lakemart.plans import gold, silver
from lakemart.session import run_concurrently
from lakemart.sources.lake import Lake
from lakemart.sources.tables import DeliveredTables


def file_header_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report schema drift between each raw file's header and its expected layout."""
    source = DeliveredTables.open(spark, folder)
    return files.detect_header_drift(source.lines(), source.census_layout)


def raw_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine malformed raw lines and list them with the rejection reason."""
    lines = DeliveredTables.open(spark, folder).lines()
    return files.quarantine(Lake.scratch(spark), lines).drop("line_bytes")


def correction_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """List the old and new value of each changed field in corrected exam and census records."""
    source = DeliveredTables.open(spark, folder)
    change_logs = {
        "exam": corrections.build_change_log(source.exam(), "nu_ano", "nu_inscricao"),
        "census": corrections.build_change_log(
            source.census(), "nu_ano_censo", "co_entidade"
        ),
    }
    return union_all(
        df.selectExpr(f"'{name}' AS dataset", "*") for name, df in change_logs.items()
    )


def unlisted_code_audit(spark: SparkSession, folder: str) -> DataFrame:
    """List unmapped raw codes that would decode to null, per field and year."""
    source = DeliveredTables.open(spark, folder)
    return values.find_unmapped_codes(
        source.exam(), source.census(), source.code_labels()
    )


def census_value_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Profile type conversion results for every census count and date field."""
    source = DeliveredTables.open(spark, folder)
    return values.profile_census_types(source.census(), source.census_layout)


def exam_fill_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the completeness and cardinality of each exam field per year."""
    return values.profile_exam_completeness(DeliveredTables.open(spark, folder).exam())


def repeated_registrations(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicates and corrections per exam year; silver and gold retain both."""
    return values.repeated_registrations(DeliveredTables.open(spark, folder).exam())


def gold_filter_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count candidates kept for the fact table and those dropped by each eligibility rule."""
    return star.filter_funnel(DeliveredTables.open(spark, folder).exam())


def star_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Write the four gold tables and check referential integrity for each dimension."""
    source = DeliveredTables.open(spark, folder)
    lake = Lake.scratch(spark)
    city_years = gold.aggregate_city_years(
        silver.build_table_rows(silver.CENSUS, source), source.labels
    )
    write_tasks = [
        partial(
            gold.write_star,
            lake,
            silver.build_table_rows(silver.EXAM, source),
            source.labels,
        ),
        partial(lake.write, city_years, gold.CITY_YEARS),
    ]
    run_concurrently(spark, write_tasks)
    return star.check_referential_integrity(lake)


def dimension_size_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each dimension's row count before building the star schema."""
    source = DeliveredTables.open(spark, folder)
    return star.estimate_dimension_sizes(source.exam(), source.labels)


def frequent_answer_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Find household answer sets that account for a large share of fact rows."""
    source = DeliveredTables.open(spark, folder)
    return star.frequent_answer_sets(source.exam(), source.labels)


def city_key_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """List city-years found only in the exam or only in the census, by city name."""
    source = DeliveredTables.open(spark, folder)
    return cities.find_unmatched_city_keys(source.exam(), source.census())


def city_alias_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group city spellings linked by shared city codes."""
    source = DeliveredTables.open(spark, folder)
    return cities.group_city_aliases(source.exam(), source.census())
