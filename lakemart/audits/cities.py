"""Audits of the city join key, which is derived from the name and sensitive to misspellings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.functions.text import normalize_text
from lakemart.operators.components import connected_components
from lakemart.operators.joins import lookup_join
from lakemart.records import filter_eligible, schools
from lakemart.session import materialize

CITY_KEY_COLUMNS = ["city", "state"]


def find_unmatched_city_keys(exam: DataFrame, census: DataFrame) -> DataFrame:
    """Return city-years that have candidates but no schools, or schools but no candidates."""
    combined = (
        filter_eligible(exam)
        .selectExpr("ano_prova AS year", *CITY_KEY_COLUMNS, "true AS is_exam")
        .union(
            schools(census)
            .dropna(subset=CITY_KEY_COLUMNS)
            .selectExpr("ano_censo", *CITY_KEY_COLUMNS, "false")
        )
    )
    key_counts = combined.groupBy("year", *CITY_KEY_COLUMNS).agg(
        F.count("*").alias("row_count"), F.count_if("is_exam").alias("exam_rows")
    )
    return key_counts.filter("exam_rows IN (0, row_count)").selectExpr(
        "year",
        *CITY_KEY_COLUMNS,
        "if(exam_rows = 0, 'census_only', 'exam_only') AS side",
        "row_count",
    )


def group_city_aliases(exam: DataFrame, census: DataFrame) -> DataFrame:
    """Group city spellings into connected components linked by shared city codes.

    Each group is labeled with its minimum code. Multiple spellings in a group mean that the join
    key splits one city; multiple codes mean that it may merge different cities.
    """
    edges = materialize(_city_code_edges(exam, census))
    # Link each spelling's codes to its minimum code to get a small graph containing only codes.
    spellings = materialize(
        edges.groupBy(CITY_KEY_COLUMNS).agg(F.min("code").alias("node"))
    )
    components = connected_components(
        lookup_join(edges, spellings, CITY_KEY_COLUMNS), "code", "node"
    )
    alias_groups = lookup_join(spellings, components, ["node"], "left").select(
        *CITY_KEY_COLUMNS, F.coalesce("component", "node").alias("group_code")
    )
    members = alias_groups.selectExpr("group_code", "true AS is_spelling").union(
        components.selectExpr("component", "false")
    )
    group_sizes = members.groupBy("group_code").agg(
        F.expr("count_if(NOT is_spelling) + 1 AS group_codes"),
        F.count_if("is_spelling").alias("group_spellings"),
    )
    groups_with_sizes = lookup_join(
        alias_groups, materialize(group_sizes), ["group_code"]
    )
    return groups_with_sizes.select(*CITY_KEY_COLUMNS, *group_sizes.columns)


def _city_code_edges(exam: DataFrame, census: DataFrame) -> DataFrame:
    city_structs = ", ".join(
        f"struct(co_municipio_{suffix} AS code, no_municipio_{suffix} AS name, sg_uf_{suffix} AS state)"
        for suffix in ("esc", "prova")
    )
    cities = exam.selectExpr(f"inline(array({city_structs}))").union(
        census.select("co_municipio", "no_municipio", "sg_uf")
    )
    return (
        cities.dropna()
        .distinct()
        .select("code", normalize_text("name").alias("city"), "state")
    )
