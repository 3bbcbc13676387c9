"""Reports on the school census."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.functions.parsing import parse_count
from lakemart.layouts import NO, YES, CensusLayout, filter_by_prefix
from lakemart.operators.structure import (
    melt_by_position,
    map_positions_to_names,
    ensure_parallelism,
)
from lakemart.sources.labels import CodeLists

# The status code of a school that is open.
OPEN_STATUS = "1"
ENROLMENT_GROUPS = ("matricula", "docentes", "turmas")


def flag_coverage(census: DataFrame, layout: CensusLayout) -> DataFrame:
    """Compute the share of open schools answering yes by year, state and flag, ignoring non-answers."""
    keys = ["nu_ano_censo", "sg_uf"]
    flag_cols = filter_by_prefix(layout.fields, "in_")
    open_schools_df = ensure_parallelism(
        census.filter(F.col("tp_situacao_funcionamento") == OPEN_STATUS)
    )
    counts_df = (
        melt_by_position(open_schools_df, keys, flag_cols, "flag", "answer")
        .filter(F.col("answer").isin(NO, YES))
        .groupBy(*keys, "flag")
        .agg(
            F.count("*").alias("answered"),
            F.count_if(F.col("answer") == YES).alias("yes_count"),
        )
    )
    return map_positions_to_names(counts_df, "flag", flag_cols).selectExpr(
        "*", "yes_count / answered AS yes_share"
    )


def enrolment_totals(
    census: DataFrame, labels: CodeLists, layout: CensusLayout
) -> DataFrame:
    """Sum all pupil, teacher and class counts by year, state and school ownership.

    Each group of counts is returned as an array in field order. Unparseable counts are treated as 0.
    """
    groups = {group: layout.groups[group] for group in ENROLMENT_GROUPS}
    fields = [field for group_fields in groups.values() for field in group_fields]
    keys = ["ano_censo", "sg_uf", "dependencia"]
    schools_df = ensure_parallelism(census).withColumns(
        {
            "ano_censo": F.col("nu_ano_censo"),
            "dependencia": labels.decoded("tp_dependencia"),
        }
    )
    field_totals_df = (
        melt_by_position(schools_df, keys, fields, "place", "text")
        .withColumn("number", F.coalesce(parse_count("text"), F.lit(0)))
        .groupBy(*keys, "place")
        .agg(F.count("*").alias("school_rows"), F.sum("number").alias("total"))
    )
    # collect_list is bounded: each group has one row per field, regardless of its school count.
    totals_df = field_totals_df.groupBy(keys).agg(
        F.max("school_rows").alias("school_rows"),
        F.expr("sort_array(collect_list(struct(place, total))).total AS totals"),
    )
    slice_exprs = [
        f"slice(totals, {fields.index(group_fields[0]) + 1}, {len(group_fields)}) AS {group}"
        for group, group_fields in groups.items()
    ]
    pupils_expr, teachers_expr = (
        f"totals[{fields.index(field)}]" for field in ("qt_mat_bas", "qt_doc_bas")
    )
    return totals_df.selectExpr(
        *keys,
        "school_rows",
        *slice_exprs,
        f"try_divide({pupils_expr}, {teachers_expr}) AS pupils_per_teacher",
    )
