"""Star schema audits: filtered rows, referential integrity, dimension sizes and key skew."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakemart.functions.ids import format_record
from lakemart.functions.literals import literal
from lakemart.layouts import PROFILE, QUESTIONS
from lakemart.operators.structure import ensure_parallelism, union_all
from lakemart.plans import gold
from lakemart.records import ELIGIBILITY_RULES, candidates, filter_eligible
from lakemart.sources.labels import CodeLists
from lakemart.sources.lake import Lake

# Maps each dimension's report name to its table and id column.
DIMENSION_IDS = {
    "participante": (gold.PROFILES, gold.PROFILE_DIMENSION.id_column),
    "questionario": (gold.HOUSEHOLDS, gold.HOUSEHOLD_DIMENSION.id_column),
    "censo": (gold.CITY_YEARS, gold.CITY_YEAR_ID),
}
# 2^14 registers give a standard error of 0.8%.
_SKETCH_BITS = 14
# Pre-aggregate sketches into this many groups so no single task has to merge them all.
_MERGE_GROUPS = 256


def filter_funnel(exam: DataFrame) -> DataFrame:
    """Count rows per year by outcome: kept for the fact table, or the first rule they fail."""
    when_clauses = " ".join(
        f"WHEN ({rule}) IS NOT TRUE THEN {literal(name)}"
        for name, rule in ELIGIBILITY_RULES.items()
    )
    year_total = F.sum("row_count").over(Window.partitionBy("ano_prova"))
    return (
        candidates(exam)
        .groupBy("ano_prova", F.expr(f"CASE {when_clauses} ELSE 'kept' END AS outcome"))
        .agg(F.count("*").alias("row_count"))
        .withColumn("share", F.col("row_count") / year_total)
    )


def check_referential_integrity(lake: Lake) -> DataFrame:
    """Count orphaned fact rows, unused ids and duplicate ids for each dimension.

    Both sides are counted per id in a single aggregation to avoid join skew from hot keys.
    """
    facts = lake.read(gold.FACT)
    metrics = {
        "fact_rows": "sum(facts)",
        "dimension_rows": "sum(entries)",
        "orphan_rows": "sum(if(entries = 0, facts, 0))",
        "unused_ids": "sum(if(facts = 0, entries, 0))",
        "repeated_ids": "count_if(entries > 1)",
    }

    def check_dimension(name: str) -> DataFrame:
        table, id_col = DIMENSION_IDS[name]
        combined = facts.selectExpr(id_col, "1 AS facts", "0 AS entries").union(
            lake.read(table).selectExpr(id_col, "0", "1")
        )
        id_counts = combined.groupBy(id_col).agg(
            *(F.sum(side).alias(side) for side in ("facts", "entries"))
        )
        return id_counts.selectExpr(
            f"{literal(name)} AS dimension",
            *(
                f"coalesce({agg_expr}, 0) AS {column}"
                for column, agg_expr in metrics.items()
            ),
        )

    return union_all(map(check_dimension, DIMENSION_IDS))


def estimate_dimension_sizes(exam: DataFrame, labels: CodeLists) -> DataFrame:
    """Estimate each dimension's cardinality per year and overall ('all') in a single scan.

    Only HyperLogLog sketches are shuffled; the yearly sketches are merged for the overall estimate.
    """
    dimension_fields = {
        "profiles": PROFILE,
        "answer_sets": QUESTIONS,
        "city_years": ("ano_prova", "city", "state"),
    }
    eligible = filter_eligible(exam).withColumns(
        {name: labels.listed(name) for name in PROFILE + QUESTIONS}
    )
    yearly = eligible.groupBy("ano_prova").agg(
        F.count("*").alias("fact_rows"),
        *(
            F.hll_sketch_agg(format_record(fields), _SKETCH_BITS).alias(name)
            for name, fields in dimension_fields.items()
        ),
    )
    overall = yearly.select(
        F.lit("all").alias("ano_prova"),
        F.expr("coalesce(sum(fact_rows), 0) AS fact_rows"),
        *(F.hll_union_agg(name).alias(name) for name in dimension_fields),
    )
    return yearly.union(overall).withColumns(
        {name: F.hll_sketch_estimate(name) for name in dimension_fields}
    )


def frequent_answer_sets(
    exam: DataFrame, labels: CodeLists, min_share: float = 0.002
) -> DataFrame:
    """Find hot keys: household answer sets that account for at least `min_share` of fact rows.

    Uses a frequent-items sketch in a single scan to avoid shuffling the many rare sets. There are
    no false negatives, no set below `min_share / 2` is reported, and the estimation error is under
    `min_share / 4`.
    """
    dimension = gold.HOUSEHOLD_DIMENSION
    max_items_tracked = math.ceil(20 / min_share)
    threshold = 0.75 * min_share
    answers = labels.decode(
        filter_eligible(ensure_parallelism(exam)).select(*QUESTIONS)
    )
    sketches = (
        answers.select(dimension.id_of(QUESTIONS).alias("id"))
        .groupBy(F.spark_partition_id() % _MERGE_GROUPS)
        .agg(
            F.expr(f"approx_top_k_accumulate(id, {max_items_tracked}) AS sketch"),
            F.count("*").alias("rows"),
        )
    )
    # Group by a constant because Spark cannot combine an empty set of sketches.
    merged = sketches.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        F.sum("rows").alias("total_rows"),
    )
    top_k_expr = f"inline(approx_top_k_estimate(sketch, {math.ceil(1 / threshold)}))"
    return (
        merged.selectExpr(top_k_expr, "total_rows")
        .filter(F.col("count") >= threshold * F.col("total_rows"))
        .toDF(dimension.id_column, "estimated_rows", "total_rows")
    )
