"""Score reports by household answer, read from the registered views of the gold tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.functions.recoding import recode
from lakemart.operators.joins import VALUE_OVERHEAD_BYTES, hot_key_hashes, lookup_join
from lakemart.plans import gold
from lakemart.reports.overall import (
    FACT_SCORES,
    aggregate_by_mean,
    aggregate_by_quantile,
)
from lakemart.sources.labels import CodeLists

# 'median', 'mean', or a fraction specifying any other exact quantile.
Metric = str | float


@dataclass(frozen=True)
class AnswerReport:
    """Definition of a report that buckets the answers to one question into groups.

    `groups` maps answer codes to group names. All other valid codes map to `otherwise`.
    """

    name: str
    question: str
    groups: Mapping[str, str]
    otherwise: str
    metric: Metric = "median"

    def group_of(self, answer_col: str, labels: CodeLists) -> Column:
        """Map a column of decoded answers to their group names."""
        group_by_label = {
            labels[self.question][code]: name for code, name in self.groups.items()
        }
        return recode(answer_col, group_by_label, self.otherwise)


_QUANTITY_GROUPS = {"A": "0", "B": "1", "C": "2", "D": "3"}
PHONES = AnswerReport("celular", "q022", _QUANTITY_GROUPS, "4")
COMPUTERS = AnswerReport("computador", "q024", _QUANTITY_GROUPS, "4", metric="mean")
INTERNET = AnswerReport("internet", "q025", {"A": "Não"}, "Sim")
INCOME = AnswerReport(
    "salario",
    "q006",
    {
        "A": "(A) Nenhuma renda",
        "B": "(B) Até 1000",
        "C": "(C) Entre 1000 e 1500",
        "D": "(D) Entre 1500 e 2000",
        "E": "(E) Entre 2000 e 2500",
    },
    "(F) Acima 2500",
)
ANSWER_REPORTS = {
    "phones": PHONES,
    "computers": COMPUTERS,
    "internet": INTERNET,
    "income": INCOME,
}


def answer_report(
    spark: SparkSession, report: AnswerReport, labels: CodeLists
) -> DataFrame:
    """Compute the overall score by year and answer group, excluding missing or invalid answers."""
    dimension = gold.HOUSEHOLD_DIMENSION
    answer_col = dimension.attributes[report.question]
    households_df = spark.table(gold.view_name(gold.HOUSEHOLDS))
    size_metadata = {}
    if row_count := households_df.schema[dimension.id_column].metadata.get("rows"):
        max_name_bytes = max(
            len(name.encode()) for name in (*report.groups.values(), report.otherwise)
        )
        size_metadata = {"bytes": row_count * (max_name_bytes + VALUE_OVERHEAD_BYTES)}
    group_col = report.group_of(answer_col, labels).alias(
        report.name, metadata=size_metadata
    )
    lookup_df = households_df.dropna(subset=answer_col).select(
        dimension.id_column, group_col
    )
    fact_df = spark.table(gold.view_name(gold.FACT))
    joined_df = _join_dimension(fact_df, fact_df, lookup_df, dimension.id_column)
    scores_df = _aggregate_overall_score(
        joined_df, ["ano_prova", report.name], report.metric
    )
    return scores_df.withColumnRenamed("ano_prova", f"ano_prova_{report.name}")


def score_report(
    spark: SparkSession,
    question: str,
    dimension: str | None = None,
    metric: Metric = "median",
) -> DataFrame:
    """Compute the overall score by year, an optional extra dimension, and the answer to a question.

    `question` and `dimension` accept any profile or household dimension attribute, by attribute
    name or raw field name. Nulls form their own group.
    """
    requested = [name.lower() for name in (dimension, question) if name is not None]
    resolved_cols = {}
    joined_df = fact_df = spark.table(gold.view_name(gold.FACT))
    for table, dim_spec in gold.DIMENSIONS.items():
        matched_cols = {
            name: dim_spec.attribute(name)
            for name in requested
            if dim_spec.attribute(name)
        }
        if matched_cols:
            lookup_df = spark.table(gold.view_name(table)).select(
                dim_spec.id_column, *set(matched_cols.values())
            )
            joined_df = _join_dimension(
                joined_df, fact_df, lookup_df, dim_spec.id_column
            )
            resolved_cols.update(matched_cols)
    if unknown := [name for name in requested if name not in resolved_cols]:
        raise ValueError(f"No dimension has the attributes {unknown}")
    return _aggregate_overall_score(
        joined_df,
        ["ano_prova", *dict.fromkeys(resolved_cols[name] for name in requested)],
        metric,
    )


def _join_dimension(
    df: DataFrame, fact_df: DataFrame, lookup_df: DataFrame, join_key: str
) -> DataFrame:
    """Join fact-derived rows to a dimension, scanning only for stats `gold.compute_star_statistics` omitted."""

    def get_hot_key_hashes() -> list[int]:
        metadata = fact_df.schema[join_key].metadata
        return (
            metadata["hot"]
            if "hot" in metadata
            else hot_key_hashes(fact_df, [join_key])
        )

    column_sizes = [field.metadata.get("bytes") for field in lookup_df.schema]
    return lookup_join(
        df,
        lookup_df,
        [join_key],
        "inner",
        get_hot_key_hashes,
        None if None in column_sizes else sum(column_sizes),
    )


def _aggregate_overall_score(
    df: DataFrame, keys: Sequence[str], metric: Metric
) -> DataFrame:
    if metric == "mean":
        scores_df = aggregate_by_mean(df, keys, FACT_SCORES)
    elif metric == "median" or isinstance(metric, float):
        scores_df = aggregate_by_quantile(
            df, keys, FACT_SCORES, 0.5 if metric == "median" else metric
        )
    else:
        raise ValueError(
            f"The metric is 'median', 'mean' or a fraction, not {metric!r}"
        )
    return scores_df.drop("candidates").orderBy(*map(F.col, keys))
