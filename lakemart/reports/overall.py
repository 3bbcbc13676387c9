"""Aggregations for a group's overall score, `nota`: the mean of five per-subject statistics.

Each statistic ignores null scores. The overall score is null if any statistic is null.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.layouts import SUBJECTS
from lakemart.operators.quantiles import quantiles, value_counts
from lakemart.records import SCORES

RAW_SCORES = tuple(SCORES.values())
FACT_SCORES = tuple(f"nota_{subject}" for subject in SUBJECTS)


def mean_of(exprs: Iterable[str]) -> Column:
    """Return the row-wise mean of the SQL expressions, or null if any of them is null."""
    exprs = list(exprs)
    return F.expr(f"({' + '.join(exprs)}) / {len(exprs)}")


def aggregate_by_mean(
    df: DataFrame, keys: Sequence[str], score_cols: Sequence[str] = RAW_SCORES
) -> DataFrame:
    """Compute `candidates` and `nota` per group from subject means. Supports streaming input."""
    overall_score = mean_of(f"avg({score_col})" for score_col in score_cols)
    return df.groupBy(*keys).agg(
        F.count("*").alias("candidates"), overall_score.alias("nota")
    )


def aggregate_by_quantile(
    df: DataFrame,
    keys: Sequence[str],
    score_cols: Sequence[str] = RAW_SCORES,
    fraction: float = 0.5,
) -> DataFrame:
    """Compute `candidates` and `nota` per group from exact subject quantiles (default: median)."""
    return aggregate_from_counts(
        value_counts(df, keys, score_cols), keys, score_cols, fraction
    )


def aggregate_from_counts(
    counts_df: DataFrame,
    keys: Sequence[str],
    score_cols: Sequence[str] = RAW_SCORES,
    fraction: float = 0.5,
) -> DataFrame:
    """Compute the same result as `aggregate_by_quantile` from the scores' `value_counts`."""
    candidate_count = F.sum(score_cols[0]).alias("candidates")
    quantiles_df = quantiles(
        counts_df,
        keys,
        {score_col: (score_col, fraction) for score_col in score_cols},
        [candidate_count],
    )
    return quantiles_df.select(*keys, "candidates", mean_of(score_cols).alias("nota"))
