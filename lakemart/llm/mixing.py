"""Sample a corpus to target token shares using iterative proportional fitting (raking).

Documents are aggregated into cells, one per combination of source, language, topic and so on. Cell
weights are then scaled to each dimension's targets in turn until all targets are met (Deming and
Stephan, 1940). A cell's weight, capped at 1, is its sampling probability.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemart.llm.corpus import WHITE_SPACE
from lakemart.llm.frames import unique_column_name
from lakemart.operators.joins import lookup_join
from lakemart.session import materialize

_LOG = logging.getLogger(__name__)

_ITERATIONS_PER_JOB = 5
# Up to this many cells are raked in one partition to avoid shuffles. Larger inputs run distributed.
_CELLS_PER_TASK = 200_000
# Without a cap, weights would grow unbounded for a level with too few tokens to meet its target.
_MAX_WEIGHT = 1e12


@dataclass(frozen=True)
class Tempered:
    """Target shares proportional to `tokens ** exponent`: 1 keeps the distribution, 0 is uniform."""

    exponent: float


# Either relative weights by level (unlisted levels get zero weight) or a temperature.
Target = Mapping[str | None, float] | Tempered


def mix(
    docs: DataFrame,
    targets: Mapping[str, Target],
    token_share: float,
    tokens: str = "n_tokens",
    key: str = "doc_id",
    seed: int = 0,
    tolerance: float = 1e-4,
    max_iterations: int = 50,
    strict: bool = False,
) -> DataFrame:
    """Add each row's sampling `probability`, a `selected` flag and the fit's `target_gap`.

    In expectation, the selected rows contain `token_share` of all tokens, distributed as requested
    over the levels of each column in `targets`. Sampling is without replacement, so targets can be
    infeasible: a level may be too small, or two columns' targets may conflict. The gap is the
    largest deviation from a target, as a share of the sample. A gap above `tolerance` logs a
    warning, or raises `ValueError` if `strict` is set.

    The random value depends only on `key` and `seed`, so duplicate rows are selected together, as
    are null-key rows in the same cell. Null is treated as a regular level. Null and negative token
    counts are treated as 0, and levels with no tokens get no share. Empty input returns an empty
    DataFrame.
    """
    if not targets or not 0 < token_share <= 1 or max_iterations < 1:
        raise ValueError(
            "Mixing needs a target, a sweep, and a share above 0 and at most 1"
        )
    cell_targets = {
        f"cell.level{n}": target for n, target in enumerate(targets.values())
    }
    cell = F.struct(
        *(
            F.col(name).cast("string").alias(f"level{n}")
            for n, name in enumerate(targets)
        )
    )
    token_sum = F.sum(F.greatest(F.col(tokens).cast("long"), F.lit(0))).alias("tokens")
    cells = materialize(docs.groupBy(cell.alias("cell")).agg(token_sum))
    fitted, gap = _rake(cells, cell_targets, token_share, tolerance, max_iterations)
    if gap > tolerance:
        message = f"The mixture misses a target by {gap:.2%} of the sample's tokens"
        if strict:
            raise ValueError(message)
        _LOG.warning(message)

    prob_col = unique_column_name(docs, "_chance")
    keyed_docs = docs.select(F.struct("*").alias("row"), cell.alias("cell"))
    joined = lookup_join(keyed_docs, fitted, ["cell"]).select(
        "row.*", F.col("chance").alias(prob_col)
    )
    uniform_hash = F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 11) / 2**53
    output_cols = {
        "probability": F.col(prob_col),
        "selected": uniform_hash < F.col(prob_col),
    }
    return (
        joined.withColumns(output_cols)
        .withColumn("target_gap", F.lit(gap))
        .drop(prob_col)
    )


def word_count(text: Column | str) -> Column:
    """Count the words in a text as a proxy for its token count. Null counts as 0."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{WHITE_SPACE}]+")), F.lit(0)).cast(
        "long"
    )


def keyword_topic(
    text: str, topics: Mapping[str, Sequence[str]], default: str
) -> Column:
    """Return the first topic with a keyword in the text, or `default`, for unlabelled corpora."""
    matches = (
        F.when(reduce(or_, map(F.col(text).contains, keywords)), topic)
        for topic, keywords in topics.items()
    )
    return F.coalesce(*matches, F.lit(default))


def _rake(
    cells: DataFrame,
    targets: Mapping[str, Target],
    share: float,
    tolerance: float,
    max_iterations: int,
) -> tuple[DataFrame, float]:
    """Return each `cell` with its sampling probability (`chance`), and the largest residual."""
    num_cells, total_tokens = cells.agg(F.count("*"), F.sum("tokens")).first()
    if not total_tokens:
        return cells.select("cell", F.lit(0.0).alias("chance")), 0.0

    def coalesce_if_small(df: DataFrame) -> DataFrame:
        return df.coalesce(1) if num_cells <= _CELLS_PER_TASK else df

    target_cols = {dim: f"goal{i}" for i, dim in enumerate(targets)}
    cells = _with_target_shares(
        coalesce_if_small(cells), targets, target_cols
    ).withColumn("weight", F.lit(float(share)))
    probability = F.least("weight", F.lit(1.0))
    cell_share = F.col("tokens") * probability / (total_tokens * share)
    marginals = {
        col: F.sum(cell_share).over(Window.partitionBy(dim))
        for dim, col in target_cols.items()
    }
    residual = F.array_max(
        F.array(*(F.abs(marginals[col] - F.col(col)) for col in marginals))
    )

    for iteration in range(0, max_iterations, _ITERATIONS_PER_JOB):
        cells = coalesce_if_small(cells).withColumn("before", cell_share)
        # Rake the first dimension last so it takes precedence when targets conflict.
        for col in [*reversed(marginals)] * min(
            _ITERATIONS_PER_JOB, max_iterations - iteration
        ):
            scaled_weight = F.coalesce(
                F.try_divide(F.col("weight") * F.col(col), marginals[col]), F.lit(0)
            )
            cells = cells.withColumn(
                "weight", F.least(scaled_weight, F.lit(_MAX_WEIGHT))
            )
        cells = materialize(cells.withColumn("miss", residual))
        gap, delta = cells.agg(
            F.max("miss"), F.sum(F.abs(cell_share - F.col("before")))
        ).first()
        if min(gap, delta) <= tolerance:
            break
    # Round to remove floating-point differences caused by summation order.
    return cells.select("cell", F.round(probability, 9).alias("chance")), round(gap, 9)


def _with_target_shares(
    cells: DataFrame, targets: Mapping[str, Target], target_cols: Mapping[str, str]
) -> DataFrame:
    """Add one column per dimension with the normalized target share of each cell's level."""
    for dim, target in targets.items():
        cells = cells.withColumn(
            "supply", F.sum("tokens").over(Window.partitionBy(dim))
        )
        weight = F.when(
            F.col("supply") > 0, _target_weight(F.col(dim), target)
        ).otherwise(0.0)
        total_weight = cells.agg(
            F.sum(F.try_divide(weight * F.col("tokens"), "supply"))
        ).first()[0]
        cells = cells.withColumn(target_cols[dim], weight / (total_weight or 1.0))
    return cells.drop("supply")


def _target_weight(level: Column, target: Target) -> Column:
    if isinstance(target, Tempered):
        return F.pow("supply", F.lit(target.exponent))
    if any(weight < 0 for weight in target.values()):
        raise ValueError("A target weight cannot be negative")
    cases = (
        F.when(level.eqNullSafe(name), float(weight)) for name, weight in target.items()
    )
    return F.coalesce(*cases, F.lit(0.0))
