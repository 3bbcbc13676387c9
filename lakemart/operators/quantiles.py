"""Exact quantiles for groups of any size.

Rows are first reduced to a count per distinct value, a regular aggregation that distributes even
a heavily skewed group across all tasks. Only these counts are sorted: at most 10,001 per group for
a score up to 1000 with one decimal place. Higher-cardinality values remain exact but take longer
to sort. Columns on the same scale share one frequency table, and therefore one sort.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemart.operators.structure import melt_by_position


def value_counts(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return one row per group and `value`, including null, with its frequency in each column."""
    count_exprs = (
        F.expr(f"count_if(_place = {index}) AS {name}")
        for index, name in enumerate(columns)
    )
    melted_df = melt_by_position(df, keys, columns, "_place", "value")
    return melted_df.groupBy(*keys, "value").agg(*count_exprs)


def quantiles(
    counts: DataFrame,
    keys: Sequence[str],
    specs: Mapping[str, tuple[str, float]],
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Compute quantiles per group from the output of `value_counts`.

    `specs` maps each output name to a `(column, fraction)` pair. Quantile p of n values is at
    zero-based position p * (n - 1), with linear interpolation. Nulls are ignored; an all-null group
    returns null. `extra_aggs` holds additional aggregations over the counts.
    """
    if out_of_range := [
        fraction for _, fraction in specs.values() if not 0 <= fraction <= 1
    ]:
        raise ValueError(f"Fractions must lie between 0 and 1, unlike {out_of_range}")

    # Spark's fast prefix sort uses only the first key, so lead with a hash of all keys.
    window = Window.partitionBy("_group", *keys).orderBy("value")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {}
    for column, _ in specs.values():
        non_null_count = F.expr(f"sum(if(value IS NULL, 0, {column}))")
        totals |= {
            f"_reached_{column}": non_null_count.over(running_window),
            f"_size_{column}": non_null_count.over(full_window),
        }
    return (
        counts.withColumn("_group", F.xxhash64(F.lit(0), *keys))
        .withColumns(totals)
        .groupBy("_group", *keys)
        .agg(
            *extra_aggs, *(_quantile(*spec).alias(name) for name, spec in specs.items())
        )
        .drop("_group")
    )


def _quantile(column: str, fraction: float) -> Column:
    size = f"_size_{column}"
    cumulative_count = f"_reached_{column}"
    position = f"{float(fraction)}D * ({size} - 1)"
    low = f"min(if({cumulative_count} > {position}, value, NULL))"
    high = f"min(if({cumulative_count} - 1 >= {position}, value, NULL))"
    weight = f"({float(fraction)}D * (max({size}) - 1) % 1)"
    interpolated = (
        f"if({low} = {high}, {low}, {low} * (1 - {weight}) + {high} * {weight})"
    )
    return F.expr(f"if(max({size}) > 0, {interpolated}, NULL)")
