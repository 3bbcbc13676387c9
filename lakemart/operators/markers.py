"""Imputation of sentinel values that flag implausibly large counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def replace_sentinel_with_max_plus_one(
    df: DataFrame, columns: Sequence[str], sentinel: int, year_col: str
) -> DataFrame:
    """Replace `sentinel` with the column's maximum non-sentinel value for that year, plus one.

    The replacement is null if the year has no other value. The maxima come from a scan of only
    these columns and reach the tasks as a scalar subquery with one entry per four-digit year, so
    the wide rows are neither joined nor shuffled.
    """
    if not columns:
        return df
    max_exprs = ", ".join(
        f"try_add(max(nullif({name}, {sentinel})), 1) AS {name}" for name in columns
    )
    yearly_df = (
        df.dropna(subset=year_col)
        .groupBy(year_col)
        .agg(F.expr(f"struct({max_exprs}) AS above"))
    )
    fill_by_year = yearly_df.agg(
        F.map_from_entries(F.collect_list(F.struct(year_col, "above")))
    ).scalar()
    replacements = {
        name: F.expr(f"if({name} = {sentinel}, _above.{name}, {name})")
        for name in columns
    }
    return (
        df.withColumn("_above", F.try_element_at(fill_by_year, year_col))
        .withColumns(replacements)
        .drop("_above")
    )
