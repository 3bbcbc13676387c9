"""One-hot encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.operators.joins import collect_bounded

MAX_CATEGORIES = 2_000


def collect_categories(df: DataFrame, column: str, limit: int = MAX_CATEGORIES) -> list:
    """Collect a column's distinct non-null values, sorted for a deterministic order.

    Each value becomes a column, so more than `limit` values raises a ValueError.
    """
    values = df.select(column).dropna().distinct()
    return sorted(
        row[0] for row in collect_bounded(values, limit, f"values of {column}")
    )


def one_hot_encode(
    df: DataFrame, column: str, categories: list | None = None
) -> DataFrame:
    """Add indicators `column_0`, `column_1`, ...: 1 for the row's category, otherwise 0.

    Nulls stay null. Pass the `categories` of an earlier run to encode new data with the same schema.
    """
    if categories is None:
        categories = collect_categories(df, column)
    return df.withColumns(
        {
            f"{column}_{index}": (F.col(column) == category).cast("int")
            for index, category in enumerate(categories)
        }
    )
