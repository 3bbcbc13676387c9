"""Numbering and ranking of rows within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemart.functions.literals import long_array
from lakemart.session import materialize


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row of each group in the given order.

    Spark applies the group limit before the shuffle, so a skewed group shuffles one row per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def renumber(
    df: DataFrame, column: str, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Replace a column with the row's dense rank by `order_by` within its group, as a string."""
    rank = F.dense_rank().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(column, rank.cast("string"))


def add_row_index(df: DataFrame, column: str) -> DataFrame:
    """Add a contiguous zero-based index, in arbitrary order, without moving rows to one partition.

    Each partition's indices are offset by the total row count of the preceding partitions.
    """
    id_cols = {"_part": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
    tagged_df = materialize(df.withColumns(id_cols))
    partition_stats = (
        tagged_df.groupBy("_part").agg(F.min("_id"), F.count("*")).collect()
    )
    offsets, cumulative_count = {}, 0
    for partition, first_id, count in sorted(partition_stats):
        offsets[partition] = cumulative_count - first_id
        cumulative_count += count
    offset_array = long_array(
        offsets.get(partition, 0) for partition in range(max(offsets, default=0) + 1)
    )
    row_index = F.expr(f"_id + {offset_array}[_part]")
    return tagged_df.withColumn(column, row_index).drop("_part", "_id")


def rank_from_counts(
    counts: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Rank values from a frequency table without sorting the underlying rows.

    `counts` has a `weight` for each value in a group. The result adds `above`, `below` and
    `group_size`: the total weight of larger values, smaller values and the whole group.
    """
    window = Window.partitionBy(*keys).orderBy(value_col)
    running_weight = F.sum("weight").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    group_size = F.sum("weight").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return counts.withColumns(
        {"below": running_weight - F.col("weight"), "group_size": group_size}
    ).withColumn("above", F.expr("group_size - below - weight"))
