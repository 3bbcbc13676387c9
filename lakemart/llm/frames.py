"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.functions.literals import long_array
from lakemart.operators.ranking import add_row_index
from lakemart.session import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def unique_column_name(df: DataFrame, name: str = "_found") -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def content_hash(df: DataFrame) -> Column:
    """Hash all hashable columns, for use as a tiebreaker that is independent of row order."""
    names = [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return F.xxhash64(*("`" + name.replace("`", "``") + "`" for name in names))


def annotate(
    df: DataFrame,
    lookup_df: DataFrame,
    join_condition: Callable[[Column], Column],
    derive_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join `lookup_df` on `join_condition` and add the columns returned by `derive_columns`.

    Both callbacks receive the lookup row as a struct, which avoids column name collisions. The
    struct is null for unmatched rows.
    """
    name = unique_column_name(df)
    joined = df.join(
        lookup_df.select(F.struct("*").alias(name)), join_condition(F.col(name)), "left"
    )
    return joined.withColumns(dict(derive_columns(F.col(name)))).drop(name)


def with_planned_columns(
    df: DataFrame, measure: Column, build_plan: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute new columns on a narrow projection and join them back, preserving duplicate rows.

    `build_plan` receives a unique row id (`serial`), a row hash (`content`) and `measure`. It
    returns `serial` and the new columns. The full rows are computed once and shuffled once.
    """
    row_id_col = unique_column_name(df, "_serial")
    indexed_df = materialize(df.withColumn(row_id_col, F.monotonically_increasing_id()))
    projection = (
        F.col(row_id_col).alias("serial"),
        content_hash(df).alias("content"),
        measure,
    )
    plan_df = build_plan(indexed_df.select(*projection))
    return annotate(
        indexed_df,
        plan_df,
        lambda plan_row: F.col(row_id_col) == plan_row.serial,
        lambda plan_row: {
            name: plan_row[name] for name in plan_df.columns if name != "serial"
        },
    ).drop(row_id_col)


def with_global_rank(df: DataFrame, *order_by: str) -> DataFrame:
    """Add a zero-based global `rank`. Partitions are balanced if the sort key has no ties."""
    return add_row_index(
        df.repartitionByRange(*order_by).sortWithinPartitions(*order_by), "rank"
    )


def hash_sample(df: DataFrame, key: str, size: int) -> DataFrame:
    """Return up to `size` rows with the lowest key hashes. Keys must be unique."""
    # Without this prefilter, every task would send `size` rows to the task that applies the limit.
    fraction = (2 * size + 100) / max(df.count(), 1)
    uniform_hash = F.shiftrightunsigned(F.xxhash64(key), 11) / 2**53
    return df.filter(uniform_hash < fraction).orderBy(uniform_hash, key).limit(size)


def count_below(sorted_values: Sequence[int], value: Column) -> Column:
    """Count the elements of ascending `sorted_values` that are less than `value`, by binary search."""
    values = F.expr(long_array(sorted_values))

    def advance(count: Column, stride: Column) -> Column:
        return F.when(
            F.get(values, count + stride - 1) < value, count + stride
        ).otherwise(count)

    strides = [1 << bit for bit in range(len(sorted_values).bit_length(), -1, -1)]
    return F.aggregate(F.lit(strides), F.lit(0), advance)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable eager shuffle cleanup in this context, so each job's files are deleted when it ends."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialize_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Materialize the small result of a large shuffle and free the shuffle's disk space."""
    with freeing_shuffles(df.sparkSession):
        return materialize(df.select("*"))
