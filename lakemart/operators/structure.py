"""DataFrame reshaping: nesting, flattening, renaming, casting and unpivoting columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.functions.literals import literal_array


def nest_columns(
    df: DataFrame, keep_cols: Sequence[str], groups: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Select `keep_cols` unchanged and nest each group of columns into a struct."""
    structs = [
        f"struct({', '.join(fields)}) AS {group}" for group, fields in groups.items()
    ]
    return df.selectExpr(*keep_cols, *structs)


def flatten(df: DataFrame) -> DataFrame:
    """Expand each top-level struct column into its fields."""
    return df.select(
        [
            f"`{name}`.*" if dtype.startswith("struct") else f"`{name}`"
            for name, dtype in df.dtypes
        ]
    )


def lowercase_column_names(df: DataFrame) -> DataFrame:
    """Convert all column names to lowercase."""
    return df.toDF(*(name.lower() for name in df.columns))


def convert_by_prefix(
    df: DataFrame, converters: Mapping[str, Callable[[str], Column]]
) -> DataFrame:
    """Convert every column whose name begins with a given prefix, in one projection."""
    return df.withColumns(
        {
            name: convert(name)
            for prefix, convert in converters.items()
            for name in df.columns
            if name.startswith(prefix)
        }
    )


def columns_to_array(columns: Iterable[str], element_type: str = "string") -> Column:
    """Combine columns into an array of the given element type, preserving nulls."""
    return F.expr(
        f"array({', '.join(f'CAST({column} AS {element_type})' for column in columns)})"
    )


def melt(
    df: DataFrame,
    id_cols: Sequence[Column | str],
    columns: Mapping[str, str] | Sequence[str],
    name_col: str,
    value_col: str,
) -> DataFrame:
    """Unpivot to one row per input row and column, holding that column's name and value.

    `columns` may map output names to source expressions. Unlike `unpivot`, which compiles a
    projection per column, this keeps the generated code small with hundreds of columns.
    """
    exprs = (
        columns
        if isinstance(columns, Mapping)
        else {column: column for column in columns}
    )
    return map_positions_to_names(
        melt_by_position(df, id_cols, exprs.values(), name_col, value_col),
        name_col,
        exprs,
    )


def melt_by_position(
    df: DataFrame,
    id_cols: Sequence[Column | str],
    columns: Iterable[str],
    pos_col: str,
    value_col: str,
) -> DataFrame:
    """Unpivot like `melt`, but emit zero-based positions, which are cheaper to group by."""
    # Build the array in a separate projection so the explode still gets codegen when the table is
    # too wide for it. The outer variant avoids Spark's inferred non-empty filter.
    array_df = df.select(*id_cols, F.expr(f"array({', '.join(columns)}) AS _values"))
    return array_df.select(
        "*", F.posexplode_outer("_values").alias(pos_col, value_col)
    ).drop("_values")


def map_positions_to_names(
    df: DataFrame, column: str, names: Iterable[str]
) -> DataFrame:
    """Replace each zero-based position in `column` with the corresponding entry of `names`."""
    return df.withColumn(column, F.expr(f"{literal_array(names)}[{column}]"))


def union_all(dfs: Iterable[DataFrame], allow_missing: bool = False) -> DataFrame:
    """Union by column name, keeping duplicates; `allow_missing` fills missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allow_missing), dfs)


def replicate(df: DataFrame, num_copies: int) -> DataFrame:
    """Repeat each row `num_copies` times, multiplying the partition count without a shuffle."""
    if num_copies < 1:
        raise ValueError(f"At least one copy is needed, not {num_copies}")
    return union_all([df] * num_copies)


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan that would leave most cores idle, before expensive per-row work.

    An input that already has enough partitions is returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = df.select().rdd.getNumPartitions()
    return df if 2 * num_partitions > cores else df.repartition(cores)
