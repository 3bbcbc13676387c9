"""Publish the gold tables to the Spark catalog so that users can query them by name."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.functions.literals import literal
from lakemart.operators.structure import melt_by_position, union_all
from lakemart.plans import gold
from lakemart.session import create_literal_table
from lakemart.sources.lake import IncompleteTableError, Lake, Table


def publish(lake: Lake, database: str) -> list[str]:
    """Register the stored gold tables as `database.table` and return their qualified names.

    The tables are external, so no data is copied. Republishing points every name at the lake's
    current state. Nothing changes if a gold table is missing, or if a name belongs to a view or
    managed table.
    """
    if not re.fullmatch(r"\w+", database, re.ASCII):
        raise ValueError(
            f"A database name has letters, digits and underscores, unlike {database!r}"
        )
    if missing := [table.name for table in gold.TABLES if not lake.schema(table)]:
        raise IncompleteTableError(f"{lake.base} lacks the gold tables {missing}")
    spark, catalog = lake.spark, lake.spark.catalog
    table_names = {
        table: f"{database}.{gold.view_name(table)}" for table in gold.TABLES
    }
    ddl = {table: lake.read_complete(table).schema.toDDL() for table in gold.TABLES}
    for name in filter(catalog.tableExists, table_names.values()):
        if catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} exists and is not an external table")

    db_path = lake.path(Table("transient", f"database-{database}"))
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {_location(lake, db_path)}"
    )
    for table, name in table_names.items():
        partitioning = "".join(
            f"PARTITIONED BY ({column})" for column in table.partition_by
        )
        location = _location(lake, lake.path(table))
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(
            f"CREATE TABLE {name} ({ddl[table]}) USING parquet {partitioning} LOCATION {location}"
        )
        if table.partition_by:
            catalog.recoverPartitions(name)
    return list(table_names.values())


def column_statistics(spark: SparkSession, table_names: list[str]) -> DataFrame:
    """Return each column's type and exact counts, scanning each catalog table once.

    `top_count` is the number of rows that hold the column's most frequent non-null value.
    """
    columns, unpivoted_dfs = [], []
    for table_idx, name in enumerate(table_names):
        df = spark.table(name)
        columns += [
            (table_idx, i, name, c.lower(), dtype)
            for i, (c, dtype) in enumerate(df.dtypes)
        ]
        # Adding zero normalizes -0.0 to 0.0 so that they count as one value.
        exprs = [
            f"string(`{c}`{' + 0' * (dtype == 'double')})" for c, dtype in df.dtypes
        ]
        unpivoted_dfs.append(
            melt_by_position(
                df, [F.lit(table_idx).alias("table")], exprs, "place", "value"
            )
        )
    counts_df = (
        union_all(unpivoted_dfs)
        .groupBy("table", "place", "value")
        .count()
        .groupBy("table", "place")
        .agg(
            F.sum("count").alias("row_count"),
            F.expr("sum(count) FILTER (WHERE value IS NULL) AS null_count"),
            F.count("value").alias("distinct_count"),
            F.expr("max(count) FILTER (WHERE value IS NOT NULL) AS top_count"),
        )
    )
    schema = (
        "table int, place int, table_name string, column_name string, data_type string"
    )
    stats_df = create_literal_table(spark, columns, schema).join(
        counts_df, ["table", "place"], "left"
    )
    return stats_df.drop("table", "place").fillna(0)


def _location(lake: Lake, path: str) -> str:
    return literal(lake.files.address(path))
