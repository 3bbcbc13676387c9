"""Lake catalog reports: schemas, record counts and storage sizes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.functions.files import (
    BYTES_PER_UNIT,
    DATASET_MARKERS,
    ITEM_FILES,
    base_name,
    infer_dataset,
    convert_bytes,
    parent_folder,
)
from lakemart.operators.schemas import schema_table
from lakemart.operators.structure import union_all
from lakemart.plans import gold, silver
from lakemart.plans.bronze import LANDING
from lakemart.session import create_literal_table
from lakemart.sources.filesystem import list_files
from lakemart.sources.lake import Lake, Table
from lakemart.sources.lines import (
    IS_NON_EMPTY,
    IS_RECORD,
    delivered_sizes,
    read_unnumbered_lines,
)

SILVER_TITLES = {
    silver.EXAM: "Enem",
    silver.CENSUS: "Censo Escolar",
    silver.ITEMS: "Itens Prova",
}


def schema_catalog(lake: Lake) -> DataFrame:
    """List every column and nested field of the stored silver tables, with its data type."""
    return union_all(
        schema_table(lake.read(table), name) for table, name in SILVER_TITLES.items()
    )


def folder_size(spark: SparkSession, folder: str, unit: str = "b") -> DataFrame:
    """Return a single row with the total `size` of the data files under a folder."""
    total = list_files(spark, folder).selectExpr(
        "coalesce(sum(size_bytes), 0) AS size_bytes"
    )
    return total.select(convert_bytes("size_bytes", unit).alias("size"))


def storage_report(lake: Lake) -> DataFrame:
    """Return the total data file size of each silver and gold table, largest first."""
    sizes = union_all(
        folder_size(lake.spark, lake.path(table)).select(
            F.lit(table.name).alias("table_name"),
            F.lit(table.layer).alias("layer"),
            F.col("size").alias("size_bytes"),
        )
        for table in (*silver.TABLES, *gold.TABLES)
    )
    return sizes.withColumn("size_gb", convert_bytes("size_bytes", "gb")).orderBy(
        F.desc("size_gb")
    )


def folder_sizes(
    listing: DataFrame, units: Sequence[str] = tuple(BYTES_PER_UNIT)
) -> DataFrame:
    """Return the file count and total size of each folder in a listing, excluding subfolders."""
    size_cols = [
        convert_bytes("size_bytes", unit).alias(f"size_{unit}") for unit in units
    ]
    totals = listing.groupBy(parent_folder("file_path").alias("folder")).agg(
        F.count("*").alias("file_count"), F.sum("size_bytes").alias("size_bytes")
    )
    return totals.select("folder", "file_count", *size_cols)


def delivered_dataset_sizes(lines: DataFrame) -> DataFrame:
    """Return file, record and byte counts per dataset from a DataFrame of raw lines."""
    file_stats = lines.groupBy("file_name").agg(
        F.expr(f"count_if({IS_RECORD}) AS row_count"),
        F.expr("sum(length(line_bytes) + 1) AS size_bytes"),
    )
    dataset_stats = file_stats.groupBy(infer_dataset("file_name").alias("dataset")).agg(
        F.count("*").alias("file_count"),
        F.sum("row_count").alias("row_count"),
        F.sum("size_bytes").alias("size_bytes"),
    )
    return _with_unit(dataset_stats.dropna(subset="dataset"))


def stored_dataset_sizes(lake: Lake) -> DataFrame:
    """Return file, record and byte counts per dataset in the bronze layer."""
    folders = folder_inventory(lake).filter("folder LIKE 'bronze/%' AND file_count > 0")
    return _with_unit(
        folders.select(base_name("folder").alias("dataset"), *folders.columns[1:])
    )


def folder_inventory(lake: Lake) -> DataFrame:
    """Return file, record and byte counts for the landing folder and each bronze folder."""
    tables = {
        f"bronze/{name}": Table("bronze", name) for name in DATASET_MARKERS.values()
    }
    folder_stats, line_dfs = [], []
    for folder, table in {"transient": LANDING, **tables}.items():
        sizes = delivered_sizes(lake.spark, lake.path(table))
        folder_stats.append((folder, len(sizes), sum(sizes.values())))
        lines = read_unnumbered_lines(lake.spark, lake.path(table), sizes)
        line_dfs.append(
            lines.withColumns({"folder": F.lit(folder), "filled": F.expr(IS_NON_EMPTY)})
        )
    has_header = "min_by(filled, struct(split, serial))"
    row_counts = (
        union_all(line_dfs)
        .groupBy("folder", "file_name")
        .agg(F.expr(f"count_if(filled) - int({has_header}) AS records"))
        .groupBy("folder")
        .agg(F.sum("records").alias("row_count"))
    )
    folders = create_literal_table(
        lake.spark, folder_stats, "folder string, file_count long, size_bytes long"
    )
    totals = folders.join(row_counts, "folder", "left").fillna(0)
    return totals.select("folder", "file_count", "row_count", "size_bytes")


def _with_unit(dataset_stats: DataFrame) -> DataFrame:
    is_small = F.col("dataset") == ITEM_FILES
    size = F.when(is_small, convert_bytes("size_bytes", "mb")).otherwise(
        convert_bytes("size_bytes", "gb")
    )
    unit = F.when(is_small, "mb").otherwise("gb")
    return dataset_stats.withColumns({"unit": unit, "size_in_unit": size})
