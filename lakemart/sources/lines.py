"""Parsers for source files represented as rows of `file_name`, `line_no` and `line_bytes`.

Each line is parsed by the task that reads it, so even a single large file is processed in
parallel across the cluster.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.functions.files import (
    CENSUS_FILES,
    EXAM_FILES,
    ITEM_FILES,
    infer_dataset,
    extract_year,
)
from lakemart.functions.literals import literal_array
from lakemart.functions.parsing import parse_decimal, parse_integer, split_fields
from lakemart.layouts import ITEMS, NEW_EXAM, NEW_LAYOUT_SINCE, OLD_EXAM, CensusLayout
from lakemart.operators.joins import lookup_join
from lakemart.operators.ranking import rank_from_counts
from lakemart.operators.structure import union_all
from lakemart.session import materialize, create_literal_table
from lakemart.sources.filesystem import FileSystem, escape_glob, is_hidden, is_marker
from lakemart.sources.raw_bytes import split_lines

ENCODING = "ISO-8859-1"
IS_OLD_EXAM = f"int(file_year) < {NEW_LAYOUT_SINCE}"
IS_NON_EMPTY = "line_bytes NOT IN (X'', X'0D')"
IS_RECORD = f"line_no > 1 AND {IS_NON_EMPTY}"
_TEXT = rf"trim(TRAILING '\r' FROM decode(line_bytes, '{ENCODING}'))"
_PARSERS = {"double": parse_decimal, "int": parse_integer}


def read_file_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's top-level files as numbered lines, including hidden and empty files.

    Lines are split on LF only, and all other bytes are preserved. `is_open` is true for a final
    line with no trailing LF. Line numbers are derived from per-split line counts, so no file has
    to be sorted or moved to a single partition.
    """
    if not FileSystem(spark, folder).exists(folder):
        raise FileNotFoundError(folder)
    sizes = delivered_sizes(spark, folder)
    lines_df = read_unnumbered_lines(spark, folder, sizes)
    split_stats_df = lines_df.groupBy("file_name", "split").agg(
        F.count("*").alias("weight"),
        F.min("serial").alias("first"),
        F.sum(F.length("line_bytes") + 1).alias("bytes"),
    )
    # Hadoop strips the byte order mark (BOM) and does not report a missing trailing LF. Infer both
    # from the file size minus the bytes counted: +3 for a BOM and -1 for a missing LF.
    offsets_df = (
        rank_from_counts(split_stats_df, ["file_name"], "split")
        .join(
            create_literal_table(spark, sizes.items(), "file_name string, size long"),
            "file_name",
        )
        .selectExpr(
            *("file_name", "split", "group_size", "below + 1 - first AS shift"),
            "size - sum(bytes) OVER (PARTITION BY file_name) AS unexplained",
        )
    )
    joined_df = lookup_join(lines_df, materialize(offsets_df), ["file_name", "split"])
    return joined_df.withColumn("line_no", F.expr("serial + shift")).selectExpr(
        "file_name",
        "line_no",
        "IF(line_no = 1 AND unexplained > 0, X'EFBBBF' || line_bytes, line_bytes) AS line_bytes",
        "line_no = group_size AND unexplained IN (-1, 2) AS is_open",
    )


def delivered_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Return a name-to-size mapping of a folder's top-level files, excluding Hadoop markers."""
    sizes = FileSystem(spark, folder).file_sizes(folder)
    return {name: size for name, size in sizes.items() if not is_marker(name)}


def read_unnumbered_lines(
    spark: SparkSession, folder: str, sizes: Mapping[str, int]
) -> DataFrame:
    """Read lines with `split` and `serial` as sort keys. An empty file yields one empty line."""
    empty_file_rows = [(name, 0, 0, b"") for name, size in sizes.items() if not size]
    dfs = [
        create_literal_table(
            spark,
            empty_file_rows,
            "file_name string, split long, serial long, line_bytes binary",
        )
    ]
    if visible_paths := [
        escape_glob(f"{folder}/{name}") for name in sizes if not is_hidden(name)
    ]:
        dfs.append(
            spark.read.text(visible_paths, lineSep="\n").selectExpr(
                "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
                "_metadata.file_block_start AS split",
                "monotonically_increasing_id() AS serial",
                "binary(value) AS line_bytes",
            )
        )
    if hidden_sizes := {name: size for name, size in sizes.items() if is_hidden(name)}:
        dfs.append(split_lines(spark, folder, hidden_sizes))
    return union_all(dfs)


def with_file_metadata(lines_df: DataFrame) -> DataFrame:
    """Add `dataset` and `file_year` from the file name; each is null if it cannot be inferred."""
    return lines_df.withColumns(
        {"dataset": infer_dataset("file_name"), "file_year": extract_year("file_name")}
    )


def select_files(
    lines_df: DataFrame,
    dataset: str,
    name_pattern: str | None = None,
    required: bool = True,
) -> DataFrame:
    """Filter lines by dataset and, optionally, by file name pattern."""
    filtered_df = with_file_metadata(lines_df).filter(F.col("dataset") == dataset)
    if name_pattern is not None:
        filtered_df = filtered_df.filter(F.col("file_name").rlike(name_pattern))
    if required and filtered_df.isEmpty():
        raise FileNotFoundError(
            f"No {dataset} file matches {name_pattern or 'any name'!r}"
        )
    return filtered_df


def headers(lines_df: DataFrame) -> DataFrame:
    """Parse each file's first line into a `header` array of lowercased column names."""
    names = split_fields(f"lower({_TEXT})")
    return (
        lines_df.filter("line_no = 1")
        .withColumn("header", names)
        .drop("line_no", "line_bytes")
    )


def records(lines_df: DataFrame) -> DataFrame:
    """Return the non-empty lines after the header, each split into a `fields` array."""
    return lines_df.filter(IS_RECORD).withColumn("fields", split_fields(_TEXT))


def apply_types(raw_df: DataFrame, layout: Mapping[str, str]) -> DataFrame:
    """Cast string columns to the types in `layout`. Malformed numbers become null."""
    return raw_df.withColumns(
        {
            name: _PARSERS[layout[name]](name)
            for name in raw_df.columns
            if layout.get(name) in _PARSERS
        }
    )


def read_exam(
    lines_df: DataFrame, name_pattern: str | None = None, required: bool = True
) -> DataFrame:
    """Parse the 78 fields common to both exam layouts, using the layout for each file's year."""
    old_indexes = {name: index for index, name in enumerate(OLD_EXAM)}
    exam_df = select_files(lines_df, EXAM_FILES, name_pattern, required).filter(
        "file_year IS NOT NULL"
    )
    raw_df = (
        records(exam_df)
        .withColumn("is_old", F.expr(IS_OLD_EXAM))
        .selectExpr(
            "file_name",
            "file_year",
            *(
                f"{_field_at(f'if(is_old, {old_indexes[name]}, {index})')} AS {name}"
                for index, name in enumerate(NEW_EXAM)
            ),
        )
    )
    return apply_types(raw_df, NEW_EXAM)


def read_items(
    lines_df: DataFrame, name_pattern: str | None = None, required: bool = True
) -> DataFrame:
    """Parse item fields by position, adding the file's year as `ano_prova`."""
    items_df = select_files(lines_df, ITEM_FILES, name_pattern, required).filter(
        "file_year IS NOT NULL"
    )
    exprs = (f"{_field_at(index)} AS {name}" for index, name in enumerate(ITEMS))
    raw_df = records(items_df).selectExpr("file_name", "file_year AS ano_prova", *exprs)
    return apply_types(raw_df, ITEMS)


def read_census(
    lines_df: DataFrame,
    layout: CensusLayout,
    name_pattern: str | None = None,
    required: bool = True,
) -> DataFrame:
    """Parse the layout's fields as strings, resolving them by name from each file's header."""
    census_df = select_files(lines_df, CENSUS_FILES, name_pattern, required)
    indexes_df = materialize(headers(census_df)).selectExpr(
        "file_name",
        f"transform({literal_array(layout.fields)}, "
        "name -> int(array_position(header, name)) - 1) AS places",
    )
    raw_df = lookup_join(records(census_df), indexes_df, ["file_name"]).selectExpr(
        "file_name", f"transform(places, place -> {_field_at('place')}) AS texts"
    )
    return raw_df.selectExpr(
        "file_name",
        *(f"texts[{index}] AS {name}" for index, name in enumerate(layout.fields)),
    )


def _field_at(index: int | str) -> str:
    """Build a SQL expression for the field at a zero-based index; null if empty or out of range."""
    return f"if(get(fields, {index}) = '', NULL, get(fields, {index}))"
