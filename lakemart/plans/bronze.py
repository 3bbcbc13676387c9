"""Bronze layer: route raw source files into one folder per dataset, preserving their bytes."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemart.functions.files import base_name, infer_dataset, normalize_name
from lakemart.operators.joins import lookup_join
from lakemart.operators.ranking import add_row_index
from lakemart.session import materialize, run_concurrently, create_literal_table
from lakemart.sources.filesystem import FileSystem, is_marker, list_files
from lakemart.sources.lake import Lake, Table
from lakemart.sources.lines import delivered_sizes
from lakemart.sources.raw_bytes import (
    ConcatSpec,
    concat_parts,
    is_reachable,
    list_names,
    move_files,
)

LANDING = Table("transient", "landing")
MOVE_PLAN = Table("transient", "move-plan")
ROUTING_ERRORS = Table("transient", "routing-errors")
STORED_FILES = Table("transient", "stored-files")
INGEST_ERRORS = Table("transient", "ingest-errors")

CSV_NAME_PATTERN = r"(?i)\.csv\z"
LINES_PER_PART = 250_000

_log = logging.getLogger(__name__)


class RejectedFilesError(RuntimeError):
    """Raised when source files cannot be routed to the bronze layer."""


def route(listing: DataFrame, name_pattern: str = CSV_NAME_PATTERN) -> DataFrame:
    """Resolve the dataset and target path of each listed file whose name matches the pattern.

    Routing depends only on the file name, not on its source folder.
    """
    named_df = listing.withColumn("name", base_name("file_path"))
    matched_df = named_df.filter(F.col("name").rlike(name_pattern))
    return matched_df.withColumn("dataset", infer_dataset("name")).select(
        "file_path",
        "dataset",
        target_path("name"),
        F.col("dataset").isNotNull().alias("accepted"),
        "size_bytes",
    )


def plan_moves(
    lake: Lake,
    listing: DataFrame,
    name_pattern: str = CSV_NAME_PATTERN,
    strict: bool = False,
) -> None:
    """Write the routes to `MOVE_PLAN` and unroutable files to `ROUTING_ERRORS`.

    Errors are logged, or raised if `strict`. The landing zone is not modified.
    """
    lake.write(route(listing, name_pattern), MOVE_PLAN)
    rejected_df = lake.read(MOVE_PLAN).filter("NOT accepted")
    errors = rejected_df.selectExpr("file_path", "'unrecognised' AS error")
    _report_errors(lake, errors, ROUTING_ERRORS, strict)


def list_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list each file's `file_path` and `size_bytes`, including hidden and empty files."""
    listing = list_files(spark, folder).drop("modified_at")
    fs = FileSystem(spark, folder)
    if listing.count() == fs.usage(folder)[0]:
        return listing
    entries = (
        file for file in fs.walk(folder) if not is_marker(file[0].rpartition("/")[2])
    )
    return create_literal_table(spark, entries, "file_path string, size_bytes long")


def move_landed_files(lake: Lake, name_pattern: str = "", strict: bool = False) -> None:
    """Move files matching `name_pattern` from the `LANDING` folder to their bronze folders.

    Files are renamed, not copied, on the executors if they can access the storage. Matching files
    with an unknown dataset or a conflicting target path stay in place and are recorded in
    `INGEST_ERRORS`. Errors are logged, or raised if `strict`.
    """
    landing = lake.files.address(lake.path(LANDING))
    if use_executors := is_reachable(landing):
        file_names = list_names(lake.spark, landing)
    else:
        sizes = delivered_sizes(lake.spark, landing)
        file_names = create_literal_table(lake.spark, zip(sizes), "file_name string")
    files = materialize(_with_target_paths(file_names, name_pattern))
    source = F.concat(F.lit(f"{landing}/"), "file_name").alias("source")
    accepted_df = files.filter("error IS NULL").select(source, "target_path")
    if use_executors:
        base = F.lit(lake.files.address(lake.base).rstrip("/") + "/")
        move_files(accepted_df.withColumn("target", F.concat(base, "target_path")))
    else:
        _publish(lake, dict(accepted_df.collect()))
    _report_errors(
        lake, files.select("file_name", "error").dropna(), INGEST_ERRORS, strict
    )


def ingest(
    lake: Lake,
    lines: DataFrame,
    name_pattern: str = "",
    strict: bool = False,
    lines_per_piece: int = LINES_PER_PART,
) -> None:
    """Write each matching file in `lines`, byte for byte, to its dataset's bronze folder.

    `STORED_FILES` lists the ingested files. Files with an unknown dataset or a conflicting target
    path are skipped and recorded in `INGEST_ERRORS`. Errors are logged, or raised if `strict`.
    """
    files = materialize(
        _with_target_paths(lines.select("file_name").distinct(), name_pattern)
    )
    accepted_df = files.filter("error IS NULL").drop("error")
    lake.write(write_files(lake, lines, accepted_df, lines_per_piece), STORED_FILES)
    _report_errors(
        lake, files.select("file_name", "error").dropna(), INGEST_ERRORS, strict
    )


def write_files(
    lake: Lake,
    lines: DataFrame,
    files: DataFrame,
    lines_per_piece: int = LINES_PER_PART,
) -> DataFrame:
    """Write each file in `files` to its `target_path` and return it with line and byte counts.

    Each file is sorted and written as parallel parts, concatenated, then renamed into place so
    readers never see a partial file. Lines end in a line feed unless an `is_open` column is true.
    """
    chunked_df = lines.withColumn(
        "piece", F.expr(f"(line_no - 1) DIV {int(lines_per_piece)}")
    )
    is_unterminated = F.col("is_open") if "is_open" in lines.columns else F.lit(False)
    parts = chunked_df.groupBy("file_name", "piece").agg(
        F.count_if(is_unterminated).alias("open_ends")
    )
    staging = lake.path(Table("transient", f"ingest-{uuid.uuid4().hex}"))
    with lake.files.working_folder(staging):
        file_stats = _write_parts(
            chunked_df, parts.join(files, "file_name", "semi"), f"{staging}/pieces"
        )
        manifest = materialize(files.join(file_stats, "file_name"))
        concat_specs, targets = [], {}
        for file in manifest.toLocalIterator():
            paths = [f"{staging}/pieces/{part.name}" for part in file.pieces]
            sizes = [part.file_size for part in file.pieces]
            merged_path = (
                paths[0] if sizes == [file.size_bytes] else f"{paths[0]}.whole"
            )
            if merged_path != paths[0]:
                concat_specs.append(
                    ConcatSpec(merged_path, file.size_bytes, paths, sizes)
                )
            targets[merged_path] = file.target_path
        concat_parts(lake.spark, lake.files, concat_specs)
        if incomplete := [
            targets[s.path] for s in concat_specs if lake.files.size(s.path) != s.size
        ]:
            raise OSError(f"The pieces of {incomplete} were not joined in full")
        _publish(lake, targets)
    return manifest.drop("pieces")


def target_path(name: str) -> Column:
    """Build a file's bronze path from its `dataset` and name, relative to the lake root."""
    path = F.concat(F.lit("bronze/"), "dataset", F.lit("/"), normalize_name(name))
    return path.alias("target_path")


def _with_target_paths(file_names: DataFrame, name_pattern: str) -> DataFrame:
    """Return each matching file with its dataset, target path and an `error` if rejected."""
    matched_df = file_names.filter(F.col("file_name").rlike(name_pattern))
    routed_df = matched_df.withColumn("dataset", infer_dataset("file_name"))
    files_per_target = F.count("*").over(
        Window.partitionBy(F.coalesce("target_path", "file_name"))
    )
    error = F.when(F.isnull("dataset"), "unrecognised").when(
        files_per_target > 1, "shared target"
    )
    return routed_df.select("*", target_path("file_name")).withColumn("error", error)


def _publish(lake: Lake, targets: Mapping[str, str]) -> None:
    moves = (
        partial(lake.files.publish, src, f"{lake.base}/{dst}")
        for src, dst in targets.items()
    )
    run_concurrently(lake.spark, moves)


def _write_parts(lines: DataFrame, parts: DataFrame, folder: str) -> DataFrame:
    """Write part files to `folder` and return each source file's parts, line count and size.

    Each part gets its own partition, so the writer has no reason to reorder its lines.
    """
    tasks = add_row_index(parts, "task")
    (
        lookup_join(lines, tasks, ["file_name", "piece"])
        .repartitionById(max(1, tasks.count()), F.col("task").cast("int"))
        .sortWithinPartitions("line_no")
        .select(F.col("line_bytes").cast("string"))
        .write.option("maxRecordsPerFile", 0)
        .text(folder, compression="none", lineSep="\n")
    )
    part_stats = (
        lines.sparkSession.read.text(folder, lineSep="\n")
        .groupBy(F.col("_metadata.file_name").alias("name"), "_metadata.file_size")
        .count()
        .withColumn("task", F.regexp_extract("name", r"^part-(\d+)", 1).cast("long"))
    )
    return (
        part_stats.join(tasks, "task")
        .groupBy("file_name")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(piece, name, file_size))) AS pieces"
            ),
            F.sum("count").alias("line_count"),
            F.expr("sum(file_size - open_ends) AS size_bytes"),
        )
    )


def _report_errors(lake: Lake, errors: DataFrame, table: Table, strict: bool) -> None:
    lake.write(errors, table)
    if count := lake.read(table).count():
        message = (
            f"{count} files were not accepted; they are listed in {lake.path(table)}"
        )
        if strict:
            raise RejectedFilesError(message)
        _log.error(message)
