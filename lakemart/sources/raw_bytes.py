"""Byte-level file operations that Spark's readers and writers don't support, run on executors."""

from __future__ import annotations

import os
import re
import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, islice
from typing import NamedTuple

import pyarrow as pa
import pyarrow.fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.session import create_literal_table
from lakemart.sources.filesystem import FileSystem

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPLIT_BYTES = 32 * 1024**2
_BLOCK_BYTES = 1024**2
_LISTING_BATCH_SIZE = 10_000


class ConcatSpec(NamedTuple):
    """An output file at `path`, built from the first `size` bytes of its concatenated parts."""

    path: str
    size: int
    pieces: Sequence[str]
    piece_sizes: Sequence[int]


def concat_parts(
    spark: SparkSession, files: FileSystem, specs: Sequence[ConcatSpec]
) -> None:
    """Concatenate part files with as much parallelism as the filesystem supports.

    HDFS relinks their blocks. On a mounted disk, one task per part copies it to its offset. Object
    stores only support sequential writes, so there one task streams all the parts of a file.
    """
    if not specs:
        return
    if files.can_relink(specs[0].path):
        for spec in specs:
            files.relink(spec.pieces, spec.path, spec.size)
        return
    copies = []
    for spec in specs:
        path, parts = files.address(spec.path), list(map(files.address, spec.pieces))
        if files.is_mounted:
            offsets = accumulate(spec.piece_sizes, initial=0)
            copies += [
                (path, spec.size, [part], offset)
                for part, offset in zip(parts, offsets)
            ]
        else:
            copies.append((path, spec.size, parts, None))
    tasks_df = create_literal_table(
        spark, copies, "path string, size long, pieces array<string>, offset long"
    )
    tasks_df.repartition(len(copies)).mapInArrow(_copy_parts, "path string").count()


def split_lines(spark: SparkSession, folder: str, sizes: dict[str, int]) -> DataFrame:
    """Read files Spark would skip, one row per line: `file_name`, `split`, `serial`, `line_bytes`."""
    folder_uri = FileSystem(spark, folder).address(folder)
    splits = [
        (name, f"{folder_uri}/{name}", start, min(start + SPLIT_BYTES, size))
        for name, size in sizes.items()
        for start in range(0, size, SPLIT_BYTES)
    ]
    tasks_df = create_literal_table(
        spark, splits, "name string, path string, start long, end long"
    )
    schema = "file_name string, split long, serial long, line_bytes binary"
    return tasks_df.repartition(max(len(splits), 1)).mapInArrow(_read_splits, schema)


def is_reachable(uri: str) -> bool:
    """Return whether Arrow, and thus a task, can access the path. Some storage is Hadoop-only."""
    try:
        fs, path = _resolve_filesystem(uri)
        return fs.get_file_info(path).type != pyarrow.fs.FileType.NotFound
    except (OSError, pa.ArrowException):
        return False


def list_names(spark: SparkSession, uri: str) -> DataFrame:
    """List each `file_name` in a folder, non-recursively, excluding Hadoop marker files."""
    folders_df = create_literal_table(spark, [(uri,)], "folder string")
    file_name = F.col("file_name")
    is_marker = (file_name == "_SUCCESS") | (
        file_name.startswith(".") & file_name.endswith(".crc")
    )
    return folders_df.mapInArrow(_list_folders, "file_name string").filter(~is_marker)


def move_files(moves_df: DataFrame) -> None:
    """Rename each `source` to its `target`. Skips files already moved, so retries are safe."""
    num_partitions = moves_df.sparkSession.sparkContext.defaultParallelism
    partitioned_df = moves_df.select("source", "target").repartition(
        num_partitions, "source"
    )
    partitioned_df.mapInArrow(_rename_files, "moved long").count()


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return (tuple(row.values()) for batch in batches for row in batch.to_pylist())


def _resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a Hadoop URI, whose path is not percent-encoded."""
    scheme, host, path = re.fullmatch(
        r"(\w+):(?://([^/]*))?(/.*)", uri, re.DOTALL
    ).groups("")
    fs, root = pyarrow.fs.FileSystem.from_uri(
        f"{scheme.replace('s3a', 's3')}://{host}/"
    )
    return fs, root.rstrip("/") + path


def _read_blocks(uri: str, start: int = 0) -> Iterator[bytes]:
    fs, path = _resolve_filesystem(uri)
    with fs.open_input_file(path) as file:
        file.seek(start)
        while block := file.read(_BLOCK_BYTES):
            yield block


def _copy_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for uri, size, parts, offset in _iter_rows(batches):
        fs, path = _resolve_filesystem(uri)
        if offset is None:
            target = fs.open_output_stream(path, compression=None)
        else:
            target = os.fdopen(os.open(path, os.O_WRONLY | os.O_CREAT, 0o666), "wb")
            target.seek(offset)
        with target:
            for block in (block for part in parts for block in _read_blocks(part)):
                target.write(block[: size - target.tell()])
        yield pa.record_batch({"path": [uri]})


def _list_folders(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (uri,) in _iter_rows(batches):
        fs, path = _resolve_filesystem(uri)
        if fs.type_name == "local":
            names = (entry.name for entry in os.scandir(path) if entry.is_file())
        else:
            entries = fs.get_file_info(pyarrow.fs.FileSelector(path))
            names = (entry.base_name for entry in entries if entry.is_file)
        while chunk := list(islice(names, _LISTING_BATCH_SIZE)):
            yield pa.record_batch({"file_name": chunk})


def _rename_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    folder_cache, moved_count = {}, 0

    def prepare_path(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
        folder, _, name = uri.rpartition("/")
        if folder not in folder_cache:
            fs, path = folder_cache[folder] = _resolve_filesystem(folder)
            fs.create_dir(path)
        return folder_cache[folder][0], f"{folder_cache[folder][1]}/{name}"

    for uris in _iter_rows(batches):
        (fs, source), (_, target) = map(prepare_path, uris)
        try:
            fs.move(source, target)
        except OSError:
            if fs.get_file_info(source).is_file or not fs.get_file_info(target).is_file:
                raise
        moved_count += 1
    yield pa.record_batch({"moved": [moved_count]})


def _read_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the lines that start in each split, looking back one byte and reading past its end."""
    for name, uri, start, end in _iter_rows(batches):
        buffer = bytearray(b"" if start else b"\n")
        for block in _read_blocks(uri, max(start - 1, 0)):
            buffer += block
            if (line_end := buffer.find(b"\n", end - start)) >= 0:
                del buffer[line_end:]
                break
        if lines := bytes(buffer).split(b"\n")[1:]:
            split_columns = {
                "file_name": [name] * len(lines),
                "split": [start] * len(lines),
            }
            yield pa.record_batch(
                {**split_columns, "serial": range(len(lines)), "line_bytes": lines}
            )
