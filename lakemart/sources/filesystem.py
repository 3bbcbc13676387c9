"""File system operations that Spark's readers and writers do not provide.

These use the Hadoop FileSystem API, so they work with any storage configured on the cluster.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession

# Spark's readers skip files whose names start with one of these characters.
HIDDEN_PREFIXES = "_."


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def is_hidden(name: str) -> bool:
    return name[0] in HIDDEN_PREFIXES or name.endswith("._COPYING_")


def is_marker(name: str) -> bool:
    """Return whether the name is that of a Hadoop success marker or checksum file."""
    return name == "_SUCCESS" or (name.startswith(".") and name.endswith(".crc"))


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list `file_path`, `size_bytes` and `modified_at` without opening any files.

    As in any Spark scan, empty and hidden files are skipped.
    """
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    return files_df.selectExpr(
        "path AS file_path", "length AS size_bytes", "modificationTime AS modified_at"
    )


class FileSystem:
    """Wrapper around the Hadoop FileSystem for a given path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        sc = spark.sparkContext
        self._jvm = sc._jvm
        self._new_array = sc._gateway.new_array
        self._settings = sc._jsc.hadoopConfiguration()
        self._path = self._java("org.apache.hadoop.fs.Path")
        fs = self._path(path).getFileSystem(self._settings)
        self.is_mounted = fs.getScheme() == "file"
        # Use the raw file system on mounted disks to avoid writing a checksum next to every file.
        self._system = fs.getRawFileSystem() if self.is_mounted else fs

    def address(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def file_sizes(self, folder: str) -> dict[str, int]:
        """Return a name-to-size mapping of a folder's top-level files, sorted by name."""
        if not self.exists(folder):
            return {}
        entries = self._system.listStatus(self._path(folder))
        sizes = {
            entry.getPath().getName(): entry.getLen()
            for entry in entries
            if entry.isFile()
        }
        return dict(sorted(sizes.items()))

    def size(self, path: str) -> int:
        return self._system.getFileStatus(self._path(path)).getLen()

    def usage(self, folder: str) -> tuple[int, int]:
        """Return a folder's file count and total size in bytes, including subfolders."""
        summary = self._system.getContentSummary(self._path(folder))
        return summary.getFileCount(), summary.getLength()

    def walk(self, folder: str) -> Iterator[tuple[str, int]]:
        """Recursively yield the fully qualified path and size of each file in a folder."""
        for entry in self._system.listStatus(self._path(folder)):
            path = entry.getPath().toString()
            yield from [(path, entry.getLen())] if entry.isFile() else self.walk(path)

    def first_line(self, path: str, encoding: str) -> str | None:
        """Return the first line of a file, or None if the file is empty."""
        stream = self._system.open(self._path(path))
        stream_reader = self._java("java.io.InputStreamReader")(stream, encoding)
        with closing(self._java("java.io.BufferedReader")(stream_reader)) as reader:
            return reader.readLine()

    def read_text(self, path: str) -> str | None:
        """Return the contents of a small file, or None if it does not exist."""
        if not self.exists(path):
            return None
        with closing(self._system.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str) -> None:
        """Write a small file atomically, so readers see either the old or the new contents."""
        temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
        with closing(self._system.create(self._path(temp_path))) as stream:
            stream.write(text.encode())
        self.publish(temp_path, path)

    def publish(self, temp_path: str, path: str) -> None:
        """Atomically rename a completed file to its final path, overwriting any existing file."""
        source = self._path(temp_path)
        target = self._path(path)
        self._system.mkdirs(target.getParent())
        if not self._system.rename(source, target):
            rename_enum = self._java("org.apache.hadoop.fs.Options$Rename")
            context_class = self._java("org.apache.hadoop.fs.FileContext")
            context = context_class.getFileContext(
                self._system.getUri(), self._settings
            )
            context.rename(
                source, target, self._array(rename_enum, [rename_enum.OVERWRITE])
            )

    def move_folder(self, folder: str, path: str) -> None:
        """Rename a folder to `path`, which must not already exist."""
        self._system.mkdirs(self._path(path).getParent())
        if self.exists(path) or not self._system.rename(
            self._path(folder), self._path(path)
        ):
            raise OSError(f"Could not rename {folder} to {path}")

    def can_relink(self, path: str) -> bool:
        """Return whether the file system supports zero-copy concatenation, as HDFS does."""
        capability = "fs.capability.paths.concat"
        return not self.is_mounted and self._system.hasPathCapability(
            self._path(path), capability
        )

    def relink(self, part_paths: Sequence[str], path: str, size: int) -> None:
        """Concatenate part files into a new file and truncate it to at most `size` bytes.

        The parts must have been written by this run, in the same folder as `path`.
        """
        self._system.create(self._path(path)).close()
        self._system.concat(
            self._path(path), self._array(self._path, map(self._path, part_paths))
        )
        if self.size(path) > size:
            self._system.truncate(self._path(path), size)

    def make_temporary_folder(self, path: str) -> None:
        """Create a temporary folder that is deleted when the application exits."""
        if self.exists(path):
            raise FileExistsError(path)
        self._system.mkdirs(self._path(path))
        self._system.deleteOnExit(self._path(path))

    @contextmanager
    def working_folder(self, path: str) -> Iterator[str]:
        """Create a temporary folder that is deleted when the `with` block exits."""
        self.make_temporary_folder(path)
        try:
            yield path
        finally:
            self._system.delete(self._path(path), True)

    def _java(self, class_name: str):
        return getattr(self._jvm, class_name)

    def _array(self, element_type, items):
        items = list(items)
        array = self._new_array(element_type, len(items))
        for index, item in enumerate(items):
            array[index] = item
        return array
