"""Data lake tables identified by root, namespace, layer and name."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakemart.functions.checks import WrongYearError, validate_year, raising_wrong_year
from lakemart.functions.files import YEAR_PATTERN
from lakemart.operators.joins import collect_bounded
from lakemart.session import create_scratch_folder
from lakemart.sources.filesystem import FileSystem

LAYERS = ("transient", "bronze", "silver", "gold")

# Spark's CSV defaults would trim values, corrupt quotes and drop rows consisting of a single null.
_FORMAT_DEFAULTS = {
    "csv": {
        "header": "true",
        "escape": '"',
        "nullValue": r"\N",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
}
_WRITING, _COMPLETE = "writing", "complete"


class SchemaChangeError(ValueError):
    """Raised when an append or partition overwrite does not match the table's schema."""


class IncompleteTableError(RuntimeError):
    """Raised when a table has a partition write that started but has not completed."""


@dataclass(frozen=True)
class Table:
    """A table's location within a lake and its storage settings."""

    layer: str
    name: str
    partition_by: tuple[str, ...] = ()
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, hash=False)

    def __post_init__(self) -> None:
        if self.layer not in LAYERS:
            raise ValueError(f"Unknown layer {self.layer!r}; choose from {LAYERS}")


@dataclass(frozen=True)
class Lake:
    """Reader and writer for the tables under `root/namespace`, each a folder of Spark data files.

    Each table's schema is stored alongside its data, so years written as strings are read back as
    strings and empty tables keep their columns.
    """

    spark: SparkSession
    root: str
    namespace: str = ""

    @classmethod
    def scratch(cls, spark: SparkSession, namespace: str = "") -> Lake:
        """Create an empty lake in the shared scratch folder, deleted when the application exits."""
        return cls(spark, create_scratch_folder(spark), namespace)

    @cached_property
    def files(self) -> FileSystem:
        return FileSystem(self.spark, self.root)

    @property
    def base(self) -> str:
        """The base folder containing the four layers."""
        return "/".join(
            part for part in (self.root.rstrip("/"), self.namespace) if part
        )

    def path(self, table: Table) -> str:
        return f"{self.base}/{table.layer}/{table.name}"

    def schema(self, table: Table) -> StructType | None:
        """Return the table's stored schema, or None if no write has completed."""
        schema_json = self.files.read_text(f"{self._readable_path(table)}/_schema.json")
        return StructType.fromJson(json.loads(schema_json)) if schema_json else None

    def read(self, table: Table, schema: StructType | str | None = None) -> DataFrame:
        """Read a table using `schema`, falling back to the stored schema and then to inference."""
        schema = schema or self.schema(table)
        if isinstance(schema, str):
            schema = StructType.fromDDL(schema)
        path = self._readable_path(table)
        df = self.spark.read.load(path, table.format, schema, **_options(table))
        return (
            df if schema is None else df.select([f"`{name}`" for name in schema.names])
        )

    def write(self, df: DataFrame, table: Table, mode: str = "overwrite") -> None:
        """Write a DataFrame with the given Spark save mode. Only 'overwrite' may change the schema.

        An overwrite writes to a swap folder, which is exchanged with the table folder once the
        write completes. On failure the old data stays readable; on success it is retained in the
        swap folder.
        """
        self._settle(table)
        if mode == "overwrite" and self.schema(table) is not None:
            self._save(df, _spare(table), mode)
            self.files.move_folder(self.path(table), self._parking(table))
            self._settle(table)
        elif mode != "ignore" or not self.files.exists(self.path(table)):
            self._save(df, table, mode)

    def forget_previous(self, table: Table) -> None:
        """Overwrite the swap folder with the current data to permanently purge deleted rows."""
        if self.files.exists(self.path(_spare(table))):
            self._save(self.read(table), _spare(table), "overwrite")

    def overwrite_partitions(self, df: DataFrame, table: Table) -> None:
        """Dynamically overwrite the partitions present in `df` once all tasks have succeeded."""
        self._settle(table)
        self._require_same_schema(df, table)
        self._writer(df, table, "dynamic").mode("overwrite").save(self.path(table))
        self._store_schema(df, table)

    def replace_years(
        self, df: DataFrame, table: Table, years: Sequence[str], run_id: str = ""
    ) -> None:
        """Overwrite the given year partitions with `df`, leaving all other years untouched.

        Years with no input rows are truncated. The input is scanned once, and a row from any other
        year aborts the write before anything is replaced. Each year is marked as in progress
        during the write, then as complete with `run_id`.
        """
        (year_col,) = table.partition_by
        _validate_years(years)
        self._settle(table)
        self._require_same_schema(df, table)
        allowed_years = F.lit(list(years)).cast("array<string>")
        validated_df = df.withColumn(year_col, validate_year(year_col, allowed_years))

        # Spark only overwrites partitions that receive rows. Any that keep this marker are stale.
        folders = [f"{self.path(table)}/{year_col}={year}" for year in years]
        for folder in filter(self.files.exists, folders):
            self.files.write_text(f"{folder}/_outdated", "")
        previous_statuses = self._marks(table)
        self._mark(table, dict.fromkeys(years, _WRITING))
        try:
            with raising_wrong_year():
                self.overwrite_partitions(validated_df, table)
        except WrongYearError:
            self._mark(
                table, {year: previous_statuses.get(year, _COMPLETE) for year in years}
            )
            raise
        for folder in folders:
            if self.files.exists(f"{folder}/_outdated"):
                empty_writer = df.drop(year_col).limit(0).write.mode("overwrite")
                empty_writer.save(folder, table.format, **_options(table))
        self._mark(table, dict.fromkeys(years, f"{_COMPLETE} {run_id}"))

    @contextmanager
    def staged(self, df: DataFrame, table: Table) -> Iterator[Table]:
        """Write `df` once to a staging table, so that `adopt_year` can commit it year by year.

        The staging table has the same layout as `table` and is deleted when the `with` block exits.
        """
        staging_table = replace(
            table, layer="transient", name=f"{table.name}-{uuid.uuid4().hex}"
        )
        with self.files.working_folder(self.path(staging_table)):
            with raising_wrong_year():
                self._save(df, staging_table, "append")
            yield staging_table

    def adopt_year(
        self, staging_table: Table, table: Table, year: str, run_id: str = ""
    ) -> None:
        """Commit one staged year as `replace_years` would. New partitions are moved into place."""
        (year_col,) = table.partition_by
        _validate_years([year])
        df = self.read_year(staging_table, year)
        source, target = (
            f"{self.path(t)}/{year_col}={year}" for t in (staging_table, table)
        )
        self._settle(table)
        if self.files.exists(target) or not self.files.exists(source):
            self.replace_years(df, table, [year], run_id)
            return
        self._require_same_schema(df, table)
        self._mark(table, {year: _WRITING})
        self.files.move_folder(source, target)
        self._store_schema(df, table)
        self._mark(table, {year: f"{_COMPLETE} {run_id}"})

    def read_year(self, table: Table, year: str) -> DataFrame:
        """Read a single year partition without listing the other partitions."""
        (year_col,) = table.partition_by
        schema = self.schema(table)
        folder = f"{self.path(table)}/{year_col}={year}"
        paths = [folder] if self.files.exists(folder) else []
        df = self.spark.read.load(paths, table.format, schema, **_options(table))
        return df.withColumn(year_col, F.lit(year))

    def years_written_by(self, table: Table, run_id: str) -> set[str]:
        """Return the years whose latest write was completed by the given run."""
        statuses = self._marks(table)
        return {
            year
            for year, status in statuses.items()
            if status == f"{_COMPLETE} {run_id}"
        }

    def read_complete(self, table: Table) -> DataFrame:
        """Read a table, raising an error if any year has an in-progress or interrupted write."""
        incomplete = [
            year for year, status in self._marks(table).items() if status == _WRITING
        ]
        if incomplete:
            raise IncompleteTableError(
                f"{self.path(table)} has unfinished years: {incomplete}"
            )
        return self.read(table)

    def _save(self, df: DataFrame, table: Table, mode: str) -> None:
        writer = self._writer(df, table, "static")
        if mode == "append":
            self._require_same_schema(df, table)
            # With the default attempt ID, files left by a killed job would also be committed.
            writer = writer.option(
                "mapreduce.job.application.attempt.id", uuid.uuid4().int % 2**31
            )
        writer.mode(mode).save(self.path(table))
        self._store_schema(df, table)

    def _parking(self, table: Table) -> str:
        """Return the temporary path that holds the old data during a folder swap."""
        return f"{self.path(_spare(table))}-parked"

    def _readable_path(self, table: Table) -> str:
        path = self.path(table)
        backup = self._parking(table)
        return (
            path if self.files.exists(path) or not self.files.exists(backup) else backup
        )

    def _settle(self, table: Table) -> None:
        """Complete any pending folder swap, including one started by an earlier run."""
        if self.files.exists(self._parking(table)):
            if not self.files.exists(self.path(table)):
                self.files.move_folder(self.path(_spare(table)), self.path(table))
            self.files.move_folder(self._parking(table), self.path(_spare(table)))
            self.spark.catalog.refreshByPath(self.path(table))

    def _writer(
        self, df: DataFrame, table: Table, overwrite_mode: str
    ) -> DataFrameWriter:
        if null_marker := _options(table).get("nullValue"):
            df = _reject_null_marker(df, null_marker)
        writer = df.write.format(table.format).partitionBy(*table.partition_by)
        return writer.options(**_options(table), partitionOverwriteMode=overwrite_mode)

    def _store_schema(self, df: DataFrame, table: Table) -> None:
        if self.schema(table) is None:
            schema_json = df.schema.toNullable().json()
            self.files.write_text(f"{self.path(table)}/_schema.json", schema_json)

    def _require_same_schema(self, df: DataFrame, table: Table) -> None:
        stored_schema = self.schema(table)
        if (
            stored_schema is not None
            and stored_schema.simpleString() != df.schema.simpleString()
        ):
            raise SchemaChangeError(
                f"The rows do not have the columns of {self.path(table)}"
            )

    def _mark(self, table: Table, statuses: Mapping[str, str]) -> None:
        for year, status in statuses.items():
            self.files.write_text(f"{self.path(table)}/_years/{year}", status)

    def _marks(self, table: Table) -> dict[str, str | None]:
        folder = f"{self.path(table)}/_years"
        years = filter(is_year, self.files.file_sizes(folder))
        return {year: self.files.read_text(f"{folder}/{year}") for year in years}


def min_max_stats_options(*columns: str) -> dict[str, str]:
    """Return Parquet options that enable min/max statistics for the given columns only.

    Statistics cost two comparisons per value written, and allow no data skipping on columns such
    as labels, whose full value range appears on every page.
    """
    stats_key = "parquet.column.statistics.enabled"
    column_options = {f"{stats_key}#{column}": "true" for column in columns}
    return {
        stats_key: "false",
        "parquet.size.statistics.enabled": "false",
        **column_options,
    }


def is_year(value: object) -> bool:
    return isinstance(value, str) and re.fullmatch(YEAR_PATTERN, value) is not None


def distinct_years(df: DataFrame, year_col: str) -> list[str]:
    """Return the sorted distinct years, of which four digits allow at most 10,000."""
    rows = collect_bounded(
        df.select(year_col).distinct(), 10_000, f"values of {year_col}"
    )
    return sorted((row[0] for row in rows), key=str)


def _validate_years(years: Sequence[str]) -> None:
    if malformed := [year for year in years if not is_year(year)]:
        raise ValueError(
            f"Years are written as four digits of text, unlike {malformed}"
        )


def _spare(table: Table) -> Table:
    return replace(table, layer="transient", name=f"{table.layer}-{table.name}-spare")


def _reject_null_marker(df: DataFrame, marker: str) -> DataFrame:
    """Add a check that fails the write on any string that would be read back as null."""
    error_expr = F.raise_error(
        f"The text {marker} stands for null here; choose another nullValue"
    )
    string_cols = {
        name: F.col(f"`{name}`") for name, dtype in df.dtypes if dtype == "string"
    }
    return df.withColumns(
        {
            name: F.when(col == marker, error_expr).otherwise(col)
            for name, col in string_cols.items()
        }
    )


def _options(table: Table) -> dict[str, str]:
    return {**_FORMAT_DEFAULTS.get(table.format, {}), **table.options}
