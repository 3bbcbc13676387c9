"""Readers for raw bronze files: semicolon-delimited, Latin-1 encoded, with a header row."""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.functions.checks import validate_year
from lakemart.functions.files import (
    CENSUS_FILES,
    DATASET_MARKERS,
    EXAM_FILES,
    ITEM_FILES,
    YEAR_PATTERN,
)
from lakemart.layouts import ITEMS, NEW_EXAM, CensusLayout, to_ddl, exam_layout
from lakemart.operators.structure import union_all
from lakemart.session import run_concurrently, create_literal_table
from lakemart.sources.filesystem import HIDDEN_PREFIXES, FileSystem, escape_glob
from lakemart.sources.labels import CodeLists
from lakemart.sources.lake import Lake, Table
from lakemart.sources.lines import ENCODING, apply_types


def list_bronze_files(
    lake: Lake, dataset: str, name_pattern: str = ""
) -> dict[str, int]:
    """Return a path-to-size mapping of the dataset's files whose names match `name_pattern`.

    Hidden files such as markers and checksums are excluded. A hidden CSV file raises ValueError,
    because Spark would silently skip it.
    """
    folder = lake.path(Table("bronze", dataset))
    sizes = lake.files.file_sizes(folder)
    names = [name for name in sizes if re.search(name_pattern, name)]
    hidden = {name for name in names if name[0] in HIDDEN_PREFIXES}
    if hidden_csvs := [name for name in hidden if name.lower().endswith(".csv")]:
        raise ValueError(
            f"Spark would skip {hidden_csvs} in {folder}; they need other names"
        )
    return {f"{folder}/{name}": sizes[name] for name in names if name not in hidden}


def read_delimited(
    lake: Lake, paths: Iterable[str], fields: Iterable[str]
) -> DataFrame:
    """Read CSV fields by position as strings, padding short rows and truncating long ones."""
    return lake.spark.read.csv(
        [escape_glob(path) for path in paths],
        to_ddl(dict.fromkeys(fields, "string")),
        sep=";",
        encoding=ENCODING,
        escape='"',
        header=True,
    )


def header_of(files: FileSystem, path: str) -> tuple[str, ...]:
    """Return the lowercased column names from a file's header row."""
    line = files.first_line(path, ENCODING) or ""
    return tuple(next(csv.reader([line.lower()], delimiter=";"))) or ("",)


def read_census_layout(spark: SparkSession, path: str) -> CensusLayout:
    """Infer the census layout from a file whose header lists all fields in the standard order."""
    return CensusLayout.of(header_of(FileSystem(spark, path), path))


@dataclass(frozen=True)
class BronzeFiles:
    """Reader for the raw records in a lake's bronze layer.

    A file's year is the first year in its name. Requesting a year with no files raises an error,
    as does reading a record whose year differs from its file's.
    """

    lake: Lake
    labels: CodeLists
    census_layout: CensusLayout
    name_pattern: str = ""

    def exam(self, years: Sequence[str] | None = None) -> DataFrame:
        """Read exam files using each year's layout, keeping the columns common to both layouts."""
        dfs = [
            _with_file_year(
                read_delimited(self.lake, paths, exam_layout(year)).select(*NEW_EXAM),
                year,
            )
            for year, paths in self._paths(EXAM_FILES, years).items()
        ]
        return apply_types(
            _validate_record_year(self._stacked(dfs, NEW_EXAM), "nu_ano"), NEW_EXAM
        )

    def items(self, years: Sequence[str] | None = None) -> DataFrame:
        """Read item fields by position, adding the file's year as `ano_prova`."""
        dfs = [
            _with_file_year(read_delimited(self.lake, paths, ITEMS), year)
            for year, paths in self._paths(ITEM_FILES, years).items()
        ]
        raw_df = self._stacked(dfs, ITEMS).withColumnRenamed("file_year", "ano_prova")
        return apply_types(raw_df, ITEMS)

    def census(self, years: Sequence[str] | None = None) -> DataFrame:
        """Read the census layout's columns, using one scan per distinct year and header.

        Columns missing from a header are null, except the year, which defaults to the file's year.
        """
        path_groups = defaultdict(list)
        files = self.lake.files
        for year, paths in self._paths(CENSUS_FILES, years).items():
            headers = run_concurrently(
                self.lake.spark, [partial(header_of, files, p) for p in paths]
            )
            for path, header in zip(paths, headers):
                path_groups[year, header].append(path)
        dfs = [
            self._read_by_name(paths, header, year)
            for (year, header), paths in path_groups.items()
        ]
        return _validate_record_year(
            self._stacked(dfs, self.census_layout.fields), "nu_ano_censo"
        )

    def years(self) -> list[str]:
        """Return the sorted years that have an exam, census or item file."""
        return sorted(
            {year for name in DATASET_MARKERS.values() for year in self.years_of(name)}
        )

    def years_of(self, dataset: str) -> list[str]:
        """Return the sorted years for which a dataset has files."""
        return sorted(self._all_paths(dataset))

    def _all_paths(self, dataset: str) -> dict[str, list[str]]:
        by_year = defaultdict(list)
        for path in list_bronze_files(self.lake, dataset, self.name_pattern):
            if year_match := re.search(YEAR_PATTERN, path.rpartition("/")[2]):
                by_year[year_match.group()].append(path)
        return by_year

    def _paths(self, dataset: str, years: Sequence[str] | None) -> dict[str, list[str]]:
        by_year = self._all_paths(dataset)
        missing = [year for year in years or () if year not in by_year]
        if missing or (years is None and not by_year):
            raise FileNotFoundError(
                f"Bronze has no {dataset} file for {missing or 'any year'}"
            )
        return by_year if years is None else {year: by_year[year] for year in years}

    def _stacked(self, dfs: Sequence[DataFrame], fields: Iterable[str]) -> DataFrame:
        """Union the DataFrames, or return an empty one with the same schema if there are none."""
        schema = to_ddl(dict.fromkeys([*fields, "file_year"], "string"))
        return (
            union_all(dfs) if dfs else create_literal_table(self.lake.spark, [], schema)
        )

    def _read_by_name(
        self, paths: Sequence[str], header: Sequence[str], year: str
    ) -> DataFrame:
        expected = self.census_layout.fields
        # Unknown and duplicate columns get positional placeholder names and are then dropped.
        names = [
            name if name in expected and header.index(name) == index else f"_{index}"
            for index, name in enumerate(header)
        ]
        raw_df = _with_file_year(read_delimited(self.lake, paths, names), year)
        defaults = dict.fromkeys(expected, "string(NULL)") | {
            "nu_ano_censo": "file_year"
        }
        exprs = (
            name if name in names else f"{defaults[name]} AS {name}"
            for name in expected
        )
        return raw_df.selectExpr(*exprs, "file_year")


def _with_file_year(df: DataFrame, year: str) -> DataFrame:
    return df.withColumn("file_year", F.lit(year))


def _validate_record_year(df: DataFrame, year_col: str) -> DataFrame:
    return df.withColumn(year_col, validate_year(year_col, F.array("file_year"))).drop(
        "file_year"
    )
