"""Readers for source data delivered as a folder of Parquet tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.functions.files import (
    CENSUS_FILES,
    DATASET_MARKERS,
    EXAM_FILES,
    ITEM_FILES,
    extract_year,
)
from lakemart.layouts import ITEMS, NEW_EXAM, OLD_EXAM, CensusLayout, to_ddl
from lakemart.operators.structure import union_all
from lakemart.session import apply_tuning
from lakemart.sources.labels import CodeLists
from lakemart.sources.lake import distinct_years

_LANDED_AT_SCHEMA = {"landed_at": "timestamp_ntz"}
_LANDING_FILES_SCHEMA = {
    "file_path": "string",
    "size_bytes": "bigint",
    "modified_at": "timestamp_ntz",
}


@dataclass(frozen=True)
class DeliveredTables:
    """Reader for the raw tables in `folder`, each a Parquet file or a folder of Parquet files."""

    spark: SparkSession
    folder: str

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> DeliveredTables:
        """Create a reader for `folder` and tune the session for its wide tables."""
        return cls(apply_tuning(spark), folder)

    def exam(self, years: Sequence[str] | None = None) -> DataFrame:
        """Read both exam layouts without deduplicating. Fields missing from a layout are null."""
        df = self._read(
            {**OLD_EXAM, **_LANDED_AT_SCHEMA}, "exam_candidates_old", "exam_candidates"
        )
        return _filter_years(df, "nu_ano", years)

    def census(self, years: Sequence[str] | None = None) -> DataFrame:
        return _filter_years(self._census, "nu_ano_censo", years)

    def items(self, years: Sequence[str] | None = None) -> DataFrame:
        """Read the items of all exam booklets, deriving `ano_prova` from the file name."""
        df = self._read({"file_name": "string", **ITEMS}, "exam_items")
        return _filter_years(
            df.withColumn("ano_prova", extract_year("file_name")), "ano_prova", years
        )

    def years(self) -> list[str]:
        """Return every year that has exam, census or item records."""
        return distinct_years(
            union_all(map(self._year_column, DATASET_MARKERS.values())), "year"
        )

    def years_of(self, dataset: str) -> list[str]:
        """Return the years for which a dataset has records."""
        return distinct_years(self._year_column(dataset), "year")

    def lines(self) -> DataFrame:
        """Read the unparsed files, one row per line."""
        schema = {"file_name": "string", "line_no": "bigint", "line_bytes": "binary"}
        return self._read(schema, "raw_lines")

    def landing_files(self) -> DataFrame:
        """Read the file listing of the landing zone."""
        return self._read(_LANDING_FILES_SCHEMA, "landing_files")

    def linking_answers(self) -> DataFrame:
        """Read the answers of a panel tested on items from all years, one row per sheet and item."""
        string_fields = dict.fromkeys(
            ("sg_area", "co_item", "tx_resposta", "tx_gabarito"), "string"
        )
        return self._read({"sheet_id": "bigint", **string_fields}, "linking_answers")

    def code_labels(self) -> DataFrame:
        schema = dict.fromkeys(("field_name", "raw_code", "label_text"), "string")
        return self._read(schema, "code_labels")

    @cached_property
    def labels(self) -> CodeLists:
        return CodeLists.of(self.code_labels())

    @cached_property
    def census_layout(self) -> CensusLayout:
        return CensusLayout.of(self._census.columns)

    def exam_stream(self, files_per_batch: int = 1000) -> DataFrame:
        """Stream the union of both exam layouts, reading each with its own schema."""
        new_df = self._stream(
            {**NEW_EXAM, **_LANDED_AT_SCHEMA}, "exam_candidates", files_per_batch
        )
        old_df = self._stream(
            {**OLD_EXAM, **_LANDED_AT_SCHEMA}, "exam_candidates_old", files_per_batch
        )
        return new_df.unionByName(old_df.select(new_df.columns))

    def census_stream(self, files_per_batch: int = 1000) -> DataFrame:
        return self._stream(dict(self._census.dtypes), "school_census", files_per_batch)

    def landing_files_stream(self, files_per_batch: int = 1000) -> DataFrame:
        return self._stream(_LANDING_FILES_SCHEMA, "landing_files", files_per_batch)

    @cached_property
    def _census(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/school_census.parquet")

    def _year_column(self, dataset: str) -> DataFrame:
        read_dataset, year_column = {
            EXAM_FILES: (self.exam, "nu_ano"),
            CENSUS_FILES: (self.census, "nu_ano_censo"),
            ITEM_FILES: (self.items, "ano_prova"),
        }[dataset]
        return read_dataset().selectExpr(f"{year_column} AS year")

    def _read(self, schema: Mapping[str, str], *tables: str) -> DataFrame:
        paths = [f"{self.folder}/{table}.parquet" for table in tables]
        return self.spark.read.schema(to_ddl(schema)).parquet(*paths)

    def _stream(
        self, schema: Mapping[str, str], table: str, files_per_batch: int
    ) -> DataFrame:
        reader = self.spark.readStream.schema(to_ddl(schema))
        # Use a glob: a plain path must be a directory, but a glob can also match a single file.
        pattern = f"{self.folder}/{{{table}}}.parquet"
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(pattern)


def _filter_years(df: DataFrame, column: str, years: Sequence[str] | None) -> DataFrame:
    return df if years is None else df.filter(F.col(column).isin(list(years)))
