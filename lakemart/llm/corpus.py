"""Helpers for reading a corpus and joining operator results back to its documents."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.llm.frames import annotate

# Characters that delimit words.
WHITE_SPACE = " \t\n\x0b\x0c\r"
DOCUMENT_KEY = ("doc_id", "version")

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from a directory."""
    return read_corpus(spark, f"{directory}/{name}.parquet")


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet, limiting the session's Arrow batches to 4 MB unless already configured."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")
    return spark.read.parquet(path)


def encode_utf8(text: Column | str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


@dataclass(frozen=True)
class DocumentColumns:
    """Names of the columns that hold a document's integer id and its text.

    Rows with the same id and text are one document and always get the same result. Rows that share
    only the id are different documents, distinguished by `version`, a hash of the text.
    """

    id: str = "doc_id"
    text: str = "text"

    @property
    def key(self) -> tuple[Column, Column]:
        return F.col(self.id).cast("long"), F.hash(self.text)

    def texts(self, docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
        """Select `doc_id`, `version`, the UTF-8 encoded text as `body`, and any `extra_cols`."""
        doc_id, version = self.key
        body = encode_utf8(self.text).alias("body")
        return docs.select(
            doc_id.alias("doc_id"), version.alias("version"), body, *extra_cols
        )

    def annotate(
        self,
        docs: DataFrame,
        results: DataFrame,
        derive_columns: Callable[[Column], Mapping[str, Column]],
    ) -> DataFrame:
        """Join `results` to `docs` on the document key and add the columns from `derive_columns`.

        `derive_columns` receives the matching row as a struct, which is null if there is no match.
        """
        doc_id, version = self.key

        def join_condition(result: Column) -> Column:
            return (doc_id == result.doc_id) & (version == result.version)

        return annotate(docs, results, join_condition, derive_columns)
