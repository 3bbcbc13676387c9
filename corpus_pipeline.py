"""Preprocessing pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All but the last return the `documents` schema and drop any extra columns. Each stage documents how
it handles nulls, empty text and duplicate rows. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.llm import recipe
from lakemart.llm.corpus import read_table
from lakemart.llm.simhash import drop_near_duplicates
from lakemart.llm.toxicity import drop_toxic
from lakemart.session import create_scratch_folder

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labels in `sf_dir`.

    Null text is treated as empty.
    """
    return drop_toxic(docs.select(*COLUMNS), recipe.train_toxicity_model(spark, sf_dir))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines shared by many documents and update `n_chars` for changed rows.

    All rows are kept, even if the text is null or becomes empty.
    """
    cleaned = recipe.remove_boilerplate(docs.select(*COLUMNS))
    n_chars = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return cleaned.withColumn("n_chars", n_chars).select(*COLUMNS)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster and drop duplicate rows.

    Null and empty texts form a single cluster. Rows with a null id are kept.
    """
    return drop_near_duplicates(
        docs.select(*COLUMNS), recipe.SHINGLE_WORDS, recipe.MAX_BIT_DISTANCE
    )


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample to the target source, language and topic proportions; null is its own category."""
    return (
        recipe.sample_mixture(docs.select(*COLUMNS)).filter("selected").select(*COLUMNS)
    )


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack every row into training sequences; null or empty text yields one token.

    Each chunk keeps its `ids`, which `packing.assemble_sequences` merges into one row per sequence.
    """
    return recipe.tokenize_and_pack(docs)


STAGES = [
    ("toxicity", toxicity),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("source_mixing", source_mixing),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final output.

    Each stage writes to a new Parquet directory under `output_dir` (a scratch directory by
    default), which the next stage reads as its input.
    """
    output_dir = output_dir or create_scratch_folder(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
