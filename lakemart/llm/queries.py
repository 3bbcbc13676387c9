"""Queries that run each corpus operator with production settings on a full table in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.llm import recipe
from lakemart.llm.archive import Archive, build_page_index
from lakemart.llm.corpus import WHITE_SPACE, read_table, encode_utf8
from lakemart.llm.embeddings import cluster_by_embedding
from lakemart.llm.sharding import assign_shards
from lakemart.llm.simhash import cluster_by_simhash
from lakemart.llm.substrings import drop_repeated_passages
from lakemart.operators.structure import ensure_parallelism
from lakemart.session import create_scratch_folder


def embedding_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's link count and connected component at a cosine similarity of 0.9 or more."""
    return cluster_by_embedding(read_table(spark, folder, "embeddings"), threshold=0.9)


def source_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's calibrated sampling probability and whether it was selected."""
    mixed = recipe.sample_mixture(read_table(spark, folder, "documents"))
    output_cols = ("n_tokens", "probability", "selected", "target_gap")
    return mixed.select("doc_id", *recipe.MIXTURE, *output_cols)


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove previously seen 20-word sequences and return each document's word counts and checksum."""
    cleaned = drop_repeated_passages(read_table(spark, folder, "documents"), window=20)
    whitespace_pattern = f"[{WHITE_SPACE}]{{2,}}|[{WHITE_SPACE.replace(' ', '')}]"
    normalized_text = F.trim(F.regexp_replace("text", whitespace_pattern, " "))
    digest = F.sha2(encode_utf8(normalized_text), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def ring_sharding(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 40 shards whose row counts differ by at most one."""
    doc_stats = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.length(encode_utf8("text")).cast("long") + 16).alias("size"),
        F.crc32(encode_utf8("text")).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    return assign_shards(doc_stats, shards=40).withColumn(
        "grown_shard", F.lit(None).cast("int")
    )


def warc_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to a WARC archive, read it back and return an index of its records."""
    path = f"{create_scratch_folder(spark)}/archive"
    Archive.of_pages(read_table(spark, folder, "pages"), revisit_bytes=1000).write(path)
    return build_page_index(Archive.read(spark, path).records()).drop("url")


def simhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the minimum document id in its near-duplicate cluster."""
    docs = read_table(spark, folder, "documents")
    clusters = cluster_by_simhash(docs, recipe.SHINGLE_WORDS, recipe.MAX_BIT_DISTANCE)
    hex_fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias(
        "fingerprint"
    )
    return clusters.select("doc_id", hex_fingerprint, "component_id", "kept")


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate long lines shared by five or more documents; return line counts and checksums."""
    cleaned = recipe.remove_boilerplate(read_table(spark, folder, "documents"))
    digest = F.sha2(encode_utf8("text"), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a classifier trained without the held-out labels."""
    score = recipe.train_toxicity_model(spark, folder).score("text").alias("score")
    docs = ensure_parallelism(read_table(spark, folder, "documents"))
    scored = docs.select("doc_id", recipe.is_held_out().alias("held_out"), score)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def best_fit_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece in the packed 2048-token training sequences."""
    return recipe.build_packing_plan(read_table(spark, folder, "documents"))
