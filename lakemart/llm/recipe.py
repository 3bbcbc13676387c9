"""Production settings shared by the standalone queries and the corpus pipeline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.llm.corpus import read_table
from lakemart.llm.lines import drop_repeated_lines
from lakemart.llm.mixing import Tempered, keyword_topic, mix, word_count
from lakemart.llm.packing import pack
from lakemart.llm.tokens import tokenize_and_split, resolve_tokenizer_path
from lakemart.llm.toxicity import ToxicityModel, fit_toxicity

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3

TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
END_ID = 0

# Sample half of the tokens. Rebalancing is strongest for sources and weakest for topics.
TOKEN_FRACTION = 0.5
MIXTURE = {"source": Tempered(0.3), "lang": Tempered(0.7), "topic": Tempered(0.9)}
# Documents have no topic label, so it is inferred from these keywords.
TOPICS = {
    "legal": ("License", "license", "rights reserved"),
    "contact": ("@",),
}


def is_held_out() -> Column:
    """Return whether `doc_id` is in the 20% holdout set reserved for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train on the `documents` and `labels` tables in `data_dir`, excluding held-out labels."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def remove_boilerplate(docs: DataFrame) -> DataFrame:
    """Deduplicate lines of 40+ characters found in 5+ documents, keeping them in the last one."""
    return drop_repeated_lines(docs, min_chars=40, min_documents=5, keep="last")


def sample_mixture(docs: DataFrame) -> DataFrame:
    """Calibrate and sample the production mixture, using word count as a proxy for token count."""
    derived_columns = {
        "n_tokens": word_count("text"),
        "topic": keyword_topic("text", TOPICS, "general"),
    }
    return mix(docs.withColumns(derived_columns), MIXTURE, TOKEN_FRACTION)


def tokenize_and_pack(docs: DataFrame) -> DataFrame:
    """Tokenize and pack documents, returning each piece's `ids`, checksum and packed position."""
    return pack(_tokenize_with_checksums(docs), SEQUENCE_TOKENS)


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Pack like `tokenize_and_pack`, but keep only the checksums to avoid shuffling token ids."""
    return pack(_tokenize_with_checksums(docs).drop("ids"), SEQUENCE_TOKENS)


def _tokenize_with_checksums(docs: DataFrame) -> DataFrame:
    pieces = tokenize_and_split(
        docs, resolve_tokenizer_path(TOKENIZER), SEQUENCE_TOKENS, END_ID
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))
