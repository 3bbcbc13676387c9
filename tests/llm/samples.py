"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table_of

# Output and intermediate column names that could collide with columns in a user's table.
CONFLICTING_COLUMNS = (
    "_found _stays _shared _salt _serial _rank _run _chance _part _id version body row cell rank "
    "position fingerprint kept digest a.b n_words n_dropped shard probability score offset payload"
).split()


def random_text(seed: object, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(str(seed))
    return " ".join(f"w{rng.randrange(vocabulary):x}" for _ in range(num_words))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


LONG_TEXT = random_text("long", 300_000)
EDGE_CASE_TEXTS = [
    (-(2**62), "größer als　日本語 😀"),
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (9004, random_text("repeated row", 60)),
    (9004, random_text("repeated row", 60)),
    (9004, random_text("same id, other text", 60)),
    (None, random_text("repeated row", 60)),
    (None, None),
    (2**62 + 1, LONG_TEXT),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def make_corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a three-partition DataFrame of `doc_id`, `text` and all the conflicting columns."""
    return with_conflicting_columns(
        table_of(spark, "doc_id long, text string", *rows).repartition(3)
    )


def assert_columns_preserved(result_df: DataFrame, *replaced_columns: str) -> None:
    row = result_df.first()
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert all(
        row[name] == "mine"
        for name in CONFLICTING_COLUMNS
        if name not in replaced_columns
    )
