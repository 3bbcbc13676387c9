"""Build DataFrames of answer sheets and booklet items."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.layouts import AREAS
from lakemart.operators.joins import collect_bounded
from lakemart.operators.structure import ensure_parallelism
from lakemart.session import create_literal_table

BOOKLET_KEY = ["ano_prova", "area", "co_prova"]
BOOKLET_KEY_SCHEMA = "ano_prova string, area string, co_prova string"
# Sentinels: the answer code for items in the unselected language, and the key for annulled items.
OTHER_LANGUAGE, ANNULLED = "9", "X"
# Driver collect limit. The item table describes booklets and does not grow with candidate count.
MAX_ITEM_ROWS = 1_000_000


def unpivot_exam_areas(exam_df: DataFrame) -> DataFrame:
    """Unpivot the area-specific columns into one row per exam record and area."""
    area_structs = ", ".join(
        f"struct('{area.upper()}' AS area, co_prova_{area} AS co_prova, "
        f"tp_presenca_{area} AS presence, nu_nota_{area} AS score, "
        f"tx_respostas_{area} AS answers, tx_gabarito_{area} AS key)"
        for area in AREAS
    )
    candidate_columns = ["nu_inscricao", "nu_ano AS ano_prova", "tp_sexo"]
    return exam_df.selectExpr(*candidate_columns, f"inline(array({area_structs}))")


def get_answer_sheets(exam_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the sheets whose booklet, answers and answer key are all non-null."""
    sheets_df = unpivot_exam_areas(ensure_parallelism(exam_df)).dropna(
        subset=["co_prova", "answers", "key"]
    )
    return sheets_df.select(*extra_columns, *BOOKLET_KEY, "answers", "key")


def get_booklet_items(items_df: DataFrame) -> DataFrame:
    """Return item rows with a complete booklet key; `position` is null unless a plain positive int."""
    position_expr = (
        r"if(co_posicao RLIKE r'^[1-9]\d*\z', try_cast(co_posicao AS int), NULL)"
    )
    booklet_items_df = items_df.withColumnRenamed("sg_area", "area").dropna(
        subset=BOOKLET_KEY
    )
    return booklet_items_df.withColumn("position", F.expr(position_expr))


def get_items_by_position(items_df: DataFrame) -> DataFrame:
    """Return the distinct items at each booklet position."""
    return (
        get_booklet_items(items_df)
        .select(*BOOKLET_KEY, "position", "co_item")
        .dropna()
        .distinct()
    )


def collect_items(df: DataFrame) -> pd.DataFrame:
    """Collect item-level rows into a pandas DataFrame, enforcing the `MAX_ITEM_ROWS` limit."""
    rows = collect_bounded(df, MAX_ITEM_ROWS, "item rows")
    return pd.DataFrame.from_records(rows, columns=df.columns)


def create_item_dataframe(
    spark: SparkSession, items: pd.DataFrame, schema: str
) -> DataFrame:
    """Convert per-item results from pandas to a Spark DataFrame, replacing NaN with null."""
    return create_literal_table(
        spark, items.astype(object).where(items.notna(), None).values, schema
    )
