"""Tables that resolve corrections: each candidate's current record, and each school's history."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakemart.functions.text import normalize_text
from lakemart.operators.ranking import first_per_group
from lakemart.records import SCORES, candidates
from lakemart.sources.keyed import UpsertTable
from lakemart.sources.labels import CodeLists
from lakemart.sources.lake import Lake, Table

CANDIDATES = Table("silver", "enem-current", ("ano_prova",))
SCHOOL_HISTORY = Table("gold", "censo-escolar-history")


def current_candidates(lake: Lake) -> UpsertTable:
    """Return the upsert table holding the latest record for each year and registration number."""
    return UpsertTable(lake, CANDIDATES, ("ano_prova", "nu_inscricao"), "landed_at")


def apply_delivery(table: UpsertTable, exam: DataFrame, labels: CodeLists) -> None:
    """Upsert a delivery's new and corrected candidate records."""
    table.upsert(
        candidates(exam).select(
            "ano_prova",
            "nu_inscricao",
            "landed_at",
            *(
                F.col(score).alias(f"nota_{subject}")
                for subject, score in SCORES.items()
            ),
            labels.decoded("tp_presenca_mt").alias("presenca_mt"),
            labels.decoded("q006").alias("renda_familiar"),
        )
    )


def split_into_periods(df: DataFrame, periods: int) -> Iterator[DataFrame]:
    """Split a backlog into equal-length `landed_at` intervals for incremental processing."""
    min_ts, max_ts = df.agg(F.min("landed_at"), F.max("landed_at")).first()
    remaining_df = df
    for period in range(1, periods if min_ts is not None else 0):
        cutoff = min_ts + (max_ts - min_ts) * period / periods
        within_cutoff = F.expr(f"landed_at <= TIMESTAMP_NTZ '{cutoff.isoformat()}'")
        yield remaining_df.filter(within_cutoff)
        remaining_df = df.filter(~within_cutoff)
    yield remaining_df


def school_history(census: DataFrame, labels: CodeLists) -> DataFrame:
    """Return one SCD Type 2 row per school and unbroken year range with unchanged attributes."""
    attributes = ["no_entidade", "dependencia", "situacao"]
    latest_df = first_per_group(
        census, ["co_entidade", "nu_ano_censo"], [F.desc("landed_at")]
    )
    school_years_df = latest_df.select(
        "co_entidade",
        F.col("nu_ano_censo").cast("int").alias("year"),
        normalize_text("no_entidade").alias("no_entidade"),
        labels.decoded("tp_dependencia").alias("dependencia"),
        labels.decoded("tp_situacao_funcionamento").alias("situacao"),
    )
    # Gaps and islands: across consecutive years with the same attributes, the year and the row
    # number increase together, so their difference identifies the run.
    row_num = F.row_number().over(
        Window.partitionBy("co_entidade", *attributes).orderBy("year")
    )
    runs_df = (
        school_years_df.withColumn("run", F.col("year") - row_num)
        .groupBy("co_entidade", *attributes, "run")
        .agg(F.min("year").alias("first_year"), F.max("year").alias("last_year"))
    )
    latest_year = census.agg(F.max(F.col("nu_ano_censo").cast("int"))).scalar()
    return runs_df.select(
        "co_entidade",
        "first_year",
        "last_year",
        *attributes,
        (F.col("last_year") == latest_year).alias("is_current"),
    )


def build_school_history(lake: Lake, census: DataFrame, labels: CodeLists) -> None:
    """Overwrite the history table."""
    lake.write(school_history(census, labels), SCHOOL_HISTORY)
