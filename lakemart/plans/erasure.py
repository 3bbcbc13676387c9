"""Delete candidates from an existing lake, e.g. for right-to-be-forgotten requests."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.operators.joins import lookup_join
from lakemart.operators.structure import union_all
from lakemart.plans import gold, silver
from lakemart.session import materialize, run_concurrently
from lakemart.sources.labels import CodeLists
from lakemart.sources.lake import Lake, Table, distinct_years

_CANDIDATE_KEYS = ["ano_prova", "nu_inscricao"]
# A row's physical position: its file, its 32,768-row bitmap bucket, and its bit in that bucket.
_ROW_POSITION_EXPRS = (
    "_metadata.file_name AS _file",
    "bitmap_bucket_number(_metadata.row_index + 1) AS _stretch",
    "bitmap_bit_position(_metadata.row_index + 1) AS _bit",
)
_STRETCH = ["ano_prova", "_file", "_stretch"]
_IS_NOT_DELETED = (
    "_marks IS NULL "
    "OR getbit(int(conv(hex(substring(_marks, _bit DIV 8 + 1, 1)), 16, 10)), _bit % 8) = 0"
)


def erase_candidates(lake: Lake, requests_df: DataFrame, labels: CodeLists) -> None:
    """Delete candidates by `nu_ano` and `nu_inscricao` from the silver exam table and star schema.

    Only the affected year partitions are rewritten. Facts have no candidate key, so those years'
    facts are rebuilt from the retained records. Unreferenced dimension rows are deleted. Silver is
    written last, so a run that fails in gold can be completed by rerunning it.

    The requests are joined to the key columns only, producing deletion vectors with one bit per
    stored record. These bitmaps then filter the wide records as the files are rewritten.

    Bronze files, the quarantine, and upsert and streaming tables are not modified.
    """
    delete_keys_df = requests_df.selectExpr(
        "nu_ano AS ano_prova", "nu_inscricao"
    ).distinct()
    exam = lake.read_complete(silver.EXAM)
    indexed_df = exam.selectExpr("*", *_ROW_POSITION_EXPRS)
    bitmaps_df = materialize(
        indexed_df.join(delete_keys_df.hint("merge"), _CANDIDATE_KEYS, "semi")
        .groupBy(_STRETCH)
        .agg(F.bitmap_construct_agg("_bit").alias("_marks"))
    )
    years = distinct_years(bitmaps_df, "ano_prova")
    if not years:
        return
    affected_df = indexed_df.filter(F.col("ano_prova").isin(years))
    retained_df = (
        lookup_join(affected_df, bitmaps_df, _STRETCH, "left")
        .filter(_IS_NOT_DELETED)
        .select(exam.columns)
    )
    lake.replace_years(
        gold.fact_rows(gold.filter_eligible(retained_df, labels)), gold.FACT, years
    )

    def purge(table: Table) -> None:
        if dimension := gold.DIMENSIONS.get(table):
            referenced_ids_df = (
                lake.read(gold.FACT).select(dimension.id_column).distinct()
            )
            lake.write(
                lake.read(table).join(referenced_ids_df, dimension.id_column, "semi"),
                table,
            )
        lake.forget_previous(table)

    run_concurrently(lake.spark, [partial(purge, table) for table in gold.EXAM_TABLES])
    lake.replace_years(retained_df, silver.EXAM, years)


def control_totals(lake: Lake) -> DataFrame:
    """Return `rows` and `essay_sum` for the tables erasure modifies, per year where applicable."""
    essay_cols = {silver.EXAM: "redacao.nu_nota_redacao", gold.FACT: "nota_redacao"}
    totals = {
        table: lake.read(table)
        .groupBy(F.col("ano_prova").alias("year"))
        .agg(F.count("*").alias("rows"), F.sum(essay_col).alias("essay_sum"))
        for table, essay_col in essay_cols.items()
    }
    totals |= {
        table: lake.read(table).selectExpr("count(*) AS rows")
        for table in gold.DIMENSIONS
    }
    tagged_dfs = (
        df.withColumn("table_name", F.lit(table.name)) for table, df in totals.items()
    )
    return materialize(union_all(tagged_dfs, allow_missing=True))


def erasure_report(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Compare the `control_totals` from before and after an erasure."""
    join_condition = F.expr("old.table_name = new.table_name AND old.year <=> new.year")
    return (
        before_df.alias("old")
        .join(after_df.alias("new"), join_condition, "left")
        .selectExpr(
            "old.table_name",
            "old.year",
            "old.rows AS rows_before",
            "coalesce(new.rows, 0) AS rows_after",
            "IF(old.year IS NULL, NULL, coalesce(new.essay_sum, 0)) AS essay_sum",
        )
    )
