"""Overwrite individual year partitions of the silver exam table from redelivered files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.functions.files import EXAM_FILES
from lakemart.plans import silver
from lakemart.session import create_literal_table
from lakemart.sources import lines as delivered
from lakemart.sources.labels import CodeLists
from lakemart.sources.lake import Lake

REPLACED = "replaced"
REFUSED = "refused"
KEPT = "kept"


def reload_exam(lake: Lake, lines: DataFrame, labels: CodeLists) -> dict[str, str]:
    """Reload each year that has exam files and return a mapping of year to status.

    All years are validated first. If any record's year does not match its file's year, the file's
    year is rejected and its partition is left unchanged. A year with only header lines is emptied.
    """
    files_df = delivered.select_files(lines, EXAM_FILES, required=False).dropna(
        subset="file_year"
    )
    records_df = delivered.read_exam(lines, required=False)
    checks_df = records_df.selectExpr(
        "file_year", "nu_ano <=> file_year AS sound"
    ).union(files_df.selectExpr("file_year", "true AS sound"))
    validity_by_year = dict(
        checks_df.groupBy("file_year").agg(F.bool_and("sound")).collect()
    )

    if valid_years := [year for year, is_valid in validity_by_year.items() if is_valid]:
        valid_df = silver.exam_rows(
            records_df.filter(F.col("file_year").isin(valid_years)), labels
        )
        lake.replace_years(valid_df, silver.EXAM, valid_years)
    return {
        year: REPLACED if is_valid else REFUSED
        for year, is_valid in validity_by_year.items()
    }


def reload_summary(lake: Lake, statuses: dict[str, str]) -> DataFrame:
    """Return the control totals and reload status of every stored or redelivered year."""
    registrations_df = (
        lake.read(silver.EXAM)
        .groupBy("ano_prova", "nu_inscricao")
        .agg(F.count("*").alias("rows"), F.sum("nota_prova.nu_nota_ch").alias("points"))
    )
    totals_df = registrations_df.groupBy("ano_prova").agg(
        F.sum("rows").alias("row_count"),
        F.count("nu_inscricao").alias("registrations"),
        F.sum("points").alias("nota_ch_sum"),
    )
    status_df = create_literal_table(
        lake.spark, statuses.items(), "ano_prova string, status string"
    )
    return (
        status_df.join(totals_df, "ano_prova", "full").fillna(KEPT, "status").fillna(0)
    )
