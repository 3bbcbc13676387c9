"""Views of the raw exam and census records, shared by reports, audits and models."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.functions.counting import count_equal
from lakemart.functions.text import normalize_text
from lakemart.layouts import PRESENCE, PRESENT, SUBJECTS, YES

# Maps each subject to its raw score column.
SCORES = {subject: f"nu_nota_{subject}" for subject in SUBJECTS}

# Ordered predicates for including a candidate in the star schema, keyed by rejection reason.
ELIGIBILITY_RULES = {
    "no_school_city": "no_municipio_esc IS NOT NULL",
    "no_school_state": "sg_uf_esc IS NOT NULL",
    **{f"not_present_{field[-2:]}": f"{field} = '{PRESENT}'" for field in PRESENCE},
}


def candidates(exam: DataFrame) -> DataFrame:
    """Return all exam records, with the year column renamed to `ano_prova`."""
    return exam.withColumnRenamed("nu_ano", "ano_prova")


def filter_eligible(exam: DataFrame) -> DataFrame:
    """Keep records eligible for the fact table, adding the school's `state` and normalized `city`.

    The predicates compare raw codes, so they are pushed down to the scan.
    """
    eligible_df = candidates(exam).filter(" AND ".join(ELIGIBILITY_RULES.values()))
    return eligible_df.withColumns(
        {"city": normalize_text("no_municipio_esc"), "state": F.col("sg_uf_esc")}
    )


def schools(census: DataFrame, year_col: str = "ano_censo") -> DataFrame:
    """Return all census records, adding the year as `year_col`, `state` and normalized `city`."""
    return census.withColumns(
        {
            year_col: F.col("nu_ano_censo"),
            "city": normalize_text("no_municipio"),
            "state": F.col("sg_uf"),
        }
    )


def yes_count(flag_cols: Iterable[str]) -> Column:
    """Count how many of the given raw census flags are set to yes in each row."""
    return count_equal(dict.fromkeys(flag_cols, YES))
