"""Value-level data quality checks for raw records.

Records are first aggregated to counts per field and value, so each check evaluates a distinct
value only once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.functions.parsing import parse_count, parse_date
from lakemart.layouts import OLD_EXAM, CensusLayout, filter_by_prefix
from lakemart.operators.structure import (
    melt_by_position,
    map_positions_to_names,
    ensure_parallelism,
)
from lakemart.plans.silver import COUNT_SENTINEL
from lakemart.sources.labels import CodeLists


def find_unmapped_codes(
    exam: DataFrame, census: DataFrame, code_labels: DataFrame
) -> DataFrame:
    """Return codes that would decode to null, with row counts per dataset, year and field."""
    labels = CodeLists.of(code_labels)

    def count_codes(dataset: str, records: DataFrame, year_col: str) -> DataFrame:
        return _value_counts(records, year_col, labels.coded(records.columns)).select(
            F.lit(dataset).alias("dataset"),
            F.col(year_col).alias("year"),
            "field_name",
            F.col("value").alias("raw_code"),
            "row_count",
        )

    code_counts = count_codes("exam", exam, "nu_ano").union(
        count_codes("census", census, "nu_ano_censo")
    )
    unmapped = code_counts.dropna(subset="raw_code").join(
        code_labels, ["field_name", "raw_code"], "anti"
    )
    return unmapped.select(code_counts.columns)


def profile_census_types(census: DataFrame, layout: CensusLayout) -> DataFrame:
    """Count null, invalid, valid and sentinel values per year for each count or date field."""
    is_count_field = F.col("field_name").startswith("qt_")
    parsed_values = (
        _value_counts(
            census, "nu_ano_censo", filter_by_prefix(layout.fields, "qt_", "dt_")
        )
        .withColumn("number", F.when(is_count_field, parse_count("value")))
        .withColumn(
            "valid",
            F.isnotnull("number")
            | (~is_count_field & F.isnotnull(parse_date("value"))),
        )
    )
    count_rules = {
        "null_count": "value IS NULL",
        "invalid_count": "value IS NOT NULL AND NOT valid",
        "valid_count": "valid",
        "marker_count": f"number = {COUNT_SENTINEL}",
    }
    return parsed_values.groupBy("nu_ano_censo", "field_name").agg(
        *(
            F.expr(f"sum(if({rule}, row_count, 0)) AS {name}")
            for name, rule in count_rules.items()
        ),
        F.expr(f"max(number) FILTER (WHERE number != {COUNT_SENTINEL}) AS max_other"),
    )


def profile_exam_completeness(exam: DataFrame) -> DataFrame:
    """Return total, non-null and exact distinct counts per year and exam field."""
    # Adding zero normalizes -0.0 to 0.0 before the cast to string.
    numeric_cols = [name for name, dtype in OLD_EXAM.items() if dtype != "string"]
    stringified = exam.withColumns(
        {name: F.expr(f"string({name} + 0)") for name in numeric_cols}
    )
    return (
        _value_counts(
            stringified, "nu_ano", [name for name in OLD_EXAM if name != "nu_ano"]
        )
        .groupBy("nu_ano", "field_name")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.expr("sum(if(value IS NULL, 0, row_count)) AS filled_count"),
            F.count("value").alias("distinct_count"),
        )
    )


def repeated_registrations(exam: DataFrame) -> DataFrame:
    """Count the extra rows from exact duplicates and later corrections in each exam year."""
    versions = exam.groupBy("nu_ano", "nu_inscricao", "landed_at").agg(
        F.count("*").alias("copies"), F.max("nu_nota_redacao").alias("essay")
    )
    registrations = versions.groupBy("nu_ano", "nu_inscricao").agg(
        F.sum("copies").alias("copies"),
        F.count("*").alias("versions"),
        F.expr("NOT min_by(essay, landed_at) <=> max_by(essay, landed_at) AS changed"),
    )
    return registrations.groupBy("nu_ano").agg(
        F.sum("copies").alias("row_count"),
        F.count("*").alias("registrations"),
        F.expr("sum(copies - versions) AS verbatim_repeats"),
        F.expr("sum(versions - 1) AS corrections"),
        F.expr("count_if(versions > 1) AS corrected_registrations"),
        F.count_if("changed").alias("essay_changed"),
    )


def _value_counts(
    records: DataFrame, year_col: str, fields: Sequence[str]
) -> DataFrame:
    melted = melt_by_position(
        ensure_parallelism(records), [year_col], fields, "field_name", "value"
    )
    counts = melted.groupBy(year_col, "field_name", "value").agg(
        F.count("*").alias("row_count")
    )
    return map_positions_to_names(counts, "field_name", fields)
