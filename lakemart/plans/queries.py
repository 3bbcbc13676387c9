"""Single-call query wrappers that run the lake jobs on a folder of delivered tables.

Each runs its job in a scratch lake and returns the stored output. Wide field groups are
returned as arrays in field order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.layouts import ESSAY_SCORES, NEW_EXAM, filter_by_prefix
from lakemart.operators.encoding import (
    MAX_CATEGORIES,
    collect_categories,
    one_hot_encode,
)
from lakemart.operators.joins import lookup_join
from lakemart.operators.structure import columns_to_array, union_all
from lakemart.plans import (
    bronze,
    catalog,
    current,
    database,
    delivery,
    erasure,
    gold,
    refresh,
    reload,
    silver,
)
from lakemart.plans.silver import build_scratch_lake
from lakemart.records import candidates
from lakemart.sources import lines
from lakemart.sources.lake import Lake, Table, distinct_years
from lakemart.sources.tables import DeliveredTables


def bronze_route_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the plan for moving each landed CSV file to its dataset's bronze folder."""
    lake = Lake.scratch(spark)
    bronze.plan_moves(lake, DeliveredTables.open(spark, folder).landing_files())
    return lake.read(bronze.MOVE_PLAN)


def bronze_ingest_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the delivered files into bronze unchanged and return their line and byte counts."""
    lake = Lake.scratch(spark)
    bronze.ingest(lake, DeliveredTables.open(spark, folder).lines())
    return lake.read(bronze.STORED_FILES)


def bronze_dataset_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the file, record and byte counts of each raw dataset."""
    return catalog.delivered_dataset_sizes(DeliveredTables.open(spark, folder).lines())


def landing_folder_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the file and byte counts of each landing folder."""
    return catalog.folder_sizes(DeliveredTables.open(spark, folder).landing_files())


def read_exam_files(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the raw exam files into key and numeric columns, plus an array of the other fields."""
    columns = [
        "nu_inscricao",
        "nu_ano",
        *(name for name in NEW_EXAM if NEW_EXAM[name] != "string"),
    ]
    other_fields = columns_to_array(name for name in NEW_EXAM if name not in columns)
    records_df = lines.read_exam(DeliveredTables.open(spark, folder).lines())
    return records_df.select(
        "file_name", "file_year", *columns, other_fields.alias("other_fields")
    )


def read_census_files(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the raw census files and return their fields in the standard order."""
    source = DeliveredTables.open(spark, folder)
    records_df = lines.read_census(source.lines(), source.census_layout, required=False)
    values = columns_to_array(source.census_layout.fields).alias("field_values")
    return records_df.select("file_name", "nu_ano_censo", "co_entidade", values)


def read_item_files(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the raw item files, tagging each record with its file's year."""
    return lines.read_items(DeliveredTables.open(spark, folder).lines(), required=False)


def table_append_years(
    spark: SparkSession, folder: str, file_format: str = "parquet"
) -> DataFrame:
    """Write school names, overwrite without the latest year, append it, and return yearly totals."""
    lake = Lake.scratch(spark, namespace="education")
    table = Table("bronze", "school-names", ("nu_ano_censo",), file_format)
    census = DeliveredTables.open(spark, folder).census()
    names_df = census.select("nu_ano_censo", "co_entidade", "no_entidade")
    is_latest_year = F.col("nu_ano_censo").isin(
        distinct_years(names_df, "nu_ano_censo")[-1:]
    )
    lake.write(names_df, table)
    lake.write(names_df.filter(~is_latest_year), table, "overwrite")
    lake.write(names_df.filter(is_latest_year), table, "append")
    return (
        lake.read(table, names_df.schema)
        .groupBy("nu_ano_censo")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("co_entidade").alias("schools"),
            F.expr("coalesce(sum(length(no_entidade)), 0) AS name_chars"),
        )
    )


def silver_exam(spark: SparkSession, folder: str) -> DataFrame:
    """Build the silver candidate table from both exam layouts."""

    def to_array(group: str) -> Column:
        return columns_to_array(
            f"{group}.{field}" for field in silver.EXAM_GROUPS[group]
        ).alias(group)

    lake = build_scratch_lake(DeliveredTables.open(spark, folder), silver.EXAM)
    return lake.read(silver.EXAM).select(
        "nu_inscricao",
        "ano_prova",
        to_array("participante"),
        to_array("escola"),
        "local_aplicacao_prova",
        "presenca_prova",
        "nota_prova",
        "acertos",
        "redacao.tp_status_redacao",
        columns_to_array(
            (f"redacao.{field}" for field in ESSAY_SCORES), "double"
        ).alias("redacao"),
        to_array("questionario_socio_economico"),
    )


def silver_census(spark: SparkSession, folder: str) -> DataFrame:
    """Build the silver school table, returning count-only field groups as integer arrays."""
    source = DeliveredTables.open(spark, folder)
    groups = []
    for group, fields in source.census_layout.groups.items():
        dtype = "int" if filter_by_prefix(fields, "qt_") == fields else "string"
        groups.append(
            columns_to_array((f"{group}.{field}" for field in fields), dtype).alias(
                group
            )
        )
    return (
        build_scratch_lake(source, silver.CENSUS)
        .read(silver.CENSUS)
        .select("ano_censo", *groups)
    )


def silver_items(spark: SparkSession, folder: str) -> DataFrame:
    """Build the silver item table, with one row per booklet and item number."""
    return build_scratch_lake(DeliveredTables.open(spark, folder), silver.ITEMS).read(
        silver.ITEMS
    )


def silver_schema_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """List every column and nested field of the three silver tables."""
    lake = build_scratch_lake(DeliveredTables.open(spark, folder), *silver.TABLES)
    return catalog.schema_catalog(lake)


def gold_exam_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Build the fact table and both of its dimensions, and return the fact table."""
    return _build_star_lake(
        DeliveredTables.open(spark, folder), *gold.EXAM_TABLES
    ).read(gold.FACT)


def gold_profile_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct profiles of the candidates in the fact table."""
    return _build_star_lake(DeliveredTables.open(spark, folder), gold.PROFILES).read(
        gold.PROFILES
    )


def gold_questionnaire_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct sets of household answers of the candidates in the fact table."""
    return _build_star_lake(DeliveredTables.open(spark, folder), gold.HOUSEHOLDS).read(
        gold.HOUSEHOLDS
    )


def gold_census_city_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return school resources per city and year, with the surrogate key the fact table uses."""
    source = DeliveredTables.open(spark, folder)
    lake = build_scratch_lake(source, silver.CENSUS)
    gold.build_city_years(lake, source.labels)
    return lake.read(gold.CITY_YEARS)


def fact_with_census(spark: SparkSession, folder: str) -> DataFrame:
    """Left-join each fact row to the school resources of its city and year (null if unmatched)."""
    source = DeliveredTables.open(spark, folder)
    exam = silver.exam_rows(source.exam(), source.labels)
    fact_df = gold.fact_rows(gold.filter_eligible(exam, source.labels))
    census = silver.census_rows(source.census(), source.labels, source.census_layout)
    lake = Lake.scratch(spark)
    lake.write(
        gold.aggregate_city_years(census, source.labels).drop("qt_equipamentos"),
        gold.CITY_YEARS,
    )
    scores_df = fact_df.select(
        gold.CITY_YEAR_ID, "ano_prova", "nota_mt", "nota_redacao"
    )
    return lookup_join(
        scores_df, lake.read(gold.CITY_YEARS), [gold.CITY_YEAR_ID], "left"
    )


def lake_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build silver and gold for every delivered year and return the row counts."""
    source = DeliveredTables.open(spark, folder)
    lake = Lake.scratch(spark)
    refresh.refresh(lake, source, source.years())
    return refresh.row_counts(lake)


def lake_from_raw_files(spark: SparkSession, folder: str) -> DataFrame:
    """Build a lake from the raw files alone, via bronze, and return yearly control totals."""
    source = DeliveredTables.open(spark, folder)
    lake = Lake.scratch(spark)
    delivery.load_delivery(lake, source.lines(), source.labels, source.census_layout)
    return refresh.yearly_totals(lake)


def lake_storage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the storage size of the seven silver and gold tables, largest first."""
    source = DeliveredTables.open(spark, folder)
    lake = build_scratch_lake(source, *silver.TABLES)
    gold.build(lake, source.labels)
    return catalog.storage_report(lake)


def exam_year_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the redelivered exam files to the silver table and report each year's status."""
    source = DeliveredTables.open(spark, folder)
    lake = build_scratch_lake(source, silver.EXAM)
    return reload.reload_summary(
        lake, reload.reload_exam(lake, source.lines(), source.labels)
    )


def gold_add_year(spark: SparkSession, folder: str) -> DataFrame:
    """Add the latest exam year to a star schema of the earlier years and count the added rows."""
    source = DeliveredTables.open(spark, folder)
    lake = build_scratch_lake(source, silver.EXAM)
    exam = lake.read(silver.EXAM)
    years_to_add = distinct_years(exam, "ano_prova")[-1:]
    gold.write_star(
        lake, exam.filter(~F.col("ano_prova").isin(years_to_add)), source.labels
    )
    counts_before = {table: lake.read(table).count() for table in gold.EXAM_TABLES}
    for year in years_to_add:
        gold.add_year(lake, source.labels, year)
    return union_all(
        lake.read(table).select(
            F.lit(table.name).alias("table_name"),
            F.lit(row_count).cast("long").alias("rows_before"),
            (F.count("*") - row_count).alias("rows_added"),
            F.count("*").alias("rows_after"),
        )
        for table, row_count in counts_before.items()
    )


def gold_database_publish(
    spark: SparkSession, folder: str, name: str = "generic_sandbox"
) -> DataFrame:
    """Publish the gold tables to the named database and return their column statistics."""
    source = DeliveredTables.open(spark, folder)
    lake = build_scratch_lake(source, silver.EXAM, silver.CENSUS)
    gold.build(lake, source.labels)
    return database.column_statistics(spark, database.publish(lake, name))


def candidate_erasure(spark: SparkSession, folder: str) -> DataFrame:
    """Delete practice-only candidates from silver and the star schema, and report row counts."""
    source = DeliveredTables.open(spark, folder)
    lake = _build_star_lake(source, *gold.EXAM_TABLES)
    before_df = erasure.control_totals(lake)
    erasure.erase_candidates(
        lake, source.exam().filter("in_treineiro = '1'"), source.labels
    )
    return erasure.erasure_report(before_df, erasure.control_totals(lake))


def exam_corrections_upsert(
    spark: SparkSession, folder: str, periods: int = 3
) -> DataFrame:
    """Upsert all deliveries in chronological batches and return each candidate's current record."""
    source = DeliveredTables.open(spark, folder)
    table = current.current_candidates(Lake.scratch(spark))
    for batch_df in current.split_into_periods(source.exam(), periods):
        current.apply_delivery(table, batch_df, source.labels)
    return table.read()


def census_school_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per school and range of consecutive years with unchanged attributes."""
    source = DeliveredTables.open(spark, folder)
    lake = Lake.scratch(spark)
    current.build_school_history(lake, source.census(), source.labels)
    return lake.read(current.SCHOOL_HISTORY)


def one_hot_income(
    spark: SparkSession,
    folder: str,
    column: str = "q006",
    max_categories: int = MAX_CATEGORIES,
) -> DataFrame:
    """One-hot encode and store the income answer, and return the indicators as an array."""
    lake = Lake.scratch(spark)
    table = Table("gold", f"enem-one-hot-{column}")
    exam = candidates(DeliveredTables.open(spark, folder).exam())
    answers_df = exam.select("nu_inscricao", "ano_prova", column)
    encoded_df = one_hot_encode(
        answers_df, column, collect_categories(answers_df, column, max_categories)
    )
    lake.write(encoded_df, table)
    indicators = columns_to_array(
        encoded_df.columns[len(answers_df.columns) :], "int"
    ).cast("array<int>")
    indicators_or_null = F.when(F.isnotnull(column), indicators)
    return lake.read(table).select(
        *answers_df.columns, indicators_or_null.alias("indicators")
    )


def _build_star_lake(source: DeliveredTables, *tables: Table) -> Lake:
    lake = build_scratch_lake(source, silver.EXAM)
    gold.build_star(lake, source.labels, tables)
    return lake
