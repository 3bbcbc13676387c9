"""Gold layer: a star schema of exam results, with profile, household and census dimensions."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.functions.counting import count_equal, sum_columns
from lakemart.functions.ids import ID_CHARS, surrogate_id
from lakemart.layouts import (
    AREAS,
    PRESENCE,
    PRESENT,
    PROFILE,
    QUESTIONS,
    YES,
    CensusLayout,
    filter_by_prefix,
)
from lakemart.operators.joins import (
    VALUE_OVERHEAD_BYTES,
    estimate_column_bytes,
    fits_broadcast,
    hot_key_hashes,
)
from lakemart.operators.star import Dimension
from lakemart.operators.structure import flatten
from lakemart.plans import silver
from lakemart.session import cached, run_concurrently, setting
from lakemart.sources.labels import CodeLists
from lakemart.sources.lake import Lake, Table, min_max_stats_options
from lakemart.sources.statistics import (
    Statistics,
    save_statistics,
    read_with_statistics,
)

FACT = Table("gold", "enem-fact", ("ano_prova",))
PROFILES = Table("gold", "enem-dimension-participante")
HOUSEHOLDS = Table(
    "gold",
    "enem-dimension-questionario-socio-economico",
    options=min_max_stats_options(),
)
CITY_YEARS = Table("gold", "censo-escolar-dimension")
EXAM_TABLES = (FACT, PROFILES, HOUSEHOLDS)
TABLES = (*EXAM_TABLES, CITY_YEARS)

# Every surrogate key is hashed with this seed; changing it changes all keys.
ID_SEED = "wU0bRB"
CITY_YEAR_ID = "id_cidade_ano"

# Dimension column names for the profile and questionnaire fields, in source field order.
PROFILE_NAMES = (
    "faixa_etaria",
    "sexo",
    "estado_civil",
    "cor_raca",
    "nacionalidade",
    "conclusao_ensino_medio",
    "ano_conclusao_ensino_medio",
    "tipo_escola",
    "tipo_ensino",
    "treineiro",
)
QUESTION_NAMES = (
    "serie_pai_estudou",
    "serie_mae_estudou",
    "ocupacao_pai",
    "ocupacao_mae",
    "pessoas_na_residencia",
    "renda_familiar",
    "possui_empregado_domestico",
    "residencia_possui_banheiro",
    "residencia_possui_quartos",
    "possui_carros",
    "possui_motocicleta",
    "possui_geladeira",
    "possui_freezer",
    "possui_maquina_lavar",
    "possui_maquina_secar",
    "possui_micro_ondas",
    "possui_lavar_louca",
    "possui_aspirador_po",
    "possui_tv",
    "possui_dvd",
    "possui_tv_assinatura",
    "possui_celular",
    "possui_telefone_fixo",
    "possui_computador",
    "possui_internet",
    "concluiu_ensino_medio",
    "tipo_escola_frequentada",
)

PROFILE_DIMENSION = Dimension(
    "id_participante",
    "participante",
    dict(zip(PROFILE, PROFILE_NAMES, strict=True)),
    ID_SEED,
)
HOUSEHOLD_DIMENSION = Dimension(
    "id_questionario_socio_economico",
    "questionario_socio_economico",
    dict(zip(QUESTIONS, QUESTION_NAMES, strict=True)),
    ID_SEED,
)
DIMENSIONS = {PROFILES: PROFILE_DIMENSION, HOUSEHOLDS: HOUSEHOLD_DIMENSION}


def city_year_id(year: str, city: str, state: str) -> Column:
    """Return the surrogate key shared by exam and census for a year, normalized city and state."""
    return surrogate_id([year, city, state], ID_SEED).alias(CITY_YEAR_ID)


def filter_eligible(exam: DataFrame, labels: CodeLists) -> DataFrame:
    """Keep candidates who have a known school city and state and attended all four exams."""
    df = exam.filter(
        "escola.no_municipio_esc IS NOT NULL AND escola.sg_uf_esc IS NOT NULL"
    )
    for field in PRESENCE:
        df = df.filter(F.col(f"presenca_prova.{field}") == labels[field][PRESENT])
    return df


def fact_rows(eligible_df: DataFrame) -> DataFrame:
    """Select the dimension keys, scores and correct-answer counts of eligible candidates."""
    return eligible_df.select(
        city_year_id("ano_prova", "escola.no_municipio_esc", "escola.sg_uf_esc"),
        PROFILE_DIMENSION.id(),
        HOUSEHOLD_DIMENSION.id(),
        "ano_prova",
        *(F.col(f"nota_prova.nu_nota_{area}").alias(f"nota_{area}") for area in AREAS),
        "acertos.*",
        F.col("redacao.nu_nota_redacao").alias("nota_redacao"),
    )


def build_star_tables(exam: DataFrame, labels: CodeLists) -> dict[Table, DataFrame]:
    """Build the fact table and its two dimensions from the same silver rows."""
    eligible_df = filter_eligible(exam, labels)
    dimensions = {
        table: dimension.rows(eligible_df) for table, dimension in DIMENSIONS.items()
    }
    return {FACT: fact_rows(eligible_df), **dimensions}


def aggregate_city_years(census: DataFrame, labels: CodeLists) -> DataFrame:
    """Sum the shift, meal, internet use, equipment and facility counts per city and year."""
    schools_df = flatten(census)
    layout = CensusLayout.of(schools_df.columns)
    metrics = {
        name: count_equal({flag: labels[flag][YES] for flag in flags})
        for name, flags in layout.flag_counters.items()
    }
    facilities = metrics.pop("qt_infraestrutura")
    equipment = sum_columns(filter_by_prefix(layout.groups["equipamentos"], "qt_"))
    metrics.update(qt_equipamentos=equipment, qt_infraestrutura=facilities)

    # Pre-aggregate by city name so that the hash is computed per city rather than per school.
    keys = ["ano_censo", "no_municipio", "sg_uf"]
    cities_df = schools_df.groupBy(keys).agg(
        *(F.sum(c).alias(name) for name, c in metrics.items())
    )
    return cities_df.groupBy(city_year_id(*keys)).agg(
        *(F.sum(name).alias(name) for name in metrics)
    )


def write_star(
    lake: Lake,
    exam: DataFrame,
    labels: CodeLists,
    tables: Sequence[Table] = EXAM_TABLES,
) -> None:
    """Overwrite the fact table and its dimensions; each scans only the structs that it needs."""
    star = build_star_tables(exam, labels)
    run_concurrently(
        lake.spark, [partial(lake.write, star[table], table) for table in tables]
    )


def build_star(
    lake: Lake, labels: CodeLists, tables: Sequence[Table] = EXAM_TABLES
) -> None:
    """Rebuild the fact table and its dimensions from all years of the silver exam table."""
    write_star(lake, lake.read_complete(silver.EXAM), labels, tables)


def build_city_years(lake: Lake, labels: CodeLists) -> None:
    """Overwrite the census dimension from all years of the silver census table."""
    lake.write(
        aggregate_city_years(lake.read_complete(silver.CENSUS), labels), CITY_YEARS
    )


def build(lake: Lake, labels: CodeLists) -> None:
    """Overwrite all four gold tables and compute the star schema statistics used by reports."""

    def build_star_with_stats() -> None:
        build_star(lake, labels)
        compute_star_statistics(lake)

    run_concurrently(
        lake.spark, [build_star_with_stats, partial(build_city_years, lake, labels)]
    )


@contextmanager
def reusing_rows(lake: Lake, labels: CodeLists) -> Iterator[None]:
    """Cache the gold DataFrames so that retrying a failed write does not recompute them.

    The data is persisted on executor disks until the context exits. Anything a failed build did not
    compute is computed by the next one. Silver must not change while the context is active.
    """
    star = build_star_tables(lake.read_complete(silver.EXAM), labels)
    cities_df = aggregate_city_years(lake.read_complete(silver.CENSUS), labels)
    # Without this, even a small cached dimension is written as one file per shuffle partition.
    coalesce_conf = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
    with setting(lake.spark, coalesce_conf, "true"), ExitStack() as stack:
        for df in (*star.values(), cities_df):
            stack.enter_context(cached(df, StorageLevel.DISK_ONLY))
        yield


def compute_star_statistics(lake: Lake) -> None:
    """Save join-planning statistics so that reports need not scan the star schema for them.

    These are the dimension sizes and, for dimensions too large to broadcast, the fact table's hot
    keys. Once a table changes, reports compute its statistics themselves until this is rerun.
    """
    large_dim_keys: list[str] = []

    def compute_sizes(key: str, df: DataFrame) -> Statistics:
        column_bytes = dict(zip(df.columns, estimate_column_bytes(df)))
        if not fits_broadcast(sum(column_bytes.values())):
            large_dim_keys.append(key)
        # Keys have a fixed length, so the row count can be derived without another scan.
        row_count = column_bytes[key] // (ID_CHARS + VALUE_OVERHEAD_BYTES)
        return {
            name: {"bytes": size, "rows": row_count}
            for name, size in column_bytes.items()
        }

    def find_hot_keys(fact_df: DataFrame) -> Statistics:
        return {key: {"hot": hot_key_hashes(fact_df, [key])} for key in large_dim_keys}

    def save_dimension_stats(table: Table) -> None:
        save_statistics(
            lake, table, partial(compute_sizes, DIMENSIONS[table].id_column)
        )

    run_concurrently(
        lake.spark, [partial(save_dimension_stats, table) for table in DIMENSIONS]
    )
    save_statistics(lake, FACT, find_hot_keys)


def add_year(lake: Lake, labels: CodeLists, year: str) -> None:
    """Load one silver exam year into an existing star schema, leaving the other years untouched.

    New dimension rows are inserted before the facts that reference them. The job is idempotent,
    even when rerun after a failure.
    """
    exam = lake.read_complete(silver.EXAM).filter(F.col("ano_prova") == year)
    star = build_star_tables(exam, labels)

    def insert_new_rows(table: Table) -> None:
        key = DIMENSIONS[table].id_column
        # Spark underestimates the key column's size and would broadcast millions of keys to every
        # task, whereas a sort-merge join partitions them and can spill to disk.
        existing_ids_df = lake.read(table).select(key).hint("merge")
        # Stage the rows first: joining them directly would make Catalyst infer a constraint for
        # every subset of the hashed fields.
        with lake.staged(star[table], table) as stage:
            lake.write(
                lake.read(stage).join(existing_ids_df, key, "anti"), table, "append"
            )

    run_concurrently(
        lake.spark, [partial(insert_new_rows, table) for table in DIMENSIONS]
    )
    lake.replace_years(star[FACT], FACT, [year])


def view_name(table: Table) -> str:
    """Return the view name that SQL queries and reports use for a gold table."""
    return table.name.replace("-", "_")


def register(tables: dict[Table, DataFrame]) -> None:
    """Register gold tables as session-scoped temporary views."""
    for table, df in tables.items():
        df.createOrReplaceTempView(view_name(table))


def register_views(lake: Lake) -> None:
    """Register views for the lake's gold tables, and drop the views of any missing tables."""
    for table in TABLES:
        lake.spark.catalog.dropTempView(view_name(table))
    register(
        {
            table: read_with_statistics(lake, table)
            for table in TABLES
            if lake.schema(table)
        }
    )
