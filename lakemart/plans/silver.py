"""Silver layer: typed, decoded and nested tables, partitioned by year."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import chain
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.functions.counting import correct_answers
from lakemart.functions.files import CENSUS_FILES, EXAM_FILES, ITEM_FILES
from lakemart.functions.parsing import parse_count, parse_date
from lakemart.functions.recoding import null_if
from lakemart.functions.text import normalize_text
from lakemart.layouts import (
    ESSAY_SCORES,
    PRESENCE,
    PROFILE,
    QUESTIONS,
    CensusLayout,
    area_fields,
    filter_by_prefix,
)
from lakemart.operators.markers import replace_sentinel_with_max_plus_one
from lakemart.operators.ranking import first_per_group, renumber
from lakemart.operators.structure import convert_by_prefix, nest_columns
from lakemart.session import run_concurrently
from lakemart.sources.labels import CodeLists
from lakemart.sources.lake import Lake, Table, min_max_stats_options
from lakemart.sources.tables import DeliveredTables

# Each table is named after its source bronze dataset.
EXAM = Table(
    "silver", EXAM_FILES, ("ano_prova",), options=min_max_stats_options("nu_inscricao")
)
CENSUS = Table(
    "silver",
    CENSUS_FILES,
    ("ano_censo",),
    options=min_max_stats_options("endereco_escola.sg_uf", "dados_escola.co_entidade"),
)
ITEMS = Table("silver", ITEM_FILES, ("ano_prova",))
TABLES = (CENSUS, EXAM, ITEMS)

# The struct columns of the exam table, with their fields.
EXAM_GROUPS = {
    "participante": PROFILE,
    "escola": (
        "no_municipio_esc",
        "sg_uf_esc",
        "tp_dependencia_adm_esc",
        "tp_localizacao_esc",
        "tp_sit_func_esc",
        "tp_lingua",
    ),
    "local_aplicacao_prova": ("no_municipio_prova", "sg_uf_prova"),
    "presenca_prova": PRESENCE,
    "nota_prova": area_fields("nu_nota"),
    "acertos": area_fields("acertos"),
    "redacao": ("tp_status_redacao", *ESSAY_SCORES),
    "questionario_socio_economico": QUESTIONS,
}
ITEM_INFO = ("co_posicao", "tx_gabarito", "nu_param_a", "nu_param_b", "nu_param_c")

# Census name and free-text columns to normalize.
CENSUS_TEXTS = (
    "no_uf",
    "no_municipio",
    "no_mesorregiao",
    "no_microrregiao",
    "no_entidade",
    "ds_endereco",
    "ds_complemento",
    "no_bairro",
)
# Census sentinel values for an implausibly high count and an unknown tax ID.
COUNT_SENTINEL = 88888
UNKNOWN_TAX_ID = "9" * 14
# Equipment counts that use COUNT_SENTINEL. All staff counts except social workers also use it.
SENTINEL_EQUIPMENT_COLUMNS = (
    "qt_equip_dvd",
    "qt_equip_som",
    "qt_equip_tv",
    "qt_equip_lousa_digital",
    "qt_equip_multimidia",
    "qt_desktop_aluno",
    "qt_comp_portatil_aluno",
    "qt_tablet_aluno",
)


class RawRecordSource(Protocol):
    """Input interface for silver jobs, implemented by `BronzeFiles` and `DeliveredTables`."""

    labels: CodeLists
    census_layout: CensusLayout

    def exam(self, years: Sequence[str] | None) -> DataFrame: ...

    def census(self, years: Sequence[str] | None) -> DataFrame: ...

    def items(self, years: Sequence[str] | None) -> DataFrame: ...

    def years(self) -> list[str]: ...

    def years_of(self, dataset: str) -> list[str]: ...


def exam_rows(raw_df: DataFrame, labels: CodeLists) -> DataFrame:
    """Grade, normalize, decode and nest exam records, one row per record, without a shuffle."""
    return transform_candidates(grade_answer_sheets(raw_df), labels)


def grade_answer_sheets(raw_df: DataFrame) -> DataFrame:
    """Replace the answer and answer key columns with the number of correct answers per area."""
    answer_cols = area_fields("tx_respostas")
    answer_key_cols = area_fields("tx_gabarito")
    correct_counts = dict(
        zip(area_fields("acertos"), map(correct_answers, answer_cols, answer_key_cols))
    )
    return raw_df.withColumns(correct_counts).drop(*answer_cols, *answer_key_cols)


def transform_candidates(
    graded_df: DataFrame, labels: CodeLists, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Normalize, decode and nest graded exam records, passing `extra_cols` through."""
    normalized_cols = {
        name: normalize_text(name)
        for name in ("no_municipio_esc", "no_municipio_prova")
    }
    cleaned_df = labels.decode(graded_df).withColumns(normalized_cols)
    return nest_columns(
        cleaned_df, ["nu_inscricao", "nu_ano AS ano_prova", *extra_cols], EXAM_GROUPS
    )


def census_rows(
    raw_df: DataFrame, labels: CodeLists, layout: CensusLayout
) -> DataFrame:
    """Cast, clean, decode and nest census records, one row per record."""
    typed_df = convert_by_prefix(
        raw_df,
        {
            "qt_": parse_count,
            "dt_": parse_date,
            "nu_cnpj_": lambda c: null_if(c, UNKNOWN_TAX_ID),
        },
    )
    staff_cols = filter_by_prefix(layout.fields, "qt_prof_")
    sentinel_cols = [
        *SENTINEL_EQUIPMENT_COLUMNS,
        *(name for name in staff_cols if name != "qt_prof_assist_social"),
    ]
    cleaned_df = labels.decode(typed_df).withColumns(
        {name: normalize_text(name) for name in CENSUS_TEXTS}
    )

    # Sentinel replacement adds a copy of every row. A struct is copied as a single block, so
    # groups without sentinel columns are nested first.
    sentinel_groups = {
        group: fields
        for group, fields in layout.groups.items()
        if set(fields) & set(sentinel_cols)
    }
    other_groups = {
        group: fields
        for group, fields in layout.groups.items()
        if group not in sentinel_groups
    }
    partly_nested_df = nest_columns(
        cleaned_df,
        ["nu_ano_censo AS ano_censo", *chain(*sentinel_groups.values())],
        other_groups,
    )
    imputed_df = replace_sentinel_with_max_plus_one(
        partly_nested_df, sentinel_cols, COUNT_SENTINEL, "ano_censo"
    )
    return nest_columns(
        imputed_df, ["ano_censo", *other_groups], sentinel_groups
    ).select("ano_censo", *layout.groups)


def item_rows(raw_df: DataFrame, numeric_order: bool = False) -> DataFrame:
    """Renumber each booklet's items from 1 and deduplicate, keeping the first row by position.

    Codes and positions are strings and sort as such ('10' before '2') unless `numeric_order` is set.
    """

    def get_sort_keys(column: str) -> list:
        return [F.col(column).try_cast("bigint"), column] if numeric_order else [column]

    booklet_keys = ["ano_prova", "sg_area", "co_prova"]
    dedup_order = [*get_sort_keys("co_posicao"), *ITEM_INFO[1:]]
    deduplicated_df = first_per_group(raw_df, [*booklet_keys, "co_item"], dedup_order)
    renumbered_df = renumber(
        deduplicated_df, "co_item", booklet_keys, get_sort_keys("co_item")
    )
    item_keys = ["ano_prova", "co_prova", "co_item"]
    return nest_columns(
        first_per_group(renumbered_df, item_keys, dedup_order),
        item_keys,
        {"info_item": ITEM_INFO},
    )


def build_table_rows(
    table: Table, source: RawRecordSource, years: Sequence[str] | None = None
) -> DataFrame:
    """Build the rows of a silver table for the given years."""
    if table == EXAM:
        return exam_rows(source.exam(years), source.labels)
    if table == CENSUS:
        return census_rows(source.census(years), source.labels, source.census_layout)
    if table == ITEMS:
        return item_rows(source.items(years))
    raise ValueError(f"{table.name} is not a silver table")


def build_scratch_lake(source: DeliveredTables, *tables: Table) -> Lake:
    """Create a scratch lake and load all source years of the given silver tables into it."""
    lake = Lake.scratch(source.spark)
    run_concurrently(
        lake.spark, [partial(load, lake, table, source) for table in tables]
    )
    return lake


def load(
    lake: Lake,
    table: Table,
    source: RawRecordSource,
    years: Sequence[str] | None = None,
    run_id: str = "",
) -> None:
    """Overwrite a silver table's partitions for `years` (default: all source years) in one pass."""
    target_years = source.years_of(table.name) if years is None else years
    lake.replace_years(
        build_table_rows(table, source, years), table, target_years, run_id
    )
