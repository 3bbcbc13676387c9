"""Field layouts of the source exam, item and census files."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import cached_property

# The four multiple-choice exam areas: science, humanities, languages and maths.
AREAS = ("cn", "ch", "lc", "mt")
# All scored subjects: the four areas and the essay.
SUBJECTS = (*AREAS, "redacao")


def area_fields(prefix: str) -> tuple[str, ...]:
    """Return the `<prefix>_<area>` field name for each exam area."""
    return tuple(f"{prefix}_{area}" for area in AREAS)


def question_fields(num_questions: int) -> tuple[str, ...]:
    """Return the field names of the first `num_questions` household survey questions."""
    return tuple(f"q{number:03d}" for number in range(1, num_questions + 1))


def filter_by_prefix(fields: Iterable[str], *prefixes: str) -> tuple[str, ...]:
    """Return the fields that start with any of the prefixes, preserving order."""
    return tuple(field for field in fields if field.startswith(prefixes))


def to_ddl(types: Mapping[str, str]) -> str:
    """Format field names and types as a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in types.items())


# Groups of exam fields, each in file order.
PROFILE = (
    "tp_faixa_etaria",
    "tp_sexo",
    "tp_estado_civil",
    "tp_cor_raca",
    "tp_nacionalidade",
    "tp_st_conclusao",
    "tp_ano_concluiu",
    "tp_escola",
    "tp_ensino",
    "in_treineiro",
)
SCHOOL = (
    "co_municipio_esc",
    "no_municipio_esc",
    "co_uf_esc",
    "sg_uf_esc",
    "tp_dependencia_adm_esc",
    "tp_localizacao_esc",
    "tp_sit_func_esc",
)
CERTIFICATE = (
    "in_certificado",
    "no_entidade_certificacao",
    "co_uf_entidade_certificacao",
    "sg_uf_entidade_certificacao",
)
EXAM_SITE = ("co_municipio_prova", "no_municipio_prova", "co_uf_prova", "sg_uf_prova")
PRESENCE = area_fields("tp_presenca")
ESSAY_SCORES = (*(f"nu_nota_comp{number}" for number in range(1, 6)), "nu_nota_redacao")
QUESTIONS = question_fields(27)

# Codes used by the presence fields and the census flags.
ABSENT, PRESENT, EXPELLED = "0", "1", "2"
NO, YES = "0", "1"


def _infer_field_types(fields: Iterable[str]) -> dict[str, str]:
    def infer_type(field: str) -> str:
        if field.startswith(("nu_nota_", "nu_param_")):
            return "double"
        return "int" if field == "q005" else "string"

    return {field: infer_type(field) for field in fields}


def _exam_layout(
    certificate_fields: Iterable[str], score_areas: Iterable[str], num_questions: int
) -> dict[str, str]:
    return _infer_field_types(
        [
            "nu_inscricao",
            "nu_ano",
            *PROFILE,
            *SCHOOL,
            *certificate_fields,
            *EXAM_SITE,
            *PRESENCE,
            *area_fields("co_prova"),
            *(f"nu_nota_{area}" for area in score_areas),
            *area_fields("tx_respostas"),
            "tp_lingua",
            *area_fields("tx_gabarito"),
            "tp_status_redacao",
            *ESSAY_SCORES,
            *question_fields(num_questions),
        ]
    )


# Layouts map field names to types, in file order. The older layout has every field of the newer
# one, adds certificate request fields and more questions, and lists the humanities score first.
NEW_LAYOUT_SINCE = 2017
NEW_EXAM = _exam_layout((), AREAS, 27)
OLD_EXAM = _exam_layout(CERTIFICATE, ("ch", "cn", "lc", "mt"), 50)
ITEMS = _infer_field_types(
    [
        "co_posicao",
        "sg_area",
        "co_item",
        "tx_gabarito",
        "co_habilidade",
        "in_item_aban",
        "tx_motivo_aban",
        "nu_param_a",
        "nu_param_b",
        "nu_param_c",
        "tx_cor",
        "co_prova",
        "tp_lingua",
        "in_item_adaptado",
    ]
)


def exam_layout(year: str) -> dict[str, str]:
    """Return the exam file layout for the given year."""
    return NEW_EXAM if int(year) >= NEW_LAYOUT_SINCE else OLD_EXAM


# The first field of each census group; a group ends where the next one starts.
CENSUS_GROUP_STARTS = {
    "endereco_escola": "no_regiao",
    "dados_escola": "co_entidade",
    "telefone_escola": "nu_ddd",
    "local_funcionamento": "in_local_func_salas_empresa",
    "abastecimento_agua": "in_agua_filtrada",
    "abastecimento_energia": "in_energia_rede_publica",
    "esgoto_sanitario": "in_esgoto_rede_publica",
    "lixo": "in_lixo_servico_coleta",
    "infraestrutura": "in_almoxarifado",
    "recursos_acessibilidade": "in_acessibilidade_corrimao",
    "equipamentos": "in_equip_parabolica",
    "internet": "in_internet",
    "profissionais": "qt_funcionarios",
    "alimentacao": "in_alimentacao",
    "forma_organizacao": "in_serie_ano",
    "material": "in_material_ped_multimidia",
    "educao_indigena": "in_educacao_indigena",
    "ensino": "in_brasil_alfabetizado",
    "reserva_vagas": "in_reserva_ppi",
    "orgaos_colegiados": "in_orgao_ass_pais",
    "pegadogia": "tp_proposta_pedagogica",
    "turno": "in_diurno",
    "matricula": "qt_mat_bas",
    "docentes": "qt_doc_bas",
    "turmas": "qt_tur_bas",
}


@dataclass(frozen=True)
class CensusLayout:
    """The census fields in standard order, and the field groups derived from that order.

    The census has hundreds of fields and gains more every year, so the list is a parameter.
    A new field is assigned to a group based on its position.
    """

    fields: tuple[str, ...]

    @classmethod
    def of(cls, columns: Iterable[str]) -> CensusLayout:
        """Build the layout from a census table's columns, excluding ingestion metadata."""
        names = (column.lower() for column in columns)
        return cls(
            tuple(name for name in names if name not in ("landed_at", "file_name"))
        )

    @cached_property
    def groups(self) -> dict[str, tuple[str, ...]]:
        """Mapping of each group name to its fields."""
        missing = [
            field for field in CENSUS_GROUP_STARTS.values() if field not in self.fields
        ]
        if missing:
            raise ValueError(
                f"The census layout lacks fields that open a group: {missing}"
            )
        starts = [self.fields.index(field) for field in CENSUS_GROUP_STARTS.values()]
        if starts != sorted(starts):
            raise ValueError(
                "The census layout does not list its groups in the standard order"
            )
        ends = [*starts[1:], len(self.fields)]
        return {
            group: self.fields[start:end]
            for group, start, end in zip(CENSUS_GROUP_STARTS, starts, ends)
        }

    @property
    def facility_flags(self) -> tuple[str, ...]:
        """The yes/no fields that indicate which facilities a school has."""
        return filter_by_prefix(self.groups["infraestrutura"], "in_")

    @property
    def flag_counters(self) -> dict[str, tuple[str, ...]]:
        """Mapping of each school resource count column to the flags whose yes values it counts."""
        return {
            "qt_diurno": ("in_diurno",),
            "qt_noturno": ("in_noturno",),
            "qt_ead": ("in_ead",),
            "qt_alimentacao": ("in_alimentacao",),
            "qt_internet": filter_by_prefix(self.groups["internet"], "in_internet_"),
            "qt_infraestrutura": self.facility_flags,
        }
