"""Edge-case rows for every table. All data, including the malformed text, is synthetic."""

from __future__ import annotations

from datetime import datetime

from lakemart.layouts import NEW_EXAM, OLD_EXAM
from lakemart.records import SCORES
from tests.support import (
    DEFAULT_LANDED_AT,
    make_candidate,
    make_file_lines,
    make_school,
)

LATE_LANDED_AT = datetime(2023, 12, 31, 23, 59, 59, 999999)
LATIN1_CHARACTERS = "".join(map(chr, range(0xA0, 0x100)))


def score_fields(score: float | None) -> dict:
    return dict.fromkeys(SCORES.values(), score)


def maths_fields(
    answers: str | None, answer_key: str | None, booklet: str | None = "7"
) -> dict:
    return {
        "tx_respostas_mt": answers,
        "tx_gabarito_mt": answer_key,
        "co_prova_mt": booklet,
    }


def item(position: str | None, code: str | None, year: object = 2030, **fields) -> dict:
    return {
        "file_name": f"itens_{year}_v1999.csv",
        "co_posicao": position,
        "sg_area": "MT",
        "co_item": code,
        "tx_gabarito": "A",
        "co_prova": "7",
        "nu_param_a": 1.5,
        "nu_param_b": 0.2,
        "nu_param_c": 0.1,
        **fields,
    }


def exam_line(layout: dict, **fields: object) -> str:
    return ";".join(str(fields.get(name) or "") for name in layout)


def make_landing_file(
    path: str, size_bytes: int = 10, at: datetime = DEFAULT_LANDED_AT
) -> dict:
    return {"file_path": path, "size_bytes": size_bytes, "modified_at": at}


# Simulate skew: one record (one city, answer set and score) makes up about a third of all exam rows.
_HOT_KEY_ROWS = [
    make_candidate("hot", q006="B", q022="C", q024="A", q025="B", **score_fields(512.5))
] * 4400

EDGE_CASE_ROWS = {
    "exam_candidates": [
        *_HOT_KEY_ROWS,
        {"nu_inscricao": "bare", "nu_ano": "2019", "landed_at": DEFAULT_LANDED_AT},
        make_candidate(
            1, 2030, q006="b", q022="01", tp_sexo="?", q005=-3, **score_fields(0.0)
        ),
        make_candidate(
            1, 2030, landed_at=LATE_LANDED_AT, q006="A", **score_fields(None)
        ),
        make_candidate(1, 2028, q006="Q", q024="E", **score_fields(-0.0)),
        make_candidate(" 1", 2030, tp_presenca_lc="1 ", **score_fields(1001.0)),
        make_candidate(
            2,
            2030,
            no_municipio_esc=LATIN1_CHARACTERS,
            q006="A",
            **score_fields(333.33333),
        ),
        make_candidate(
            3, 2030, no_municipio_esc="Vila NovaX", sg_uf_esc="A", **score_fields(400.0)
        ),
        make_candidate(
            4,
            2030,
            no_municipio_esc=" vila nova",
            **maths_fields("AB9*é", "ABCXé"),
            **score_fields(9.5),
        ),
        make_candidate(
            5,
            2030,
            sg_uf_esc=None,
            **maths_fields("A" * 300, "AB" * 200),
            **score_fields(700.0),
        ),
        make_candidate(6, 2030, **maths_fields("a", "ABC"), **score_fields(700.0)),
        make_candidate(7, 2030, **maths_fields("999", "ABC"), nu_nota_mt=1.0),
        make_candidate(8, 2030, **maths_fields("ABC", None)),
        make_candidate(9, 2030, **maths_fields(None, "EEE")),
        make_candidate(10, 2030, **maths_fields("ABC", "ABC", None)),
    ],
    "exam_candidates_old": [
        make_candidate(
            1, 2009, q050="Z", q027="Z", q006="C", nu_nota_cn=1.0, nu_nota_ch=2.0
        ),
    ],
    "exam_items": [
        {"file_name": "2031"},
        item("1", "10"),
        item("1", "10"),
        item("2", "2", nu_param_c=0.0),
        item("2", "30", nu_param_c=0.0, tx_gabarito="B"),
        item("3", "2", nu_param_c=1.0),
        item("04", "4"),
        item("4", None, tx_gabarito=None),
        item("5", "5", nu_param_a=40.0),
        item("250", "6"),
        item("6", "7", nu_param_a=0.5),
        item("6", "7"),
        item(None, "8"),
        item("1", "9", sg_area="CN"),
        item("99999999999", "11"),
    ],
    "school_census": [
        *[
            make_school(
                "hot", in_diurno="1", in_internet="1", tp_situacao_funcionamento="1"
            )
        ]
        * 650,
        {"co_entidade": "bare", "nu_ano_censo": "2019", "landed_at": DEFAULT_LANDED_AT},
        make_school(1, 2027, no_entidade="Escola ß", tp_dependencia="99"),
        make_school(1, 2029, no_entidade="ESCOLA SS", qt_equip_tv="88888"),
        make_school(
            1, 2030, no_entidade="Other", qt_equip_tv="88888.9", in_biblioteca="1"
        ),
        make_school(
            1,
            2030,
            landed_at=LATE_LANDED_AT,
            no_entidade="escola ss",
            no_municipio="Elsewhere",
        ),
        make_school(
            2, 2030, qt_equip_tv=" +7 ", qt_mat_bas="2147483647", qt_doc_bas="-2.9"
        ),
        make_school(
            3, 2030, qt_equip_tv="1e3", qt_mat_bas="2147483647", qt_doc_bas="2147483648"
        ),
        make_school(
            4, 2030, no_municipio="Vila NovaXA", sg_uf=None, in_diurno="1", in_ead="1 "
        ),
        make_school(
            5,
            2030,
            no_municipio=LATIN1_CHARACTERS,
            ds_endereco="1½; 2º",
            qt_equip_dvd=".5",
        ),
        make_school(
            6,
            2030,
            dt_ano_letivo_inicio="29feb2020",
            dt_ano_letivo_termino="29FEB2019:00",
        ),
        make_school(
            7, 2030, dt_ano_letivo_inicio="4FEB2019:", dt_ano_letivo_termino="01FEV2019"
        ),
        make_school(
            8, 2030, nu_cnpj_mantenedora="9" * 14, nu_cnpj_escola_privada="9" * 15
        ),
        make_school(
            9, 2030, dt_ano_letivo_inicio="01JAN1019", dt_ano_letivo_termino="10OCT1582"
        ),
    ],
    "raw_lines": [
        *make_file_lines(
            "Extra [ENEM] 2030 %41.csv",
            "B;A;A;",
            exam_line(
                NEW_EXAM,
                **make_candidate(1, 2030, **maths_fields("AB", "AB"), nu_nota_ch="5.5"),
            ),
            exam_line(
                NEW_EXAM,
                nu_inscricao='"a;b"',
                nu_ano='"2030"',
                nu_nota_ch="1,5",
                q005="x",
            ),
            "",
        ),
        *make_file_lines(
            "_enem_2009.csv",
            "ANY",
            exam_line(
                OLD_EXAM, nu_inscricao="ÿ\\", nu_ano=2009, nu_nota_ch=1, nu_nota_cn=2
            ),
            "1;2009",
            ";2009" + ";" * 200,
        ),
        *make_file_lines("enem 2028.csv", "ANY", ";", exam_line(NEW_EXAM, nu_ano=2027)),
        *make_file_lines("itens_enem_2029.csv", "ONLY A HEADER"),
        *make_file_lines(
            "ITENS_2030.txt", "X", '1;MT;"";A;;;"a;b";.5;NaN;1e3;;7;;', " "
        ),
        *make_file_lines(
            "ed_basica_2030.csv",
            'Co_Entidade;"NU_ANO_CENSO";CO_ENTIDADE; SG_UF',
            "007;2030;8;XA",
            "1;;2;",
            "2",
        ),
        *make_file_lines(
            "ed_basica_2031.csv", "CO_ENTIDADE;NO_BAIRRO", "#1; São; ", "2; São "
        ),
    ],
    "landing_files": [
        make_landing_file("no_folder_enem.CSV", 0),
        make_landing_file("/itens\t 2019 É.csv", 2**40, LATE_LANDED_AT),
        make_landing_file("enem/ed basica.csv"),
        make_landing_file("a//ITENS_ENEM.csv.gz"),
        make_landing_file("a/.csv", at=datetime(1969, 12, 31, 23, 59)),
    ],
}
