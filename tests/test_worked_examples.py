"""Test queries on small synthetic datasets against hand-calculated results."""

from __future__ import annotations

import math
from datetime import date, datetime

import pytest

from lakemart.layouts import ITEMS, PRESENCE
from tests.odd_rows import LATE_LANDED_AT, item, maths_fields, score_fields
from tests.support import (
    DEFAULT_LANDED_AT,
    make_candidate,
    make_file_lines,
    make_school,
)


def test_attendance_by_income(result):
    attendance_patterns = ["1111", "0000", "0000", "1100", "1200", "2190"]
    exam = [
        make_candidate(i, q006="?", **dict(zip(PRESENCE, codes)))
        for i, codes in enumerate(attendance_patterns)
    ]
    assert result("attendance_by_income", exam_candidates=exam) == [
        ("2019", None, None, 6, 1, 1, 1, 2, 1, 2 / 6)
    ]


def test_report_income_median(result):
    exam = [
        make_candidate(i, q006=code, **score_fields(100.0 * i))
        for i, code in enumerate("AAAAFQ?")
    ]
    exam.append(
        make_candidate("absent", q006="A", tp_presenca_mt="0", **score_fields(999.0))
    )
    assert result("report_income_median", exam_candidates=exam) == [
        ("2019", "(A) Nenhuma renda", 150),
        ("2019", "(F) Acima 2500", 450),
    ]


def test_census_school_history(result):
    names_by_year = {
        2016: "São",
        2017: "SAO",
        2018: "wrong",
        2019: "Nova",
        2021: "Nova",
    }
    census = [
        make_school(1, year, no_entidade=name) for year, name in names_by_year.items()
    ]
    census.append(make_school(1, 2018, no_entidade="sao", landed_at=LATE_LANDED_AT))
    assert result("census_school_history", school_census=census) == [
        ("1", 2016, 2018, "SAO", None, None, False),
        ("1", 2019, 2019, "NOVA", None, None, False),
        ("1", 2021, 2021, "NOVA", None, None, True),
    ]


def test_file_header_drift(result):
    first_col, second_col, *middle_cols, last_col = ITEMS
    header = ";".join([second_col, first_col, *middle_cols, '"NEW;FIELD"']).upper()
    lines = [
        *make_file_lines("itens_2019", header),
        *make_file_lines("itens_undated", "X"),
    ]
    assert [row[1:] for row in result("file_header_drift", raw_lines=lines)] == sorted(
        [
            (first_col, "moved"),
            (second_col, "moved"),
            (last_col, "missing"),
            ("new;field", "unexpected"),
        ]
    )


def test_answer_key_check(result):
    items = [
        item("1", "x"),
        item("2", "y"),
        item("2", "y", tx_gabarito="B"),
        item("9", "z"),
    ]
    answer_sheets = [maths_fields(None, key) for key in ("AAE", "AB", "CB", "CC")] + [
        maths_fields("A", "E", "other")
    ]
    exam = [make_candidate(i, 2030, **sheet) for i, sheet in enumerate(answer_sheets)]
    assert result("answer_key_check", exam_candidates=exam, exam_items=items) == [
        ("2030", "MT", "7", True, 4, 2, 3),
        ("2030", "MT", "other", False, 1, 0, 0),
    ]


def test_ability_estimates(result):
    """An item with very high discrimination and no guessing truncates the ability prior at its difficulty."""
    items = [item("1", "x", nu_param_a=300.0, nu_param_b=0.1, nu_param_c=0.0)]
    exam = [
        make_candidate(answer, 2030, **maths_fields(answer, "A")) for answer in "AB9"
    ]

    def compute_expected_score(grid_points):
        weights = {
            point / 5: math.exp(-((point / 5) ** 2) / 2) for point in grid_points
        }
        mean = sum(ability * weight for ability, weight in weights.items()) / sum(
            weights.values()
        )
        return pytest.approx(500 + 100 * mean)

    assert result("ability_estimates", exam_candidates=exam, exam_items=items) == [
        ("A", "2030", "MT", 1, compute_expected_score(range(1, 21))),
        ("B", "2030", "MT", 1, compute_expected_score(range(-20, 1))),
    ]


def test_item_group_bias(result):
    """Among candidates with one correct answer, 3 of 4 men and 1 of 3 women answer the first item correctly."""
    responses = [("M", "AB")] * 3 + [
        ("M", "BA"),
        ("F", "AB"),
        ("F", "BA"),
        ("F", "BA"),
        ("F", "AA"),
    ]
    exam = [
        make_candidate(1, 2030, tp_sexo=sex, **maths_fields(answers, "AA"))
        for sex, answers in responses
    ]
    items = [item("1", "x"), item("2", "y")]
    z_score = (5 / 7) / math.sqrt(4 * 3 * 4 * 3 / (49 * 6))
    assert result("item_group_bias", exam_candidates=exam, exam_items=items) == [
        ("2030", "MT", "x", 4, 4, pytest.approx(6), pytest.approx(z_score)),
        ("2030", "MT", "y", 4, 4, pytest.approx(1 / 6), pytest.approx(-z_score)),
    ]


def test_correction_change_log(result):
    mid_landed_at = datetime(2022, 6, 1)
    exam = [make_candidate(1, q005=3, nu_nota_mt=0.0)] * 2 + [
        make_candidate(1, q005=3, nu_nota_mt=-0.0, landed_at=mid_landed_at),
        make_candidate(
            1, q005=None, nu_nota_mt=0.0, sg_uf_esc="xa", landed_at=LATE_LANDED_AT
        ),
        make_candidate(1, 2020, q005=9),
    ]
    census = [make_school(7), make_school(7, qt_mat_bas="12", landed_at=LATE_LANDED_AT)]
    assert result(
        "correction_change_log", exam_candidates=exam, school_census=census
    ) == [
        (
            "census",
            "2019",
            "7",
            LATE_LANDED_AT,
            "qt_mat_bas",
            DEFAULT_LANDED_AT,
            None,
            "12",
            None,
            None,
        ),
        (
            "exam",
            "2019",
            "1",
            LATE_LANDED_AT,
            "q005",
            mid_landed_at,
            None,
            None,
            3,
            None,
        ),
        (
            "exam",
            "2019",
            "1",
            LATE_LANDED_AT,
            "sg_uf_esc",
            mid_landed_at,
            "XA",
            "xa",
            None,
            None,
        ),
    ]


def test_stream_census_match_rate(result):
    exam = [
        make_candidate(1, no_municipio_esc="VILA NÓVA"),
        make_candidate(2, no_municipio_esc="Vila Nova "),
    ]
    actual = result(
        "stream_census_match_rate",
        exam_candidates=exam,
        school_census=[make_school(1)] * 2,
    )
    assert actual == [(date(2022, 3, 1), "2019", "XA", 2, 1)]
