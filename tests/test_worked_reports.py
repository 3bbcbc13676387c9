"""Test report queries on small synthetic datasets against hand-calculated results."""

from __future__ import annotations

from pytest import approx

from tests.odd_rows import item, maths_fields, score_fields
from tests.support import make_candidate, make_school


def test_score_bands_exclude_upper_bound(result):
    scores = [399.9, 400.0, 499.9, 1000.0, 1001.0, None]
    actual = result(
        "score_band_counts",
        exam_candidates=[make_candidate(1, **score_fields(score)) for score in scores],
    )
    expected = [(None, 2), ("low", 2), ("very high", 1), ("very low", 1)]
    assert [row[2:] for row in actual] == expected * 5


def test_tied_candidates_share_a_rank(result):
    state_scores = [
        ("XA", 700.0),
        ("XB", 600.0),
        ("XA", 600.0),
        (None, 100.0),
        ("XA", None),
    ]
    exam = [
        make_candidate(i, sg_uf_prova=state, **score_fields(score))
        for i, (state, score) in enumerate(state_scores)
    ]
    assert result("candidate_national_rank", exam_candidates=exam) == [
        ("0", "2019", "XA", 3500, 1, 1, 0.75),
        ("1", "2019", "XB", 3000, 2, 1, 0.25),
        ("2", "2019", "XA", 3000, 2, 2, 0.25),
        ("3", "2019", None, 500, 4, 1, 0),
    ]


def test_state_quantiles_are_interpolated(result):
    exam = [make_candidate(1, nu_nota_mt=score) for score in (0.0, 100.0, 500.0, None)]
    assert result("state_score_distribution", exam_candidates=exam) == [
        ("2019", "XA", "mt", 3, 200, approx(20), 50, 100, 300, approx(420))
    ]


def test_city_score_trend_compares_only_consecutive_years(result):
    scores_by_year = {2017: 0.0, 2018: 400.0, 2019: 500.0, 2021: 600.0}
    exam = [
        make_candidate(1, year, **score_fields(score))
        for year, score in scores_by_year.items()
    ]
    assert [row[2:] for row in result("city_score_trend", exam_candidates=exam)] == [
        ("2017", 1, 0, None, None),
        ("2018", 1, 400, 0, None),
        ("2019", 1, 500, 400, 1.25),
        ("2021", 1, 600, None, None),
    ]


def test_top_cities_keep_ties_and_skip_small_cities(result):
    scores_by_city = {"A": 800.0, "B": 700.0, "C": 600.0, "D": 600.0, "E": 500.0}
    exam = [
        make_candidate(1, no_municipio_esc=city, **score_fields(score))
        for city, score in scores_by_city.items()
    ] * 5
    exam += [make_candidate(2, no_municipio_esc="Small", **score_fields(999.0))] * 4
    assert [row[2:] for row in result("top_cities_by_state", exam_candidates=exam)] == [
        ("A", 1, 5, 800),
        ("B", 2, 5, 700),
        ("C", 3, 5, 600),
        ("D", 3, 5, 600),
    ]


def test_subtotals_distinguish_null_group_from_total(result):
    sex_scores = [("F", 100.0), ("F", 200.0), (None, 900.0)]
    exam = [
        make_candidate(1, tp_sexo=sex, **score_fields(score))
        for sex, score in sex_scores
    ]
    expected_by_sex = [(None, None, None, 1, 900), ("F", None, None, 2, 150)]
    assert result("report_profile_subtotals", exam_candidates=exam) == [
        *(("2019", level, *row) for level in range(4) for row in expected_by_sex),
        *(("2019", level, None, None, None, 3, 200) for level in range(4, 8)),
    ]


def test_household_reports_differ_in_metric_and_groups(result):
    code_scores = [("B", 100.0), ("B", 200.0), ("B", 900.0), ("E", 50.0)]
    exam = [
        make_candidate(1, q022=code, q024=code, q025=code, **score_fields(score))
        for code, score in code_scores
    ]
    expected = {
        "report_phones_median": [("2019", "1", 200), ("2019", "4", 50)],
        "report_computers_mean": [("2019", "1", 400), ("2019", "4", 50)],
        "report_internet_median": [("2019", "Sim", 200)],
    }
    assert {name: result(name, exam_candidates=exam) for name in expected} == expected


def test_city_year_scorecard(result):
    exam = [
        make_candidate(1, **score_fields(300.0)),
        make_candidate(2, **score_fields(500.0)),
        make_candidate(3, 2020),
    ]
    census = [
        make_school(
            1, in_internet="1", in_internet_alunos="1", in_piscina="1", in_cozinha="1"
        ),
        make_school(2, in_internet_alunos="9", in_espaco_atividade="1"),
    ]
    assert result(
        "city_year_scorecard", exam_candidates=exam, school_census=census
    ) == [("2019", "VILA NOVA", "XA", 2, 400, 2, 0.5, 1.5)]


def test_flag_coverage_counts_only_valid_flags_from_active_schools(result):
    flags = ["1", "0", "0", "0", "1 ", "9", None]
    census = [
        make_school(1, tp_situacao_funcionamento="1", in_piscina=flag) for flag in flags
    ]
    census.append(make_school(2, tp_situacao_funcionamento="2", in_piscina="1"))
    assert result("census_flag_coverage", school_census=census) == [
        ("2019", "XA", "in_piscina", 4, 1, 0.25)
    ]


def test_enrolment_totals_can_exceed_int32(result):
    census = [make_school(1, qt_mat_bas="2000000000", qt_doc_bas="2.9")] * 2
    census.append(
        make_school(2, qt_mat_bas="3000000000", qt_doc_bas="many", qt_tur_bas="-1")
    )
    pupil_totals = [4 * 10**9] + [0] * 39
    teacher_totals = [4] + [0] * 15
    class_totals = [-1] + [0] * 15
    assert result("census_enrolment_totals", school_census=census) == [
        ("2019", "XA", None, 3, pupil_totals, teacher_totals, class_totals, 10**9)
    ]


def test_one_hot_categories_are_sorted_by_code_point(result):
    exam = [
        make_candidate(i, q006=code) for i, code in enumerate(["b", "Q", None, "A"])
    ]
    actual = [row[-1] for row in result("one_hot_income", exam_candidates=exam)]
    assert actual == [[0, 0, 1], [0, 1, 0], None, [1, 0, 0]]


def test_item_answer_counts_are_aggregated_across_booklets(result):
    items = [item("1", "x"), item("1", "x"), item("2", "x", co_prova="8")]
    answer_sheets = [
        maths_fields("A", "A"),
        maths_fields("*", "A"),
        maths_fields("9", "A"),
        maths_fields("E", "A"),
    ]
    answer_sheets += [maths_fields("DB", "DB", "8"), maths_fields("D", "DB", "8")]
    exam = [make_candidate(1, 2030, **sheet) for sheet in answer_sheets]
    assert result("item_answer_counts", exam_candidates=exam, exam_items=items) == [
        ("2030", "MT", "x", 4, 2, 0.5, 1, 1, 0, 0, 1, 1)
    ]


def test_discrimination_excludes_item_from_total_score(result):
    exam = [
        make_candidate(1, **maths_fields(answers, "AAA"))
        for answers in ("AAA", "ABA", "BBA")
    ]
    assert [row[3:] for row in result("item_discrimination", exam_candidates=exam)] == [
        (1, 3, approx(2 / 3), 0.5),
        (2, 3, approx(1 / 3), 0.5),
        (3, 3, 1, None),
    ]


def test_score_by_correct_count(result):
    scores = {"AC": 0.0, "aB": 400.0, "A": 500.0, "CBA": 900.0, "AB": None, "": 300.0}
    exam = [
        make_candidate(1, nu_nota_mt=score, **maths_fields(answers, "AB"))
        for answers, score in scores.items()
    ]
    assert result("score_by_correct_count", exam_candidates=exam) == [
        ("2019", "MT", 0, 1, 300, 300, 300),
        ("2019", "MT", 1, 4, 0, 450, 900),
    ]
