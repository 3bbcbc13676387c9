"""Test audit queries on small synthetic datasets against hand-calculated results."""

from __future__ import annotations

from datetime import date

from tests.odd_rows import LATE_LANDED_AT, make_landing_file
from tests.support import make_candidate, make_school


def test_repeated_registrations(result):
    exam = [make_candidate(1, nu_nota_redacao=500.0)] * 3 + [
        make_candidate(1, landed_at=LATE_LANDED_AT)
    ]
    exam += [
        make_candidate(2),
        make_candidate(2, landed_at=LATE_LANDED_AT),
        make_candidate(3),
        make_candidate(1, 2020),
    ]
    assert result("repeated_registrations", exam_candidates=exam) == [
        ("2019", 7, 3, 2, 2, 2, 1),
        ("2020", 1, 1, 0, 0, 0, 0),
    ]


def test_gold_filter_funnel_reports_first_failing_rule(result):
    exam = [
        make_candidate(1, no_municipio_esc=None, sg_uf_esc=None),
        make_candidate(2, sg_uf_esc=None, tp_presenca_cn="0"),
        make_candidate(3, tp_presenca_ch=None, tp_presenca_mt="2"),
        *[make_candidate(4)] * 2,
    ]
    assert result("gold_filter_funnel", exam_candidates=exam) == [
        ("2019", "kept", 2, 0.4),
        ("2019", "no_school_city", 1, 0.2),
        ("2019", "no_school_state", 1, 0.2),
        ("2019", "not_present_ch", 1, 0.2),
    ]


def test_trailing_space_in_city_key_breaks_census_join(result):
    exam = [make_candidate(1, no_municipio_esc="vila nóva", tp_sexo="F")]
    exam += [make_candidate(2, no_municipio_esc="Vila Nova ", q001="unlisted")] * 2
    tables = {
        "exam_candidates": exam,
        "school_census": [make_school(1), make_school(1, 2020)],
    }
    assert result("city_key_gaps", **tables) == [
        ("2019", "VILA NOVA ", "XA", "exam_only", 2),
        ("2020", "VILA NOVA", "XA", "census_only", 1),
    ]
    assert result("star_integrity_check", **tables) == [
        ("censo", 3, 2, 2, 1, 0),
        ("participante", 3, 2, 0, 0, 0),
        ("questionario", 3, 1, 0, 0, 0),
    ]


def test_unlisted_code_audit(result):
    exam = [
        make_candidate(i, q025=code) for i, code in enumerate(["A", "a", "a", None])
    ]
    census = [make_school(1, in_internet="01"), make_school(2, in_internet="1")]
    assert result(
        "unlisted_code_audit", exam_candidates=exam, school_census=census
    ) == [
        ("census", "2019", "in_internet", "01", 1),
        ("exam", "2019", "q025", "a", 2),
    ]


def test_census_value_audit(result):
    counts = ["12.9", " 7", "88888", "abc", "2147483648", None]
    dates = ["04feb2019:00:00:00", "29FEB2019:00:00:00", "04FEV2019", None, None, None]
    census = [
        make_school(1, qt_mat_bas=count, dt_ano_letivo_inicio=day)
        for count, day in zip(counts, dates)
    ]
    stats_by_column = {
        row[1]: row[2:] for row in result("census_value_audit", school_census=census)
    }
    assert stats_by_column.pop("qt_mat_bas") == (1, 2, 3, 1, 12)
    assert stats_by_column.pop("dt_ano_letivo_inicio") == (3, 2, 1, 0, None)
    assert set(stats_by_column.values()) == {(6, 0, 0, 0, None)}


def test_exam_fill_profile(result):
    exam = [
        make_candidate(1, q001=code, nu_nota_mt=1.0)
        for code in ("A", "a", "A ", "A", None)
    ]
    stats_by_column = {
        row[1]: row[2:] for row in result("exam_fill_profile", exam_candidates=exam)
    }
    assert len(stats_by_column) == 104
    assert (
        stats_by_column["q001"],
        stats_by_column["nu_nota_mt"],
        stats_by_column["q050"],
    ) == ((5, 4, 3), (5, 5, 1), (5, 0, 0))


def test_city_alias_groups_link_codes_transitively(result):
    code_name_pairs = [
        ("9", "Alto"),
        ("9", "Beira"),
        ("10", "beirá"),
        ("10", "Campo"),
        ("5", "Duna"),
    ]
    census = [
        make_school(1, co_municipio=code, no_municipio=name)
        for code, name in code_name_pairs
    ]
    assert result("city_alias_groups", school_census=census) == [
        ("ALTO", "XA", "10", 2, 3),
        ("BEIRA", "XA", "10", 2, 3),
        ("CAMPO", "XA", "10", 2, 3),
        ("DUNA", "XA", "5", 1, 1),
    ]


def test_landing_files_are_aggregated_by_folder_and_by_day(result):
    files = [
        make_landing_file("ITENS_enem.zip", 0),
        make_landing_file("enem/itens.csv", 1000),
        make_landing_file("enem/notes", 24, LATE_LANDED_AT),
        make_landing_file("enem/old/Enem.csv", 2**30),
    ]
    assert result("landing_folder_sizes", landing_files=files) == [
        ("", 1, 0, 0, 0, 0),
        ("enem", 2, 1024, 1, 2**-10, 2**-20),
        ("enem/old", 1, 2**30, 2**20, 1024, 1),
    ]
    assert result("stream_landing_volumes", landing_files=files) == [
        (date(2022, 3, 1), "enem", 2, 1, 2**30),
        (date(2022, 3, 1), "itens-prova", 1, 0, 1000),
        (date(2023, 12, 31), "unrecognised", 1, 0, 24),
    ]
