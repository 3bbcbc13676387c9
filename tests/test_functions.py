from __future__ import annotations

import csv
import unicodedata
from datetime import date
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakemart.functions import files, parsing
from lakemart.functions.counting import correct_answers, count_equal, sum_columns
from lakemart.functions.ids import format_record, surrogate_id
from lakemart.functions.literals import literal
from lakemart.functions.recoding import recode_by_rules, null_if, recode
from lakemart.functions.text import normalize_text
from tests.support import evaluate

# A few examples suffice: each is a batch of cases that Spark evaluates in a single job.
few_examples = settings(max_examples=5, deadline=None, database=None, derandomize=True)


def assert_evaluates_to(spark, expression, cases: dict, input_type: str = "string"):
    actual = evaluate(
        spark, expression, f"x {input_type}", [(value,) for value in cases]
    )
    assert dict(zip(cases, actual)) == cases


def strip_accents_and_uppercase(text: str) -> str:
    decomposed = unicodedata.normalize("NFKD", text)
    return "".join(
        char for char in decomposed if unicodedata.category(char) != "Mn"
    ).upper()


def test_normalize_text_matches_unicode_decomposition_for_all_latin1(spark):
    assert_evaluates_to(
        spark,
        normalize_text("x"),
        {f"a{chr(n)} ": strip_accents_and_uppercase(f"a{chr(n)} ") for n in range(256)},
    )
    assert_evaluates_to(
        spark,
        normalize_text("x"),
        {"São João d'Água": "SAO JOAO D'AGUA", "ß": "SS", "": "", None: None},
    )


@few_examples
@given(
    st.lists(
        st.tuples(*[st.text("AB.*9é", max_size=120)] * 2), min_size=20, max_size=40
    )
)
def test_correct_answers_matches_python_reference(spark, sheets):
    actual = evaluate(spark, correct_answers("a", "k"), "a string, k string", sheets)
    assert actual == [sum(a == k for a, k in zip(*sheet)) for sheet in sheets]


def test_correct_answers_handles_null_and_empty_sheets(spark):
    sheets = [
        (None, "A"),
        ("A", None),
        ("", None),
        ("", ""),
        ("A", ""),
        ("ABC*", "ABCD"),
    ]
    actual = evaluate(spark, correct_answers("a", "k"), "a string, k string", sheets)
    assert actual == [None, None, None, 0, 0, 3]


def test_correct_answers_compares_characters_not_bytes(spark):
    sheets = [
        ("AB" * 200, "A" * 301),
        ("éAB", "CAB"),
        ("CAB", "éAB"),
        ("é", "è"),
        ("", "AB"),
    ]
    actual = evaluate(spark, correct_answers("k", "a"), "a string, k string", sheets)
    assert actual == [151, 2, 2, 0, 0]


def test_row_wise_counts_and_sums_ignore_nulls(spark):
    rows = [(1, None), (None, None), (2**31 - 1, 2)]
    assert evaluate(spark, count_equal({"a": 1, "b": 2}), "a int, b int", rows) == [
        1,
        0,
        1,
    ]
    assert evaluate(spark, sum_columns("ab"), "a int, b int", rows) == [1, 0, 2**31 + 1]


def test_literal_round_trips_special_characters(spark):
    values = [
        "d'água",
        'say "no"',
        "back\\slash\\u0041",
        "${env:HOME}",
        "a\nb",
        -0.1,
        7,
        None,
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_recode_matches_exact_codes_only(spark):
    labels = {"0": "Não", "1": 'It\'s "yes"'}
    assert_evaluates_to(
        spark, recode("x", labels), {**labels, "01": None, "1 ": None, None: None}
    )
    assert_evaluates_to(
        spark, recode("x", labels, "other"), {**labels, "7": "other", None: "other"}
    )
    assert_evaluates_to(spark, recode("x", {}), {"1": None})


def test_recode_by_rules_applies_first_matching_rule(spark):
    bands = recode_by_rules("x", [(5, "low"), (10, "high"), (7, "never")], "<")
    assert_evaluates_to(
        spark, bands, {4.9: "low", 5.0: "high", 10.0: None, None: None}, "double"
    )
    with pytest.raises(ValueError, match="comparison"):
        recode_by_rules("x", [(1, "one")], "; DROP")


def test_null_if(spark):
    assert_evaluates_to(
        spark, null_if("x", "999"), {"999": None, "9999": "9999", None: None}
    )


def test_parse_count(spark):
    valid = {
        "12": 12,
        "12.9": 12,
        " 7 ": 7,
        "-1.5": -1,
        "+3": 3,
        "007": 7,
        "2147483647": 2**31 - 1,
    }
    malformed = dict.fromkeys(
        ["abc", "1e3", "1,5", ".5", "1.2.3", "1 2", "2147483648", "", None]
    )
    assert_evaluates_to(spark, parsing.parse_count("x"), valid | malformed)


def test_parse_decimal_and_integer(spark):
    malformed = dict.fromkeys(["512,3", "ND", "NaN", "Infinity", "5d", " 5", None])
    assert_evaluates_to(
        spark,
        parsing.parse_decimal("x"),
        {"512.3": 512.3, "-2": -2.0, ".5": 0.5} | malformed,
    )
    assert_evaluates_to(
        spark,
        parsing.parse_integer("x"),
        {"04": 4, "4.0": None, "9" * 12: None} | malformed,
    )


def test_parse_date(spark):
    valid = {"04FEB2019:00:00:00": date(2019, 2, 4), "29feb2020": date(2020, 2, 29)}
    invalid = dict.fromkeys(
        ["29FEB2019", "4FEB2019:", "01FEV2019", "2019-02-04", "x", None]
    )
    assert_evaluates_to(spark, parsing.parse_date("x"), valid | invalid)


@few_examples
@given(
    st.lists(
        st.lists(st.text("a ;é\\", max_size=3), min_size=2), min_size=20, max_size=40
    )
)
def test_split_fields_matches_csv_reader(spark, records):
    lines = [
        ";".join(f'"{field}"' if ";" in field else field for field in row)
        for row in records
    ]
    lines += ['"";""', '"a";', ';"b"']
    expected = dict(zip(lines, csv.reader(lines, delimiter=";")))
    assert_evaluates_to(spark, parsing.split_fields("x"), expected)


def test_surrogate_id_hashes_concatenated_columns_and_seed(spark):
    rows = [("2019", None, 3)]
    schema = "a string, b string, c int"
    for separator, hash_input in (("", b"20193seed"), ("|", b"2019||3|seed")):
        actual = evaluate(spark, surrogate_id("abc", "seed", separator), schema, rows)
        assert actual == [sha256(hash_input).hexdigest()]


def test_format_record_matches_struct_cast_to_string(spark):
    representations = F.array(format_record("abc"), F.struct(*"abc").cast("string"))
    actual = evaluate(
        spark, representations, "a string, b string, c int", [("a b", None, 3)]
    )
    assert actual == [["{a b, null, 3}"] * 2]


def test_file_name_parsing(spark):
    datasets = {
        "ITENS_Enem.csv": "enem",
        "itens": "itens-prova",
        "x_ED_BASICA": "censo-escolar",
    }
    assert_evaluates_to(spark, files.infer_dataset("x"), datasets | {"ed basica": None})
    assert_evaluates_to(
        spark, files.extract_year("x"), {"v123_20195_2020": "2019", "none": None}
    )
    assert_evaluates_to(
        spark, files.normalize_name("x"), {"Censo \t Escolar É": "censo_escolar_é"}
    )
    assert_evaluates_to(
        spark, files.parent_folder("x"), {"a/b/c": "a/b", "/c": "", "c": ""}
    )


def test_size_units(spark):
    assert_evaluates_to(spark, files.convert_bytes("x", "mb"), {3 * 2**19: 1.5}, "long")
    with pytest.raises(ValueError, match="unit"):
        files.convert_bytes("x", "tb")
