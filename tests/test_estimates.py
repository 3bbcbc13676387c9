"""Test that approximate queries stay within their documented error bounds of the exact result."""

from __future__ import annotations

import math
import statistics

import pytest

from lakemart.audits.queries import dimension_size_estimate, frequent_answer_sets
from lakemart.layouts import SUBJECTS
from lakemart.reports.queries import report_income_approx
from tests.support import query_duckdb, data_folder


def test_approximate_medians_are_within_one_percent_rank_error(spark, odd_folder):
    groups = query_duckdb(
        odd_folder,
        """-- uses: eligible
        SELECT ano_prova, label_text, count(*) AS candidates, list(COLUMNS('^nu_nota_'))
        FROM eligible JOIN code_labels ON field_name = 'q006' AND raw_code = q006
        GROUP BY ALL""",
    )
    estimates = {
        row[:2]: row for row in report_income_approx(spark, odd_folder).collect()
    }
    assert len(estimates) == len(groups)
    for group in groups:
        row = estimates[group["ano_prova"], group["label_text"]]
        assert row.candidates == group["candidates"]
        medians = [row[f"median_{subject}"] for subject in SUBJECTS]
        assert row.nota == (
            None if None in medians else pytest.approx(statistics.mean(medians))
        )
        for subject, median in zip(SUBJECTS, medians):
            scores = sorted(s for s in group[f"nu_nota_{subject}"] if s is not None)
            min_rank = max(1, math.floor(0.49 * len(scores)))
            max_rank = math.ceil(0.51 * len(scores)) + 1
            assert median in (scores[min_rank - 1 : max_rank] or [None])


def test_dimension_sizes_are_within_five_percent(spark, odd_folder):
    exact_counts = query_duckdb(
        odd_folder,
        """-- uses: facts
        SELECT coalesce(ano_prova, 'all') AS year, count(*) AS fact_rows,
            count(DISTINCT profile) AS profiles, count(DISTINCT answers) AS answer_sets,
            count(DISTINCT (ano_prova, city, state)) AS city_years
        FROM facts GROUP BY ROLLUP (ano_prova)""",
    )
    estimates = {
        row.ano_prova: row
        for row in dimension_size_estimate(spark, odd_folder).collect()
    }
    assert len(estimates) == len(exact_counts)
    for expected in exact_counts:
        row = estimates[expected["year"]]
        assert row.fact_rows == expected["fact_rows"]
        for column in ("profiles", "answer_sets", "city_years"):
            assert row[column] == pytest.approx(expected[column], rel=0.05, abs=2)


@pytest.mark.parametrize("beyond_the_sketch", [False, True])
def test_frequent_answer_sets_finds_heavy_hitters_within_error_bounds(
    spark, odd_folder, beyond_the_sketch
):
    folder = data_folder("sf0.1") if beyond_the_sketch else odd_folder
    count_sql = "SELECT id_questionario_socio_economico AS id, count(*) AS n FROM facts GROUP BY id"
    exact_counts = {
        row["id"]: row["n"]
        for row in query_duckdb(folder, f"-- uses: facts\n{count_sql}")
    }
    assert (len(exact_counts) > 20_000) is beyond_the_sketch
    total = sum(exact_counts.values())

    estimates = frequent_answer_sets(spark, folder).collect()
    assert {key for key, count in exact_counts.items() if count >= 0.002 * total} <= {
        r[0] for r in estimates
    }
    for key, estimated_rows, total_rows in estimates:
        assert total_rows == total
        assert exact_counts[key] >= 0.001 * total
        assert abs(estimated_rows - exact_counts[key]) <= 0.001 * total
