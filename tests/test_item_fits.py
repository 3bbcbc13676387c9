from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from lakemart.items import calibration
from lakemart.items.ability import ABILITY_GRID, compute_log_probs, compute_posterior
from lakemart.items.calibration import calibrate
from lakemart.items.queries import (
    item_difficulty_fit,
    item_parameter_calibration,
    item_year_linking,
)
from lakemart.items.sheets import BOOKLET_KEY
from tests.odd_rows import EDGE_CASE_ROWS, item, maths_fields
from tests.support import query_duckdb, make_candidate, write_tables


def brute_force_difficulties(responses: pd.DataFrame) -> pd.Series:
    """Fit one cohort's item difficulties jointly with its abilities using Newton's method."""
    item_dummies = pd.get_dummies(responses["co_item"], dtype=float)
    design = np.hstack(
        [-item_dummies, pd.get_dummies(responses["record"], dtype=float)]
    )
    params = np.zeros(design.shape[1])
    for _ in range(12):
        p_correct = 1 / (1 + np.exp(-design @ params))
        hessian = design.T * (p_correct * (1 - p_correct)) @ design + np.eye(
            len(params)
        )
        gradient = design.T @ (p_correct - responses["is_right"].to_numpy()) + params
        params -= np.linalg.solve(hessian, gradient)
    return pd.Series(params[: item_dummies.shape[1]], item_dummies.columns)


def test_difficulties_match_joint_fit_on_individual_responses(spark, tmp_path):
    folder = write_tables(tmp_path, "sf0.001", **EDGE_CASE_ROWS)
    responses = query_duckdb(
        folder,
        """-- uses: responses, items
        SELECT record, ano_prova, area, co_item, is_right
        FROM (SELECT *, position::VARCHAR AS co_posicao FROM responses WHERE key != 'X')
        JOIN (SELECT DISTINCT ano_prova, area, co_prova, co_posicao, co_item FROM items)
            USING (ano_prova, area, co_prova, co_posicao)
        WHERE co_item IS NOT NULL""",
    )
    expected = {}
    for cohort, rows in pd.DataFrame(responses).groupby(["ano_prova", "area"]):
        counts = rows["co_item"].value_counts()
        for code, difficulty in brute_force_difficulties(rows).items():
            expected[(*cohort, code)] = (
                counts[code],
                pytest.approx(500 + 100 * difficulty, abs=1e-6),
            )

    assert {
        row[:3]: row[3:] for row in item_difficulty_fit(spark, folder).collect()
    } == expected


def test_calibration_recovers_true_parameters_on_common_scale(spark, tmp_path):
    """The two years differ in mean ability, share no items and have noisy published parameters."""
    rng = np.random.default_rng(7)
    num_items, num_sheets = 30, 4000
    items, candidates, true_params = [], [], {}
    for year, mean_ability in ((2019, -0.5), (2020, 0.5)):
        a = rng.uniform(1, 2.5, num_items)
        b = rng.normal(mean_ability, 0.8, num_items)
        ability = rng.normal(mean_ability, 1, (num_sheets, 1))
        is_correct = rng.random((num_sheets, num_items)) < 0.2 + 0.8 / (
            1 + np.exp(-a * (ability - b))
        )
        for registration_id, sheet in enumerate(np.where(is_correct, "A", "B")):
            candidates.append(
                make_candidate(
                    registration_id,
                    year,
                    **maths_fields("".join(sheet), "A" * num_items),
                )
            )
        for position in range(num_items):
            code, noisy_b = f"{year}-{position}", b[position] + (-1) ** position * 0.4
            true_params[code] = a[position], b[position]
            published_params = {
                "nu_param_a": a[position],
                "nu_param_b": noisy_b,
                "nu_param_c": 0.2,
            }
            items.append(item(str(position + 1), code, year, **published_params))
    items[0]["nu_param_b"] = None
    items += [
        items[1],
        item(None, "unplaced", 2019),
        item("99", "beyond the sheets", 2019),
    ]
    candidates += [
        make_candidate("no key", **maths_fields("A", None)),
        make_candidate("lost", **maths_fields("A", "A", "8")),
    ]

    folder = write_tables(tmp_path, exam_candidates=candidates, exam_items=items)
    fitted = item_parameter_calibration(spark, folder).toPandas().set_index("co_item")

    assert sorted(fitted.index) == sorted(true_params)
    assert set(fitted["responses"]) == {num_sheets}
    true_a, true_b = np.array([true_params[code] for code in fitted.index]).T
    assert np.sqrt(np.mean((fitted["difficulty"] - true_b) ** 2)) < 0.15
    assert np.corrcoef(fitted["discrimination"], true_a)[0, 1] > 0.85
    assert fitted["guessing"].mean() == pytest.approx(0.2, abs=0.03)


def test_calibration_includes_items_that_share_a_position(spark, tmp_path):
    candidates = [
        make_candidate(n, 2030, **maths_fields("AB"[n % 2], "A")) for n in range(20)
    ]
    folder = write_tables(
        tmp_path,
        exam_candidates=candidates,
        exam_items=[item("1", "a"), item("1", "b")],
    )
    fitted_df = item_parameter_calibration(spark, folder).select("co_item", "responses")
    assert dict(fitted_df.collect()) == {"a": 20, "b": 20}


def test_packing_batches_into_one_block_preserves_expected_counts():
    # Synthetic answer sheets: one complete, one for another language and one truncated.
    booklet_key = ("2019", "MT", "7")
    answers = ["ABAB", "9AAA", "BAA"]
    positions = np.arange(4)
    sheets = [
        dict(zip(BOOKLET_KEY, booklet_key), answers=responses, key="AAXA")
        for responses in answers
    ]
    booklets = {
        booklet_key: calibration._Booklet(0, 0, positions, positions + 1, positions)
    }
    ((_, *block),) = calibration._pack_sheets(
        booklets, [pa.RecordBatch.from_pylist(sheets)] * 5
    )

    log_probs = compute_log_probs(
        np.array([[1.5, position - 1.0, 0.2] for position in positions])
    )
    is_scored = np.array([[1, 1, 0, 1], [0, 1, 0, 1], [1, 1, 0, 0]])
    is_correct = np.array([[1, 0, 0, 0], [0, 1, 0, 1], [0, 1, 0, 0]])
    weights = 5 * compute_posterior(
        is_scored, is_correct, log_probs, -(ABILITY_GRID**2) / 2
    )
    expected = np.vstack(
        [weights.sum(axis=0), is_scored.T @ weights, is_correct.T @ weights]
    )
    actual = calibration._block_expected_counts(
        log_probs, -(ABILITY_GRID**2) / 2, *block
    )
    assert np.vstack(actual) == pytest.approx(expected, rel=1e-12)


def test_calibration_raises_when_not_converged(small):
    with pytest.raises(RuntimeError, match="within 1 passes"):
        calibrate(small.exam(), small.items(), max_passes=1)


def test_linking_panel_separates_cohort_ability_from_test_difficulty(spark, tmp_path):
    """Both years have the same expected raw score and no usable published item parameters."""
    rng, num_items = np.random.default_rng(11), 30
    panel_ability = rng.normal(size=(1500, 1))
    mean_ability_by_year = {2019: -0.5, 2020: 0.5}
    items, candidates, panel_answers = [], [], []
    for year, mean_ability in mean_ability_by_year.items():
        a = rng.uniform(1.2, 2.2, num_items)
        b = np.linspace(-1.5, 1.5, num_items) + mean_ability
        ability = np.vstack([panel_ability, rng.normal(mean_ability, 1, (3000, 1))])
        p_correct = 0.17 + 0.83 / (1 + np.exp(-a * (ability - b)))
        responses = np.where(rng.random(p_correct.shape) < p_correct, "A", "B")
        candidates += [
            make_candidate(1, year, **maths_fields("".join(row), "A" * num_items))
            for row in responses[len(panel_ability) :]
        ]
        items += [
            item(str(position + 1), f"{year}-{position}", year)
            for position in range(num_items)
        ]
        for sheet_id, position in np.argwhere(
            rng.random((len(panel_ability), num_items)) < 0.3
        ).tolist():
            id_fields = {
                "sheet_id": sheet_id,
                "sg_area": "MT",
                "co_item": f"{year}-{position}",
            }
            panel_answers.append(
                {
                    **id_fields,
                    "tx_resposta": responses[sheet_id, position],
                    "tx_gabarito": "A",
                }
            )
    edge_cases = [
        panel_answers[0],
        panel_answers[1] | {"tx_resposta": None},
        panel_answers[2] | {"tx_gabarito": "X"},
    ]

    tables = {
        "exam_candidates": candidates,
        "exam_items": items,
        "linking_answers": panel_answers + edge_cases,
    }
    actual = item_year_linking(spark, write_tables(tmp_path, **tables)).toPandas()
    assert actual["panel_responses"].sum() == len(panel_answers)
    assert actual["mean_ability"].tolist() == pytest.approx(
        list(mean_ability_by_year.values()), abs=0.1
    )
    assert actual["ability_deviation"].tolist() == pytest.approx([1, 1], abs=0.15)
