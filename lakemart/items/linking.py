"""Link exam years to a common scale through a linking study, using only response data.

Years share no items, so each is calibrated on its own scale, where ability has mean 0 and standard
deviation 1. A linking panel answers items from all years. Expectation-maximisation then fits the
linear transformation (slope and intercept) of each year's scale that best explains those answers.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.items.ability import (
    ABILITY_GRID,
    expected_indicator_counts,
    compute_log_probs,
)
from lakemart.items.blocks import Batches, sum_by_cohort
from lakemart.items.sheets import ANNULLED, collect_items, create_item_dataframe
from lakemart.operators.joins import lookup_join
from lakemart.session import materialize

_COHORT_KEY = ["first_year", "area"]
_PARAMETERS = ["discrimination", "difficulty", "guessing"]
_RESULT_SCHEMA = (
    "ano_prova string, area string, linked_items long, panel_responses long, "
    "mean_ability double, ability_deviation double"
)
# A normal prior on the log slope and intercept regularises years with few panel responses.
_PRIOR_PRECISION = 1 / np.array([0.5, 1.0]) ** 2
_SHEETS_PER_BLOCK = 256


def link_years(
    calibrated_df: DataFrame,
    answers_df: DataFrame,
    tolerance: float = 0.002,
    max_passes: int = 500,
) -> DataFrame:
    """Estimate the mean and standard deviation of ability per year and area on the panel scale.

    `calibrated_df` holds item parameters on each year's own scale. Items used in multiple years
    are excluded, as are annulled and incomplete answers. Repeated answers are deduplicated.
    """
    items = collect_items(calibrated_df.where("first_year = last_year")).sort_values(
        ["area", "co_item"]
    )
    cohort_indices = items.groupby(_COHORT_KEY).ngroup().to_numpy()
    item_params = items[_PARAMETERS].to_numpy(float)
    sheets_df = materialize(_panel_sheets(answers_df, items))
    link_coefs = np.zeros((cohort_indices.max(initial=-1) + 1, 2))
    for _ in range(max_passes):
        panel_params = _to_panel_scale(item_params, link_coefs[cohort_indices])
        sums = sum_by_cohort(
            sheets_df,
            partial(_expected_counts, np.vstack(compute_log_probs(panel_params))),
        )
        correct_counts, incorrect_counts = sums.get(
            0, np.zeros(2 * len(item_params) * len(ABILITY_GRID))
        ).reshape(2, len(item_params), len(ABILITY_GRID))
        steps = _fisher_scoring_steps(
            item_params, link_coefs, cohort_indices, correct_counts, incorrect_counts
        )
        link_coefs += steps
        if np.abs(steps).max(initial=0) <= tolerance:
            break
    else:
        raise RuntimeError(f"The links did not settle within {max_passes} passes")

    slopes = np.exp(link_coefs[cohort_indices, 0])
    intercepts = link_coefs[cohort_indices, 1]
    response_counts = (
        (correct_counts + incorrect_counts).sum(axis=1).round().astype("int64")
    )
    linked_items = items.assign(
        n=response_counts, mean=-intercepts / slopes, deviation=1 / slopes
    )[response_counts > 0]
    cohort_stats = linked_items.groupby(_COHORT_KEY, as_index=False).agg(
        items=("n", "size"),
        n=("n", "sum"),
        mean=("mean", "first"),
        sd=("deviation", "first"),
    )
    return create_item_dataframe(answers_df.sparkSession, cohort_stats, _RESULT_SCHEMA)


def _panel_sheets(answers_df: DataFrame, items: pd.DataFrame) -> DataFrame:
    """Encode each sheet's `outcomes` as item indices, offset by the item count when incorrect."""
    indexed_items = items[["area", "co_item"]].assign(item=range(len(items)))
    item_lookup_df = create_item_dataframe(
        answers_df.sparkSession,
        indexed_items,
        "sg_area string, co_item string, item int",
    )
    valid_df = answers_df.dropna().where(F.col("tx_gabarito") != ANNULLED)
    outcome = F.expr(f"item + IF(tx_resposta = tx_gabarito, 0, {len(items)})")
    by_sheet = lookup_join(valid_df, item_lookup_df, ["sg_area", "co_item"]).groupBy(
        "sheet_id", "sg_area"
    )
    sheets_df = by_sheet.agg(F.collect_set(outcome).alias("outcomes"))
    # Sheets in the same area share items, so sorting by area keeps each block's matrix small.
    return sheets_df.sortWithinPartitions("sg_area").select("outcomes")


def _to_panel_scale(item_params: np.ndarray, link_coefs: np.ndarray) -> np.ndarray:
    """Rescale item parameters, given that cohort ability = slope * panel ability + intercept."""
    (a, b, c), slopes = item_params.T, np.exp(link_coefs[:, 0])
    return np.column_stack([a * slopes, (b - link_coefs[:, 1]) / slopes, c])


def _expected_counts(
    log_probs: np.ndarray, batches: Batches
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield expected counts by outcome and grid point, given the log probabilities of all outcomes."""
    counts = np.zeros(log_probs.shape)
    for batch in batches:
        for start in range(0, len(batch), _SHEETS_PER_BLOCK):
            sheets = batch["outcomes"].slice(start, _SHEETS_PER_BLOCK)
            outcomes = sheets.flatten().to_numpy()
            lengths = sheets.value_lengths().to_numpy()
            is_observed = np.bincount(outcomes, minlength=len(log_probs)) > 0
            indicators = np.zeros((is_observed.sum() + 1, len(sheets)), bool)
            indicators[0] = True
            indicators[
                is_observed.cumsum()[outcomes], np.arange(len(sheets)).repeat(lengths)
            ] = True
            counts[is_observed] += expected_indicator_counts(
                indicators, np.vstack([-(ABILITY_GRID**2) / 2, log_probs[is_observed]])
            )[1:]
    if counts.any():
        yield 0, counts.ravel()


def _fisher_scoring_steps(
    item_params: np.ndarray,
    link_coefs: np.ndarray,
    cohort_indices: np.ndarray,
    correct_counts: np.ndarray,
    incorrect_counts: np.ndarray,
) -> np.ndarray:
    """Return a Fisher scoring step for each cohort's log slope and intercept, clipped to +/-0.5."""
    a, b, c = _to_panel_scale(item_params, link_coefs[cohort_indices]).T[:, :, None]
    sigmoid = 1 / (1 + np.exp(-np.clip(a * (ABILITY_GRID - b), -30, 30)))
    p_correct = c + (1 - c) * sigmoid
    p_incorrect = (1 - c) * (1 - sigmoid)
    # Partial derivatives of p_correct for both linking coefficients, divided by p_incorrect.
    derivatives = np.stack(
        [sigmoid * a * ABILITY_GRID, sigmoid * item_params[:, :1]], axis=1
    )
    gradient = -link_coefs * _PRIOR_PRECISION
    np.add.at(
        gradient,
        cohort_indices,
        np.einsum(
            "ipq,iq->ip",
            derivatives,
            correct_counts * p_incorrect / p_correct - incorrect_counts,
        ),
    )
    information = np.tile(np.diag(_PRIOR_PRECISION), (len(link_coefs), 1, 1))
    weighted_derivatives = (
        derivatives
        * ((correct_counts + incorrect_counts) * p_incorrect / p_correct)[:, None]
    )
    np.add.at(
        information,
        cohort_indices,
        weighted_derivatives @ derivatives.transpose(0, 2, 1),
    )
    return np.clip(
        np.linalg.solve(information, gradient[:, :, None])[:, :, 0], -0.5, 0.5
    )
