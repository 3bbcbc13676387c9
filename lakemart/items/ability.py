"""Estimate abilities from published item parameters with the three-parameter logistic (3PL) model.

At ability t, an item with discrimination a, difficulty b and guessing c is answered correctly with
probability c + (1 - c) / (1 + exp(-a (t - b))).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.items.blocks import Batches, blocks
from lakemart.items.sheets import (
    BOOKLET_KEY,
    get_answer_sheets,
    collect_items,
    get_booklet_items,
)

PARAMETERS = ["nu_param_a", "nu_param_b", "nu_param_c"]
# Quadrature points at which each sheet's likelihood is evaluated.
ABILITY_GRID = np.linspace(-4, 4, 41)
# Sized so that a batch's posterior weights fit in a single core's CPU cache.
_SHEETS_PER_BATCH = 400

LogProbs = tuple[np.ndarray, np.ndarray]


def to_exam_scale(ability: np.ndarray) -> np.ndarray:
    return 500 + 100 * ability


def compute_log_probs(params: np.ndarray) -> LogProbs:
    """Return log probabilities of correct and incorrect answers, each shaped (items, grid points)."""
    a, b, c = params.T[:, :, None]
    logits = a * (ABILITY_GRID - b)
    with np.errstate(divide="ignore"):
        log_correct = np.logaddexp(np.log(c), np.log1p(-c) - np.logaddexp(0, -logits))
    return log_correct, np.log1p(-c) - np.logaddexp(0, logits)


def compute_posterior(
    is_scored: np.ndarray,
    is_correct: np.ndarray,
    log_probs: LogProbs,
    log_prior: np.ndarray,
) -> np.ndarray:
    """Return each sheet's posterior weights over the ability grid; rows sum to 1."""
    log_correct, log_incorrect = log_probs
    weights = (
        is_correct @ (log_correct - log_incorrect)
        + is_scored @ log_incorrect
        + log_prior
    )
    weights = np.exp(weights - weights.max(axis=1, keepdims=True))
    return weights / weights.sum(axis=1, keepdims=True)


def expected_indicator_counts(
    indicators: np.ndarray, log_terms: np.ndarray
) -> np.ndarray:
    """Return the expected count of each indicator at each grid point.

    `indicators` has shape (indicators, sheets). `log_terms` holds each indicator's contribution to
    a sheet's log posterior. The prior is passed as an indicator that is set for every sheet.
    """
    counts = np.zeros(log_terms.shape)
    for start in range(0, indicators.shape[1], _SHEETS_PER_BATCH):
        batch = indicators[:, start : start + _SHEETS_PER_BATCH].astype(float)
        weights = log_terms.T @ batch
        weights -= weights.max(axis=0)
        np.exp(weights, out=weights)
        weights *= 1 / weights.sum(axis=0)
        counts += batch @ weights.T
    return counts


def estimate_abilities(exam_df: DataFrame, items_df: DataFrame) -> DataFrame:
    """Compute each sheet's expected a posteriori (EAP) ability under a standard normal prior.

    Sheets are scored without a shuffle. A position is used only if it has exactly one distinct,
    complete set of parameters in the item table.
    """
    valid_params_df = (
        get_booklet_items(items_df)
        .select(*BOOKLET_KEY, "position", *PARAMETERS)
        .dropna()
        .distinct()
        .groupBy(*BOOKLET_KEY, "position")
        .agg(
            F.count("*").alias("versions"),
            *(F.max(name).alias(name) for name in PARAMETERS),
        )
        .filter("versions = 1 AND nu_param_c >= 0 AND nu_param_c < 1")
    )
    item_bank = exam_df.sparkSession.sparkContext.broadcast(
        {
            booklet_key: (
                rows["position"].to_numpy(),
                compute_log_probs(rows[PARAMETERS].to_numpy()),
            )
            for booklet_key, rows in collect_items(valid_params_df)
            .sort_values("position")
            .groupby(BOOKLET_KEY)
        }
    )

    def score_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items_used = np.zeros(len(batch), np.int32)
            ability = np.zeros(len(batch))
            for block in blocks([batch]):
                if block.booklet in item_bank.value:
                    positions, log_probs = item_bank.value[block.booklet]
                    is_scored, is_correct = block.responses(
                        positions, skip_annulled=False
                    )
                    items_used[block.rows] = is_scored.sum(axis=1)
                    ability[block.rows] = (
                        compute_posterior(
                            is_scored, is_correct, log_probs, -(ABILITY_GRID**2) / 2
                        )
                        @ ABILITY_GRID
                    )
            yield (
                batch.select(["nu_inscricao", "ano_prova", "area"])
                .append_column("items_used", pa.array(items_used))
                .append_column("ability", pa.array(to_exam_scale(ability)))
            )

    schema = "nu_inscricao string, ano_prova string, area string, items_used int, ability double"
    return (
        get_answer_sheets(exam_df, "nu_inscricao")
        .mapInArrow(score_batches, schema)
        .filter("items_used > 0")
    )
