"""Calibrate the three-parameter logistic (3PL) model for every item from all answer sheets.

Uses marginal maximum likelihood via expectation-maximisation (Bock and Aitkin, 1981). Each E-step
scans the sheets and aggregates expected response and correct counts per item and ability. The
M-step refits the items to these aggregates, whose size is independent of the number of sheets.

Years rarely share items, so responses alone cannot distinguish stronger candidates from an easier
test. To establish a common scale, the ability distribution of each cohort (year and area) is first
estimated from the published parameters, then held fixed while all items are re-estimated. Each
item has a single set of parameters across all booklets and years.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.items.ability import (
    ABILITY_GRID,
    PARAMETERS,
    LogProbs,
    expected_indicator_counts,
    compute_log_probs,
)
from lakemart.items.blocks import Batches, blocks, reduce_in_tasks, sum_by_cohort
from lakemart.items.sheets import (
    BOOKLET_KEY,
    get_answer_sheets,
    collect_items,
    create_item_dataframe,
    get_booklet_items,
    get_items_by_position,
)
from lakemart.operators.ranking import first_per_group
from lakemart.session import materialize

_ITEM_KEY = ["area", "co_item"]
_RESULT_SCHEMA = (
    "area string, co_item string, first_year string, last_year string, responses long, "
    "discrimination double, difficulty double, guessing double, "
    "published_discrimination double, published_difficulty double, published_guessing double"
)
# Normal priors on log a, b and logit c keep the estimates finite for items with few responses.
_PRIOR_MEAN = np.array([0.5, 0.0, -1.6])
_PRIOR_PRECISION = 1 / np.array([0.5, 2.0, 0.5]) ** 2
# Flush thresholds for buffered sheets: per booklet, and across all booklets in a task.
_BLOCK_SHEETS, _WAITING_SHEETS = 4_000, 500_000


@dataclass(frozen=True)
class _Booklet:
    """A booklet's item layout. `places` maps each position to its index in `cohort_items`."""

    number: int
    cohort: int
    cohort_items: np.ndarray
    positions: np.ndarray
    places: np.ndarray


_Booklets = dict[tuple[str, str, str], _Booklet]


@dataclass(frozen=True)
class _ExpectedCounts:
    """Expected counts by grid point: sheets per cohort, responses and correct answers per item."""

    sheets: np.ndarray
    responses: np.ndarray
    right: np.ndarray


def calibrate(
    exam_df: DataFrame,
    items_df: DataFrame,
    tolerance: float = 0.002,
    max_passes: int = 500,
    anchored: bool = True,
) -> DataFrame:
    """Return estimated and published parameters, one row per area and item with responses.

    The fit converges when no item's probability of a correct answer changes by more than
    `tolerance`, averaged over its respondents. Raises RuntimeError if this takes more than
    `max_passes` iterations. A position that maps to several items counts as a response to each of
    them. Annulled positions are skipped.

    If `anchored` is false, the fit ignores published parameters and each cohort has its own scale.
    """
    item_catalogue, booklets = _index_items(
        collect_items(_get_published_parameters(items_df))
    )
    schema = "booklet int, sheets int, always binary, varying binary, flags binary"
    packed_df = materialize(
        reduce_in_tasks(
            get_answer_sheets(exam_df), partial(_pack_sheets, booklets), schema
        )
    )
    e_step = partial(_run_e_step, packed_df, booklets)

    published_params = item_catalogue[PARAMETERS].to_numpy(dtype=float)
    is_anchor = ~np.isnan(published_params).any(axis=1) & anchored
    params = np.where(
        is_anchor[:, None], published_params, _from_unconstrained(_PRIOR_MEAN[None])
    )
    anchor_log_probs = tuple(
        log_prob * is_anchor[:, None] for log_prob in compute_log_probs(params)
    )
    num_cohorts = len({booklet.cohort for booklet in booklets.values()})
    log_priors = _fit_cohort_priors(
        partial(e_step, anchor_log_probs), num_cohorts, max_passes
    )

    for _ in range(max_passes):
        prev_log_probs = compute_log_probs(params)
        expected = e_step(prev_log_probs, log_priors)
        params = _run_m_step(params, expected)
        prob_change = np.abs(
            np.exp(compute_log_probs(params)[0]) - np.exp(prev_log_probs[0])
        )
        response_counts = expected.responses.sum(axis=1)
        if np.all(
            (prob_change * expected.responses).sum(axis=1)
            <= tolerance * response_counts
        ):
            break
    else:
        raise RuntimeError(
            f"The item parameters did not settle within {max_passes} passes"
        )

    fitted = item_catalogue.drop(columns=PARAMETERS).assign(
        responses=response_counts.round().astype("int64")
    )
    fitted[["a", "b", "c", *PARAMETERS]] = np.hstack([params, published_params])
    return create_item_dataframe(
        exam_df.sparkSession, fitted[fitted["responses"] > 0], _RESULT_SCHEMA
    )


def _get_published_parameters(items_df: DataFrame) -> DataFrame:
    """Return the items at each position, joined to their most frequent valid published parameters."""
    is_valid = "nu_param_a > 0 AND nu_param_b IS NOT NULL AND nu_param_c >= 0 AND nu_param_c < 1"
    param_counts_df = (
        get_booklet_items(items_df)
        .where(is_valid)
        .groupBy(*_ITEM_KEY, *PARAMETERS)
        .count()
    )
    published_df = first_per_group(
        param_counts_df, _ITEM_KEY, [F.desc("count"), *PARAMETERS]
    ).drop("count")
    return get_items_by_position(items_df).join(published_df, _ITEM_KEY, "left")


def _index_items(item_positions: pd.DataFrame) -> tuple[pd.DataFrame, _Booklets]:
    item_positions = item_positions.assign(
        item=item_positions.groupby(_ITEM_KEY).ngroup()
    ).sort_values(["item", "position"])
    booklets = {}
    for cohort, (_, cohort_rows) in enumerate(
        item_positions.groupby(["ano_prova", "area"])
    ):
        cohort_items = cohort_rows["item"].unique()
        for booklet_key, rows in cohort_rows.groupby(BOOKLET_KEY):
            positions = rows["position"].to_numpy()
            item_offsets = np.searchsorted(cohort_items, rows["item"])
            booklets[booklet_key] = _Booklet(
                len(booklets), cohort, cohort_items, positions, item_offsets
            )
    by_item = item_positions.sort_values("ano_prova").groupby(_ITEM_KEY, as_index=False)
    item_catalogue = by_item.agg(
        first_year=("ano_prova", "first"),
        last_year=("ano_prova", "last"),
        **{name: (name, "first") for name in PARAMETERS},
    )
    return item_catalogue, booklets


def _pack_sheets(booklets: _Booklets, batches: Batches) -> Iterator[tuple]:
    """Yield one bit-packed row per block, buffering sheets by booklet to reduce per-block overhead."""
    buffers = defaultdict(list)
    buffer_sizes = Counter()

    def flush_buffer(booklet_key: tuple[str, str, str]) -> tuple:
        del buffer_sizes[booklet_key]
        return booklets[booklet_key].number, *_encode_bitmaps(
            *map(np.vstack, zip(*buffers.pop(booklet_key)))
        )

    for block in blocks(batches):
        if booklet := booklets.get(block.booklet):
            buffers[block.booklet].append(
                block.responses(booklet.positions, skip_annulled=True)
            )
            buffer_sizes[block.booklet] += len(block.rows)
            if buffer_sizes[block.booklet] >= _BLOCK_SHEETS:
                yield flush_buffer(block.booklet)
            elif buffer_sizes.total() > _WAITING_SHEETS:
                yield flush_buffer(max(buffer_sizes, key=buffer_sizes.get))
    yield from map(flush_buffer, list(buffers))


def _encode_bitmaps(
    is_scored: np.ndarray, is_correct: np.ndarray
) -> tuple[int, bytes, bytes, bytes]:
    """Return the sheet count, the always- and sometimes-scored position masks, and packed indicators.

    Each sheet has a correctness bit per position, a scored bit per sometimes-scored position, and
    a constant 1 representing all always-scored positions.
    """
    always_scored = is_scored.all(axis=0)
    sometimes_scored = is_scored.any(axis=0) & ~always_scored
    indicators = np.vstack(
        [is_correct.T, is_scored.T[sometimes_scored], np.ones(len(is_correct), bool)]
    )
    return (
        len(is_correct),
        always_scored.tobytes(),
        sometimes_scored.tobytes(),
        np.packbits(indicators).tobytes(),
    )


def _block_expected_counts(
    log_probs: LogProbs, log_prior: np.ndarray, num_sheets: int, *bitmaps: bytes
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's expected sheets and per-position response and correct counts by grid point."""
    log_correct, log_incorrect = log_probs
    always_scored, sometimes_scored = (
        np.frombuffer(bitmap, bool) for bitmap in bitmaps[:2]
    )
    shared_term = log_prior + log_incorrect[always_scored].sum(axis=0)
    log_terms = np.vstack(
        [log_correct - log_incorrect, log_incorrect[sometimes_scored], shared_term]
    )
    indicators = np.unpackbits(
        np.frombuffer(bitmaps[2], np.uint8), count=len(log_terms) * num_sheets
    )
    counts = expected_indicator_counts(
        indicators.reshape(len(log_terms), num_sheets), log_terms
    )
    response_counts = np.outer(always_scored, counts[-1])
    response_counts[sometimes_scored] = counts[len(always_scored) : -1]
    return counts[-1], response_counts, counts[: len(always_scored)]


def _run_e_step(
    packed_df: DataFrame,
    booklets: _Booklets,
    log_probs: LogProbs,
    log_priors: np.ndarray,
) -> _ExpectedCounts:
    """Compute expected counts in one scan, given item log probabilities and cohort log priors."""

    def aggregate_partition(batches: Batches) -> Iterator[tuple[int, np.ndarray]]:
        booklet_list = list(booklets.values())
        totals = defaultdict(lambda: (0, 0, 0))
        for batch in batches:
            for booklet_index, *block in zip(*batch.to_pydict().values()):
                booklet = booklet_list[booklet_index]
                item_indices = booklet.cohort_items[booklet.places]
                booklet_log_probs = tuple(
                    log_prob[item_indices] for log_prob in log_probs
                )
                block_counts = _block_expected_counts(
                    booklet_log_probs, log_priors[booklet.cohort], *block
                )
                totals[booklet_index] = tuple(
                    map(np.add, totals[booklet_index], block_counts)
                )
        for booklet_index, (weights, response_counts, correct_counts) in totals.items():
            booklet = booklet_list[booklet_index]
            sums = np.zeros((2, len(booklet.cohort_items), len(ABILITY_GRID)))
            np.add.at(sums[0], booklet.places, response_counts)
            np.add.at(sums[1], booklet.places, correct_counts)
            yield booklet.cohort, np.concatenate([weights, sums.ravel()])

    cohort_items = {
        booklet.cohort: booklet.cohort_items for booklet in booklets.values()
    }
    sheet_counts = np.zeros(log_priors.shape)
    item_counts = np.zeros((2, *log_probs[0].shape))
    for cohort, sums in sum_by_cohort(packed_df, aggregate_partition).items():
        sheet_counts[cohort] = sums[: len(ABILITY_GRID)]
        item_counts[:, cohort_items[cohort]] += sums[len(ABILITY_GRID) :].reshape(
            2, -1, len(ABILITY_GRID)
        )
    return _ExpectedCounts(sheet_counts, *item_counts)


def _fit_cohort_priors(
    e_step: Callable[[np.ndarray], _ExpectedCounts], num_cohorts: int, max_passes: int
) -> np.ndarray:
    """Fit a normal ability distribution to each cohort and return its log density up to a constant."""
    mean = np.zeros((num_cohorts, 1))
    std = np.ones((num_cohorts, 1))
    standard_normal = (
        np.exp(-(ABILITY_GRID**2) / 2) / np.exp(-(ABILITY_GRID**2) / 2).sum()
    )
    for _ in range(max_passes):
        prev_estimates = np.hstack([mean, std])
        # Add one standard normal pseudo-observation so a tiny cohort's variance does not collapse.
        weights = (
            e_step(-(((ABILITY_GRID - mean) / std) ** 2) / 2).sheets + standard_normal
        )
        weights /= weights.sum(axis=1, keepdims=True)
        mean = weights @ ABILITY_GRID[:, None]
        std = np.sqrt(weights @ ABILITY_GRID[:, None] ** 2 - mean**2)
        if np.allclose(np.hstack([mean, std]), prev_estimates, rtol=0, atol=0.01):
            return -(((ABILITY_GRID - mean) / std) ** 2) / 2
    raise RuntimeError(
        f"The cohorts' abilities did not settle within {max_passes} passes"
    )


def _to_unconstrained(params: np.ndarray) -> np.ndarray:
    """Transform item parameters to the unconstrained space (log a, b, logit c)."""
    a, b, c = params.T
    c = np.clip(c, 0.01, 0.99)
    return np.column_stack([np.log(a), b, np.log(c / (1 - c))])


def _from_unconstrained(unconstrained: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [
            np.exp(unconstrained[:, 0]),
            unconstrained[:, 1],
            1 / (1 + np.exp(-unconstrained[:, 2])),
        ]
    )


def _run_m_step(
    params: np.ndarray, expected: _ExpectedCounts, num_steps: int = 10
) -> np.ndarray:
    """Fit all items to their expected counts at once, by Fisher scoring on log a, b and logit c."""
    unconstrained = _to_unconstrained(params)
    for _ in range(num_steps):
        a, b, c = _from_unconstrained(unconstrained).T[:, :, None]
        logits = np.clip(a * (ABILITY_GRID - b), -30, 30)
        sigmoid = 1 / (1 + np.exp(-logits))
        p_correct = c + (1 - c) * sigmoid
        p_incorrect = (1 - c) * (1 - sigmoid)
        # Partial derivatives of p_correct for each unconstrained parameter, divided by p_incorrect.
        derivatives = np.stack(
            [sigmoid * logits, -sigmoid * a, c + 0 * sigmoid], axis=1
        )
        scaled_residuals = (expected.right - expected.responses * p_correct) / p_correct
        prior_gradient = (_PRIOR_MEAN - unconstrained) * _PRIOR_PRECISION
        gradient = (
            np.einsum("ipq,iq->ip", derivatives, scaled_residuals) + prior_gradient
        )
        weighted_derivatives = (
            derivatives * (expected.responses * p_incorrect / p_correct)[:, None]
        )
        information = weighted_derivatives @ derivatives.transpose(0, 2, 1) + np.diag(
            _PRIOR_PRECISION
        )
        step = np.linalg.solve(information, gradient[:, :, None])[:, :, 0]
        unconstrained += (
            0.5 * step / np.maximum(1, np.abs(step).max(axis=1, keepdims=True))
        )
    return _from_unconstrained(unconstrained)
