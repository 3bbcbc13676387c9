"""Estimate item difficulties under the Rasch model, jointly with the abilities of all sheets.

A response is correct with probability 1 / (1 + exp(d - t)) for difficulty d and ability t. The fit
minimises the negative log-likelihood plus an L2 penalty of half the sum of all squared d and t.

A sheet's ability depends only on the items answered and its raw score. A single scan therefore
aggregates the sheets into counts of these patterns, over which Newton's method converges in a few
iterations. Each cohort (year and area) is fitted independently.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.items.ability import to_exam_scale
from lakemart.items.blocks import Batches, blocks, reduce_in_tasks, sum_by_cohort
from lakemart.items.sheets import (
    BOOKLET_KEY,
    get_answer_sheets,
    collect_items,
    create_item_dataframe,
    get_items_by_position,
)
from lakemart.session import materialize

_ITEM_KEY = ["ano_prova", "area", "co_item"]
_PATTERN_KEY = ["booklet", "answered", "score", "item"]
_RESULT_SCHEMA = (
    "ano_prova string, area string, co_item string, responses long, difficulty double"
)


@dataclass(frozen=True)
class _Booklet:
    """A booklet's item layout. Item indices are contiguous within each cohort."""

    number: int
    cohort: int
    cohort_items: slice
    positions: np.ndarray
    items: np.ndarray


Booklets = dict[tuple[str, str, str], _Booklet]


def fit_difficulties(
    exam_df: DataFrame,
    items_df: DataFrame,
    tolerance: float = 1e-5,
    max_passes: int = 50,
) -> DataFrame:
    """Return difficulties on the exam scale, one row per year, area and item with responses.

    The fit converges when the largest step is below `tolerance`, leaving an error of roughly its
    square.
    """
    item_catalogue, booklets = index_items(
        collect_items(get_items_by_position(items_df))
    )
    schema = (
        "booklet int, answered binary, score int, item int, sheets long, correct long"
    )
    counts_df = materialize(
        reduce_in_tasks(
            get_answer_sheets(exam_df), partial(_count_patterns, booklets), schema
        )
        .groupBy(_PATTERN_KEY)
        .agg(F.sum("sheets").alias("sheets"), F.sum("correct").alias("correct"))
    )
    response_counts, correct_counts = np.zeros((2, len(item_catalogue)), dtype=np.int64)
    for item, num_sheets, num_correct in (
        counts_df.select("item", "sheets", "correct").dropna().collect()
    ):
        response_counts[item], correct_counts[item] = num_sheets, num_correct

    difficulty = np.log((response_counts - correct_counts + 1) / (correct_counts + 1))
    cohort_items = {
        booklet.cohort: booklet.cohort_items for booklet in booklets.values()
    }
    patterns_df = counts_df.where("item IS NULL")
    for _ in range(max_passes):
        largest_step = 0.0
        compute_terms = partial(_newton_terms, booklets, difficulty)
        for cohort, sums in sum_by_cohort(patterns_df, compute_terms).items():
            item_slice = cohort_items[cohort]
            expected, hessian = np.vsplit(
                sums.reshape(-1, item_slice.stop - item_slice.start), [1]
            )
            gradient = correct_counts[item_slice] - expected[0] + difficulty[item_slice]
            step = np.linalg.solve(hessian + np.eye(len(gradient)), gradient)
            difficulty[item_slice] -= step / max(1.0, np.abs(step).max())
            largest_step = max(largest_step, np.abs(step).max())
        if largest_step < tolerance:
            fitted = item_catalogue.assign(
                responses=response_counts, difficulty=to_exam_scale(difficulty)
            )
            return create_item_dataframe(
                exam_df.sparkSession, fitted[response_counts > 0], _RESULT_SCHEMA
            )
    raise RuntimeError(f"The difficulties did not settle within {max_passes} passes")


def index_items(item_positions: pd.DataFrame) -> tuple[pd.DataFrame, Booklets]:
    """Return the distinct items ordered by zero-based index, and each booklet's item layout."""
    item_positions = item_positions.assign(
        item=item_positions.groupby(_ITEM_KEY).ngroup()
    ).sort_values(["item", "position"])
    booklets = {}
    for cohort, (_, cohort_rows) in enumerate(
        item_positions.groupby(["ano_prova", "area"])
    ):
        item_slice = slice(cohort_rows["item"].min(), cohort_rows["item"].max() + 1)
        for booklet_key, rows in cohort_rows.groupby(BOOKLET_KEY):
            columns = rows["position"].to_numpy(), rows["item"].to_numpy()
            booklets[booklet_key] = _Booklet(
                len(booklets), cohort, item_slice, *columns
            )
    return item_positions.drop_duplicates("item")[_ITEM_KEY], booklets


def _count_patterns(booklets: Booklets, batches: Batches) -> Iterator[tuple]:
    """Yield sheet counts per pattern (`item` is null), then response and correct counts per item."""
    pattern_counts = Counter()
    item_counts = defaultdict(int)
    for block in blocks(batches):
        if booklet := booklets.get(block.booklet):
            is_scored, is_correct = block.responses(
                booklet.positions, skip_annulled=True
            )
            answered_bitmaps = map(bytes, np.packbits(is_scored, axis=1))
            raw_scores = is_correct.sum(axis=1).tolist()
            pattern_counts.update(
                (booklet.number, *pattern)
                for pattern in zip(answered_bitmaps, raw_scores)
            )
            item_counts[block.booklet] += np.column_stack(
                [is_scored.sum(axis=0), is_correct.sum(axis=0)]
            )
    for pattern, num_sheets in pattern_counts.items():
        yield *pattern, None, num_sheets, 0
    for booklet_key, totals in item_counts.items():
        for item, counts in zip(booklets[booklet_key].items.tolist(), totals.tolist()):
            yield None, None, None, item, *counts


def _newton_terms(
    booklets: Booklets, difficulty: np.ndarray, batches: Batches
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield partial expected correct counts and Hessians by cohort, with abilities profiled out."""
    booklet_list = list(booklets.values())
    for batch in batches:
        for booklet_index, patterns in batch.to_pandas().groupby("booklet"):
            booklet = booklet_list[booklet_index]
            packed_bits = np.frombuffer(b"".join(patterns["answered"]), np.uint8)
            is_answered = np.unpackbits(
                packed_bits.reshape(len(patterns), -1), 1, len(booklet.items)
            )
            p_correct = _response_probs(
                is_answered, patterns["score"].to_numpy(), difficulty[booklet.items]
            )

            item_slice = booklet.cohort_items
            item_one_hot = (
                booklet.items[:, None] == np.arange(item_slice.start, item_slice.stop)
            ).astype(float)
            variance = (p_correct * (1 - p_correct)) @ item_one_hot
            sheet_counts = patterns["sheets"].to_numpy()
            schur_correction = (
                variance.T * (sheet_counts / (variance.sum(axis=1) + 1)) @ variance
            )
            hessian = np.diag(sheet_counts @ variance) - schur_correction
            yield booklet.cohort, np.vstack(
                [sheet_counts @ p_correct @ item_one_hot, hessian]
            ).ravel()


def _response_probs(
    is_answered: np.ndarray, raw_scores: np.ndarray, difficulty: np.ndarray
) -> np.ndarray:
    """Return P(correct) per item at each pattern's estimated ability, or 0 for unanswered items."""
    ability = np.zeros(len(raw_scores))
    while True:
        p_correct = is_answered / (1 + np.exp(difficulty - ability[:, None]))
        step = (p_correct.sum(axis=1) - raw_scores + ability) / (
            (p_correct * (1 - p_correct)).sum(axis=1) + 1
        )
        if np.abs(step).max() < 1e-11:
            return p_correct
        # Clip steps to [-1, 1] so Newton's method cannot overshoot and cycle on the logistic curve.
        ability -= np.clip(step, -1, 1)
