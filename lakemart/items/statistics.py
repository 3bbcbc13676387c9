"""Classical test theory statistics for items and answer sheets."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.functions.counting import correct_answers
from lakemart.items.blocks import Batches, blocks, reduce_in_tasks
from lakemart.items.sheets import (
    BOOKLET_KEY,
    BOOKLET_KEY_SCHEMA,
    get_answer_sheets,
    get_booklet_items,
    unpivot_exam_areas,
    get_items_by_position,
)
from lakemart.layouts import PRESENT
from lakemart.operators.quantiles import quantiles, value_counts
from lakemart.operators.structure import ensure_parallelism

OPTIONS = "ABCDE"
_CHOICE_COLUMNS = [f"chose_{option.lower()}" for option in OPTIONS]
_STAT_COLUMNS = [
    "sheets",
    "correct",
    *_CHOICE_COLUMNS,
    "rest",
    "rest_squared",
    "rest_if_correct",
]


def aggregate_position_stats(exam: DataFrame) -> DataFrame:
    """Aggregate answer counts and rest score sums for each booklet position.

    A rest score is the number of correct answers at the sheet's other positions.
    """
    schema = f"{BOOKLET_KEY_SCHEMA}, position int, {', '.join(f'{name} long' for name in _STAT_COLUMNS)}"
    sums = (F.sum(name).alias(name) for name in _STAT_COLUMNS)
    partial_stats = reduce_in_tasks(
        get_answer_sheets(exam), _aggregate_partition, schema
    )
    return partial_stats.groupBy(*BOOKLET_KEY, "position").agg(*sums)


def _aggregate_partition(batches: Batches) -> Iterator[tuple]:
    sums = defaultdict(int)
    for block in blocks(batches):
        is_counted, is_correct = block.counted, block.right
        rest = (is_correct.sum(axis=1, keepdims=True) - is_correct) * is_counted
        option_masks = [
            is_counted & (block.answers == ord(option)) for option in OPTIONS
        ]
        terms = [
            is_counted,
            is_correct,
            *option_masks,
            rest,
            rest * rest,
            rest * is_correct,
        ]
        sums[block.booklet, is_correct.shape[1]] += np.column_stack(
            [term.sum(axis=0) for term in terms]
        )
    for (booklet, _), matrix in sums.items():
        for position, (sheet_count, *stats) in enumerate(matrix.tolist(), start=1):
            if sheet_count:
                yield *booklet, position, sheet_count, *stats


def count_answers(exam: DataFrame, items: DataFrame) -> DataFrame:
    """Count correct answers and option choices for each item, across all booklets."""
    item_stats = aggregate_position_stats(exam).join(
        get_items_by_position(items), [*BOOKLET_KEY, "position"]
    )
    return item_stats.groupBy("ano_prova", "area", "co_item").agg(
        F.sum("sheets").alias("answers"),
        F.sum("correct").alias("correct"),
        F.expr("sum(correct) / sum(sheets) AS correct_share"),
        *(F.sum(choice).alias(choice) for choice in _CHOICE_COLUMNS),
        F.expr(f"sum(sheets - {' - '.join(_CHOICE_COLUMNS)}) AS chose_other"),
    )


def discrimination(exam: DataFrame) -> DataFrame:
    """Compute the item-rest (point-biserial) correlation for each booklet position."""

    def scaled_covariance_sql(x: str, y: str, xy: str) -> str:
        # Decimal arithmetic avoids 64-bit overflow and keeps the difference exact, even at zero.
        exact_product = "CAST({} AS decimal(19, 0)) * {}".format
        return f"double({exact_product('sheets', xy)} - {exact_product(x, y)})"

    covariance = scaled_covariance_sql("correct", "rest", "rest_if_correct")
    correct_var = scaled_covariance_sql("correct", "correct", "correct")
    rest_var = scaled_covariance_sql("rest", "rest", "rest_squared")
    return aggregate_position_stats(exam).selectExpr(
        *BOOKLET_KEY,
        "position",
        "sheets",
        "correct / sheets AS correct_share",
        f"round(try_divide({covariance}, sqrt({correct_var} * {rest_var})), 9) AS discrimination",
    )


def compute_score_ranges(exam: DataFrame) -> DataFrame:
    """Compute the min, median and max score by year, area and number of correct answers."""
    keys = ["ano_prova", "area", "acertos"]
    graded = (
        unpivot_exam_areas(ensure_parallelism(exam))
        .filter(F.col("presence") == PRESENT)
        .dropna(subset=["answers", "key", "score"])
        .withColumn("acertos", correct_answers("answers", "key"))
    )
    fractions = {"min_score": 0.0, "median_score": 0.5, "max_score": 1.0}
    quantile_specs = {
        name: ("sheets", fraction) for name, fraction in fractions.items()
    }
    counts = value_counts(graded, keys, ["score"]).withColumnRenamed("score", "sheets")
    return quantiles(counts, keys, quantile_specs, [F.sum("sheets").alias("sheets")])


def check_answer_keys(exam: DataFrame, items: DataFrame) -> DataFrame:
    """Count sheets and positions per booklet whose answer key does not match the item table.

    Nearly all sheets of a booklet have the same key, so each distinct key is checked once.
    """
    key_counts = (
        unpivot_exam_areas(exam)
        .dropna(subset=["co_prova", "key"])
        .groupBy(*BOOKLET_KEY, "key")
        .count()
    )
    expected_keys = (
        get_booklet_items(items)
        .groupBy(*BOOKLET_KEY, "position")
        .agg(F.collect_set("tx_gabarito").alias("accepted"))
        .groupBy(BOOKLET_KEY)
        .agg(F.collect_list(F.struct("position", "accepted")).alias("positions"))
    )
    is_mismatch = (
        "p -> p.position <= length(key) AND size(p.accepted) > 0 "
        "AND NOT array_contains(p.accepted, substring(key, p.position, 1))"
    )
    checked = key_counts.join(expected_keys, BOOKLET_KEY, "left").selectExpr(
        *BOOKLET_KEY,
        "count",
        "positions IS NOT NULL AS known",
        f"coalesce(array_size(filter(positions, {is_mismatch})), 0) AS wrong",
    )
    return checked.groupBy(*BOOKLET_KEY, "known").agg(
        F.sum("count").alias("sheets"),
        F.expr("sum(if(wrong > 0, count, 0)) AS wrong_sheets"),
        F.expr("sum(wrong * count) AS wrong_positions"),
    )
