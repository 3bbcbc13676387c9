"""Screen for differential item functioning (DIF) by sex with the Mantel-Haenszel (1959) method."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.items.blocks import Batches, blocks, reduce_in_tasks
from lakemart.items.difficulty import Booklets, index_items
from lakemart.items.sheets import (
    get_answer_sheets,
    collect_items,
    create_item_dataframe,
    get_items_by_position,
)


def compute_gender_dif(exam_df: DataFrame, items_df: DataFrame) -> DataFrame:
    """Compare male and female performance on each item, stratified by number of correct answers.

    An `odds_ratio` above 1 and a positive `z_score` indicate that the item favours men. Each
    statistic is null when it is undefined for the observed responses.
    """
    item_catalogue, booklets = index_items(
        collect_items(get_items_by_position(items_df))
    )
    sheets_df = get_answer_sheets(exam_df.filter("tp_sexo IN ('F', 'M')"), "tp_sexo")
    schema = "item int, level int, a long, b long, c long, d long"
    # 2x2 table per item and score level: a, b = male correct, incorrect; c, d = the same for female.
    contingency_df = (
        reduce_in_tasks(sheets_df, partial(_count_by_score_level, booklets), schema)
        .groupBy("item", "level")
        .agg(*(F.sum(cell).cast("double").alias(cell) for cell in "abcd"))
        .withColumn("n", F.expr("nullif(a + b + c + d, 1)"))
    )
    variance = "sum((a + b) * (c + d) * (a + c) * (b + d) / (n * n * (n - 1)))"
    dif_stats_df = contingency_df.groupBy("item").agg(
        F.expr("bigint(sum(c + d)) AS responses_f"),
        F.expr("bigint(sum(a + b)) AS responses_m"),
        F.expr("try_divide(sum(a * d / n), sum(b * c / n)) AS odds_ratio"),
        F.expr(
            f"round(try_divide(sum((a * d - b * c) / n), sqrt({variance})), 9) AS z_score"
        ),
    )
    indexed_items = item_catalogue.assign(item=range(len(item_catalogue)))
    schema = "ano_prova string, area string, co_item string, item int"
    return (
        create_item_dataframe(exam_df.sparkSession, indexed_items, schema)
        .join(dif_stats_df, "item")
        .drop("item")
    )


def _count_by_score_level(booklets: Booklets, batches: Batches) -> Iterator[tuple]:
    """Yield a partition's 2x2 contingency counts for each item occurrence and score level."""
    cell_counts = defaultdict(float)
    for batch in batches:
        is_male = batch["tp_sexo"].to_numpy(zero_copy_only=False) == "M"
        for block in blocks([batch]):
            if booklet := booklets.get(block.booklet):
                is_scored, is_correct = block.responses(
                    booklet.positions, skip_annulled=True
                )
                male_mask, raw_scores = is_male[block.rows, None], is_correct.sum(
                    axis=1
                )
                indicators = np.stack(
                    [
                        group & outcome
                        for group in (male_mask, ~male_mask)
                        for outcome in (is_correct, is_scored & ~is_correct)
                    ],
                    2,
                )
                for level in np.unique(raw_scores).tolist():
                    cell_counts[block.booklet, level] += indicators[
                        raw_scores == level
                    ].sum(axis=0)
    for (booklet_key, level), counts in cell_counts.items():
        for item, row in zip(
            booklets[booklet_key].items.tolist(), counts.astype(np.int64).tolist()
        ):
            if any(row):
                yield item, level, *row
