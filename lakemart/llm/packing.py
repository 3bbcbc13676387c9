"""Bin-pack document pieces into training sequences without splitting them further."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.llm.bin_completion import pack_sizes
from lakemart.llm.frames import (
    with_planned_columns,
    with_global_rank,
    get_shuffle_partitions,
)


def pack(
    pieces: DataFrame,
    capacity: int,
    length_col: str = "length",
    group_pieces: int = 10_000,
    search_steps: int = 2000,
) -> DataFrame:
    """Assign each piece a `sequence_id` and `offset`, aiming to minimize the number of sequences.

    Pieces are distributed round-robin, in content hash order, into groups of at most `group_pieces`.
    Each group is a representative sample of the lengths and is packed by bin completion. The search
    budget is one step per piece plus `search_steps`, and the result is never worse than best fit.

    Every row is packed, including duplicates, with ties broken by content hash. Raises `ValueError`
    if a length is null or not between 1 and `capacity`. Empty input returns an empty DataFrame.
    """

    def build_plan(sizes: DataFrame) -> DataFrame:
        is_valid_size = F.col("size").between(1, capacity)
        num_pieces, num_valid = sizes.agg(
            F.count("*"), F.count_if(is_valid_size)
        ).first()
        if num_valid < num_pieces:
            raise ValueError(
                f"{num_pieces - num_valid} pieces do not have 1 to {capacity} tokens"
            )
        num_groups = max(1, math.ceil(num_pieces / group_pieces))
        return (
            with_global_rank(sizes, "content", "serial")
            .select(
                "serial",
                "size",
                "rank",
                (F.col("rank") % num_groups).cast("int").alias("group"),
            )
            .repartitionById(min(num_groups, get_shuffle_partitions(sizes)), "group")
            .groupBy("group")
            .applyInArrow(
                lambda group: _pack_group(group, capacity, search_steps),
                "serial long, sequence_id long, offset long",
            )
        )

    return with_planned_columns(
        pieces, F.col(length_col).cast("long").alias("size"), build_plan
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate each sequence's token `ids` and list its pieces' `doc_ids` and `offsets` in order."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _pack_group(group: pa.Table, capacity: int, search_steps: int) -> pa.Table:
    """Pack one group of pieces. Each sequence's id is the rank of its first piece."""
    group = group.sort_by("rank")
    sizes = group["size"].to_pylist()
    ranks = group["rank"].to_numpy()
    rows_by_size = defaultdict(list)
    for row, size in enumerate(sizes):
        rows_by_size[size].append(row)
    sequence_ids, offsets = np.zeros((2, len(sizes)), np.int64)
    for item_sizes in pack_sizes(sizes, capacity, len(sizes) + search_steps):
        rows = [rows_by_size[size].pop() for size in item_sizes]
        sequence_ids[rows], offsets[rows] = (
            ranks[rows[0]],
            np.cumsum(item_sizes) - item_sizes,
        )
    return pa.table(
        {"serial": group["serial"], "sequence_id": sequence_ids, "offset": offsets}
    )
