"""Filter out values that occur only once, using seen-once and seen-twice Bloom filters.

Each value sets a few bits of one 64-bit word. A bit that is already set in the seen-once filter is
set in the seen-twice filter, so pairs of filters can be merged in any order:

    once = once_a | once_b        twice = twice_a | twice_b | once_a & once_b

The filters are sized to the input and stored as a table of pages, so no node holds them in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.llm.batches import run_starts
from lakemart.operators.joins import lookup_join
from lakemart.session import materialize

_PAGE_WORDS = 4096
_BITS_PER_VALUE = 4
_WORDS_PER_MERGE = 1 << 19


def filter_duplicate_candidates(
    df: DataFrame, column: str, bits_per_row: float = 12
) -> DataFrame:
    """Keep every row with a duplicate value in `column`, with a false positive rate of about 1%.

    The input is scanned three times, so pass a stored or materialized table. The seen-twice filter
    is broadcast if it is small enough; otherwise the rows are shuffled by filter page.
    """
    num_words = max(1, math.ceil(df.count() * bits_per_row / 64))
    bit_positions = (
        F.shiftright(F.hash(column), 6 * n).bitwiseAND(63)
        for n in range(_BITS_PER_VALUE)
    )
    bit_masks = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    )
    word_index = F.pmod(F.xxhash64(column), F.lit(num_words))
    probes = df.withColumns(
        {"_word": word_index, "_bits": reduce(Column.bitwiseOR, bit_masks)}
    )

    page = F.expr(f"_word DIV {_PAGE_WORDS}")
    seen_twice = materialize(
        probes.selectExpr("_word", "_bits AS _once", "0L AS _twice")
        .mapInArrow(_build_partition_filters, "_word long, _once long, _twice long")
        .withColumn("_page", page)
        .groupBy("_page")
        .applyInArrow(_merge_filter_page, "_page long, _twice array<long>")
    )
    return (
        lookup_join(probes.withColumn("_page", page), seen_twice, ["_page"])
        .filter(f"_twice[int(_word % {_PAGE_WORDS})] & _bits = _bits")
        .select(df.columns)
    )


def _build_partition_filters(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate both filters within a partition, reducing a hot key to one row per flush."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _WORDS_PER_MERGE:
            yield pa.record_batch(_merged(pa.concat_batches(buffer)))
            buffer = []
    if buffer:
        yield pa.record_batch(_merged(pa.concat_batches(buffer)))


def _merge_filter_page(
    page: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    once, twice = np.zeros((2, _PAGE_WORDS), np.int64)
    for partial in map(_merged, batches):
        word_indices = partial["_word"] % _PAGE_WORDS
        twice[word_indices] |= partial["_twice"] | once[word_indices] & partial["_once"]
        once[word_indices] |= partial["_once"]
    yield pa.record_batch({"_page": [page[0].as_py()], "_twice": [twice]})


def _merged(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
    """Merge the filter bits of rows with the same word index."""
    order = np.argsort(batch["_word"].to_numpy())
    word_indices, once, twice = (
        batch[name].to_numpy()[order] for name in ("_word", "_once", "_twice")
    )
    starts = run_starts(word_indices)
    twice = np.bitwise_or.reduceat(twice, starts)
    for bit in range(64):
        twice |= (np.add.reduceat(once >> bit & 1, starts) > 1).astype(np.int64) << bit
    return {
        "_word": word_indices[starts],
        "_once": np.bitwise_or.reduceat(once, starts),
        "_twice": twice,
    }
