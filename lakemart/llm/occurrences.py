"""Group occurrences of the same word n-gram across a corpus.

A corpus produces an occurrence every few words, so occurrences are shuffled in bundles: one Spark
row holds all the occurrences that a chunk of text sends to one bucket. Within a task they are stored
as an int64 matrix whose columns are the document id, the version and word position packed into one
value, and the hash.

A marking rule marks some occurrences of each hash and forwards one representative. It is applied
map-side and again incrementally in each bucket, so no task ever holds all copies of a frequent
passage.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData

from lakemart.llm.batches import binary_array, row_chunks, run_starts
from lakemart.llm.frames import get_shuffle_partitions

SPANS_TYPE = "array<struct<start: int, end: int>>"

# A rule takes occurrences and returns (representatives to forward, marked occurrences).
MarkingRule = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]

_DOC, _PLACE, _HASH = range(3)
_BUNDLE_SCHEMA = "bucket int, width int, content binary"
_CHUNK_BYTES = 2 << 20
_ROWS_PER_MERGE = 1 << 19
# Fibonacci hashing: 2^64 divided by the golden ratio spreads consecutive ids evenly.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_occurrences(
    chunk: pa.RecordBatch, owners: np.ndarray, places: np.ndarray, hashes: np.ndarray
) -> np.ndarray:
    """Build the occurrence matrix for `hashes`.

    For each hash, `owners` gives its document's row index in `chunk` and `places` its word position.
    """
    doc_ids, versions = (
        chunk[name].to_numpy().astype(np.int64) for name in ("doc_id", "version")
    )
    hash_lanes = hashes.view(np.int64).reshape(len(hashes), hashes.itemsize // 8)
    return np.column_stack(
        [doc_ids[owners], (versions << 32)[owners] | places, hash_lanes]
    )


def all_repeated(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mark every occurrence of each hash that appears more than once."""
    rows, starts, sizes = _group_by_hash(rows)
    return rows.take(starts, axis=0), rows.compress(np.repeat(sizes > 1, sizes), axis=0)


def all_but_first(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mark every occurrence of each hash except the first."""
    rows, starts, sizes = _group_by_hash(rows)
    first_rows = rows.take(starts, axis=0)
    is_duplicate = np.zeros(len(rows), bool)
    for column in (_DOC, _PLACE):
        candidates = np.where(is_duplicate, np.iinfo(np.int64).max, rows[:, column])
        first_rows[:, column] = np.minimum.reduceat(candidates, starts)
        is_duplicate |= rows[:, column] != np.repeat(first_rows[:, column], sizes)
    return first_rows, rows.compress(is_duplicate, axis=0)


def find_marked_spans(
    texts: DataFrame,
    extract_occurrences: Callable[[pa.RecordBatch], np.ndarray],
    rule: MarkingRule,
    words: int,
    num_buckets: int,
) -> DataFrame:
    """Apply a marking rule to all occurrences that `extract_occurrences` finds in the texts.

    Returns `doc_id`, `version` and `spans` for each document with a marked occurrence. Each mark
    covers `words` words from its position. Overlapping or adjacent marks are merged into one span.
    """

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in row_chunks(batches, _CHUNK_BYTES):
            representatives, marked = rule(extract_occurrences(chunk))
            yield _serialize_bundles(
                representatives, representatives[:, -1], num_buckets
            )
            yield _serialize_marks(marked, num_buckets)

    def reduce_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[np.ndarray] = []
        for batch in batches:
            is_mark = pc.equal(batch["width"], _HASH)
            yield batch.filter(is_mark)
            if len(pending := batch.filter(pc.invert(is_mark))):
                buffer.append(_deserialize_bundles(pending))
            if sum(map(len, buffer[1:])) >= _ROWS_PER_MERGE:
                representatives, marked = rule(np.concatenate(buffer))
                buffer = [representatives]
                yield _serialize_marks(marked, num_buckets)
        if buffer:
            yield _serialize_marks(rule(np.concatenate(buffer))[1], num_buckets)

    def build_spans(bundles: pa.Table) -> pa.Table:
        return _marks_to_spans(_deserialize_bundles(bundles), words)

    # Sort so that a retried task produces the same chunks regardless of input row order.
    bundles_df = texts.sortWithinPartitions("doc_id", "version").mapInArrow(
        map_partition, _BUNDLE_SCHEMA
    )
    marks = _group_by_bucket(bundles_df).applyInArrow(reduce_bucket, _BUNDLE_SCHEMA)
    return _group_by_bucket(marks).applyInArrow(
        build_spans, f"doc_id long, version int, spans {SPANS_TYPE}"
    )


def _group_by_bucket(bundles: DataFrame) -> GroupedData:
    """Group by bucket, assigning buckets to partitions round-robin.

    Buckets are few and similar in size, so this balances tasks better than hash partitioning.
    """
    return bundles.repartitionById(get_shuffle_partitions(bundles), "bucket").groupBy(
        "bucket"
    )


def _group_by_hash(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the rows sorted by hash, with the start offset and size of each hash group."""
    rows = rows.take(np.argsort(np.ascontiguousarray(rows[:, _HASH])), axis=0)
    starts = run_starts(*rows[:, _HASH:].T)
    # Sorting on the first 64 bits is faster. Fall back to the full hash only if those bits collide.
    if len(starts) != len(run_starts(rows[:, _HASH])):
        rows = rows[np.lexsort(rows[:, _HASH:].T)]
        starts = run_starts(*rows[:, _HASH:].T)
    return rows, starts, np.diff(starts, append=len(rows))


def _serialize_marks(marked: np.ndarray, num_buckets: int) -> pa.RecordBatch:
    """Serialize marked occurrences bucketed by document, dropping the hash as it is no longer needed."""
    doc_keys = (marked[:, _DOC] + (marked[:, _PLACE] >> 32)).view(np.uint64)
    return _serialize_bundles(
        marked[:, :_HASH],
        (doc_keys * _HASH_MULTIPLIER >> 16).view(np.int64),
        num_buckets,
    )


def _serialize_bundles(
    rows: np.ndarray, keys: np.ndarray, num_buckets: int
) -> pa.RecordBatch:
    bucket_ids = (keys % num_buckets).astype(np.min_scalar_type(num_buckets))
    # Keep each document's rows contiguous within a bundle for better compression.
    by_document = np.argsort(np.ascontiguousarray(rows[:, _PLACE]))
    order = by_document[np.argsort(bucket_ids[by_document], kind="stable")]
    starts = run_starts(bucket_ids[order])
    width = rows.shape[1]
    content = binary_array(
        rows.take(order, axis=0), np.append(starts, len(rows)) * width * 8
    )
    buckets = bucket_ids[order[starts]].astype(np.int32)
    widths = np.full(len(starts), width, np.int32)
    return pa.record_batch({"bucket": buckets, "width": widths, "content": content})


def _deserialize_bundles(bundles: pa.RecordBatch | pa.Table) -> np.ndarray:
    content = b"".join(bundles["content"].to_pylist())
    return np.frombuffer(content, np.int64).reshape(-1, bundles["width"][0].as_py())


def _marks_to_spans(marks: np.ndarray, words: int) -> pa.Table:
    doc_ids, positions = marks.take(
        np.lexsort((marks[:, _PLACE], marks[:, _DOC])), axis=0
    ).T
    run_ids = np.cumsum(np.append(False, positions[1:] > positions[:-1] + words))
    first_idx = run_starts(doc_ids, run_ids)
    last_idx = np.append(first_idx[1:], len(positions)) - 1
    bounds = [
        positions[first_idx].astype(np.int32),
        (positions[last_idx] + words).astype(np.int32),
    ]
    doc_ids = doc_ids[first_idx]
    versions = (positions[first_idx] >> 32).astype(np.int32)
    doc_starts = run_starts(doc_ids, versions)
    spans = pa.ListArray.from_arrays(
        np.append(doc_starts, len(first_idx)),
        pa.StructArray.from_arrays(bounds, ["start", "end"]),
    )
    return pa.table(
        {"doc_id": doc_ids[doc_starts], "version": versions[doc_starts], "spans": spans}
    )
