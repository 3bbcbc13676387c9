"""Exact substring deduplication across a corpus, using difference-cover anchors.

A difference cover of a period is a set of residues whose differences give every residue. For any
shift between two copies of a passage, each period contains a word whose position is in the cover
in both copies. Only the short n-grams starting at these positions (the anchors) are hashed across
the whole corpus, and two identical windows always share an anchor at the same offset.

Each shared anchor is then extended in both directions to the full windows that contain it. These
are matched by 128-bit hash rather than pairwise, so the cost is linear in the number of copies.
Overlapping windows are merged to recover the whole passage.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.llm.batches import WordIndex, expand_ranges
from lakemart.llm.corpus import WHITE_SPACE, DocumentColumns, encode_utf8
from lakemart.llm.frames import materialize_and_clean_shuffle, get_shuffle_partitions
from lakemart.llm.occurrences import (
    SPANS_TYPE,
    all_but_first,
    all_repeated,
    find_marked_spans,
    build_occurrences,
)

_TEXT_BYTES_PER_BUCKET = 6 << 20
_MAX_PERIOD = 31
_IS_WHITESPACE = np.isin(np.arange(256), list(WHITE_SPACE.encode()))


def drop_repeated_passages(
    docs: DataFrame,
    window: int = 20,
    period: int = 13,
    fields: DocumentColumns = DocumentColumns(),
) -> DataFrame:
    """Remove every sequence of `window` words that also occurs earlier in the corpus.

    Occurrences are ordered by document id, then start position. Words are compared without
    normalization, and whitespace between the remaining words is preserved. Adds `n_words` (before
    removal), `n_removed` and `removed`, the half-open word spans [`start`, `end`).

    `period` does not affect the result. A longer period gives fewer but shorter anchors, of
    `window - period + 1` words, which produce more false positive matches.

    No rows are dropped. Texts that are null, empty or shorter than a window are unchanged. Duplicate
    rows count as one document and get identical results. Rows with a null id are neither searched
    nor modified. Empty input returns an empty DataFrame.
    """
    if not 1 <= period <= min(window, _MAX_PERIOD):
        raise ValueError(
            f"The period must be from 1 to the window, and {_MAX_PERIOD} at most"
        )
    cover = difference_cover(period)
    texts = fields.texts(docs).filter("doc_id IS NOT NULL")
    total_bytes = texts.agg(F.sum(F.length("body"))).first()[0] or 0
    num_partitions = get_shuffle_partitions(docs)
    num_buckets = num_partitions * (
        total_bytes // (num_partitions * _TEXT_BYTES_PER_BUCKET) + 1
    )

    def hash_anchors(chunk: pa.RecordBatch) -> np.ndarray:
        words = WordIndex(chunk["body"].to_pylist())
        length = window - period + 1
        doc_indices, positions = expand_ranges(
            0, (words.counts - length + 1) * (words.counts >= window)
        )
        in_cover = np.isin(np.arange(period), cover)[positions % period]
        doc_indices = doc_indices[in_cover]
        positions = positions[in_cover]
        hashes = np.fromiter(
            map(xxhash.xxh3_64_digest, words.runs(doc_indices, positions, length)), "S8"
        )
        return build_occurrences(chunk, doc_indices, positions, hashes)

    def hash_windows(chunk: pa.RecordBatch) -> np.ndarray:
        chunk = chunk.filter(chunk["shared"].is_valid())
        words = WordIndex(chunk["body"].to_pylist())
        doc_indices, positions = _candidate_windows(
            chunk["shared"], period, words.counts - window + 1
        )
        hashes = np.fromiter(
            map(xxhash.xxh3_128_digest, words.runs(doc_indices, positions, window)),
            "S16",
        )
        return build_occurrences(chunk, doc_indices, positions, hashes)

    shared_anchors = materialize_and_clean_shuffle(
        find_marked_spans(texts, hash_anchors, all_repeated, period, num_buckets)
    )
    anchored_df = fields.annotate(
        docs, shared_anchors, lambda match: {"_shared": match.spans}
    )
    anchored_df = fields.texts(anchored_df, F.col("_shared").alias("shared"))
    duplicate_spans = find_marked_spans(
        anchored_df, hash_windows, all_but_first, window, num_buckets
    )
    return fields.annotate(
        docs, duplicate_spans, lambda match: _remove_spans(fields.text, match.spans)
    )


def difference_cover(period: int) -> tuple[int, ...]:
    """Return a smallest set of residues whose differences cover every residue modulo `period`."""
    candidates = (
        (0, *rest)
        for size in range(period)
        for rest in combinations(range(1, period), size)
    )
    return next(
        c for c in candidates if len({(a - b) % period for a in c for b in c}) == period
    )


def _candidate_windows(
    shared_anchors: pa.ListArray, period: int, window_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return document indices and positions of windows starting < `period` words before a shared anchor."""
    doc_indices = np.repeat(
        np.arange(len(shared_anchors)), shared_anchors.value_lengths().to_numpy()
    )
    starts, ends = (
        np.clip(bound.to_numpy() - (period - 1), 0, window_counts[doc_indices])
        for bound in shared_anchors.flatten().flatten()
    )
    span_indices, positions = expand_ranges(starts, ends - starts)
    return doc_indices[span_indices], positions


def _remove_spans(text_col: str, spans: Column) -> dict[str, Column]:
    @F.arrow_udf("rest binary, words long")
    def remove_spans_udf(bodies: pa.Array, removed_spans: pa.Array) -> pa.Array:
        rows = [
            _remove_spans_from_bytes(body.as_py(), spans.as_py())
            for body, spans in zip(bodies, removed_spans)
        ]
        return pa.array(rows, pa.struct({"rest": pa.binary(), "words": pa.int64()}))

    removed_spans = F.coalesce(spans, F.array().cast(SPANS_TYPE))
    result = remove_spans_udf(encode_utf8(text_col), removed_spans)
    return {
        text_col: F.coalesce(result.rest.cast("string"), text_col),
        "n_words": result.words,
        "n_removed": F.aggregate(
            removed_spans, F.lit(0), lambda acc, span: acc + span.end - span.start
        ).cast("long"),
        "removed": removed_spans,
    }


def _remove_spans_from_bytes(
    body: bytes, spans: Iterable[dict]
) -> tuple[bytes | None, int]:
    """Return the text with `spans` removed (None if there are no spans) and its original word count."""
    is_space = _IS_WHITESPACE.take(np.frombuffer(b" " + body, np.uint8))
    word_starts = np.flatnonzero(is_space[:-1] > is_space[1:])
    if not spans:
        return None, len(word_starts)
    word_bounds = [index for span in spans for index in (span["start"], span["end"])]
    byte_bounds = [
        0,
        *np.append(word_starts, len(body))[word_bounds].tolist(),
        len(body),
    ]
    return b"".join(
        body[start:end] for start, end in zip(byte_bounds[::2], byte_bounds[1::2])
    ), len(word_starts)
