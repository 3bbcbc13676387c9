"""Similarity digests that store a text's statistically rare windows in small Bloom filters.

A digest is about 3% of the size of a long text, and lets two texts be compared for overlap without
access to the originals.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.llm.batches import expand_ranges, lengths_to_offsets, text_chunks
from lakemart.llm.corpus import encode_utf8
from lakemart.llm.rare_windows import (
    ENTROPY_CLASSES,
    select_features,
    window_entropy_classes,
)
from lakemart.session import create_literal_table

_ADDRESS_BITS = 11
_FILTER_BITS = 1 << _ADDRESS_BITS
_FILTER_BYTES = _FILTER_BITS // 8
_FEATURES_PER_FILTER = 160
_BITS_PER_FEATURE = 5
# Windows at or below this entropy, such as separator lines and padding, are uninformative even if rare.
_LOW_ENTROPY_THRESHOLD = 100
# Ignore overlap up to this fraction of the range between chance overlap and a full match.
_NOISE_MARGIN = 0.3


def compute_entropy_precedence(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Rank the entropy classes by frequency across all windows in a corpus, with the rarest at 0.

    Digests are only comparable if built with the same ranking, so store it alongside them.
    """

    def count_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        histogram = np.zeros(ENTROPY_CLASSES + 1, np.int64)
        for texts in chain.from_iterable(
            text_chunks(batch["body"]) for batch in batches
        ):
            histogram += np.bincount(
                window_entropy_classes(texts), minlength=len(histogram)
            )
        yield pa.record_batch(
            {"entropy": np.arange(ENTROPY_CLASSES), "windows": histogram[:-1]}
        )

    counts = docs.select(encode_utf8(text_col).alias("body")).mapInArrow(
        count_windows, "entropy long, windows long"
    )
    totals = dict(counts.groupBy("entropy").sum("windows").collect())
    by_rarity = sorted(
        range(ENTROPY_CLASSES),
        key=lambda c: (c <= _LOW_ENTROPY_THRESHOLD, totals.get(c, 0)),
    )
    return np.argsort(by_rarity)


def write_precedence(spark: SparkSession, precedence: np.ndarray, path: str) -> None:
    """Write an entropy class ranking as Parquet. The path must not already exist."""
    create_literal_table(
        spark, [(precedence.tolist(),)], "ranks array<long>"
    ).write.parquet(path)


def read_precedence(spark: SparkSession, path: str) -> np.ndarray:
    return np.array(spark.read.parquet(path).first().ranks)


def fingerprint(text: Column | str, precedence: np.ndarray) -> Column:
    """Compute a deterministic, Base64-encoded digest of a text. Null is treated as empty text.

    A text shorter than 64 bytes is a single feature, so it only matches identical texts.
    """

    @F.arrow_udf("string")
    def digest(bodies: pa.Array) -> pa.Array:
        parts = (
            _build_digests(select_features(texts, precedence))
            for texts in text_chunks(bodies)
        )
        return pa.array(chain.from_iterable(parts), pa.string())

    return digest(encode_utf8(text))


def digest_similarity(one: Column | str, other: Column | str) -> Column:
    """Score the similarity of two digests from 0 to 1 (identical), or null if either is null.

    Each Bloom filter in either digest is scored by the fraction of its set bits shared with its best
    match in the other, corrected for chance overlap. The result is the mean score, weighted by the
    number of set bits.
    """

    @F.arrow_udf("double")
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            map(_compare_digests, left.to_pylist(), right.to_pylist()), pa.float64()
        )

    return compare(one, other)


def compare_texts(
    df: DataFrame, text_col: str, other_cols: Mapping[str, str], precedence: np.ndarray
) -> DataFrame:
    """Add the `fingerprint` of a text column and its similarity to other texts in the same row.

    `other_cols` maps names to columns; each entry adds `<name>_fingerprint` and `near_<name>`. Rows
    are processed independently, so duplicates get identical results and empty input stays empty.
    """
    text_cols = {"fingerprint": text_col} | {
        f"{name}_fingerprint": col for name, col in other_cols.items()
    }
    digests = {name: fingerprint(col, precedence) for name, col in text_cols.items()}
    scores = {
        f"near_{name}": digest_similarity("fingerprint", f"{name}_fingerprint")
        for name in other_cols
    }
    return df.withColumns(digests).withColumns(scores)


def _build_digests(features: Sequence[Sequence[bytes]]) -> list[str]:
    """Build one digest per text, starting a new Bloom filter whenever the current one is full."""
    counts = np.array([len(text_features) for text_features in features])
    filter_offsets = lengths_to_offsets(-(-counts // _FEATURES_PER_FILTER))
    text_indices, feature_indices = expand_ranges(0, counts)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, chain.from_iterable(features)), np.uint64
    )
    bits = np.zeros((filter_offsets[-1], _FILTER_BITS), bool)
    filter_indices = (
        filter_offsets[text_indices] + feature_indices // _FEATURES_PER_FILTER
    )
    for hash_index in range(_BITS_PER_FEATURE):
        bits[filter_indices, (hashes >> hash_index * _ADDRESS_BITS) % _FILTER_BITS] = (
            True
        )
    packed = np.packbits(bits, axis=1)
    return [
        base64.b64encode(packed[start:end]).decode()
        for start, end in pairwise(filter_offsets.tolist())
    ]


def _compare_digests(one: str | None, other: str | None) -> float | None:
    if one is None or other is None:
        return None
    left = _decode_bloom_filters(one)
    right = _decode_bloom_filters(other)
    set_bits = sum(map(int.bit_count, left + right))
    return (_matched_bits(left, right) + _matched_bits(right, left)) / set_bits


def _decode_bloom_filters(digest: str) -> list[int]:
    data = base64.b64decode(digest)
    starts = range(0, len(data), _FILTER_BYTES)
    return [
        int.from_bytes(data[start : start + _FILTER_BYTES], "big") for start in starts
    ]


def _matched_bits(filters: Sequence[int], candidates: Sequence[int]) -> float:
    return sum(
        f.bit_count() * max(_filter_similarity(f, other) for other in candidates)
        for f in filters
    )


def _filter_similarity(bloom_filter: int, other: int) -> float:
    set_bits = bloom_filter.bit_count()
    expected_overlap = set_bits * other.bit_count() / _FILTER_BITS
    noise_floor = expected_overlap + _NOISE_MARGIN * (set_bits - expected_overlap)
    return max((bloom_filter & other).bit_count() - noise_floor, 0) / (
        set_bits - noise_floor
    )
