"""A toxicity classifier on character n-grams with naive Bayes features (Wang and Manning, 2012).

An n-gram's feature value is its log-count ratio between toxic and clean texts. Regularised logistic
regression on these values follows naive Bayes where labels are scarce, and corrects it where they
are plentiful. Every hashed n-gram has its own weight, which is regularised more strongly when its
ratio is less statistically significant.

The primary feature is binary presence, so a long text does not dilute an insult. However, some
n-grams occur occasionally in any long text, so "frequent" and "recurring" indicators are also used
where they are more informative than presence.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.llm.batches import (
    chunk_slices,
    lengths_to_offsets,
    row_chunks,
    run_starts,
    text_chunks,
)
from lakemart.llm.corpus import DocumentColumns, encode_utf8
from lakemart.llm.frames import materialize_and_clean_shuffle, hash_sample
from lakemart.llm.regression import fit_logistic, probability
from lakemart.session import cached

_HASH_BITS = 22
_NUM_HASH_BUCKETS = 1 << _HASH_BITS
# A feature is a hashed n-gram combined with a frequency level: present, frequent or recurring.
_FREQUENCY_LEVELS = 3
_NUM_FEATURES = _FREQUENCY_LEVELS * _NUM_HASH_BUCKETS
# A feature's offset within its block must fit in a uint16.
_NUM_BLOCKS = 256
_FEATURES_PER_BLOCK = _NUM_FEATURES // _NUM_BLOCKS
# Approximate maximum chi-square expected by chance across this many features.
_SIGNIFICANCE_THRESHOLD = 2 * math.log(_NUM_FEATURES)
# Maximum characters per occurrence for each level. Recurring also needs at least two occurrences.
_FREQUENT_CHARS = 500
_RECURRING_CHARS = 2000
_CHUNK_CHARS = 1 << 16
_COUNTED_BYTES = 1 << 16
_LISTED_BYTES = 1 << 22
# This row count times the features per block must fit in a uint32.
_LISTED_ROWS = 1 << 16
_EXAMPLES_PER_TASK = 5000
_NUM_MINHASHES = 15
_MODEL_ARRAYS = ("features", "ratios", "weights")
_MODEL_SCHEMA = (
    "sizes array<int>, features array<long>, ratios array<double>, weights array<double>, "
    "intercept double"
)
# Sparse block layout: example indices, feature count per example, and feature offsets in the block.
_LIST_DTYPES = {"owners": np.int32, "lengths": np.uint16, "places": np.uint16}
# An odd multiplier that mixes well: 2^32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Map ASCII punctuation and whitespace to spaces, so a word has the same n-grams in any context.
_NON_ALNUM_TO_SPACE = bytes(
    c if c > 127 or chr(c).isalnum() else ord(" ") for c in range(256)
)


@dataclass(frozen=True)
class Vocabulary:
    """A model's feature ids, in ascending order, and their log-count ratios."""

    sizes: tuple[int, ...]
    features: np.ndarray
    ratios: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier: a vocabulary, one weight per feature, and an intercept in log-odds."""

    vocabulary: Vocabulary
    weights: np.ndarray
    intercept: float

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> ToxicityModel:
        model_df = spark.read.schema(_MODEL_SCHEMA).parquet(path)
        rows = model_df.withColumn("first", F.get("features", 0)).toArrow()
        return _assemble_model(
            rows, tuple(rows["sizes"][0].as_py()), rows["intercept"][0].as_py()
        )

    def write(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory so that later corpora are scored consistently."""
        arrays = self.vocabulary.features, self.vocabulary.ratios, self.weights
        num_rows = len(self.weights) // _FEATURES_PER_BLOCK + 1
        chunks = {
            name: np.array_split(array, num_rows)
            for name, array in zip(_MODEL_ARRAYS, arrays)
        }
        sizes = [self.vocabulary.sizes] * num_rows
        intercepts = [self.intercept] * num_rows
        rows = pa.table({"sizes": sizes, **chunks, "intercept": intercepts})
        spark.createDataFrame(rows, _MODEL_SCHEMA).write.parquet(path)

    def score(self, text: Column | str) -> Column:
        """Return the probability that the whole text is toxic. Null is scored as an empty text."""
        sizes = self.vocabulary.sizes
        intercept = self.intercept
        dense_coefs = np.zeros(_NUM_FEATURES, np.float32)
        dense_coefs[self.vocabulary.features] = self.weights * self.vocabulary.ratios
        compressed = pa.compress(dense_coefs, "zstd", asbytes=True)
        broadcast_coefs = SparkSession.active().sparkContext.broadcast(compressed)
        num_bytes = dense_coefs.nbytes

        def score_texts(coefs: np.ndarray, texts: Sequence[bytes]) -> np.ndarray:
            text_idx, features = _extract_features(texts, sizes)
            return probability(
                intercept + np.bincount(text_idx, coefs.take(features), len(texts))
            )

        @F.arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            coefs = np.frombuffer(
                pa.decompress(broadcast_coefs.value, num_bytes, "zstd"), np.float32
            )
            for bodies in batches:
                scores = map(
                    partial(score_texts, coefs), text_chunks(bodies, _COUNTED_BYTES)
                )
                yield pa.array(np.concatenate([np.empty(0), *scores]))

        return toxicity(encode_utf8(text))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    ngram_sizes: Sequence[int] = range(4, 11),
    max_features: int | None = None,
    penalty: float = 1.0,
    max_examples: int = 200_000,
    fields: DocumentColumns = DocumentColumns(),
) -> ToxicityModel:
    """Train on the documents whose id has a `label` of 0 or 1 in `labels`.

    If more than `max_examples` ids are labelled, that many are sampled by a hash of the id. All
    features are kept, unless `max_features` limits the model to the most informative ones.

    Rows without an id or a label are ignored, and an id with both labels is treated as toxic. Exact
    duplicates count once per label, and a group of near-duplicates has a total weight of about 1.
    With no toxic examples every text scores 0; with only toxic examples every text scores 1.
    """
    sizes = tuple(sorted(set(ngram_sizes)))
    with cached(
        _build_training_examples(docs, labels, label, max_examples, fields)
    ) as examples:
        return _fit(examples, sizes, max_features, penalty)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5, text: str = "text"
) -> DataFrame:
    """Return the rows that score below the threshold, unchanged and including duplicates."""
    return docs.filter(model.score(text) < threshold)


def _fit(
    examples: DataFrame,
    sizes: tuple[int, ...],
    max_features: int | None,
    penalty: float,
) -> ToxicityModel:
    example_ids, labels, sample_weights = _compute_sample_weights(examples)
    if labels.all() or not labels.any():
        empty_vocabulary = Vocabulary(sizes, np.empty(0, np.int64), np.empty(0))
        return ToxicityModel(
            empty_vocabulary, np.empty(0), np.inf if labels.any() else -np.inf
        )
    weights_by_class = sample_weights * labels, sample_weights * (1 - labels)
    with cached(
        _build_feature_blocks(examples, sizes, example_ids, *weights_by_class)
    ) as blocks:
        selected_features = (
            None
            if max_features is None
            else _select_top_features(blocks, max_features, *weights_by_class)
        )
        dual_coefs, intercept = fit_logistic(
            partial(_gram_matvec, blocks, selected_features),
            labels,
            sample_weights,
            penalty,
        )

        def compute_feature_weights(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block, scales in _scaled_blocks(batches, selected_features):
                active = np.flatnonzero(scales)
                ratios = block.rate(*weights_by_class)[0][active]
                weights = (scales**2 * block.per_feature(dual_coefs))[active] / ratios
                arrays = (
                    np.int32(block.first + active),
                    np.float32(ratios),
                    np.float32(weights),
                )
                row = {name: [array] for name, array in zip(_MODEL_ARRAYS, arrays)}
                yield pa.record_batch({"first": [block.first], **row})

        schema = (
            "first long, features array<int>, ratios array<float>, weights array<float>"
        )
        return _assemble_model(
            blocks.mapInArrow(compute_feature_weights, schema).toArrow(),
            sizes,
            intercept,
        )


def _assemble_model(
    rows: pa.Table, sizes: tuple[int, ...], intercept: float
) -> ToxicityModel:
    """Build a model by concatenating the rows' feature ranges, ordered by the `first` column."""
    order = pc.sort_indices(rows["first"]).to_pylist()
    features, ratios, weights = (
        np.concatenate([rows[name][i].values.to_numpy() for i in order])
        for name in _MODEL_ARRAYS
    )
    return ToxicityModel(Vocabulary(sizes, features, ratios), weights, intercept)


def _build_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    max_examples: int,
    fields: DocumentColumns,
) -> DataFrame:
    """Return the distinct (`body`, `label`) training pairs, each with an increasing `serial` id."""
    texts = fields.texts(docs)
    doc_labels = materialize_and_clean_shuffle(
        labels.select(
            fields.key[0].alias("doc_id"), F.col(label).cast("double").alias("label")
        )
        .filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(texts.select("doc_id"), "doc_id", "semi")
    )
    sample = hash_sample(doc_labels, "doc_id", max_examples)
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        min(doc_labels.count(), max_examples) // _EXAMPLES_PER_TASK, min(parallelism, 4)
    )
    examples = (
        texts.join(F.broadcast(sample), "doc_id").select("body", "label").distinct()
    )
    sorted_examples = examples.coalesce(num_partitions).sortWithinPartitions(
        "body", "label"
    )
    return sorted_examples.withColumn("serial", F.monotonically_increasing_id())


def _compute_sample_weights(
    examples: DataFrame,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted example ids, their labels, and weights of 1 / near-duplicate count.

    A text's near-duplicate count is the median, over its MinHashes, of the number of texts with the
    same label and hash.
    """

    @F.arrow_udf("array<long>")
    def compute_minhashes(bodies: pa.Array) -> pa.Array:
        multipliers = (
            np.random.PCG64(0).random_raw((_NUM_MINHASHES + 2, 1)).view(np.int64) | 1
        )
        signatures = []
        for body in bodies.to_pylist():
            word_hashes = np.array(
                [
                    0,
                    0,
                    *map(
                        zlib.crc32, body.translate(_NON_ALNUM_TO_SPACE).lower().split()
                    ),
                    0,
                ]
            )
            shingles = (
                word_hashes[:-2] * multipliers[0]
                + word_hashes[1:-1] * multipliers[1]
                + word_hashes[2:]
            )
            signatures.append((multipliers[2:] * shingles).min(axis=1))
        return pa.array(signatures, pa.list_(pa.int64()))

    rows = examples.select(
        "serial", "label", compute_minhashes("body").alias("sketch")
    ).toArrow()
    rows = rows.sort_by("serial")
    labels = rows["label"].to_numpy()
    bucket_sizes = []
    for hashes in (
        pc.list_flatten(rows["sketch"]).to_numpy().reshape(-1, _NUM_MINHASHES).T
    ):
        _, buckets = np.unique(hashes + (labels > 0), return_inverse=True)
        bucket_sizes.append(np.bincount(buckets)[buckets])
    return rows["serial"].to_numpy(), labels, 1 / np.median(bucket_sizes, axis=0)


class _FeatureBlock:
    """A sparse binary example-by-feature matrix for one block of features."""

    def __init__(self, row: dict) -> None:
        self.first = row["block"] * _FEATURES_PER_BLOCK
        self.owners, self.lengths, self.places = (
            np.frombuffer(row[name], dtype).astype(np.intp)
            for name, dtype in _LIST_DTYPES.items()
        )

    def per_feature(self, values: np.ndarray) -> np.ndarray:
        """For each feature, sum `values` over the examples that contain it."""
        entry_values = np.repeat(values[self.owners], self.lengths)
        return np.bincount(self.places, entry_values, _FEATURES_PER_BLOCK)

    def per_owner(self, values: np.ndarray) -> np.ndarray:
        """For each example in `owners`, sum `values` over its features."""
        return np.add.reduceat(
            values.take(self.places), lengths_to_offsets(self.lengths)[:-1]
        )

    def rate(
        self, toxic_weights: np.ndarray, clean_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute each feature's log-count ratio and chi-square from per-class sample weights."""
        toxic_total = toxic_weights.sum()
        clean_total = clean_weights.sum()
        toxic_counts = self.per_feature(toxic_weights)
        clean_counts = self.per_feature(clean_weights)
        doc_freq = clean_counts + toxic_counts
        denominator = np.maximum(doc_freq * (toxic_total + clean_total - doc_freq), 1)
        chi2 = (
            (toxic_counts * clean_total - clean_counts * toxic_total) ** 2
            / denominator
            * (1 / toxic_total + 1 / clean_total)
        )
        chi2_by_ngram = chi2.reshape(-1, _FREQUENCY_LEVELS)
        chi2_by_ngram[:, 1:] *= chi2_by_ngram[:, 1:] > chi2_by_ngram[:, :1]
        # Smoothing with the class priors keeps the log-count ratio of an unseen n-gram at 0.
        toxic_prior = toxic_total / (toxic_total + clean_total)
        return (
            np.log((toxic_counts + toxic_prior) / toxic_total)
            - np.log((clean_counts + 1 - toxic_prior) / clean_total),
            chi2,
        )


def _build_feature_blocks(
    examples: DataFrame,
    sizes: tuple[int, ...],
    example_ids: np.ndarray,
    toxic_weights: np.ndarray,
    clean_weights: np.ndarray,
) -> DataFrame:
    """Build one row per feature `block`, with its sparse matrix and `scales` for the regression."""

    def encode_fragments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounded_batches = (
            b[i : i + _LISTED_ROWS]
            for b in batches
            for i in range(0, len(b), _LISTED_ROWS)
        )
        for chunk in row_chunks(bounded_batches, _LISTED_BYTES):
            pair_arrays, num_rows = [], len(chunk)
            for row_slice in chunk_slices(chunk["body"], _COUNTED_BYTES):
                example_idx, features = _extract_features(
                    chunk["body"][row_slice].to_pylist(), sizes
                )
                pair_arrays.append(features * num_rows + example_idx + row_slice.start)
            # Delta-encode the sorted (feature, example) pairs, as small deltas compress well.
            pairs = np.sort(np.concatenate(pair_arrays))
            block_stride = _FEATURES_PER_BLOCK * num_rows
            pairs_by_block = np.split(
                pairs, np.searchsorted(pairs, np.arange(1, _NUM_BLOCKS) * block_stride)
            )
            start = int(np.searchsorted(example_ids, chunk["serial"][0].as_py()))
            rows = []
            for block_id, block_pairs in enumerate(pairs_by_block):
                deltas = np.diff(block_pairs, prepend=block_id * block_stride).astype(
                    np.uint32
                )
                compressed = pa.compress(
                    deltas.view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", True
                )
                rows.append((block_id, start, num_rows, len(deltas), compressed))
            yield pa.record_batch(
                list(zip(*rows)), ["block", "start", "count", "pairs", "gaps"]
            )

    def merge_fragments(fragments: pa.Table) -> pa.Table:
        pair_arrays = []
        for fragment in fragments.to_pylist():
            byte_planes = np.frombuffer(
                pa.decompress(fragment["gaps"], 4 * fragment["pairs"], "zstd"), np.uint8
            )
            deltas = np.column_stack(byte_planes.reshape(4, -1)).ravel().view(np.uint32)
            feature_offsets, example_idx = np.divmod(
                np.cumsum(deltas, dtype=np.int64), fragment["count"]
            )
            pair_arrays.append(example_idx + fragment["start"] << 16 | feature_offsets)
        pairs = np.sort(np.concatenate(pair_arrays))
        starts = run_starts(pairs >> 16)
        arrays = pairs[starts] >> 16, np.diff(starts, append=len(pairs)), pairs & 0xFFFF
        row = {"block": fragments["block"][0].as_py()}
        row |= {
            name: a.astype(dtype).tobytes()
            for (name, dtype), a in zip(_LIST_DTYPES.items(), arrays)
        }
        ratios, chi2 = _FeatureBlock(row).rate(toxic_weights, clean_weights)
        # The factor is 1 for a perfectly separating feature, whose chi-square is the total weight.
        shrinkage = (
            chi2
            / (chi2 + _SIGNIFICANCE_THRESHOLD)
            * (1 + _SIGNIFICANCE_THRESHOLD / (toxic_weights + clean_weights).sum())
        )
        return pa.Table.from_pylist(
            [row | {"scales": np.float32(ratios * shrinkage).tobytes()}]
        )

    fragment_schema = "block long, start long, count long, pairs long, gaps binary"
    block_schema = (
        "block long, owners binary, lengths binary, places binary, scales binary"
    )
    blocks = (
        examples.mapInArrow(encode_fragments, fragment_schema)
        .groupBy("block")
        .applyInArrow(merge_fragments, block_schema)
    )
    return blocks.coalesce(examples.sparkSession.sparkContext.defaultParallelism)


def _scaled_blocks(
    batches: Iterable[pa.RecordBatch], selected_features: np.ndarray | None = None
) -> Iterator[tuple[_FeatureBlock, np.ndarray]]:
    """Yield a partition's blocks and scales, zeroing scales outside `selected_features` if set."""
    for batch in batches:
        for i, block_id in enumerate(batch["block"].to_pylist()):
            block = _FeatureBlock(
                {"block": block_id}
                | {key: batch[key][i].as_buffer() for key in _LIST_DTYPES}
            )
            scales = np.frombuffer(batch["scales"][i].as_buffer(), np.float32).astype(
                float
            )
            if selected_features is not None:
                scales *= np.isin(
                    np.arange(_FEATURES_PER_BLOCK), selected_features - block.first
                )
            yield block, scales


def _select_top_features(
    blocks: DataFrame,
    max_features: int,
    toxic_weights: np.ndarray,
    clean_weights: np.ndarray,
) -> np.ndarray:
    def select_top_per_block(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block, _ in _scaled_blocks(batches):
            _, chi2 = block.rate(toxic_weights, clean_weights)
            top_idx = np.argsort(-chi2, kind="stable")[:max_features]
            yield pa.record_batch(
                {"feature": block.first + top_idx, "merit": chi2[top_idx]}
            )

    candidates = blocks.mapInArrow(select_top_per_block, "feature long, merit double")
    return (
        candidates.orderBy(F.desc("merit"), "feature")
        .limit(max_features)
        .toArrow()["feature"]
        .to_numpy()
    )


def _gram_matvec(
    blocks: DataFrame, selected_features: np.ndarray | None, dual_coefs: np.ndarray
) -> np.ndarray:
    """Multiply the Gram matrix of the examples' scaled feature vectors by `dual_coefs`."""

    def multiply_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        products = np.zeros(len(dual_coefs))
        for block, scales in _scaled_blocks(batches, selected_features):
            products[block.owners] += block.per_owner(
                scales**2 * block.per_feature(dual_coefs)
            )
        yield pa.record_batch({"products": [products.tobytes()]})

    partial_sums = blocks.mapInArrow(multiply_partition, "products binary").collect()
    return sum(np.frombuffer(row.products) for row in partial_sums)


def _extract_features(
    texts: Sequence[bytes], sizes: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted (text index, feature id) pairs as two parallel arrays."""
    normalized = [
        f" {text.translate(_NON_ALNUM_TO_SPACE).decode(errors='replace').lower()} "
        for text in texts
    ]
    text_idx, hashes, counts = count_ngrams(normalized, sizes)
    chars_per_occurrence = (
        np.array([len(text) for text in normalized])[text_idx] / counts
    )
    level_masks = (
        counts > 0,
        chars_per_occurrence <= _FREQUENT_CHARS,
        (counts > 1) & (chars_per_occurrence <= _RECURRING_CHARS),
    )
    rows, levels = np.nonzero(np.column_stack(level_masks))
    return text_idx[rows], hashes[rows] * _FREQUENCY_LEVELS + levels


def count_ngrams(
    texts: Sequence[str], sizes: Sequence[int]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted (text index, n-gram hash) pairs and their counts as three parallel arrays."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    text_idx = np.repeat(
        np.arange(len(texts), dtype=np.int32), [len(text) for text in texts]
    )
    chunk_counts = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    for start in range(0, len(code_points), _CHUNK_CHARS):
        chunk = slice(start, start + _CHUNK_CHARS + sizes[-1] - 1)
        chunk_keys = _ngram_keys(code_points[chunk], text_idx[chunk], sizes)
        chunk_counts.append(
            np.unique(np.concatenate(list(chunk_keys)), return_counts=True)
        )
    keys, counts = map(np.concatenate, zip(*chunk_counts))
    order = np.argsort(keys, kind="stable")
    starts = run_starts(keys[order])
    keys = keys[order[starts]]
    return (
        keys >> _HASH_BITS,
        keys % _NUM_HASH_BUCKETS,
        np.add.reduceat(counts[order], starts),
    )


def _ngram_keys(
    code_points: np.ndarray, text_idx: np.ndarray, sizes: Sequence[int]
) -> Iterator[np.ndarray]:
    """For each size, yield packed (text index, hash) keys of the n-grams with no interior spaces.

    N-grams that start beyond the chunk length are left for the next chunk.
    """
    hash_state = np.zeros(len(code_points) + 1, np.uint32)
    in_word = code_points != ord(" ")
    no_inner_space = np.ones(len(code_points), bool)
    for size in range(1, sizes[-1] + 1):
        hash_state = (
            hash_state[:-1] ^ hash_state[:-1] >> 15 ^ code_points[size - 1 :]
        ) * _HASH_MULTIPLIER
        no_inner_space = no_inner_space[: len(hash_state)] & (
            in_word[size - 2 : -1] if size > 2 else True
        )
        if size in sizes:
            hashes = hash_state >> 32 - _HASH_BITS
            start_text_idx = text_idx[: len(hash_state)]
            is_valid = no_inner_space & (start_text_idx == text_idx[size - 1 :])
            is_valid[_CHUNK_CHARS:] = False
            yield start_text_idx[is_valid].astype(np.int64) << _HASH_BITS | hashes[
                is_valid
            ]
