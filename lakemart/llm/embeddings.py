"""Near-duplicate embedding detection using a proximity graph index with audited recall."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.llm.frames import materialize_and_clean_shuffle
from lakemart.llm.linking import with_components
from lakemart.llm.vector_graph import normalize_vectors
from lakemart.llm.vector_links import GraphIndexConfig, find_links
from lakemart.operators.joins import salted_join

_AUDIT_BLOCK_SIZE = 2048
_AUDITED_AT_ONCE = 4096
_AUDIT_FRACTION = 1 / 50
_AUDIT_GROWTH_FACTOR = 16
_LOW_DEGREE_THRESHOLD = 4
# If this many sampled vectors have no missed links, recall exceeds 0.95 with 95% confidence.
_MIN_AUDIT_SAMPLES = 60


class LowRecallError(RuntimeError):
    """Raised when the index's recall against brute-force search is below the required minimum."""


def cluster_by_embedding(
    rows: DataFrame,
    threshold: float = 0.9,
    key: str = "vec_id",
    vector_col: str = "embedding",
    index: GraphIndexConfig = GraphIndexConfig(),
    min_recall: float = 0.95,
    audit_rows: int = 2000,
    retries: int = 2,
) -> DataFrame:
    """Cluster embeddings and return `n_links`, `component_id`, `kept` and `recall` for each id.

    Two vectors are linked if the graph search finds them with a cosine similarity of at least
    `threshold`. Each connected component is identified by its minimum id, which is the row kept.
    Exact duplicates are collapsed before the search.

    Recall is audited against brute force on 2% of the distinct vectors, with a minimum of about
    `audit_rows`. If it is below `min_recall`, the search is retried with double the overlap and beam
    width, up to `retries` times, before raising `LowRecallError`. Low-degree vectors are the easiest
    to miss, so they are evaluated separately. If even an enlarged sample has too few of them for a
    reliable estimate, `recall` is null.

    Null vectors, zero vectors and vectors with null or non-finite elements are never linked, nor
    are vectors of different dimensions. Rows are deduplicated by id, keeping the maximum vector, and
    rows with a null id are dropped. Other columns are ignored. Empty input returns an empty
    DataFrame.
    """
    if not 0 < threshold < 1:
        raise ValueError("The threshold must lie between 0 and 1")
    vectors = materialize_and_clean_shuffle(
        rows.filter(F.col(key).isNotNull())
        .groupBy(F.col(key).cast("long").alias("id"))
        .agg(F.max(_valid_vector_or_null(F.col(vector_col))).alias("vector"))
        .withColumn("digest", F.unhex(F.sha2(F.col("vector").cast("string"), 256)))
    )
    nodes = materialize_and_clean_shuffle(
        vectors.filter("vector IS NOT NULL")
        .groupBy("digest", "vector")
        .agg(F.min("id").alias("node"), F.count("*").alias("copies"))
    )
    ground_truth, is_conclusive = _sample_ground_truth(nodes, threshold, audit_rows)
    for _ in range(retries + 1):
        link_counts = find_links(nodes.drop("digest"), threshold, index)
        if (recall := _estimate_recall(link_counts, ground_truth)) >= min_recall:
            break
        index = replace(index, overlap=2 * index.overlap, beam=2 * index.beam)
    else:
        raise LowRecallError(
            f"The search finds {recall:.1%} of the links, not {min_recall:.1%}"
        )

    clusters = (
        with_components(nodes.drop("vector"), link_counts)
        .join(
            link_counts.groupBy("node").agg(F.sum("links").alias("links")),
            "node",
            "left",
        )
        .selectExpr("digest", "component", "copies - 1 + coalesce(links, 0) AS links")
    )
    component = F.coalesce("component", "id")
    return salted_join(vectors.drop("vector"), clusters, ["digest"], "left").select(
        F.col("id").alias(key),
        F.coalesce("links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        (component == F.col("id")).alias("kept"),
        F.lit(recall if is_conclusive else None).cast("double").alias("recall"),
    )


def _valid_vector_or_null(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    return F.when(is_finite & F.exists(vector, lambda x: x != 0), vector)


def _sample_ground_truth(
    nodes: DataFrame, threshold: float, audit_rows: int
) -> tuple[DataFrame, bool]:
    """Return exact neighbour counts for sampled nodes, and whether they suffice to estimate recall."""
    vectors = nodes.select("node", "vector")
    num_nodes = max(nodes.count(), 1)
    uniform_hash = F.shiftrightunsigned(F.xxhash64("node"), 11) / 2**53
    parts, lower = [], 0.0
    for min_rows in (audit_rows, _AUDIT_GROWTH_FACTOR * audit_rows):
        fraction = min(max(min_rows / num_nodes, _AUDIT_FRACTION), 1.0)
        num_batches = math.ceil((fraction - lower) * num_nodes / _AUDITED_AT_ONCE)
        for upper in np.linspace(lower, fraction, num_batches + 1)[1:].tolist():
            sample = vectors.filter((uniform_hash >= lower) & (uniform_hash < upper))
            lower = upper
            parts.append(_count_exact_neighbours(vectors, sample, threshold))
        ground_truth = reduce(DataFrame.union, parts)
        if fraction == 1 or ground_truth.filter("few").count() >= _MIN_AUDIT_SAMPLES:
            return ground_truth, True
    return ground_truth, False


def _count_exact_neighbours(
    vectors: DataFrame, sample: DataFrame, threshold: float
) -> DataFrame:
    """Count each sampled node's neighbours by brute force, omitting nodes that have none.

    `due` is the neighbour count and `few` flags low-degree nodes.
    """
    queries = vectors.sparkSession.sparkContext.broadcast(
        dict(_group_by_dimension(sample.toArrow()))
    )

    def count_matches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            b[i : i + _AUDIT_BLOCK_SIZE]
            for b in batches
            for i in range(0, len(b), _AUDIT_BLOCK_SIZE)
        )
        for dim, (_, block) in (
            group for block in blocks for group in _group_by_dimension(block)
        ):
            if dim in queries.value:
                query_ids, query_matrix = queries.value[dim]
                matches = np.count_nonzero(query_matrix @ block.T >= threshold, axis=1)
                yield pa.record_batch(
                    {"node": query_ids[matches > 0], "close": matches[matches > 0]}
                )

    counts = vectors.mapInArrow(count_matches, "node long, close long")
    totals = (
        counts.groupBy("node").agg((F.sum("close") - 1).alias("due")).filter("due > 0")
    )
    degrees = materialize_and_clean_shuffle(
        totals.withColumn("few", F.col("due") <= _LOW_DEGREE_THRESHOLD)
    )
    queries.unpersist()
    return degrees


def _group_by_dimension(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[int, tuple[np.ndarray, ...]]]:
    """Yield each vector dimension with its node ids and normalized vectors."""
    dims = pc.list_value_length(rows["vector"])
    for dim in pc.unique(dims).to_pylist():
        group = rows.filter(pc.equal(dims, dim))
        yield dim, (group["node"].to_numpy(), normalize_vectors(group["vector"]))


def _estimate_recall(link_counts: DataFrame, ground_truth: DataFrame) -> float:
    """Estimate recall as the lower of its micro-average (per link) and macro-average (per vector).

    Large clusters would mask many missed pairs, so low-degree vectors are evaluated separately from
    the rest and the lower result is returned.
    """
    found = F.least("due", F.coalesce(F.sum("partners"), F.lit(0))).alias("found")
    audited = (
        ground_truth.join(link_counts, "node", "left")
        .groupBy("node", "due", "few")
        .agg(found)
    )
    # Use decimals so the result does not depend on summation order.
    recall_sql = "least(sum(found) / sum(due), double(avg(CAST(found / due AS decimal(20, 18)))))"
    return min(
        (row[1] for row in audited.groupBy("few").agg(F.expr(recall_sql)).collect()),
        default=1.0,
    )
