"""Near-duplicate detection with SimHash (Charikar, 2002), using bit-sliced comparisons.

Only distinct fingerprints are compared, so a large group of duplicates reduces to one row. If the
64 bits are split into more blocks than the maximum Hamming distance, similar fingerprints match
exactly on the remaining blocks (Manku et al., 2007). Fingerprints are therefore bucketed once per
combination of blocks, and no matching pair is missed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemart.llm.batches import WordIndex, expand_ranges, text_chunks
from lakemart.llm.bit_slices import BITS, find_hamming_pairs
from lakemart.llm.corpus import DOCUMENT_KEY, DocumentColumns
from lakemart.llm.frames import content_hash, get_shuffle_partitions, unique_column_name
from lakemart.llm.linking import union_components, with_components
from lakemart.operators.joins import lookup_join, salted_join
from lakemart.operators.structure import ensure_parallelism
from lakemart.session import materialize

_SEED = 42
_ROWS_PER_KEY = 1024
_BYTE_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    tile_rows: int = 16_384,
    fields: DocumentColumns = DocumentColumns(),
) -> DataFrame:
    """Return `doc_id`, `version`, `fingerprint`, `component_id` and `kept` for each row.

    Documents are linked when their fingerprints differ in at most `max_distance` bits. Each
    connected component is labeled with its minimum id, and that document is kept. A task compares
    at most about `2 * tile_rows` fingerprints; this setting does not affect the result.

    A text shorter than a shingle counts as one shingle. Null, empty and blank texts get fingerprint
    0 and are linked as usual. Duplicate rows get identical results. Rows with a null id are kept,
    with no links or component. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    if shingle_words < 1 or not 0 <= max_distance < BITS // 2:
        raise ValueError(
            "Shingles need a word at least, and the distance must be from 0 to 31"
        )
    node = F.when(F.col("doc_id").isNotNull(), F.struct(*DOCUMENT_KEY)).alias("node")
    fingerprint = _simhash("body", shingle_words).alias("fingerprint")
    fingerprints_df = materialize(
        ensure_parallelism(fields.texts(docs)).select(node, fingerprint)
    )
    non_null_df = fingerprints_df.filter("node IS NOT NULL")
    distinct_df = materialize(
        non_null_df.groupBy("fingerprint").agg(F.min("node").alias("node"))
    )
    components = with_components(
        distinct_df, find_fingerprint_links(distinct_df, max_distance, tile_rows)
    )
    return salted_join(
        fingerprints_df, components.drop("node"), ["fingerprint"], "left"
    ).selectExpr(
        "node.*",
        "fingerprint",
        "IF(node IS NULL, NULL, component.doc_id) AS component_id",
        "node IS NULL OR node = component AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    fields: DocumentColumns = DocumentColumns(),
) -> DataFrame:
    """Keep one row per `cluster_by_simhash` component, with all columns unchanged.

    Exact duplicate rows are also deduplicated. Rows with a null id are always kept.
    """
    clusters = cluster_by_simhash(docs, shingle_words, max_distance, fields=fields)
    duplicate_keys = clusters.filter("NOT kept").select(*DOCUMENT_KEY).distinct()
    row_number = F.row_number().over(
        Window.partitionBy(*fields.key).orderBy(content_hash(docs))
    )
    keep_col = unique_column_name(docs, "_stays")
    filtered_df = fields.annotate(
        docs, duplicate_keys, lambda match: {keep_col: match.isNull()}
    ).filter(keep_col)
    return (
        filtered_df.withColumn(keep_col, (row_number == 1) | F.isnull(fields.id))
        .filter(keep_col)
        .drop(keep_col)
    )


def find_fingerprint_links(
    distinct_df: DataFrame, max_distance: int, tile_rows: int
) -> DataFrame:
    """Return edges (`node`, `leader`) with the same components as all pairs within `max_distance`.

    A cell (hash bucket) with more than `tile_rows` fingerprints is split into tiles, and each pair
    of tiles is compared in a separate task.
    """
    count = distinct_df.count()
    masks = _block_masks(count, max_distance)
    num_cells = math.ceil(
        max(2 * count / tile_rows, get_shuffle_partitions(distinct_df) / len(masks))
    )
    signed_masks = np.array(masks, np.uint64).view(np.int64).tolist()
    bucketed_df = distinct_df.select(
        "*", F.explode(F.lit(signed_masks).cast("array<long>")).alias("mask")
    )
    bucketed_df = bucketed_df.withColumn(
        "cell", F.expr(f"pmod(xxhash64(fingerprint & mask), {num_cells})")
    )
    tile_counts = bucketed_df.groupBy("mask", "cell").agg(
        F.ceil(F.count("*") / tile_rows).alias("tiles")
    )
    tiled_df = (
        lookup_join(
            bucketed_df,
            materialize(tile_counts.filter("tiles > 1")),
            ["mask", "cell"],
            "left",
        )
        .fillna({"tiles": 1})
        .withColumn("tile", F.expr("pmod(hash(fingerprint), tiles)"))
        .withColumn("partner", F.expr("explode(sequence(0, tiles - 1))"))
        .filter("tile != partner OR tiles = 1")
        .withColumn(
            "pair", F.expr("least(tile, partner) * tiles + greatest(tile, partner)")
        )
    )

    def find_edges(table: pa.Table) -> pa.Table:
        # Sort so that a retried task emits the same edges regardless of input order.
        table = table.sort_by("fingerprint")
        fingerprints = table["fingerprint"].to_numpy().view(np.uint64)
        roots = np.arange(len(table))
        mask = table["mask"][0].as_py() % 2**BITS
        for left, right in find_hamming_pairs(fingerprints, mask, max_distance):
            union_components(roots, left, right)
        non_roots = np.flatnonzero(roots != np.arange(len(table)))
        return pa.table(
            {
                "node": table["node"].take(non_roots),
                "leader": table["node"].take(roots[non_roots]),
            }
        )

    group_keys = ["mask", "cell", "pair"]
    grouped = tiled_df.select(*group_keys, "fingerprint", "node").groupBy(*group_keys)
    return grouped.applyInArrow(
        find_edges, distinct_df.selectExpr("node", "node AS leader").schema
    )


def _block_masks(count: int, max_distance: int) -> list[int]:
    """Return bit masks such that fingerprints within `max_distance` match under at least one.

    Larger inputs get wider masks to limit chance collisions.
    """
    for matching_blocks in (1, 2, 3):
        num_blocks = max_distance + matching_blocks
        if count <= _ROWS_PER_KEY << (BITS * matching_blocks // num_blocks):
            break
    masks = [
        sum(1 << bit for bit in range(block, BITS, num_blocks))
        for block in range(num_blocks)
    ]
    return [sum(subset) for subset in combinations(masks, matching_blocks)]


def _simhash(body_col: str, shingle_words: int) -> Column:
    @F.arrow_udf("long")
    def simhash(bodies: pa.Array) -> pa.Array:
        chunks = [
            _compute_fingerprints(texts, shingle_words) for texts in text_chunks(bodies)
        ]
        return pa.array(np.concatenate([np.empty(0, np.int64), *chunks]))

    return simhash(body_col)


def _compute_fingerprints(texts: Sequence[bytes], shingle_words: int) -> np.ndarray:
    """Return the bitwise strict majority of each text's shingle hashes, after ASCII lowercasing."""
    words = WordIndex([text.lower() for text in texts])
    widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(words.counts > 0, words.counts - widths + 1, 0)
    doc_indices, positions = expand_ranges(0, shingle_counts)
    hashes = map(
        xxhash.xxh64_intdigest,
        words.runs(doc_indices, positions, widths[doc_indices]),
        repeat(_SEED),
    )
    hash_bytes = (
        np.fromiter(hashes, "<u8", len(doc_indices)).view(np.uint8).reshape(-1, 8)
    )
    histograms = (
        np.bincount(doc_indices * 256 + byte, minlength=len(texts) * 256)
        for byte in hash_bytes.T
    )
    bit_counts = np.hstack(
        [
            histogram.reshape(-1, 256).astype(float) @ _BYTE_BITS
            for histogram in histograms
        ]
    )
    return np.packbits(
        2 * bit_counts > shingle_counts[:, None], bitorder="little"
    ).view("<i8")
