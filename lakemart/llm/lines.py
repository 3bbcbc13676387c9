"""Line-level deduplication across documents, for boilerplate such as notices, menus and footers."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.llm.batches import row_chunks
from lakemart.llm.corpus import DOCUMENT_KEY, DocumentColumns
from lakemart.llm.frames import materialize_and_clean_shuffle
from lakemart.llm.repeat_filter import filter_duplicate_candidates
from lakemart.operators.joins import salted_join
from lakemart.session import materialize

_KEEP_AGGREGATES = {"first": F.min, "last": F.max}


def drop_repeated_lines(
    docs: DataFrame,
    min_chars: int = 40,
    min_documents: int = 5,
    keep: str = "first",
    columns: DocumentColumns = DocumentColumns(),
) -> DataFrame:
    """Remove lines repeated across documents, adding `n_lines` (original count) and `n_dropped`.

    A line's key is the line with surrounding whitespace trimmed and ASCII letters lowercased. A key
    of at least `min_chars` characters that occurs under at least `min_documents` distinct ids is
    kept only in the document with the lowest id, or the highest with `keep="last"`. Bloom filters
    select duplicate candidates, and only those are shuffled and counted, by the SHA-256 of the key.

    Every row is retained, even if all its lines are removed. Null or empty text counts as one empty
    line and is unchanged. Duplicate rows count once and get the same result. Rows with a null id are
    neither counted nor modified. Empty input returns an empty DataFrame.
    """
    if min_documents < 2 or keep not in _KEEP_AGGREGATES:
        raise ValueError(
            "A repeat takes two documents at least, and keep is 'first' or 'last'"
        )
    texts = columns.texts(docs).filter("doc_id IS NOT NULL")
    keys = texts.mapInArrow(
        lambda batches: _line_keys(batches, min_chars),
        "doc_id long, version int, digest binary, lines array<int>",
    )
    candidates = materialize_and_clean_shuffle(
        filter_duplicate_candidates(materialize(keys), "digest")
    )
    duplicate_keys = (
        candidates.groupBy("digest")
        .agg(
            F.count_distinct("doc_id").alias("holders"),
            _KEEP_AGGREGATES[keep]("doc_id").alias("keeper"),
        )
        .filter(F.col("holders") >= min_documents)
    )
    lines_to_drop = materialize_and_clean_shuffle(
        salted_join(candidates, duplicate_keys, ["digest"])
        .filter("doc_id != keeper")
        .groupBy(*DOCUMENT_KEY)
        .agg(F.flatten(F.collect_set("lines")).alias("lines"))
    )
    return columns.annotate(
        docs, lines_to_drop, lambda match: _remove_lines(columns.text, match.lines)
    )


def _line_keys(
    batches: Iterable[pa.RecordBatch], min_chars: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per document and key of at least `min_chars` characters, with its line numbers."""
    for chunk in row_chunks(batches):
        keys_per_doc = [
            _lines_by_key(body, min_chars) for body in chunk["body"].to_pylist()
        ]
        row_indices = pa.array(
            [i for i, keys in enumerate(keys_per_doc) for _ in keys], pa.int32()
        )
        digests = [
            hashlib.sha256(key).digest() for keys in keys_per_doc for key in keys
        ]
        line_numbers = [numbers for keys in keys_per_doc for numbers in keys.values()]
        yield (
            chunk.select(DOCUMENT_KEY)
            .take(row_indices)
            .append_column("digest", pa.array(digests, pa.binary()))
            .append_column("lines", pa.array(line_numbers, pa.list_(pa.int32())))
        )


def _lines_by_key(body: bytes, min_chars: int) -> dict[bytes, list[int]]:
    line_numbers: dict[bytes, list[int]] = {}
    for line_number, line in enumerate(body.lower().split(b"\n")):
        key = line.strip()
        # A UTF-8 character is at most four bytes, so most keys do not need decoding.
        if len(key) >= 4 * min_chars or len(key.decode(errors="replace")) >= min_chars:
            line_numbers.setdefault(key, []).append(line_number)
    return line_numbers


def _remove_lines(text_col: str, dropped_indices: Column) -> dict[str, Column]:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), dropped_indices
        )
        return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")

    # Bind the lines to a lambda variable so the text is split once rather than per remaining line.
    cleaned_text = F.transform(F.array(F.split(text_col, "\n")), join_remaining_lines)[
        0
    ]
    return {
        text_col: F.when(dropped_indices.isNull(), F.col(text_col)).otherwise(
            cleaned_text
        ),
        "n_lines": F.size(F.split(F.coalesce(text_col, F.lit("")), "\n")).cast("long"),
        "n_dropped": F.coalesce(F.array_size(dropped_indices), F.lit(0)).cast("long"),
    }
