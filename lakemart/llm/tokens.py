"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, pairwise
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from lakemart.llm.batches import (
    binary_array,
    expand_ranges,
    lengths_to_offsets,
    row_chunks,
)
from lakemart.llm.corpus import DocumentColumns
from lakemart.operators.structure import ensure_parallelism

_ID_BYTES = 4
# Per-task memory budget for the word cache, and the overhead of each entry.
_CACHE_BYTES = 128 << 20
_CACHE_ENTRY_BYTES = 140

# An optional space followed by UTF-8 encoded Latin-1 letters.
_PLAIN_WORD_PATTERN = re.compile(rb" ?(?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+")
_SPECIAL_TOKEN_PATTERN = re.compile(r"<[^\s.,]+>")
# Byte-level vocabularies map printable bytes to themselves and the rest to code points from 256 up.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_BYTE_CHARS = np.arange(256, dtype="<u2")
_BYTE_CHARS[_NON_PRINTABLE_BYTES] = 256 + np.arange(len(_NON_PRINTABLE_BYTES))


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    max_tokens: int,
    end_id: int,
    fields: DocumentColumns = DocumentColumns(),
) -> DataFrame:
    """Tokenize each text with a `tokenizers` file, append `end_id`, and split long documents.

    Returns `doc_id`, `piece`, `start`, `length`, and `ids` as little-endian 32-bit integers. A
    document longer than `max_tokens` is split into pieces of that size, with the remainder first.

    A null or empty text yields only `end_id`. Every row produces its own pieces, including duplicates
    and rows with a null id. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    if max_tokens < 1:
        raise ValueError("A piece must hold a token at least")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for chunk in row_chunks(batches, 2 << 20):
            encoder = encoder or CachedWordEncoder(tokenizer_broadcast.value)
            ids, counts = encoder.encode(chunk["body"].to_pylist())
            ids = np.insert(ids, np.cumsum(counts), end_id)
            counts = counts + 1
            doc_indices, piece_indices = expand_ranges(0, -(-counts // max_tokens))
            ends = (
                (counts[doc_indices] - 1) % max_tokens + 1 + piece_indices * max_tokens
            )
            lengths = np.minimum(ends, max_tokens)
            columns = {
                "doc_id": chunk["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": ends - lengths,
                "length": lengths,
                "ids": binary_array(ids, lengths_to_offsets(lengths) * _ID_BYTES),
            }
            yield pa.record_batch(columns)

    texts = ensure_parallelism(fields.texts(docs).drop("version"))
    return texts.mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


class CachedWordEncoder:
    """Tokenizer wrapper that caches token ids per word while producing identical output.

    Word-level caching is valid for byte-level BPE, whose tokens never cross word boundaries. Other
    tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _supports_word_caching(self._tokenizer)
        self._known: dict[bytes, bytes] = {}
        self._held = 0

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text."""
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_word:
            is_boundary[:-1] = _word_ends(data)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = binary_array(data, boundaries).dictionary_encode()
        encoded = self._ids_of(_as_list(words.dictionary)).take(words.indices)
        ids_by_text = pa.ListArray.from_arrays(
            np.searchsorted(boundaries, text_offsets), encoded
        )
        joined = pc.binary_join(ids_by_text, b"")
        counts = pc.binary_length(joined).to_numpy().astype(np.int64) // _ID_BYTES
        return np.frombuffer(b"".join(joined.to_pylist()), "<u4"), counts

    def _ids_of(self, words: Sequence[bytes]) -> pa.Array:
        if self._held > _CACHE_BYTES:
            self._known, self._held = {}, 0
        encoded = list(map(self._known.get, words))
        cache_misses = [index for index, ids in enumerate(encoded) if ids is None]
        for index, ids in zip(
            cache_misses, self._learn([words[index] for index in cache_misses])
        ):
            encoded[index] = ids
        return pa.array(encoded, pa.binary())

    def _learn(self, words: Sequence[bytes]) -> list[bytes]:
        data = np.frombuffer(b"".join(words), np.uint8)
        byte_level_text = _BYTE_CHARS[data].tobytes().decode("utf-16-le")
        spans = pairwise(accumulate(map(len, words), initial=0))
        apply_bpe = self._tokenizer.model.tokenize
        get_id = attrgetter("id")
        ids = []
        offsets = [0]
        for word, (start, end) in zip(words, spans):
            if self._by_word and _PLAIN_WORD_PATTERN.fullmatch(word):
                # The pre-tokenizer would not split this word, so apply the BPE merges directly.
                ids += map(get_id, apply_bpe(byte_level_text[start:end]))
            else:
                text = word.decode(errors="replace")
                ids += self._tokenizer.encode(text, add_special_tokens=False).ids
            offsets.append(len(ids))
        encoded = _as_list(
            binary_array(np.array(ids, "<u4"), np.array(offsets) * _ID_BYTES)
        )
        self._known.update(zip(words, encoded))
        self._held += (
            len(byte_level_text)
            + _ID_BYTES * len(ids)
            + _CACHE_ENTRY_BYTES * len(words)
        )
        return encoded


def _as_list(values: pa.Array) -> list[bytes]:
    # For short values, this is ten times as fast as `to_pylist`.
    return values.to_numpy(zero_copy_only=False).tolist()


def _supports_word_caching(tokenizer: Tokenizer) -> bool:
    if tokenizer.normalizer or not tokenizer.pre_tokenizer:
        return False
    pre_tokenizer_config = json.loads(tokenizer.pre_tokenizer.__getstate__())
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        pre_tokenizer_config["type"] == "ByteLevel"
        and pre_tokenizer_config["use_regex"]
        and not pre_tokenizer_config["add_prefix_space"]
        and all(
            _SPECIAL_TOKEN_PATTERN.fullmatch(token.content) and not token.rstrip
            for token in added_tokens
        )
    )


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Mark word boundaries: before a trailing space, newline, period or comma, and after a lone newline."""

    def preceded_by(length: int, low: int, high: int) -> np.ndarray:
        """Mark positions whose previous character has `length` bytes and a lead byte in [low, high]."""
        mask = np.zeros(len(data), bool)
        mask[length:] = (data[:-length] >= low) & (data[:-length] <= high)
        return mask

    after_printable = (
        preceded_by(1, 0x21, 0x7E)
        | preceded_by(2, 0xC3, 0xDF)
        | preceded_by(3, 0xE4, 0xEF)
    )
    after_letter = preceded_by(1, ord("a"), ord("z")) | preceded_by(
        2, 0xC3, 0xC3
    ) & preceded_by(1, 0x9F, 0xB6)
    is_line_break = after_printable & (data == ord("\n"))
    is_boundary = is_line_break | after_printable & (data == ord(" "))
    is_boundary[1:] |= (
        is_line_break[:-1] & (data[1:] >= ord("A")) & (data[1:] <= ord("z"))
    )
    return is_boundary | after_letter & ((data == ord(".")) | (data == ord(",")))
