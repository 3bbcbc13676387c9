"""Array tools for the work inside a task, on a bounded amount of text at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20

_SPACE = ord(" ")
_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\x0b\x0c\r", b"     ")
_NGRAMS_PER_BATCH = 1 << 14


def chunk_slices(bodies: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Cut an array of texts into stretches of about `size` bytes. No text is split."""
    lengths = pc.binary_length(bodies).to_numpy()
    firsts = run_starts((np.cumsum(lengths) - lengths) // size)
    return (slice(*ends) for ends in pairwise([*firsts.tolist(), len(bodies)]))


def text_chunks(bodies: pa.Array, size: int = CHUNK_BYTES) -> Iterator[list[bytes]]:
    """The texts of an array, about `size` bytes at a time."""
    return (bodies[stretch].to_pylist() for stretch in chunk_slices(bodies, size))


def row_chunks(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The rows of a task, with about `size` bytes of `body` at a time."""
    return (
        batch[stretch]
        for batch in batches
        for stretch in chunk_slices(batch["body"], size)
    )


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """The places where any of the columns differs from the place before, 0 included."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where each of some consecutive stretches begins, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray | int, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """All members of some integer ranges, as (index of the range, member)."""
    owners = np.repeat(np.arange(len(lengths)), lengths)
    return (
        owners,
        np.arange(len(owners)) + (starts - lengths_to_offsets(lengths)[:-1])[owners],
    )


def binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """The stretches of a buffer between consecutive byte offsets, without copying them."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


class WordIndex:
    """The words of some texts, numbered through, such that any run of them is cheap to get."""

    def __init__(self, texts: Sequence[bytes]) -> None:
        data = np.frombuffer(
            b" ".join([*texts, b""]).translate(_WHITESPACE_TO_SPACE), np.uint8
        )
        in_word = data != _SPACE
        ends_word = ~in_word & np.roll(in_word, 1)
        spaced = data[in_word | ends_word]
        text_offsets = lengths_to_offsets([len(text) + 1 for text in texts])
        bounds = np.searchsorted(np.flatnonzero(ends_word), text_offsets)
        self.firsts = bounds[:-1]
        self.counts = np.diff(bounds)
        self._spaced = spaced.tobytes()
        self._offsets = np.concatenate([[0], np.flatnonzero(spaced == _SPACE) + 1])

    def runs(
        self, texts: np.ndarray, places: np.ndarray, words: np.ndarray | int
    ) -> Iterator[bytes]:
        """That many words, joined by single spaces, from each of the given places in a text."""
        firsts = self.firsts[texts] + places
        starts = self._offsets[firsts]
        ends = self._offsets[firsts + words] - 1
        blocks = (
            slice(at, at + _NGRAMS_PER_BATCH)
            for at in range(0, len(firsts), _NGRAMS_PER_BATCH)
        )
        spans = (
            map(slice, starts[block].tolist(), ends[block].tolist()) for block in blocks
        )
        return map(self._spaced.__getitem__, chain.from_iterable(spans))
