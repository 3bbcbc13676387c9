"""Select statistically improbable byte windows, as in Roussev's similarity digests (2010).

Each 64-byte window is assigned an entropy class, and rare classes take precedence. Every run of
64 consecutive windows votes for its first window of highest precedence, and a window with at least
16 votes is a feature. Selection depends only on nearby bytes, so it is robust to edits elsewhere.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from lakemart.llm.batches import lengths_to_offsets, run_starts

WINDOW = 64
# Entropy is scaled to 0-1000, where 1000 is the maximum for a window.
ENTROPY_CLASSES = 1001

_POPULARITY_WINDOW = 64
_MIN_POPULARITY = 16
# Process long texts in chunks that fit in the CPU cache.
_STRETCH = 1 << 17
_POSITION_BITS = 18

# Fixed-point decrease in a window's entropy when a byte's count goes from c to c + 1.
_BYTE_COUNTS = np.arange(1, WINDOW + 1)
_ENTROPY_TERMS = np.rint(
    _BYTE_COUNTS * np.log2(_BYTE_COUNTS) / (WINDOW * np.log2(WINDOW)) * (1000 << 10)
)
_ENTROPY_DELTAS = np.diff(_ENTROPY_TERMS, prepend=0).astype(np.int32)


def window_entropy_classes(texts: Sequence[bytes]) -> np.ndarray:
    """Return the entropy class of the window starting at each byte of the concatenated texts.

    Windows that extend past the end of their text get the sentinel value `ENTROPY_CLASSES`.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    classes = np.empty(len(data), np.int16)
    for start in range(0, len(data) - WINDOW + 1, _STRETCH):
        chunk_classes = _rolling_entropy(data[start : start + _STRETCH + WINDOW - 1])
        classes[start : start + len(chunk_classes)] = chunk_classes
    for end in lengths_to_offsets([len(text) for text in texts]).tolist():
        classes[max(end - WINDOW + 1, 0) : end] = ENTROPY_CLASSES
    return classes


def select_features(
    texts: Sequence[bytes], precedence: np.ndarray
) -> list[list[bytes]]:
    """Return each text's distinct features in order, or the whole text if shorter than a window."""
    ranks = np.append(precedence, ENTROPY_CLASSES).astype(np.int16)[
        window_entropy_classes(texts)
    ]
    padded = np.pad(ranks, _POPULARITY_WINDOW - 1, constant_values=ENTROPY_CLASSES)
    positions_by_chunk = (
        start
        + _select_popular_positions(
            padded[start : start + _STRETCH + 2 * (_POPULARITY_WINDOW - 1)]
        )
        for start in range(0, len(ranks), _STRETCH)
    )
    positions = np.concatenate([np.empty(0, np.int64), *positions_by_chunk])
    offsets = lengths_to_offsets([len(text) for text in texts])
    positions_by_text = np.split(positions, np.searchsorted(positions, offsets[1:-1]))
    return [
        list(
            dict.fromkeys(
                [text[pos : pos + WINDOW] for pos in (text_positions - offset).tolist()]
            )
        )
        or [text]
        for text, text_positions, offset in zip(texts, positions_by_text, offsets)
    ]


def _rolling_entropy(data: np.ndarray) -> np.ndarray:
    """Compute each window's entropy class incrementally from the bytes entering and leaving it."""
    matches_before, matches_after = np.zeros((2, len(data)), np.uint8)
    for distance in range(1, WINDOW):
        equal = (data[distance:] == data[:-distance]).view(np.uint8)
        matches_before[distance:] += equal
        matches_after[:-distance] += equal
    deltas = _ENTROPY_DELTAS.take(matches_before)
    deltas[WINDOW:] -= _ENTROPY_DELTAS.take(matches_after[:-WINDOW])
    return 1000 - (np.cumsum(deltas, dtype=np.int32)[WINDOW - 1 :] >> 10)


def _select_popular_positions(ranks: np.ndarray) -> np.ndarray:
    """Return positions with enough votes, excluding `_POPULARITY_WINDOW - 1` padding on each side."""
    min_keys = ranks.astype(np.int32) << _POSITION_BITS | np.arange(
        len(ranks), dtype=np.int32
    )
    for level in range(_POPULARITY_WINDOW.bit_length() - 1):
        min_keys = np.minimum(min_keys[: -(1 << level)], min_keys[1 << level :])
    starts = run_starts(min_keys)
    popular_keys = min_keys[
        starts[np.diff(starts, append=len(min_keys)) >= _MIN_POPULARITY]
    ]
    positions = (popular_keys & (1 << _POSITION_BITS) - 1).astype(np.int64) - (
        _POPULARITY_WINDOW - 1
    )
    in_bounds = (positions >= 0) & (
        positions < len(ranks) - 2 * (_POPULARITY_WINDOW - 1)
    )
    return positions[in_bounds & (popular_keys >> _POSITION_BITS < ENTROPY_CLASSES)]
