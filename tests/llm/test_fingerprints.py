from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from lakemart.llm import rare_windows
from lakemart.llm.fingerprints import compare_texts, compute_entropy_precedence
from tests.llm.samples import (
    LONG_TEXT,
    assert_columns_preserved,
    make_corpus,
    random_text,
    with_conflicting_columns,
)
from tests.support import table_of

TEXTS = [
    random_text(seed, num_words).encode()
    for seed, num_words in enumerate((200, 0, 5, 14, 30, 400))
]
TEXTS.append(b"=" * 300)
PRECEDENCE = np.random.default_rng(0).permutation(rare_windows.ENTROPY_CLASSES)


def plain_features(text):
    ranks = PRECEDENCE[
        rare_windows.window_entropy_classes([text])[: max(len(text) - 63, 0)]
    ]
    windows = (
        range(max(start, 0), min(start + 64, len(ranks)))
        for start in range(-63, len(ranks))
    )
    votes = Counter(min(window, key=ranks.__getitem__) for window in windows if window)
    features = [
        text[offset : offset + 64] for offset in sorted(votes) if votes[offset] >= 16
    ]
    return list(dict.fromkeys(features)) or [text]


def test_sliding_entropy_matches_shannon_formula():
    text = TEXTS[0] + b"a" * 70 + bytes(range(100))
    histograms = (
        Counter(text[offset : offset + 64]).values() for offset in range(len(text) - 63)
    )
    expected = [
        -sum(n / 64 * math.log2(n / 64) for n in counts) / 6 * 1000
        for counts in histograms
    ]
    assert rare_windows.window_entropy_classes([text])[:-63] == pytest.approx(
        expected, abs=1.01
    )


@pytest.mark.parametrize("stretch", [100, 1 << 17])
def test_features_are_independent_of_adjacent_texts_and_chunk_size(
    monkeypatch, stretch
):
    monkeypatch.setattr(rare_windows, "_STRETCH", stretch)
    assert rare_windows.select_features(TEXTS, PRECEDENCE) == list(
        map(plain_features, TEXTS)
    )


def test_rare_entropy_classes_rank_before_common_ones(spark):
    precedence = compute_entropy_precedence(
        make_corpus(spark, [(1, LONG_TEXT), (2, None)])
    )
    class_counts = np.bincount(
        rare_windows.window_entropy_classes([LONG_TEXT.encode()])
    )[:-1]
    assert (np.diff(class_counts[np.argsort(precedence)][:900]) >= 0).all()


def test_similarity_reflects_text_overlap(spark):
    text = random_text("one", 1200)
    other_text = random_text("other", 1200)
    cases = {
        "equal": (text, text, 1, 1),
        "shifted": (text, f"A new start. {text}", 0.9, 1),
        "half": (text, text[:3000] + other_text[3000:], 0.15, 0.5),
        "half, the other way": (text[:3000] + other_text[3000:], text, 0.15, 0.5),
        "unrelated": (text, other_text, 0, 0),
        "long, edited at the end": (
            LONG_TEXT,
            LONG_TEXT[:-5000] + other_text,
            0.98,
            0.9999,
        ),
        "long and short": (LONG_TEXT, "short", 0, 0.001),
        "null and empty": (None, "", 1, 1),
        "short": ("größer", "grösser", 0, 0),
    }
    rows = [(name, left, right) for name, (left, right, _, _) in cases.items()] + [
        ("equal", text, text)
    ]
    pairs_df = with_conflicting_columns(
        table_of(spark, "name string, text string, twin string", *rows)
    )
    result_df = compare_texts(pairs_df, "text", {"twin": "twin"}, PRECEDENCE).cache()
    actual = {row.name: row for row in result_df.drop("text", "twin").collect()}
    for name, (_, _, min_similarity, max_similarity) in cases.items():
        assert min_similarity <= actual[name].near_twin <= max_similarity, name
    assert actual["half"].near_twin == actual["half, the other way"].near_twin
    assert actual["equal"].twin_fingerprint == actual["half"].fingerprint
    assert result_df.count() == len(rows)
    assert_columns_preserved(result_df, "fingerprint")


def test_empty_table(spark):
    docs_df = make_corpus(spark, [])
    assert (
        compare_texts(
            docs_df, "text", {"same": "text"}, compute_entropy_precedence(docs_df)
        ).collect()
        == []
    )
