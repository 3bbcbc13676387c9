from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from lakemart.llm import occurrences
from lakemart.llm.substrings import difference_cover, drop_repeated_passages
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_corpus,
    random_text,
    split_words,
)


def brute_force_deduplicate(texts, window):
    seen, removed_by_doc = set(), {}
    for doc_id, text in sorted(
        {row for row in texts if row[0] is not None}, key=lambda r: r[0]
    ):
        words, removed = split_words(text), set()
        for start in range(len(words) - window + 1):
            ngram = " ".join(words[start : start + window])
            if ngram in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        removed_by_doc[doc_id, text] = removed
    for doc_id, text in texts:
        words, removed = split_words(text), removed_by_doc.get((doc_id, text), ())
        deduplicated_text = " ".join(
            word for i, word in enumerate(words) if i not in removed
        )
        yield doc_id, len(words), len(removed), deduplicated_text


def assert_matches_brute_force(spark, texts, window, period):
    result = drop_repeated_passages(make_corpus(spark, texts), window, period)
    actual = [
        (r.doc_id, r.n_words, r.n_removed, " ".join(split_words(r.text)))
        for r in result.collect()
    ]
    assert Counter(actual) == Counter(brute_force_deduplicate(texts, window))


@pytest.mark.parametrize(
    ("period", "size"), [(1, 1), (2, 2), (7, 3), (13, 4), (21, 5), (31, 6)]
)
def test_difference_cover_spans_every_shift(period, size):
    cover = difference_cover(period)
    assert len(cover) == size
    assert all(
        any((a + shift) % period in cover for a in cover) for shift in range(period)
    )


def test_removes_only_full_window_matches_at_every_alignment(spark):
    texts = [*EDGE_CASE_TEXTS, (2**62 + 2, LONG_TEXT[-500:])]
    for case in range(2 * 13 * 13):
        passage = random_text(case, 19 + case // 169)
        texts.append((2 * case, f"{random_text(('a', case), case % 13)} {passage}"))
        texts.append(
            (
                2 * case + 1,
                f"{random_text(('b', case), case // 13 % 13)}\n{passage}\tend",
            )
        )
    assert_matches_brute_force(spark, texts, 20, 13)


@pytest.mark.parametrize(("window", "period"), [(8, 7), (7, 7)])
def test_dense_and_periodic_repeats(spark, monkeypatch, window, period):
    monkeypatch.setattr(occurrences, "_ROWS_PER_MERGE", 0)
    texts = [(n, random_text(n, n % 70, vocabulary=3)) for n in range(150)]
    texts += [
        (200, "la " * 500),
        *((300 + n, random_text("hot", 30)) for n in range(100)),
    ]
    assert_matches_brute_force(spark, texts, window, period)


def test_preserves_whitespace_and_other_columns(spark):
    docs = make_corpus(spark, [(1, "a b c"), (2, " x\n\na  b\tc y\r\nA b c")])
    result = (
        drop_repeated_passages(docs, window=3, period=2).filter("doc_id = 2").cache()
    )
    assert result.first().text == " x\n\ny\r\nA b c"
    assert result.first().removed == [(1, 4)]
    assert_columns_preserved(result, "n_words")


def test_partial_hash_collisions_are_not_duplicates():
    rows = np.array([[1, 0, 7, 1], [2, 0, 7, 2], [3, 0, 7, 1], [4, 0, 7, 2]])
    assert sorted(occurrences.all_but_first(rows)[1][:, 0]) == [3, 4]


def test_empty_table(spark):
    assert drop_repeated_passages(make_corpus(spark, [])).collect() == []
