from __future__ import annotations

from collections import Counter

import pytest

from lakemart.llm.lines import drop_repeated_lines
from lakemart.llm.repeat_filter import filter_duplicate_candidates
from lakemart.operators import joins
from tests.llm.samples import EDGE_CASE_TEXTS, assert_columns_preserved, make_corpus


def test_drops_lines_by_normalized_key_length_and_document_frequency(spark):
    texts = [
        (1, "Menu Bar\nown\néééé\nÉCOLE\ntwice only"),
        (2, " MENU BAR\r\n\néééé\nmenu bar\nécole\ntwice only"),
        (2, " MENU BAR\r\n\néééé\nmenu bar\nécole\ntwice only"),
        (3, "menu bar"),
        (4, "menu bar\néééé\nécole\n\tmenu bar"),
        (None, "menu bar"),
    ]
    result = drop_repeated_lines(
        make_corpus(spark, texts + EDGE_CASE_TEXTS), 5, 3, keep="last"
    ).cache()
    expected = [
        (1, "own\néééé\nÉCOLE\ntwice only", 5, 1),
        *[(2, "\néééé\nécole\ntwice only", 6, 2)] * 2,
        (3, "", 1, 1),
        (*texts[4], 4, 0),
        (*texts[5], 1, 0),
        *(
            (doc_id, text, (text or "").count("\n") + 1, 0)
            for doc_id, text in EDGE_CASE_TEXTS
        ),
    ]
    actual = result.select("doc_id", "text", "n_lines", "n_dropped").collect()
    assert Counter(map(tuple, actual)) == Counter(expected)
    assert_columns_preserved(result, "n_dropped")


def test_keeps_first_occurrence_of_lines_in_long_documents(spark):
    lines = [f"line number {n}" for n in range(60_000)]
    docs = make_corpus(spark, [(1, "\n".join(lines[::2])), (2, "\n".join(lines))])
    text_by_id = dict(
        drop_repeated_lines(docs, 5, 2).select("doc_id", "text").collect()
    )
    assert text_by_id == {1: "\n".join(lines[::2]), 2: "\n".join(lines[1::2])}


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_candidate_filter_keeps_all_duplicates_with_few_false_positives(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    df = spark.range(0, 60_000, 1, 4).selectExpr(
        "if(id < 41000, id % 40000, -1) AS value"
    )
    candidates_df = filter_duplicate_candidates(df, "value")
    duplicate_count, false_positives = candidates_df.selectExpr(
        "count_if(value < 1000)", "count_if(value >= 1000)"
    ).first()
    assert duplicate_count == 21_000
    assert false_positives < 0.02 * 39_000


def test_empty_table(spark):
    assert drop_repeated_lines(make_corpus(spark, [])).collect() == []
