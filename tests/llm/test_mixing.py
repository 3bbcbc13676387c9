from __future__ import annotations

import numpy as np
import pytest

from lakemart.llm import mixing
from lakemart.llm.mixing import Tempered, keyword_topic, mix, word_count
from tests.llm.samples import (
    LONG_TEXT,
    assert_columns_preserved,
    with_conflicting_columns,
)
from tests.support import evaluate, plan_of, table_of

SCHEMA = "doc_id long, source string, lang string, n_tokens long"
TARGETS = {
    "source": {"0": 2, "1": 1, "2": 1},
    "lang": {"en": 0.6, None: 0.4},
    "topic": Tempered(0),
}


def make_skewed_corpus(spark, num_partitions):
    return spark.range(0, 30_000, 1, num_partitions).selectExpr(
        "id AS doc_id",
        "greatest(id % 6 - 3, 0) AS source",
        "if(pmod(hash(id), 10) < 8 - 2 * source, 'en', NULL) AS lang",
        "pmod(hash(id, 1), 5) < if(lang IS NULL, 3, 2) AS topic",
        "pmod(hash(id, 2), 100) AS n_tokens",
    )


def test_matches_target_marginals_regardless_of_partitioning(spark, monkeypatch):
    result = mix(make_skewed_corpus(spark, 2), TARGETS, 0.3, strict=True)
    assert not any(word in plan_of(result) for word in ("Python", "Arrow", "Pandas"))
    pdf = result.toPandas().fillna({"lang": "none"}).sort_values("doc_id")
    target_shares = {
        "source": [0.5, 0.25, 0.25],
        "lang": [0.6, 0.4],
        "topic": [0.5, 0.5],
    }
    for weight_column, tolerance in (("probability", 2e-4), ("selected", 0.02)):
        token_shares = pdf[weight_column] * pdf.n_tokens / (0.3 * pdf.n_tokens.sum())
        for column, expected in target_shares.items():
            assert token_shares.groupby(pdf[column]).sum().tolist() == pytest.approx(
                expected, abs=tolerance
            )

    log_probs = np.log(
        pdf.groupby(list(target_shares)).probability.first().to_numpy().reshape(3, 2, 2)
    )
    assert (
        np.ptp(log_probs[:, :, 0] - log_probs[:, :, 1]) < 1e-6
    ), "a weight is a product of factors"

    monkeypatch.setattr(mixing, "_CELLS_PER_TASK", 0)
    repartitioned_pdf = (
        mix(make_skewed_corpus(spark, 7), TARGETS, 0.3).toPandas().sort_values("doc_id")
    )
    assert repartitioned_pdf.selected.tolist() == pdf.selected.tolist()


def test_reports_infeasible_target(spark):
    rows = [(1, "big", "en", 95), (2, "small", "en", 5), (3, "unnamed", "en", 0)]
    docs = table_of(spark, SCHEMA, *rows)
    targets = {"source": {"big": 1, "small": 1}}
    big, small, unnamed = sorted(mix(docs, targets, 0.5).collect())
    assert (big.probability, small.probability) == pytest.approx((25 / 95, 1))
    assert small.selected and not unnamed.selected
    assert big.target_gap == pytest.approx(0.4)
    with pytest.raises(ValueError, match="40.00%"):
        mix(docs, targets, 0.5, strict=True)


def test_handles_duplicates_nulls_and_negative_token_counts(spark):
    rows = [(1, "a", "en", 9)] * 2 + [
        (None, None, None, 4),
        (2, "a", None, None),
        (3, "b", "de", -5),
    ]
    docs = with_conflicting_columns(table_of(spark, SCHEMA, *rows))
    result = mix(docs, {"source": Tempered(1), "lang": Tempered(1)}, 0.5).cache()
    assert {r.doc_id: r.probability for r in result.collect()} == {
        1: 0.5,
        None: 0.5,
        2: 0.5,
        3: 0,
    }
    assert (result.count(), result.distinct().count()) == (5, 4)
    assert_columns_preserved(result, "probability")


def test_word_count_and_keyword_topic(spark):
    texts = [(None,), ("",), (" a b\x0bc@d ",), (f"{LONG_TEXT} law @",)]
    topic = keyword_topic(
        "text", {"legal": ["court", "law"], "contact": ["@"]}, "other"
    )
    assert evaluate(spark, word_count("text"), "text string", texts) == [
        0,
        0,
        2,
        300_002,
    ]
    assert evaluate(spark, topic, "text string", texts) == [
        "other",
        "other",
        "contact",
        "legal",
    ]


def test_empty_table(spark):
    assert mix(table_of(spark, SCHEMA), {"source": Tempered(0)}, 0.5).collect() == []
