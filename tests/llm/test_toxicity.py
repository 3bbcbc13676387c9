from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from lakemart.llm.regression import fit_logistic, probability
from lakemart.llm.toxicity import ToxicityModel, count_ngrams, drop_toxic, fit_toxicity
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_corpus,
    random_text,
)
from tests.support import data_folder, evaluate, table_of

# Synthetic insults used only in tests.
INSULTS = ("snorgle", "blürgh", "zaxxit")


def labels(spark, rows):
    return table_of(spark, "doc_id long, toxic int", *rows)


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        (n, f"{random_text(n, 40, 60)} {INSULTS[n % 3] if n < 90 else ''}")
        for n in range(400)
    ]
    label_rows = [(n, int(n < 90)) for n in range(400)]
    edge_case_labels = [
        (0, 1),
        (1, 0),
        (None, 1),
        (9001, 0),
        (9002, None),
        (9004, 0),
        (777, 1),
    ]
    return fit_toxicity(
        make_corpus(spark, texts + EDGE_CASE_TEXTS),
        labels(spark, label_rows + edge_case_labels),
        max_features=60,
    )


def test_detects_insults_regardless_of_case_or_position(spark, model):
    clean = [None, "", random_text("unseen", 50), LONG_TEXT]
    toxic = ["Snorgle!", "(BLÜRGH)", "zaxxits", f"{LONG_TEXT} zaxxit"]
    scores = evaluate(spark, model.score("text"), "text string", zip(clean + toxic))
    assert scores[0] == scores[1]
    assert 0 < max(scores[:4]) < 0.1 and 0.8 < min(scores[4:]) <= 1


def test_features_are_log_count_ratios(model):
    toxic_prior = 90 / 403
    expected_ratio = math.log((30 + toxic_prior) / 90) - math.log(
        (1 - toxic_prior) / 313
    )
    assert model.vocabulary.ratios.max() == pytest.approx(expected_ratio)


def test_term_seen_in_long_clean_texts_is_toxic_only_at_high_density(spark):
    dense = [(n, f"{random_text(n, 40, 60)} grubble grubble") for n in range(60)]
    sparse = [(n, f"{random_text(n, 2000, 60)} grubble") for n in range(60, 200)]
    without_term = [(n, random_text(n, 40, 60)) for n in range(200, 400)]
    labels_df = labels(spark, [(n, int(n < 60)) for n in range(400)])
    fitted_model = fit_toxicity(
        make_corpus(spark, dense + sparse + without_term), labels_df, max_features=60
    )
    unseen = [
        f"{random_text('short', 30, 60)} grubble, grubble",
        f"grubble {random_text('long', 3000, 60)}",
    ]
    toxic_score, clean_score = evaluate(
        spark, fitted_model.score("text"), "text string", zip(unseen)
    )
    assert clean_score < 0.1 and toxic_score > 0.8


def test_duplicate_texts_with_different_ids_do_not_change_model(spark):
    texts = [f"{random_text(n, 20, 60)} {INSULTS[0] * (n % 2)}" for n in range(40)]
    ratios = []
    for train_texts in (texts, texts + [texts[1]] * 20):
        labels_df = labels(
            spark, [(n, int(INSULTS[0] in text)) for n, text in enumerate(train_texts)]
        )
        ratios.append(
            fit_toxicity(
                make_corpus(spark, enumerate(train_texts)), labels_df
            ).vocabulary.ratios
        )
    assert len(ratios[0]) > len(texts) and ratios[0].tolist() == ratios[1].tolist()


def test_precision_and_recall_with_one_third_exact_and_near_duplicates(spark):
    docs = pd.read_parquet(f"{data_folder('sf0.1')}/documents.parquet")
    labeled_pdf = docs.merge(pd.read_parquet(f"{data_folder('sf0.1')}/labels.parquet"))
    held_out = labeled_pdf.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0
    )
    train_examples = list(
        zip(labeled_pdf.text[~held_out], labeled_pdf.toxic[~held_out])
    )
    words = labeled_pdf.text[labeled_pdf.doc_id == 361].item().split(" ")
    rng = random.Random(0)
    for n in range(len(train_examples) // 2):
        # Apply synthetic edits to every other text; the rest remain exact duplicates.
        edit_positions = set(rng.sample(range(len(words)), n % 2 * 5))
        train_examples.append(
            (
                " ".join(
                    f"e{n}" if i in edit_positions else w for i, w in enumerate(words)
                ),
                1,
            )
        )
    texts, targets = zip(*train_examples)
    fitted_model = fit_toxicity(
        make_corpus(spark, enumerate(texts)), labels(spark, enumerate(targets))
    )
    scores = evaluate(
        spark,
        fitted_model.score("text"),
        "text string",
        zip(labeled_pdf.text[held_out]),
    )
    predicted = np.array(scores) >= 0.5
    toxic = labeled_pdf.toxic[held_out].to_numpy() == 1
    true_positives, predicted_positives, actual_positives = (
        int(mask.sum()) for mask in (predicted & toxic, predicted, toxic)
    )
    assert (
        true_positives >= 0.88 * actual_positives
        and true_positives >= 0.97 * predicted_positives
    )


def test_logistic_regression_converges():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(200, 30))
    sample_weights = rng.uniform(0.1, 1, 200)
    targets = (features[:, 0] + rng.normal(size=200) > 1).astype(float)
    dual_coefs, intercept = fit_logistic(
        lambda vector: features @ (vector @ features), targets, sample_weights, 2
    )
    weights = dual_coefs @ features
    residuals = sample_weights * (probability(features @ weights + intercept) - targets)
    assert (
        abs(residuals.sum()) < 1e-3
        and np.abs(residuals @ features + 2 * weights).max() < 0.1
    )


def test_ngrams_are_counted_once_across_chunk_boundaries():
    texts = [" ab abc ", f" {random_text('counted', 60_000, 40)} ", "  "]
    doc_indices, _, counts = count_ngrams(texts, (2, 4))
    for doc_index, text in enumerate(texts):
        ngrams = (
            text[i : i + size] for size in (2, 4) for i in range(len(text) - size + 1)
        )
        expected = Counter(ngram for ngram in ngrams if " " not in ngram[1:-1])
        assert sorted(counts[doc_indices == doc_index]) == sorted(expected.values())


def test_model_round_trip_preserves_scores(spark, model, tmp_path):
    empty_model = fit_toxicity(make_corpus(spark, []), labels(spark, []))
    texts = [(None,), ("snorgle",), (random_text("stored", 50),)]
    for name, fitted_model in {"taught": model, "untaught": empty_model}.items():
        fitted_model.write(spark, str(tmp_path / name))
        models = fitted_model, ToxicityModel.read(spark, str(tmp_path / name))
        before, after = (
            evaluate(spark, m.score("text"), "text string", texts) for m in models
        )
        assert before == after


def test_drops_only_toxic_rows(spark, model):
    result = drop_toxic(
        make_corpus(spark, [*EDGE_CASE_TEXTS, (1, "snorgle"), (None, "zaxxit")]), model
    )
    assert result.count() == len(EDGE_CASE_TEXTS)
    assert_columns_preserved(result)


@pytest.mark.parametrize(
    ("marks", "score"), [([], 0), ([(1, 1)], 1), ([(1, 1), (2, 0)], 0.5)]
)
def test_uninformative_labels_produce_constant_score(spark, marks, score):
    constant_model = fit_toxicity(
        make_corpus(spark, [(1, "a tie"), (2, "a tie")]), labels(spark, marks)
    )
    assert (
        evaluate(
            spark, constant_model.score("text"), "text string", [("a tie",), (None,)]
        )
        == [score] * 2
    )


def test_empty_table(spark, model):
    assert drop_toxic(make_corpus(spark, []), model).collect() == []
