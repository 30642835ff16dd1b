"""Tests for positive-unlabelled (PU) learning and toxicity scoring. The insults are synthetic."""

import numpy as np
import pytest

from strongroom.llm.pu_learning import TrainingExamples, risk_gradient, sigmoid
from strongroom.llm.toxicity import ToxicityModel
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, make_dirty_docs
from tests.support import tuples

INSULTS = ["grobnik", "Snarf", "blatherous", "blatherish"]


def make_featureless_examples(n_positive: int, n_unlabelled: int) -> TrainingExamples:
    is_positive = np.arange(n_positive + n_unlabelled) < n_positive
    return TrainingExamples(
        np.empty(0, int), np.empty(0, int), 0, is_positive, ~is_positive
    )


def test_pu_risk_estimate_matches_fully_supervised_risk():
    positives = np.array([2.0, -0.5])
    negatives = np.array([-3, -1, 0.5, -2, -2, 1.0])
    margins = np.concatenate([positives, positives, negatives])
    risk, gradient = risk_gradient(margins, make_featureless_examples(2, 8), prior=0.25)
    assert risk == pytest.approx(
        0.25 * sigmoid(-positives).mean() + 0.75 * sigmoid(negatives).mean()
    )
    perturbed_risks = [
        risk_gradient(margins + step, make_featureless_examples(2, 8), 0.25)[0]
        for step in 1e-6 * np.eye(10)
    ]
    assert gradient == pytest.approx(
        (np.array(perturbed_risks) - risk) / 1e-6, abs=1e-6
    )


def test_non_negative_risk_correction_penalises_overfitted_positives():
    risk, gradient = risk_gradient(
        np.array([4.0, 4, -4, -4, -4]), make_featureless_examples(2, 3), prior=0.25
    )
    assert risk == pytest.approx(0.25 * sigmoid(-4))
    assert (gradient[:2] > 0).all() and (gradient[2:] < 0).all()


def test_detects_unlabelled_and_unseen_toxic_documents(spark, rng, as_if_huge):
    def make_text(doc_id: int) -> str:
        insults = rng.choices(INSULTS, k=rng.randint(1, 2)) if doc_id % 8 == 0 else []
        return ", ".join([generate_text(rng, rng.randrange(5, 150)), *insults])

    texts = {n: make_text(n) for n in range(2400)}
    positive_ids = spark.range(0, 2400, 16).toDF("doc_id")
    model = ToxicityModel.train(
        make_dirty_docs(spark, texts), positive_ids, prior=1 / 8, max_unlabelled=2000
    )
    unseen = {n: make_text(n) for n in range(3000, 3400)} | {
        4000: generate_text(rng, 50_000) + " GROBNIK"
    }
    scores = dict(
        tuples(model.score(make_dirty_docs(spark, texts | unseen | EDGE_CASE_TEXTS)))
    )
    assert (
        all(0 <= score <= 1 for score in scores.values())
        and EDGE_CASE_TEXTS.keys() <= scores.keys()
    )
    flagged_ids = {doc_id for doc_id, score in scores.items() if score >= 0.5}
    assert flagged_ids == {doc_id for doc_id in texts | unseen if doc_id % 8 == 0}


def test_duplicate_toxic_documents_do_not_dominate_feature_selection(spark, rng):
    duplicate_text = " ".join(f"h{i:x}" for i in range(200))
    texts = {
        n: generate_text(rng, 40) + (f" {rng.choice(INSULTS)}" * (n % 8 == 0))
        for n in range(1600)
    }
    texts |= dict.fromkeys(range(1600, 8000, 8), f"{duplicate_text} {INSULTS[0]}")
    positive_ids = spark.range(0, 8000, 16).toDF("doc_id")
    model = ToxicityModel.train(
        documents(spark, texts), positive_ids, 1000 / 2400, max_features=100
    )
    scores = tuples(
        model.score(documents(spark, dict(enumerate([duplicate_text, *INSULTS]))))
    )
    assert [score >= 0.5 for _, score in scores] == [False, True, True, True, True]


def test_scores_default_to_prior_without_positive_labels(spark):
    docs = documents(spark, {1: "some words", 2: None})
    empty_ids = spark.range(0).toDF("doc_id")
    scores = tuples(ToxicityModel.train(docs, empty_ids, prior=0.2).score(docs))
    assert scores == [(1, pytest.approx(0.2)), (2, pytest.approx(0.2))]
    assert (
        tuples(
            ToxicityModel.train(docs.limit(0), empty_ids, prior=0).score(docs.limit(0))
        )
        == []
    )
