import random

import numpy as np
import pytest

from cardloom.llm.quality import fit_quality_rules, score_quality
from cardloom.llm.rule_ensemble import fit_rule_ensemble, fit_lasso_logistic
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text
from tests.support import to_sorted_tuples


def test_lasso_converges_to_sparse_optimum():
    rng, penalty = np.random.default_rng(0), 0.01
    terms = np.vstack([np.ones(2_000, bool), rng.random((30, 2_000)) < 0.5])
    labels = (
        rng.random(2_000) < 1 / (1 + np.exp(2.0 * terms[1] - 3.0 * terms[2]))
    ).astype(float)
    weights = fit_lasso_logistic(terms, labels, penalty)
    gradient = terms @ (labels - 1 / (1 + np.exp(-weights @ terms))) / len(labels)
    active = np.flatnonzero(weights[1:]) + 1
    assert {1, 2} <= set(active) and len(active) < 8
    assert gradient[active] == pytest.approx(
        penalty * np.sign(weights[active]), abs=1e-5
    )
    assert abs(gradient[0]) < 1e-5 and np.abs(gradient).max() < penalty + 1e-5


def test_rule_ensemble_learns_conjunction():
    features = np.random.default_rng(1).random((2_000, 4))
    labels = ((features[:, 0] > 0.5) & (features[:, 2] <= 0.3)).astype(float)
    top_rule = fit_rule_ensemble(
        features, labels, "abcd", trees=30, depth=2, penalty=0.001
    ).rules[0]
    assert {
        (name, above, round(threshold, 2))
        for name, above, threshold in top_rule.conditions
    } == {("a", True, 0.5), ("c", False, 0.3)}


def test_classifier_detects_low_quality_text_and_scores_edge_cases(session):
    rng = random.Random(2)
    # Synthetic corruptions that simulate low-quality text.
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", "$$$ "),
        lambda text: f"{text[:4]} " * 50,
    ]
    texts = [random_text(rng, rng.randint(20, 200)) for _ in range(400)]
    texts = [
        rng.choice(corruptions)(text) if doc_id % 2 else text
        for doc_id, text in enumerate(texts)
    ]
    edge_case_rows = [
        *enumerate([*EDGE_CASE_TEXTS, random_text(rng, 50_000)], 400),
        (None, texts[0]),
        (0, texts[0]),
    ]
    label_rows = [
        *((doc_id, 1 - doc_id % 2) for doc_id in range(300)),
        (0, 1),
        (None, 1),
        (400, None),
        (401, 7),
        (999, 0),
    ]
    docs = documents(session, [*enumerate(texts), *edge_case_rows])
    labels = session.createDataFrame(label_rows, "doc_id long, quality int")

    scored = to_sorted_tuples(
        score_quality(docs, fit_quality_rules(docs, labels, max_examples=200)),
        "doc_id",
        "score",
        "predicted",
    )

    scores = {doc_id: score for doc_id, score, _ in scored}
    assert len(scored) == 408 and all(
        0 < score < 1 and predicted == (score >= 0.3) for _, score, predicted in scored
    )
    assert (
        sum((scores[doc_id] >= 0.3) == (doc_id % 2 == 0) for doc_id in range(300, 400))
        >= 98
    )
    assert scores[None] == scores[0] and scores[400] == scores[401]


def test_scores_default_to_one_half_without_training_data(session):
    docs = documents(session, enumerate(EDGE_CASE_TEXTS))
    model = fit_quality_rules(
        docs, session.createDataFrame([], "doc_id long, quality int")
    )
    assert set(to_sorted_tuples(score_quality(docs, model), "score", "predicted")) == {
        (0.5, 1)
    }
