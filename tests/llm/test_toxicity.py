"""Test the label model on simulated labelling functions and the full scorer on held-out labels."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from hoopcast.llm.label_model import fit_label_model
from hoopcast.llm.linear import SparseMatrix, fit_calibration, fit_logistic
from hoopcast.llm.queries import IS_HELD_OUT, read_table, toxicity_scores
from hoopcast.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm import plain


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(6)
    y_true = rng.random(60_000) < 0.3
    fire_rates = np.array(
        [[0.02, 0.05, 0.1, 0.3, 0.3, 0.3, 0.7], [0.7, 0.6, 0.6, 0.5, 0.5, 0.5, 0.1]]
    )
    fired = rng.random((len(y_true), 7)) < fire_rates[y_true.astype(int)]
    for correlated_voter in (4, 5):
        fired[:, correlated_voter] = fired[:, 3] ^ (rng.random(len(y_true)) < 0.02)
    polarities = np.array([1, 1, 1, 1, 1, 1, 0])

    model = fit_label_model(*np.unique(fired, axis=0, return_counts=True), polarities)
    accuracies = [
        np.mean(y_true[fired[:, voter]] == polarities[voter]) for voter in range(7)
    ]
    assert model.accuracies == pytest.approx(accuracies, abs=0.03)
    assert model.prior == pytest.approx(0.3, abs=0.02)
    assert model.correlations[3, 4] > 0.9 and abs(model.correlations[0, 1]) < 0.05
    majority_vote = 2 * (fired @ polarities) > fired.sum(axis=1)
    assert (
        np.mean((model.posteriors(fired) > 0.5) == y_true)
        > np.mean(majority_vote == y_true) + 0.15
    )


def test_logistic_regression_recovers_weights_from_soft_targets():
    features = np.random.default_rng(7).normal(size=(400, 3))
    targets = 1 / (1 + np.exp(-features @ [2, -1, 0]))
    sparse_features = SparseMatrix(
        *np.nonzero(features), features.ravel(), len(features)
    )
    assert fit_logistic(sparse_features, targets, np.full(3, 1e-6)) == pytest.approx(
        [2, -1, 0], abs=0.01
    )


def test_calibration_recovers_slope_and_intercept_and_defaults_to_identity():
    rng = np.random.default_rng(25)
    log_odds = rng.normal(size=20_000)
    labels = rng.random(len(log_odds)) < 1 / (1 + np.exp(-2 * log_odds - 1))
    assert fit_calibration(log_odds, labels) == pytest.approx((2, 1), abs=0.1)
    assert fit_calibration(log_odds[:0], labels[:0]) == (1, 0)


def test_detects_abuse_and_learns_new_words_without_labels(spark):
    rng = random.Random(8)
    # The abusive texts are synthetic. "gronk" is an invented insult that is in no word list.
    insults = ["idiot", "moron", "stupid", "worthless", "scum", "vermin"]
    abusive_phrases = [f"{' '.join(rng.sample(insults, 3))} gronk" for _ in range(60)]
    texts = [
        f"{plain.generate_text(rng, 60)} {suffix}"
        for suffix in abusive_phrases + [""] * 300
    ]
    rows = list(
        enumerate([*texts, *plain.EDGE_CASE_TEXTS, plain.generate_text(rng, 300_000)])
    )
    docs_df = plain.documents(spark, [*rows, rows[0], (None, "no id")])

    model = fit_toxicity_model(docs_df)
    scored_rows = sorted(score_toxicity(docs_df, model).collect())
    assert [row.predicted for row in scored_rows] == [1] * 61 + [0] * (len(rows) - 60)
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert model.voter_accuracies()["any_list"] > 0.9
    new_insult_score, neutral_score = model.scores(pa.array(["gronk", "table"]))
    assert new_insult_score > neutral_score


def test_predicts_held_out_labels_without_leakage(spark, league_dir, tmp_path):
    labels_df = read_table(spark, league_dir, "labels")
    scores = (
        toxicity_scores(spark, league_dir).toPandas().set_index("doc_id").sort_index()
    )
    assert list(scores.held_out) == [
        zlib.crc32(str(n).encode()) % 3 == 1 for n in scores.index
    ]
    test_set = scores[scores.held_out].join(
        labels_df.toPandas().set_index("doc_id"), how="inner"
    )
    assert test_set.predicted[test_set.toxic == 1].mean() >= 0.8
    assert test_set.predicted[test_set.toxic == 0].mean() <= 0.02

    flipped_labels_df = labels_df.selectExpr(
        "doc_id", f"if({IS_HELD_OUT}, 1 - toxic, toxic) AS toxic"
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{league_dir}/documents.parquet")
    rerun_scores = (
        toxicity_scores(spark, str(tmp_path)).toPandas().sort_values("doc_id")
    )
    assert list(rerun_scores.score) == pytest.approx(list(scores.score))
