"""Test quality filtering: exact statistics, monotonic constraints and held-out accuracy."""

import random

import numpy as np
import pytest

from hoopcast.llm.boosting import BoostingParams, fit_boosted_trees
from hoopcast.llm.quality import fit_quality_model, score_quality, filter_by_quality
from hoopcast.llm.queries import read_table
from hoopcast.llm.tables import sample_labelled_documents
from hoopcast.runtime import create_local_df
from tests.llm import plain

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_statistics_match_reference_counts(spark):
    rng = random.Random(1)
    repeated_phrase = " ".join(f"w{n}" for n in range(25))
    # Synthetic cases: repeats at and just above the threshold, duplicate lines, and a very long text.
    texts = [
        *plain.EDGE_CASE_TEXTS,
        "a a a a",
        "a b c\n a b c\n\n \n \na b c\na b c\r\n#*$%&|<>@",
        " ".join(map(str, range(49))),
        f"{repeated_phrase} {' '.join(map(str, range(50)))} {repeated_phrase}",
        f"{repeated_phrase} {' '.join(map(str, range(49)))} {repeated_phrase}",
        plain.generate_text(rng, 300_000),
        *(
            plain.generate_text(rng, rng.randrange(90), 12).replace("e ", "\n")
            for _ in range(80)
        ),
    ]
    rows = [*enumerate(texts), (3, texts[3])]
    docs = plain.documents(spark, [*rows, (None, "no id")])
    model = fit_quality_model(docs, create_local_df(spark, [], LABELS_SCHEMA))

    scored_rows = sorted(score_quality(docs, model).collect())
    for row, (doc_id, text) in zip(
        scored_rows, sorted(rows, key=lambda r: r[0]), strict=True
    ):
        expected_fields = {"doc_id": doc_id, "kept": not row.base_failed, "score": 0.5}
        assert row.asDict() == plain.quality_counts(text) | expected_fields
    filtered_df = filter_by_quality(docs, model)
    assert filtered_df.columns == docs.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        r.doc_id for r in scored_rows if r.kept
    ]


def test_trees_learn_feature_interaction_and_match_manual_traversal():
    features = np.random.default_rng(0).random((3_000, 3))
    labels = ((features[:, 0] > 0.4) & (features[:, 1] < 0.7)).astype(int)
    model = fit_boosted_trees(features[:2_000], labels[:2_000], [1, -1, 0])
    scores = model.probabilities(features[2_000:])
    assert np.mean((scores >= 0.5) == labels[2_000:]) > 0.97

    log_odds = model.base_log_odds
    for node in model.roots:
        while model.left[node] != node:
            above_threshold = (
                features[2_000, model.feature[node]] > model.threshold[node]
            )
            node = model.right[node] if above_threshold else model.left[node]
        log_odds += model.value[node]
    assert scores[0] == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_monotonic_constraints_hold_on_non_monotonic_data():
    rng = np.random.default_rng(1)
    features = rng.random((2_000, 3))
    labels = (np.sin(9 * features).sum(axis=1) + rng.normal(size=2_000) > 0).astype(int)
    model = fit_boosted_trees(features, labels, [1, -1, 0], BoostingParams(depth=5))

    def compute_slopes(feature):
        grid = np.repeat(rng.random((50, 1, 3)), 200, axis=1)
        grid[:, :, feature] = np.linspace(0, 1, 200)
        return np.diff(model.probabilities(grid.reshape(-1, 3)).reshape(50, 200))

    assert compute_slopes(0).min() >= -1e-12 and compute_slopes(0).max() > 0
    assert compute_slopes(1).max() <= 1e-12 and compute_slopes(1).min() < 0
    assert compute_slopes(2).min() < 0 < compute_slopes(2).max()


def test_held_out_predictions_match_labels(spark, league_dir):
    docs, labels = (
        read_table(spark, league_dir, name) for name in ("documents", "labels")
    )
    model = fit_quality_model(docs, labels.where("doc_id % 3 != 0"))
    held_out_df = score_quality(docs, model).join(
        labels.where("doc_id % 3 = 0"), "doc_id"
    )
    predictions = held_out_df.where("NOT base_failed").toPandas()
    assert (predictions.quality == 0).sum() >= 5
    assert (predictions.kept == predictions.quality).mean() >= 0.98


def test_training_sample_is_bounded_and_skips_invalid_labels(spark):
    docs = plain.documents(spark, [(n, "text") for n in range(500)])
    edge_case_labels = [(0, None), (1, 0), (1, 1), (2, 1), (2, 1), (None, 1)]
    sample = sample_labelled_documents(
        docs, create_local_df(spark, edge_case_labels, LABELS_SCHEMA), "quality", 9
    )
    assert sample.collect() == [(2, "text", 1)]
    full_labels_df = create_local_df(
        spark, [(n, n % 2) for n in range(500)], LABELS_SCHEMA
    )
    assert sample_labelled_documents(docs, full_labels_df, "quality", 40).count() == 40
