"""Test the logistic regression solver against Spark ML and on edge cases."""

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler

from hoopcast.operators import logistic
from hoopcast.operators.blocks import FeatureBlock, FeatureBlocks
from hoopcast.operators.logistic import FitSpec, fit_models
from hoopcast.operators.scaling import Scaler
from hoopcast.operators.validation import cross_validate
from hoopcast.runtime import create_local_df
from hoopcast.settings import AS_WRITTEN, DEFAULTS
from hoopcast.sources.models import load_model, load_scaler, save_model, save_scaler
from tests import brute_force

FEATURES = ["a", "b", "constant"]
SCHEMA = "fold int, result double, a double, b double, constant double"


def fit(df, c):
    blocks = FeatureBlocks(df, FEATURES)
    return fit_models(
        blocks, [FitSpec(blocks.scaler({0}, FEATURES), blocks.segments, c)]
    )[0]


@pytest.fixture(scope="module")
def noisy(spark):
    rng = np.random.default_rng(3)
    a = rng.normal(70, 10, 400)
    b = rng.normal(0.5, 0.1, 400)
    labels = rng.random(400) < 1 / (1 + np.exp((60 - a) / 10 + b))
    return create_local_df(
        spark, zip([0] * 400, labels.astype(float), a, b, [3.0] * 400), SCHEMA
    )


def test_matches_spark_ml(noisy):
    model = fit(noisy, c=2.0)
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    spark_ml_model = LogisticRegression(
        labelCol="result", regParam=1 / (2.0 * 400), standardization=False, tol=1e-12
    ).fit(assembler.transform(model.scaler.transform(noisy)))
    assert model.weights == pytest.approx(tuple(spark_ml_model.coefficients), abs=1e-5)
    assert model.intercept == pytest.approx(spark_ml_model.intercept, abs=1e-5)
    assert (model.weights[-1], model.train_rows) == (0, 400)


def test_fits_with_shared_evaluations_match_independent_fits(noisy):
    blocks = FeatureBlocks(noisy, FEATURES)
    scaler = blocks.scaler({0}, FEATURES)
    c_values = (1e4, 1.0001e4, 1e3, 1.0)
    models = fit_models(blocks, [FitSpec(scaler, blocks.segments, c) for c in c_values])
    scaled = scaler.transform(noisy).toPandas()
    for model, c in zip(models, c_values):
        expected = brute_force.fit(
            scaled[FEATURES].to_numpy(), scaled.result.to_numpy(), c
        )
        assert [model.intercept, *model.weights] == pytest.approx(expected, abs=1e-8)


def test_fits_with_different_scalers_are_evaluated_in_one_batch(noisy, monkeypatch):
    pdf = noisy.toPandas()
    block = FeatureBlock(
        0, pdf.result.to_numpy(), {name: pdf[name].to_numpy() for name in FEATURES}
    )
    blocks = FeatureBlocks(noisy, FEATURES)
    calls_per_pass = []
    original_evaluate = logistic._loss_and_derivatives

    def sum_locally(contributions_fn):
        calls_per_pass.append(0)
        return dict(contributions_fn(block))

    def count_and_evaluate(*args):
        calls_per_pass[-1] += 1
        return original_evaluate(*args)

    monkeypatch.setattr(blocks, "sum_over", sum_locally)
    monkeypatch.setattr(logistic, "_loss_and_derivatives", count_and_evaluate)
    scalers = [
        Scaler.fit(noisy.where(f"a > {threshold}"), FEATURES)
        for threshold in (0, 55, 60, 65, 70)
    ]
    models = fit_models(
        blocks, [FitSpec(scaler, blocks.segments, 1.0) for scaler in scalers]
    )
    assert set(calls_per_pass) == {1}
    for model in models:
        scaled = np.array(
            [(pdf[r.feature] - r.min_value) / r.width for r in model.scaler.ranges]
        )
        expected = brute_force.fit(scaled.T, block.labels, 1.0)
        assert [model.intercept, *model.weights] == pytest.approx(expected, abs=1e-8)


def test_converges_on_linearly_separable_data(spark):
    rows = [(0, float(a > 1), float(a), float(a == 40), 3.0) for a in (0, 1, 2, 3, 40)]
    df = create_local_df(spark, rows, SCHEMA)
    model = fit(df, c=1e4)
    scored_df = model.scaler.transform(model.predict(df))
    gradient = scored_df.selectExpr(
        *(f"sum({x} * (result - pred))" for x in ("1", *FEATURES))
    ).first()
    assert [1e4 * value for value in gradient] == pytest.approx(
        [0, *model.weights], abs=1e-5
    )


def test_model_save_load_round_trip(spark, noisy, tmp_path):
    model = fit(noisy, c=1.0)
    save_model(spark, model, DEFAULTS, str(tmp_path))
    save_scaler(spark, model.scaler, str(tmp_path))
    assert load_model(spark.newSession(), DEFAULTS, str(tmp_path)) == model
    assert load_scaler(spark.newSession(), str(tmp_path)) == model.scaler
    with pytest.raises(ValueError, match="other features"):
        load_model(spark, AS_WRITTEN, str(tmp_path))


def test_empty_folds_have_no_score_and_ties_select_smallest_c(spark):
    rows = [(fold, label, label, 0.0, 3.0) for fold in (0, 1) for label in (0.0, 1.0)]
    blocks = FeatureBlocks(
        create_local_df(spark, rows, SCHEMA), FEATURES, segment="fold"
    )
    cv_result = cross_validate(blocks, [10.0, 0.1, 1.0], folds=3)
    assert [score[3:6] for score in cv_result.scores[:3]] == [
        (2, 2, 1.0),
        (2, 2, 1.0),
        (4, 0, None),
    ]
    assert cv_result.best_model().c == 0.1
    assert cv_result.best_model("log_loss").c == 10.0
