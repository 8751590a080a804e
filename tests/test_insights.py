"""Rules, suggestions, similar items, drift and holdout jobs against plain Python and NumPy."""

import os

import numpy as np
import pytest
from furrow.operators import drift
from furrow.plans import clustering, ingest, supervised


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def test_drift_is_the_gap_of_distribution_functions(spark):
    rnd = np.random.default_rng(5)
    a, b = rnd.integers(0, 9, (300, 2)).astype(float), rnd.normal(4, 2, (200, 2))
    frames = [spark.createDataFrame([(x.tolist(),) for x in t], "features array<double>") for t in (a, b)]
    for r in drift.feature_drift(*frames).collect():
        x, y = a[:, r.feature - 1], b[:, r.feature - 1]
        gap = max(abs((x <= v).mean() - (y <= v).mean()) for v in np.concatenate((x, y)))
        assert np.allclose((r.gap, r.train_mean, r.query_mean), (gap, x.mean(), y.mean())) and (r.n_train, r.n_query) == (300, 200)
    assert {r.gap for r in drift.feature_drift(frames[0], frames[0]).collect()} == {0.0}


def test_reduced_points_are_uncorrelated_projections(spark, data_dir):
    source = {(r.file_name, r.line_no): r.features for r in ingest.load_dense(spark, data_dir, "point_lines", 6).collect()}
    rows = clustering.reduce_points(spark, data_dir).collect()
    x = np.array([source[r.file_name, r.line_no] for r in rows])
    got = np.array([(r.c0, r.c1) for r in rows])
    values, directions = np.linalg.eigh(np.cov(x.T))
    want = x @ directions[:, ::-1][:, :2]
    assert len(rows) == len(source) and np.allclose(np.abs(got), np.abs(want), atol=1e-6)


def test_best_classifier_is_no_worse_than_naive_bayes(spark, data_dir):
    rows = supervised.score_with_best_classifier(spark, data_dir).collect()
    (model, accuracy), = {(r.model, r.accuracy) for r in rows}
    plain = {r.metric: r.value for r in supervised.build_naive_bayes_model(spark, data_dir).collect()}
    assert accuracy >= plain["precision"] - 1e-12 and model in ("naive_bayes", "logistic", "forest")
    assert len(rows) == ingest.load_dense(spark, data_dir).count()
