"""Scoring jobs: predictions recomputed in NumPy from the saved models' parameters, and the text they are written as."""

import os

import numpy as np
import pytest

from furrow.operators import clustering as C
from furrow.plans import clustering, ingest, supervised
from furrow.sources import lines as L


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def queries(spark, data_dir):
    return {(r.file_name, r.line_no): np.array(r.features) for r in ingest.load_dense(spark, data_dir).collect()}


def by_line(df, column="prediction"):
    rows = df.collect()
    got = {(r.file_name, r.line_no): r[column] for r in rows}
    assert len(got) == len(rows) > 0
    return got


def test_logistic_regression(spark, data_dir, queries):
    got = by_line(supervised.score_logistic_model(spark, data_dir))
    weights = supervised.saved_model(spark, data_dir, "logistic", "class_lines").model.coefficientMatrix.toArray()
    assert got == {k: float(np.argmax(weights @ x)) for k, x in queries.items()} and len(set(got.values())) > 1


def test_linear_svm(spark, data_dir):
    got = by_line(supervised.score_svm_model(spark, data_dir))
    saved = supervised.saved_model(spark, data_dir, "svm", "binary_lines")
    weights = saved.model.coefficients.toArray()
    rows = ingest.load_sparse_fixed_width(spark, data_dir, saved.num_features).collect()
    assert got == {(r.file_name, r.line_no): float(sum(weights[i] * v for i, v in zip(r["indices"], r["values"])) > 0) for r in rows}
    assert set(got.values()) == {0.0, 1.0}


def test_forest_classifier(spark, data_dir, queries):
    got = by_line(supervised.score_forest_classifier(spark, data_dir))
    trees = supervised.saved_model(spark, data_dir, "forest_classifier", "class_lines").model.trees
    assert got.keys() == queries.keys()
    for k in list(queries)[:15]:
        votes = np.bincount([int(t.predict(dense(queries[k]))) for t in trees])
        assert got[k] == votes.argmax()


def dense(x):
    from pyspark.ml.linalg import Vectors

    return Vectors.dense(x.tolist())


def test_forest_regressor(spark, data_dir):
    rows = ingest.load_labeled_dense(spark, data_dir, "value_lines", 8)
    got = by_line(supervised.score_forest_regressor_rows(spark, data_dir, rows))
    trees = supervised.saved_model(spark, data_dir, "forest_regressor", "value_lines").model.trees
    some = rows.limit(15).collect()
    assert len(got) == rows.count()
    assert all(got[r.file_name, r.line_no] == pytest.approx(np.mean([t.predict(dense(np.array(r.features))) for t in trees])) for r in some)


def test_mixture_components(spark, data_dir):
    got = by_line(clustering.score_gaussian_mixture(spark, data_dir), "component")
    parts = C.ordered_components(clustering.saved_clustering(spark, data_dir, "gaussian_mixture").model)
    for r in ingest.load_dense(spark, data_dir, "point_lines", 6).collect():
        density = []
        for weight, mean, cov in parts:
            away = np.array(r.features) - np.asarray(mean)
            cov = np.asarray(cov.toArray() if hasattr(cov, "toArray") else cov).reshape(6, 6)
            density.append(np.log(weight) - (away @ np.linalg.solve(cov, away) + np.linalg.slogdet(cov)[1]) / 2)
        assert density[got.pop((r.file_name, r.line_no))] == pytest.approx(max(density))
    assert not got


def test_any_saved_model(spark, data_dir):
    rows = supervised.score_saved_model(spark, data_dir).collect()
    parts = {kind: {(r.file_name, r.line_no): r.prediction for r in rows if r.kind == kind} for kind in {r.kind for r in rows}}
    assert parts.keys() == {"naive_bayes", "svm", "kmeans"} and sum(map(len, parts.values())) == len(rows)
    assert parts["naive_bayes"] == by_line(supervised.score_naive_bayes_model(spark, data_dir))
    assert parts["svm"] == by_line(supervised.score_svm_model(spark, data_dir))
    assert parts["kmeans"] == by_line(clustering.score_kmeans_model(spark, data_dir), "cluster")


def test_prediction_text(spark, data_dir, queries):
    predicted = by_line(supervised.score_naive_bayes_model(spark, data_dir))
    for k, text in by_line(supervised.export_predictions(spark, data_dir), "text").items():
        vector, prediction = text.split("--")
        assert [float(x) for x in vector.strip("[]").split(",")] == queries[k].tolist() and float(prediction) == predicted[k]


def best(own, others, k=10):
    """The ``k`` others with the highest products of factors, ties to the smaller id."""
    scores = sorted((-sum(a * b for a, b in zip(own, v)), i) for i, v in others.items())[:k]
    return [(i, pytest.approx(-s, rel=1e-9)) for s, i in scores]


def ranked(rows, own, other):
    got = {}
    for r in sorted(rows, key=lambda r: (r[own], r["rank"])):
        got.setdefault(r[own], []).append((r[other], r.score))
        assert len(got[r[own]]) == r["rank"]
    return got


def test_unit_length_lines(spark, data_dir):
    points = {(r.file_name, r.line_no): np.array(r.features) for r in ingest.load_dense(spark, data_dir, "point_lines", 6).collect()}
    labelled = {(r.file_name, r.line_no): (r.label, np.array(r.features)) for r in ingest.load_labeled_dense(spark, data_dir).collect()}

    def unit(x):
        length = np.sqrt(sum(v * v for v in x))
        return pytest.approx(x / length if length else x, rel=1e-12)

    assert by_line(ingest.normalize_unlabeled_lines(spark, data_dir), "features") == {k: unit(x) for k, x in points.items()}
    rows = ingest.normalize_labeled_lines(spark, data_dir)
    assert by_line(rows, "features") == {k: unit(x) for k, (_, x) in labelled.items()}
    assert by_line(rows, "label") == {k: y for k, (y, _) in labelled.items()}
    # What is exported reads back as the same rows.
    back = L.split_valid(L.parse_labeled_dense(ingest.export_vectors(spark, data_dir).withColumnRenamed("text", "line"), 12))[0]
    assert by_line(back, "features") == by_line(rows, "features") and by_line(back, "label") == by_line(rows, "label")
