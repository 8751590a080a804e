"""Training jobs: held-out quality above their floors, and results that NumPy confirms from the rows they were made of."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from furrow.functions.text import is_test_row
from furrow.plans import clustering, documents, ingest, supervised


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def values(df, key="metric"):
    return {r[key]: r.value for r in df.collect()}


@pytest.fixture(scope="module")
def class_rows(spark, data_dir):
    rows = ingest.load_labeled_dense(spark, data_dir).withColumn("test", is_test_row(F.col("file_name"), F.col("line_no")))
    return rows.select("label", "test").toPandas()


@pytest.mark.parametrize("build", [supervised.build_logistic_model, supervised.build_forest_classifier])
def test_classifiers_beat_the_largest_class(spark, data_dir, class_rows, build):
    rows = build(spark, data_dir).collect()
    got = {r.metric: r.value for r in rows}
    test = class_rows[class_rows["test"]]
    assert got["precision"] == got["recall"] > test["label"].value_counts(normalize=True).max()
    assert {(r.n_train, r.n_test) for r in rows} == {(len(class_rows) - len(test), len(test))}



def test_linear_svm_and_binary_logistic_regression(spark, data_dir):
    rows = ingest.load_labeled_libsvm(spark, data_dir).withColumn("test", is_test_row(F.col("file_name"), F.col("line_no")))
    n = {r.test: (r.n, r.share) for r in rows.groupBy("test").agg(F.count("*").alias("n"), F.avg("label").alias("share")).collect()}
    for build, floor in ((supervised.build_svm_model, 0.6), (supervised.build_logistic_binary_model, 0.55)):
        metrics = build(spark, data_dir).collect()
        got = {r.metric: r.value for r in metrics}
        assert got["roc_area"] > floor and got["pr_area"] > n[True][1]
        assert {(r.n_train, r.n_test) for r in metrics} == {(n[False][0], n[True][0])}


def test_forest_regressor_explains_most_of_the_variance(spark, data_dir):
    got = values(supervised.build_forest_regressor(spark, data_dir))
    assert got["r2"] > 0.5 and got["rmse"] == pytest.approx(np.sqrt(got["mse"])) and got["mae"] <= got["rmse"]
    labels = ingest.load_labeled_dense(spark, data_dir, "value_lines", 8).where(is_test_row(F.col("file_name"), F.col("line_no")))
    spread = labels.agg(F.var_pop("label")).first()[0]
    assert got["r2"] == pytest.approx(1 - got["mse"] / spread)


def test_document_models_beat_their_floors(spark, data_dir):
    held = spark.read.parquet(f"{data_dir}/documents.parquet").where("doc_id % 5 = 0")
    known = held.where("lang in ('de', 'en', 'es', 'fr')")
    share = max(r["count"] for r in known.groupBy("lang").count().collect()) / known.count()
    rows = documents.letter_language_classifiers(spark, data_dir).collect()
    assert {r.model for r in rows} == {"naive_bayes", "logistic", "forest"}
    assert all(r.accuracy > share and r.n_test == known.count() for r in rows)
    assert values(documents.english_detector_svm(spark, data_dir))["roc_area"] > 0.6
    assert values(documents.document_length_forest(spark, data_dir))["r2"] > 0.5


@pytest.fixture(scope="module")
def points(spark, data_dir):
    return np.array([r.features for r in ingest.load_dense(spark, data_dir, "point_lines", 6).select("features").collect()])


def check_clusters(rows, x, k):
    """Numbered centres, with sizes and a cost that fit the points and are no better by moving any centre to its points' mean."""
    rows = sorted(rows, key=lambda r: r.cluster)
    centres = np.array([r.center for r in rows])
    assert [r.cluster for r in rows] == list(range(k)) and centres.tolist() == sorted(centres.tolist())
    away = ((x[:, None] - centres) ** 2).sum(-1)
    nearest = away.argmin(1)
    assert [r["size"] for r in rows] == np.bincount(nearest, minlength=k).tolist()
    cost = away.min(1).sum()
    assert {round(r.cost / cost, 9) for r in rows} == {1.0}
    means = np.array([x[nearest == i].mean(0) for i in range(k)])
    better = ((x - means[nearest]) ** 2).sum()
    assert better * (1 - 1e-9) <= cost <= 1.05 * better and cost < ((x - x.mean(0)) ** 2).sum()


def test_clusters_of_points(spark, data_dir, points):
    check_clusters(clustering.build_kmeans_model(spark, data_dir).collect(), points, 5)
    length = np.linalg.norm(points, axis=1, keepdims=True)
    assert (length == 0).any()  # zero rows stay zero
    check_clusters(clustering.normalized_kmeans(spark, data_dir).collect(), points / np.where(length > 0, length, 1), 5)


def embeddings(spark, data_dir):
    rows = [r.embedding for r in spark.read.parquet(f"{data_dir}/embeddings.parquet").collect()]
    return np.array([e for e in rows if e and len(e) == 64 and None not in e])


def test_clusters_and_directions_of_embeddings(spark, data_dir):
    x = embeddings(spark, data_dir)
    check_clusters(clustering.embedding_clusters(spark, data_dir).collect(), x, 10)
    check_directions(clustering.embedding_principal_components(spark, data_dir).collect(), x, 3)


def check_directions(rows, x, k):
    got = np.zeros((x.shape[1], k))
    for r in rows:
        got[r.feature, r.component] = r.loading
    e = np.linalg.eigvalsh(np.cov(x.T))[::-1]
    assert len(rows) == got.size and np.allclose(got.T @ got, np.eye(k), atol=1e-8)
    assert np.allclose(np.cov(x.T) @ got, got * e[:k], atol=1e-6 * e[0])
    assert (got[np.abs(got).argmax(0), range(k)] > 0).all()


def test_principal_directions_of_points(spark, data_dir, points):
    check_directions(clustering.principal_components(spark, data_dir).collect(), points, 2)


def test_mixture_is_a_distribution_around_the_points_mean(spark, data_dir, points):
    rows = sorted(clustering.build_gaussian_mixture(spark, data_dir).collect(), key=lambda r: r.component)
    weight, mean, cov = (np.array([r[c] for r in rows]) for c in ("weight", "mean", "cov"))
    assert (weight > 0).all() and weight.sum() == pytest.approx(1) and (np.diff(mean[:, 0]) >= 0).all()
    assert np.allclose(cov, cov.transpose(0, 2, 1)) and (np.linalg.eigvalsh(cov) > 0).all()
    assert np.allclose(weight @ mean, points.mean(0), rtol=1e-3)

    def likelihood(weight, mean, cov):
        away = points[:, None] - mean
        inner = np.einsum("nki,kij,nkj->nk", away, np.linalg.inv(cov), away) + np.linalg.slogdet(cov)[1]
        return np.logaddexp.reduce(np.log(weight) - inner / 2, axis=1).mean()

    one = likelihood(np.ones(1), points.mean(0)[None], np.cov(points.T)[None])
    assert likelihood(weight, mean, cov) > one + 0.5  # five planted groups are no single one


def test_sparse_clusters(spark, data_dir):
    rows = clustering.sparse_kmeans(spark, data_dir).collect()
    typed = ingest.load_sparse(spark, data_dir).select("values").collect()
    around_zero = sum(v * v for r in typed for v in r["values"])
    sizes = [r["size"] for r in sorted(rows, key=lambda r: r.cluster)]
    assert sizes == sorted(sizes, reverse=True) and sum(sizes) == len(typed)
    assert len({r.cost for r in rows}) == 1 and 0 < rows[0].cost < around_zero and all(r.nonzeros > 0 for r in rows if r["size"])
