"""Models on planted data with known answers, and brute-force checks of custom operators."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from furrow.functions.vectors import dense_vector
from furrow.operators import clustering as C
from furrow.operators import supervised as S
from furrow.operators.decomposition import pca_loadings


def vec_df(spark, rows, with_label=True):
    if with_label:
        df = spark.createDataFrame(rows, "label double, x array<double>")
        return df.select("label", dense_vector(F.col("x")).alias("features"), "x")
    df = spark.createDataFrame([(r,) for r in rows], "x array<double>")
    return df.select(dense_vector(F.col("x")).alias("features"), F.col("x").alias("features_arr"))


def test_naive_bayes_closed_form_and_label_values(spark):
    rows = [(5.0, [2.0, 0.0]), (5.0, [3.0, 1.0]), (7.0, [0.0, 4.0])]
    saved = S.train_naive_bayes(vec_df(spark, rows))
    assert saved.labels == [5.0, 7.0]
    pi = np.exp(np.asarray(saved.model.pi.toArray()))
    theta = np.exp(np.asarray(saved.model.theta.toArray()))
    assert np.allclose(pi, [0.6, 0.4])
    assert np.allclose(theta, [[0.75, 0.25], [1 / 6, 5 / 6]])
    test = vec_df(spark, [(0.0, [0.0, 4.0]), (0.0, [5.0, 0.0])])
    got = [r["prediction"] for r in S.predict(saved, test).collect()]
    assert got == [7.0, 5.0]


def test_hard_vote_counts_and_ties_to_lowest_class(spark):
    df = spark.createDataFrame([(0.0, 1.0, 1.0), (2.0, 1.0, 2.0), (0.0, 1.0, 2.0), (2.0, 2.0, 0.0)],
                               "a double, b double, c double")
    got = [r["v"] for r in df.select(S.hard_vote([F.col("a"), F.col("b"), F.col("c")], 3).alias("v")).collect()]
    assert got == [1.0, 2.0, 0.0, 2.0]


def test_forest_hard_vote_matches_trees(spark):
    rnd = random.Random(3)
    rows = [(float(c), [c * 3 + rnd.random() * 4, rnd.random() * 5]) for c in (0, 1, 2) for _ in range(40)]
    data = vec_df(spark, rows)
    saved = S.train_forest_classifier(data, num_trees=5, max_depth=3)
    got = S.predict(saved, data).select("x", "prediction").collect()
    trees = saved.model.trees
    from pyspark.ml.linalg import Vectors

    for r in got[:30]:
        votes = [t.predict(Vectors.dense(r["x"])) for t in trees]
        counts = [votes.count(float(k)) for k in range(3)]
        assert r["prediction"] == float(counts.index(max(counts)))


def test_kmeans_planted_centres_sizes_and_cost(spark):
    pts = [[0.0, 0.0], [0.0, 2.0], [2.0, 0.0], [2.0, 2.0], [10.0, 10.0], [10.0, 12.0], [12.0, 10.0], [12.0, 12.0]]
    df = spark.createDataFrame([(p,) for p in pts], "features array<double>")
    saved = C.train_kmeans(df.select(dense_vector(F.col("features")).alias("v"), "features"), 2, features="v")
    centers = C.ordered_centers(saved.model)
    assert np.allclose(centers, [[1.0, 1.0], [11.0, 11.0]])
    rep = {r["cluster"]: r for r in C.cluster_report(df, centers).collect()}
    assert rep[0]["size"] == rep[1]["size"] == 4 and math.isclose(rep[0]["cost"], 16.0)
    assert C.kmeans_cost(df, centers).first()["cost"] == 16.0


def test_nearest_centre_ties_go_to_lower_number(spark):
    df = spark.createDataFrame([([1.0, 0.0],)], "features array<double>")
    got = C.assign_nearest(df, [[0.0, 0.0], [2.0, 0.0]]).first()
    assert got["cluster"] == 0 and got["distance"] == 1.0


def test_mixture_assignment_matches_numpy_log_density(spark):
    rnd = np.random.default_rng(5)
    comps = []
    for w, m in ((0.3, [0.0, 0.0]), (0.7, [4.0, 1.0])):
        a = rnd.normal(size=(2, 2))
        comps.append((w, np.array(m), a @ a.T + np.eye(2)))
    pts = rnd.normal(size=(50, 2)) * 3 + 1
    pts = np.vstack([pts, [[1e4, -1e4]]])  # far point: densities underflow in linear space
    df = spark.createDataFrame([(list(map(float, p)),) for p in pts], "features array<double>")
    got = [r["component"] for r in C.assign_component(df, comps).collect()]

    def logpdf(x, m, c):
        d = x - m
        return -0.5 * (d @ np.linalg.solve(c, d) + np.log(np.linalg.det(c)) + 2 * np.log(2 * np.pi))

    want = [int(np.argmax([np.log(w) + logpdf(p, m, c) for w, m, c in comps])) for p in pts]
    assert got == want


def test_pca_on_a_line(spark):
    pts = [[2.0 * q + 100.0, 3.0 * q, 6.0 * q] for q in range(1, 30)]
    df = spark.createDataFrame([(p,) for p in pts], "x array<double>")
    df = df.select(dense_vector(F.col("x")).alias("features"))
    got = {(r["feature"], r["component"]): r["loading"] for r in pca_loadings(df, 1).collect()}
    assert np.allclose([got[(i, 0)] for i in range(3)], [2 / 7, 3 / 7, 6 / 7])


def test_saved_model_round_trip_and_kind_check(spark, scratch):
    from furrow.operators.models import ModelStore, load_model

    rows = [(0.0, [3.0, 0.0]), (0.0, [2.0, 1.0]), (1.0, [0.0, 4.0]), (1.0, [1.0, 3.0])]
    data = vec_df(spark, rows)
    saved = S.train_naive_bayes(data)
    store = ModelStore(spark, scratch + "/models")
    table = (scratch + "/in",)
    spark.range(3).write.parquet(*table)
    assert store.latest("naive_bayes", table) is None
    path = store.save(saved, table)
    assert store.latest("naive_bayes", table) == path
    spark.range(4).write.mode("overwrite").parquet(*table)
    assert store.latest("naive_bayes", table) is None  # fitted on older contents
    back = load_model(spark, path, ("naive_bayes",))
    assert back.num_features == 2 and back.labels == [0.0, 1.0]
    before = [r["prediction"] for r in S.predict(saved, data).collect()]
    after = [r["prediction"] for r in S.predict(back, data).collect()]
    assert before == after
    with pytest.raises(ValueError):
        load_model(spark, path, ("svm",))


def test_only_a_missing_path_reads_as_nothing_written(spark, scratch):
    from pyspark.errors import AnalysisException

    from furrow.operators.models import ModelStore

    store, table = ModelStore(spark, scratch + "/models"), (scratch + "/in",)
    spark.range(3).write.parquet(*table)
    assert store.latest("kmeans", table) is None
    spark.range(3).write.parquet(store._dir("kmeans", table) + "/_index")  # not an index: it lacks the expected columns
    with pytest.raises(AnalysisException):
        store.latest("kmeans", table)
