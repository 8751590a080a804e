"""Metrics on small known cases and the text export formats."""

import math

from pyspark.sql import functions as F

from furrow.operators import metrics as M
from furrow.sinks import text as K


def rows(df):
    return {r["metric"]: r["value"] for r in df.collect()}


def test_binary_metrics_from_confusion_counts(spark):
    data = [(1.0, 1.0)] * 4 + [(0.0, 1.0)] + [(1.0, 0.0)] * 2 + [(0.0, 0.0)] * 3
    got = rows(M.binary_metrics(spark.createDataFrame(data, "label double, prediction double")))
    assert math.isclose(got["roc_area"], 0.708333, abs_tol=1e-6)
    assert math.isclose(got["pr_area"], 0.766667, abs_tol=1e-6)


def test_binary_metrics_with_the_older_pr_start(spark):
    data = [(1.0, 1.0)] * 4 + [(0.0, 1.0)] + [(1.0, 0.0)] * 2 + [(0.0, 0.0)] * 3
    scored = spark.createDataFrame(data, "label double, prediction double")
    got = rows(M.binary_metrics(scored, pr_starts_at_one=True))
    assert math.isclose(got["pr_area"], 0.833333, abs_tol=1e-6)


def test_binary_metrics_edge_cases(spark):
    none_positive = [(1.0, 0.0), (0.0, 0.0), (0.0, 0.0), (1.0, 0.0)]
    got = rows(M.binary_metrics(spark.createDataFrame(none_positive, "label double, prediction double")))
    # nothing predicted positive: R = 0 and P is taken as q = 0.5, so PR = (P + q) / 2
    assert math.isclose(got["pr_area"], 0.5) and math.isclose(got["roc_area"], 0.5)
    one_class = [(1.0, 1.0), (1.0, 0.0)]
    got = rows(M.binary_metrics(spark.createDataFrame(one_class, "label double, prediction double")))
    assert got["roc_area"] is None and got["pr_area"] is None


def test_multiclass_metrics_are_accuracy(spark):
    data = [(1.0, 1.0)] * 7 + [(0.0, 1.0)] * 3
    got = rows(M.multiclass_metrics(spark.createDataFrame(data, "label double, prediction double")))
    assert got == {"precision": 0.7, "recall": 0.7}


def test_regression_metrics(spark):
    data = [(3.0, 2.5), (-0.5, 0.0), (2.0, 2.0), (7.0, 8.0)]
    got = rows(M.regression_metrics(spark.createDataFrame(data, "label double, prediction double")))
    assert math.isclose(got["mae"], 0.5) and math.isclose(got["mse"], 0.375)
    assert math.isclose(got["rmse"], 0.612372, abs_tol=1e-6) and math.isclose(got["r2"], 0.948608, abs_tol=1e-6)


def test_rating_error_counts_each_line_once(spark):
    ratings = spark.createDataFrame([(1, 1, 4.0), (1, 1, 2.0), (2, 1, 5.0)], "user int, item int, rating double")
    preds = spark.createDataFrame([(1, 1, 3.0), (2, 1, 5.0)], "user int, item int, score double")
    got = M.rating_error(ratings, preds).collect()
    by = {r["metric"]: r for r in got}
    assert math.isclose(by["mse"]["value"], 2.0 / 3.0) and by["mse"]["n"] == 3


def test_prediction_and_vector_text(spark):
    df = spark.createDataFrame([("f", 1, [3.0, 0.0, 12.0], 1.0, -2.5)],
                               "file_name string, line_no int, features array<double>, prediction double, v double")
    assert K.dense_prediction_lines(df).first()["text"] == "[3.0,0.0,12.0]--1.0"
    assert K.dense_prediction_lines(df, "v").first()["text"] == "[3.0,0.0,12.0]---2.5"
    sp = spark.createDataFrame([("f", 1, 3, [0, 2], [1.0, 2.0], 0.0)],
                               "file_name string, line_no int, size int, indices array<int>, values array<double>, "
                               "prediction double")
    assert K.sparse_prediction_lines(sp).first()["text"] == "(3,[0,2],[1.0,2.0])--0.0"
    lab = df.withColumn("label", F.lit(2.0))
    assert K.vector_lines(lab, with_label=True).first()["text"] == "2.0,3.0,0.0,12.0"


def test_recommendation_and_itemset_text(spark):
    recs = spark.createDataFrame([(7, 2, 20, 1.5), (7, 1, 10, 2.0)], "user int, rank int, item int, score double")
    assert K.recommendation_lines(recs, "user", "item").first()["text"] == "7--10:2.0,20:1.5"
    its = spark.createDataFrame([(["a", "b"], 3, 1)], "items array<string>, freq bigint, rank int")
    assert K.itemset_lines(its).first()["text"] == "[a,b]: 3"


def test_single_text_file_keeps_rank_order(spark, scratch):
    import glob

    its = spark.createDataFrame([([f"i{k:03d}"], 1000 - k, k + 1) for k in range(300)],
                                "items array<string>, freq bigint, rank int").repartition(5)
    path = scratch + "/itemsets"
    K.write_single_text_file(K.itemset_lines(its), path, "rank")
    local = path[len("file:"):] if path.startswith("file:") else path
    files = glob.glob(local + "/part-*")
    assert len(files) == 1
    lines = open(files[0]).read().splitlines()
    assert lines[0] == "[i000]: 1000" and lines[-1] == "[i299]: 701" and len(lines) == 300
