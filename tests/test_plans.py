"""Physical plans: parsing and scoring stay in the JVM, scans read only the needed columns."""

import os

from pyspark.sql import functions as F

from furrow.functions.vectors import dense_vector
from furrow.operators import clustering as C
from furrow.plans.ingest import kept_lines
from furrow.sources import lines as L


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_parsers_have_no_python_udf(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    for df in (
        L.parse_labeled_dense(kept_lines(spark, data_dir, "class_lines"), 12),
        L.parse_ratings(kept_lines(spark, data_dir, "rating_lines")),
        L.parse_sparse(kept_lines(spark, data_dir, "sparse_query_lines"), 20000),
        L.parse_labeled_libsvm(kept_lines(spark, data_dir, "binary_lines")),
        L.parse_baskets(kept_lines(spark, data_dir, "basket_lines")),
    ):
        text = plan_text(df)
        assert "PythonUDF" not in text and "EvalPython" not in text


def test_cluster_assignment_is_a_projection(spark):
    df = spark.createDataFrame([([1.0, 2.0],)], "features array<double>")
    out = C.assign_nearest(df, [[0.0, 0.0], [3.0, 3.0]])
    text = plan_text(out)
    assert "Python" not in text and "Exchange" not in text


def test_vectors_built_without_python(spark):
    df = spark.createDataFrame([([1.0, 2.0],)], "x array<double>").select(dense_vector(F.col("x")).alias("v"))
    assert "Python" not in plan_text(df)
