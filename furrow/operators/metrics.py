"""Evaluation metrics as single aggregations, returned as metric rows.

Each function makes one pass with a global aggregate (partial on every task,
one row to merge), then unpivots the result into (metric, value, n) rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _rows(agg: DataFrame, metrics: list[tuple[str, Column]], n: Column) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(name).alias("metric"), v.cast("double").alias("value")) for name, v in metrics])
    return agg.select(F.explode(pairs).alias("m"), n.cast("bigint").alias("n")).select("m.metric", "m.value", "n")


def multiclass_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Micro-averaged precision and recall: both equal the share predicted right."""
    agg = scored.agg(
        F.avg((F.col(prediction) == F.col(label)).cast("double")).alias("acc"), F.count(F.lit(1)).alias("n")
    )
    return _rows(agg, [("precision", F.col("acc")), ("recall", F.col("acc"))], F.col("n"))


def accuracy(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: accuracy and n."""
    return scored.agg(
        F.avg((F.col(prediction) == F.col(label)).cast("double")).alias("accuracy"),
        F.count(F.lit(1)).cast("bigint").alias("n"),
    )


def binary_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction",
                   pr_starts_at_one: bool = False) -> DataFrame:
    """Areas under ROC and PR curves of hard 0/1 predictions.

    With recall R, precision P, false-positive rate F and positive share q:
    ROC = (1 + R - F) / 2 and PR = R*P + (1 - R)*(P + q)/2, where P is q when
    nothing is predicted positive. Both are null when labels have one class.
    ``pr_starts_at_one`` starts the PR curve at (0, 1) instead, as older
    Spark releases did, which adds R*(1 - P)/2.
    """
    y, p = F.col(label) == 1.0, F.col(prediction) == 1.0
    agg = scored.agg(
        F.count(F.when(y & p, 1)).alias("tp"), F.count(F.when(~y & p, 1)).alias("fp"),
        F.count(F.when(y & ~p, 1)).alias("fn"), F.count(F.when(~y & ~p, 1)).alias("tn"),
        F.count(F.lit(1)).alias("n"),
    )
    tp, fp, fn, tn, n = (F.col(c).cast("double") for c in ("tp", "fp", "fn", "tn", "n"))
    both = ((tp + fn) > 0) & ((fp + tn) > 0)
    r = F.try_divide(tp, tp + fn)
    fpr = F.try_divide(fp, fp + tn)
    q = F.try_divide(tp + fn, n)
    prec = F.when(tp + fp > 0, F.try_divide(tp, tp + fp)).otherwise(q)
    roc = F.when(both, (F.lit(1.0) + r - fpr) / 2)
    pr = r * prec + (F.lit(1.0) - r) * (prec + q) / 2
    if pr_starts_at_one:
        pr = pr + r * (F.lit(1.0) - prec) / 2
    pr = F.when(both, pr)
    return _rows(agg, [("roc_area", roc), ("pr_area", pr)], F.col("n"))


def regression_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """MAE, MSE, RMSE and R^2 = 1 - MSE / population variance of the labels."""
    d = F.col(prediction) - F.col(label)
    agg = scored.agg(
        F.avg(F.abs(d)).alias("mae"), F.avg(d * d).alias("mse"),
        F.var_pop(F.col(label)).alias("var"), F.count(F.lit(1)).alias("n"),
    )
    return _rows(agg, [
        ("mae", F.col("mae")), ("mse", F.col("mse")), ("rmse", F.sqrt("mse")),
        ("r2", F.lit(1.0) - F.try_divide(F.col("mse"), F.col("var"))),
    ], F.col("n"))


def squared_error(scored: DataFrame, label: str = "rating", prediction: str = "score") -> DataFrame:
    """Rows 'mse' and 'rmse' with n, the row count."""
    d = F.col(prediction) - F.col(label)
    agg = scored.agg(F.avg(d * d).alias("mse"), F.count(F.lit(1)).alias("n"))
    return _rows(agg, [("mse", F.col("mse")), ("rmse", F.sqrt("mse"))], F.col("n"))


def rating_error(ratings: DataFrame, predictions: DataFrame) -> DataFrame:
    """MSE and RMSE of rating lines against per-pair predictions.

    Predictions are deduplicated to one per (user, item) before the equi-join,
    so a pair rated on m lines contributes m rows, not m squared.
    """
    per_pair = predictions.groupBy("user", "item").agg(F.first("score").alias("score"))
    joined = ratings.join(per_pair, ["user", "item"], "inner")
    return squared_error(joined, "rating", "score")
