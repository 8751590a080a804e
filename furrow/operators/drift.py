"""How far the distribution of each feature differs between two tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Ranges into which each feature's values are cut, so that no task sorts all of them.
RANGES = 100


def feature_drift(train: DataFrame, query: DataFrame, features: str = "features") -> DataFrame:
    """Means of each feature in both tables and ``gap``, the greatest distance of their distribution functions.

    Both tables have an array of equally many numbers. Values are counted first; running counts are then
    taken within ranges of values and shifted by the totals of the ranges below. Features count from 1.
    """
    def values(rows: DataFrame, here: int) -> DataFrame:
        return rows.select(F.posexplode(features).alias("at", "value"), F.lit(here).alias("t"), F.lit(1 - here).alias("q"))

    counts = values(train, 1).union(values(query, 0)).groupBy("at", "value").agg(F.sum("t").alias("t"), F.sum("q").alias("q"))
    steps = [i / RANGES for i in range(1, RANGES)]
    bounds = counts.groupBy("at").agg(F.percentile_approx("value", steps).alias("bounds"))
    ranged = counts.join(bounds, "at").withColumn("range", F.size(F.filter("bounds", lambda b: b < F.col("value"))))
    within = Window.partitionBy("at", "range").orderBy("value")
    below = Window.partitionBy("at").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy("at")
    totals = ranged.groupBy("at", "range").agg(F.sum("t").alias("in_t"), F.sum("q").alias("in_q")).select(
        "at", "range",
        *[F.coalesce(F.sum(f"in_{s}").over(below), F.lit(0)).alias(f"below_{s}") for s in "tq"],
        *[F.sum(f"in_{s}").over(every).alias(f"n_{s}") for s in "tq"],
    )
    share = {s: (F.sum(s).over(within) + F.col(f"below_{s}")) / F.col(f"n_{s}") for s in "tq"}
    return (
        ranged.join(totals, ["at", "range"])
        .withColumn("gap", F.abs(share["t"] - share["q"]))
        .groupBy("at")
        .agg(
            (F.sum(F.col("value") * F.col("t")) / F.max("n_t")).alias("train_mean"),
            (F.sum(F.col("value") * F.col("q")) / F.max("n_q")).alias("query_mean"),
            F.max("gap").alias("gap"), F.max("n_t").alias("n_train"), F.max("n_q").alias("n_query"),
        )
        .select((F.col("at") + 1).alias("feature"), "train_mean", "query_mean", "gap", "n_train", "n_query")
    )
