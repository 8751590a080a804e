"""How well a classifier would have done day by day, had it always been trained on everything before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window



def naive_bayes_by_day(rows: DataFrame, width: int, labels: list[float], smoothing: float = 1.0) -> DataFrame:
    """``day``, ``n_train``, ``n_test``, ``accuracy`` and ``baseline`` for rows of (day, label, features).

    Each day's rows are predicted by a multinomial naive Bayes model of all earlier days' rows. No model
    is fitted over again: a day needs only the counts and feature sums of each label so far, which add up from day
    to day. ``baseline`` is the share of the commonest label so far. Both are null on the first day.
    """
    sums = [F.sum(F.get("features", F.lit(j))).alias(f"sum{j}") for j in range(width)]
    per_day = rows.groupBy("day", "label").agg(F.count("*").alias("n"), *sums)
    every = rows.select("day").distinct().select("day", F.explode(F.array(*map(F.lit, labels))).alias("label"))
    earlier = Window.partitionBy("label").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    so_far = (
        every.join(per_day, ["day", "label"], "left")
        .select("day", "label", F.sum("n").over(earlier).alias("n"), F.array(*[F.sum(f"sum{j}").over(earlier) for j in range(width)]).alias("sums"))
        .where("n > 0")
    )
    models = so_far.groupBy("day").agg(F.sum("n").alias("before"), F.array_sort(F.collect_list(F.struct("label", "n", "sums"))).alias("labels"))

    def score(seen: Column) -> Column:
        prior = F.log(seen["n"] + smoothing) - F.log(F.col("before") + F.size("labels") * smoothing)
        spread = F.log(F.aggregate(seen["sums"], F.lit(0.0), lambda a, x: a + x) + width * smoothing)
        evidence = F.zip_with("features", seen["sums"], lambda x, s: x * (F.log(s + smoothing) - spread))
        return F.aggregate(evidence, prior, lambda a, x: a + x)

    best = F.array_max(F.transform("labels", lambda seen: F.struct(score(seen).alias("score"), (-seen["label"]).alias("label"))))
    usual = F.array_max(F.transform("labels", lambda seen: F.struct(seen["n"].alias("n"), (-seen["label"]).alias("label"))))
    share = lambda guess: F.avg((F.col("label") == -guess["label"]).cast("double"))
    return (
        rows.join(models, "day", "left")
        .groupBy("day")
        .agg(F.coalesce(F.max("before"), F.lit(0)).cast("bigint").alias("n_train"), F.count("*").alias("n_test"), share(best).alias("accuracy"), share(usual).alias("baseline"))
    )
