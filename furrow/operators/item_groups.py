"""Groups of items that baskets hold together more often than chance."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.workspace import materialize


def merge_groups(ties: np.ndarray) -> tuple[list[int], float]:
    """Group number of each item, and the modularity, for a symmetric matrix of tie weights.

    Starting from single items, the two groups whose union raises modularity most are merged until none does.
    """
    n = len(ties)
    owner = np.arange(n)
    if not ties.sum():
        return owner.tolist(), 0.0
    share = ties / ties.sum()
    between, total = share.copy(), share.sum(axis=1)
    while True:
        gain = between - np.outer(total, total)
        np.fill_diagonal(gain, 0)
        a, b = sorted(divmod(int(gain.argmax()), n))
        if gain[a, b] <= 1e-12:
            break
        between[a] += between[b]
        between[:, a] += between[:, b]
        between[b] = between[:, b] = 0
        total[a], total[b] = total[a] + total[b], 0
        owner[owner == b] = a
    return owner.tolist(), float(np.trace(between) - (total**2).sum())


def item_groups(baskets: DataFrame, min_percent: int = 1, items: str = "items") -> DataFrame:
    """``item``, ``grp`` (its group's smallest item), ``freq`` and ``modularity`` for items in ``min_percent`` of all baskets.

    Two items are tied by the baskets that hold both, beyond the number expected by chance. Pairs are counted
    by Spark. The items' table of ties goes to the driver: ``min_percent`` bounds it, as at most 100 times
    the mean basket's items can each be in one of a hundred baskets.
    """
    spark = baskets.sparkSession
    held = materialize(baskets.select(F.array_distinct(items).alias("items")), "baskets")
    n = held.count()
    counts = held.select(F.explode("items").alias("item")).groupBy("item").agg(F.count("*").alias("freq"))
    freq = {r["item"]: r["freq"] for r in counts.where(F.col("freq") * 100 >= n * min_percent).collect()}
    names = sorted(freq)
    common = held.select(F.array_sort(F.array_intersect("items", F.array(*map(F.lit, names)).cast("array<string>"))).alias("items"))
    pairs = common.select("items", F.posexplode("items").alias("at", "a")).select("a", F.explode(F.expr("slice(items, at + 2, size(items))")).alias("b"))
    place = {item: i for i, item in enumerate(names)}
    ties = np.zeros((len(names), len(names)))
    for r in pairs.groupBy("a", "b").agg(F.count("*").alias("both")).collect():
        ties[place[r["a"]], place[r["b"]]] = max(r["both"] - freq[r["a"]] * freq[r["b"]] / n, 0)
    owner, modularity = merge_groups(ties + ties.T)
    rows = [(item, names[group], freq[item], modularity) for item, group in zip(names, owner)]
    return spark.createDataFrame(rows, "item string, grp string, freq bigint, modularity double")
