"""Connected components of a graph that is held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.workspace import materialize


def connected(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest reachable id) for every id that ``links`` (a, b) joins to a smaller one.

    Links are rewired towards the smallest neighbour, alternately for greater and for smaller
    neighbours, until every component is a star around its smallest id; the number of rounds
    follows the logarithm of the longest path. Minima are combined before the shuffle, and each
    round is a written table.
    """
    stars = materialize(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    state = None
    while True:
        sign = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if sign == state or not sign[0]:
            return stars.select(F.col("a").alias("id"), F.col("b").alias("component"))
        state = sign
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        large = materialize(large, "large")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select("b", "m").where("b != m").union(least)
        stars = materialize(small.toDF("a", "b").distinct(), "small")
