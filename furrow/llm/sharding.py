"""Rendezvous sharding: each record picks its shard by itself, from its key and the shards' weights.

Every (key, shard) pair gets a pseudo-random score and the highest score wins, so a new
shard takes over only the records that it now wins and moves none between the old ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Parts that a shard is numbered in, so that no task orders a whole shard.
PARTS = 1024


def rendezvous(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0-based) that wins ``key``; a shard's share follows its weight.

    ``key`` is hashed as a string, so integer widths do not matter. Null is a key like any other.
    """
    table = F.array(*[F.lit(float(w)) for w in weights])

    def score(weight: Column, shard: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key.cast("string"), shard), 11) + F.lit(0.5)) / F.lit(2.0**53)
        return F.struct((-weight / F.log(uniform)).alias("score"), (-shard).alias("shard"))

    return (-F.array_max(F.transform(table, score))["shard"]).cast("int")


def _contents(docs: DataFrame) -> Column:
    """A hash of all columns that can be hashed."""
    return F.xxhash64(*[F.col(f"`{f.name}`") for f in docs.schema if "map<" not in f.dataType.simpleString()])


def assign_shards(docs: DataFrame, key: Column, weights: Sequence[float]) -> DataFrame:
    """``docs`` with ``shard`` and ``slot``, a gapless number from 0 within the shard.

    Columns of those names are replaced. Rows are ordered by ``key`` within 1,024 hashed parts of
    a shard; the part counts (at most 1,024 for each shard) are broadcast as offsets. Rows with
    equal keys, null included, share a shard and get slots of their own; those without a key are dealt to
    the parts by their contents.
    """
    text_key = key.cast("string")
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("shard", "slot")]).alias("row"),
        rendezvous(key, weights).alias("shard"),
        F.pmod(F.xxhash64(text_key, F.when(text_key.isNull(), _contents(docs)), F.lit("part")), F.lit(PARTS)).cast("int").alias("part"),
        text_key.alias("key"),
    )
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("shard", "part").agg(F.count("*").alias("n")).select(
        "shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")
    )
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("key"))
    return (
        rows.withColumn("place", place)
        .join(F.broadcast(offsets), ["shard", "part"])
        .select("row.*", "shard", (F.col("offset") + F.col("place") - 1).alias("slot"))
    )


def number_copies(docs: DataFrame, key: str, copy: str = "copy") -> DataFrame:
    """``docs`` with ``copy``, which numbers rows of equal ``key`` from 1; a column of that name is replaced.

    With the number as part of the sharding key, copies of a document do not lie side by side. Rows without a
    key are copies if all their columns agree.
    """
    alike = Window.partitionBy(F.col(key), F.when(F.col(key).isNull(), _contents(docs))).orderBy(F.lit(0))
    return docs.withColumn(copy, F.row_number().over(alike))
