"""Mixing sources to target weights with a multivariate-hypergeometric splitting tree.

A global shuffle of a weighted mix needs no global sort: the documents of a source lie in
hashed blocks, each source's quota is a number of blocks, and a tree of hypergeometric draws
splits those numbers exactly among the output shards, as a uniform shuffle of all blocks would.
Each shard then takes its own stretch of every source's permuted blocks and shuffles locally.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from furrow.workspace import materialize

#: Words of one part of a shard, some 6 MB of text.
CHUNK = 1 << 20

def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Targets of sources: ``share`` of all sizes by weight, at most ``most`` times a source's size.

    ``sizes`` has one row per source: ``name``, ``source_size``. Sources take ``weights`` in code
    point order, null last, repeating. What a capped source cannot take goes to the others by
    weight. If w is the weight and c the cap, the targets are min(c, level * w), and the level is
    the greatest (total - caps before) / (weights from here on) in order of c / w.
    """
    rank = F.row_number().over(Window.orderBy(F.col("name").asc_nulls_last())) - 1
    table = F.array(*[F.lit(float(w)) for w in weights])
    every = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    earlier = Window.orderBy(F.col("cap") / F.col("weight"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    return (
        sizes.withColumn("rank", rank)
        .withColumn("weight", F.element_at(table, (F.pmod("rank", F.lit(len(weights))) + 1).cast("int")))
        .withColumn("cap", F.col("source_size") * F.lit(float(most)))
        .withColumn("left", F.sum("source_size").over(every) * share - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0)))
        .withColumn("open", F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0)))
        .withColumn("level", F.max(F.col("left") / F.col("open")).over(every))
        .select("name", "source_size", "rank", F.least("cap", F.col("level") * F.col("weight")).alias("target"))
    )


def hypergeometric(total: Column, good: Column, draws: Column, uniform: Column) -> Column:
    """How many of ``draws`` from ``total`` blocks fall on the ``good`` ones, by inverse distribution.

    Weights run up from ten standard deviations below the mean, where the remaining tail is
    under 1e-20, each from the one before.
    """
    mean = draws * good / F.greatest(total, F.lit(1))
    spread = F.sqrt(mean * (total - good) / F.greatest(total, F.lit(1))) * 10 + 2
    low = F.greatest(F.lit(0), draws + good - total, F.floor(mean - spread)).cast("bigint")
    high = F.least(draws, good, F.ceil(mean + spread)).cast("bigint")

    def walk(goal: Column) -> Column:
        start = F.struct(F.lit(1.0).alias("w"), F.lit(0.0).alias("sum"), low.alias("at"))

        def step(acc: Column, k: Column) -> Column:
            reached = acc["sum"] + acc["w"]
            ratio = (good - k) * (draws - k) / ((k + 1.0) * (total - good - draws + k + 1))
            return F.struct(
                F.when(k < high, acc["w"] * ratio).otherwise(0.0).alias("w"),
                reached.alias("sum"),
                F.when(reached < goal, F.least(k + 1, high)).otherwise(acc["at"]).alias("at"),
            )

        return F.aggregate(F.sequence(low, high), start, step)

    return walk(uniform * walk(F.lit(0.0))["sum"])["at"]


def split_tree(counts: DataFrame, shards: int, seed: int) -> DataFrame:
    """Blocks of every source for every shard: ``rank``, ``ends`` (running totals by shard).

    ``counts`` has ``rank`` and ``blocks``, one row per source. A node holds the shards from
    ``first`` on and the blocks of every source still to be split; its left half draws its equal
    part from them and the right half keeps the rest.
    """
    nodes = counts.groupBy().agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "blocks"))), lambda x: x["blocks"]).alias("blocks")
    ).select(F.lit(0).alias("first"), F.lit(shards).alias("n"), "blocks")

    def draw(node_blocks: Column, first: Column, n: Column) -> Column:
        total = F.aggregate(node_blocks, F.lit(0).cast("bigint"), lambda a, b: a + b)
        take = F.floor(total * F.floor(n / 2) / n).cast("bigint")
        start = F.struct(total.alias("total"), take.alias("take"), F.lit(0).alias("i"), F.array().cast("array<bigint>").alias("got"))

        def step(acc: Column, good: Column) -> Column:
            uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), first, n, acc["i"]), 11) + F.lit(0.5)) / F.lit(2.0**53)
            got = hypergeometric(acc["total"], good, acc["take"], uniform)
            return F.aggregate(  # binds the draw, so that it is made once
                F.array(got),
                acc,
                lambda a, x: F.struct(
                    (a["total"] - good).alias("total"),
                    (a["take"] - x).alias("take"),
                    (a["i"] + 1).alias("i"),
                    F.concat(a["got"], F.array(x)).alias("got"),
                ),
            )

        return F.aggregate(node_blocks, start, step)["got"]

    for _ in range((shards - 1).bit_length()):
        halves = nodes.withColumn("got", F.explode(F.array(F.when(F.col("n") > 1, draw(F.col("blocks"), F.col("first"), F.col("n"))))))
        half = F.floor(F.col("n") / 2).cast("int")
        rest = F.zip_with("blocks", "got", lambda a, b: a - b)
        left = F.struct(F.col("first"), half.alias("n"), F.col("got").alias("blocks"))
        right = F.struct((F.col("first") + half).alias("first"), (F.col("n") - half).alias("n"), rest.alias("blocks"))
        whole = F.struct("first", "n", "blocks")
        nodes = halves.select(F.explode(F.when(F.col("n") > 1, F.array(left, right)).otherwise(F.array(whole))).alias("node")).select("node.*")
    running = Window.partitionBy("rank").orderBy("first").rowsBetween(Window.unboundedPreceding, 0)
    return (
        nodes.select("first", F.posexplode("blocks").alias("rank", "n"))
        .select("rank", F.struct("first", F.sum("n").over(running).alias("end")).alias("at"))
        .groupBy("rank")
        .agg(F.transform(F.array_sort(F.collect_list("at")), lambda x: x["end"]).alias("ends"))
    )


def plan_mix(docs: DataFrame, source: Column, size: Column, key: Column, weights: Sequence[float], share: float = 1.5, **options) -> DataFrame:
    """For every row of ``docs`` (as struct ``row``) the copies that the mix takes of it.

    Returns ``row``, ``size``, ``source_size``, ``target``, ``order`` (random, for shuffling within
    a shard) and ``copies``, an array of ``shard`` and ``take``, the words to take from that copy.
    A source's copies add up to its target, rounded: it is passed through whole as often as it fits
    and then once in part, where the last document is taken in part. Rows of null ``key`` are told
    apart by nothing else than size. An empty table gives an empty result. ``options`` are those of ``_plan``.
    """
    return _plan(docs, source, size, key, weights, share, **options)[0]


def _plan(
    docs: DataFrame,
    source: Column,
    size: Column,
    key: Column,
    weights: Sequence[float],
    share: float,
    most: float = 2.0,
    shards: int = 8,
    blocks: int = 256,
    seed: int = 11,
) -> tuple[DataFrame, int]:
    """The planned copies, and the size of all rows together.

    No source is taken more than ``most`` times; its rows lie in ``blocks`` hashed blocks.
    """
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        source.cast("string").alias("name"),
        F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit("")).alias("src"),
        F.coalesce(size, F.lit(0)).cast("bigint").alias("size"),
        F.xxhash64(F.lit(seed), key.cast("string")).alias("order"),
    ).withColumn("block", F.pmod(F.col("order"), F.lit(blocks)).cast("int"))

    sums = materialize(rows.groupBy("name", "src", "block").agg(F.sum("size").alias("words")), "blocks")
    sizes = sums.groupBy("name", "src").agg(F.sum("words").alias("source_size"), F.count("*").alias("n_blocks"))
    quota = F.round("target").cast("bigint")
    targets = (
        source_targets(sizes.select("name", "source_size"), weights, share, most)
        .withColumn("src", F.coalesce(F.concat(F.lit("="), "name"), F.lit("")))
        .withColumn("passes", F.when(F.col("source_size") > 0, F.floor(quota / F.col("source_size"))).otherwise(0))
        .withColumn("part", quota - F.col("passes") * F.col("source_size"))
        .drop("name")
    )
    permuted = Window.partitionBy("src").orderBy(F.xxhash64(F.lit(seed + 1), "src", "block"), "block")
    placed = materialize(
        sums.join(targets, "src")
        .withColumn("turn", F.row_number().over(permuted) - 1)
        .withColumn("start", F.sum("words").over(permuted.rowsBetween(Window.unboundedPreceding, 0)) - F.col("words"))
        .drop("name"),
        "permuted",
    )
    counts = placed.groupBy("rank").agg(
        (F.max("passes") * F.count("*") + F.sum((F.col("start") < F.col("part")).cast("bigint"))).alias("blocks"),
        F.count("*").alias("n_blocks"),
    )
    ends = split_tree(counts, shards, seed).join(counts.select("rank", "n_blocks"), "rank")
    shard_of = F.transform(
        F.sequence(F.lit(0).cast("bigint"), F.col("passes").cast("bigint")),
        lambda p: F.least(F.size(F.filter("ends", lambda e: e <= p * F.col("n_blocks") + F.col("turn"))), F.lit(shards - 1)),
    )
    plan = placed.join(ends, "rank").select("src", "block", "source_size", "target", "passes", "part", "start", shard_of.alias("shards"))

    inside = Window.partitionBy("src", "block").orderBy("order", "size").rowsBetween(Window.unboundedPreceding, 0)
    last = F.least(F.greatest(F.col("part") - F.col("start") - F.col("before"), F.lit(0)), F.col("size"))
    copies = F.transform(
        "shards", lambda s, p: F.struct(s.alias("shard"), F.when(p < F.col("passes"), F.col("size")).otherwise(last).alias("take"))
    )
    planned = (
        rows.withColumn("before", F.sum("size").over(inside) - F.col("size"))
        .join(plan, ["src", "block"])
        .select("row", "size", "source_size", "target", "order", F.filter(copies, lambda c: c["take"] > 0).alias("copies"))
    )
    return planned, sums.agg(F.sum("words")).first()[0] or 0


def mix(
    docs: DataFrame, source: Column, size: Column, key: Column, weights: Sequence[float], share: float = 1.5, chunk: int = CHUNK, **options
) -> DataFrame:
    """The mixed documents themselves, with the columns of ``docs``, in shuffled order within each shard.

    A document comes once for each copy that the mix takes; a copy of which less than half is
    wanted is left out, so that texts stay whole. Documents without words are left out. A shard is
    shuffled in parts of about ``chunk`` words, however many that makes.
    """
    planned, total = _plan(docs, source, size, key, weights, share, **options)
    chunks = 1 + int(total * share) // (chunk * options.get("shards", 8))
    return (
        planned.select("row", "size", "order", F.explode("copies").alias("copy"))
        .where(F.col("copy.take") * 2 >= F.col("size"))
        .withColumn("chunk", F.pmod(F.shiftright("order", 20), F.lit(chunks)))
        .repartition(F.col("copy.shard"), F.col("chunk"))
        .sortWithinPartitions("copy.shard", "chunk", "order")
        .select("row.*")
    )
