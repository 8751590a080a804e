"""Groups of points that lie close together, found without choosing their number, and the outliers between them."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.operators.components import connected
from furrow.operators.ranking import global_rank
from furrow.workspace import materialize

#: Coordinates by which points are dealt into blocks; the others are only compared.
BLOCK_AXES = 3


def _place(value: Column, side: float) -> Column:
    """Number of the stretch of length ``side`` that holds ``value``; all far ends share one."""
    return F.floor(F.greatest(F.least(value / side, F.lit(1e15)), F.lit(-1e15)))


def _beside(a: DataFrame, b: DataFrame, test: Column) -> DataFrame:
    """Pairs of rows (aliases a and b) from the same or neighbouring blocks that pass ``test``."""
    axes = [c for c in a.columns if c.startswith("block")]
    around = [F.struct(*[(F.col(c) + s).alias(c) for c, s in zip(axes, steps)]) for steps in product((-1, 0, 1), repeat=len(axes))]
    spread = a.withColumn("near", F.explode(F.array(*around)))
    meet = [F.col(f"a.near.{c}") == F.col(f"b.{c}") for c in axes]
    for condition in meet:
        test = condition & test
    return spread.alias("a").join(b.alias("b"), test)


def density_groups(points: DataFrame, keys: list[str], width: int, radius: float, min_neighbours: int, values: str = "features") -> DataFrame:
    """``keys``, ``kind`` ('dense', 'edge' or 'outlier') and ``grp`` for every point.

    A point with ``min_neighbours`` points within ``radius``, itself included, is dense. Chains of dense
    neighbours form a group; other points with a dense neighbour join the nearest one's group as
    its edge, and outliers have no group. Groups are numbered from 0 by falling number of dense points, then by
    their first dense point's ``keys``.

    Points are dealt into cells so small that all points of one are neighbours. A cell with enough points
    is therefore dense as it stands, and only points of emptier cells, of which space holds a bounded number, count
    their neighbours. Cells are then joined through one dense point each, and only neighbouring cells that
    this leaves apart have all their dense points compared.
    """
    axes = range(width)
    side = radius / width**0.5
    placed = points.select(
        *keys,
        F.monotonically_increasing_id().alias("id"),
        *[F.get(values, F.lit(i)).alias(f"x{i}") for i in axes],
        F.array(*[_place(F.get(values, F.lit(i)), side) for i in axes]).alias("cell"),
        *[_place(F.get(values, F.lit(i)), radius).alias(f"block{i}") for i in axes[:BLOCK_AXES]],
    )
    placed = materialize(placed, "points")  # written, so that ids stay as they are
    cells = placed.groupBy("cell").agg(F.min("id").alias("cell_id"), F.count("*").alias("held"))
    placed = materialize(placed.join(cells, "cell"), "placed")

    steps = [F.col(f"a.x{i}") - F.col(f"b.x{i}") for i in axes]
    squared = sum((step * step for step in steps), F.lit(0.0))
    close = squared <= radius * radius * (1 + 1e-10)  # decimals at exactly the radius count, however they are rounded

    # Enough neighbours among a sixteenth of all points settle it; only points that lack them are compared with all.
    sparse, some = placed.where(F.col("held") < min_neighbours), placed.where(F.xxhash64("id") % 16 == 0)
    enough = F.col("n") >= min_neighbours
    early = materialize(_beside(sparse, some, close).groupBy("a.id").agg(F.count("*").alias("n")).where(enough).select("id"), "early")
    unsure = sparse.join(early, "id", "left_anti").select(*placed.columns)
    late = _beside(unsure, placed, close).groupBy("a.id").agg(F.count("*").alias("n")).where(enough).select("id")
    found = placed.join(early.union(late), "id", "left_semi").select(*placed.columns)
    dense = materialize(placed.where(F.col("held") >= min_neighbours).union(found), "dense")

    first = dense.groupBy("cell_id").agg(F.min("id").alias("id"))
    heads = dense.join(first.select("id"), "id", "left_semi").select(*dense.columns)
    links = _beside(heads, heads, (F.col("a.cell_id") < F.col("b.cell_id")) & close).select(F.col("a.cell_id").alias("a"), F.col("b.cell_id").alias("b"))
    joined = connected(links)
    whole = heads.join(joined.withColumnRenamed("id", "cell_id"), "cell_id", "left").withColumn("component", F.coalesce("component", "cell_id"))
    # A gap of more than one cell along an axis keeps points at least that many sides, less one, apart.
    gaps = [F.greatest(F.abs(F.col("a.cell")[i] - F.col("b.cell")[i]) - 1, F.lit(0)).cast("double") for i in axes]
    apart = sum((gap * gap for gap in gaps), F.lit(0.0))
    # Cells may begin up to a block further away than their first points do, so they are dealt by their own corner.
    corner = whole.select("cell_id", "cell", "component", *[_place(F.col("cell")[i] * side, radius + side).alias(f"block{i}") for i in axes[:BLOCK_AXES]])
    open_ = _beside(corner, corner, (F.col("a.component") < F.col("b.component")) & (apart <= width + 1e-6))
    open_ = materialize(open_.select(F.col("a.cell_id").alias("low"), F.col("b.cell_id").alias("high")), "open")
    rest = (
        open_.join(dense.alias("a"), F.col("low") == F.col("a.cell_id"))
        .join(dense.alias("b"), (F.col("high") == F.col("b.cell_id")) & close)
        .select(F.col("low").alias("a"), F.col("high").alias("b"))
    )
    joined = connected(rest.union(joined.select("component", "id")))

    grouped = dense.join(joined.withColumnRenamed("id", "cell_id"), "cell_id", "left").withColumn("component", F.coalesce("component", "cell_id"))
    grouped = materialize(grouped, "grouped")
    sizes = grouped.groupBy("component").agg(F.count("*").alias("size"), F.min(F.struct(*keys)).alias("first"))
    numbers = global_rank(sizes, [F.col("size").desc(), F.col("first")], "number").select("component", (F.col("number") - 1).cast("int").alias("grp"))

    others = placed.join(dense.select("id"), "id", "left_anti").select(*placed.columns)
    edges = _beside(others, grouped, close).groupBy("a.id").agg(F.min_by("b.component", F.struct(squared, "b.id")).alias("component"))
    kinds = grouped.select("id", "component", F.lit("dense").alias("kind")).union(edges.select("id", "component", F.lit("edge")))
    return (
        placed.join(kinds, "id", "left")
        .join(numbers, "component", "left")
        .select(*keys, F.coalesce("kind", F.lit("outlier")).alias("kind"), "grp")
    )
