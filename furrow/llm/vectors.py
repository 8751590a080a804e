"""Near-duplicate embeddings by spherical-cap filters.

Filter directions are random product codes: the vector, once rotated, falls into two halves,
and a direction is a pair of half codes. A vector passes every filter whose direction it agrees
with strongly enough; these are listed from the two halves' scores without trying all pairs.
Several rotations have a code each, so that close vectors hardly ever miss each other in all.
Vectors that pass a common filter are compared exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from furrow.operators.components import connected
from furrow.workspace import materialize

#: Rows of one filter that are compared with as many others at a time.
BLOCK = 1000
#: Scores of vectors against half codes that are held at a time.
SCORES = 1 << 22
KEYS = ("label", "width", "filter", "left", "right")


def settings(rows: int) -> tuple[int, float]:
    """How many codes a half needs, and how many caps a vector should lie in, for ``rows`` vectors that may be compared.

    From 50,000 rows on there are more and smaller caps as rows are added, so that a vector meets only a few more
    others in them. Close vectors are less often in the same small cap, so each lies in more of them.
    Filters are numbered in 32 bits, which suffices for a billion rows; beyond that, they fill up.
    """
    growth = min(max(rows / 50_000, 1), 30_000)
    return round(64 * growth**0.53), 13 * growth**0.19


class ProductCode:
    """For each rotation, ``codes`` directions in either half; a filter is one of each.

    All caps are ``level`` standard deviations out, so that a vector lies in ``caps`` of them on average.
    """

    def __init__(self, width: int, rotations: int = 8, codes: int = 64, caps: float = 13, seed: int = 11):
        random = np.random.default_rng(seed)
        self.codes, self.half = codes, max(width // 2, 1)
        self.turns = []
        for _ in range(rotations):
            turn = np.linalg.qr(random.normal(size=(width, width)))[0]
            halves = [random.normal(size=(codes, n)) for n in (self.half, width - self.half)]
            self.turns.append((turn, *(c / np.maximum(np.linalg.norm(c, axis=1, keepdims=True), 1e-300) * np.sqrt(width / 2) for c in halves)))
        units = random.normal(size=(64, width))
        self.level = self._level(units / np.linalg.norm(units, axis=1, keepdims=True), caps)

    def _level(self, units: np.ndarray, caps: float) -> float:
        """How far out caps lie of which ``units`` are in ``caps`` on average, by bisection."""
        turn, first, second = self.turns[0]
        turned = units @ turn
        one, two = turned[:, : self.half] @ first.T, np.sort(turned[:, self.half :] @ second.T, axis=1)
        low, high = -20.0, 20.0
        for _ in range(30):
            level = (low + high) / 2
            inside = sum(two.shape[1] - np.searchsorted(b, level - a) for a, b in zip(one, two)).sum() / len(units)
            low, high = (level, high) if inside * len(self.turns) > caps else (low, level)
        return low

    def decode(self, units: np.ndarray) -> list[np.ndarray]:
        """Numbers of all filters that each unit vector passes, ascending; in every rotation at least its best one."""
        height = max(SCORES // self.codes, 1)
        return [filters for start in range(0, len(units), height) for filters in self._decode(units[start : start + height])]

    def _decode(self, units: np.ndarray) -> list[np.ndarray]:
        rows, found = [], []
        for number, (turn, first, second) in enumerate(self.turns):
            turned = units @ turn
            one, two = turned[:, : self.half] @ first.T, turned[:, self.half :] @ second.T
            row, i = np.nonzero(one + two.max(axis=1, keepdims=True) >= self.level)
            at, j = np.nonzero(one[row, i][:, None] + two[row] >= self.level)
            rows += [row[at], np.arange(len(units))]
            found += [(number * self.codes + i[at]) * self.codes + j, (number * self.codes + one.argmax(axis=1)) * self.codes + two.argmax(axis=1)]
        total = len(self.turns) * self.codes**2
        both = np.unique(np.concatenate(rows) * total + np.concatenate(found))
        return np.split((both % total).astype(np.int32), np.searchsorted(both // total, np.arange(1, len(units))))


def unit_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which rows have a direction, and these at length 1; zero rows and rows with non-finite parts have none."""
    top = np.abs(vectors).max(axis=1, initial=0)
    usable = np.isfinite(top) & (top > 0)
    scaled = vectors[usable] / top[usable, None]
    return usable, scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _parts(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """All components of a column of vectors in double precision, nulls as NaN, and where each vector begins and the last ends."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values, np.concatenate(([0], np.cumsum(pc.list_value_length(column).to_numpy())))


def _with_filters(rows: DataFrame, rotations: int, codes: int, caps: float) -> DataFrame:
    """``rows`` with ``passed``, the filters of each vector; vectors without a direction go."""

    def run(batches):
        made: dict[int, ProductCode] = {}
        for batch in batches:
            values, starts = _parts(batch.column("embedding"))
            widths = np.diff(starts)
            passed = [None] * batch.num_rows
            for width in set(widths.tolist()) - {0}:
                at = np.flatnonzero(widths == width)
                usable, units = unit_vectors(values[starts[at][:, None] + np.arange(width)])
                if usable.any():
                    if width not in made:
                        made[width] = ProductCode(width, rotations, codes, caps)
                    for i, filters in zip(at[usable].tolist(), made[width].decode(units)):
                        passed[i] = filters
            full = pa.RecordBatch.from_arrays([*batch.columns, pa.array(passed, pa.list_(pa.int32()))], names=[*batch.schema.names, "passed"])
            yield full.filter(pc.is_valid(full.column("passed")))

    return rows.mapInArrow(run, T.StructType([*rows.schema.fields, T.StructField("passed", T.ArrayType(T.IntegerType()))]))


def _whole_groups(batches):
    """(rows, bounds of the groups in them): sorted batches cut anew so that no group of equal ``KEYS`` is divided."""
    rest = None
    for batch in batches:
        if rest is not None:
            batch = pa.Table.from_batches([rest, batch]).combine_chunks().to_batches()[0]
        new = np.zeros(max(batch.num_rows - 1, 0), bool)
        for key in KEYS:
            column = batch.column(key)
            new |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
        bounds = np.concatenate(([0], np.flatnonzero(new) + 1))
        if bounds[-1]:
            yield batch.slice(0, bounds[-1]), bounds
        rest = batch.slice(bounds[-1])
    if rest is not None and rest.num_rows:
        yield rest, np.array([0, rest.num_rows])


def _met_before(passed: list[list[int]], here: int) -> np.ndarray:
    """Which pairs of rows share a filter with a smaller number than ``here``."""
    earlier = {f: i for i, f in enumerate({f for filters in passed for f in filters if f < here})}
    member = np.zeros((len(passed), len(earlier)), np.float32)
    for i, filters in enumerate(passed):
        member[i, [earlier[f] for f in filters if f < here]] = 1
    return member @ member.T > 0


def _smallest_joined(ids: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """For each row, the smallest id that links within these rows lead to."""
    root = ids
    while True:
        lower = np.minimum(root, np.where(linked, root, np.iinfo(np.int64).max).min(axis=1))
        if (lower == root).all():
            return root
        root = lower


def _compare(rows: DataFrame, least: float) -> DataFrame:
    """For vectors of each filter and pair of blocks: how many they are linked with, and the smallest id they are joined to.

    A pair that meets in several filters is counted in the first of them.
    """

    def run(batches):
        for batch, bounds in _whole_groups(batches):
            values, starts = _parts(batch.column("embedding"))
            ids, copies, side, left, right, here = (batch.column(c).to_numpy() for c in ("id", "copies", "side", "left", "right", "filter"))
            found = []
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                if b - a < 2:
                    continue
                _, units = unit_vectors(values[starts[a] : starts[b]].reshape(b - a, -1))
                linked = units @ units.T >= least
                np.fill_diagonal(linked, False)
                if left[a] != right[a]:
                    linked &= side[a:b, None] != side[a:b]
                if linked.any():
                    root = _smallest_joined(ids[a:b], linked)
                    linked &= ~_met_before(batch.column("passed").slice(a, b - a).to_pylist(), here[a])
                    links = linked @ copies[a:b]
                    some = (links > 0) | (root != ids[a:b])
                    found.append((ids[a:b][some], links[some], root[some]))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x), pa.int64()) for x in zip(*found)], names=["id", "links", "root"])

    return rows.mapInArrow(run, "id bigint, links bigint, root bigint")


def similar_vectors(
    vectors: DataFrame, least: float = 0.93, rotations: int = 8, codes: int | None = None, caps: float | None = None, block: int = BLOCK
) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of (vec_id, embedding, label).

    Vectors of equal, non-null label and cosine ``least`` or more are linked. Null, zero and
    non-finite vectors stand alone. Equal vectors are compared once and counted by their number. A filter
    that many vectors pass is cut into blocks of ``block`` rows, and every pair of blocks is a piece of
    work by itself; pieces return counts and one row per vector, never pairs. Unless given, ``codes`` and
    ``caps`` follow the size of the largest label (see ``settings``).
    """
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # few bytes but much work: not to be merged
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("id"), "embedding", "label")
    classes = rows.where("label is not null and embedding is not null").groupBy("label", "embedding").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    if codes is None or caps is None:
        largest = rows.where("label is not null").groupBy("label").count().agg(F.max("count")).first()[0] or 0
        codes, caps = settings(largest)
    passed = materialize(_with_filters(classes.repartition(tasks), rotations, codes, caps), "passed")
    each = passed.withColumn("width", F.size("embedding")).withColumn("filter", F.explode("passed"))
    sizes = passed.select("label", F.size("embedding").alias("width"), F.explode("passed").alias("filter"))
    sizes = sizes.groupBy("label", "width", "filter").agg(F.count("*").alias("n")).where("n > 1")
    others = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda k: F.struct(F.least("side", k).alias("left"), F.greatest("side", k).alias("right")),
    )
    work = (
        each.join(sizes, ["label", "width", "filter"])
        .withColumn("blocks", F.ceil(F.col("n") / block).cast("int"))
        .withColumn("side", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
        .withColumn("pair", F.explode(others))
        .select("label", "width", "filter", "pair.left", "pair.right", "side", "id", "copies", "embedding", "passed")
        .repartition(tasks, *KEYS)
        .sortWithinPartitions(*KEYS)
    )
    found = materialize(_compare(work, least), "found")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    joined = connected(found.where("root != id").select(F.col("id").alias("a"), F.col("root").alias("b")))
    totals = (
        passed.select("label", "embedding", "id", "copies")
        .join(links, "id", "left")
        .join(joined, "id", "left")
        .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component"))
    )
    return (
        rows.join(totals, ["label", "embedding"], "left")
        .select(F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), F.coalesce("component", "id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
    )
