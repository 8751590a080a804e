"""Near-duplicate documents by tensored MinHash tables, confirmed on full shingle sets.

A document gets a few small collections of minhashes, and every pair of collections is the key of
one table, so 28 collections serve 378 tables. Candidates that meet in a table are compared on
all their shingles.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from furrow.llm.batches import pieces, texts
from furrow.operators.components import connected
from furrow.workspace import materialize

#: Lower-cases A-Z; blanks, and characters 9 to 13, part words.
LOWER = bytes(c + 32 if 65 <= c <= 90 else 32 if 9 <= c <= 13 else c for c in range(256))
#: Text handled at a time; its hashes take some fifty times as much memory.
SLICE = 2 << 20

COLLECTIONS = 28
ROWS = 4

_random = np.random.default_rng(20240607)
_BYTE = _random.integers(0, 2**64, 256, dtype=np.uint64)
_POWER = np.cumprod(np.full(4096, 0x9E3779B97F4A7C15, dtype=np.uint64), dtype=np.uint64)
_PLACE = _random.integers(0, 2**64, 64, dtype=np.uint64) | np.uint64(1)
_MIN = _random.integers(0, 2**64, COLLECTIONS * ROWS, dtype=np.uint64) | np.uint64(1)
#: Further minhashes of which one bit each is kept, to tell beforehand which pairs are worth comparing.
BITS = 1024
_BIT = _random.integers(0, 2**64, BITS, dtype=np.uint64) | np.uint64(1)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def shingle_sets(bodies: list[bytes | None], width: int = 5) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's runs of ``width`` words; a shorter text is one run."""
    data = b" ".join([b"", *(b or b"" for b in bodies), b""]).translate(LOWER)
    codes = np.frombuffer(data, np.uint8)
    solid = np.flatnonzero(codes != 32)
    if not len(solid):
        return [np.zeros(0, np.uint64)] * len(bodies)
    first = np.flatnonzero(np.diff(solid, prepend=-2) > 1)
    lengths = np.diff(first, append=len(solid))
    within = np.arange(len(solid)) - np.repeat(first, lengths)
    terms = _BYTE[codes[solid]] * (_POWER[within & 4095] + (within >> 12).astype(np.uint64))
    word = mixed(np.add.reduceat(terms, first) + lengths.astype(np.uint64))
    starts = 1 + np.cumsum([0, *(len(b or b"") + 1 for b in bodies)])
    at = np.searchsorted(solid[first], starts)
    runs = np.zeros(max(len(word) - width + 1, 0), np.uint64)
    for j in range(width):
        runs += word[j : j + len(runs)] * _PLACE[j]
    runs = mixed(runs)
    sets = []
    for start, end in zip(at[:-1].tolist(), at[1:].tolist()):
        n = end - start
        if 0 < n < width:
            sets.append(mixed(np.array([(word[start:end] * _PLACE[:n]).sum() + np.uint64(n)], np.uint64)))
        else:
            sets.append(np.unique(runs[start : max(end - width + 1, start)]))
    return sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One 64-bit value for each set and collection, from ``ROWS`` minhashes; sets are not empty."""
    values, first = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
    out = np.zeros((len(sets), COLLECTIONS), np.uint64)
    for k, factor in enumerate(_MIN):
        out[:, k // ROWS] = mixed(out[:, k // ROWS] + np.minimum.reduceat(values * factor, first))
    return out


def bit_signatures(sets: list[np.ndarray]) -> np.ndarray:
    """``BITS`` bits for each set, as 64-bit words: one bit of as many minhashes; sets are not empty."""
    values, first = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
    bits = np.empty((len(sets), BITS), bool)
    for k, factor in enumerate(_BIT):
        bits[:, k] = mixed(np.minimum.reduceat(values * factor, first)) & np.uint64(1)
    return np.packbits(bits, axis=1).view(np.int64)


def most_unlike_bits(percent: int) -> int:
    """Differing bits that sets with an overlap of ``percent`` exceed once in 30,000 pairs (four standard deviations)."""
    unlike = (1 - percent / 100) / 2
    return int(BITS * unlike + 4 * (BITS * unlike * (1 - unlike)) ** 0.5)


def _sketch(docs: DataFrame) -> DataFrame:
    """``id``, ``n`` (shingles), ``print`` (hashes of the whole set) and ``sig`` for documents (id, body)."""

    def run(batches):
        for batch in batches:
            for part in pieces(batch, "body", SLICE):
                sets = shingle_sets(texts(part, "body"))
                sig = [None] * len(sets)
                full = [i for i, s in enumerate(sets) if len(s)]
                if full:
                    for i, row in zip(full, signatures([sets[i] for i in full]).view(np.int64).tolist()):
                        sig[i] = row
                prints = [[int(s.sum().view(np.int64)), int(mixed(s).sum().view(np.int64))] if len(s) else None for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(map(len, sets), pa.int64()), pa.array(prints, pa.list_(pa.int64())), pa.array(sig, pa.list_(pa.int64()))],
                    names=["id", "n", "print", "sig"],
                )

    return docs.mapInArrow(run, "id bigint, n bigint, print array<bigint>, sig array<bigint>")


def _bits(sets: DataFrame) -> DataFrame:
    """``id`` and ``bits``, the bit signature, for sets (id, shingles)."""

    def run(batches):
        for batch in batches:
            for part in pieces(batch, "shingles", SLICE):
                values = part.column("shingles").flatten().to_numpy().view(np.uint64)
                ends = np.cumsum(pc.list_value_length(part.column("shingles")).to_numpy())
                bits = bit_signatures(np.split(values, ends[:-1])).tolist()
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(bits, pa.list_(pa.int64()))], names=["id", "bits"])

    return sets.mapInArrow(run, "id bigint, bits array<bigint>")


def _full_sets(docs: DataFrame) -> DataFrame:
    def run(batches):
        for batch in batches:
            for part in pieces(batch, "body", SLICE):
                sets = [s.view(np.int64) for s in shingle_sets(texts(part, "body"))]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(sets, pa.list_(pa.int64()))], names=["id", "shingles"])

    return docs.mapInArrow(run, "id bigint, shingles array<bigint>")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose full sets overlap by ``percent`` or more, as a written table."""
    shared = F.size(F.array_intersect("x", "y"))
    return materialize(
        pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a")
        .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b")
        .where(shared * 100 >= (F.size("x") + F.size("y") - shared) * percent)
        .select("a", "b"),
        "links",
    )


def _undecided(tables: DataFrame, joined: DataFrame | None) -> DataFrame:
    """Rows of ``tables`` with their component, in keys that still hold more than one."""
    placed = tables.withColumn("component", F.col("id"))
    if joined is not None:
        placed = tables.join(joined, "id", "left").withColumn("component", F.coalesce("component", "id"))
    split = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("key")
    return materialize(placed.join(split, "key"), "undecided")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 75) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    Documents whose sets of five-word shingles overlap by ``percent`` or more are linked; a component's
    id is its smallest document id, and that document is kept. Texts without words (null, empty)
    have no shingles and stand alone, as do rows without an id, whose component is null and which are kept.

    Equal sets count as one document. Three times, each document is compared with one centre of
    the tables it is in, if that belongs to another component; this joins groups of copies at the
    cost of a comparison or so each. Of what a table still holds from different components, pairs are then
    compared in full, so groups of copies do not multiply out. Only pairs whose bit signatures put
    them far below ``percent`` are spared that; it costs one in 30,000 of the links that just reach it.
    """
    source = docs.select(F.col(doc_id).cast("bigint").alias("id"), F.col(text).alias("body"))
    sketches = materialize(_sketch(source), "sketches")
    classes = materialize(
        sketches.where("n > 0 and id is not null").groupBy("n", "print", "sig").agg(F.min("id").alias("id")), "classes"
    )
    single = classes.select("id", "n", F.posexplode("sig").alias("part", "value"))
    shared = single.groupBy("part", "value").agg(F.count("*").alias("m")).where("m > 1").drop("m")
    parts = single.join(shared, ["part", "value"]).groupBy("id", "n").agg(F.array_sort(F.collect_list(F.struct("part", "value"))).alias("parts"))
    parts = parts.withColumn("parts", F.transform("parts", lambda x: F.xxhash64(x)))
    parts = materialize(parts.where(F.size("parts") > 1), "parts")
    keys = F.flatten(F.transform("parts", lambda x, i: F.transform(F.slice("parts", i + 2, F.size("parts")), lambda y: F.xxhash64(x, y))))
    tables = parts.select("id", "n", F.explode(keys).alias("key"))

    tables = _undecided(tables, None).drop("component")
    # The ids grow with the corpus, so their documents are found by a shuffle at every size.
    sets = materialize(_full_sets(source.join(tables.select("id").distinct().hint("merge"), "id")), "sets")

    joined = None
    for order in (F.col("id"), -F.col("id"), F.xxhash64("id")):
        open_tables = _undecided(tables, joined)
        first = F.min(F.struct(order.alias("order"), F.col("id").alias("a"), F.col("component").alias("other")))
        centres = open_tables.groupBy("key").agg(first.alias("centre"))
        pairs = (
            open_tables.join(centres, "key")
            .where("component != centre.other")
            .groupBy(F.col("id").alias("b"))
            .agg(F.min("centre").alias("centre"))
            .select("centre.a", "b")
        )
        found = _confirmed(pairs, sets, percent)
        # Earlier components go in as stars, which need fewer rounds than their links.
        joined = connected(found if joined is None else found.union(joined.select("component", "id")))

    open_tables = _undecided(tables, joined)
    bits = materialize(_bits(sets.join(open_tables.select("id").distinct().hint("merge"), "id")), "bits")
    open_tables = open_tables.join(parts.select("id", "parts"), "id").join(bits, "id")
    a, b = open_tables.alias("a"), open_tables.alias("b")
    common = F.array_intersect("a.parts", "b.parts")
    unlike = sum((F.bit_count(F.get("a.bits", F.lit(i)).bitwiseXOR(F.get("b.bits", F.lit(i)))) for i in range(BITS // 64)), F.lit(0))
    rest = a.join(
        b,
        (F.col("a.key") == F.col("b.key"))
        & (F.col("a.component") < F.col("b.component"))
        & (F.least("a.n", "b.n") * 100 >= F.greatest("a.n", "b.n") * percent)
        & (unlike <= most_unlike_bits(percent))
        & (F.xxhash64(common[0], common[1]) == F.col("a.key")),  # the first table that both are in
    ).select(F.col("a.id").alias("a"), F.col("b.id").alias("b"))
    joined = connected(_confirmed(rest, sets, percent).union(joined.select("component", "id")))

    own = classes.join(joined, "id", "left").select("n", "print", F.coalesce("component", "id").alias("component"))
    return (
        sketches.select("id", "n", "print")
        .join(own, ["n", "print"], "left")
        .select(
            F.col("id").alias("doc_id"),
            F.col("n").alias("n_shingles"),
            F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def keep_one(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 75) -> DataFrame:
    """The documents of ``docs`` without near-duplicates: one of each group stays, with all its columns.

    Of rows that repeat both id and text one stays. Texts without words and rows without an id all stay.
    """
    dropped = near_duplicates(docs, doc_id, text, percent).where("not kept").select(F.col("doc_id").alias("dropped")).distinct()
    kept = docs.join(dropped, docs[doc_id] == dropped["dropped"], "left_anti")
    again = docs.groupBy(F.col(f"`{doc_id}`").alias("again")).count().where("count > 1 and again is not null").select("again")
    again = materialize(again, "repeated-ids")
    if again.isEmpty():
        return kept
    once = kept.join(again, kept[doc_id] == again["again"], "left_anti")
    return once.union(kept.join(again, kept[doc_id] == again["again"], "left_semi").dropDuplicates([doc_id, text]))
