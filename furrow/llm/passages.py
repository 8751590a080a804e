"""Removal of passages that the corpus has more than once, wherever they begin.

Texts are parsed at places that their bytes choose (the smallest hash in every stretch), so
equal passages are parsed alike. Of the suffixes that begin at these places, a difference cover
keeps two in three: whatever the two passages' numbering, some place of both is kept. The kept
suffixes' prefixes of at least ``width`` bytes are named, and equal names prove the inside of a
repeat. The remaining suffixes, near the ends of repeats, are then compared with all that share
their place's name.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.llm.batches import pieces, texts
from furrow.llm.minhash import mixed
from furrow.workspace import bucketed, materialize

#: Text hashed at a time; it takes some forty times as much memory, which then fits a core's cache.
SLICE = 1 << 17
#: Of a window of ``width`` bytes, the part that a place's own hash covers.
GRAM_SHARE = 0.64
COVER = (1, 2)  # difference cover of 3

_FACTOR = 0x9E3779B97F4A7C15
_BYTE = np.random.default_rng(20240608).integers(0, 2**64, 256, dtype=np.uint64)


#: The longest list of powers so far, for each factor. A plain dictionary travels with the functions that use it.
_kept: dict[int, np.ndarray] = {}


def _powers(factor: int, n: int) -> np.ndarray:
    """Powers 0 to ``n`` of ``factor``."""
    if len(_kept.get(factor, ())) <= n:
        steps = np.full(max(1 << n.bit_length(), 2 * SLICE), factor, np.uint64)
        _kept[factor] = np.cumprod(np.concatenate((np.ones(1, np.uint64), steps)), dtype=np.uint64)
    return _kept[factor][: n + 1]


def _sliding(best, values: np.ndarray, width: int) -> np.ndarray:
    """``best`` (minimum or maximum) of every ``width`` values in a row."""
    size = 1
    while 2 * size <= width:
        values, size = best(values[:-size], values[size:]), 2 * size
    rest = width - size
    return best(values[:-rest], values[rest:]) if rest else values


class Parse:
    """Hashes, chosen places and names of several texts laid end to end."""

    def __init__(self, bodies: list[bytes], width: int):
        self.width, self.gram = width, max(int(width * GRAM_SHARE), 1)
        data = np.frombuffer(b"".join(bodies), np.uint8)
        lengths = np.array([len(b) for b in bodies], np.int64)
        self.ends = np.cumsum(lengths)
        self.starts = self.ends - lengths
        self.back = _powers(pow(_FACTOR, -1, 2**64), len(data))
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE[data] * _powers(_FACTOR, len(data))[:-1], dtype=np.uint64)))
        reach = width - self.gram + 1
        self.least = np.zeros(0, np.uint64)
        self.places = self.grams = self.owner = np.zeros(0, np.int64)
        if len(data) < width:
            return
        grams = self.hashes(np.arange(len(data) - self.gram + 1), self.gram)
        self.least = _sliding(np.minimum, grams, reach)
        edge = np.zeros(len(data) + 1, np.int32)
        long = lengths >= width
        np.add.at(edge, self.starts[long], 1)
        np.add.at(edge, self.ends[long] - width + 1, -1)
        self.inside = np.cumsum(edge)[: len(self.least)] > 0  # windows within one text
        self.least[~self.inside] = 0
        pad = np.zeros(reach - 1, np.uint64)
        self.places = np.flatnonzero((_sliding(np.maximum, np.concatenate((pad, self.least, pad)), reach) == grams) & (grams != 0))
        self.grams = grams[self.places]
        self.owner = np.searchsorted(self.ends, self.places, side="right")

    def hashes(self, at: np.ndarray, length) -> np.ndarray:
        """Hashes of the bytes from ``at`` on, ``length`` of them."""
        return mixed((self.sums[at + length] - self.sums[at]) * self.back[at])

    def prefixes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Place, length and name of the covered suffixes' prefixes: up to the first place that makes ``width`` bytes."""
        to = np.searchsorted(self.places, self.places + self.width - self.gram)
        end = np.minimum(to, len(self.places) - 1)
        number = np.arange(len(self.places)) - np.searchsorted(self.owner, self.owner)
        use = np.flatnonzero((to < len(self.places)) & (self.owner[end] == self.owner) & np.isin(number % 3, COVER))
        at = self.places[use]
        length = self.places[end[use]] + self.gram - at
        return at, length, mixed(self.hashes(at, length) + length.astype(np.uint64))

    def covered(self, at: np.ndarray, length) -> np.ndarray:
        """Which bytes lie in the stretches from ``at`` on."""
        edge = np.zeros(len(self.sums), np.int32)
        np.add.at(edge, at, 1)
        np.add.at(edge, at + length, -1)
        return np.cumsum(edge)[:-1] > 0

    def windows(self, chosen: list[np.ndarray]) -> np.ndarray:
        """Windows whose own place has a name that is ``chosen`` for their text."""
        found = np.zeros(len(self.least), bool)
        for i, names in enumerate(chosen):
            if len(names):
                part = slice(self.starts[i], max(self.ends[i] - self.width + 1, self.starts[i]))
                found[part] = np.isin(self.least[part], names)
        return np.flatnonzero(found)

    def proven(self, named: list[np.ndarray]) -> np.ndarray:
        """Bytes in prefixes whose names are repeated; ``named`` has each text's repeated names."""
        if not len(self.places):
            return np.zeros(len(self.sums) - 1, bool)
        at, length, names = self.prefixes()
        known = _members(names, np.searchsorted(self.ends, at, side="right"), named)
        return self.covered(at[known], length[known])

    def reach_out(self, at: np.ndarray, named: list[np.ndarray]) -> np.ndarray:
        """Which of the windows ``at`` reach beyond the proven bytes."""
        filled = np.concatenate(([0], np.cumsum(self.proven(named))))
        return filled[at + self.width] - filled[at] < self.width


def _members(names: np.ndarray, owner: np.ndarray, chosen: list[np.ndarray]) -> np.ndarray:
    """Which names are among those chosen for their text; ``owner`` ascends."""
    found = np.zeros(len(names), bool)
    for i, some in enumerate(chosen):
        if len(some):
            a, b = np.searchsorted(owner, (i, i + 1))
            found[a:b] = np.isin(names[a:b], some)
    return found


def _by_text(names: np.ndarray, owner: np.ndarray, n: int) -> list[np.ndarray]:
    """Names of each text, each once, or twice if the text has it more than once."""
    out = []
    for part in np.split(names, np.searchsorted(owner, np.arange(1, n))):
        part = np.sort(part)
        out.append(part[np.concatenate((np.ones(min(len(part), 2), bool), part[2:] != part[:-2]))].view(np.int64))
    return out


def _run(docs: DataFrame, make, schema: str) -> DataFrame:
    """One output batch from ``make(part)`` for each slice of documents (doc, body, ...)."""

    def run(batches):
        for batch in batches:
            for part in pieces(batch, "body", SLICE):
                yield make(part)

    return docs.mapInArrow(run, schema)


def repeated_names(rows: DataFrame, counted: str = "names") -> DataFrame:
    """For rows (doc, names) the ``common`` names of each doc: those that column ``counted`` has twice in the whole table.

    Counts are combined before the shuffle, so frequent names cost little, and Spark splits their join.
    """
    each = rows.select("doc", F.explode("names").alias("name"))
    common = rows.select(F.explode(counted).alias("name")).groupBy("name").agg(F.count("*").alias("n")).where("n > 1").select("name")
    return each.join(common, "name").groupBy("doc").agg(F.array_sort(F.collect_set("name")).alias("common"))


def cut_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 200) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (the bytes left) for every row.

    A byte goes if it lies in any ``width`` bytes that also begin elsewhere, in the same text or
    another; all are judged on the input. Null texts count as empty. Rows with equal id and text are
    repeats of each other. Passages are equal if their 64-bit hashes are.
    """
    bodies = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("body"))
    keyed = bodies.select(F.xxhash64(F.col("doc_id").cast("string"), "body").alias("doc"), "doc_id", "body")

    def name(part):
        parse = Parse(texts(part, "body"), width)
        if len(parse.places):
            at, _, names = parse.prefixes()
            names, owner = np.concatenate((parse.grams, names)), np.concatenate((parse.owner, np.searchsorted(parse.ends, at, side="right")))
            order = np.argsort(owner, kind="stable")
            split = _by_text(names[order], owner[order], part.num_rows)
        else:
            split = [np.zeros(0, np.int64)] * part.num_rows
        return pa.RecordBatch.from_arrays([part.column("doc"), pa.array(split, pa.list_(pa.int64()))], names=["doc", "names"])

    def lists(part, column):
        return [np.array(c or [], np.int64).view(np.uint64) for c in part.column(column).to_pylist()]

    def ends(part):
        parse = Parse(texts(part, "body"), width)
        at = parse.windows(lists(part, "common"))
        at = at[parse.reach_out(at, lists(part, "common"))]
        split = [np.unique(x) for x in np.split(parse.least[at], np.searchsorted(at, parse.ends[:-1]))]
        common = [np.intersect1d(x, y) for x, y in zip(lists(part, "common"), np.split(parse.grams, np.searchsorted(parse.places, parse.ends[:-1])))]
        arrays = [pa.array([x.view(np.int64) for x in some], pa.list_(pa.int64())) for some in (split, common)]
        return pa.RecordBatch.from_arrays([part.column("doc"), *arrays], names=["doc", "open", "names"])

    def compare(part):
        parse = Parse(texts(part, "body"), width)
        at = parse.windows(lists(part, "open"))
        out = parse.reach_out(at, lists(part, "common"))
        names, owner = parse.hashes(at, width), np.searchsorted(parse.ends, at, side="right")
        arrays = [pa.array(_by_text(names[some], owner[some], part.num_rows), pa.list_(pa.int64())) for some in (out, slice(None))]
        return pa.RecordBatch.from_arrays([part.column("doc"), *arrays], names=["doc", "names", "all"])

    def cut(part):
        data = texts(part, "body")
        parse = Parse(data, width)
        at = parse.windows(lists(part, "open"))
        found = _members(parse.hashes(at, width), np.searchsorted(parse.ends, at, side="right"), lists(part, "same"))
        gone = parse.proven(lists(part, "common")) | parse.covered(at[found], width)
        removed, spans, kept = [], [], []
        for body, start, end in zip(data, parse.starts.tolist(), parse.ends.tolist()):
            mask = gone[start:end]
            removed.append(int(mask.sum()))
            spans.append(int((mask & ~np.concatenate(([False], mask[:-1]))).sum()) if len(mask) else 0)
            kept.append(np.frombuffer(body, np.uint8)[~mask].tobytes())
        return pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(map(len, data), pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
        )

    id_type = docs.schema[doc_id].dataType.simpleString()
    # Texts and their repeated names are bucketed once by the text's key; the joins below leave both where they are.
    named = bucketed(repeated_names(_run(keyed.select("doc", "body"), name, "doc bigint, names array<bigint>")), "doc", "repeated")
    keyed = bucketed(keyed, "doc", "texts")
    repeats = keyed.join(named, "doc").select("doc", "body", "common")
    unsure = materialize(_run(repeats, ends, "doc bigint, open array<bigint>, names array<bigint>"), "ends")
    places = unsure.select(F.explode("open").alias("name")).distinct()
    open_ = unsure.select("doc", F.explode("names").alias("name")).join(places, "name").groupBy("doc").agg(F.collect_set("name").alias("open"))
    open_ = materialize(open_, "open")
    tested = keyed.join(named, "doc").join(open_, "doc").select("doc", "body", "common", "open")
    # Windows inside proven bytes are counted, but only the others ask whether they are repeated.
    windows = _run(tested, compare, "doc bigint, names array<bigint>, all array<bigint>")
    same = materialize(repeated_names(windows, "all").withColumnRenamed("common", "same"), "same")
    marked = keyed.join(named, "doc", "left").join(open_, "doc", "left").join(same, "doc", "left")
    result = f"doc_id {id_type}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    none = F.lit(0).cast("bigint")
    whole = marked.where("common is null").select(
        "doc_id", F.octet_length("body").cast("bigint").alias("n_bytes"), none.alias("n_removed"), none.alias("n_spans"), F.col("body").cast("binary").alias("kept")
    )
    return whole.union(_run(marked.where("common is not null").select("doc_id", "body", "common", "open", "same"), cut, result))
