"""Document quality from text statistics, by histogram gradient-boosted trees.

The trees are fitted to a bounded sample of labelled documents and kept as flat arrays, so that
scoring walks all rows of a batch down a tree at once.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from furrow.llm.batches import hashed_sample, keep_rows, texts, with_results

UPPER = bytes(range(65, 91))
DIGITS = bytes(range(48, 58))
LETTERS = UPPER + bytes(range(97, 123)) + bytes(range(128, 256))
USUAL = b" .,\n"


def statistics(data: bytes | None) -> list[float]:
    """Twelve statistics of one text; null counts as empty.

    Words and lines, then shares: mean word length, distinct words, distinct word pairs, repeats of
    the word before, distinct lines, capitals, digits, letters, marks other than . and , and the commonest mark kinds.
    """
    data = data or b""
    n = max(len(data), 1)
    found, lines = data.split(), data.split(b"\n")
    m = max(len(found), 1)
    marks = data.translate(None, LETTERS + DIGITS + USUAL)
    pairs = max(len(found) - 1, 1)
    return [
        float(np.log1p(len(found))),
        float(np.log1p(len(lines))),
        sum(map(len, found)) / m,
        len(set(found)) / m,
        len(set(zip(found, found[1:]))) / pairs,
        sum(map(eq, found, found[1:])) / pairs,
        len(set(lines)) / len(lines),
        1 - len(data.translate(None, UPPER)) / n,
        1 - len(data.translate(None, DIGITS)) / n,
        1 - len(data.translate(None, LETTERS)) / n,
        len(marks) / n,
        len(set(marks)) / m,
    ]


@dataclass
class Trees:
    """Complete binary trees of one depth: ``feature`` and ``limit`` by node, ``value`` by leaf."""

    base: float
    feature: np.ndarray
    limit: np.ndarray
    value: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        rows, total = np.arange(len(x)), np.full(len(x), self.base)
        inner = self.feature.shape[1]
        for feature, limit, value in zip(self.feature, self.limit, self.value):
            node = np.zeros(len(x), np.int64)
            while inner and node[:1].size and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > limit[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, bins: int = 64, rate: float = 0.15, ridge: float = 1.0) -> Trees:
    """Boosts log-loss trees on binned features; without rows of both classes the score is constant."""
    share = min(max(float(y.mean()) if len(y) else 0.5, 1e-3), 1 - 1e-3)
    model = Trees(float(np.log(share / (1 - share))), *(np.zeros((0, n)) for n in (2**depth - 1, 2**depth - 1, 2**depth)))
    if len(np.unique(y)) < 2:
        return model
    edges = [np.unique(np.quantile(f, np.linspace(0, 1, bins + 1)[1:-1])) for f in x.T]
    binned = np.stack([np.searchsorted(e, f) for e, f in zip(edges, x.T)], axis=1)
    made, total = [], np.full(len(y), model.base)
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, weight = y - p, p * (1 - p)
        feature, limit, node = np.zeros(2**depth - 1, np.int64), np.full(2**depth - 1, np.inf), np.zeros(len(y), np.int64)
        for level in range(depth):
            first, n = 2**level - 1, 2**level
            best = np.full(n, 1e-9)
            for f, cuts in enumerate(edges):
                at = (node - first) * bins + binned[:, f]
                g, h = (np.bincount(at, v, n * bins).reshape(n, bins).cumsum(1) for v in (slope, weight))
                whole = g[:, -1:] ** 2 / (h[:, -1:] + ridge)
                gain = g**2 / (h + ridge) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + ridge) - whole
                gain = gain[:, : len(cuts)]
                if len(cuts):
                    top = gain.argmax(1)
                    better = gain[np.arange(n), top] > best
                    best = np.where(better, gain[np.arange(n), top], best)
                    feature[first : first + n][better] = f
                    limit[first : first + n][better] = cuts[top[better]]
            node = 2 * node + 1 + (x[np.arange(len(x)), feature[node]] > limit[node])
        leaf = node - (2**depth - 1)
        value = rate * np.bincount(leaf, slope, 2**depth) / (np.bincount(leaf, weight, 2**depth) + ridge)
        total += value[leaf]
        made.append((feature, limit, value))
    return Trees(model.base, *(np.stack(a) for a in zip(*made)))


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", doc_id: str = "doc_id", text: str = "text", sample: int = 20_000) -> Trees:
    """Fits the trees to about ``sample`` labelled documents, chosen by a hash of their ids.

    The sampled labels, a few hundred kilobytes, are broadcast to find their documents, and only
    the statistics of those reach the driver. Null labels and ids are left out.
    """
    known = labels.select(F.col(doc_id).alias("id"), F.col(label).cast("double").alias("label")).dropna()
    chosen = hashed_sample(known, "id", sample)
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("body")).join(F.broadcast(chosen), "id")

    def prepare():
        return lambda batch: [[statistics(t) for t in texts(batch, "body")]]

    got = with_results(rows, "body", prepare, [T.StructField("x", T.ArrayType(T.DoubleType()))]).select("id", "label", "x").toArrow().sort_by("id")
    x = np.array(got["x"].to_pylist(), dtype=float).reshape(got.num_rows, 12)
    return fit_trees(x, got["label"].to_numpy())


def _scores(trees: Trees, batch: pa.RecordBatch, text: str) -> np.ndarray:
    return trees.score(np.array([statistics(t) for t in texts(batch, text)]))


def score_documents(docs: DataFrame, trees: Trees, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability of label 1; null and empty texts get one too."""

    def prepare():
        return lambda batch: [_scores(trees, batch, text).tolist()]

    return with_results(docs, text, prepare, [T.StructField("score", T.DoubleType())])


def keep_good(docs: DataFrame, trees: Trees, text: str = "text", least: float = 0.5) -> DataFrame:
    """The documents scored ``least`` or more, unchanged."""

    def prepare():
        return lambda batch: (_scores(trees, batch, text) >= least).tolist()

    return keep_rows(docs, text, prepare)
