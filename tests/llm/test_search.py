"""Ranked lexical search against scores computed document by document."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from furrow.llm import queries, search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(docs, items, top=10):
    """Every item's best documents as (item, rank, doc, score)."""
    counted = [(i, Counter(split(t))) for i, t in docs]
    counted = [(i, c) for i, c in counted if c]
    n_docs, n_words = len(counted), sum(c.total() for _, c in counted)
    having = Counter(w for _, c in counted for w in c)
    asked = {}
    for name, text in items:
        asked.setdefault(name, set()).update(split(text))
    for name, words in asked.items():
        scores = []
        for i, c in counted:
            m = 10 + 90 * c.total() * n_docs // n_words
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * having[w] + 1))) * (1_000_000_000 * c[w] // (1000 * c[w] + 8 * m)) for w in words if c[w]
            )
            scores.append((-score, i is None, i))
        for rank, (score, _, i) in enumerate(sorted(s for s in scores if s[0])[:top], 1):
            yield name, rank, i, -score


def tables():
    """Made-up texts in which a few words are very frequent, with copies and odd rows."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)] + ["É", "10"]
    weights = [1 / (1 + i) for i in range(len(words))]
    docs = [(i, " ".join(rng.choices(words, weights, k=rng.randint(1, 150))).title()) for i in range(700)]
    docs += [(1000 + i, t) for i, t in docs[:30]] + [(2000, None), (2001, ""), (2002, " - "), (None, "w1 w399 w398"), (2003, "w5 " * 30_000)]
    items = [(i, ", ".join(rng.choices(words, k=rng.randint(1, 40)))) for i in range(30)] + [(3, "w399"), (40, None), (None, "w398 w1"), (41, "unheard")]
    return docs, items


@pytest.mark.parametrize("limits", [{}, {"QUERY_BYTES": 700, "SEGMENT": 4000, "WINDOW": 64}])
def test_best_documents_of_each_query(spark, monkeypatch, limits):
    for name, value in limits.items():  # small: several groups of queries, segments and windows
        monkeypatch.setattr(search, name, value)
    docs, items = tables()
    table = spark.createDataFrame([(i, t, 1, 2) for i, t in docs], "doc_id long, text string, n int, terms int")
    got = search.search(table, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, ranked(docs, items)))


def test_skipping_leaves_out_no_leader():
    rng = np.random.default_rng(4)
    for size in (5, 3000, 9000):
        lists = [np.flatnonzero(rng.random(size) < share) for share in (0.9, 0.5, 0.2, 0.01, 0.003, 0.001)]
        document, term = np.concatenate(lists), np.repeat(np.arange(6), list(map(len, lists)))
        score = rng.integers(1, 50, len(document)) * np.array([1, 2, 5, 90, 95, 99])[term]
        total = np.bincount(document, score, size).astype(int)
        want = [d for d in np.lexsort((np.arange(size), -total)) if total[d]][:10]
        documents, scores = search.Segment(document, term, score, size).best([0, 1, 2, 3, 4, 5, 77], 10)
        assert documents.tolist() == want and scores.tolist() == total[want].tolist()


def test_empty_tables(spark, tmp_path):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert search.search(docs, items).count() == 0
    assert search.search(items.toDF("doc_id", "text"), items.limit(0)).count() == 0


def test_benchmark_query(spark, tmp_path):
    docs, items = tables()
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = queries.best_documents(spark, str(tmp_path))
    assert got.columns == ["item_id", "rank", "doc_id", "score"] and [t for _, t in got.dtypes] == ["bigint", "int", "bigint", "bigint"]
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, ranked(docs, items)))
