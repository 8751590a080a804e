"""Whitened embeddings against eigenvectors computed in one place."""

import numpy as np
from pyspark.sql import functions as F

from furrow.llm import queries, whitening


def rows(n=400, width=12, seed=5):
    """Made-up correlated vectors, of which one dimension repeats another and one is constant."""
    rng = np.random.default_rng(seed)
    v = (rng.normal(size=(n, width)) @ rng.normal(size=(width, width)) * 0.2 + 3).astype(np.float32)
    v[:, 1], v[:, 2] = v[:, 0], 0.5
    return v


def odd(width=12):
    return [(900, None), (901, []), (902, [float("nan")] * width), (903, [1.0] * (width - 1) + [None]), (904, [float("-inf")] * width), (905, [1.0, 2.0])]


def test_components_are_those_of_the_covariance(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_ENTRIES", 12 * 30)  # small: several blocks of rows
    v = rows()
    table = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)] + [(0, v[0].tolist())] + odd(), "vec_id long, v array<float>")
    table = table.withColumns({"row": F.lit("x"), "index": F.lit(1), "whitened": F.lit(2)})
    got, fitted = whitening.whiten(table, "v", components=20)
    assert got.columns == ["vec_id", "v", "row", "index", "whitened"]
    v = np.concatenate((v, v[:1])).astype(float)
    values, vectors = np.linalg.eigh(np.cov(v.T, bias=True))
    values, vectors = values[::-1][:10], vectors[:, ::-1][:, :10]  # two dimensions are not free
    want = (v - v.mean(0)) @ vectors / np.sqrt(values)
    found = got.collect()
    assert sorted(r.vec_id for r in found) == sorted([0, *range(400)]) and fitted.n == 401
    ours = np.array([r.whitened for r in found])
    assert ours.shape == (401, 10)
    assert np.allclose(np.abs(ours), np.abs(want[[r.vec_id for r in found]]), atol=1e-6)
    assert np.abs(ours.T @ ours / 401 - np.eye(10)).max() < 1e-9 and fitted.identity_error < 1e-9
    assert np.allclose(fitted.eigenvalues, values) and np.isclose(fitted.variance, np.cov(v.T, bias=True).trace())


def test_tables_without_variation(spark):
    schema = "vec_id long, v array<double>"
    for some in ([], odd()[:5], [(1, [1.0, 2.0])] * 3):
        got, fitted = whitening.whiten(spark.createDataFrame(some, schema), "v")
        assert got.columns == ["vec_id", "v", "whitened"] and got.count() == 0 and fitted.identity_error == 0


def test_embedding_query(spark, tmp_path):
    v = rows(n=300, width=40, seed=6)
    some = [(i, x.tolist(), 1) for i, x in enumerate(v)] + [(i, x, 1) for i, x in odd(40)[:5]]
    spark.createDataFrame(some, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = queries.whitened_vectors(spark, str(tmp_path)).toPandas()
    x = np.floor(v.astype(float) * 64).astype(int) + 1_000_000
    apart = 300 * x - x.sum(0)
    e = np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1]
    assert len(got) == 300 * 32 and set(got["component"]) == set(range(1, 33)) and set(got["n"]) == {300}
    assert got.groupby("vec_id")["deviation"].first().tolist() == (apart**2).sum(1).tolist()
    assert np.allclose(got.groupby("component")["explained"].first(), e[:32] / e.sum(), rtol=1e-9)
    w = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.abs(w.T @ w / 300 - np.eye(32)).max() < 1e-6 and got["identity_error"].max() < 1e-6


def test_entries_beyond_64_bits(spark, tmp_path):
    some = [(i, [1e38 * (i % 2), float(i)]) for i in range(5)]
    spark.createDataFrame(some, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = queries.whitened_vectors(spark, str(tmp_path)).collect()
    assert len(got) >= 5 and all(r.deviation is None for r in got)
