"""k-means and Gaussian mixtures with a stable numbering, exact assignment and cost.

Fitting is ``pyspark.ml``. The fitted centres or components are model-sized
(k rows of width d), so they are brought to the driver, put in a canonical
order, and turned into column expressions: every point is then assigned in
one narrow projection with exact double arithmetic and ties to the lower
number, with no join and no Python per row.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import GaussianMixture, KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.operators.models import SavedModel

SEED = 11


def train_kmeans(data: DataFrame, k: int, max_iter: int = 20, seed: int = SEED,
                 features: str = "features") -> SavedModel:
    model = KMeans(k=k, maxIter=max_iter, seed=seed, featuresCol=features).fit(data)
    return SavedModel("kmeans", model, len(model.clusterCenters()[0]))


def ordered_centers(model) -> list[list[float]]:
    """Centres sorted by first coordinate, then the next: cluster i is the i-th."""
    return sorted([list(map(float, c)) for c in model.clusterCenters()])


def squared_distance(values: Column, center: list[float]) -> Column:
    """sum_j (x_j - c_j)^2 for an array<double> and a literal centre, summed in index order.

    Written with array functions so the plan stays small however wide the
    vectors are (an unrolled sum of 64 terms per centre made code generation
    the dominant cost).
    """
    c = F.array(*[F.lit(float(x)) for x in center])
    diffs = F.zip_with(values, c, lambda x, m: (x - m) * (x - m))
    return F.aggregate(diffs, F.lit(0.0).cast("double"), lambda acc, y: acc + y)


def add_first_minimum(df: DataFrame, scores: list[Column], index: str, best: str | None = None) -> DataFrame:
    """Add ``index``: position of the smallest score (ties to the lowest), and optionally ``best``.

    The scores are computed once into an array column, then reduced in a
    later projection, so each score expression appears once in the plan
    whatever the number of candidates.
    """
    staged = df.withColumn("_scores", F.array(*scores))
    staged = staged.withColumn("_best", F.array_min("_scores"))
    out = staged.withColumn(index, (F.array_position("_scores", F.col("_best")) - 1).cast("int"))
    if best:
        out = out.withColumn(best, F.col("_best"))
    return out.drop("_scores", "_best")


def assign_nearest(df: DataFrame, centers: list[list[float]], values: str = "features",
                   cluster: str = "cluster", distance: str | None = "distance") -> DataFrame:
    """Add the 0-based nearest centre (ties to the lower number) and its squared distance."""
    return add_first_minimum(df, [squared_distance(F.col(values), c) for c in centers], cluster, distance)


def cluster_report(points: DataFrame, centers: list[list[float]], values: str = "features") -> DataFrame:
    """One row per centre: cluster, center, size and the total cost on every row.

    The per-cluster sums are a k-row aggregate, so only k rows reach the driver.
    """
    spark = points.sparkSession
    assigned = assign_nearest(points, centers, values)
    stats = {
        r["cluster"]: (r["size"], r["cost"])
        for r in assigned.groupBy("cluster").agg(
            F.count(F.lit(1)).alias("size"), F.sum("distance").alias("cost")
        ).collect()
    }
    total = float(sum(c for _, c in stats.values()))
    rows = [(i, [float(x) for x in c], int(stats.get(i, (0, 0.0))[0]), total) for i, c in enumerate(centers)]
    return spark.createDataFrame(rows, "cluster int, center array<double>, size bigint, cost double")


def kmeans_cost(points: DataFrame, centers: list[list[float]], values: str = "features") -> DataFrame:
    """One row: the sum of squared distances to the nearest centre, and n."""
    assigned = assign_nearest(points, centers, values, "_cluster", "_distance")
    return assigned.agg(F.sum("_distance").alias("cost"), F.count(F.lit(1)).cast("bigint").alias("n"))


def train_gmm(data: DataFrame, k: int, max_iter: int = 100, tol: float = 0.01, seed: int = SEED,
              features: str = "features") -> SavedModel:
    model = GaussianMixture(k=k, maxIter=max_iter, tol=tol, seed=seed, featuresCol=features).fit(data)
    width = len(model.gaussians[0].mean)
    return SavedModel("gaussian_mixture", model, width)


def ordered_components(model) -> list[tuple[float, np.ndarray, np.ndarray]]:
    """(weight, mean, covariance) sorted by mean first coordinate, then the next."""
    comps = []
    for w, g in zip(model.weights, model.gaussians):
        mean = np.asarray(g.mean.toArray(), dtype=float)
        cov = np.asarray(g.cov.toArray(), dtype=float)
        comps.append((float(w), mean, cov))
    return sorted(comps, key=lambda c: tuple(c[1]))


def _log_density_terms(mean: np.ndarray, cov: np.ndarray) -> tuple[np.ndarray, float]:
    """Pseudo-inverse and log normaliser of a (possibly singular) covariance.

    Eigenvalues below a relative tolerance are treated as zero, so a
    degenerate component still has a finite density on its support.
    """
    vals, vecs = np.linalg.eigh(cov)
    tol = np.finfo(float).eps * max(cov.shape) * max(vals.max(), 0.0)
    keep = vals > tol
    inv = (vecs[:, keep] / vals[keep]) @ vecs[:, keep].T
    log_norm = -0.5 * (keep.sum() * np.log(2 * np.pi) + np.log(vals[keep]).sum())
    return inv, float(log_norm)


def log_weighted_density(values: Column, weight: float, mean: np.ndarray, cov: np.ndarray) -> Column:
    """log(weight) + log N(x; mean, cov) as a column expression."""
    inv, log_norm = _log_density_terms(mean, cov)
    d = len(mean)
    diffs = [F.get(values, j) - F.lit(float(mean[j])) for j in range(d)]
    quad = None
    for i in range(d):
        for j in range(i, d):
            coef = inv[i, j] if i == j else 2.0 * inv[i, j]
            term = F.lit(float(coef)) * diffs[i] * diffs[j]
            quad = term if quad is None else quad + term
    return F.lit(float(np.log(weight) + log_norm)) - F.lit(0.5) * quad


def assign_component(df: DataFrame, components, values: str = "features", out: str = "component") -> DataFrame:
    """Most probable component (largest weight x density; ties to the lower number).

    Compared in log space, so far points whose densities underflow in linear
    space are still assigned to the truly most probable component.
    """
    scores = [-log_weighted_density(F.col(values), w, m, c) for w, m, c in components]
    return add_first_minimum(df, scores, out)


def mixture_report(spark, components) -> DataFrame:
    rows = [
        (i, float(w), [float(x) for x in m], [[float(x) for x in row] for row in c])
        for i, (w, m, c) in enumerate(components)
    ]
    return spark.createDataFrame(
        rows, "component int, weight double, mean array<double>, cov array<array<double>>"
    )
