"""Principal components as a loadings table (the rows are never projected)."""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import PCA
from pyspark.sql import DataFrame


def pca_loadings(data: DataFrame, k: int, features: str = "features") -> DataFrame:
    """Top k unit eigenvectors of the sample covariance as (feature, component, loading).

    Spark computes the d x d covariance with one distributed aggregation, so the
    cost grows with rows, not with the number of components. Each component's
    sign is fixed so its largest-magnitude loading is positive.
    """
    model = PCA(k=k, inputCol=features, outputCol="_pca").fit(data)
    pc = np.array(model.pc.toArray(), dtype=float, copy=True)
    for j in range(pc.shape[1]):
        col = pc[:, j]
        if col[int(np.argmax(np.abs(col)))] < 0:
            pc[:, j] = -col
    rows = [(i, j, float(pc[i, j])) for i in range(pc.shape[0]) for j in range(pc.shape[1])]
    return data.sparkSession.createDataFrame(rows, "feature int, component int, loading double")


def loadings_lines(loadings: DataFrame) -> DataFrame:
    """d text rows of k comma-separated loadings, in feature order."""
    from pyspark.sql import functions as F

    per_feature = loadings.groupBy("feature").agg(
        F.array_sort(F.collect_list(F.struct("component", "loading"))).alias("l")
    )
    return per_feature.select(
        "feature",
        F.array_join(F.transform("l", lambda e: e["loading"].cast("string")), ",").alias("text"),
    )
