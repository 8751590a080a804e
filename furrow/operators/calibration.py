"""Probabilities that match how often predictions come true."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.operators.models import SavedModel

#: Digits to which raw probabilities are rounded; a million different values at most are calibrated on.
DIGITS = 6


def raw_probabilities(saved: SavedModel, rows: DataFrame, features: str = "features") -> DataFrame:
    """``rows`` with ``raw``, the model's probability of each of its labels in their order."""
    model = saved.model.copy()
    model.setFeaturesCol(features).setProbabilityCol("_probability").setPredictionCol("").setRawPredictionCol("")
    raw = F.transform(vector_to_array("_probability"), lambda p: F.round(p, DIGITS))
    return model.transform(rows).withColumn("raw", raw).drop("_probability")


def fit(saved: SavedModel, held_out: DataFrame) -> list[IsotonicRegressionModel]:
    """For each label, the rising function from raw probability to how often the label was right in (label, raw).

    Rows are counted by raw value first, so that the fit sees a bounded number of them. Empty without rows.
    """
    found = []
    for i, label in enumerate(saved.labels):
        counted = held_out.groupBy(F.get("raw", F.lit(i)).alias("value")).agg(F.avg((F.col("label") == label).cast("double")).alias("right"), F.count("*").cast("double").alias("n"))
        if counted.isEmpty():
            return []
        found.append(IsotonicRegression(featuresCol="value", labelCol="right", weightCol="n", predictionCol="calibrated").fit(counted))
    return found


def calibrate(saved: SavedModel, calibration: list[IsotonicRegressionModel], rows: DataFrame, keys: list[str]) -> DataFrame:
    """``keys``, ``label``, ``raw`` and ``probability`` for each row and label; a row's probabilities add up to 1, or are null."""
    for i, model in enumerate(calibration):
        rows = model.setFeaturesCol(f"_raw{i}").setPredictionCol(f"_calibrated{i}").transform(rows.withColumn(f"_raw{i}", F.get("raw", F.lit(i))))
    each = [F.col(f"_calibrated{i}") if calibration else F.lit(None).cast("double") for i in range(len(saved.labels))]
    total = sum(each, F.lit(0.0))
    listed = [
        F.struct(F.lit(float(label)).alias("label"), F.get("raw", F.lit(i)).alias("raw"), F.when(total > 0, value / total).alias("probability"))
        for i, (label, value) in enumerate(zip(saved.labels, each))
    ]
    return rows.select(*keys, F.explode(F.array(*listed)).alias("each")).select(*keys, "each.*")
