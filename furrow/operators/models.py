"""Saved models: a Spark ML model directory plus a one-row metadata table.

Layout of a saved model at ``path``::

    path/meta/    Parquet, one row: kind, num_features, labels, created_at
    path/model/   the pyspark.ml model as written by ``model.save``

Loading checks the kind against what the caller can score and returns the
feature width, so a scoring job reads sparse input with the model's width.
Models saved for an input are indexed under a store root, so a later job can
find the latest model fitted on the same input.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.ml.classification import (
    LinearSVCModel,
    LogisticRegressionModel,
    NaiveBayesModel,
    RandomForestClassificationModel,
)
from pyspark.ml.clustering import GaussianMixtureModel, KMeansModel
from pyspark.ml.recommendation import ALSModel
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from furrow.workspace import input_key, models_root, reraise_unless_missing

MODEL_CLASSES = {
    "logistic": LogisticRegressionModel,
    "svm": LinearSVCModel,
    "naive_bayes": NaiveBayesModel,
    "forest_classifier": RandomForestClassificationModel,
    "forest_regressor": RandomForestRegressionModel,
    "kmeans": KMeansModel,
    "gaussian_mixture": GaussianMixtureModel,
    "als": ALSModel,
}

CLASSIFIERS = ("logistic", "svm", "naive_bayes", "forest_classifier")

# Part of the store key: bump when the fixed training settings change, so a
# model fitted under older settings is not picked up as the latest one.
STORE_VERSION = "2"


@dataclass
class SavedModel:
    kind: str
    model: object
    num_features: int
    labels: list[float] = field(default_factory=list)
    path: str = ""


def save_model(spark: SparkSession, saved: SavedModel, path: str) -> str:
    """Write the model and its metadata under ``path`` (which must not exist)."""
    saved.model.save(path + "/model")
    meta = spark.createDataFrame(
        [(saved.kind, int(saved.num_features), [float(x) for x in saved.labels], time.time())],
        "kind string, num_features int, labels array<double>, created_at double",
    )
    meta.coalesce(1).write.mode("errorifexists").parquet(path + "/meta")
    saved.path = path
    return path


def load_model(spark: SparkSession, path: str, kinds: tuple[str, ...] | None = None) -> SavedModel:
    """Load a saved model, checking that its kind is one of ``kinds``."""
    meta = spark.read.parquet(path + "/meta").first()
    kind = meta["kind"]
    if kind not in MODEL_CLASSES:
        raise ValueError(f"unknown model kind {kind!r} at {path}")
    if kinds is not None and kind not in kinds:
        raise ValueError(f"model at {path} is a {kind} model; expected one of {kinds}")
    model = MODEL_CLASSES[kind].load(path + "/model")
    width = int(meta["num_features"])
    if hasattr(model, "numFeatures") and kind not in ("als",):
        if int(model.numFeatures) != width:
            raise ValueError(f"model at {path} has {model.numFeatures} features, metadata says {width}")
    return SavedModel(kind, model, width, list(meta["labels"] or []), path)


class ModelStore:
    """Models saved per (kind, input and its state): each save is a new version; the latest wins."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or models_root(spark)

    def _dir(self, kind: str, inputs: tuple[str, ...]) -> str:
        return f"{self.root}/{kind}/{input_key(STORE_VERSION, *inputs, *map(self._state, inputs))}"

    def _state(self, path: str) -> str:
        """Files, sizes and times of an input table, so that a model of older contents is not found."""
        file = F.col("_metadata")
        state = F.xxhash64(file["file_path"], file["file_size"], file["file_modification_time"]).alias("state")
        files = self.spark.read.parquet(path).select(state).distinct()
        return str(files.agg(F.sum(F.col("state").cast("decimal(38,0)"))).first()[0])

    def save(self, saved: SavedModel, inputs: tuple[str, ...]) -> str:
        base = self._dir(saved.kind, inputs)
        stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
        path = f"{base}/v-{stamp}-{uuid.uuid4().hex[:8]}"
        save_model(self.spark, saved, path)
        # the index row is appended only after the model is fully written
        self.spark.createDataFrame([(path, time.time())], "path string, saved_at double") \
            .coalesce(1).write.mode("append").parquet(base + "/_index")
        return path

    def latest(self, kind: str, inputs: tuple[str, ...]) -> str | None:
        base = self._dir(kind, inputs)
        try:
            idx = self.spark.read.parquet(base + "/_index")
        except AnalysisException as error:  # no model saved yet for this input
            reraise_unless_missing(error)
            return None
        row = idx.orderBy(F.col("saved_at").desc()).first()
        return None if row is None else row["path"]
