"""Supervised models with furrow's fixed settings, and their predictions.

Training is ``pyspark.ml``. Prediction keeps furrow's semantics where
``pyspark.ml`` differs:

* naive Bayes predicts the original label value, not Spark's class index;
* forest classifiers take a hard majority vote of the trees (ties to the
  lowest class), not the average of tree probabilities.

All predictions are JVM-side ``transform`` calls and column expressions.
"""

from __future__ import annotations

from pyspark.ml.classification import LinearSVC, LogisticRegression, NaiveBayes, RandomForestClassifier
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.operators.models import SavedModel

SEED = 11


def train_logistic(train: DataFrame, num_classes: int = 2, max_iter: int = 100, tol: float = 1e-4) -> SavedModel:
    """Logistic regression by L-BFGS without intercept or penalty (binomial for two classes).

    At most 100 iterations with convergence tolerance 1e-4 (the classic L-BFGS
    settings for this model).
    """
    family = "binomial" if num_classes <= 2 else "multinomial"
    model = LogisticRegression(
        family=family, fitIntercept=False, regParam=0.0, elasticNetParam=0.0, maxIter=max_iter, tol=tol,
        threshold=0.5,
    ).fit(train)
    return SavedModel("logistic", model, model.numFeatures)


def train_svm(train: DataFrame, max_iter: int = 100, reg_param: float = 0.01) -> SavedModel:
    """Linear SVM: hinge loss plus reg_param/2 * |w|^2, no intercept, no standardisation."""
    model = LinearSVC(
        maxIter=max_iter, regParam=reg_param, fitIntercept=False, standardization=False, threshold=0.0
    ).fit(train)
    return SavedModel("svm", model, model.numFeatures)


def train_naive_bayes(train: DataFrame, smoothing: float = 1.0, labels: list[float] | None = None) -> SavedModel:
    """Multinomial naive Bayes; keeps the sorted label values to map predictions back.

    Priors are (n_c + s) / (n + K s) and likelihoods (sum_cj + s) / (sum_c + d s)
    over the K labels present in ``train`` (pass ``labels`` when already known).
    """
    if labels is None:
        labels = [r["label"] for r in train.select("label").distinct().collect()]
    labels = sorted(labels)
    model = NaiveBayes(modelType="multinomial", smoothing=smoothing).fit(train)
    return SavedModel("naive_bayes", model, model.numFeatures, labels)


def train_forest_classifier(train: DataFrame, num_trees: int = 17, max_depth: int = 8,
                            max_bins: int = 100, seed: int = SEED) -> SavedModel:
    model = RandomForestClassifier(
        numTrees=num_trees, impurity="gini", maxDepth=max_depth, maxBins=max_bins,
        featureSubsetStrategy="sqrt", seed=seed,
    ).fit(train)
    return SavedModel("forest_classifier", model, model.numFeatures)


def train_forest_regressor(train: DataFrame, num_trees: int = 10, max_depth: int = 6,
                           max_bins: int = 100, seed: int = SEED) -> SavedModel:
    model = RandomForestRegressor(
        numTrees=num_trees, impurity="variance", maxDepth=max_depth, maxBins=max_bins,
        featureSubsetStrategy="onethird", seed=seed,
    ).fit(train)
    return SavedModel("forest_regressor", model, model.numFeatures)


def _plain_transform(model, df: DataFrame, out: str, features: str = "features") -> DataFrame:
    m = model.copy()
    m.setFeaturesCol(features)
    m.setPredictionCol(out)
    for setter in ("setRawPredictionCol", "setProbabilityCol"):
        if hasattr(m, setter):
            getattr(m, setter)("")
    return m.transform(df)


def hard_vote(votes: list[Column], num_classes: int) -> Column:
    """The class most votes name, ties to the lowest class, as a double."""
    scale = num_classes + 1
    keyed = []
    for k in range(num_classes):
        count = sum((F.when(v == F.lit(float(k)), 1).otherwise(0) for v in votes), F.lit(0))
        keyed.append(count * F.lit(scale) + F.lit(num_classes - 1 - k))
    best = F.greatest(*keyed) if len(keyed) > 1 else keyed[0]
    return (F.lit(num_classes - 1) - F.pmod(best, F.lit(scale))).cast("double")


def predict(saved: SavedModel, df: DataFrame, out: str = "prediction", features: str = "features") -> DataFrame:
    """Add ``out`` to ``df`` (which has a ``features`` vector column) with furrow's semantics."""
    kind, model = saved.kind, saved.model
    if kind == "naive_bayes":
        scored = _plain_transform(model, df, "_index", features)
        labels = F.array(*[F.lit(float(x)) for x in saved.labels])
        return scored.withColumn(out, F.element_at(labels, F.col("_index").cast("int") + 1)).drop("_index")
    if kind == "forest_classifier":
        scored = df
        names = []
        for i, tree in enumerate(model.trees):
            name = f"_tree{i}"
            scored = _plain_transform(tree, scored, name, features)
            names.append(name)
        vote = hard_vote([F.col(n) for n in names], int(model.numClasses))
        return scored.withColumn(out, vote).drop(*names)
    if kind in ("logistic", "svm", "forest_regressor"):
        return _plain_transform(model, df, out, features)
    raise ValueError(f"cannot predict with a {kind} model here")
