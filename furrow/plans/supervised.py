"""Train, save, reload and evaluate supervised models; score lines with saved models.

A build job parses its landing table (quarantining bad lines), splits it 80/20
by a keyed hash, fits on the train part, saves the model, reloads it and
reports metrics from the reloaded model's predictions on the test part.
A scoring job loads the latest model saved for the training input (building
it first when there is none), checks its kind and width, parses the lines to
score with that width, and writes '<vector>--<prediction>' text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.functions.text import is_test_row
from furrow.functions.vectors import dense_vector, sparse_vector
from furrow.operators import calibration as C
from furrow.operators import metrics as M
from furrow.operators import supervised as S
from furrow.operators import drift
from furrow.operators.backtest import naive_bayes_by_day
from furrow.operators.models import CLASSIFIERS, ModelStore, SavedModel, load_model
from furrow.plans.ingest import CLASS_WIDTH, VALUE_WIDTH, kept_lines
from furrow.sinks.text import dense_prediction_lines, sparse_prediction_lines, write_text
from furrow.sources import lines as L
from furrow.sources.tables import read_table, table_path
from furrow.workspace import materialize, new_run_dir

NUM_CLASSES = 4


def labeled_dense(spark: SparkSession, data_dir: str, table: str, width: int, run: str) -> DataFrame:
    """Valid labelled dense rows with a ``features`` vector and a ``test`` flag."""
    parsed = L.write_parsed(L.parse_labeled_dense(kept_lines(spark, data_dir, table), width), run + "/parsed")
    return parsed.typed.select(
        "file_name", "line_no", "label", dense_vector(F.col("features")).alias("features"),
        is_test_row(F.col("file_name"), F.col("line_no")).alias("test"),
    )


def labeled_sparse(spark: SparkSession, data_dir: str, table: str, run: str,
                   labels: list[float] | None = (0.0, 1.0)) -> DataFrame:
    """Valid labelled LibSVM rows; the width is the largest index over valid rows."""
    parsed = L.write_parsed(
        L.parse_labeled_libsvm(kept_lines(spark, data_dir, table), None if labels is None else list(labels)),
        run + "/parsed",
    )
    top = parsed.typed.agg(F.max(F.array_max("indices")).alias("m")).first()["m"]
    size = 0 if top is None else int(top) + 1
    return parsed.typed.select(
        "file_name", "line_no", "label",
        sparse_vector(F.lit(size), F.col("indices"), F.col("values")).alias("features"),
        is_test_row(F.col("file_name"), F.col("line_no")).alias("test"),
    )


def fit_and_report(
    spark: SparkSession,
    data: DataFrame,
    trainer: Callable[[DataFrame], SavedModel],
    report: Callable[[DataFrame], DataFrame],
    inputs: tuple[str, ...],
) -> tuple[DataFrame, SavedModel]:
    """Fit on train rows, save, reload, and report metrics on test rows.

    Returns metric rows (metric, value, n_train, n_test) and the reloaded model.
    """
    train = data.where(~F.col("test"))
    test = data.where(F.col("test"))
    n_train = train.count()
    saved = trainer(train)
    store = ModelStore(spark)
    path = store.save(saved, inputs)
    reloaded = load_model(spark, path, (saved.kind,))
    rows = report(S.predict(reloaded, test))
    return (
        rows.select("metric", "value", F.lit(n_train).cast("bigint").alias("n_train"),
                    F.col("n").cast("bigint").alias("n_test")),
        reloaded,
    )


def class_labels(train: DataFrame) -> list[float]:
    """The class labels that occur; a classifier has few of them."""
    return [r["label"] for r in train.select("label").distinct().collect()]


def _class_inputs(data_dir: str) -> tuple[str, ...]:
    return (table_path(data_dir, "class_lines"),)


def _binary_inputs(data_dir: str) -> tuple[str, ...]:
    return (table_path(data_dir, "binary_lines"),)


def _value_inputs(data_dir: str) -> tuple[str, ...]:
    return (table_path(data_dir, "value_lines"),)


def build_logistic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial logistic regression on class_lines; holdout precision and recall."""
    run = new_run_dir(spark, "build_logistic_model")
    data = labeled_dense(spark, data_dir, "class_lines", CLASS_WIDTH, run)
    rows, _ = fit_and_report(spark, data, lambda d: S.train_logistic(d, NUM_CLASSES),
                             M.multiclass_metrics, _class_inputs(data_dir))
    return rows


def build_logistic_binary_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary logistic regression on LibSVM binary_lines; holdout ROC and PR areas."""
    run = new_run_dir(spark, "build_logistic_binary_model")
    data = labeled_sparse(spark, data_dir, "binary_lines", run)
    rows, _ = fit_and_report(spark, data, lambda d: S.train_logistic(d, 2), M.binary_metrics,
                             _binary_inputs(data_dir))
    return rows


def build_svm_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear SVM on LibSVM binary_lines; holdout ROC and PR areas."""
    run = new_run_dir(spark, "build_svm_model")
    data = labeled_sparse(spark, data_dir, "binary_lines", run)
    rows, _ = fit_and_report(spark, data, lambda d: S.train_svm(d), M.binary_metrics,
                             _binary_inputs(data_dir))
    return rows


def build_naive_bayes_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial naive Bayes (smoothing 1) on class_lines; holdout precision and recall."""
    run = new_run_dir(spark, "build_naive_bayes_model")
    data = labeled_dense(spark, data_dir, "class_lines", CLASS_WIDTH, run)
    rows, _ = fit_and_report(spark, data, lambda d: S.train_naive_bayes(d, labels=class_labels(d)),
                             M.multiclass_metrics, _class_inputs(data_dir))
    return rows


def build_forest_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """17-tree forest on class_lines; holdout precision and recall by hard vote."""
    run = new_run_dir(spark, "build_forest_classifier")
    data = labeled_dense(spark, data_dir, "class_lines", CLASS_WIDTH, run)
    rows, _ = fit_and_report(spark, data, lambda d: S.train_forest_classifier(d), M.multiclass_metrics,
                             _class_inputs(data_dir))
    return rows


def build_forest_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """10-tree forest regressor on value_lines; holdout MAE, MSE, RMSE and R^2."""
    run = new_run_dir(spark, "build_forest_regressor")
    data = labeled_dense(spark, data_dir, "value_lines", VALUE_WIDTH, run)
    rows, _ = fit_and_report(spark, data, lambda d: S.train_forest_regressor(d), M.regression_metrics,
                             _value_inputs(data_dir))
    return rows


BUILDERS = {
    ("logistic", "class_lines"): build_logistic_model,
    ("naive_bayes", "class_lines"): build_naive_bayes_model,
    ("forest_classifier", "class_lines"): build_forest_classifier,
    ("forest_regressor", "value_lines"): build_forest_regressor,
    ("svm", "binary_lines"): build_svm_model,
    ("logistic", "binary_lines"): build_logistic_binary_model,
}


def saved_model(spark: SparkSession, data_dir: str, kind: str, table: str) -> SavedModel:
    """The latest model of ``kind`` fitted on ``table``; fitted and saved first if missing."""
    inputs = (table_path(data_dir, table),)
    store = ModelStore(spark)
    path = store.latest(kind, inputs)
    if path is None:
        BUILDERS[(kind, table)](spark, data_dir)
        path = store.latest(kind, inputs)
    return load_model(spark, path, (kind,))


def score_dense_lines(spark: SparkSession, saved: SavedModel, lines: DataFrame, run: str) -> DataFrame:
    """Parse unlabelled dense lines at the model's width, predict, write text; return predictions."""
    parsed = L.write_parsed(L.parse_dense(lines, saved.num_features), run + "/parsed")
    rows = parsed.typed.withColumn("vec", dense_vector(F.col("features")))
    scored = S.predict(saved, rows, features="vec").drop("vec")
    scored.select("file_name", "line_no", "features", "prediction").write.parquet(run + "/scored")
    out = spark.read.parquet(run + "/scored")
    write_text(dense_prediction_lines(out), run + "/text")
    return out.select("file_name", "line_no", "prediction")


def score_sparse_lines(spark: SparkSession, saved: SavedModel, lines: DataFrame, run: str) -> DataFrame:
    """Parse sparse lines at the model's width, predict, write text; return predictions."""
    parsed = L.write_parsed(L.parse_sparse(lines, saved.num_features), run + "/parsed")
    rows = parsed.typed.withColumn("vec", sparse_vector(F.col("size"), F.col("indices"), F.col("values")))
    scored = S.predict(saved, rows, features="vec").drop("vec")
    scored.select("file_name", "line_no", "size", "indices", "values", "prediction").write.parquet(run + "/scored")
    out = spark.read.parquet(run + "/scored")
    write_text(sparse_prediction_lines(out), run + "/text")
    return out.select("file_name", "line_no", "prediction")


def score_logistic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a class for every valid query_lines line with the saved logistic model."""
    saved = saved_model(spark, data_dir, "logistic", "class_lines")
    run = new_run_dir(spark, "score_logistic_model")
    return score_dense_lines(spark, saved, kept_lines(spark, data_dir, "query_lines"), run)


def score_naive_bayes_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the label value of every valid query_lines line with the saved naive Bayes model."""
    saved = saved_model(spark, data_dir, "naive_bayes", "class_lines")
    run = new_run_dir(spark, "score_naive_bayes_model")
    return score_dense_lines(spark, saved, kept_lines(spark, data_dir, "query_lines"), run)


def score_forest_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard-vote class of every valid query_lines line with the saved forest."""
    saved = saved_model(spark, data_dir, "forest_classifier", "class_lines")
    run = new_run_dir(spark, "score_forest_classifier")
    return score_dense_lines(spark, saved, kept_lines(spark, data_dir, "query_lines"), run)


def export_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """'<vector>--<prediction>' text of the naive Bayes predictions for query_lines."""
    saved = saved_model(spark, data_dir, "naive_bayes", "class_lines")
    run = new_run_dir(spark, "export_predictions")
    score_dense_lines(spark, saved, kept_lines(spark, data_dir, "query_lines"), run)
    return dense_prediction_lines(spark.read.parquet(run + "/scored"))


def score_svm_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 prediction for every valid sparse_query_lines line at the saved SVM's width."""
    saved = saved_model(spark, data_dir, "svm", "binary_lines")
    run = new_run_dir(spark, "score_svm_model")
    return score_sparse_lines(spark, saved, kept_lines(spark, data_dir, "sparse_query_lines"), run)


def score_forest_regressor_rows(spark: SparkSession, data_dir: str, features: DataFrame) -> DataFrame:
    """Predict values for rows of (file_name, line_no, features array) with the saved forest regressor."""
    saved = saved_model(spark, data_dir, "forest_regressor", "value_lines")
    run = new_run_dir(spark, "score_forest_regressor")
    rows = features.select("file_name", "line_no", "features", dense_vector(F.col("features")).alias("vec"))
    scored = S.predict(saved, rows, features="vec").drop("vec")
    scored.select("file_name", "line_no", "features", "prediction").write.parquet(run + "/scored")
    out = spark.read.parquet(run + "/scored")
    write_text(dense_prediction_lines(out), run + "/text")
    return out.select("file_name", "line_no", "prediction")


def evaluate_saved_classifier(spark: SparkSession, data_dir: str, model_path: str | None = None,
                              kind: str = "naive_bayes") -> DataFrame:
    """Precision and recall of a saved classifier on the test part of class_lines.

    ``model_path`` may point at any saved logistic, naive Bayes or forest model;
    without it the latest ``kind`` model fitted on class_lines is used.
    """
    if model_path is None:
        saved = saved_model(spark, data_dir, kind, "class_lines")
    else:
        saved = load_model(spark, model_path, tuple(k for k in CLASSIFIERS if k != "svm"))
    parsed = L.parse_labeled_dense(kept_lines(spark, data_dir, "class_lines"), saved.num_features)
    valid, _ = L.split_valid(parsed)
    test = valid.where(is_test_row(F.col("file_name"), F.col("line_no"))).select(
        "label", dense_vector(F.col("features")).alias("features")
    )
    rows = M.multiclass_metrics(S.predict(saved, test))
    return rows.select("metric", "value", F.col("n").alias("n_test"))


#: What ``score_saved_model`` scores when no model is named: kind, training table, unlabelled table.
SCORED_TABLES = (
    ("naive_bayes", "class_lines", "query_lines"),
    ("svm", "binary_lines", "sparse_query_lines"),
    ("kmeans", "point_lines", "point_lines"),
)


def score_saved_model(spark: SparkSession, data_dir: str, model_path: str | None = None,
                      table: str | None = None) -> DataFrame:
    """Score unlabelled lines with stored models of any family.

    The model's kind decides the reader: sparse lines at the model's width for an SVM, dense lines
    for the other classifiers and for k-means and mixtures. With ``model_path`` that model scores
    ``table``; without, each unlabelled table is scored with the latest model for it.
    Returns file_name, line_no, kind and prediction (a double).
    """
    if model_path is not None:
        saved = load_model(spark, model_path)
        default = {"svm": "sparse_query_lines", "kmeans": "point_lines", "gaussian_mixture": "point_lines"}
        return _score_table(spark, data_dir, saved, table or default.get(saved.kind, "query_lines"))
    parts = []
    for kind, trained_on, unlabelled in SCORED_TABLES:
        parts.append(_score_table(spark, data_dir, _stored(spark, data_dir, kind, trained_on), unlabelled))
    return parts[0].union(parts[1]).union(parts[2])


def _stored(spark: SparkSession, data_dir: str, kind: str, table: str) -> SavedModel:
    from furrow.plans import clustering

    return clustering.saved_clustering(spark, data_dir, kind) if kind == "kmeans" else saved_model(spark, data_dir, kind, table)


def _score_table(spark: SparkSession, data_dir: str, saved: SavedModel, table: str) -> DataFrame:
    from furrow.plans import clustering

    run = new_run_dir(spark, "score_saved_model")
    lines = kept_lines(spark, data_dir, table)
    if saved.kind == "svm":
        out = score_sparse_lines(spark, saved, lines, run)
    elif saved.kind in ("kmeans", "gaussian_mixture"):
        out = clustering.score_points(spark, saved, lines, run)
        out = out.select("file_name", "line_no", F.col(out.columns[-1]).cast("double").alias("prediction"))
    elif saved.kind == "als":
        raise ValueError("rating models score (user, item) pairs; use predict_ratings")
    else:
        out = score_dense_lines(spark, saved, lines, run)
    return out.select("file_name", "line_no", F.lit(saved.kind).alias("kind"), F.col("prediction").cast("double").alias("prediction"))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feature's means and distribution gap between the labelled lines and the lines to score."""
    train, _ = L.split_valid(L.parse_labeled_dense(kept_lines(spark, data_dir, "class_lines"), CLASS_WIDTH))
    query, _ = L.split_valid(L.parse_dense(kept_lines(spark, data_dir, "query_lines"), CLASS_WIDTH))
    return drift.feature_drift(train, query)


def score_with_best_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions for query_lines by the classifier that gets the most test lines of class_lines right.

    Naive Bayes, logistic regression and a forest compete, ties going to the first named. Their
    accuracies are written as a table beside the predictions, and the winner is saved.
    """
    run = new_run_dir(spark, "score_with_best_classifier")
    data = labeled_dense(spark, data_dir, "class_lines", CLASS_WIDTH, run + "/train")
    train, test = data.where("not test"), data.where("test")
    models = {
        "naive_bayes": S.train_naive_bayes(train),
        "logistic": S.train_logistic(train, NUM_CLASSES),
        "forest": S.train_forest_classifier(train),
    }
    right = F.coalesce(F.avg((F.col("prediction") == F.col("label")).cast("double")), F.lit(0.0)).alias("accuracy")
    accuracy = {name: S.predict(saved, test).agg(right).first()["accuracy"] for name, saved in models.items()}
    spark.createDataFrame(list(accuracy.items()), "model string, accuracy double").write.parquet(run + "/accuracy")
    best = max(accuracy, key=accuracy.get)
    ModelStore(spark).save(models[best], _class_inputs(data_dir))
    scored = score_dense_lines(spark, models[best], kept_lines(spark, data_dir, "query_lines"), run)
    return scored.withColumn("model", F.lit(best)).withColumn("accuracy", F.lit(accuracy[best]))


def calibrated_class_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each query line's probability of each class, as often right as it says.

    Naive Bayes posteriors are mapped to how often they came true on the test lines of class_lines. The
    model is saved, and the mapping beside it.
    """
    run = new_run_dir(spark, "calibrated_class_probabilities")
    data = labeled_dense(spark, data_dir, "class_lines", CLASS_WIDTH, run + "/train")
    train = data.where("not test")
    saved = S.train_naive_bayes(train, labels=class_labels(train))
    calibration = C.fit(saved, C.raw_probabilities(saved, data.where("test")))
    path = ModelStore(spark).save(saved, _class_inputs(data_dir))
    for label, model in zip(saved.labels, calibration):
        model.save(f"{path}/calibration/{label}")
    parsed = L.write_parsed(L.parse_dense(kept_lines(spark, data_dir, "query_lines"), CLASS_WIDTH), run + "/parsed")
    rows = parsed.typed.select("file_name", "line_no", dense_vector(F.col("features")).alias("features"))
    return C.calibrate(saved, calibration, C.raw_probabilities(saved, rows), ["file_name", "line_no"])


def backtest_classifier_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every day of deliveries, how well naive Bayes trained on all earlier ones labels that day's new lines.

    A line arrives with its first readable delivery, in UTC.
    """
    landed = read_table(spark, data_dir, "class_lines").where("line is not null")
    first = landed.groupBy("file_name", "line_no", "line").agg(F.min("loaded_at").alias("loaded_at"))
    lines = first.select("file_name", "line_no", L.strip(F.col("line")).alias("line"), F.date_from_unix_date(F.floor(F.unix_micros("loaded_at") / 86_400_000_000).cast("int")).alias("day"))
    valid = L.parse_labeled_dense(lines.where(~L.is_skipped(F.col("line"))), CLASS_WIDTH).where("reason is null")
    rows = materialize(valid.select("day", "label", "features"), "arrivals")
    return naive_bayes_by_day(rows, CLASS_WIDTH, class_labels(rows))
