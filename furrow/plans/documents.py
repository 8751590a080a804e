"""Models over documents: language from letter counts, an English detector, length, topics."""

from __future__ import annotations

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.functions.letters import letter_counts
from furrow.functions.vectors import dense_vector
from furrow.operators import metrics as M
from furrow.operators import supervised as S
from furrow.sources.tables import read_table
from furrow.workspace import materialize, new_run_dir

# Language codes and their class numbers; other languages are left out.
LANGUAGES = {"de": 0.0, "en": 1.0, "es": 2.0, "fr": 3.0}


def letter_table(spark: SparkSession, data_dir: str, label: F.Column, run: str) -> DataFrame:
    """doc_id, label, features (vector), holdout flag; written once and read back for the fits."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", "n_chars")
    rows = docs.select(
        "doc_id", label.alias("label"), letter_counts(F.col("text")).alias("counts"),
        (F.pmod(F.col("doc_id"), F.lit(5)) == 0).alias("test"),
    ).where(F.col("label").isNotNull())
    rows.write.parquet(run + "/letters")
    back = spark.read.parquet(run + "/letters")
    return back.select("doc_id", "label", dense_vector(F.col("counts")).alias("features"), "test")


def _language_label() -> F.Column:
    expr = None
    for code, value in LANGUAGES.items():
        expr = F.when(F.col("lang") == code, F.lit(value)) if expr is None else \
            expr.when(F.col("lang") == code, F.lit(value))
    return expr


def letter_language_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout accuracy of naive Bayes, logistic regression and a hard-vote forest."""
    run = new_run_dir(spark, "letter_language_classifiers")
    data = letter_table(spark, data_dir, _language_label(), run)
    train, test = data.where(~F.col("test")), data.where(F.col("test"))
    fits = [
        ("naive_bayes", S.train_naive_bayes(train)),
        ("logistic", S.train_logistic(train, len(LANGUAGES))),
        ("forest", S.train_forest_classifier(train)),
    ]
    parts = [M.accuracy(S.predict(saved, test)).select(F.lit(name).alias("model"), "accuracy",
                                                           F.col("n").alias("n_test"))
             for name, saved in fits]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def english_detector_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear SVM for lang = 'en' on letter counts; holdout ROC and PR areas."""
    run = new_run_dir(spark, "english_detector_svm")
    label = F.when(F.col("lang") == "en", F.lit(1.0)).otherwise(F.lit(0.0))
    data = letter_table(spark, data_dir, label, run)
    saved = S.train_svm(data.where(~F.col("test")))
    rows = M.binary_metrics(S.predict(saved, data.where(F.col("test"))))
    return rows.select("metric", "value", F.col("n").alias("n_test"))


def document_length_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """10-tree forest predicting ln(1 + n_chars) from letter counts; holdout errors."""
    run = new_run_dir(spark, "document_length_forest")
    data = letter_table(spark, data_dir, F.log1p(F.col("n_chars").cast("double")), run)
    saved = S.train_forest_regressor(data.where(~F.col("test")))
    rows = M.regression_metrics(S.predict(saved, data.where(F.col("test"))))
    return rows.select("metric", "value", F.col("n").alias("n_test"))


def document_topics(spark: SparkSession, data_dir: str, topics: int = 10, vocabulary: int = 1 << 14) -> DataFrame:
    """Each document's main topic, its share of the document, and the topic's ten heaviest words.

    Topics are fitted to the counts of the ``vocabulary`` commonest words, runs of letters in any case, and saved
    with the run. Documents without words are left out; those that have only rarer words belong to all topics alike.
    """
    run = new_run_dir(spark, "document_topics")
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)).alias("words")
    docs = materialize(read_table(spark, data_dir, "documents").select("doc_id", words).where(F.size("words") > 0), "words")
    schema = "doc_id bigint, topic int, share double, words array<string>"
    if docs.isEmpty():
        return spark.createDataFrame([], schema)
    counter = CountVectorizer(inputCol="words", outputCol="features", vocabSize=vocabulary).fit(docs)
    counted = counter.transform(docs)
    model = LDA(k=topics, seed=S.SEED, maxIter=20, optimizer="online", subsamplingRate=0.2).fit(counted)
    counter.save(run + "/words")
    model.save(run + "/topics")
    heaviest = [[counter.vocabulary[i] for i in r.termIndices] for r in model.describeTopics(10).orderBy("topic").collect()]
    shares = F.transform(vector_to_array("topicDistribution"), lambda s, i: F.struct(s.alias("share"), (-i).alias("topic")))
    best = model.transform(counted).select("doc_id", F.array_max(shares).alias("best"))
    topic = (-F.col("best.topic")).cast("int")
    share = F.greatest("best.share", F.lit(1 / topics)).alias("share")
    return best.select("doc_id", topic.alias("topic"), share, F.get(F.lit(heaviest), topic).alias("words"))
