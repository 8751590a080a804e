"""What customers buy next, and when, from their past orders."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.fpm import PrefixSpan
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import AFTSurvivalRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from furrow.sources.tables import read_table
from furrow.workspace import materialize, new_run_dir


def purchase_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """``custkey`` and ``sequence``: the brands a customer bought on each date, in order of date."""
    orders = read_table(spark, data_dir, "orders").select("o_orderkey", "o_custkey", "o_orderdate").dropna()
    lines = read_table(spark, data_dir, "lineitem").select("l_orderkey", "l_partkey")
    brands = read_table(spark, data_dir, "part").select("p_partkey", "p_brand").dropna()
    bought = orders.join(lines, F.col("o_orderkey") == F.col("l_orderkey")).join(brands, F.col("l_partkey") == F.col("p_partkey"))
    steps = bought.groupBy("o_custkey", "o_orderdate").agg(F.collect_set("p_brand").alias("brands"))
    in_order = F.array_sort(F.collect_list(F.struct("o_orderdate", "brands")))
    return steps.groupBy(F.col("o_custkey").alias("custkey")).agg(F.transform(in_order, lambda s: s["brands"]).alias("sequence"))


def brand_purchase_sequences(spark: SparkSession, data_dir: str, min_support: float = 0.25) -> DataFrame:
    """Sequences of brand sets that at least a quarter of the customers buy one after another, of any length."""
    steps = materialize(purchase_steps(spark, data_dir), "steps")
    schema = "sequence array<array<string>>, freq bigint"
    if steps.isEmpty():
        return spark.createDataFrame([], schema)
    found = PrefixSpan(minSupport=min_support, maxPatternLength=2**31 - 1, sequenceCol="sequence").findFrequentSequentialPatterns(steps)
    return found.select(F.transform("sequence", lambda s: F.array_sort(s)).alias("sequence"), "freq")


def order_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per customer and order day: its ``price``, how many days with orders came ``earlier``, and the ``gap`` it opens.

    ``ended`` is 1 if the customer came back after ``gap`` days, and 0 if they had not by the last day of all orders.
    """
    orders = read_table(spark, data_dir, "orders").select("o_custkey", "o_orderdate", "o_totalprice").dropna()
    days = orders.groupBy(F.col("o_custkey").alias("custkey"), F.to_date("o_orderdate").alias("day")).agg(F.sum("o_totalprice").alias("price"))
    latest = F.lit(days.agg(F.max("day")).first()[0]).cast("date")
    in_order = Window.partitionBy("custkey").orderBy("day")
    following = F.lead("day").over(in_order)
    return days.select(
        "custkey", "day", "price",
        (F.row_number().over(in_order) - 1).cast("double").alias("earlier"),
        F.date_diff(F.coalesce(following, latest), "day").cast("double").alias("gap"),
        following.isNotNull().cast("double").alias("ended"),
    )


def next_order_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each customer's next order is due: the median length of the gap that their last one opened.

    Gaps follow a Weibull distribution whose scale depends on the order day's price and on how many there
    were before. Customers who have not come back count too, as gaps longer than they are so far. The model
    is saved with the run. If no customer ever came back there is nothing to learn, and medians and shape are null.
    """
    run = new_run_dir(spark, "next_order_forecast")
    gaps = materialize(order_gaps(spark, data_dir), "gaps")
    rows = VectorAssembler(inputCols=["price", "earlier"], outputCol="features").transform(gaps)
    last = rows.withColumn("rank", F.row_number().over(Window.partitionBy("custkey").orderBy(F.desc("day")))).where("rank = 1")
    if gaps.where("ended = 1").isEmpty():
        return last.select("custkey", F.col("day").alias("last_day"), F.lit(None).cast("double").alias("median_days"), F.lit(None).cast("double").alias("shape"))
    fit = AFTSurvivalRegression(labelCol="gap", censorCol="ended", maxIter=500, tol=1e-10, quantileProbabilities=[0.5], quantilesCol="median")
    model = fit.fit(rows.where("gap > 0"))
    model.save(run + "/model")
    return model.transform(last).select(
        "custkey", F.col("day").alias("last_day"), F.get(vector_to_array("median"), F.lit(0)).alias("median_days"), F.lit(1 / model.scale).alias("shape")
    )
