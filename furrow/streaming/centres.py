"""k-means centres that follow arriving points, with older points counting less every day."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from furrow.functions.vectors import dense_vector
from furrow.operators import clustering as C
from furrow.sources import lines as L
from furrow.streaming.exactly_once import ExactlyOnceSink
from furrow.workspace import reraise_unless_missing

POINTS = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType()),
    T.StructField("features", T.ArrayType(T.DoubleType())), T.StructField("arrived", T.LongType()),
    T.StructField("line", T.StringType()), T.StructField("reason", T.StringType()),
    T.StructField("status", T.StringType()), T.StructField("day", T.StringType()),
])
ADDED = "cluster int, arrived bigint, n bigint, total array<double>, batch bigint"
CENTRES = "cluster int, center array<double>, weight double, batch bigint"


class CentresSink(ExactlyOnceSink):
    """Adds each new point to its nearest centre; a centre is the weighted mean of what was added to it.

    A point weighs ``decay`` to the power of the days from its arrival to the latest arrival of any point. Kept
    are the points' sums for each batch, centre and day of arrival, from which the weights of any later day
    follow, and the centres after each batch. Both are overwritten when a batch is repeated. The first batch
    with valid points sets the starting positions by k-means; these weigh nothing.
    If it has fewer than ``k`` different points, the last position is repeated.
    """

    def __init__(self, out_dir: str, k: int, width: int, decay: float):
        def transform(lines: DataFrame) -> DataFrame:
            parsed = L.parse_dense(lines, width)
            rejected = F.col("reason").isNotNull()
            return parsed.select(
                "file_name", "line_no", "features", F.floor(F.unix_seconds("arrived") / 86400).alias("arrived"),
                F.when(rejected, F.col("line")).alias("line"), "reason",
                F.when(rejected, F.lit("rejected")).otherwise(F.lit("valid")).alias("status"), "day",
            )

        super().__init__(out_dir + "/table", transform, POINTS)
        self.added_dir, self.centres_dir = out_dir + "/added", out_dir + "/centres"
        self.k, self.width, self.decay = k, width, decay

    def _written(self, spark: SparkSession, folder: str, schema: str) -> DataFrame:
        try:
            return spark.read.schema(schema).option("basePath", folder).parquet(folder)
        except AnalysisException as error:  # no batch written yet
            reraise_unless_missing(error)
            return spark.createDataFrame([], schema)

    def _latest(self, spark: SparkSession, before: int | None = None) -> list:
        """The centres after the last batch, or the last one ``before`` another, by number."""
        saved = self._written(spark, self.centres_dir, CENTRES)
        if before is not None:
            saved = saved.where(F.col("batch") < before)
        last = saved.agg(F.max("batch")).first()[0]
        return [] if last is None else saved.where(F.col("batch") == last).orderBy("cluster").collect()

    def after_write(self, new_rows: DataFrame, batch_id: int) -> None:
        spark = new_rows.sparkSession
        points = new_rows.where("status = 'valid'")
        if points.isEmpty():
            return
        positions = [r["center"] for r in self._latest(spark, batch_id)]
        if not positions:
            model = C.train_kmeans(points.withColumn("vec", dense_vector(F.col("features"))), self.k, features="vec").model
            positions = C.ordered_centers(model)
            positions += positions[-1:] * (self.k - len(positions))
        total = F.array(*[F.sum(F.get("features", F.lit(i))) for i in range(self.width)])
        added = C.assign_nearest(points, positions, distance=None).groupBy("cluster", "arrived").agg(F.count("*").alias("n"), total.alias("total"))
        added.write.mode("overwrite").parquet(f"{self.added_dir}/batch={batch_id}")

        so_far = self._written(spark, self.added_dir, ADDED).where(F.col("batch") <= batch_id)
        latest = so_far.agg(F.max("arrived")).first()[0]
        weight = F.pow(F.lit(self.decay), F.lit(latest) - F.col("arrived"))
        sums = [F.sum(weight * F.get("total", F.lit(i))) for i in range(self.width)]
        moved = {r["cluster"]: r for r in so_far.groupBy("cluster").agg(F.sum(weight * F.col("n")).alias("weight"), F.array(*sums).alias("total")).collect()}
        rows = [
            (i, [x / moved[i]["weight"] for x in moved[i]["total"]], moved[i]["weight"]) if i in moved else (i, list(start), 0.0)
            for i, start in enumerate(positions)
        ]
        centres = spark.createDataFrame(rows, "cluster int, center array<double>, weight double")
        centres.coalesce(1).write.mode("overwrite").parquet(f"{self.centres_dir}/batch={batch_id}")

    def current(self, spark: SparkSession) -> DataFrame:
        """The centres now, numbered by their first coordinate, then the next; none before the first valid point."""
        ordered = sorted((list(r["center"]), r["weight"]) for r in self._latest(spark))
        return spark.createDataFrame([(i, *row) for i, row in enumerate(ordered)], "cluster int, center array<double>, weight double")
