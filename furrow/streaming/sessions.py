"""User sessions from events that arrive in any order, as baskets of event types."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furrow.workspace import reraise_unless_missing

EVENTS = "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string"


def sessions(events: DataFrame) -> DataFrame:
    """``user_id``, ``session_start``, ``session_end``, ``events`` and ``items`` of every session.

    A session ends where a user's next event comes 30 minutes later or more. Events without a user or
    time are left out, repeated ones count once, and ``items`` are the sorted distinct event types.

    Events of one user and half-hour always share a session, so they are first reduced to one row each.
    Only these rows, at most 48 for a user's day, are put in order.
    """
    half_hour = F.unix_date(F.to_date("ts")) * 48 + F.hour("ts") * 2 + F.floor(F.minute("ts") / 30)
    placed = events.where("user_id is not null and ts is not null").withColumn("half_hour", half_hour)
    stretches = placed.groupBy("user_id", "half_hour").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    in_order = Window.partitionBy("user_id").orderBy("half_hour")
    before = F.lag("last").over(in_order)
    starts = stretches.withColumn("start", F.when(before.isNull() | (F.col("first") >= before + F.expr("interval 30 minutes")), F.col("first")))
    starts = starts.select("user_id", "half_hour", F.last("start", ignorenulls=True).over(in_order).alias("session_start"))
    return (
        placed.join(starts, ["user_id", "half_hour"])
        .groupBy("user_id", "session_start")
        .agg(
            F.max("ts").alias("session_end"),
            F.countDistinct("event_id").alias("events"),
            F.array_sort(F.collect_set("event_type")).alias("items"),
        )
    )


class SessionSink:
    """``foreachBatch`` handler that stores events, so that late ones can still join or bridge sessions.

    A repeated batch overwrites its own folder. Events that are delivered again change no session.
    """

    def __init__(self, table_dir: str):
        self.table_dir = table_dir

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        kept = batch.where("user_id is not null and ts is not null").distinct()
        kept.write.mode("overwrite").parquet(f"{self.table_dir}/batch={batch_id}")

    def sessions(self, spark: SparkSession) -> DataFrame:
        """All sessions of the events so far."""
        try:
            events = spark.read.schema(EVENTS).option("basePath", self.table_dir).parquet(self.table_dir)
        except AnalysisException as error:  # no batch written yet
            reraise_unless_missing(error)
            events = spark.createDataFrame([], EVENTS)
        return sessions(events)
