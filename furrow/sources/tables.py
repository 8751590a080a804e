"""Paths of the Parquet tables a job reads, relative to a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LANDING_TABLES = (
    "rating_lines",
    "basket_lines",
    "class_lines",
    "query_lines",
    "value_lines",
    "point_lines",
    "binary_lines",
    "sparse_query_lines",
    "user_request_lines",
    "item_request_lines",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))
