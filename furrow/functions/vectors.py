"""Conversions from typed array columns to Spark ML vector columns.

Tables keep features as plain arrays (dense) or as size/indices/values
(sparse) so they stay readable by any engine; estimators need ``VectorUDT``.
The conversions run in the JVM.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SPARSE_HOLDER = T.StructType([T.StructField("v", VectorUDT())])


def dense_vector(values: Column) -> Column:
    """array<double> to a dense ML vector."""
    return array_to_vector(values)


def sparse_vector(size: Column, indices: Column, values: Column) -> Column:
    """size, 0-based indices and values to a sparse ML vector, never densified.

    ``VectorUDT`` is stored as struct<type, size, indices, values>; Spark has no
    cast from a struct to a UDT, but JSON written from that struct reads back
    as the UDT, which keeps the conversion JVM-side without a Python UDF.
    """
    raw = F.struct(
        F.lit(0).cast("tinyint").alias("type"),
        size.cast("int").alias("size"),
        indices.cast("array<int>").alias("indices"),
        values.cast("array<double>").alias("values"),
    )
    return F.from_json(F.to_json(F.struct(raw.alias("v"))), _SPARSE_HOLDER).getField("v")
