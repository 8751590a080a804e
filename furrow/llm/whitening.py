"""Whitening of embeddings: decorrelated components of variance one.

The centred vectors are the rows of a distributed block matrix. Its transpose times itself is the
scatter matrix, whose eigenvectors, scaled, make the whitening matrix; the blocks times that
matrix are the whitened rows. Only matrices of the vectors' width reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from furrow.workspace import materialize

#: Entries of one block of rows, 4 MB.
BLOCK_ENTRIES = 1 << 19


@dataclass(frozen=True)
class Whitening:
    """What was learnt from ``n`` vectors.

    ``sums`` are those of each dimension, exact for vectors of integers. ``eigenvalues`` fall, column k
    of ``matrix`` takes a centred vector to its component k, and ``variance`` is that of all
    dimensions together. ``identity_error`` is the largest entry of the whitened rows'
    covariance less the identity, measured on all rows.
    """

    n: int
    sums: list
    eigenvalues: np.ndarray
    matrix: np.ndarray
    variance: float
    identity_error: float


def usable(vectors: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is neither null nor empty and has only finite entries."""
    odd = F.exists(vector, lambda c: c.isNull() | F.isnan(c.cast("double")) | (F.abs(c.cast("double")) == float("inf")))
    return vectors.where((F.size(vector) > 0) & ~odd)


def indexed(rows: DataFrame) -> DataFrame:
    """``rows`` as a written table with ``row``, a gapless number from 0.

    Each task numbers its own rows; how many come before them is added from one count a task.
    """
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    placed = materialize(rows.withColumns({"part": F.spark_partition_id(), "place": place}), "placed")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("part").agg(F.count("*").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    return placed.join(F.broadcast(offsets), "part").withColumn("row", F.col("offset") + F.col("place")).drop("part", "place", "offset")


def scatter(blocks: BlockMatrix, splits: int) -> np.ndarray:
    """The transpose of ``blocks`` times ``blocks``, added up from ``splits`` parts of the rows.

    The product is a single block, which one task would make from all rows if they were not split.
    """
    product = blocks.transpose()._java_matrix_wrapper.call("multiply", blocks._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, blocks.colsPerBlock, blocks.colsPerBlock).toLocalMatrix().toArray()


def directions(covariance: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """The greatest eigenvalues, falling, and their unit eigenvectors, whose largest entry is positive.

    Directions in which the vectors do not vary beyond rounding cannot be whitened and are left out.
    """
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    varied = values > max(values.max(initial=0), 0) * len(covariance) * np.finfo(float).eps
    values, vectors = values[varied], vectors[:, varied]
    return values, vectors * np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(values))])


def whiten(vectors: DataFrame, vector: str = "embedding", components: int = 32) -> tuple[DataFrame, Whitening]:
    """``vectors`` with ``whitened``, up to ``components`` values of variance one, and what was learnt.

    Rows with null, empty or non-finite vectors are left out, and so are those of another width than
    the most frequent one (of equally frequent ones, the greatest). Equal rows count as often
    as they come. Columns named ``whitened`` are replaced. Without rows, or if all are equal, there
    are no components and the result is empty. The driver holds the ids of the row blocks, one for
    each 4 MB, and matrices as wide and high as a vector is long.
    """
    spark = vectors.sparkSession
    kept = [c for c in vectors.columns if c.lower() != "whitened"]
    rows = usable(vectors, vector).select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("item"), F.col(f"`{vector}`").alias("vector"))
    widths = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).head(1)
    nothing = spark.createDataFrame([], T.StructType([*vectors.select(*[f"`{c}`" for c in kept]).schema, T.StructField("whitened", T.ArrayType(T.DoubleType()))]))
    if not widths:
        return nothing, Whitening(0, [], np.zeros(0), np.zeros((0, 0)), 0.0, 0.0)
    width, n = widths[0]
    rows = indexed(rows.where(F.size("vector") == width))

    whole = isinstance(vectors.schema[vector].dataType.elementType, T.IntegralType)
    entry = F.col("entry").cast("decimal(20,0)") if whole else F.col("entry").cast("double")
    sums = [r.total for r in rows.select(F.posexplode("vector").alias("at", "entry")).groupBy("at").agg(F.sum(entry).alias("total")).orderBy("at").collect()]
    sums = [int(s) for s in sums] if whole else sums
    mean = F.lit([float(s / n) for s in sums])
    centred = rows.select(F.col("row").alias("index"), array_to_vector(F.zip_with("vector", mean, lambda x, m: x.cast("double") - m)).alias("vector"))
    height = max(BLOCK_ENTRIES // width, 1)
    blocks = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(centred, "vector"), n, width).toBlockMatrix(height, width)
    splits = int(spark.conf.get("spark.sql.shuffle.partitions"))
    covariance = scatter(blocks, splits) / n
    values, vectors_ = directions(covariance, components)
    if not len(values):
        return nothing, Whitening(n, sums, values, vectors_, float(covariance.trace()), 0.0)

    matrix = vectors_ / np.sqrt(values)
    local = spark.sparkContext.parallelize([((0, 0), Matrices.dense(width, len(values), matrix.ravel(order="F")))], 1)
    projected = blocks.multiply(BlockMatrix(local, width, len(values)))
    error = float(np.abs(scatter(projected, splits) / n - np.eye(len(values))).max())
    found = callMLlibFunc("getIndexedRows", projected.toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    whitened = found.select(F.col("index").alias("row"), vector_to_array("vector").alias("whitened"))
    fitted = Whitening(n, sums, values, matrix, float(covariance.trace()), error)
    return rows.select("row", "item").join(whitened, "row").select("item.*", "whitened"), fitted
