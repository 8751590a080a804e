"""Where jobs write their outputs: a folder under the session's checkpoint dir.

On a cluster ``spark.checkpoint.dir`` names a shared folder every executor can
reach; jobs write typed tables, quarantines, models and text exports below it,
one fresh folder per run, and never delete anything they did not create.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

ROOT_NAME = "furrow"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job outputs, read from the session.

    ``spark.checkpoint.dir`` first (the cluster's shared scratch folder), else
    the SparkContext's checkpoint dir, else the SQL warehouse folder, which is
    the cluster's table storage.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        root = warehouse.rstrip("/") + "/_furrow_work"
    return root.rstrip("/") + "/" + ROOT_NAME


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_root(spark)}/runs/{job}/{stamp}-{uuid.uuid4().hex[:10]}"


def input_key(*paths: str) -> str:
    """A short stable key for a set of input paths (used to find saved models)."""
    h = hashlib.sha1("\n".join(paths).encode("utf-8")).hexdigest()
    return h[:16]


def reraise_unless_missing(error: AnalysisException) -> None:
    """Lets only "this path does not exist" pass for "nothing written yet"; any other failure is raised again."""
    if error.getCondition() != "PATH_NOT_FOUND":
        raise error


def models_root(spark: SparkSession) -> str:
    return f"{shared_root(spark)}/models"


def materialize(df, label: str = "table"):
    """Write ``df`` once as Parquet under the shared folder and return it read back.

    This cuts the lineage like ``checkpoint()`` but computes the plan a single
    time (an un-cached checkpoint runs it twice: once to count, once to save).
    """
    spark = df.sparkSession
    path = new_run_dir(spark, "materialized") + "/" + label
    df.write.parquet(path)
    return spark.read.parquet(path)


def bucketed(df, key: str, label: str = "table"):
    """Like ``materialize``, in buckets by ``key``, so that joins on it leave these rows where they are.

    The table's name is taken out of the catalog at once; the files stay, and the result reads them.
    """
    spark = df.sparkSession
    name = f"{ROOT_NAME}_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = new_run_dir(spark, "materialized") + "/" + label
    df.repartition(buckets, key).write.bucketBy(buckets, key).option("path", path).option("compression", "zstd").saveAsTable(name)
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return table
