"""From raw documents to training shards: the corpus pipeline.

Each stage takes the documents that the one before kept. ``STAGES`` lists them in order; ``run``
writes every stage's result under the shared folder and reads it again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm import decontaminate, minhash, mixing, quality, sharding
from furrow.llm.queries import WORDS
from furrow.workspace import materialize

SHARDS = 8


def reject_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a classifier trained on the labelled ones scores as good."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return quality.keep_good(docs, quality.train(docs, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return minhash.keep_one(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no ten-word window of a benchmark item."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return decontaminate.decontaminate(docs, items, max_share=0.0)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sources mixed 3 : 1 : 2 to 150% of the words; documents come as often as the mix takes them."""
    size = F.regexp_count("text", F.lit(WORDS))
    return mixing.mix(docs, F.col("source"), size, F.col("doc_id"), weights=(3, 1, 2), shards=SHARDS)


def assign_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every copy with its number, its training shard and its place there.

    Id and number together decide both, so that copies of a document are spread over the shards.
    """
    copies = sharding.number_copies(docs, "doc_id")
    return sharding.assign_shards(copies, F.concat_ws("#", "doc_id", "copy"), [1.0] * SHARDS)


STAGES = [
    ("quality classifier", reject_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
