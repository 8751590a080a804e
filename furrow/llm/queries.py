"""Corpus jobs over the tables of a data folder; each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm import (
    credentials,
    decontaminate,
    lines,
    minhash,
    mixing,
    passages,
    personal,
    quality,
    search,
    sharding,
    tokens,
    vectors,
    whitening,
)
from furrow.workspace import materialize

WORDS = r"[^ \t-\r]+"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def unrepeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the multi-line chunks that an earlier document or place has."""
    return lines.drop_repeated_chunks(documents(spark, data_dir))


def weighted_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken of every document when sources are mixed 3 : 1 : 2 to 150% of the corpus."""
    sizes = documents(spark, data_dir).select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("bigint").alias("size"))
    sizes = materialize(sizes, "sizes")
    planned = mixing.plan_mix(sizes, F.col("source"), F.col("size"), F.col("doc_id"), weights=(3, 1, 2))
    taken = F.aggregate("copies", F.lit(0).cast("bigint"), lambda a, c: a + c["take"])
    return planned.select("row.doc_id", "size", "source_size", "target", taken.alias("taken"), "copies")


def shards_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard of eight, its slot there, and its shard if there were nine."""
    rows = documents(spark, data_dir).select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint").alias("size"),
        F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    placed = sharding.assign_shards(rows, F.col("doc_id"), [1.0] * 8)
    return placed.withColumn("grown_shard", sharding.rendezvous(F.col("doc_id"), [1.0] * 9))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that belong to a ten-word window of a benchmark item, and which items."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    found = decontaminate.find_leaks(documents(spark, data_dir).select("doc_id", "text"), items)
    hit = F.aggregate("leak.spans", F.lit(0), lambda a, x: x - a).cast("bigint")
    return found.select(
        "doc_id",
        "leak.n_words",
        hit.alias("n_hit"),
        F.size("leak.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("leak.items"), ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


def token_counts(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of every document under a SentencePiece vocabulary, by default one in TOKENIZER_DIR."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = documents(spark, data_dir).select("doc_id", "text")
    return tokens.count_tokens(docs, tokens.read_vocabulary(path)).select("doc_id", F.coalesce(F.length("text"), F.lit(0)).cast("bigint").alias("n_chars"), "n_tokens")


def _held_out() -> Column:
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; the third of the ids marked held out teaches nothing."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~_held_out())
    scored = quality.score_documents(docs, quality.train(docs, labels))
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles overlap by 75% or more; one of each group is kept."""
    return minhash.near_duplicates(documents(spark, data_dir))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links between embeddings of one label with a cosine of 0.93 or more, and their groups."""
    return vectors.similar_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document.

    The counts and ``base_sha256`` cover what the patterns find; ``spans`` also lists the mentions added to it.
    """
    docs = documents(spark, data_dir).select("doc_id", "text")
    found = personal.find_personal_data(docs, personal.train(docs))

    def number(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s.startswith(f"{kind}:"))).cast("bigint").alias(f"n_{kind}")

    kinds = F.array(*[F.lit(k) for k in (*personal.KINDS, *personal.MENTIONS)])
    by_place = F.array_sort(
        F.transform(
            F.concat("base", "added"),
            lambda s: F.struct(F.split(s, ":")[1].cast("int").alias("start"), F.array_position(kinds, F.split(s, ":")[0]).alias("kind"), s.alias("span")),
        )
    )
    return found.select(
        "doc_id",
        *map(number, personal.KINDS),
        F.sha2(F.array_join("base", ","), 256).alias("base_sha256"),
        F.array_join(F.transform(by_place, lambda s: s["span"]), ",").alias("spans"),
        F.size(by_place).cast("bigint").alias("n_spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes or more that the corpus has twice."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    return passages.cut_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 32 components of variance one of every embedding, whose entries are first cut to steps of 1/64.

    ``deviation`` is null beyond 64 bits.
    """
    step = lambda c: F.floor(F.greatest(F.least(c.cast("double") * 64, F.lit(2.0**61)), F.lit(-(2.0**61)))) + 1_000_000
    vectors_ = whitening.usable(spark.read.parquet(f"{data_dir}/embeddings.parquet"), "embedding")
    rows, fitted = whitening.whiten(vectors_.select("vec_id", F.transform("embedding", step).alias("steps")), "steps")
    sums = F.lit([str(s) for s in fitted.sums] or [""]).try_cast("array<bigint>")
    apart = F.zip_with("steps", sums, lambda x, s: F.try_subtract(F.try_multiply(x, F.lit(fitted.n)), s))
    deviation = F.aggregate(apart, F.lit(0).cast("bigint"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    explained = F.lit([float(e / fitted.variance) for e in fitted.eigenvalues] or [0.0])
    rows = rows.select("vec_id", deviation.alias("deviation"), "whitened")  # the deviation is computed once for all components
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(fitted.n).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(fitted.identity_error).alias("identity_error"),
    )


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of secrets in every document.

    The counts and ``base_sha256`` cover what is plain by its form; ``spans`` also lists weak parts in company.
    """
    found = credentials.find_secrets(documents(spark, data_dir))
    kinds = F.array(*map(F.lit, credentials.KINDS))
    number = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    by_place = F.array_sort(
        F.transform(
            F.concat("base", "linked"),
            lambda s: F.struct(s["start"].alias("start"), F.array_position(kinds, s["kind"]).alias("order"), s["kind"].alias("kind"), s["end"].alias("end")),
        )
    )
    return found.select(
        "doc_id",
        *map(number, credentials.PLAIN),
        F.sha2(written("base"), 256).alias("base_sha256"),
        written(by_place).alias("spans"),
    )


def best_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that share the most telling words with each benchmark item."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return search.search(documents(spark, data_dir), items)
