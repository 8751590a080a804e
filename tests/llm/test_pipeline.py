"""The corpus pipeline as a whole, on made-up documents."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from furrow.llm import minhash, mixing, sharding


def tables(spark, folder, n=400):
    """Good prose of two sources, junk, exact and near copies, repeated rows and a benchmark passage."""
    rng = random.Random(12)
    words = ["".join(rng.choices("aeioulnrst", k=rng.randint(2, 9))) for _ in range(3000)]
    leak = " ".join(rng.choices(words, k=12))
    docs = [(i, " ".join(rng.choices(words, k=rng.randint(60, 120))), "en", f"s{i % 2}", 0) for i in range(n)]
    junk = [(n + i, "$$# %%% @!! " * 40, "en", "s0", 0) for i in range(60)]
    leaked = [(2000 + i, f"{docs[i][1]} {leak} {docs[-i - 1][1]}", "en", "s1", 0) for i in range(5)]
    copies = [(3000 + i, docs[i][1] + " end" * (i % 2), "en", "s1", 0) for i in range(50)]
    odd = [(4000, None, None, None, None), (4001, "", None, "s0", 0)]
    all_docs = docs + docs[:30] + junk + leaked + copies + odd
    spark.createDataFrame(all_docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, 0) for i, *_ in docs[::2]] + [(i, 0, 0) for i, *_ in junk[::2]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, leak), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_from_raw_documents_to_shards(spark, tmp_path):
    tables(spark, tmp_path)
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
        docs.write.parquet(f"{tmp_path}/{name.replace(' ', '-')}")
        docs = spark.read.parquet(f"{tmp_path}/{name.replace(' ', '-')}")
        kept[name] = Counter(r.doc_id for r in docs.select("doc_id").collect())
    clean = set(range(400))
    assert len(clean - kept["quality classifier"].keys()) < 8 and not kept["quality classifier"].keys() & set(range(400, 460))
    single = kept["near-duplicates"]
    assert max(single.values()) == 1 and not single.keys() & set(range(3000, 3050))  # repeated rows and copies go
    assert len(clean - single.keys()) < 8
    assert single.keys() - kept["benchmark decontamination"].keys() == {2000, 2001, 2002, 2003, 2004}
    mixed = kept["source mixing"]
    assert mixed.keys() <= single.keys() and {1, 2} <= set(mixed.values())
    assert kept["sharding"] == mixed

    slots = defaultdict(list)
    for r in docs.collect():
        slots[r.shard].append((r.slot, r.doc_id))
    neighbours = same = 0
    for rows in slots.values():
        rows.sort()
        assert [s for s, _ in rows] == list(range(len(rows)))
        neighbours += sum(a[1] == b[1] for a, b in zip(rows, rows[1:]))
        same += sum(n > 1 for n in Counter(i for _, i in rows).values())
    twice = sum(n > 1 for n in mixed.values())
    assert twice > 50 and same < twice / 3 and neighbours < twice / 20  # copies are spread out
    run = corpus_pipeline.run(spark, str(tmp_path))
    assert Counter(r.doc_id for r in run.select("doc_id").collect()) == mixed


@pytest.mark.parametrize("number", range(5))
def test_stages_take_empty_tables(spark, tmp_path, number):
    tables(spark, tmp_path, 60)
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet").limit(0)
    assert corpus_pipeline.STAGES[number][1](spark, docs, str(tmp_path)).count() == 0


def test_parts_of_the_mix_follow_its_size(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("a b c d").alias("text"))
    parts = [
        mixing.mix(docs, F.lit("x"), F.lit(4), F.col("doc_id"), (1,), shards=2, chunk=chunk)._jdf.queryExecution().optimizedPlan().toString() for chunk in (10**6, 900)
    ]
    assert "pmod" in parts[0] and ", 1)" in parts[0] and ", 11)" in parts[1]


def test_one_row_stays_of_repeated_ones(spark):
    some = [(1, "a b c d e f g", 1), (1, "a b c d e f g", 1), (2, "a b c d e f g", 2), (3, "other words", 3), (None, "x", 4), (None, "x", 4), (5, None, 5)]
    docs = spark.createDataFrame(some, "doc_id long, text string, dropped int").withColumn("again", F.lit(1))
    got = minhash.keep_one(docs)
    assert got.columns == docs.columns and sorted((r.doc_id or 0, r.text or "") for r in got.collect()) == [(0, "x"), (0, "x"), (1, some[0][1]), (3, "other words"), (5, "")]


def test_rows_without_a_key_spread_over_a_shard(spark):
    docs = spark.range(3000).select(F.lit(None).cast("long").alias("doc_id"), "id")
    rows = sharding.assign_shards(docs, F.col("doc_id"), [1.0, 1.0]).collect()
    assert len({r.shard for r in rows}) == 1 and sorted(r.slot for r in rows) == list(range(3000))
    assert {r.copy for r in sharding.number_copies(docs, "doc_id").collect()} == {1}
