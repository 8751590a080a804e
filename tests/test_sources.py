"""Line parsers on small hand-built lines, including malformed and odd ones."""

import pytest
from pyspark.sql import functions as F

from furrow.sources import lines as L

SCHEMA = "file_name string, line_no int, line string"


def lines(spark, texts):
    return spark.createDataFrame([("f/2026-10-01/000-00000.csv", i + 1, t) for i, t in enumerate(texts)], SCHEMA)


def parsed(spark, texts, parse):
    rows = parse(L.source_lines(lines(spark, texts))).orderBy("line_no").collect()
    return {r["line_no"]: r.asDict() for r in rows}


def test_source_lines_skip_blank_comment_null_and_dedupe(spark):
    raw = spark.createDataFrame(
        [("f", 1, "  a,b \t"), ("f", 1, "  a,b \t"), ("f", 2, "\t\r"), ("f", 3, "   # note"),
         ("f", 4, None), ("f", 5, "user,item,rating"), ("f", 6, "\x00x\x1f")], SCHEMA)
    got = {r["line_no"]: r["line"] for r in L.source_lines(raw).collect()}
    assert got == {1: "a,b", 5: "user,item,rating", 6: "x"}


def test_large_tables_get_more_tasks_and_keep_their_lines(spark, monkeypatch, scratch):
    from furrow.plans.ingest import kept_lines

    monkeypatch.setattr(L, "TASK_ROWS", 10)
    raw = lines(spark, [str(i) for i in range(200)])
    raw.union(raw.limit(50)).write.parquet(scratch + "/rating_lines.parquet")
    kept = kept_lines(spark, scratch, "rating_lines")
    assert kept.rdd.getNumPartitions() == 25  # 250 landed rows
    assert sorted(int(r["line"]) for r in kept.collect()) == list(range(200))


def test_labeled_dense_values_and_reasons(spark):
    texts = ["1,0.5,2", "2.0, 3 ,4,", "1,2,,", "1,,2", "1,2,3 # note", "label,f1,f2", "1,2", "1;2;3", "1,x2,3",
             "0,1e2,.5", "1,NaN,2", "1,1d,2"]
    got = parsed(spark, texts, lambda d: L.parse_labeled_dense(d, 2))
    assert got[1]["reason"] is None and got[1]["label"] == 1.0 and got[1]["features"] == [0.5, 2.0]
    assert got[2]["reason"] is None and got[2]["features"] == [3.0, 4.0]
    assert got[3]["reason"] == "field_count"  # trailing empty fields dropped: '1,2'
    assert got[4]["reason"] == "empty_field"
    assert got[5]["reason"] == "bad_number"
    assert got[6]["reason"] == "bad_number"
    assert got[7]["reason"] == "field_count"
    assert got[8]["reason"] == "field_count"
    assert got[9]["reason"] == "bad_number"
    assert got[10]["reason"] is None and got[10]["features"] == [100.0, 0.5]
    assert got[11]["reason"] == "bad_number"
    assert got[12]["reason"] == "bad_number"


def test_ratings_rules(spark):
    texts = ["1,10,4.5", "1,10", "1,10,4.5,99", "1; 10; 4", "1, 10,4", "1,10,n/a", "1,10, 4 ", "99999999999,1,3",
             "+7,0012,4.00", "1,10,4.5,,"]
    got = parsed(spark, texts, L.parse_ratings)
    assert (got[1]["user"], got[1]["item"], got[1]["rating"], got[1]["reason"]) == (1, 10, 4.5, None)
    assert got[2]["reason"] == got[3]["reason"] == got[4]["reason"] == "field_count"
    assert got[5]["reason"] == "bad_id"
    assert got[6]["reason"] == "bad_rating"
    assert got[7]["reason"] is None and got[7]["rating"] == 4.0
    assert got[8]["reason"] == "bad_id"
    assert (got[9]["user"], got[9]["item"], got[9]["reason"]) == (7, 12, None)
    assert got[10]["reason"] is None


def test_sparse_sorted_and_rejections(spark):
    texts = ["3:1 1:2", "0:1", "1:1 1:2", "1:1  5:2.0", "2=1", "4:1,5:2", "3:1 21:4"]
    got = parsed(spark, texts, lambda d: L.parse_sparse(d, 20))
    assert got[1]["indices"] == [0, 2] and got[1]["values"] == [2.0, 1.0] and got[1]["size"] == 20
    assert got[2]["reason"] == "bad_index"
    assert got[3]["reason"] == "repeated_index"
    assert got[4]["reason"] is None and got[4]["indices"] == [0, 4]
    assert got[5]["reason"] == got[6]["reason"] == "bad_token"
    assert got[7]["reason"] == "index_past_width"


def test_libsvm_requires_increasing_indices(spark):
    texts = ["1 1:1.0 3:2.0", "0 3:1 2:1", "1 2:1 2:1", "2 1:1", "x 1:1", "0"]
    got = parsed(spark, texts, lambda d: L.parse_labeled_libsvm(d, [0.0, 1.0]))
    assert got[1]["reason"] is None and got[1]["indices"] == [0, 2] and got[1]["values"] == [1.0, 2.0]
    assert got[2]["reason"] == got[3]["reason"] == "unordered_index"
    assert got[4]["reason"] == got[5]["reason"] == "bad_label"
    assert got[6]["reason"] is None and got[6]["indices"] == []


def test_baskets_keep_items_exactly(spark):
    texts = ["a, b", "a,a,b", ",,,", "a,,b,", "Tea,tea, tea", "café,café"]
    got = parsed(spark, texts, L.parse_baskets)
    assert got[1]["items"] == ["a", " b"]
    assert got[2]["items"] == ["a", "a", "b"]
    assert got[3]["items"] == []
    assert got[4]["items"] == ["a", "", "b"]
    assert got[5]["items"] == ["Tea", "tea", " tea"]
    assert got[6]["items"] == ["café", "café"]


def test_ids(spark):
    texts = ["7", "07", " 7 ", "12.0", "id=12", "12 12", "99999999999", "-3"]
    got = parsed(spark, texts, L.parse_ids)
    assert [got[i]["id"] for i in (1, 2, 3)] == [7, 7, 7]
    assert {got[i]["reason"] for i in (4, 5, 6)} == {"bad_id"}
    assert got[7]["reason"] == "id_out_of_range"
    assert got[8]["id"] == -3


def test_write_parsed_splits_valid_and_rejected(spark, scratch):
    out = L.write_parsed(L.parse_ratings(L.source_lines(lines(spark, ["1,2,3", "bad"]))), scratch + "/p")
    assert [r["user"] for r in out.typed.collect()] == [1]
    q = out.quarantine.collect()
    assert len(q) == 1 and q[0]["line"] == "bad" and q[0]["reason"] == "field_count"


@pytest.mark.parametrize("seed_key,expected", [(("a", 1), None)])
def test_holdout_bucket_is_stable(spark, seed_key, expected):
    from furrow.functions.text import holdout_bucket

    df = spark.createDataFrame([seed_key], "file_name string, line_no int")
    a = df.select(holdout_bucket(F.col("file_name"), F.col("line_no")).alias("b")).first()["b"]
    b = df.repartition(7).select(holdout_bucket(F.col("file_name"), F.col("line_no")).alias("b")).first()["b"]
    import hashlib

    want = int(hashlib.md5(b"11:a:1").hexdigest()[:8], 16) % 100
    assert a == b == want


def test_line_quality_report_counts_each_source_line_once(spark, scratch):
    """A line delivered unreadable and later readable counts once, as readable."""
    import datetime as dt

    from furrow.plans.ingest import line_quality_report

    t = dt.datetime(2026, 11, 1)
    rows = [
        ("r/2026-10-01/a.csv", 1, "1,2,3.0", t), ("r/2026-10-01/a.csv", 1, "1,2,3.0", t),
        ("r/2026-10-01/a.csv", 2, None, t), ("r/2026-10-01/a.csv", 2, "2,3,4", t + dt.timedelta(days=3)),
        ("r/2026-10-01/a.csv", 3, "  # note", t), ("r/2026-10-01/a.csv", 4, "user,item,rating", t),
        ("r/2026-10-01/a.csv", 5, "\t", t),
    ]
    path = scratch + "/rating_lines.parquet"
    spark.createDataFrame(rows, "file_name string, line_no int, line string, loaded_at timestamp") \
        .write.parquet(path)
    got = line_quality_report(spark, scratch).first().asDict()
    assert (got["rows"], got["repeats"], got["skipped"], got["rejected"], got["valid"]) == (7, 2, 2, 1, 2)
    assert got["first_loaded"] == t and got["last_loaded"] == t + dt.timedelta(days=3)
