"""Removal of repeated multi-line chunks.

Chunk boundaries follow the content: a rolling hash over the last three lines' hashes decides
where a chunk ends, so lines added or lost in one copy shift no boundary further down.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.workspace import materialize

#: One line in so many ends a chunk, on average.
SPACING = 4


def chunk_ends(lines: Column, spacing: int = SPACING) -> Column:
    """1-based numbers of the lines that end a chunk: the last one, and those whose rolling hash says so."""

    def rotated(h: Column, by: int) -> Column:
        return F.shiftleft(h, by).bitwiseOR(F.shiftrightunsigned(h, 64 - by))

    def ends(hashes: Column) -> Column:
        def chosen(i: Column) -> Column:
            rolling = F.get(hashes, i - 1)
            for back in (1, 2):
                rolling = rolling.bitwiseXOR(rotated(F.coalesce(F.get(hashes, i - 1 - back), F.lit(0).cast("bigint")), back))
            return (i == F.size(hashes)) | (F.pmod(rolling, F.lit(spacing)) == 0)

        return F.filter(F.sequence(F.lit(1), F.size(hashes)), chosen)

    return F.transform(F.array(F.transform(lines, lambda x: F.xxhash64(x))), ends)[0]


def _slice_text(lines: Column, start: Column, length: Column) -> Column:
    return F.array_join(F.slice(lines, start, length), "\n")


def drop_repeated_chunks(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", spacing: int = SPACING) -> DataFrame:
    """Removes every chunk of two or more lines that an earlier place in the corpus already has.

    The first place is the one with the smallest (id, text hash, line). Returns ``doc_id``,
    ``text`` (kept lines), ``n_lines``, ``n_removed`` (lines). Null text stays null with no lines;
    an empty text is one empty line and stays. Rows with the same id and text count as one
    document and get the same result. Chunks are matched by hash and removed only where their bytes equal.
    """
    rows = docs.select(
        F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.coalesce(F.xxhash64(F.col(text)), F.lit(0)).alias("version")
    )
    key = F.struct(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.col("version"))
    keyed = rows.select(F.xxhash64(key).alias("doc"), "doc_id", "text")
    lines = F.split("text", "\n")

    ended = keyed.where(F.col("text").isNotNull()).select("doc", "doc_id", lines.alias("lines")).select(
        "doc", "doc_id", "lines", chunk_ends(F.col("lines"), spacing).alias("ends")
    )
    spans = F.transform(
        "ends",
        lambda e, k: F.struct((F.coalesce(F.get("ends", k - 1), F.lit(0)) + 1).alias("start"), e.alias("end")),
    )
    long_spans = F.filter(spans, lambda s: s["end"] > s["start"])
    hashed = F.transform(
        long_spans,
        lambda s: F.struct(
            s["start"].alias("start"),
            (s["end"] - s["start"] + 1).alias("length"),
            F.xxhash64(F.slice("lines", s["start"], s["end"] - s["start"] + 1)).alias("digest"),
        ),
    )
    chunks = materialize(ended.select("doc", "doc_id", F.explode(hashed).alias("c")).select("doc", "doc_id", "c.*").distinct(), "chunks")
    repeated = chunks.groupBy("digest").agg(F.count("*").alias("n")).where("n > 1").select("digest")
    wanted = chunks.join(repeated, "digest").groupBy("doc").agg(F.collect_list(F.struct("start", "length", "digest")).alias("wanted"))

    bodies = (
        keyed.select("doc", "doc_id", "text")
        .join(wanted, "doc")
        .select("doc", "doc_id", lines.alias("lines"), F.explode("wanted").alias("c"))
        .select("doc", "doc_id", "c.*", _slice_text(F.col("lines"), F.col("c.start"), F.col("c.length")).alias("body"))
    )
    bodies = materialize(bodies, "bodies")
    place = F.struct("doc_id", "doc", "start")
    firsts = bodies.groupBy("digest", "body").agg(F.min(place).alias("first"))
    later = (
        bodies.withColumn("place", place)
        .join(firsts, ["digest", "body"])
        .where(F.col("place") != F.col("first"))
        .groupBy("doc")
        .agg(F.array_sort(F.collect_set(F.struct("start", "length"))).alias("cut"))
    )
    cut = F.coalesce("cut", F.array().cast("array<struct<start:int,length:int>>"))
    gaps = F.transform(  # what lies between one removed chunk and the next
        F.sequence(F.lit(0), F.size("cut")),
        lambda k: F.slice(
            "lines",
            F.coalesce(F.get("cut", k - 1)["start"] + F.get("cut", k - 1)["length"], F.lit(1)),
            F.coalesce(F.get("cut", k)["start"], F.size("lines") + 1)
            - F.coalesce(F.get("cut", k - 1)["start"] + F.get("cut", k - 1)["length"], F.lit(1)),
        ),
    )
    removed = F.aggregate("cut", F.lit(0), lambda a, c: a + c["length"])
    return (
        keyed.join(later, "doc", "left")
        .select("doc_id", "text", lines.alias("lines"), cut.alias("cut"))
        .select(
            "doc_id",
            F.when(F.size("cut") == 0, F.col("text")).otherwise(F.array_join(F.flatten(gaps), "\n")).alias("text"),
            F.when(F.col("text").isNull(), 0).otherwise(F.size("lines")).cast("bigint").alias("n_lines"),
            removed.cast("bigint").alias("n_removed"),
        )
    )
