"""Jobs that load landing tables into typed tables, prepare and export them.

Every job reads the landing table under ``data_dir``, keeps distinct source
lines, parses them, writes the typed rows and the quarantine under a fresh
run folder, and returns the typed rows read back from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.operators.prepare import normalize, with_part
from furrow.sinks.text import vector_lines, write_text
from furrow.sources import lines as L
from furrow.sources.tables import table_path
from furrow.workspace import new_run_dir

CLASS_WIDTH = 12
VALUE_WIDTH = 8
POINT_WIDTH = 6
SPARSE_WIDTH = 20000


def kept_lines(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    raw = L.read_landing(spark, table_path(data_dir, table))
    return L.source_lines(raw, raw.count())


def load_parsed(spark: SparkSession, data_dir: str, table: str, parse, job: str) -> L.Parsed:
    """Parse a landing table and persist typed rows and quarantine for ``job``."""
    parsed = parse(kept_lines(spark, data_dir, table))
    return L.write_parsed(parsed, new_run_dir(spark, job) + "/parsed")


def with_size(parsed: L.Parsed) -> DataFrame:
    """Typed sparse rows with ``size`` = largest index over the valid rows."""
    top = parsed.typed.agg(F.max(F.array_max("indices")).alias("m")).first()["m"]
    size = 0 if top is None else int(top) + 1
    cols = parsed.typed.columns
    return parsed.typed.select(*cols[:2], *[c for c in cols[2:] if c not in ("indices", "values")],
                               F.lit(size).cast("int").alias("size"), "indices", "values")


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stripped source lines of rating_lines without blanks, nulls or comments."""
    return kept_lines(spark, data_dir, "rating_lines")


def line_quality_report(spark: SparkSession, data_dir: str, table: str = "rating_lines") -> DataFrame:
    """Per delivered file: rows, repeats, skipped, rejected and valid lines, load window.

    Each delivery gets a status code (0 skipped, 1 rejected, 2 valid); a
    source line takes the best code among its deliveries, so a line delivered
    once unreadable and once readable counts as readable. Both aggregations
    keep fixed-width buffers (hash aggregation, map-side combined), so a file
    holding a large share of the rows does not overload one task.
    """
    raw = spark.read.parquet(table_path(data_dir, table)).select("file_name", "line_no", "line", "loaded_at")
    stripped = raw.select("file_name", "line_no", L.strip(F.col("line")).alias("line"), "loaded_at")
    parsed = L.parse_ratings(stripped)
    code = (F.when(L.is_skipped(F.col("line")), F.lit(0))
            .when(F.col("reason").isNotNull(), F.lit(1))
            .otherwise(F.lit(2)))
    per_line = parsed.groupBy("file_name", "line_no").agg(
        F.count(F.lit(1)).alias("n"), F.min("loaded_at").alias("first"), F.max("loaded_at").alias("last"),
        F.max(code).alias("code"),
    )
    return per_line.groupBy("file_name").agg(
        F.sum("n").cast("bigint").alias("rows"),
        (F.sum("n") - F.count(F.lit(1))).cast("bigint").alias("repeats"),
        F.count(F.when(F.col("code") == 0, 1)).cast("bigint").alias("skipped"),
        F.count(F.when(F.col("code") == 1, 1)).cast("bigint").alias("rejected"),
        F.count(F.when(F.col("code") == 2, 1)).cast("bigint").alias("valid"),
        F.min("first").alias("first_loaded"),
        F.max("last").alias("last_loaded"),
    )


def load_labeled_dense(spark: SparkSession, data_dir: str, table: str = "class_lines",
                       width: int = CLASS_WIDTH) -> DataFrame:
    p = load_parsed(spark, data_dir, table, lambda d: L.parse_labeled_dense(d, width), "load_labeled_dense")
    return p.typed


def load_dense(spark: SparkSession, data_dir: str, table: str = "query_lines", width: int = CLASS_WIDTH) -> DataFrame:
    p = load_parsed(spark, data_dir, table, lambda d: L.parse_dense(d, width), "load_dense")
    return p.typed


def load_labeled_libsvm(spark: SparkSession, data_dir: str, table: str = "binary_lines") -> DataFrame:
    p = load_parsed(spark, data_dir, table, L.parse_labeled_libsvm, "load_labeled_libsvm")
    return with_size(p)


def load_sparse(spark: SparkSession, data_dir: str, table: str = "sparse_query_lines") -> DataFrame:
    p = load_parsed(spark, data_dir, table, L.parse_sparse, "load_sparse")
    return with_size(p)


def load_sparse_fixed_width(spark: SparkSession, data_dir: str, width: int = SPARSE_WIDTH,
                            table: str = "sparse_query_lines") -> DataFrame:
    p = load_parsed(spark, data_dir, table, lambda d: L.parse_sparse(d, width), "load_sparse_fixed_width")
    return p.typed


def load_ratings(spark: SparkSession, data_dir: str, table: str = "rating_lines") -> DataFrame:
    return load_parsed(spark, data_dir, table, L.parse_ratings, "load_ratings").typed


def load_baskets(spark: SparkSession, data_dir: str, table: str = "basket_lines") -> DataFrame:
    return load_parsed(spark, data_dir, table, L.parse_baskets, "load_baskets").typed


def load_request_ids(spark: SparkSession, data_dir: str, table: str = "user_request_lines") -> DataFrame:
    p = load_parsed(spark, data_dir, table, L.parse_ids, "load_request_ids")
    return p.typed.select("id").distinct()


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed 80/20 part of every valid labelled line of class_lines."""
    parsed = L.parse_labeled_dense(kept_lines(spark, data_dir, "class_lines"), CLASS_WIDTH)
    valid, _ = L.split_valid(parsed)
    return with_part(valid.select("file_name", "line_no")).select("file_name", "line_no", "part")


def normalize_unlabeled_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit-length point vectors, also written back as 'f1,...,f6' lines."""
    run = new_run_dir(spark, "normalize_unlabeled_lines")
    parsed = L.write_parsed(L.parse_dense(kept_lines(spark, data_dir, "point_lines"), POINT_WIDTH), run + "/parsed")
    out = normalize(parsed.typed)
    write_text(vector_lines(out, with_label=False), run + "/text")
    return out


def normalize_labeled_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit-length feature vectors with the label kept, also written as 'label,f1,...' lines."""
    run = new_run_dir(spark, "normalize_labeled_lines")
    parsed = L.write_parsed(
        L.parse_labeled_dense(kept_lines(spark, data_dir, "class_lines"), CLASS_WIDTH), run + "/parsed"
    )
    out = normalize(parsed.typed)
    write_text(vector_lines(out, with_label=True), run + "/text")
    return out


def export_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """'label,f1,...,f12' text of the normalised labelled vectors, written to text files."""
    run = new_run_dir(spark, "export_vectors")
    parsed = L.write_parsed(
        L.parse_labeled_dense(kept_lines(spark, data_dir, "class_lines"), CLASS_WIDTH), run + "/parsed"
    )
    lines = vector_lines(normalize(parsed.typed), with_label=True)
    write_text(lines, run + "/text")
    return lines
