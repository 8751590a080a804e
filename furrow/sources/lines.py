"""Landing tables of raw text lines: cleaning, deduplication and typed parsing.

A landing table has one row per delivered line: ``file_name``, ``line_no``,
``line`` (null when unreadable) and ``loaded_at``. The same (file_name,
line_no) always carries the same text but can land more than once, so every
reader works on distinct source lines.

Each ``parse_*`` function returns one row per kept source line with its typed
columns and a ``reason`` that is null for a valid line and names the rule a
rejected line broke. :func:`split_valid` turns that into the typed table and
the quarantine, and :func:`write_parsed` persists both in a single pass.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from furrow.functions.text import (
    ENTRY_PATTERN,
    INTEGER_PATTERN,
    NUMBER_PATTERN,
    comma_body,
    comma_fields,
    int32_or_null,
    is_skipped,
    number_or_null,
    numeric_fields_pattern,
    strip,
)

KEY = ["file_name", "line_no"]
# Landed rows whose repeats one task looks for; more rows get more tasks.
TASK_ROWS = 1_000_000
QUARANTINE_COLUMNS = ["file_name", "line_no", "line", "reason"]


def _passthrough(lines: DataFrame) -> list[str]:
    """Columns besides key and line (such as a business day) that parsers carry along."""
    return [c for c in lines.columns if c not in ("file_name", "line_no", "line")]


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    """Read a landing table (Parquet) with the columns the parsers need."""
    return spark.read.parquet(path).select("file_name", "line_no", "line")


def dealt_out(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df`` of ``rows`` rows, dealt by ``keys`` to so many tasks that each holds about ``TASK_ROWS``; few rows stay as they are."""
    if rows <= TASK_ROWS:
        return df
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // TASK_ROWS)), *keys)


def source_lines(raw: DataFrame, rows: int = 0) -> DataFrame:
    """Distinct kept source lines: file_name, line_no, line (stripped).

    Null, blank and '#' comment lines are dropped before the shuffle. The
    distinct runs on (file_name, line_no, raw line), which the landing
    contract makes equivalent to distinct (file_name, line_no), and lets Spark
    use a hash aggregate. Few lines are repeated, so in a large table combining
    them before the shuffle would only fill memory with whole files: its rows
    are dealt out first, to so many tasks that each holds about ``TASK_ROWS``.
    ``rows`` is the number of landed rows, where the caller knows it.
    """
    kept = raw.select("file_name", "line_no", "line").where(~is_skipped(strip(F.col("line"))))
    return dealt_out(kept, rows, "file_name", "line_no").distinct().select("file_name", "line_no", strip(F.col("line")).alias("line"))


def _first_reason(*checks: tuple[Column, str]) -> Column:
    expr = None
    for cond, reason in checks:
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr.otherwise(F.lit(None).cast("string"))


def _parse_fields(lines: DataFrame, expected: int, keep: list[str]) -> DataFrame:
    """Stage a comma-separated line into an array of doubles and a rejection reason.

    A valid line matches one anchored pattern for the whole line and is then
    split and cast as an array; the per-field checks that name the reason run
    only for lines that fail. This keeps the expression small (one regex, one
    split, one cast) however wide the line is.
    """
    body = comma_body(F.col("line"))
    staged = lines.select(*keep, body.alias("_b"))
    staged = staged.select(
        *keep, "_b",
        F.col("_b").rlike(numeric_fields_pattern(expected)).alias("_ok"),
        F.when(F.col("_b") == "", F.array().cast("array<string>")).otherwise(F.split("_b", ",", -1)).alias("_f"),
    )
    values = F.when(F.col("_ok"), F.col("_f").try_cast("array<double>"))
    staged = staged.select(*keep, "_f", values.alias("_v"))
    reason = (
        F.when(F.col("_v").isNotNull() & ~F.exists("_v", lambda x: x.isNull()), F.lit(None).cast("string"))
        .when(F.size("_f") != F.lit(expected), F.lit("field_count"))
        .when(F.exists("_f", lambda x: strip(x) == ""), F.lit("empty_field"))
        .otherwise(F.lit("bad_number"))
    )
    return staged.select(*keep, "_v", reason.alias("reason"))


def parse_labeled_dense(lines: DataFrame, width: int) -> DataFrame:
    """'label,f1,...,f<width>' lines: label double, features array<double>."""
    keep = [*KEY, "line", *_passthrough(lines)]
    staged = _parse_fields(lines, width + 1, keep)
    return staged.select(
        *keep, F.get(F.col("_v"), 0).alias("label"), F.slice("_v", 2, width).alias("features"), "reason",
    )


def parse_dense(lines: DataFrame, width: int) -> DataFrame:
    """'f1,...,f<width>' lines with no label: features array<double>."""
    keep = [*KEY, "line", *_passthrough(lines)]
    staged = _parse_fields(lines, width, keep)
    return staged.select(*keep, F.col("_v").alias("features"), "reason")


def _entries(tokens: Column) -> tuple[Column, Column, Column]:
    """Entry checks for a list of 'i:v' tokens: all well formed, indices, values."""
    well_formed = F.forall(tokens, lambda t: t.rlike(ENTRY_PATTERN))
    idx = F.transform(tokens, lambda t: F.substring_index(t, ":", 1).try_cast("int"))
    val = F.transform(tokens, lambda t: F.substring_index(t, ":", -1).try_cast("double"))
    return well_formed, idx, val


def parse_labeled_libsvm(lines: DataFrame, labels: list[float] | None = None) -> DataFrame:
    """'label i:v i:v ...' lines with 1-based, strictly increasing indices.

    Returns label, indices (0-based) and values; the caller adds ``size``.
    With ``labels`` given, other labels are rejected.
    """
    tokens = F.split(F.col("line"), " +")
    label_tok = F.get(tokens, 0)
    entries = F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(0)))
    well_formed, idx, val = _entries(entries)
    label = F.when(label_tok.rlike(NUMBER_PATTERN), label_tok.try_cast("double"))
    checks = [
        (label.isNull(), "bad_label"),
        (~well_formed, "bad_token"),
        (F.exists(idx, lambda i: i.isNull() | (i < 1)), "bad_index"),
        (idx != F.array_sort(F.array_distinct(idx)), "unordered_index"),
    ]
    if labels is not None:
        checks.insert(1, (~label.isin(*labels), "bad_label"))
    return lines.select(
        *KEY, "line", *_passthrough(lines), label.alias("label"),
        F.transform(idx, lambda i: i - 1).alias("indices"),
        val.alias("values"),
        _first_reason(*checks).alias("reason"),
    )


def parse_sparse(lines: DataFrame, width: int | None = None) -> DataFrame:
    """Label-free 'i:v i:v ...' lines; entries may come in any order and are sorted.

    With ``width`` given (a model's feature count) indices above it are rejected
    and ``size`` is that width; otherwise the caller adds ``size`` (the
    largest index over valid lines).
    """
    tokens = F.split(F.col("line"), " +")
    well_formed, idx, val = _entries(tokens)
    ordered = F.array_sort(F.arrays_zip(idx.alias("i"), val.alias("v")))
    checks = [
        (~well_formed, "bad_token"),
        (F.exists(idx, lambda i: i.isNull() | (i < 1)), "bad_index"),
        (F.size(F.array_distinct(idx)) != F.size(idx), "repeated_index"),
    ]
    if width is not None:
        checks.append((F.exists(idx, lambda i: i > F.lit(width)), "index_past_width"))
    cols = [
        *KEY, "line", *_passthrough(lines),
        F.transform(ordered, lambda e: e["i"] - 1).alias("indices"),
        F.transform(ordered, lambda e: e["v"]).alias("values"),
        _first_reason(*checks).alias("reason"),
    ]
    if width is not None:
        cols.insert(3 + len(_passthrough(lines)), F.lit(width).cast("int").alias("size"))
    return lines.select(*cols)


def parse_ratings(lines: DataFrame) -> DataFrame:
    """'user,item,rating' lines: 32-bit ids written as digits, numeric rating."""
    keep = [*KEY, "line", *_passthrough(lines)]
    split = lines.select(*keep, comma_fields(F.col("line")).alias("_f"))
    typed = split.select(
        *keep, F.size("_f").alias("_n"),
        int32_or_null(F.get(F.col("_f"), 0)).alias("user"),
        int32_or_null(F.get(F.col("_f"), 1)).alias("item"),
        number_or_null(F.get(F.col("_f"), 2)).alias("rating"),
    )
    reason = _first_reason(
        (F.col("_n") != 3, "field_count"),
        (F.col("user").isNull() | F.col("item").isNull(), "bad_id"),
        (F.col("rating").isNull(), "bad_rating"),
    )
    return typed.select(*keep, "user", "item", "rating", reason.alias("reason"))


def parse_baskets(lines: DataFrame) -> DataFrame:
    """Comma-separated baskets; items exactly as written. No line is rejected."""
    return lines.select(
        *KEY, "line", *_passthrough(lines), comma_fields(F.col("line")).alias("items"),
        F.lit(None).cast("string").alias("reason"),
    )


def parse_ids(lines: DataFrame) -> DataFrame:
    """One 32-bit integer id per line (sign and digits, leading zeros allowed)."""
    ident = F.when(F.col("line").rlike(INTEGER_PATTERN), F.col("line").try_cast("int"))
    reason = _first_reason(
        (~F.col("line").rlike(INTEGER_PATTERN), "bad_id"),
        (ident.isNull(), "id_out_of_range"),
    )
    return lines.select(*KEY, "line", *_passthrough(lines), ident.alias("id"), reason.alias("reason"))


def split_valid(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed rows without line/reason, quarantine rows with line and reason)."""
    typed_cols = [c for c in parsed.columns if c not in ("line", "reason")]
    valid = parsed.where(F.col("reason").isNull()).select(*typed_cols)
    rejected = parsed.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
    return valid, rejected


@dataclass
class Parsed:
    """A parsed landing table persisted once: typed rows and quarantined lines."""

    path: str
    typed: DataFrame
    quarantine: DataFrame


def write_parsed(parsed: DataFrame, path: str) -> Parsed:
    """Write typed rows and quarantined lines in one job, then read them back.

    Rows are written to ``path`` partitioned by ``status`` ('valid' or
    'rejected'); the raw text is kept only for rejected lines. Reading the
    written table back also cuts the lineage, so later stages (fits that make
    several passes, metrics) start from columnar files, not from text parsing.
    """
    typed_cols = [c for c in parsed.columns if c not in ("line", "reason")]
    status = F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("rejected"))
    out = parsed.select(
        *typed_cols,
        F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"),
        "reason",
        status.alias("status"),
    )
    schema = T.StructType(out.schema.fields)
    out.write.mode("errorifexists").partitionBy("status").parquet(path)
    back = out.sparkSession.read.schema(schema).parquet(path)
    typed = back.where(F.col("status") == "valid").select(*typed_cols)
    quarantine = back.where(F.col("status") == "rejected").select(*QUARANTINE_COLUMNS)
    return Parsed(path, typed, quarantine)
