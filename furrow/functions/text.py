"""Column expressions for reading and writing furrow's text line formats.

Everything here builds plain Spark SQL expressions, so parsing stays inside the
JVM (whole-stage code generation where Spark allows it) and never calls back
into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: the set that is stripped from both ends of a line
# and of a numeric field (the same set Java's String.trim removes).
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))

# The patterns end in \z, because $ also matches before a final line break.

# A decimal or scientific number: optional sign, digits with an optional point
# (or a point and digits), optional exponent. NaN, infinities, hex floats and
# type suffixes such as "1d" are not numbers here.
NUMBER_BODY = r"[+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)(?:[eE][+-]?[0-9]+)?"
NUMBER_PATTERN = "^" + NUMBER_BODY + r"\z"

# An integer written as an optional sign and digits, nothing else.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# One sparse entry "i:v" with a 1-based integer index and a numeric value.
ENTRY_PATTERN = "^[0-9]+:" + NUMBER_BODY + r"\z"

# White space allowed around a numeric field (the stripped set).
FIELD_SPACE = r"[\x00-\x20]*"


def numeric_fields_pattern(count: int) -> str:
    """A whole line of ``count`` comma-separated numbers, white space allowed around each.

    The pattern is unambiguous (a fraction must start with '.', space is
    never part of a number), so a failing match never backtracks badly.
    """
    field = FIELD_SPACE + "(?:" + NUMBER_BODY + ")" + FIELD_SPACE
    return "^" + field + ("(?:," + field + "){" + str(count - 1) + "}" if count > 1 else "") + r"\z"


def comma_body(stripped: Column) -> Column:
    """The stripped line without trailing commas (trailing empty fields dropped)."""
    return F.rtrim(stripped, F.lit(","))


def strip(col: Column) -> Column:
    """Remove U+0000-U+0020 from both ends; inner text is unchanged."""
    return F.trim(col, F.lit(CONTROL_AND_SPACE))


def is_skipped(stripped: Column) -> Column:
    """True for lines a parser never sees: null, blank, or a '#' comment."""
    return stripped.isNull() | (stripped == "") | stripped.startswith("#")


def comma_fields(stripped: Column) -> Column:
    """Split on ',' after dropping trailing empty fields.

    A line of only commas gives an empty array.
    """
    body = F.rtrim(stripped, F.lit(","))
    return F.when(body == "", F.array().cast("array<string>")).otherwise(F.split(body, ",", -1))


def number_or_null(field: Column) -> Column:
    """The field as a double when it is a number with optional white space around it."""
    t = strip(field)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def int32_or_null(field: Column) -> Column:
    """The field as an int when it is sign-and-digits (no spaces) within 32 bits."""
    return F.when(field.rlike(INTEGER_PATTERN), field.try_cast("int"))


def holdout_bucket(file_name: Column, line_no: Column, seed: int = 11) -> Column:
    """0..99 from the first 8 hex digits of md5('<seed>:<file_name>:<line_no>').

    The bucket depends only on the line's identity, so a split built on it is
    the same whatever the partitioning, the executor count or the run.
    """
    key = F.concat(F.lit(f"{seed}:"), file_name, F.lit(":"), line_no.cast("string"))
    return F.pmod(F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint"), F.lit(100))


def is_test_row(file_name: Column, line_no: Column, seed: int = 11, test_percent: int = 20) -> Column:
    return holdout_bucket(file_name, line_no, seed) >= F.lit(100 - test_percent)


def format_number(x: Column) -> Column:
    """A double as text: whole numbers keep '.0', as in 3.0 or -2.5."""
    return x.cast("double").cast("string")


def format_dense(values: Column) -> Column:
    """An array of doubles as '[v1,v2,...]'."""
    return F.concat(F.lit("["), F.array_join(F.transform(values, format_number), ","), F.lit("]"))


def format_sparse(size: Column, indices: Column, values: Column) -> Column:
    """A sparse vector as '(size,[i1,i2],[v1,v2])' with 0-based indices."""
    return F.concat(
        F.lit("("), size.cast("string"), F.lit(",["),
        F.array_join(F.transform(indices, lambda i: i.cast("string")), ","),
        F.lit("],["),
        F.array_join(F.transform(values, format_number), ","),
        F.lit("])"),
    )


def format_csv(values: Column) -> Column:
    """An array of doubles as 'v1,v2,...' with no spaces."""
    return F.array_join(F.transform(values, format_number), ",")
