"""Text exports in furrow's line formats.

Each ``*_lines`` function builds the text column (so it can be checked or
joined back by key) and each ``write_*`` writes it with ``DataFrame.write.text``,
failing if the folder exists, so a rerun never mixes with old output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.functions.text import format_csv, format_dense, format_number, format_sparse


def prediction_text(vector_text: Column, prediction_text_col: Column) -> Column:
    return F.concat(vector_text, F.lit("--"), prediction_text_col)


def dense_prediction_lines(df: DataFrame, prediction: str = "prediction", as_int: bool = False) -> DataFrame:
    """'[v1,...]--p' per row; cluster numbers print as integers."""
    p = F.col(prediction).cast("string") if as_int else format_number(F.col(prediction))
    return df.select("file_name", "line_no", prediction_text(format_dense(F.col("features")), p).alias("text"))


def sparse_prediction_lines(df: DataFrame, prediction: str = "prediction", as_int: bool = False) -> DataFrame:
    """'(size,[i...],[v...])--p' per row with 0-based indices."""
    p = F.col(prediction).cast("string") if as_int else format_number(F.col(prediction))
    vec = format_sparse(F.col("size"), F.col("indices"), F.col("values"))
    return df.select("file_name", "line_no", prediction_text(vec, p).alias("text"))


def recommendation_lines(df: DataFrame, id_col: str, other_col: str) -> DataFrame:
    """One line per id: 'id--other:score,other:score', best first.

    Expects one row per (id, rank); ranks are bounded (ten per id), so the
    per-id list is small whatever the table size.
    """
    pairs = F.sort_array(
        F.collect_list(F.struct(F.col("rank"), F.concat(F.col(other_col).cast("string"), F.lit(":"),
                                                        F.col("score").cast("string")).alias("t")))
    )
    return (
        df.groupBy(id_col)
        .agg(pairs.alias("p"))
        .select(id_col, F.concat(F.col(id_col).cast("string"), F.lit("--"),
                                 F.array_join(F.transform("p", lambda e: e["t"]), ",")).alias("text"))
    )


def itemset_lines(df: DataFrame) -> DataFrame:
    """'[a,b]: 3' per itemset with its rank."""
    text = F.concat(F.lit("["), F.array_join("items", ","), F.lit("]: "), F.col("freq").cast("string"))
    return df.select(F.col("rank").cast("int").alias("rank"), text.alias("text"))


def vector_lines(df: DataFrame, with_label: bool) -> DataFrame:
    """'label,f1,...' (or 'f1,...') lines that the dense readers accept."""
    body = format_csv(F.col("features"))
    if with_label:
        body = F.concat(format_number(F.col("label")), F.lit(","), body)
    return df.select("file_name", "line_no", body.alias("text"))


def write_text(lines: DataFrame, path: str) -> None:
    """Write the ``text`` column as text files; fails if ``path`` exists."""
    lines.select("text").write.mode("errorifexists").text(path)


def write_single_text_file(lines: DataFrame, path: str, order_by: str) -> None:
    """Write ``text`` in ``order_by`` order to one file.

    One task sorts and writes all lines, which is the cost of a single ordered file.
    """
    lines.repartition(1).sortWithinPartitions(order_by).select("text").write.mode("errorifexists").text(path)
