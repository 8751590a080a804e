"""Columns computed from Arrow batches, appended to whatever columns a table has."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

#: Bytes of text handled at a time inside one batch, so that long documents do not add up.
SLICE_BYTES = 8 << 20


def pieces(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES):
    """``batch`` in slices of about ``limit`` bytes of ``column``, which holds texts or lists of 64-bit values."""
    values = batch.column(column)
    lengths = pc.multiply(pc.list_value_length(values), 8) if pa.types.is_list(values.type) else pc.binary_length(values)
    lengths = pc.fill_null(lengths, 0).to_pylist()
    start = total = 0
    for i, n in enumerate(lengths):
        if total + n > limit and i > start:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += n
    if start < len(lengths):
        yield batch.slice(start)


def texts(batch: pa.RecordBatch, column: str) -> list[bytes | None]:
    """UTF-8 bytes of a string column."""
    return batch.column(column).cast(pa.large_binary()).to_pylist()


def with_results(
    docs: DataFrame, text: str, prepare: Callable[[], Callable[[pa.RecordBatch], list[list]]], fields: list[T.StructField]
) -> DataFrame:
    """``docs`` with columns ``fields``, made by ``prepare()(batch)``: a list of values for each field.

    ``prepare`` runs once in each task. Existing columns of the new names are replaced, whatever their case.
    """
    new = {f.name.lower() for f in fields}
    kept = [f for f in docs.schema.fields if f.name.lower() not in new]
    types = [to_arrow_type(f.dataType) for f in fields]

    def run(batches):
        compute = prepare()
        for batch in batches:
            for part in pieces(batch, text):
                made = [pa.array(values, kind) for values, kind in zip(compute(part), types)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(f.name) for f in kept] + made, names=[f.name for f in kept] + [f.name for f in fields]
                )

    return docs.mapInArrow(run, T.StructType([*kept, *fields]))


def keep_rows(docs: DataFrame, text: str, prepare: Callable[[], Callable[[pa.RecordBatch], list[bool]]]) -> DataFrame:
    """The rows of ``docs`` for which ``prepare()(batch)`` is true, with all their columns."""

    def run(batches):
        wanted = prepare()
        for batch in batches:
            for part in pieces(batch, text):
                yield part.filter(pa.array(wanted(part), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def hashed_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """About ``size`` rows at most, chosen by a hash of ``key``, the same ones on every run."""
    total = max(rows.count(), 1)
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(key).cast("string")), F.lit(total)) < size)
