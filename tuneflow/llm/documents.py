"""Running a function over documents in Python workers, a few documents at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ROWS_AT_ONCE = 256  # keeps the Python copies of texts small beside the Arrow batch


def text_key() -> Column:
    """Tells apart different texts that carry the same document id."""
    return F.crc32(F.coalesce("text", F.lit("")))


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of Arrow batches as tuples."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(start, ROWS_AT_ONCE)
            yield from zip(*[column.to_pylist() for column in part.columns])


def arrow_schema(schema: str) -> pa.Schema:
    """The Arrow form of a schema such as ``"doc_id long, text string"``; needs a session."""
    return to_arrow_schema(StructType.fromDDL(schema))


def batches_of(results: Iterator[Sequence], kinds: pa.Schema, rows: int = 1 << 16,
               parts: int = ROWS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """Arrow batches of results that each hold the columns of some rows."""

    def batch(columns: list[list]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([_column(c, k.type) for c, k in zip(columns, kinds)],
                                          schema=kinds)

    held: list[list] = [[] for _ in kinds]
    n = 0
    for result in results:
        if not len(result[0]):
            continue
        for column, values in zip(held, result):
            column.append(values)
        n += len(result[0])
        if n >= rows or len(held[0]) >= parts:
            yield batch(held)
            held, n = [[] for _ in kinds], 0
    if n:
        yield batch(held)


def _column(parts: list, kind: pa.DataType) -> pa.Array:
    if isinstance(parts[0], np.ndarray):
        return pa.array(np.concatenate(parts), kind)
    return pa.array([value for part in parts for value in part], kind)


def map_documents(df: DataFrame, work: Callable[..., Sequence], schema: str) -> DataFrame:
    """Rows of ``schema`` from ``work(*row)``, which returns equally long columns for each row."""
    kinds = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return batches_of((work(*row) for row in rows_of(batches)), kinds)

    return df.mapInArrow(run, schema)


def add_columns(df: DataFrame, inputs: Sequence[str], work: Callable[..., Sequence],
                schema: str, drop: Sequence[str] = ()) -> DataFrame:
    """``df`` with the columns of ``schema`` from ``work(*inputs of the row)``.

    Columns of the same name are replaced, ``drop`` leaves some out, and all others pass through.
    """
    added = StructType.fromDDL(schema)
    kept = [c for c in df.columns if c not in (*added.names, *drop)]
    kinds = [field.type for field in to_arrow_schema(added)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                rows = zip(*[part.column(c).to_pylist() for c in inputs])
                new = zip(*[work(*row) for row in rows])
                yield pa.RecordBatch.from_arrays(
                    [part.column(c) for c in kept] + [pa.array(v, k) for v, k in zip(new, kinds)],
                    [*kept, *added.names])

    return df.mapInArrow(run, StructType([df.schema[c] for c in kept] + added.fields))
