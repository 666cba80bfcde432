"""Small helpers for operators that work on Arrow batches inside Spark tasks."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

#: Rows are handed back to Spark in batches of about this many bytes, so one
#: batch of very long texts never has to fit in memory twice.
BATCH_BYTES = 8 << 20


def map_rows(
    df: DataFrame,
    columns: list[str],
    schema: str,
    arrow_schema: pa.Schema,
    start: Callable[[], Callable[..., Iterable[tuple]]],
) -> DataFrame:
    """Apply a Python function to every row of ``df``, batch-wise through Arrow.

    ``start`` runs once per task and returns the function that turns one row's
    ``columns`` into output tuples in the order of ``arrow_schema``.  Other
    columns of ``df`` are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seek_cycles_rarely()
        convert = start()
        for batch in batches:
            rows = (row for values in zip(*(c.to_pylist() for c in batch.columns)) for row in convert(*values))
            yield from to_batches(rows, arrow_schema)

    return df.select(*columns).mapInArrow(run, schema)


def seek_cycles_rarely() -> None:
    """Tasks make millions of small objects without cycles, so Python needn't look for any often."""
    gc.set_threshold(200_000, 50, 50)


def to_batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Pack tuples into record batches of bounded size."""
    held: list[tuple] = []
    size = 0
    for row in rows:
        held.append(row)
        size += 16 * len(row) + sum(_bytes(v) for v in row)
        if size >= BATCH_BYTES:
            yield _pack(held, schema)
            held, size = [], 0
    if held:
        yield _pack(held, schema)


def _bytes(value) -> int:
    if isinstance(value, (str, bytes)):
        return len(value)
    return getattr(value, "nbytes", 0)


def _pack(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(column, type=field.type) for column, field in zip(zip(*rows), schema)], schema=schema
    )
