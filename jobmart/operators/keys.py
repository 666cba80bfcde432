"""Dense, ordered 64-bit keys without sending all rows to one task.

``row_number() OVER (ORDER BY ...)`` with no partition runs in a single task.
Instead the rows are range-partitioned on the ordering, sorted within each
partition and checkpointed (range bounds are sampled, so a recomputation must
not move rows between partitions).  A row's number is then the count of rows
in earlier partitions plus its index within its own partition.  Only one
count per partition is aggregated in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobmart.session import materialize

_INDEX_BITS = 33  # monotonically_increasing_id keeps the in-partition index in the low 33 bits


def number_rows(df: DataFrame, order: list[Column], name: str, start: int = 0,
                partitions: int | None = None) -> DataFrame:
    """Add ``name`` = start + 1, start + 2, ... following ``order``.

    Give a unique ordering: ties are numbered in an arbitrary order, fixed
    once the checkpoint is taken.
    """
    spark = df.sparkSession
    n = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ordered = materialize(df.repartitionByRange(n, *order).sortWithinPartitions(*order))
    mono = F.monotonically_increasing_id()
    indexed = ordered.withColumn("_mono", mono).select(
        "*",
        F.shiftright("_mono", _INDEX_BITS).alias("_part"),
        (F.col("_mono") - F.shiftleft(F.shiftright("_mono", _INDEX_BITS), _INDEX_BITS)).alias("_idx"),
    )
    counts = indexed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # One row per partition, so the offsets table is bounded by the partition count.
    offsets = counts.select("_part", (F.sum("_n").over(running) - F.col("_n")).alias("_offset"))
    out = indexed.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.lit(start) + F.col("_offset") + F.col("_idx") + 1).cast("long")
    )
    return out.drop("_mono", "_part", "_idx", "_offset")


def max_key(df: DataFrame, column: str) -> int:
    """Largest stored key, 0 for an empty table (one scalar to the driver)."""
    value = df.agg(F.max(column)).first()[0]
    return int(value) if value is not None else 0
