"""Warehouse tables as Parquet folders below one root, and input tables.

``raw_jobs`` and ``fact_jobs`` are partitioned by ``run_date`` so that load
windows and the fact replay guard read only the days they touch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.schemas import PARTITIONED_BY_RUN_DATE, TABLES
from jobmart.sources.batches import publish_version, read_batches, write_batch


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select and cast the columns of table ``name`` in declared order."""
    schema = TABLES[name]
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read input table ``<data_dir>/<name>.parquet`` conformed to its schema.

    Casting after the scan keeps column pruning and filter pushdown: Catalyst
    sees through the projection to the Parquet reader.
    """
    return conform(spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet"), name)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Full scan of a warehouse table; a table never written reads as empty."""
    return conform(read_batches(spark, table_path(root, name), TABLES[name]), name)


def _partition(name: str) -> str | None:
    return "run_date" if name in PARTITIONED_BY_RUN_DATE else None


def append_table(df: DataFrame, root: str, name: str) -> None:
    """Append a batch to a table, without deduplication; readers see all of it or nothing."""
    write_batch(conform(df, name), table_path(root, name), partition=_partition(name))


def replace_table(df: DataFrame, root: str, name: str) -> None:
    """Replace a table's rows; readers see the old ones until all new ones are written."""
    write_batch(conform(df, name), table_path(root, name), replace=True, partition=_partition(name))


def replace_together(tables: dict[str, DataFrame], root: str) -> None:
    """Replace several tables; readers see the old rows of all of them, or the new ones."""
    version = uuid.uuid4().hex
    for name, df in tables.items():
        write_batch(conform(df, name), table_path(root, name), replace=True, partition=_partition(name), version=version)
    name, df = next(iter(tables.items()))
    publish_version(df.sparkSession, table_path(root, name), version)
