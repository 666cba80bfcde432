"""Loading a whole landing folder: every day that it holds, each completely or not at all."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.plans.warehouse import Warehouse
from jobmart.session import materialize
from jobmart.sources.batches import read_batches, write_batch
from jobmart.sources.pages import day_file_problems, day_in_name, read_landing_folder
from jobmart.sources.tables import table_path

FAILED_DAYS = "run_date date, file_name string, reason string"


def failed_days(wh: Warehouse) -> DataFrame:
    """Days that the last load of a folder left out, with each file that can't be read and why."""
    return read_batches(wh.spark, table_path(wh.root, "landing_failed_days"), FAILED_DAYS)


def load_landing_folder(wh: Warehouse, folder: str) -> DataFrame:
    """Append the page files of ``folder`` to the raw layer; return the rows this adds.

    Files are known by names that start ``jobs_<yyyy_MM_dd>_``; others are ignored.  One
    bad name or unreadable file, an empty one included, leaves out its whole day and no
    other.  Pages that are loaded already are skipped, so a second load adds nothing.  All
    days are read in one job and published as one batch, so a stop adds none of them.
    """
    files = read_landing_folder(wh.spark, folder).where(day_in_name("file_name").isNotNull())
    problems = materialize(day_file_problems(files).select(day_in_name("file_name").alias("run_date"), "file_name", "reason"))
    write_batch(problems, table_path(wh.root, "landing_failed_days"), replace=True)
    # One row for each day.
    failed = F.broadcast(problems.select(F.col("run_date").alias("_day")).distinct())
    return wh.append_pages(files.join(failed, day_in_name("file_name") == F.col("_day"), "left_anti"))
