"""Counts over landed files that become final once a window has passed.

A file belongs to a window that closes a fixed time after its run.  The files of
open windows are the stream's state.  When the newest landing time has passed the
end of a window, its counts are written once and its files leave the state, so
the state covers the last days, however long the stream runs.

Each micro-batch reads the state that the one before it left and writes its own
under its batch id, so a batch that runs again after a stop takes the place of its
first attempt.  Files are expected in the order of their landing times; one that
comes when its window is already closed is dropped like any late file.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.functions.parsing import run_time_of
from jobmart.functions.text import strip_ws
from jobmart.sources.batches import read_batches, write_batch
from jobmart.sources.pages import page_file_lineage
from jobmart.streaming.landed import first_per_page, read_spread_pages, run_stream

OPEN_FILES = ("run_id string, run_date date, page int, closes_at timestamp, "
              "postings array<struct<company: string, slug: string>>")
DROPPED = "file_name string, run_id string, landed_at timestamp"
_ALLOWANCE = dt.timedelta(hours=48)


def _per_run(files: DataFrame) -> DataFrame:
    totals = files.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_files"), F.sum(F.size("postings")).cast("long").alias("n_postings")
    )
    slugs = files.select("run_id", F.explode("postings.slug").alias("slug")).groupBy("run_id").agg(
        F.countDistinct("slug").alias("n_distinct_postings")
    )
    return totals.join(slugs, "run_id", "left").fillna(0, "n_distinct_postings")


def _per_company_day(files: DataFrame) -> DataFrame:
    listed = files.select("run_date", F.explode("postings").alias("p"))
    return listed.groupBy(F.col("p.company").alias("company"), "run_date").agg(
        F.count(F.lit(1)).alias("n_listings"), F.countDistinct("p.slug").alias("n_postings")
    )


@dataclass(frozen=True)
class WindowCounts:
    """What is counted, and when it becomes final."""

    table: str
    schema: str
    closes_at: Callable[[], Column]
    count: Callable[[DataFrame], DataFrame]


#: Files, postings and distinct postings per run, final 48 hours after the run.
RUN_COUNTS = WindowCounts(
    "stream_run_counts", "run_id string, n_files long, n_postings long, n_distinct_postings long",
    lambda: run_time_of("run_id") + F.lit(_ALLOWANCE), _per_run,
)
#: Listings and distinct postings per company and run date, final 48 hours after the end of the day.
COMPANY_DAY_COUNTS = WindowCounts(
    "stream_company_day_counts", "company string, run_date date, n_listings long, n_postings long",
    lambda: F.date_add("run_date", 1).cast("timestamp") + F.lit(_ALLOWANCE), _per_company_day,
)


def _postings() -> Column:
    parsed = F.transform("data", lambda e: F.from_json(e, "company_name string, slug string"))
    return F.transform(parsed, lambda p: F.struct(strip_ws(p["company_name"]).alias("company"), p["slug"].alias("slug")))


def count_batch(batch: DataFrame, batch_id: int, root: str, rule: WindowCounts) -> None:
    """Add a batch's files to the open windows, and finish the windows that have passed."""
    spark, path = batch.sparkSession, f"{root}/{rule.table}"
    clock = read_batches(spark, f"{path}_clock", "landed_at timestamp", batch_id).agg(F.max("landed_at")).first()[0]
    newest = batch.agg(F.max("landed_at")).first()[0]
    if newest is None:
        return
    now = max(newest, clock or newest)
    named = batch.join(page_file_lineage(batch.select("file_name")).where("not bad_name"), "file_name")
    files = read_spread_pages(named).where("problem is null").withColumn("closes_at", rule.closes_at())
    # Kept with the few values that count, so that the steps below don't parse each page again.
    files = files.withColumn("postings", _postings()).drop("data").persist()
    late = F.coalesce(F.col("landed_at") > F.col("closes_at"), F.lit(True))
    if clock is not None:
        late = late | (F.col("closes_at") < F.lit(clock))
    before = read_batches(spark, f"{path}_open", OPEN_FILES, batch_id)
    fresh = first_per_page(files.where(~late)).join(before, ["run_id", "page"], "left_anti")
    columns = [c.split()[0] for c in OPEN_FILES.split(", ")[:4]]
    files_open = before.unionByName(fresh.select(*columns, "postings")).cache()
    closed = rule.count(files_open.where(F.col("closes_at") < F.lit(now)))
    if not closed.isEmpty():
        write_batch(closed, path, batch_id)
    dropped = files.where(late).select("file_name", "run_id", "landed_at")
    if not dropped.isEmpty():
        write_batch(dropped, f"{path}_dropped", batch_id)
    write_batch(files_open.where(F.col("closes_at") >= F.lit(now)), f"{path}_open", batch_id, replace=True)
    write_batch(spark.createDataFrame([(now,)], "landed_at timestamp"), f"{path}_clock", batch_id, replace=True)
    files_open.unpersist()
    files.unpersist()


def final_counts(spark: SparkSession, root: str, rule: WindowCounts) -> DataFrame:
    """Counts of all windows that have closed, each written once."""
    return read_batches(spark, f"{root}/{rule.table}", rule.schema)


def counts_so_far(spark: SparkSession, root: str, rule: WindowCounts) -> DataFrame:
    """Final counts, and those of the windows that are still open."""
    files_open = read_batches(spark, f"{root}/{rule.table}_open", OPEN_FILES)
    return final_counts(spark, root, rule).unionByName(rule.count(files_open))


def dropped_files(spark: SparkSession, root: str, rule: WindowCounts) -> DataFrame:
    """Readable files that came too late to count."""
    return read_batches(spark, f"{root}/{rule.table}_dropped", DROPPED)


def count_landed_files(source: DataFrame, rule: WindowCounts, root: str, checkpoint: str, once: bool = True):
    """Count postings of landed files as they come, closing windows on the way."""
    return run_stream(source, lambda batch, batch_id: count_batch(batch, batch_id, root, rule), checkpoint, once)
