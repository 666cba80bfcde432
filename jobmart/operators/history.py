"""Posting histories: listing periods, field changes and run-over-run churn.

Windows here are partitioned by job_id.  A posting has at most one listing per
run, so a partition is bounded by the number of runs, not by the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A gap longer than this between two sightings starts a new listing period.
PERIOD_GAP_HOURS = 36

# Fields compared between consecutive listings of a posting, in output order.
TRACKED_FIELDS = ("company", "title", "location", "is_remote", "posted_date")


def listing_periods(listings: DataFrame, gap_hours: int = PERIOD_GAP_HOURS) -> DataFrame:
    """Continuous listing periods per posting, split at gaps over ``gap_hours``."""
    w = Window.partitionBy("job_id").orderBy("run_time")
    prev = F.lag("run_time").over(w)
    starts = listings.select("job_id", "run_time").withColumn(
        "_new",
        F.when(prev.isNull() | ((F.unix_seconds("run_time") - F.unix_seconds(prev)) > gap_hours * 3600), 1)
        .otherwise(0),
    )
    numbered = starts.withColumn(
        "period_no", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int")
    )
    return numbered.groupBy("job_id", "period_no").agg(
        F.min("run_time").alias("start_time"),
        F.max("run_time").alias("end_time"),
        F.count(F.lit(1)).alias("n_runs"),
    )


def posting_change_log(listings: DataFrame) -> DataFrame:
    """One row per tracked field that changed between consecutive listings."""
    w = Window.partitionBy("job_id").orderBy("run_time")
    texts = [F.col(f).cast("string").alias(f) for f in TRACKED_FIELDS]
    base = listings.select("job_id", "run_id", "run_time", *texts)
    lagged = base.select(
        "job_id", "run_id",
        F.row_number().over(w).alias("_n"),
        *[F.col(f) for f in TRACKED_FIELDS],
        *[F.lag(f).over(w).alias(f"_prev_{f}") for f in TRACKED_FIELDS],
    ).filter(F.col("_n") > 1)
    changes = F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f"_prev_{f}").alias("old_value"), F.col(f).alias("new_value"))
        for f in TRACKED_FIELDS
    ])
    return lagged.select("job_id", "run_id", F.explode(changes).alias("c")).filter(
        ~F.col("c.old_value").eqNullSafe(F.col("c.new_value"))
    ).select("job_id", "run_id", "c.field", "c.old_value", "c.new_value")


def run_over_run_churn(listings: DataFrame) -> DataFrame:
    """Per loaded run: postings listed, new since the previous run, and gone."""
    per_run = listings.groupBy("run_id").agg(
        F.min("run_time").alias("run_time"), F.count(F.lit(1)).alias("n_listed")
    )
    # One row per run: bounded by the fetch schedule, not by the data volume.
    runs = per_run.select(
        "run_id", "n_listed",
        F.lag("run_id").over(Window.orderBy("run_time", "run_id")).alias("prev_run_id"),
    )
    cur = listings.select("job_id", "run_id")
    prev = listings.select("job_id", F.col("run_id").alias("prev_run_id"))
    kept = (
        cur.join(runs.select("run_id", "prev_run_id").filter(F.col("prev_run_id").isNotNull()), "run_id")
        .join(prev, ["job_id", "prev_run_id"])
        .groupBy("run_id").agg(F.count(F.lit(1)).alias("n_kept"))
    )
    prev_size = runs.select(F.col("run_id").alias("prev_run_id"), F.col("n_listed").alias("n_prev"))
    out = runs.join(kept, "run_id", "left").join(prev_size, "prev_run_id", "left")
    n_kept = F.coalesce("n_kept", F.lit(0))
    return out.select(
        "run_id", "prev_run_id", "n_listed",
        (F.col("n_listed") - n_kept).cast("long").alias("n_new"),
        (F.coalesce("n_prev", F.lit(0)) - n_kept).cast("long").alias("n_gone"),
    )
