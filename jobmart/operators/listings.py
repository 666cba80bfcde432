"""The listing grain: one clean row per posting and run.

A posting can be loaded several times for one run (a day loaded twice, a page
re-delivered, a listing that shifted while being paged).  Analytics count each
(job_id, run_id) once, taking the row with the smallest raw_id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobmart.functions.parsing import epoch_seconds, epoch_to_date, posting_fields, remote_flag, run_time_of
from jobmart.functions.text import experience_level, split_location, strip_html, strip_ws, title_seniority


def first_row_per(df: DataFrame, keys: list[str], order: str = "raw_id") -> DataFrame:
    """Keep, per key, the row with the smallest ``order`` value.

    ``row_number() <= 1`` lets Spark insert a partial group limit before the
    shuffle, so each map task sends at most one row per key.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order).asc())
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def distinct_run_listings(raw: DataFrame, extras: dict[str, Column] | None = None) -> DataFrame:
    """One row per (job_id, run_id) with job_id not NULL, cleaned and classified.

    Columns: raw_id, job_id, run_id, run_date, run_time, company, title,
    location, city, state, country, seniority_level, experience_level,
    is_remote, posted_date, and ``extras``: columns by name, taken from ``payload``.
    """
    # Parsed before the first row is taken: Spark then sorts and shuffles only the
    # columns that a query goes on to use, not the payload.
    p = raw.filter(F.col("job_id").isNotNull()).withColumn("p", posting_fields("payload"))
    city, state, country = split_location("p.location")
    flag, _ = remote_flag("p.remote")
    secs = epoch_seconds("p.created_at")
    cols = [
        "raw_id", "job_id", "run_id", "run_date",
        run_time_of("run_id").alias("run_time"),
        strip_ws("p.company_name").alias("company"),
        F.col("p.title").alias("title"),
        F.col("p.location").alias("location"),
        city.alias("city"), state.alias("state"), country.alias("country"),
        title_seniority("p.title").alias("seniority_level"),
        experience_level(strip_html("p.description")).alias("experience_level"),
        flag.alias("is_remote"),
        epoch_to_date(secs).alias("posted_date"),
    ]
    cols += [value.alias(name) for name, value in (extras or {}).items()]
    return first_row_per(p.select(*cols), ["job_id", "run_id"])
