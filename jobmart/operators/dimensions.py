"""Insert-only dimensions: members a batch adds, keyed after the stored maximum.

Stored rows are never returned or changed (first-seen attributes stay).  New
members are found by aggregating the batch on the natural key (partial per
task, so a hot company costs little) and anti-joining the stored keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.functions.calendar import calendar_attributes, date_spine
from jobmart.operators.keys import max_key, number_rows


def _stamped(df: DataFrame, now, *names: str) -> DataFrame:
    ts = F.lit(now).cast("timestamp_ntz")
    return df.select("*", *[ts.alias(n) for n in names])


def _keyed(new: DataFrame, existing: DataFrame, key: str, natural: str) -> DataFrame:
    base = max_key(existing, key)
    return number_rows(new, [F.col(natural).asc()], key, start=base)


def new_companies(stage: DataFrame, existing: DataFrame, now) -> DataFrame:
    """Company names of the batch the dimension lacks (exact text; '' is a member)."""
    names = stage.select("company_name").filter(F.col("company_name").isNotNull()).distinct()
    new = names.join(existing.select("company_name"), "company_name", "left_anti")
    keyed = _keyed(new, existing, "company_key", "company_name")
    return _stamped(keyed.select("company_key", "company_name"), now, "dss_create_time", "dss_update_time")


def new_locations(stage: DataFrame, existing: DataFrame, now) -> DataFrame:
    """Location texts the dimension lacks, with their parts and a remote flag:
    false if any row of the batch says false, else true if any says true, else NULL."""
    members = stage.filter(F.col("location").isNotNull()).groupBy("location").agg(
        F.first("city").alias("city"), F.first("state").alias("state"),
        F.first("country").alias("country"),
        F.min("is_remote").alias("is_remote"),  # false sorts before true; NULLs are ignored
    )
    new = members.join(existing.select("location"), "location", "left_anti")
    keyed = _keyed(new, existing, "location_key", "location")
    return _stamped(
        keyed.select("location_key", "city", "state", "country", "is_remote", "location"),
        now, "dss_create_time", "dss_update_time",
    )


def new_job_titles(stage: DataFrame, existing: DataFrame, now) -> DataFrame:
    """Job titles the dimension lacks, with their seniority level."""
    members = stage.filter(F.col("job_title").isNotNull()).groupBy("job_title").agg(
        F.first("seniority_level").alias("seniority_level")
    )
    new = members.join(existing.select("job_title"), "job_title", "left_anti")
    keyed = _keyed(new, existing, "job_title_key", "job_title")
    return _stamped(keyed.select("job_title_key", "job_title", "seniority_level"), now,
                    "dss_create_time", "dss_update_time")


def calendar(spark: SparkSession) -> DataFrame:
    """All days of the date dimension with their attributes (no audit column)."""
    return date_spine(spark).select(*calendar_attributes("full_date"))


def new_dates(spark: SparkSession, existing: DataFrame, now) -> DataFrame:
    """Calendar days the date dimension lacks.  The calendar is a fixed 29,585
    rows, so the stored dates are broadcast for the anti-join."""
    new = calendar(spark).join(F.broadcast(existing.select("full_date")), "full_date", "left_anti")
    cols = [f.name for f in calendar(spark).schema.fields]
    return _stamped(new.select(*cols), now, "dss_create_time")
