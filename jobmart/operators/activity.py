"""Hiring-activity analytics over the listing grain.

All of these are aggregations with partial (map-side) aggregation before the
shuffle, so a hot company, city or day costs one partial row per map task
rather than all its rows in one reducer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobmart.functions.calendar import CALENDAR_END, CALENDAR_START
from jobmart.functions.parsing import posting_lists
from jobmart.functions.text import strip_html
from jobmart.operators.listings import first_row_per


def _month(col: str = "run_date"):
    return F.trunc(F.col(col), "month")


def _ratio(num, den):
    return F.when(den > 0, num.cast("double") / den.cast("double"))


def postings_per_company_week(listings: DataFrame) -> DataFrame:
    """Distinct postings and listings per company and ISO week of the run date."""
    return listings.groupBy(
        "company",
        F.extract(F.lit("YEAROFWEEK"), "run_date").cast("int").alias("iso_year"),
        F.weekofyear("run_date").cast("int").alias("iso_week"),
    ).agg(
        F.countDistinct("job_id").alias("n_postings"),
        F.count(F.lit(1)).alias("n_listings"),
    )


def remote_share_by_country(listings: DataFrame) -> DataFrame:
    """Remote listings per country text and month, and their share of known flags."""
    agg = listings.groupBy("country", _month().alias("month")).agg(
        F.count(F.lit(1)).alias("n_listings"),
        F.count_if(F.col("is_remote")).alias("n_remote"),
        F.count("is_remote").alias("n_known"),
    )
    return agg.withColumn("remote_share", _ratio(F.col("n_remote"), F.col("n_known")))


def seniority_mix_by_month(listings: DataFrame) -> DataFrame:
    """Distinct postings per month, title seniority and description experience level."""
    return listings.groupBy(_month().alias("month"), "seniority_level", "experience_level").agg(
        F.countDistinct("job_id").alias("n_postings")
    )


def company_posting_counts(listings: DataFrame) -> DataFrame:
    return listings.filter(F.col("company").isNotNull()).groupBy("company").agg(
        F.countDistinct("job_id").alias("n_postings"), F.count(F.lit(1)).alias("n_listings")
    )


def top_hiring_companies(listings: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` companies with the most distinct postings, ranked 1..k.

    The limit is applied by a top-k sort (each task keeps k rows) before the
    ranks are numbered, so no window runs over all companies.
    """
    order = [F.col("n_postings").desc(), F.col("company").asc()]
    top = company_posting_counts(listings).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "company", "n_postings", "n_listings",
    )


def posting_lifetime(listings: DataFrame) -> DataFrame:
    """First and last sighting, runs listed and creation-to-listing delay per posting.

    ``listings`` must carry ``created_epoch`` (epoch seconds).
    """
    agg = listings.groupBy("job_id").agg(
        F.min("run_time").alias("first_seen"),
        F.max("run_time").alias("last_seen"),
        F.count(F.lit(1)).alias("n_runs"),
        F.min_by("created_epoch", "run_time").alias("created_epoch"),
    )
    seconds = F.unix_seconds("last_seen") - F.unix_seconds("first_seen")
    return agg.select(
        "job_id", "first_seen", "last_seen", "n_runs",
        F.floor(seconds / 86400).cast("int").alias("days_listed"),
        F.timestamp_seconds("created_epoch").alias("created_at"),
        ((F.unix_seconds("first_seen") - F.col("created_epoch")) / 3600.0).alias("first_listing_hours"),
    )


def reposted_postings(dated: DataFrame) -> DataFrame:
    """Postings listed with two or more posted dates.

    ``dated`` holds one row per raw row with job_id, run_id and posted_date.
    Deduplicated to (job_id, run_id, posted_date) first, so later steps see at
    most one row per date and run.
    """
    per_date = dated.filter(F.col("job_id").isNotNull() & F.col("posted_date").isNotNull()).select(
        "job_id", "run_id", "posted_date"
    ).distinct()
    per_job = per_date.groupBy("job_id").agg(
        F.countDistinct("posted_date").alias("n_dates"),
        F.min("posted_date").alias("first_date"),
        F.max("posted_date").alias("last_date"),
    ).filter(F.col("n_dates") >= 2)
    runs_with_two = per_date.groupBy("job_id", "run_id").count().filter(F.col("count") >= 2).groupBy(
        "job_id"
    ).agg(F.count(F.lit(1)).alias("n_runs_with_two"))
    return per_job.join(runs_with_two, "job_id", "left").select(
        "job_id", "n_dates", "first_date", "last_date",
        F.coalesce("n_runs_with_two", F.lit(0)).cast("long").alias("n_runs_with_two"),
    )


def city_weekly_trend(listings: DataFrame) -> DataFrame:
    """Distinct postings per city text and week (Monday), with the previous week's count."""
    weekly = listings.groupBy("city", F.date_trunc("week", "run_date").cast("date").alias("week")).agg(
        F.countDistinct("job_id").alias("n_postings")
    )
    prev = weekly.select(
        F.col("city").alias("p_city"), F.date_add("week", 7).alias("p_week"),
        F.col("n_postings").alias("p_n"),
    )
    joined = weekly.join(
        prev, weekly["city"].eqNullSafe(prev["p_city"]) & (weekly["week"] == prev["p_week"]), "left"
    )
    prev_n = F.coalesce(F.col("p_n"), F.lit(0)).cast("long")
    return joined.select(
        "city", "week", "n_postings", prev_n.alias("prev_week_postings"),
        (F.col("n_postings") - prev_n).alias("change"),
    )


def company_footprint(listings: DataFrame) -> DataFrame:
    """Cities, titles, remote share and active span per company."""
    city = F.when(F.col("city") != F.lit(""), F.col("city"))
    agg = listings.filter(F.col("company").isNotNull()).groupBy("company").agg(
        F.countDistinct("job_id").alias("n_postings"),
        F.countDistinct(city).alias("n_cities"),
        F.countDistinct("title").alias("n_titles"),
        F.count_if(F.col("is_remote")).alias("_remote"),
        F.count("is_remote").alias("_known"),
        F.min("run_date").alias("first_run_date"),
        F.max("run_date").alias("last_run_date"),
    )
    return agg.select(
        "company", "n_postings", "n_cities", "n_titles",
        _ratio(F.col("_remote"), F.col("_known")).alias("remote_share"),
        "first_run_date", "last_run_date",
    )


def payload_labels() -> Column:
    """The payload's tags and job types as ``(kind, label)``."""
    lists = posting_lists("payload")

    def labelled(name: str, kind: str) -> Column:
        given = F.coalesce(lists[name], F.array().cast("array<string>"))
        return F.transform(given, lambda label: F.struct(F.lit(kind).alias("kind"), label.alias("label")))

    return F.concat(labelled("tags", "tag"), labelled("job_types", "job_type"))


def tag_trends(listings: DataFrame) -> DataFrame:
    """Distinct postings per month, list kind ('tag' or 'job_type') and label.

    ``listings`` must carry ``labels`` (:func:`payload_labels`).
    """
    labels = listings.select("job_id", _month().alias("month"), F.inline("labels"))
    return labels.filter(F.col("label").isNotNull()).groupBy("month", "kind", "label").agg(
        F.countDistinct("job_id").alias("n_postings")
    )


def plain_description() -> Column:
    """The payload's description without tags."""
    return strip_html(F.from_json("payload", "description string").getField("description"))


def description_length_by_level(listings: DataFrame) -> DataFrame:
    """Tag-free description length (code points) per experience level.

    Each posting counts once, by its first loaded listing.  ``listings`` must carry ``n_chars``.
    """
    n = F.col("n_chars").cast("long")
    return first_row_per(listings.select("job_id", "raw_id", "experience_level", "n_chars"), ["job_id"]).groupBy("experience_level").agg(
        F.count(F.lit(1)).alias("n_postings"),
        F.min(n).alias("min_chars"),
        F.max(n).alias("max_chars"),
        F.avg(n).alias("avg_chars"),
    )


def out_of_calendar_postings(listings: DataFrame, start: dt.date = CALENDAR_START,
                             end: dt.date = CALENDAR_END) -> DataFrame:
    """Postings with a posted date outside the calendar of the date dimension."""
    outside = listings.filter(
        F.col("posted_date").isNotNull()
        & ((F.col("posted_date") < F.lit(start)) | (F.col("posted_date") > F.lit(end)))
    )
    return outside.groupBy("job_id").agg(
        F.min("posted_date").alias("posted_date"),
        F.count(F.lit(1)).alias("n_listings"),
        F.min("run_id").alias("first_run_id"),
    )
