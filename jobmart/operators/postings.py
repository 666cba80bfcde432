"""Per-posting cleaning and classification over raw rows.

Each function takes the raw layer (or any frame with ``raw_id`` and
``payload``) and returns one row per input row.  The payload is parsed once
with ``from_json``; Catalyst prunes the parse to the fields a query uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.functions.parsing import as_written, date_key, epoch_seconds, epoch_to_date, posting_fields, remote_flag
from jobmart.functions.text import experience_level, split_location, strip_html, strip_ws, title_seniority


def with_fields(raw: DataFrame) -> DataFrame:
    """Adds struct column ``p`` with the posting's text fields."""
    return raw.withColumn("p", posting_fields("payload"))


def stripped_descriptions(raw: DataFrame) -> DataFrame:
    """raw_id, description, job_description (tags removed)."""
    p = with_fields(raw)
    return p.select("raw_id", F.col("p.description").alias("description")).withColumn(
        "job_description", strip_html("description")
    )


def experience_levels(raw: DataFrame) -> DataFrame:
    """raw_id, experience_level from the tag-free description."""
    return with_fields(raw).select(
        "raw_id", experience_level(strip_html("p.description")).alias("experience_level")
    )


def title_seniorities(raw: DataFrame) -> DataFrame:
    """raw_id, job_title, seniority_level."""
    return with_fields(raw).select(
        "raw_id", F.col("p.title").alias("job_title"),
        title_seniority("p.title").alias("seniority_level"),
    )


def split_locations(raw: DataFrame) -> DataFrame:
    """raw_id, location, city, state, country."""
    city, state, country = split_location("p.location")
    return with_fields(raw).select(
        "raw_id", F.col("p.location").alias("location"),
        city.alias("city"), state.alias("state"), country.alias("country"),
    )


def trimmed_company_names(raw: DataFrame) -> DataFrame:
    """raw_id, company_name_raw, company_name (outer whitespace removed)."""
    return with_fields(raw).select(
        "raw_id", F.col("p.company_name").alias("company_name_raw"),
        strip_ws("p.company_name").alias("company_name"),
    )


def posted_dates(raw: DataFrame, keep: tuple[str, ...] = ("raw_id",)) -> DataFrame:
    """``keep``, posted_time (text), posted_date, posted_date_key."""
    secs = epoch_seconds("p.created_at")
    return with_fields(raw).select(
        *keep, as_written("payload", "created_at", "p.created_at").alias("posted_time"),
        epoch_to_date(secs).alias("posted_date"),
        date_key(epoch_to_date(secs)).alias("posted_date_key"),
    )


def remote_flags(raw: DataFrame) -> DataFrame:
    """raw_id, remote_text, is_remote, is_error."""
    flag, error = remote_flag("p.remote")
    return with_fields(raw).select(
        "raw_id", F.col("p.remote").alias("remote_text"),
        flag.alias("is_remote"), error.alias("is_error"),
    )
