"""The stage layer: cleaned, classified postings and the checks that gate it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobmart.functions.parsing import date_key, epoch_seconds, epoch_to_date
from jobmart.functions.text import experience_level, split_location, strip_html, strip_ws, title_seniority

# Load columns a stage row cannot be written without, in report order.
REQUIRED_FIELDS = ("job_id", "company_name", "role", "location", "description")
# The stage table's key; two rows with one key block the batch.
STAGE_KEY = ("job_id", "posted_time", "run_id")


def posted_date(load_posted_time) -> Column:
    """The UTC date of integer epoch seconds given as text; NULL when unreadable."""
    return epoch_to_date(epoch_seconds(load_posted_time))


def stage_rows(load: DataFrame, now, keep: tuple[str, ...] = ()) -> DataFrame:
    """Clean and classify flattened load rows into stage columns.

    Extra columns named in ``keep`` (such as ``raw_id``) are carried first.
    """
    city, state, country = split_location("location")
    posted = posted_date("posted_time")
    description = strip_html("description")
    return load.select(
        *keep,
        "job_id",
        strip_ws("company_name").alias("company_name"),
        F.col("role").alias("job_title"),
        title_seniority("role").alias("seniority_level"),
        "location",
        city.alias("city"), state.alias("state"), country.alias("country"),
        "is_remote",
        posted.alias("posted_time"),
        date_key(posted).alias("posted_date_key"),
        description.alias("job_description"),
        experience_level(description).alias("experience_level"),
        "source_url",
        F.col("run_date").cast("date").alias("run_date"),
        "run_id",
        F.lit(now).cast("timestamp_ntz").alias("dss_update_time"),
    )


def missing_fields(load: DataFrame) -> Column:
    """Array naming each missing required field, then 'posted_time' if unreadable."""
    names = [F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED_FIELDS]
    names.append(F.when(posted_date("posted_time").isNull(), F.lit("posted_time")))
    return F.array_compact(F.array(*names))


def required_field_violations(load: DataFrame) -> DataFrame:
    """Rows staging would reject for a missing field: raw_id, job_id, run_id, missing."""
    return load.select("raw_id", "job_id", "run_id", missing_fields(load).alias("missing")).filter(
        F.size("missing") > 0
    )


def stage_duplicate_groups(load: DataFrame) -> DataFrame:
    """(job_id, posted_time, run_id) groups with more than one row; NULLs group together."""
    keyed = load.select("job_id", posted_date("posted_time").alias("posted_time"), "run_id")
    return keyed.groupBy(*STAGE_KEY).agg(F.count(F.lit(1)).alias("n_rows")).filter(F.col("n_rows") > 1)


def row_reasons(load: DataFrame) -> DataFrame:
    """Every row with all reasons why staging would reject it, in order: 'remote', missing
    fields, 'posted_time', 'duplicate' (another row has its key; NULLs are equal).

    Columns: raw_id, job_id, run_id, run_date, reasons, and ``is_first``: true for the row
    with the smallest raw_id among a key's rows that have no other reason.  Repeated keys
    are found by aggregation and joined back without the texts.
    """
    return with_duplicates(own_reasons(load))


def own_reasons(load: DataFrame) -> DataFrame:
    """Keys of every row, without its texts, and its reasons apart from 'duplicate'."""
    own = F.array_compact(F.array(F.when(F.col("remote_error"), F.lit("remote"))))
    return load.select("raw_id", "job_id", "run_id", F.col("run_date").cast("date").alias("run_date"),
                       posted_date("posted_time").alias("_posted"), F.concat(own, missing_fields(load)).alias("_own"))


def with_duplicates(slim: DataFrame) -> DataFrame:
    """:func:`row_reasons` from the rows of :func:`own_reasons`, which it reads twice."""
    sound = F.size("_own") == 0
    repeated = slim.groupBy(F.col("job_id").alias("_k1"), F.col("_posted").alias("_k2"), F.col("run_id").alias("_k3")).agg(
        F.count(F.lit(1)).alias("_n"), F.min(F.when(sound, F.col("raw_id"))).alias("_first")
    ).filter(F.col("_n") > 1)
    same_key = F.col("job_id").eqNullSafe(F.col("_k1")) & F.col("_posted").eqNullSafe(F.col("_k2")) & F.col("run_id").eqNullSafe(F.col("_k3"))
    duplicate = F.when(F.col("_n").isNotNull(), F.array(F.lit("duplicate"))).otherwise(F.array().cast("array<string>"))
    return slim.join(repeated, same_key, "left").select(
        "raw_id", "job_id", "run_id", "run_date", F.concat("_own", duplicate).alias("reasons"),
        (sound & (F.col("_n").isNull() | (F.col("raw_id") == F.col("_first")))).alias("is_first"),
    )


def quarantine_reasons(load: DataFrame) -> DataFrame:
    """Every row that would fail staging, with all its reasons (see :func:`row_reasons`)."""
    return row_reasons(load).filter(F.size("reasons") > 0).select("raw_id", "job_id", "run_id", "reasons")


def rejected_dates(load: DataFrame) -> DataFrame:
    """Run dates with rows that would fail staging: ``run_date`` and the distinct ``reasons``."""
    return _per_date(load).filter(F.size("reasons") > 0).select("run_date", "reasons")


def _per_date(load: DataFrame) -> DataFrame:
    # There are few different lists of reasons, so a date's set of them stays small.
    reasons = F.array_sort(F.array_distinct(F.flatten(F.collect_set("reasons"))))
    return row_reasons(load).groupBy("run_date").agg(F.count(F.lit(1)).alias("n_rows"), reasons.alias("reasons"))


def stageable_windows(load: DataFrame) -> DataFrame:
    """The run-date windows that can be staged, and the dates between them that can't.

    A window with ``stageable`` true is a longest stretch of run dates without a rejected one;
    dates without rows don't matter.  Each rejected date is a window of its own, with its reasons.
    """
    stageable = F.size("reasons") == 0
    by_date = Window.orderBy("run_date")  # one row for each date
    marked = _per_date(load).select(
        "*", stageable.alias("stageable"), F.count_if(~stageable).over(by_date).alias("_rejected_so_far")
    )
    return marked.groupBy("stageable", "_rejected_so_far").agg(
        F.min("run_date").alias("start_date"), F.max("run_date").alias("end_date"),
        F.count(F.lit(1)).alias("n_dates"), F.sum("n_rows").alias("n_rows"), F.first("reasons").alias("reasons"),
    ).select("start_date", "end_date", "stageable", "n_dates", "n_rows", "reasons")
