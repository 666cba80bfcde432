"""The load layer: raw postings of a run-date window flattened to columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.functions.parsing import as_written, posting_fields, remote_flag
from jobmart.operators.keys import number_rows


_TEXTS = (("slug", "job_id"), ("title", "role"), ("description", "description"), ("company_name", "company_name"),
          ("location", "location"))


def resolve_window(start: dt.date | None, end: dt.date | None,
                   today: dt.date | None = None) -> tuple[dt.date, dt.date]:
    """Both bounds, or neither (meaning today in UTC); one bound alone is an error."""
    if (start is None) != (end is None):
        raise ValueError("give both start and end of the load window, or neither")
    if start is None:
        today = today or dt.datetime.now(dt.timezone.utc).date()
        return today, today
    return _as_date(start), _as_date(end)


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value).replace("_", "-"))


def in_window(raw: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Raw rows with start <= run_date <= end (a partition filter on run_date)."""
    return raw.filter(F.col("run_date").between(F.lit(start), F.lit(end)))


def flatten_payload(raw: DataFrame) -> DataFrame:
    """The load columns of each raw row, plus ``raw_id``, ``remote_text`` and
    ``remote_error`` (true when the remote value cannot be read)."""
    p = raw.withColumn("p", posting_fields("payload"))
    flag, error = remote_flag("p.remote")
    return p.select(
        "raw_id", "run_id",
        *[as_written("payload", key, f"p.{key}").alias(name) for key, name in _TEXTS],
        flag.alias("is_remote"),
        as_written("payload", "url", "p.url").alias("source_url"),
        as_written("payload", "created_at", "p.created_at").alias("posted_time"),
        F.col("run_date").cast("timestamp_ntz").alias("run_date"),
        F.col("p.remote").alias("remote_text"),
        error.alias("remote_error"),
    )


def number_load_rows(flat: DataFrame, now) -> DataFrame:
    """The load table: ``id`` 1, 2, ... in raw_id order and the batch's load time."""
    numbered = number_rows(flat, [F.col("raw_id").asc()], "id")
    return numbered.select(
        "id", "run_id", "job_id", "role", "description", "company_name", "location", "is_remote",
        "source_url", "posted_time", "run_date", F.lit(now).cast("timestamp_ntz").alias("dss_load_time"),
    )
