"""Landed page files: name lineage, content checks and one row per posting.

A page file holds one JSON object whose ``data`` list carries the postings.
Files arrive as rows ``(file_name, content, landed_at)``, either from a table
of landed files or from a landing folder read with :func:`read_landing_folder`.
"""

from __future__ import annotations

import datetime as dt
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.functions.parsing import page_file_parts
from jobmart.functions.text import strip_ws

_DATA = "data array<string>"


def read_landing_folder(spark: SparkSession, folder: str, day: dt.date | None = None) -> DataFrame:
    """Page files of a landing folder as ``(file_name, content, landed_at)``.

    With ``day`` only names starting ``jobs_<yyyy_MM_dd>_`` are listed, so the
    scan never opens other days' files.  Not recursive.  Spark reads no row from an
    empty file, so those are added from the listing, with empty content and without a
    landing time.
    """
    names = f"jobs_{day:%Y_%m_%d}_*" if day is not None else "jobs_*"
    scan = spark.read.format("binaryFile").option("pathGlobFilter", names).load(folder)
    read = scan.withColumn("file_name", F.col("_metadata.file_name"))
    listed = spark.createDataFrame([(unquote(path.rpartition("/")[2]),) for path in scan.inputFiles()], "file_name string")
    empty = listed.join(read.select("file_name"), "file_name", "left_anti")
    return read.select("file_name", F.decode("content", "UTF-8").alias("content"), F.col("modificationTime").alias("landed_at")).unionByName(
        empty.select("file_name", F.lit("").alias("content"), F.lit(None).cast("timestamp").alias("landed_at"))
    )


def day_in_name(file_name) -> Column:
    """The date in a name that starts ``jobs_<yyyy_MM_dd>_``; NULL for other names."""
    return F.try_to_date(F.nullif(F.regexp_extract(file_name, r"\Ajobs_([0-9]{4}_[0-9]{2}_[0-9]{2})_", 1), F.lit("")), "yyyy_MM_dd")


def page_file_lineage(pages: DataFrame) -> DataFrame:
    """Run id, page and run date of every file named ``jobs_...``; others are not listed."""
    return pages.filter(F.col("file_name").startswith("jobs_")).select(
        "file_name", page_file_parts("file_name").alias("p")
    ).select("file_name", "p.run_id", "p.page", "p.run_date", "p.bad_name")


def _is_one_value(content: Column) -> Column:
    """True for strict JSON without text after it, which Spark's readers let pass."""
    within = F.from_json(F.concat(F.lit("["), content, F.lit("]")), "array<string>", {"allowSingleQuotes": "false"})
    return F.coalesce(F.size(within) == 1, F.lit(False)) & strip_ws(content).endswith("}")


def content_problem(content) -> Column:
    """Why a page file's content cannot be read, or NULL when it can.

    Readable means a JSON object whose ``data`` is absent or a list.
    """
    c = F.col(content) if isinstance(content, str) else content
    keys = F.json_object_keys(c)
    has_data = F.array_contains(keys, "data")
    data = F.from_json(c, _DATA).getField("data")
    is_json_value = F.json_array_length(c).isNotNull() | F.get_json_object(c, "$").isNotNull()
    return (
        F.when(c.isNull() | (strip_ws(c) == F.lit("")), F.lit("empty content"))
        .when(keys.isNull() & is_json_value, F.lit("not a JSON object"))
        .when(keys.isNull() | ~_is_one_value(c), F.lit("invalid JSON"))
        .when(has_data & data.isNull() & F.get_json_object(c, "$.data").isNull(), F.lit("data is null"))
        .when(has_data & data.isNull(), F.lit("data is not a list"))
    )


def read_page_content(pages: DataFrame) -> DataFrame:
    """Adds ``problem`` (NULL when readable) and ``data`` (the postings as JSON text)."""
    problem = content_problem("content")
    return pages.withColumn("problem", problem).withColumn(
        "data",
        F.when(F.col("problem").isNull(), F.coalesce(F.from_json("content", _DATA).getField("data"),
                                                     F.array().cast("array<string>"))),
    )


def unreadable_pages(pages: DataFrame) -> DataFrame:
    """``(file_name, reason)`` for every file whose content cannot be read."""
    return read_page_content(pages).filter(F.col("problem").isNotNull()).select(
        "file_name", F.col("problem").alias("reason")
    )


def explode_page_postings(pages: DataFrame) -> DataFrame:
    """One row per element of ``data`` of every readable file.

    ``position`` counts from 0 within the file; ``job_id`` is the element's
    ``slug`` (last one if repeated); ``payload`` is the element as JSON text
    with escapes decoded.  Unreadable files give no rows (see
    :func:`unreadable_pages`).  Extra input columns are carried along.
    """
    return explode_read_pages(read_page_content(pages))


def explode_read_pages(files: DataFrame) -> DataFrame:
    """The rows of :func:`explode_page_postings` for files that :func:`read_page_content` has read."""
    extra = [c for c in files.columns if c not in ("content", "problem", "data")]
    exploded = files.filter(F.col("problem").isNull()).select(*extra, F.posexplode("data").alias("position", "payload"))
    return exploded.select(
        *extra,
        F.col("position").cast("int").alias("position"),
        F.from_json("payload", "slug string").getField("slug").alias("job_id"),
        "payload",
    )


def day_file_problems(files: DataFrame) -> DataFrame:
    """Problems that fail a whole ingest day: ``(file_name, reason)``.

    A file name without ``_page_`` or with a page that is not a whole number,
    and any unreadable content, stop the day.
    """
    named = files.select("file_name", "content", page_file_parts("file_name").alias("p"))
    bad_name = F.when(F.col("p.bad_name"), F.lit("file name has no _page_<n> part"))
    return named.select(
        "file_name", F.coalesce(bad_name, content_problem("content")).alias("reason")
    ).filter(F.col("reason").isNotNull())
