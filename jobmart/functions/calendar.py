"""Calendar rules of the date dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.functions.parsing import date_key

# The calendar the date dimension covers, inclusive.
CALENDAR_START = dt.date(2020, 1, 1)
CALENDAR_END = dt.date(2100, 12, 31)


def date_spine(spark: SparkSession, start=CALENDAR_START, end=CALENDAR_END,
               partitions: int | None = None) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, column ``full_date``.

    Generated from a distributed range of day numbers, so no single array of
    all days is built in one task.
    """
    first = (start - dt.date(1970, 1, 1)).days
    last = (end - dt.date(1970, 1, 1)).days
    days = spark.range(first, last + 1, numPartitions=partitions)
    return days.select(F.date_from_unix_date(F.col("id").cast("int")).alias("full_date"))


def _padded(name: Column) -> Column:
    # Month and day names are blank-padded to nine characters.
    return F.rpad(name, 9, " ")


def calendar_attributes(d) -> list[Column]:
    """The date dimension's attribute columns for date column ``d``.

    ISO week and ISO weekday (Monday 1 to Sunday 7); ``year`` is the calendar
    year; English month and day names padded to nine characters.
    """
    d = F.col(d) if isinstance(d, str) else d
    iso_dow = (F.weekday(d) + 1).cast("int")
    return [
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.year(d).cast("int").alias("year"),
        F.quarter(d).cast("int").alias("quarter"),
        F.month(d).cast("int").alias("month"),
        _padded(F.date_format(d, "MMMM")).alias("month_name"),
        F.weekofyear(d).cast("int").alias("week_of_year"),
        F.dayofmonth(d).cast("int").alias("day_of_month"),
        iso_dow.alias("day_of_week"),
        _padded(F.date_format(d, "EEEE")).alias("day_name"),
        iso_dow.isin(6, 7).alias("is_weekend"),
    ]
