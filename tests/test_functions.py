"""Edge cases of the column rules, on rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from jobmart.functions import (
    calendar_attributes,
    date_key,
    date_spine,
    epoch_seconds,
    epoch_to_date,
    experience_level,
    page_file_parts,
    remote_flag,
    split_location,
    strip_html,
    strip_ws,
    title_seniority,
)


def one(spark, value, expr, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize("text,expected", [
    ("<p>a</p><p>b &amp; c</p>", "ab &amp; c"),
    ("1 < 2 and 3 > 2", "1  2"),
    ("<a\nhref=x>y", "y"),
    ("<script>x()</script>", "x()"),
    ("a<>b", "a<>b"),
    ("a <b", "a <b"),
    (None, None),
])
def test_strip_html(spark, text, expected):
    assert one(spark, text, strip_html("v")) == expected


@pytest.mark.parametrize("text,expected", [
    ("<p>Junior role at a leading firm</p>", "senior"),
    ("Carpentry", "fresher"),
    ("JUN<i>IOR</i>", "fresher"),
    ("Graduate", "fresher"),
    ('<p class="lead">Open role</p>', "mid"),
    ("Sr. role", "mid"),
    ("", "mid"),
    (None, None),
])
def test_experience_level_after_tags_removed(spark, text, expected):
    assert one(spark, text, experience_level(strip_html("v"))) == expected


@pytest.mark.parametrize("title,expected", [
    ("Sr. Dev", "senior"), ("Junior/Senior Dev", "senior"), ("Team Leader", "senior"),
    ("Jr. Dev", "junior"), ("JUNIOR Dev", "junior"),
    ("Sr Dev", "mid"), ("SRE", "mid"), ("Graduate Dev", "mid"), ("Leitender Koch", "mid"), ("", "mid"),
    (None, None),
])
def test_title_seniority(spark, title, expected):
    assert one(spark, title, title_seniority("v")) == expected


@pytest.mark.parametrize("location,expected", [
    ("Berlin", ("berlin", None, None)),
    ("Berlin, Germany", ("berlin", "germany", None)),
    (" MÜNCHEN , Bayern , DE, EU", ("münchen", "bayern", "de")),
    ("Berlin,", ("berlin", "", None)),
    ("", ("", "", "")),
    (None, ("", "", "")),
    ("  ", ("", None, None)),
])
def test_split_location(spark, location, expected):
    city, state, country = split_location("v")
    row = spark.createDataFrame([(location,)], "v string").select(city, state, country).first()
    assert tuple(row) == expected


def test_strip_ws_removes_unicode_blanks_only_outside(spark):
    assert one(spark, "\t  Acme  GmbH \n　", strip_ws("v")) == "Acme  GmbH"
    assert one(spark, "​Acme", strip_ws("v")) == "​Acme"


@pytest.mark.parametrize("text,key", [
    ("1704067199", 20231231), ("1704067200", 20240101), ("-1", 19691231), (" +1704067200 ", 20240101),
    ("12.0", None), ("abc", None), ("1_000", None), ("1704067200000", None), (None, None),
    ("253402300799", 99991231), ("253402300800", None),
])
def test_epoch_seconds_to_date_key(spark, text, key):
    assert one(spark, text, date_key(epoch_to_date(epoch_seconds("v")))) == key


@pytest.mark.parametrize("text,flag,error", [
    (" TRUE ", True, False), ("t", True, False), ("tr", True, False), ("yes", True, False),
    ("on", True, False), ("1", True, False), ("false", False, False), ("f", False, False),
    ("no", False, False), ("off", False, False), ("0", False, False),
    ("o", None, True), ("2", None, True), ("", None, True), ("hybrid", None, True), (None, None, False),
])
def test_remote_flag(spark, text, flag, error):
    f, e = remote_flag("v")
    row = spark.createDataFrame([(text,)], "v string").select(f, e).first()
    assert tuple(row) == (flag, error)


def test_calendar_attributes(spark):
    rows = spark.createDataFrame([(dt.date(2021, 1, 3),), (dt.date(2024, 12, 30),)], "d date").select(
        *calendar_attributes("d")
    ).orderBy("full_date").collect()
    assert (rows[0].year, rows[0].week_of_year, rows[0].day_of_week, rows[0].is_weekend) == (2021, 53, 7, True)
    assert (rows[0].month_name, rows[0].day_name) == ("January  ", "Sunday   ")
    assert (rows[1].year, rows[1].week_of_year, rows[1].day_of_week) == (2024, 1, 1)
    assert (rows[1].month_name, rows[1].day_name) == ("December ", "Monday   ")


def test_full_calendar(spark):
    cal = date_spine(spark).select(*calendar_attributes("full_date"))
    stats = cal.agg(F.count(F.lit(1)), F.count_if("is_weekend"), F.countDistinct("date_key")).first()
    assert tuple(stats) == (29585, 8452, 29585)
    assert cal.filter(F.col("full_date") == F.lit(dt.date(2100, 2, 28)) + 1).first().full_date == dt.date(2100, 3, 1)


@pytest.mark.parametrize("name,expected", [
    ("jobs_2024_01_05_120000_page_3.json", ("2024_01_05_120000", 3, dt.date(2024, 1, 5), False)),
    ("jobs_2024_01_05_120000_page_3", ("2024_01_05_120000", 3, dt.date(2024, 1, 5), False)),
    ("jobs_2024_01_05_x", (None, None, None, True)),
    ("jobs_2024_13_05_120000_page_1", (None, None, None, True)),
    ("jobs_2024_01_05_120000_page_x", (None, None, None, True)),
])
def test_page_file_parts(spark, name, expected):
    row = spark.createDataFrame([(name,)], "file_name string").select(page_file_parts("file_name").alias("p")).first().p
    assert tuple(row) == expected
