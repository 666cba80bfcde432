"""Learned views and trends on small built listings."""

from __future__ import annotations

import datetime as dt

from jobmart.operators.modeling import weekly_trend_insights


def test_values_that_fall_to_zero_are_reported(spark):
    first, second, later = dt.date(2024, 3, 4), dt.date(2024, 3, 11), dt.date(2024, 4, 1)
    rows = [(f"a{i}", first, "Berlin") for i in range(3)] + [("b", first, "Paris"), ("b", second, "Paris"), ("c", later, "Rome")]
    listings = spark.createDataFrame([(*r, "Data Engineer", "mid") for r in rows], "job_id string, run_date date, city string, title string, seniority_level string")
    got = {(r.week, r.value): (r.n_postings, r.prev_postings, r.change, r.insight) for r in weekly_trend_insights(listings).where("dimension = 'city'").collect()}
    assert got.keys() == {(first, "Berlin"), (first, "Paris"), (second, "Berlin"), (second, "Paris"), (later, "Rome")}
    assert got[second, "Berlin"] == (0, 3, -3, "City Berlin: 0 postings in the week of 2024-03-11, down 100% from 3 the week before.")
