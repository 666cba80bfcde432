"""Physical plans: built-in expressions only, windows pushed into the scan, partial limits."""

from __future__ import annotations

import datetime as dt
import re

from jobmart import jobs
from jobmart.operators.listings import distinct_run_listings
from jobmart.operators.load import flatten_payload, in_window


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udf_in_listing_analytics(spark, sf001):
    for name in ("distinct_run_listings", "postings_per_company_week", "stage_duplicate_groups",
                 "raw_duplicate_report", "company_footprint"):
        text = plan(getattr(jobs, name)(spark, sf001))
        assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_run_date_window_reaches_the_scan(spark, sf001):
    raw = jobs._raw(spark, sf001)
    df = flatten_payload(in_window(raw, dt.date(2024, 3, 1), dt.date(2024, 3, 31)))
    text = plan(df)
    assert "PushedFilters" in text and "run_date" in text.split("PushedFilters")[1][:300]


def test_payload_is_not_shuffled_for_reports(spark, sf001):
    for job in (jobs.top_hiring_companies, jobs.postings_per_company_week, jobs.tag_trends, jobs.description_length_by_level,
                jobs.salary_benchmark, jobs.rising_description_terms, jobs.reposted_postings):
        text = spark._jvm.PythonSQLUtils.explainString(job(spark, sf001)._jdf.queryExecution(), "formatted")
        moved = re.findall(r"\) (?:Exchange|Sort)\nInput \[\d+\]: (.*)", text)
        assert moved and not any("payload" in columns for columns in moved)


def test_listing_grain_limits_before_shuffle(spark, sf001):
    text = plan(distinct_run_listings(jobs._raw(spark, sf001)))
    assert "WindowGroupLimit" in text and "Partial" in text
