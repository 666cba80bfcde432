"""Values of the dimension and fact loads, on made-up postings."""

from __future__ import annotations

import datetime as dt

import pytest

from jobmart.operators.dimensions import calendar, new_companies, new_job_titles, new_locations
from jobmart.operators.load import flatten_payload
from jobmart.operators.stage import missing_fields, stage_rows
from jobmart.schemas import STAGE_FACT_JOBS, STAGE_JOBS, TABLES

NOW, RUN = dt.datetime(2024, 2, 1), dt.date(2024, 1, 31)


def _stage(company, location, title, date_key=20240101, remote=None, job="j"):
    row = dict.fromkeys(STAGE_JOBS.names) | {
        "job_id": job, "company_name": company, "location": location, "city": (location or "").lower(), "job_title": title,
        "seniority_level": "mid", "is_remote": remote, "posted_date_key": date_key, "run_id": "r", "run_date": RUN, "experience_level": "mid", "source_url": "u",
    }
    return tuple(row.values())


@pytest.fixture
def stage(spark):
    rows = [_stage("Bo", "Ulm", "Cook", remote=True), _stage("bo", "Ulm", "Chef", remote=False), _stage("", "", "Cook"), _stage("Ann", "Bonn", "Cook", 20190101, True),
            _stage("Ann", "Bonn", "Cook", None), _stage(None, None, None)]
    return spark.createDataFrame(rows, STAGE_JOBS)


def _stored(spark, name, *rows):
    return spark.createDataFrame(list(rows), TABLES[name])


def test_new_members(spark, stage):
    company = new_companies(stage, _stored(spark, "dim_company", (7, "Bo", NOW, NOW)), NOW)
    assert sorted(tuple(r)[:2] for r in company.collect()) == [(8, ""), (9, "Ann"), (10, "bo")]
    location = new_locations(stage, _stored(spark, "dim_location"), NOW)
    assert sorted((r.location_key, r.location, r.city, r.is_remote) for r in location.collect()) == [(1, "", "", None), (2, "Bonn", "bonn", True), (3, "Ulm", "ulm", False)]
    title = new_job_titles(stage, _stored(spark, "dim_job_title", (3, "Cook", "old", NOW, NOW)), NOW)
    assert [tuple(r)[:3] for r in title.collect()] == [(4, "Chef", "mid")]


def _fact(job, date_key, company=1, remote=None, level="mid", valid=True):
    row = dict.fromkeys(STAGE_FACT_JOBS.names) | {
        "job_id": job, "run_id": "r", "company_key": company, "location_key": 1, "job_title_key": 1, "posted_date_key": date_key,
        "is_remote": remote, "experience_level": level, "run_date": RUN, "is_valid": valid,
    }
    return tuple(row.values())


def test_stage_values_and_missing_fields(spark):
    payload = ('{"slug": "s", "title": "Sr. Cook", "description": "<b>Gradu</b>ate & <3", "company_name": "\\u00a0Ann \\n", "location": " Ulm ,BW", '
               '"remote": " YES ", "created_at": "-1"}')
    raw = spark.createDataFrame([(1, payload, "r", RUN), (2, '{"title": null, "created_at": 1.0}', "r", RUN)], "raw_id long, payload string, run_id string, run_date date")
    flat = flatten_payload(raw)
    row = stage_rows(flat.where("raw_id = 1"), NOW).first()
    assert (row.company_name, row.job_title, row.seniority_level, row.location, row.city, row.state, row.country) == ("Ann", "Sr. Cook", "senior", " Ulm ,BW", "ulm", "bw", None)
    assert (row.posted_time, row.posted_date_key, row.is_remote, row.job_description, row.experience_level) == (dt.date(1969, 12, 31), 19691231, True, "Graduate & <3", "fresher")
    assert flat.where("raw_id = 2").select(missing_fields(flat)).first()[0] == ["job_id", "company_name", "role", "location", "description", "posted_time"]
