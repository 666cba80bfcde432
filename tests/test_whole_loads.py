"""Loads that cover a whole folder or history, and what follows them; all postings are made up."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.errors import AnalysisException
from jobmart.operators.load import flatten_payload
from jobmart.operators.stage import stageable_windows
from jobmart.plans import Warehouse, companies, history, landing
from jobmart.schemas import TABLES
from jobmart.sources import tables

NOW = dt.datetime(2024, 7, 1)
POSTED = 1704067200  # 2024-01-01


def _day(n):
    return dt.date(2024, 1, n)


def _raw(raw_id, day, slug, company="Ada", **changes):
    posting = {"slug": slug, "title": "Senior Baker", "description": "<p>Bread</p>", "company_name": company, "location": "Ulm",
               "remote": False, "url": "u", "created_at": POSTED} | changes
    return raw_id, slug, json.dumps(posting), 1, _day(day), f"2024_01_{day:02d}_060000", NOW


RAW = [
    _raw(1, 1, "a"), _raw(2, 1, "b", " ADA\n"),
    _raw(3, 2, "a"), _raw(4, 2, "a"), _raw(5, 2, "c", title=None), _raw(6, 2, "c"),
    _raw(7, 4, "a", "ada"), _raw(8, 5, "a", created_at=400_000_000_000), _raw(9, 5, "d", remote="hybrid", location=None),
    _raw(10, 7, "e", "Bob"), _raw(11, 8, "a", "Carl"), _raw(12, 8, "b", created_at=9_000_000_000),
]


@pytest.fixture
def warehouse(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="jobmart-wh-"), clock=lambda: NOW)
    stored = {
        "raw_jobs": RAW,
        "dim_company": [(3, "ADA", NOW, NOW), (9, "Bob", NOW, NOW)],
        "dim_location": [], "dim_job_title": [],
        "fact_jobs": [(50, "a", 9, None, 77, 20230931, None, "mid", None, "2024_01_04_060000", _day(4), NOW),
                      (60, "old", 9, 1, 1, 20240101, True, "mid", "u", "2023_12_01_060000", dt.date(2023, 12, 1), NOW)],
    }
    wh.seed(*(spark.createDataFrame(rows, TABLES[name]) for name, rows in stored.items()))
    return wh


def test_windows_cover_all_rows(spark):
    found = stageable_windows(flatten_payload(spark.createDataFrame(RAW, TABLES["raw_jobs"]))).orderBy("start_date")
    assert [tuple(r) for r in found.collect()] == [
        (_day(1), _day(1), True, 1, 2, []),
        (_day(2), _day(2), False, 1, 4, ["duplicate", "role"]),
        (_day(4), _day(4), True, 1, 1, []),
        (_day(5), _day(5), False, 1, 2, ["location", "posted_time", "remote"]),
        (_day(7), _day(8), True, 2, 3, []),
    ]


def test_history_adds_to_stored_facts(warehouse):
    added = {(r.job_id, r.run_date.day): r for r in history.load_history(warehouse).collect()}
    # The fact of a on the 4th is stored, and b was posted after the calendar ends on the 8th.
    assert {k: r.fact_job_key for k, r in added.items()} == {
        ("a", 1): 61, ("b", 1): 62, ("a", 2): 63, ("c", 2): 64, ("e", 7): 65, ("a", 8): 66,
    }
    keys = {r.company_name: r.company_key for r in warehouse.table("dim_company").collect()}
    assert keys == {"ADA": 3, "Bob": 9, "Ada": 10, "Carl": 11, "ada": 12}
    assert added["b", 1].company_key == 3 and added["a", 1].posted_date_key == 20240101
    aside = {r.raw_id: r.reasons for r in history.rows_set_aside(warehouse).collect()}
    assert aside == {4: ["duplicate"], 5: ["role"] + ["duplicate"], 8: ["posted_time"], 9: ["remote", "location"]}
    invalid = warehouse.table("stage_fact_jobs").where("not is_valid").collect()
    assert [r.validation_error for r in invalid] == ["Missing date_key for: 22550314"]
    assert history.load_history(warehouse).isEmpty() and warehouse.table("fact_jobs").count() == 8


def test_history_parses_each_payload_twice_at_most(spark, warehouse, monkeypatch):
    n_parsed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            n_parsed.add(len(batch))
            yield batch

    def counted(raw):
        flat = flatten_payload(raw)
        return flat.mapInArrow(count, flat.schema)

    monkeypatch.setattr(history, "flatten_payload", counted)
    history.load_history(warehouse)
    assert n_parsed.value == 2 * len(RAW)  # for the checks, and for the stage table


def test_every_row_is_accounted_for(spark, warehouse):
    pages = spark.createDataFrame([("jobs_2024_01_01_060000_page_1", '{"data": [{}]}', NOW), ("jobs_2024_01_03_060000_page_1", '{"data": [{}, {}]}', NOW)], TABLES["job_pages"])
    found = {r.run_id[8:10]: tuple(r)[1:] for r in history.reconcile_layers(warehouse, pages).collect()}
    # Waiting, raw; rejected, repeated, invalid, skipped, facts.
    assert found == {
        "01": (0, 2, 0, 0, 0, 0, 2), "02": (0, 4, 1, 1, 0, 0, 2), "03": (2, 0, 0, 0, 0, 0, 0), "04": (0, 1, 0, 0, 0, 1, 0),
        "05": (0, 2, 2, 0, 0, 0, 0), "07": (0, 1, 0, 0, 0, 0, 1), "08": (0, 2, 0, 0, 1, 0, 1),
    }


def test_merged_companies(warehouse, monkeypatch):
    history.load_history(warehouse)
    stored = sorted(map(tuple, warehouse.table("fact_jobs").drop("company_key").collect()), key=repr)
    write = tables.write_batch

    def stop(df, path, **options):
        if path.endswith("fact_jobs"):
            raise InterruptedError
        write(df, path, **options)

    monkeypatch.setattr(tables, "write_batch", stop)
    with pytest.raises(InterruptedError):
        companies.merge_company_members(warehouse)
    monkeypatch.setattr(tables, "write_batch", write)
    assert warehouse.table("dim_company").count() == 5  # the new dimension isn't seen without the new facts

    found = sorted(tuple(r) for r in companies.merge_company_members(warehouse).select("merged_key", "merged_name", "company_key", "company_name", "n_facts").collect())
    assert found == [(10, "Ada", 3, "ADA", 3), (12, "ada", 3, "ADA", 0)]
    assert sorted(r.company_key for r in warehouse.table("dim_company").collect()) == [3, 9, 11]
    assert sorted(r.company_key for r in warehouse.table("fact_jobs").collect()) == [3, 3, 3, 3, 9, 9, 9, 11]
    assert sorted(map(tuple, warehouse.table("fact_jobs").drop("company_key").collect()), key=repr) == stored
    assert companies.merge_company_members(warehouse).isEmpty()


def test_landing_folder(spark, warehouse):
    folder = tempfile.mkdtemp(prefix="jobmart-landing-")

    def land(name, content):
        with open(os.path.join(folder, name), "w", encoding="utf-8") as file:
            file.write(content if isinstance(content, str) else json.dumps({"data": [{"slug": s} for s in content]}))

    land("jobs_2024_01_01_060000_page_1", ["loaded"])
    land("jobs_2024_01_01_060000_page_10", ["j"])
    land("jobs_2024_01_01_060000_page_2.json", ["ü", None])
    land("jobs_2024_01_09_060000_page_1", ["lost"])
    land("jobs_2024_01_09_060000_page_2", "")
    land("jobs_2024_01_10_060000", ["lost"])
    land("jobs_2024_01_11_060000_page_1", [])
    land("jobs_2024_02_31_060000_page_1", "no day")
    land("notes.txt", "no page")
    got = landing.load_landing_folder(warehouse, folder)
    assert sorted((r.raw_id, r.job_id, r.page, r.run_date) for r in got.collect()) == [(13, "ü", 2, _day(1)), (14, None, 2, _day(1)), (15, "j", 10, _day(1))]
    assert sorted((r.run_date, r.file_name[-6:]) for r in landing.failed_days(warehouse).collect()) == [(_day(9), "page_2"), (_day(10), "060000")]
    assert landing.load_landing_folder(warehouse, folder).isEmpty() and warehouse.table("raw_jobs").count() == 15
    assert landing.load_landing_folder(warehouse, tempfile.mkdtemp(prefix="jobmart-landing-")).isEmpty()
    with pytest.raises(AnalysisException):
        landing.load_landing_folder(warehouse, f"{folder}/missing")
