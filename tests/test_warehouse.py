"""The incremental load on real files: a rerun adds nothing; a failing step writes nothing."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from jobmart import jobs
from jobmart.operators.load import resolve_window
from jobmart.plans import StepFailed, Warehouse
from jobmart.sources.tables import read_input


@pytest.fixture()
def warehouse(spark, sf0001):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="jobmart-wh-"))
    wh.seed(*[read_input(spark, sf0001, t) for t in ("raw_jobs", "dim_company", "dim_location", "dim_job_title")])
    return wh


def test_refresh_then_rerun_adds_nothing(spark, sf0001, warehouse):
    pages = read_input(spark, sf0001, "job_pages")
    day = jobs.latest_landed_day(pages)
    first = {r.table_name: r.n_rows for r in warehouse.refresh(pages, day, day, day).collect()}
    keys = {n: sorted(map(tuple, warehouse.table(n).select(k).collect()))
            for n, k in (("dim_company", "company_key"), ("fact_jobs", "fact_job_key"))}
    second = {r.table_name: r.n_rows for r in warehouse.refresh(pages, day, day, day).collect()}
    assert first["raw_jobs"] > 0 and first["fact_jobs"] > 0
    for appended in ("raw_jobs", "dim_date", "dim_company", "dim_location", "dim_job_title", "fact_jobs"):
        assert second[appended] == 0
    for replaced in ("load_jobs", "stage_jobs", "stage_fact_jobs"):
        assert second[replaced] == first[replaced]
    assert first["dim_date"] == 29585
    for n, k in (("dim_company", "company_key"), ("fact_jobs", "fact_job_key")):
        assert sorted(map(tuple, warehouse.table(n).select(k).collect())) == keys[n]
    fact = warehouse.table("fact_jobs")
    assert fact.groupBy("job_id", "run_id").count().filter("count > 1").count() == 0


def test_failed_stage_keeps_previous_table(spark, sf0001, warehouse):
    raw = warehouse.table("raw_jobs")
    first, last = dt.date(2024, 3, 1), dt.date(2024, 3, 31)
    warehouse.load_window(first, last)
    n = warehouse.stage()
    # Append a repeat of one loaded row: staging must now fail on the duplicate.
    load = warehouse.table("load_jobs")
    repeat = load.limit(1).withColumn("id", F.col("id") + 10**9)
    from jobmart.sources.tables import append_table

    append_table(repeat, warehouse.root, "load_jobs")
    with pytest.raises(StepFailed) as err:
        warehouse.stage()
    assert err.value.step == "stage_jobs" and err.value.n_problems >= 2
    assert warehouse.table("stage_jobs").count() == n


def test_load_window_bounds(spark, sf0001):
    today = dt.datetime.now(dt.timezone.utc).date()
    assert resolve_window(None, None) in ((today, today), (today + dt.timedelta(days=1),) * 2)
    with pytest.raises(ValueError):
        jobs.load_window_flatten(spark, sf0001, start="2024-03-01")
    # The raw layer ends in 2024, so a run without bounds finds nothing to load.
    assert jobs.load_window_flatten(spark, sf0001).isEmpty()
    rows = jobs.load_window_flatten(spark, sf0001, start="2024-03-01", end="2024-03-02").select("run_date").distinct().collect()
    assert rows and {r.run_date.date() for r in rows} <= {dt.date(2024, 3, 1), dt.date(2024, 3, 2)}
