"""Writes that stop halfway: readers see whole batches only, and a repeat ends like a clean run."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from jobmart import jobs
from jobmart.plans import Warehouse
from jobmart.plans.warehouse import REFRESH_TABLES
from jobmart.sources import tables
from jobmart.sources.tables import read_input


class Stopped(Exception):
    pass


def _write_without_mark(df, path):
    """What a writer leaves that stops before its last step."""
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(path)


def _contents(wh):
    return {
        name: sorted(map(repr, wh.table(name).drop("dss_load_time", "dss_create_time", "dss_update_time").collect()))
        for name in REFRESH_TABLES if name != "dim_date"
    }


def test_refresh_after_stops_equals_clean_run(spark, sf0001, monkeypatch):
    pages = read_input(spark, sf0001, "job_pages")
    day = jobs.latest_landed_day(pages)

    def seeded():
        wh = Warehouse(spark, tempfile.mkdtemp(prefix="jobmart-wh-"), clock=lambda: dt.datetime(2024, 7, 1))
        wh.seed(*[read_input(spark, sf0001, t) for t in ("raw_jobs", "dim_company", "dim_location", "dim_job_title")])
        return wh

    clean, stopped = seeded(), seeded()
    clean.refresh(pages, day, day, day)
    write = tables.write_batch
    for step in ("raw_jobs", "stage_jobs", "fact_jobs"):

        def stop(df, path, **options):
            if path.endswith(f"/{step}"):
                _write_without_mark(df.limit(3), f"{path}/batch=load-0000000007-0000-more")
                raise Stopped
            write(df, path, **options)

        monkeypatch.setattr(tables, "write_batch", stop)
        with pytest.raises(Stopped):
            stopped.refresh(pages, day, day, day)
    monkeypatch.setattr(tables, "write_batch", write)
    stopped.refresh(pages, day, day, day)
    assert _contents(stopped) == _contents(clean)
