"""Counts that become final once their window has passed; the files are made up."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest

from jobmart.schemas import JOB_PAGES
from jobmart.streaming import closing

RUN = dt.datetime(2024, 1, 1, 6, tzinfo=dt.timezone.utc)


def _file(run, page, hours, slugs, company=" Ada \n"):
    """A page file that lands some hours after its run."""
    data = [{"slug": s, "company_name": company} for s in slugs]
    return f"jobs_{run:%Y_%m_%d_%H%M%S}_page_{page}", json.dumps({"data": data}), run + dt.timedelta(hours=hours)


BATCHES = [
    [_file(RUN, 1, 0, ["a", "b", "a"]), _file(RUN, 2, 1, [None, "c"])],
    [_file(RUN, 1, 48, ["again"]), _file(RUN, 3, 48, ["d"]), _file(RUN, 4, 48.01, ["late"]), ("jobs_bad", "{}", RUN)],
    [_file(RUN + dt.timedelta(days=4), 1, 0, ["x"])],
    [_file(RUN, 5, 97, ["much later"]), _file(RUN + dt.timedelta(days=4), 2, 2, [])],
]


@pytest.fixture
def batches(spark):
    return [spark.createDataFrame(rows, JOB_PAGES) for rows in BATCHES]


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_company_days_close_once(spark, batches):
    root, rule = tempfile.mkdtemp(prefix="jobmart-closing-"), closing.COMPANY_DAY_COUNTS
    for batch_id, batch in enumerate(batches):
        closing.count_batch(batch, batch_id, root, rule)
    # The day's window ends 48 hours after midnight, so the fourth page counts as well.
    first = ("Ada", dt.date(2024, 1, 1), 7, 5)
    assert _rows(closing.final_counts(spark, root, rule)) == [first]
    assert _rows(closing.counts_so_far(spark, root, rule)) == [first, ("Ada", dt.date(2024, 1, 5), 1, 1)]
