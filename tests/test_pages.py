"""Page files: readable files give one row per posting, unreadable ones are reported."""

from __future__ import annotations

import json

from jobmart.sources.pages import day_file_problems, explode_page_postings, unreadable_pages

# Made-up page contents for the test.
PAGES = [
    ("jobs_2024_01_05_060000_page_1", '{\n "data": [{"slug": "a", "t": "M\\u00fcnchen"}, {"slug": null}, '
                                      '{"slug": "b", "remote": true, "remote": false}], "meta": {}}'),
    ("jobs_2024_01_05_060000_page_2", "{}"),
    ("jobs_2024_01_05_060000_page_3", '{"data": []}'),
    ("jobs_2024_01_05_060000_page_4", '{"data": null}'),
    ("jobs_2024_01_05_060000_page_5", '{"data": [{"slug": "x"'),
    ("jobs_2024_01_05_060000_page_6", ""),
    ("jobs_2024_01_05_060000_page_7", "[1, 2]"),
    ("jobs_2024_01_05_060000_page_8", '{"data": []} xyz'),
    ("jobs_2024_01_05_060000_page_9", "{'data': []}"),
    ("jobs_2024_01_05_060000_x", '{"data": []}'),
]


def test_explode_and_report(spark):
    pages = spark.createDataFrame(PAGES, "file_name string, content string")
    rows = explode_page_postings(pages).orderBy("file_name", "position").collect()
    assert [(r.file_name[-1], r.position, r.job_id) for r in rows] == [("1", 0, "a"), ("1", 1, None), ("1", 2, "b")]
    assert json.loads(rows[0].payload) == {"slug": "a", "t": "München"}
    assert json.loads(rows[2].payload)["remote"] is False
    bad = {r.file_name[-1]: r.reason for r in unreadable_pages(pages).collect()}
    assert set(bad) == {"4", "5", "6", "7", "8", "9"}
    day = {r.file_name for r in day_file_problems(pages).collect()}
    assert "jobs_2024_01_05_060000_x" in day and "jobs_2024_01_05_060000_page_3" not in day
