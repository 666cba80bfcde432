"""JSON values as postings write them, and their equality; all payloads are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from jobmart.functions.parsing import canonical_json
from jobmart.operators.load import flatten_payload
from jobmart.operators.postings import posted_dates

SPELLINGS = [
    ("1711207452.5", "1711207452.5"), ("1e2", "1e2"), ("12.0", "12.0"), ("-0", "-0"), ("1704067200", "1704067200"), ('"17.0"', "17.0"),
    ("null", None), ("1.50", "1.50"), ("12345678901234567890123", "12345678901234567890123"), ("true", "true"), ("0", "0"),
]


def test_numbers_stay_as_written(spark):
    rows = [(i, f'{{"salary": {{"created_at": 3.25}}, "created_at" : {text} , "title": "a \\"created_at\\": 7.5"}}') for i, (text, _) in enumerate(SPELLINGS)]
    rows.append((99, '{"created_at": 1.5, "created_at": 2.50, "title": 4.10}'))
    raw = spark.createDataFrame(rows, "raw_id long, payload string").withColumns({"run_id": F.lit("r"), "run_date": F.lit("2024-01-01").cast("date")})
    found = {r.raw_id: r for r in flatten_payload(raw).collect()}
    assert [found[i].posted_time for i in range(len(SPELLINGS))] == [want for _, want in SPELLINGS]
    assert (found[99].posted_time, found[99].role) == ("2.50", "4.10")
    assert {r.raw_id: r.posted_time for r in posted_dates(raw).collect()} == {i: r.posted_time for i, r in found.items()}


@pytest.mark.parametrize("same, a, b", [
    (True, '{"a": 1e2, "b": [1.0, 20]}', '{"b":[1,2e1],"a":100}'),
    (True, '{"a": 0.001, "t": "x  1e2"}', '{"t": "x  1e2", "a": 1E-3}'),
    (True, '{"a": 12.50, "b": 1e-3}', '{"b":0.001,"a":125e-1}'),
    (True, '{"a": 1e2, "b": 100000000000000000000}', '{"b":1e20,"a":100}'),
    (True, '{"a": -1.5e3}', '{"a":-1500}'),
    (True, '{"a": -0.0}', '{"a": 0e5}'),
    (True, '{"a": 1, "a": 2.0}', '{ "a":1 ,"a":2 }'),
    (False, "no JSON", "noJSON"),
    (False, '{"a": 1', '{"a":1'),
    (False, '{"a": "1e2"}', '{"a": "100"}'),
    (False, '{"a": "x"}', '{"a": "X"}'),
    (False, '{"a": 1e2}', '{"a": 1e3}'),
    (False, '{"a": -1e0}', '{"a": 1}'),
    (False, '{"a": "1 2", "n": 1e1}', '{"a": "12", "n": 1e1}'),
])
def test_equality_by_value(spark, same, a, b):
    row = spark.createDataFrame([(a, b)], "a string, b string").select(canonical_json("a") == canonical_json("b")).first()
    assert row[0] is same
