"""Market and audit reports against plain computations; all postings are made up."""

from __future__ import annotations

import datetime as dt
import json
import random
import re
from collections import Counter, defaultdict
from jobmart.operators.market import (
    description_terms, offered_pay, posting_survival, rising_description_terms, salary_benchmark, vacancy_history,
)

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_survival_is_kaplan_meier(spark):
    rng = random.Random(8)
    listed, lives = [], defaultdict(list)
    for job in range(150):
        level = rng.choice(["senior", "mid", None])
        first, hours = rng.randint(0, 400), rng.choice([0, 30, 50, 71, 72, 500])
        times = sorted({first, first + hours // 2, first + hours} - set(range(601, 2000))) or [0]
        listed += [(str(job), level if t == times[0] else "later", START + dt.timedelta(hours=t)) for t in times]
        lives[level].append((times[0], times[-1]))
    listed += [("0", "junior", None), ("last", "mid", START + dt.timedelta(hours=600))]
    lives["mid"].append((600, 600))
    want = []
    for level, spans in lives.items():
        days = [((b - a) // 24, b < 600 - 36) for a, b in spans]
        still = 1.0
        for day in sorted({d for d, ended in days if ended}):
            n, ended = sum(d >= day for d, _ in days), days.count((day, True))
            still *= 1 - ended / n
            want.append((level, day, n, ended, still))
    got = _rows(posting_survival(spark.createDataFrame(listed, "job_id string, seniority_level string, run_time timestamp")))
    assert [r[:4] for r in got] == [r[:4] for r in sorted(want, key=repr)]
    assert all(abs(a[4] - b[4]) < 1e-12 for a, b in zip(got, sorted(want, key=repr)))


LISTING = "raw_id long, job_id string, run_id string, run_date date, seniority_level string, city string, payload string"


def test_survival_may_reach_zero(spark):
    seen = [("a", "mid", START), ("b", "mid", START + dt.timedelta(days=9)), ("b", "mid", START + dt.timedelta(days=11)), ("c", "x", START + dt.timedelta(days=30))]
    got = posting_survival(spark.createDataFrame(seen, "job_id string, seniority_level string, run_time timestamp"))
    assert _rows(got) == [("mid", 0, 2, 1, 0.5), ("mid", 2, 1, 1, 0.0)]


def test_vacancies_continue_under_new_slugs(spark):
    at = lambda day: START + dt.timedelta(days=day)
    seen = [(job, run, company, "Baker", "Ulm") for job, company, days in [
        ("a", "Ada", (0, 10)), ("b", " ADA", (3, 4)), ("c", "ada", (40,)), ("d", "Ada", (70.1, 71)), ("e", "Bob", (99,)), ("f", None, (5,)),
    ] for run in map(at, days)]
    got = vacancy_history(spark.createDataFrame(seen, "job_id string, run_time timestamp, company string, title string, location string"))
    assert _rows(got.selectExpr("company", "title", "location", "datediff(first_seen, '2024-01-01')", "n_postings", "days_open", "still_open")) == [
        ("ada", "baker", "ulm", 0, 3, 40, False), ("ada", "baker", "ulm", 70, 1, 0, False), ("bob", "baker", "ulm", 99, 1, 0, True),
    ]


def test_salary_levels_are_offered_values(spark):
    pay = lambda **salary: json.dumps({"salary": salary})
    rows = [(i, f"j{i}", "r1", None, "mid", "ulm", pay(min=1000 + i, currency="EUR", period="year")) for i in range(30)]
    rows += [(90, "j3", "r2", None, "mid", "ulm", pay(min=1, currency="EUR", period="year"))]  # a later run
    rows += [(i, f"k{i}", "r1", None, None, "", p) for i, p in enumerate([
        pay(min=5.5, currency=7), pay(min=6), pay(min="9000"), pay(min=0), pay(min=-1), pay(currency="EUR"), '{"salary": "100"}', "{}", "no JSON", None,
        json.dumps({"salary": pay(min=5)}), pay(min=8, currency="eur "), pay(min=True),
    ])]
    assert _rows(salary_benchmark(spark.createDataFrame(rows, LISTING).withColumns(offered_pay())).select(
        "seniority_level", "city", "currency", "period", "n_postings", "low_pay", "median_pay", "high_pay")) == [
        ("mid", "ulm", "EUR", "year", 30, 1002.0, 1014.0, 1026.0),
        (None, "", "eur ", None, 1, 8.0, 8.0, 8.0),
        (None, "", None, None, 2, 5.5, 5.5, 6.0),
    ]


def test_rising_terms(spark):
    rng = random.Random(9)
    words = ["C++", "c#", "Öl", "öl", "42", "3D", "a<b", "<b>x</b>", "R&amp;D", "go-lang", *(f"w{i}" for i in range(40))]
    rows, texts = [], defaultdict(list)
    for job in range(300):
        month = rng.choice([1, 2, 3, 6])
        text = None if job % 20 == 0 else " ".join(rng.choices(words, weights=[month + i % 5 for i in range(len(words))], k=12))
        rows.append((job, f"j{job}", f"2024_0{month}", dt.date(2024, month, 9), None, None, json.dumps({"description": text})))
        rows.append((900 + job, f"j{job}", "2024_07", dt.date(2024, 7, 1), None, None, '{"description": "later"}'))
        texts[month].append(text or "")
    used = {m: Counter(t for text in found for t in {w.lower() for w in re.findall(r"[^\W_]+(?:[^\W_]|[+#])*|[+#]+[^\W_]+", re.sub("<[^>]*>", " ", text)) if re.search(r"[^\W\d_]", w)}) for m, found in texts.items()}
    want = []
    for month in (2, 3):
        n, before = len(texts[month]), len(texts[month - 1])
        grown = sorted((-(c * before - used[month - 1][t] * n), t) for t, c in used[month].items() if c * before > used[month - 1][t] * n)
        want += [(dt.date(2024, month, 1), k, t, used[month][t], used[month][t] / n, used[month - 1][t] / before) for k, (_, t) in enumerate(grown[:20], 1)]
    assert want and _rows(rising_description_terms(spark.createDataFrame(rows, LISTING).withColumn("terms", description_terms()))) == sorted(want, key=repr)
