"""Estimates stay within their stated error bounds; samples obey their laws."""

from __future__ import annotations

from pyspark.sql import functions as F

from jobmart import jobs


def test_approx_distinct_within_bounds(spark, sf001):
    est = {r.run_date: r.approx_postings for r in jobs.approx_distinct_postings_per_day(spark, sf001).collect()}
    raw = jobs._raw(spark, sf001)
    exact = {r.run_date: r.n for r in raw.groupBy("run_date").agg(F.countDistinct("job_id").alias("n")).collect()}
    assert set(est) == set(exact)
    for d, n in exact.items():
        if n <= 100:
            assert est[d] == n
        else:
            assert abs(est[d] - n) <= 0.05 * n


def test_quantile_ranks_within_one_percent(spark, sf001):
    from jobmart.operators import activity
    from jobmart.operators.listings import first_row_per

    listings = jobs._listing_grain(spark, sf001, n_chars=F.char_length(activity.plain_description()))
    lengths = {}
    for r in first_row_per(listings, ["job_id"]).select("experience_level", F.col("n_chars").alias("n")).collect():
        lengths.setdefault(r.experience_level, []).append(r.n)
    for r in jobs.approx_description_length_quantiles(spark, sf001).collect():
        values = sorted(lengths[r.experience_level])
        assert r.n_postings == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            lo, hi = values.index(v), len(values) - 1 - values[::-1].index(v)
            target = q * len(values)
            assert min(abs(lo - target), abs(hi + 1 - target), 0 if lo <= target <= hi + 1 else 1e9) <= 0.01 * len(values) + 1


def test_sample_sizes_and_membership(spark, sf001):
    sample = jobs.sample_postings_per_company(spark, sf001).collect()
    listings = jobs._listing_grain(spark, sf001)
    pairs = {(r.company, r.job_id) for r in listings.select("company", "job_id").distinct().collect() if r.company}
    per = {}
    for r in sample:
        assert (r.company, r.job_id) in pairs
        per.setdefault(r.company, []).append(r)
    counts = {}
    for c, _ in pairs:
        counts[c] = counts.get(c, 0) + 1
    assert set(per) == set(counts)
    for c, rows in per.items():
        assert len(rows) == min(5, counts[c]) and rows[0].n_company_postings == counts[c]
