"""Cheap estimates for dashboards, and per-company review samples.

Sketches are mergeable aggregate buffers, so partial results combine across
tasks before the shuffle; no group is ever collected whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobmart.operators.listings import first_row_per

# log2 of the HLL sketch's bucket count: 2^14 buckets give about 0.8% standard
# error; small cardinalities are kept as exact coupon lists.
HLL_LG_K = 14

# Rank accuracy of percentile estimates: the error is at most 1/ACCURACY of the group.
PERCENTILE_ACCURACY = 10000

HEAVY_SHARE = 0.02


def approx_distinct_postings_per_day(raw: DataFrame) -> DataFrame:
    """Estimated distinct non-NULL job_id per run date, from an HLL sketch.

    The per-day sketches are mergeable, so weekly or monthly figures can be
    had by unioning stored day sketches instead of rescanning.
    """
    sketches = raw.filter(F.col("job_id").isNotNull()).groupBy("run_date").agg(
        F.hll_sketch_agg("job_id", HLL_LG_K).alias("sketch")
    )
    days = raw.select("run_date").distinct()
    return days.join(sketches, "run_date", "left").select(
        "run_date",
        F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0)).cast("long").alias("approx_postings"),
    )


def approx_description_length_quantiles(listings: DataFrame) -> DataFrame:
    """Exact count and estimated p50, p90, p99 of tag-free description length per level.

    Each posting counts once, by its first loaded listing.  ``listings`` must carry ``n_chars``.
    """
    n = F.col("n_chars").cast("long")
    agg = first_row_per(listings.select("job_id", "raw_id", "experience_level", "n_chars"), ["job_id"]).groupBy("experience_level").agg(
        F.count(F.lit(1)).alias("n_postings"),
        F.percentile_approx(n, [0.5, 0.9, 0.99], PERCENTILE_ACCURACY).alias("q"),
    )
    return agg.select(
        "experience_level", "n_postings",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )


def heavy_hitter_companies(listings: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Per month, companies holding at least ``share`` of all listings.

    Counts are exact: (month, company) listing counts aggregate partially per
    task, so even a company with a third of all rows costs one partial row per
    task, and the month totals are a small aggregate of that.
    """
    month = F.trunc("run_date", "month").alias("month")
    per_company = listings.groupBy(month, "company").agg(F.count(F.lit(1)).alias("n"))
    totals = per_company.filter(F.col("company").isNotNull()).groupBy("month").agg(
        F.sum("n").alias("month_listings")
    )
    return per_company.filter(F.col("company").isNotNull()).join(totals, "month").filter(
        F.col("n") >= F.lit(share) * F.col("month_listings")
    ).select("month", "company", F.col("n").cast("long").alias("est_listings"),
             F.col("month_listings").cast("long"))


def sample_postings_per_company(listings: DataFrame, k: int = 5, seed: int = 17) -> DataFrame:
    """A uniform random sample of min(k, n) distinct postings per company.

    Each (company, job_id) gets a seeded hash as its random key; the k smallest
    keys form a uniform k-subset.  ``row_number() <= k`` lets Spark keep at
    most k rows per company in every map task before the shuffle, so a huge
    company sends a handful of rows, not all of its postings.
    """
    pairs = listings.filter(F.col("company").isNotNull()).select("company", "job_id").distinct()
    counts = pairs.groupBy("company").agg(F.count(F.lit(1)).alias("n_company_postings"))
    keyed = pairs.withColumn("_key", F.xxhash64("company", "job_id", F.lit(seed)))
    w = Window.partitionBy("company").orderBy("_key", "job_id")
    picked = keyed.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= k)
    return picked.join(counts, "company").select("company", "job_id", "n_company_postings")
