"""Merging company members that are spellings of one name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.functions.text import lower_text, strip_ws
from jobmart.plans.warehouse import Warehouse
from jobmart.session import materialize
from jobmart.sources.tables import replace_together


def merged_members(company: DataFrame) -> DataFrame:
    """``merged_key, merged_name, company_key, company_name`` of members to merge.

    Names belong together if they differ only in case or outer whitespace; the member
    with the smallest key survives.
    """
    named = company.where("company_name is not null").select(
        "company_key", "company_name", lower_text(strip_ws("company_name")).alias("_name")
    )
    first = named.groupBy("_name").agg(F.min(F.struct("company_key", "company_name")).alias("kept"))
    return named.join(first, "_name").where("company_key > kept.company_key").select(
        F.col("company_key").alias("merged_key"), F.col("company_name").alias("merged_name"), "kept.company_key", "kept.company_name"
    )


def merge_company_members(wh: Warehouse) -> DataFrame:
    """Merge spellings of one company, and point their facts to the member that stays.

    Returns :func:`merged_members` with ``n_facts``, the facts that moved.  Dimension and
    facts are published together: after a stop both are as before, and a new run does
    all of the work.  Without members to merge, nothing is written.
    """
    company, fact = wh.table("dim_company"), wh.table("fact_jobs")
    merged = merged_members(company)
    moved = fact.groupBy(F.col("company_key").alias("merged_key")).agg(F.count(F.lit(1)).alias("n_facts"))
    result = materialize(merged.join(moved, "merged_key", "left").fillna(0, "n_facts"))
    if result.isEmpty():
        return result
    new_key = result.select(F.col("merged_key").alias("_old"), F.col("company_key").alias("_new"))
    facts = fact.join(new_key, F.col("company_key") == F.col("_old"), "left").withColumn("company_key", F.coalesce("_new", "company_key"))
    members = company.join(new_key, F.col("company_key") == F.col("_old"), "left_anti")
    replace_together({"dim_company": members, "fact_jobs": facts}, wh.root)
    return result
