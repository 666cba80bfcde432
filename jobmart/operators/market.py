"""Market reports over postings: how long they stay, what they pay, which terms rise."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobmart.functions.text import lower_text, strip_ws
from jobmart.operators.listings import first_row_per

#: A posting has ended if it is missing from the newest runs for longer than this.
ENDED_AFTER_HOURS = 36
SECONDS_PER_HOUR, SECONDS_PER_DAY = 3600, 86400
#: Percent of a group's postings that pay this much or less.
PAY_LEVELS = {"low_pay": 10, "median_pay": 50, "high_pay": 90}
TOP_TERMS = 20
VACANCY_GAP_DAYS = 30


def posting_survival(listings: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate, per seniority level, that a posting is still listed after some days.

    A posting's lifetime runs from its first to its last listing, in whole days.  Those that
    are still open only count as at risk up to then.  Takes the listing grain; listings
    without a run time don't count.
    """
    seen = listings.where("run_time is not null").select("job_id", "seniority_level", F.unix_timestamp("run_time").alias("at"))
    newest = seen.agg(F.max("at")).first()[0]
    life = seen.groupBy("job_id").agg(
        F.min(F.struct("at", "seniority_level")).alias("first"), F.max("at").alias("last")
    ).select(
        "first.seniority_level", F.floor((F.col("last") - F.col("first.at")) / SECONDS_PER_DAY).cast("int").alias("day"),
        (F.col("last") < F.lit(newest) - ENDED_AFTER_HOURS * SECONDS_PER_HOUR).alias("ended"),
    )
    # From here on one row for each level and day.
    days = life.groupBy("seniority_level", "day").agg(F.count_if("ended").alias("n_ended"), F.count(F.lit(1)).alias("n"))
    level = Window.partitionBy("seniority_level")
    longer = level.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shorter = level.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ended = days.withColumn("n_at_risk", F.sum("n").over(longer)).where("n_ended > 0")
    stays = F.product(1 - F.col("n_ended") / F.col("n_at_risk")).over(shorter)
    return ended.select("seniority_level", "day", "n_at_risk", "n_ended", stays.alias("still_listed"))


def vacancy_history(listings: DataFrame, gap_days: int = VACANCY_GAP_DAYS) -> DataFrame:
    """Vacancies, each followed across postings that replace one another under new slugs.

    Postings offer the same job if company, title and location of their first listing are
    equal but for case and outer whitespace.  One that starts more than ``gap_days`` after
    all earlier ones have ended begins a new vacancy.  Takes the listing grain; listings
    without a run time, and postings without one of the three texts, don't count.
    """
    job = ("company", "title", "location")
    seen = listings.where("run_time is not null").select("job_id", "run_time", *job)
    newest = F.lit(seen.agg(F.max("run_time")).first()[0]).cast("timestamp")
    postings = seen.groupBy("job_id").agg(F.min(F.struct("run_time", *job)).alias("f"), F.max("run_time").alias("end")).select(
        *(lower_text(strip_ws(f"f.{c}")).alias(c) for c in job), F.col("f.run_time").alias("start"), "end"
    ).dropna(subset=list(job))
    of_job = Window.partitionBy(*job)
    by_start = of_job.orderBy("start", "end")
    ended = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    # NULL for a job's first posting, which begins vacancy 0 as well.
    begins = F.unix_seconds("start") - F.unix_seconds(ended) > gap_days * SECONDS_PER_DAY
    numbered = postings.withColumn("begins", begins).withColumn("vacancy", F.count_if("begins").over(by_start))
    return numbered.groupBy(*job, "vacancy").agg(
        F.min("start").alias("first_seen"), F.max("end").alias("last_seen"), F.count(F.lit(1)).alias("n_postings")
    ).select(
        *job, "first_seen", "last_seen", "n_postings",
        F.floor((F.unix_seconds("last_seen") - F.unix_seconds("first_seen")) / SECONDS_PER_DAY).cast("int").alias("days_open"),
        (F.unix_seconds(newest) - F.unix_seconds("last_seen") <= ENDED_AFTER_HOURS * SECONDS_PER_HOUR).alias("still_open"),
    )


def _text_in(variant: Column, key: str) -> Column:
    """A JSON text; NULL if the key is missing or holds anything else."""
    value = F.try_variant_get(variant, f"$.{key}", "variant")
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(variant, f"$.{key}", "string"))


def offered_pay() -> dict[str, Column]:
    """``pay, currency, period`` of the payload's salary.

    A text in place of the number or the object is read as NULL.
    """
    pay = F.from_json("payload", "salary struct<min: double>").getField("salary").getField("min")
    salary = F.try_parse_json(F.from_json("payload", "salary string").getField("salary"))
    return {"pay": pay, "currency": _text_in(salary, "currency"), "period": _text_in(salary, "period")}


def salary_benchmark(listings: DataFrame) -> DataFrame:
    """Minimum pay offered per seniority level and city: the values that 10, 50 and 90 % of postings don't exceed.

    Each posting counts once, by its first run.  Currencies and periods stay apart.  Takes
    the listing grain with :func:`offered_pay`.  Only counts per value are sorted, so a group may hold
    most of the postings.
    """
    group = ["seniority_level", "city", "currency", "period"]
    offers = listings.select("job_id", "run_id", *group, "pay")
    paid = first_row_per(offers, ["job_id"], "run_id").where((F.col("pay") > 0) & (F.col("pay") < float("inf")))
    values = paid.groupBy(*group, "pay").agg(F.count(F.lit(1)).alias("n"))
    by_group = Window.partitionBy(*group)
    ranked = values.withColumns({
        "up_to": F.sum("n").over(by_group.orderBy("pay")), "n_postings": F.sum("n").over(by_group),
    })
    levels = [F.min(F.when(100 * F.col("up_to") >= percent * F.col("n_postings"), F.col("pay"))).alias(name) for name, percent in PAY_LEVELS.items()]
    return ranked.groupBy(*group, "n_postings").agg(*levels)


def description_terms() -> Column:
    """The different terms of the payload's description: runs of letters, digits, ``+`` and
    ``#`` with a letter in them, outside of tags, in lower case."""
    text = F.regexp_replace(F.from_json("payload", "description string").getField("description"), "<[^>]*>", " ")
    terms = F.filter(F.regexp_extract_all(text, F.lit(r"([\p{L}\p{Nd}+#]+)"), 1), lambda t: t.rlike(r"\p{L}"))
    return F.array_distinct(F.transform(terms, lower_text))


def rising_description_terms(listings: DataFrame) -> DataFrame:
    """The terms per month whose share of new postings grew most since the month before.

    A posting is new in the month of its first run, and a term counts once per posting.
    Takes the listing grain with ``terms`` (:func:`description_terms`).
    """
    dated = listings.select("job_id", "run_id", F.trunc("run_date", "month").alias("month"), "terms")
    new = first_row_per(dated, ["job_id"], "run_id").select("month", "terms")
    totals = new.groupBy("month").agg(F.count(F.lit(1)).alias("n_new"))  # one row for each month
    used = new.select("month", F.explode("terms").alias("term")).groupBy("month", "term").agg(F.count(F.lit(1)).alias("n_postings"))
    next_month = F.add_months("month", 1).alias("month")
    both = totals.join(totals.select(next_month, F.col("n_new").alias("n_before")), "month")
    shares = used.join(F.broadcast(both), "month").join(
        used.select(next_month, "term", F.col("n_postings").alias("used_before")), ["month", "term"], "left"
    ).fillna(0, "used_before")
    # The difference of the shares times both totals, which is whole and so has exact ties.
    whole = [F.col(c).cast("decimal(19,0)") for c in ("n_postings", "n_before", "used_before", "n_new")]
    growth = shares.withColumn("growth", whole[0] * whole[1] - whole[2] * whole[3]).where("growth > 0")
    order = Window.partitionBy("month").orderBy(F.desc("growth"), "term")
    return growth.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP_TERMS).select(
        "month", "rank", "term", "n_postings", (F.col("n_postings") / F.col("n_new")).alias("share"),
        (F.col("used_before") / F.col("n_before")).alias("previous_share"),
    )
