"""Runnable jobs: each reads the input tables of a data folder and returns a DataFrame.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds the tables as
``<name>.parquet``, and optional parameters.  Jobs that preview a warehouse
step (load, stage, dimension and fact loads) return the rows the step would
write without touching the input tables; :class:`jobmart.plans.Warehouse`
does the writing.

Defaults for windowed jobs:

* checks (``required_field_violations``, ``stage_duplicate_groups``,
  ``quarantine_unstageable_rows``) cover the whole raw history;
* the load chain covers today in UTC, as a daily run needs it;
* audit stamps default to the load time of the newest raw row in the window,
  so repeated runs of a preview give identical rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.functions.parsing import epoch_seconds, posting_fields
from jobmart.operators import activity, dimensions, facts, history, market, monitoring, postings, quality
from jobmart.operators.ingest import files_of_day, raw_rows, unloaded_files
from jobmart.operators.listings import distinct_run_listings as _listings
from jobmart.operators.load import flatten_payload, in_window, number_load_rows, resolve_window
from jobmart.operators.stage import (
    quarantine_reasons,
    required_field_violations as _required,
    stage_duplicate_groups as _stage_dups,
    stage_rows,
    stageable_windows,
)
from jobmart.plans.warehouse import StepFailed
from jobmart.session import materialize, use_utc
from jobmart.sources import pages as page_source
from jobmart.sources.tables import read_input


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_input(spark, data_dir, name)


def _raw(spark, data_dir):
    return _read(spark, data_dir, "raw_jobs")


def _listing_grain(spark, data_dir, **extras):
    return _listings(_raw(spark, data_dir), extras)


# ---------------------------------------------------------------- per raw row
def strip_html_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw row's description with markup tags removed."""
    return postings.stripped_descriptions(_raw(spark, data_dir))


def description_experience_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw row's experience level from its tag-free description."""
    return postings.experience_levels(_raw(spark, data_dir))


def title_seniority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw row's title seniority."""
    return postings.title_seniorities(_raw(spark, data_dir))


def split_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw row's location split into city, state and country."""
    return postings.split_locations(_raw(spark, data_dir))


def trim_company_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw row's company name without outer whitespace."""
    return postings.trimmed_company_names(_raw(spark, data_dir))


def posted_epoch_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw row's creation time as a UTC date and yyyyMMdd key."""
    return postings.posted_dates(_raw(spark, data_dir))


def parse_remote_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw row's remote value as a boolean, flagging unreadable text."""
    return postings.remote_flags(_raw(spark, data_dir))


# ------------------------------------------------------------ listing grain
def distinct_run_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean listing per posting and run."""
    return _listing_grain(spark, data_dir)


def out_of_calendar_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings whose posted date can never enter the fact table."""
    return activity.out_of_calendar_postings(_listing_grain(spark, data_dir))


def postings_per_company_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct postings and listings per company and ISO week."""
    return activity.postings_per_company_week(_listing_grain(spark, data_dir))


def remote_share_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remote listings and share per country text and month."""
    return activity.remote_share_by_country(_listing_grain(spark, data_dir))


def seniority_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings per month by title seniority and experience level."""
    return activity.seniority_mix_by_month(_listing_grain(spark, data_dir))


def top_hiring_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty companies with the most distinct postings."""
    return activity.top_hiring_companies(_listing_grain(spark, data_dir))


def posting_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last sighting and listing delay per posting."""
    created = epoch_seconds(posting_fields("payload")["created_at"])
    return activity.posting_lifetime(_listing_grain(spark, data_dir, created_epoch=created))


def run_over_run_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings listed, new and gone per loaded run."""
    return history.run_over_run_churn(_listing_grain(spark, data_dir))


def reposted_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings listed with more than one posted date."""
    return activity.reposted_postings(postings.posted_dates(_raw(spark, data_dir), keep=("job_id", "run_id")))


def city_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct postings per city and week with the weekly change."""
    return activity.city_weekly_trend(_listing_grain(spark, data_dir))


def company_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities, titles, remote share and active span per company."""
    return activity.company_footprint(_listing_grain(spark, data_dir))


def tag_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings per month and payload tag or job type."""
    return activity.tag_trends(_listing_grain(spark, data_dir, labels=activity.payload_labels()))


def description_length_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag-free description length per experience level."""
    return activity.description_length_by_level(_listing_grain(spark, data_dir, n_chars=F.char_length(activity.plain_description())))


def listing_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuous listing periods per posting."""
    return history.listing_periods(_listing_grain(spark, data_dir))


def posting_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field changes between consecutive listings of a posting."""
    return history.posting_change_log(_listing_grain(spark, data_dir))


def posting_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely a posting is still listed after some days, per seniority level."""
    return market.posting_survival(_listing_grain(spark, data_dir))


def vacancy_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long vacancies stay open, followed across postings under new slugs."""
    return market.vacancy_history(_listing_grain(spark, data_dir))


def salary_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low, median and high minimum pay per seniority level and city."""
    return market.salary_benchmark(_listing_grain(spark, data_dir, **market.offered_pay()))


def rising_description_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words in new postings that grew most since the month before."""
    return market.rising_description_terms(_listing_grain(spark, data_dir, terms=market.description_terms()))


# ------------------------------------------------------------------ quality
def fact_orphan_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys of stored facts that have no dimension row."""
    return facts.orphan_keys(*(_read(spark, data_dir, n) for n in ("fact_jobs", "dim_company", "dim_location", "dim_job_title")))


def company_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company spellings differing only in case or outer whitespace."""
    raw = _raw(spark, data_dir)
    return quality.company_name_variants(quality.trimmed_names(raw), _read(spark, data_dir, "dim_company"))


def dimension_attribute_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored dimension members whose attributes differ from today's rules."""
    return quality.dimension_attribute_drift(
        _read(spark, data_dir, "dim_location"), _read(spark, data_dir, "dim_job_title")
    )


def raw_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows repeating an earlier row's posting, payload and run."""
    return quality.raw_duplicate_report(_raw(spark, data_dir))


def unique_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated values of the declared unique keys."""
    tables = {n: _read(spark, data_dir, n) for n in ("raw_jobs", "dim_company", "dim_location", "dim_job_title")}
    return quality.unique_key_violations(tables)


# --------------------------------------------------------------- monitoring
def run_load_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each run's rows reached the raw layer, and how late."""
    return monitoring.run_load_latency(_raw(spark, data_dir))


def missing_scheduled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled fetches without raw rows and their waiting files."""
    return monitoring.missing_scheduled_runs(spark, _raw(spark, data_dir), _read(spark, data_dir, "job_pages"))


def pending_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files per run date: new, loaded, late and unreadable."""
    return monitoring.pending_landed_files(_raw(spark, data_dir), _read(spark, data_dir, "job_pages"))


def raw_partition_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, runs and payload bytes per run date."""
    return monitoring.raw_partition_sizes(_raw(spark, data_dir))


def latest_loaded_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows numbered newest load first."""
    return monitoring.latest_loaded_first(_raw(spark, data_dir))


# -------------------------------------------------------------- page files
def page_file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run id, page and run date from each landed file name."""
    return page_source.page_file_lineage(_read(spark, data_dir, "job_pages"))


def explode_page_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per posting of every readable landed file."""
    pages = _read(spark, data_dir, "job_pages").select("file_name", "content")
    return page_source.explode_page_postings(pages)


def unreadable_page_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files whose content cannot be read, with the reason."""
    return page_source.unreadable_pages(_read(spark, data_dir, "job_pages"))


# ------------------------------------------------------------ window checks
def history_window(raw: DataFrame) -> tuple[dt.date, dt.date]:
    """First and last run date of the raw layer."""
    first, last = raw.agg(F.min("run_date"), F.max("run_date")).first()
    return first, last


def _flat(spark, data_dir, start, end):
    raw = _raw(spark, data_dir)
    start, end = history_window(raw) if start is None and end is None else resolve_window(start, end)
    return flatten_payload(in_window(raw, start, end))


def required_field_violations(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Raw rows of a window that staging would reject for a missing field."""
    return _required(_flat(spark, data_dir, start, end))


def stage_duplicate_groups(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Repeated (job_id, posted date, run_id) groups in a window."""
    return _stage_dups(_flat(spark, data_dir, start, end))


def quarantine_unstageable_rows(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Every row of a window that would fail staging, with all reasons."""
    return quarantine_reasons(_flat(spark, data_dir, start, end))


def stage_window_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run-date windows of the raw history that can be staged, and the dates that can't."""
    return stageable_windows(flatten_payload(_raw(spark, data_dir)))


# --------------------------------------------------------------- load chain
def _clock(raw_window: DataFrame) -> dt.datetime:
    value = raw_window.agg(F.max("dss_load_time")).first()[0]
    return value.replace(tzinfo=None) if value is not None else dt.datetime(1970, 1, 1)


def _loaded(spark, data_dir, start, end, now=None):
    raw = _raw(spark, data_dir)
    start, end = resolve_window(start, end)
    window = in_window(raw, start, end)
    now = now or _clock(window)
    flat = materialize(flatten_payload(window))
    bad = flat.filter("remote_error")
    if bad.limit(1).count():
        raise StepFailed("load_jobs", bad.select("raw_id", "run_id", "job_id", "remote_text"), bad.count())
    return flat, now


def load_window_flatten(spark: SparkSession, data_dir: str, start=None, end=None, now=None) -> DataFrame:
    """The load table for a run-date window: flattened raw rows numbered by raw_id."""
    flat, now = _loaded(spark, data_dir, start, end, now)
    return number_load_rows(flat, now)


def _staged(spark, data_dir, start, end, now=None):
    flat, now = _loaded(spark, data_dir, start, end, now)
    problems = materialize(quarantine_reasons(flat))
    n = problems.count()
    if n:
        raise StepFailed("stage_jobs", problems, n)
    return materialize(stage_rows(flat, now)), now


def stage_postings(spark: SparkSession, data_dir: str, start=None, end=None, now=None) -> DataFrame:
    """The stage table for a window; fails with the offending rows on bad input."""
    return _staged(spark, data_dir, start, end, now)[0]


def load_dim_company(spark: SparkSession, data_dir: str, start=None, end=None, now=None) -> DataFrame:
    """Companies of the staged window the company dimension lacks."""
    stage, now = _staged(spark, data_dir, start, end, now)
    return dimensions.new_companies(stage, _read(spark, data_dir, "dim_company"), now)


def load_dim_location(spark: SparkSession, data_dir: str, start=None, end=None, now=None) -> DataFrame:
    """Location texts of the staged window the location dimension lacks."""
    stage, now = _staged(spark, data_dir, start, end, now)
    return dimensions.new_locations(stage, _read(spark, data_dir, "dim_location"), now)


def load_dim_job_title(spark: SparkSession, data_dir: str, start=None, end=None, now=None) -> DataFrame:
    """Job titles of the staged window the title dimension lacks."""
    stage, now = _staged(spark, data_dir, start, end, now)
    return dimensions.new_job_titles(stage, _read(spark, data_dir, "dim_job_title"), now)


def _dims_after_load(spark, data_dir, stage, now):
    company = _read(spark, data_dir, "dim_company")
    location = _read(spark, data_dir, "dim_location")
    title = _read(spark, data_dir, "dim_job_title")
    company = company.unionByName(materialize(dimensions.new_companies(stage, company, now)))
    location = location.unionByName(materialize(dimensions.new_locations(stage, location, now)))
    title = title.unionByName(materialize(dimensions.new_job_titles(stage, title, now)))
    return company, location, title, dimensions.calendar(spark)


def build_stage_fact(spark: SparkSession, data_dir: str, start=None, end=None, now=None) -> DataFrame:
    """Staged postings of a window resolved to their four dimension keys."""
    stage, now = _staged(spark, data_dir, start, end, now)
    return facts.build_stage_fact(stage, *_dims_after_load(spark, data_dir, stage, now), now)


def _facts(spark, data_dir, start, end, now=None):
    stage, now = _staged(spark, data_dir, start, end, now)
    dims = _dims_after_load(spark, data_dir, stage, now)
    stage_fact = materialize(facts.build_stage_fact(stage, *dims, now))
    empty = spark.createDataFrame([], "job_id string, run_id string, fact_job_key bigint")
    rows = materialize(facts.new_fact_rows(stage_fact, empty, now))
    problems = materialize(facts.fact_violations(rows, *dims))
    n = problems.count()
    if n:
        raise StepFailed("fact_jobs", problems, n)
    return rows, dims


def load_fact_jobs(spark: SparkSession, data_dir: str, start=None, end=None, now=None) -> DataFrame:
    """Fact rows a window adds to an empty fact table."""
    return _facts(spark, data_dir, start, end, now)[0]


def unresolved_against_stored_dims(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Staged postings that would not resolve against the dimensions as stored."""
    stage, _ = _staged(spark, data_dir, start, end)
    return facts.unresolved_rows(
        stage, _read(spark, data_dir, "dim_company"), _read(spark, data_dir, "dim_location"),
        _read(spark, data_dir, "dim_job_title"), dimensions.calendar(spark),
    )


def fact_monthly_company_title(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Fact rows and postings per company, stored seniority and posted month."""
    fact, (company, _, title, dates) = _facts(spark, data_dir, start, end)
    return facts.fact_monthly_company_title(fact, company, title, dates)


def fact_remote_by_location_weekday(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Remote and on-site fact rows per stored city and posted weekday."""
    fact, (_, location, _, dates) = _facts(spark, data_dir, start, end)
    return facts.fact_remote_by_location_weekday(fact, location, dates)


# ------------------------------------------------------------------ ingest
def latest_landed_day(pages: DataFrame) -> dt.date | None:
    """Run date of the newest well-named landed file."""
    return page_source.page_file_lineage(pages).filter(~F.col("bad_name")).agg(F.max("run_date")).first()[0]


def ingest_day_pages(spark: SparkSession, data_dir: str, day: dt.date | None = None, now=None) -> DataFrame:
    """Raw rows one ingest day adds (default: the newest landed day).

    Fails with the offending files when a file of the day cannot be read.
    """
    pages = _read(spark, data_dir, "job_pages")
    raw = _raw(spark, data_dir)
    day = day or latest_landed_day(pages)
    files = files_of_day(pages, day)
    problems = materialize(page_source.day_file_problems(files))
    n = problems.count()
    if n:
        raise StepFailed("raw_jobs", problems, n)
    todo = unloaded_files(files, raw.filter(F.col("run_date") == F.lit(day)))
    now = now or dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
    return raw_rows(todo, raw, day, now)


# ------------------------------------------------- estimates and sampling
def approx_distinct_postings_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct postings per run date (HLL sketch)."""
    from jobmart.operators.sketches import approx_distinct_postings_per_day as estimate

    return estimate(_raw(spark, data_dir))


def approx_description_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median, p90 and p99 description length per experience level."""
    from jobmart.operators.sketches import approx_description_length_quantiles as estimate

    return estimate(_listing_grain(spark, data_dir, n_chars=F.char_length(activity.plain_description())))


def heavy_hitter_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies holding at least 2% of a month's listings."""
    from jobmart.operators.sketches import heavy_hitter_companies as heavy

    return heavy(_listing_grain(spark, data_dir))


def sample_postings_per_company(spark: SparkSession, data_dir: str, seed: int = 17) -> DataFrame:
    """A seeded uniform sample of up to five postings per company."""
    from jobmart.operators.sketches import sample_postings_per_company as sample

    return sample(_listing_grain(spark, data_dir), seed=seed)


# --------------------------------------------------- duplicates and aliases
def near_duplicate_posting_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of postings with nearly the same description."""
    from jobmart.operators.similarity import first_descriptions, near_duplicate_pairs

    return near_duplicate_pairs(first_descriptions(_raw(spark, data_dir)))


def duplicate_posting_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of postings joined by chains of near-duplicate descriptions."""
    from jobmart.operators.similarity import duplicate_clusters, first_descriptions

    return duplicate_clusters(first_descriptions(_raw(spark, data_dir)))


def company_alias_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company spellings linked by case or by a shared posting."""
    from jobmart.operators.aliases import company_alias_components as aliases
    from jobmart.functions.text import strip_ws

    raw = _raw(spark, data_dir)
    named = raw.select(
        "job_id",
        strip_ws(F.from_json("payload", "company_name string").getField("company_name")).alias("spelling"),
    )
    return aliases(named)


# ------------------------------------------------------ models and insights
def _titled_descriptions(spark, data_dir):
    from jobmart.operators.listings import first_row_per

    listings = _listing_grain(spark, data_dir, text=F.lower(activity.plain_description()))
    return first_row_per(listings.select("job_id", "raw_id", "title", "text"), ["job_id"]).drop("raw_id")


def seniority_text_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seniority predicted from the description for postings whose title states none."""
    from jobmart.operators.modeling import labelled_descriptions, predict_seniority, train_seniority_model

    labelled = materialize(labelled_descriptions(_titled_descriptions(spark, data_dir)))
    model, _ = train_seniority_model(labelled)
    return predict_seniority(model, labelled)


def title_role_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job titles grouped into role families across languages and suffixes."""
    from jobmart.operators.modeling import title_role_families as families

    return families(_listing_grain(spark, data_dir), _read(spark, data_dir, "dim_job_title"))


def posting_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily new postings per city forecast for the two weeks after the last run date."""
    from jobmart.operators.modeling import daily_new_postings, forecast_new_postings

    daily = materialize(daily_new_postings(_listing_grain(spark, data_dir)))
    last = daily.agg(F.max("day")).first()[0]
    return forecast_new_postings(daily, last)


def job_market_trend_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly biggest movers by role, city and seniority, as short written insights."""
    from jobmart.operators.modeling import weekly_trend_insights

    return weekly_trend_insights(_listing_grain(spark, data_dir))
