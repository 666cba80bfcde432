"""Schemas of the warehouse tables and of the posting payload.

Schemas are fixed; nothing is inferred.  Surrogate keys are 64-bit.
"""

from pyspark.sql import types as T

S, I, L, B = T.StringType(), T.IntegerType(), T.LongType(), T.BooleanType()
D, TS, NTZ = T.DateType(), T.TimestampType(), T.TimestampNTZType()


def _struct(*fields):
    return T.StructType([T.StructField(name, kind, nullable) for name, kind, nullable in fields])


JOB_PAGES = _struct(("file_name", S, True), ("content", S, True), ("landed_at", TS, True))

RAW_JOBS = _struct(
    ("raw_id", L, True), ("job_id", S, True), ("payload", S, True), ("page", I, True),
    ("run_date", D, True), ("run_id", S, True), ("dss_load_time", TS, True),
)

LOAD_JOBS = _struct(
    ("id", L, True), ("run_id", S, True), ("job_id", S, True), ("role", S, True),
    ("description", S, True), ("company_name", S, True), ("location", S, True),
    ("is_remote", B, True), ("source_url", S, True), ("posted_time", S, True),
    ("run_date", NTZ, True), ("dss_load_time", NTZ, True),
)

STAGE_JOBS = _struct(
    ("job_id", S, True), ("company_name", S, True), ("job_title", S, True),
    ("seniority_level", S, True), ("location", S, True), ("city", S, True),
    ("state", S, True), ("country", S, True), ("is_remote", B, True),
    ("posted_time", D, True), ("posted_date_key", I, True), ("job_description", S, True),
    ("experience_level", S, True), ("source_url", S, True), ("run_date", D, True),
    ("run_id", S, True), ("dss_update_time", NTZ, True),
)

DIM_COMPANY = _struct(
    ("company_key", L, True), ("company_name", S, True),
    ("dss_create_time", NTZ, True), ("dss_update_time", NTZ, True),
)

DIM_LOCATION = _struct(
    ("location_key", L, True), ("city", S, True), ("state", S, True), ("country", S, True),
    ("is_remote", B, True), ("location", S, True),
    ("dss_create_time", NTZ, True), ("dss_update_time", NTZ, True),
)

DIM_JOB_TITLE = _struct(
    ("job_title_key", L, True), ("job_title", S, True), ("seniority_level", S, True),
    ("dss_create_time", NTZ, True), ("dss_update_time", NTZ, True),
)

DIM_DATE = _struct(
    ("date_key", I, True), ("full_date", D, True), ("year", I, True), ("quarter", I, True),
    ("month", I, True), ("month_name", S, True), ("week_of_year", I, True),
    ("day_of_month", I, True), ("day_of_week", I, True), ("day_name", S, True),
    ("is_weekend", B, True), ("dss_create_time", NTZ, True),
)

STAGE_FACT_JOBS = _struct(
    ("job_id", S, True), ("run_id", S, True), ("company_key", L, True), ("company_name", S, True),
    ("location_key", L, True), ("location", S, True), ("job_title_key", L, True),
    ("job_title", S, True), ("posted_date_key", I, True), ("is_remote", B, True),
    ("experience_level", S, True), ("source_url", S, True), ("run_date", D, True),
    ("is_valid", B, True), ("validation_error", S, True), ("dss_load_time", NTZ, True),
)

FACT_JOBS = _struct(
    ("fact_job_key", L, True), ("job_id", S, True), ("company_key", L, True),
    ("location_key", L, True), ("job_title_key", L, True), ("posted_date_key", I, True),
    ("is_remote", B, True), ("experience_level", S, True), ("source_url", S, True),
    ("run_id", S, True), ("run_date", D, True), ("dss_load_time", NTZ, True),
)

TABLES = {
    "job_pages": JOB_PAGES,
    "raw_jobs": RAW_JOBS,
    "load_jobs": LOAD_JOBS,
    "stage_jobs": STAGE_JOBS,
    "dim_company": DIM_COMPANY,
    "dim_location": DIM_LOCATION,
    "dim_job_title": DIM_JOB_TITLE,
    "dim_date": DIM_DATE,
    "stage_fact_jobs": STAGE_FACT_JOBS,
    "fact_jobs": FACT_JOBS,
}

# Tables written with a run_date partition column, so loads and windows prune.
PARTITIONED_BY_RUN_DATE = {"raw_jobs", "fact_jobs"}

# Posting keys read as text.  A JSON string keeps its characters, any other
# value keeps its JSON spelling (true, 17.0, ...), JSON null gives NULL, and a
# key given twice keeps its last value.
POSTING_TEXT_FIELDS = (
    "slug", "title", "description", "company_name", "location", "remote", "url", "created_at",
)
POSTING_TEXT = T.StructType([T.StructField(k, S, True) for k in POSTING_TEXT_FIELDS])
POSTING_LISTS = _struct(("tags", T.ArrayType(S), True), ("job_types", T.ArrayType(S), True))
