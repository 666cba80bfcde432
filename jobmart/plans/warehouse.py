"""The incremental warehouse load: landed files to the fact table.

Each step computes its rows, materializes them (reliable checkpoint), runs the
step's checks and only then writes, so a failing step leaves its table as it
was.  Appended tables are written from checkpointed rows, never from a plan
that still reads the table being appended to.  A rerun with the same
arguments adds nothing twice: files already in raw are skipped by
(run_id, page); dimensions and facts insert only absent keys; the other
tables are replaced.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.operators.dimensions import new_companies, new_dates, new_job_titles, new_locations
from jobmart.operators.facts import build_stage_fact, fact_violations, new_fact_rows
from jobmart.operators.ingest import files_of_day, raw_rows, unloaded_files
from jobmart.operators.load import flatten_payload, in_window, number_load_rows, resolve_window
from jobmart.operators.stage import quarantine_reasons, stage_rows
from jobmart.session import materialize, use_utc
from jobmart.sources.pages import day_file_problems, day_in_name
from jobmart.sources.tables import append_table, read_table, replace_table

# Problems shown in a failure message; the full list stays a DataFrame.
SHOWN_PROBLEMS = 20

REFRESH_TABLES = (
    "raw_jobs", "load_jobs", "stage_jobs", "dim_date", "dim_company", "dim_location",
    "dim_job_title", "stage_fact_jobs", "fact_jobs",
)


class StepFailed(RuntimeError):
    """A step's checks failed; nothing was written by it."""

    def __init__(self, step: str, problems: DataFrame, n_problems: int):
        self.step = step
        self.problems = problems
        self.n_problems = n_problems
        shown = [r.asDict() for r in problems.limit(SHOWN_PROBLEMS).collect()]
        super().__init__(f"{step} failed: {n_problems} offending rows, first {len(shown)}: {shown}")


def _utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


class Warehouse:
    """The nine tables below ``root``, written by the steps of a refresh."""

    def __init__(self, spark: SparkSession, root: str, clock=_utc_now):
        use_utc(spark)
        self.spark = spark
        self.root = root
        self.clock = clock

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def _check(self, step: str, problems: DataFrame) -> None:
        problems = materialize(problems)
        n = problems.count()
        if n:
            raise StepFailed(step, problems, n)

    # -- raw -------------------------------------------------------------
    def ingest_files(self, files: DataFrame, run_date=None, step: str = "raw_jobs") -> int:
        """Append the postings of ``files`` not yet loaded; return rows added."""
        self._check(step, day_file_problems(files))
        return self.append_pages(files, run_date).count()

    def append_pages(self, files: DataFrame, run_date=None) -> DataFrame:
        """Append the postings of readable ``files`` whose pages aren't loaded yet; return them."""
        raw = self.table("raw_jobs")
        dates = files.select(day_in_name("file_name").alias("run_date")).distinct()
        touched = raw.join(F.broadcast(dates), "run_date", "left_semi") if run_date is None else \
            raw.filter(F.col("run_date") == F.lit(run_date))
        rows = materialize(raw_rows(unloaded_files(files, touched), raw, run_date, self.clock()))
        if not rows.isEmpty():
            append_table(rows, self.root, "raw_jobs")
        return rows

    def ingest_day(self, pages: DataFrame, day: dt.date) -> int:
        """ingest the day's landed files (names ``jobs_<day>_...``)."""
        return self.ingest_files(files_of_day(pages, day), day)

    # -- load and stage --------------------------------------------------
    def load_window(self, start=None, end=None, without: tuple[dt.date, ...] = ()) -> int:
        """Flatten the raw rows of a window, except for the run dates in ``without``."""
        start, end = resolve_window(start, end)
        window = in_window(self.table("raw_jobs"), start, end).where(~F.col("run_date").isin(list(without)))
        flat = materialize(flatten_payload(window))
        self._check("load_jobs", flat.filter("remote_error").select("raw_id", "run_id", "job_id", "remote_text"))
        rows = materialize(number_load_rows(flat, self.clock()))
        replace_table(rows, self.root, "load_jobs")
        return rows.count()

    def stage(self) -> int:
        load = self.table("load_jobs").withColumnRenamed("id", "raw_id").withColumn(
            "remote_error", F.lit(False)
        )
        load = materialize(load)
        self._check("stage_jobs", quarantine_reasons(load))
        rows = materialize(stage_rows(load, self.clock()))
        replace_table(rows, self.root, "stage_jobs")
        return rows.count()

    # -- dimensions and facts -------------------------------------------
    def _append_new(self, name: str, rows: DataFrame) -> int:
        rows = materialize(rows)
        n = rows.count()
        if n:
            append_table(rows, self.root, name)
        return n

    def load_dimensions(self) -> dict[str, int]:
        stage = self.table("stage_jobs")
        now = self.clock()
        return {
            "dim_date": self._append_new("dim_date", new_dates(self.spark, self.table("dim_date"), now)),
            "dim_company": self._append_new("dim_company", new_companies(stage, self.table("dim_company"), now)),
            "dim_location": self._append_new("dim_location", new_locations(stage, self.table("dim_location"), now)),
            "dim_job_title": self._append_new("dim_job_title", new_job_titles(stage, self.table("dim_job_title"), now)),
        }

    def build_stage_fact(self) -> int:
        rows = build_stage_fact(
            self.table("stage_jobs"), self.table("dim_company"), self.table("dim_location"),
            self.table("dim_job_title"), self.table("dim_date"), self.clock(),
        )
        rows = materialize(rows)
        replace_table(rows, self.root, "stage_fact_jobs")
        return rows.count()

    def add_facts(self) -> DataFrame:
        """Store the batch's new facts and return them; facts stored before aren't checked again."""
        rows = materialize(new_fact_rows(self.table("stage_fact_jobs"), self.table("fact_jobs"), self.clock()))
        dims = [self.table(n) for n in ("dim_company", "dim_location", "dim_job_title", "dim_date")]
        self._check("fact_jobs", fact_violations(rows, *dims))
        if not rows.isEmpty():
            append_table(rows, self.root, "fact_jobs")
        return rows

    def load_facts(self) -> int:
        return self.add_facts().count()

    # -- whole runs -------------------------------------------------------
    def refresh(self, pages: DataFrame, day: dt.date, start=None, end=None) -> DataFrame:
        """The whole incremental load for ingest ``day`` and window [start, end].

        Returns ``(table_name, n_rows)``: rows appended for raw, dimensions and
        facts; rows now held for load, stage and stage-fact.
        """
        counts = {"raw_jobs": self.ingest_day(pages, day)}
        counts["load_jobs"] = self.load_window(start, end)
        counts["stage_jobs"] = self.stage()
        counts.update(self.load_dimensions())
        counts["stage_fact_jobs"] = self.build_stage_fact()
        counts["fact_jobs"] = self.load_facts()
        rows = [(name, int(counts[name])) for name in REFRESH_TABLES]
        return self.spark.createDataFrame(rows, "table_name string, n_rows bigint")

    def seed(self, raw: DataFrame, company: DataFrame, location: DataFrame, title: DataFrame,
             fact: DataFrame | None = None) -> None:
        """Start a warehouse from existing raw rows, stored dimensions and, if given, facts."""
        replace_table(raw, self.root, "raw_jobs")
        replace_table(company, self.root, "dim_company")
        replace_table(location, self.root, "dim_location")
        replace_table(title, self.root, "dim_job_title")
        if fact is not None:
            replace_table(fact, self.root, "fact_jobs")
