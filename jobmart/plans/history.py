"""The whole raw history loaded at once, as a new installation or a rebuild needs it.

The daily load stops at the first row that staging rejects.  Here such rows are set
aside with their reasons and the rest goes on, so one bad day doesn't keep years of
postings out of the star schema.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.operators.load import flatten_payload
from jobmart.operators.monitoring import waiting_postings
from jobmart.operators.stage import own_reasons, stage_rows, with_duplicates
from jobmart.plans.warehouse import Warehouse
from jobmart.session import materialize
from jobmart.sources.batches import read_batches, write_batch
from jobmart.sources.tables import replace_table, table_path

SET_ASIDE = "raw_id long, job_id string, run_id string, reasons array<string>"


def rows_set_aside(wh: Warehouse) -> DataFrame:
    """Raw rows that the last load of the history left out, with all their reasons."""
    return read_batches(wh.spark, table_path(wh.root, "history_set_aside"), SET_ASIDE)


def load_history(wh: Warehouse) -> DataFrame:
    """Load every raw row into the star schema; return the facts this adds.

    Of rows with one posting, posted date and run, the one with the smallest raw_id
    stays, so a day loaded twice counts once.  Dimensions and facts continue their
    stored keys.  Each table is replaced or extended only when its new rows are
    complete, and a run after a stop, or after a finished load, adds nothing twice.
    """
    flat = flatten_payload(wh.table("raw_jobs"))
    own = materialize(own_reasons(flat))  # the payloads are parsed once for both sides of the join
    aside = materialize(with_duplicates(own).where("not is_first").select("raw_id", "job_id", "run_id", "reasons"))
    write_batch(aside, table_path(wh.root, "history_set_aside"), replace=True)
    # Read from the table, whose size Spark knows: if few rows are set aside, the texts of the others aren't shuffled.
    kept = flat.join(rows_set_aside(wh).select("raw_id"), "raw_id", "left_anti")
    replace_table(stage_rows(kept, wh.clock()), wh.root, "stage_jobs")
    wh.load_dimensions()
    wh.build_stage_fact()
    return wh.add_facts()


def reconcile_layers(wh: Warehouse, pages: DataFrame) -> DataFrame:
    """Load the history, and say per run where every delivered posting has gone.

    ``n_waiting`` counts postings in page files that aren't in the raw layer.  Each of the
    ``n_raw`` raw rows is in one of the others: ``n_rejected`` by staging, ``n_repeated``
    (another row of the same posting, date and run was kept), ``n_invalid`` without all
    dimension keys, ``n_skipped`` since its posting and run have a fact already, or ``n_facts``.
    """
    added = load_history(wh)
    raw = wh.table("raw_jobs")
    only_repeated = F.array_size(F.array_remove("reasons", "duplicate")) == 0
    per_run = [
        waiting_postings(raw, pages),
        raw.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_raw")),
        rows_set_aside(wh).groupBy("run_id").agg(F.count_if(~only_repeated).alias("n_rejected"), F.count_if(only_repeated).alias("n_repeated")),
        wh.table("stage_fact_jobs").groupBy("run_id").agg(F.count_if(~F.col("is_valid")).alias("n_invalid"), F.count_if("is_valid").alias("n_valid")),
        added.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_facts")),
    ]
    # Each has one row for a run.
    runs = reduce(lambda a, b: a.join(b, "run_id", "full"), per_run).fillna(0)
    return runs.select("run_id", "n_waiting", "n_raw", "n_rejected", "n_repeated", "n_invalid",
                       (F.col("n_valid") - F.col("n_facts")).alias("n_skipped"), "n_facts")
