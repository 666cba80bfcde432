"""Session helpers: time zone, checkpoint folder and scratch locations.

The library never invents a machine-local folder.  Lineage is cut with
reliable checkpoints or written tables below the folder the cluster names in
``spark.checkpoint.dir``; callers that run without one (tests, local runs)
set it with :func:`ensure_checkpoint_dir` before using jobs that need it.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """All run ids, load times and posted dates are UTC; pin the session to it."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the session, or None when unset."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    return None


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder; set ``fallback`` only when none is set.

    Executors of a cluster don't see a folder of this machine, so there the
    setting is required.
    """
    current = checkpoint_dir(spark)
    if current:
        return current
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    spark.sparkContext.setCheckpointDir(fallback)
    return spark.sparkContext.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name below the shared checkpoint folder for one run."""
    root = checkpoint_dir(spark)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write intermediate tables "
            "need a shared folder (set it on the cluster or via ensure_checkpoint_dir)"
        )
    return f"{root.rstrip('/')}/jobmart-{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    Used where a plan would otherwise be re-evaluated after its inputs change
    (appending to a table the plan reads) or where sampled range bounds must
    not move between recomputations.  Survives executor loss, unlike a local
    checkpoint.
    """
    if not checkpoint_dir(df.sparkSession):
        raise RuntimeError("materialize needs spark.checkpoint.dir to be set")
    return df.checkpoint(eager=True)
