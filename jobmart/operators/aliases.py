"""Company spellings that belong together.

Two spellings are linked when they are equal in lower case, or when rows of
one posting carry both.  Links are stars (each spelling to the smallest
spelling of its group), so a posting or a case group never emits all pairs of
its spellings; the components are then found on the star graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.functions.text import lower_text
from jobmart.operators.graph import connected_components


def _star(pairs: DataFrame, group: str) -> DataFrame:
    centre = pairs.groupBy(group).agg(F.min("spelling").alias("centre"))
    return pairs.join(centre, group).select(F.col("spelling").alias("src"), F.col("centre").alias("dst"))


def company_alias_components(named: DataFrame) -> DataFrame:
    """``named`` holds one (job_id, spelling) per raw row, spelling trimmed.

    Returns spelling, component_id (smallest spelling of the component) and
    n_spellings, for components of at least two spellings.
    """
    spellings = named.filter(F.col("spelling").isNotNull()).select("job_id", "spelling").distinct()
    by_case = spellings.select("spelling").distinct().withColumn("_lower", lower_text("spelling"))
    by_job = spellings.filter(F.col("job_id").isNotNull())
    edges = _star(by_case, "_lower").unionByName(_star(by_job, "job_id"))
    comp = connected_components(edges)
    sized = comp.groupBy("component").agg(F.count(F.lit(1)).alias("n_spellings")).filter(
        F.col("n_spellings") >= 2
    )
    return comp.join(sized, "component").select(
        F.col("node").alias("spelling"), F.col("component").alias("component_id"), "n_spellings"
    )
