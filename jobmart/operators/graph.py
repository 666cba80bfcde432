"""Connected components of an edge list, with DataFrame joins and aggregates.

Alternates the large-star and small-star steps of Kiveris et al., "Connected
Components in MapReduce and Beyond" (SoCC 2014): each round needs only per-node
minimum aggregates and joins, never a node's whole neighbour list, and the
number of rounds is logarithmic in the graph size.  Once every leaf hangs on one
centre that is no leaf itself, each component is a star around its smallest node.
Edges are checkpointed each round so lineage stays short and a lost executor
recomputes one round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.session import materialize

MAX_ROUNDS = 64


def _canonical(pairs: DataFrame, a: str, b: str) -> DataFrame:
    return pairs.filter(F.col(a) != F.col(b)).select(
        F.least(a, b).alias("u"), F.greatest(a, b).alias("v")
    ).distinct()


def _large_star(e: DataFrame) -> DataFrame:
    both = e.select("u", "v").unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
    m = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    linked = both.join(m, "u").filter(F.col("v") > F.col("u")).select(F.col("v").alias("a"), F.col("m").alias("b"))
    return _canonical(linked, "a", "b")


def _small_star(e: DataFrame) -> DataFrame:
    # For node v, its smaller neighbours are the u of edges (u, v); link them and v to their minimum.
    m = e.groupBy("v").agg(F.min("u").alias("m"))
    joined = e.join(m, "v")
    to_min = joined.select(F.col("u").alias("a"), F.col("m").alias("b"))
    self_link = m.select(F.col("v").alias("a"), F.col("m").alias("b"))
    return _canonical(to_min.unionByName(self_link), "a", "b")


def _all_stars(e: DataFrame) -> bool:
    """True if every leaf hangs on one centre and no centre is a leaf itself."""
    ends = e.select(F.col("v").alias("n"), F.lit(1).alias("leaf"), F.lit(0).alias("centre")).unionByName(
        e.select(F.col("u").alias("n"), F.lit(0).alias("leaf"), F.lit(1).alias("centre"))
    )
    roles = ends.groupBy("n").agg(F.sum("leaf").alias("leaf"), F.max("centre").alias("centre"))
    return roles.filter("leaf + centre > 1").isEmpty()


def connected_components(edges: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """``(node, component)`` for every node of ``edges(src, dst)``; the component
    is its smallest node.  Node ids must be comparable (strings or numbers)."""
    e = materialize(_canonical(edges, "src", "dst"))
    rounds = 0
    while not _all_stars(e):
        if rounds == max_rounds:
            raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
        e = materialize(_small_star(_large_star(e)))
        rounds += 1
    stars = e.select(F.col("v").alias("node"), F.col("u").alias("component"))
    roots = e.select(F.col("u").alias("node"), F.col("u").alias("component")).distinct()
    return stars.unionByName(roots)
