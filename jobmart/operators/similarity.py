"""Near-duplicate postings by description: an exact similarity join.

Descriptions become sets of 5-word shingles (words are maximal runs of
letters and digits of the lower-cased, tag-free text), hashed to 64 bits.
Postings with identical shingle sets are first collapsed to one
representative, so exact copies (the commonest duplicates, and the ones that
make hot shingles) cost one row.  Two sets can only reach the threshold if they
share one of their rarest shingles, so representatives that do and are of
similar size become candidates.  Every candidate pair is verified with the exact
Jaccard similarity of the two hashed sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.functions.text import strip_html
from jobmart.operators.listings import first_row_per
from jobmart.session import materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8


def first_descriptions(raw: DataFrame) -> DataFrame:
    """job_id and the lower-cased, tag-free description of its smallest raw_id."""
    first = first_row_per(raw.filter(F.col("job_id").isNotNull()).select("raw_id", "job_id", "payload"), ["job_id"])
    text = F.from_json("payload", "description string").getField("description")
    return first.select("job_id", F.lower(strip_html(text)).alias("text"))


def shingle_sets(docs: DataFrame, k: int = SHINGLE_WORDS) -> DataFrame:
    """job_id and ``shingles``: sorted distinct 64-bit hashes of k-word shingles.

    Documents with fewer than k words are dropped.
    """
    words = F.filter(F.split(F.col("text"), r"[^\p{L}\p{N}]+"), lambda w: w != F.lit(""))
    with_words = docs.select("job_id", words.alias("w")).filter(F.size("w") >= k)

    def hashes(w):
        return F.transform(F.sequence(F.lit(1), F.size(w) - k + 1), lambda i: F.xxhash64(F.array_join(F.slice(w, i, k), " ")))

    # As a lambda's argument the words are split once for a text, and not again for each of its shingles.
    shingles = F.transform(F.array("w"), hashes)[0]
    return with_words.select("job_id", F.array_sort(F.array_distinct(shingles)).alias("shingles"))


def _collapse_identical(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(members, representatives): identical sets share ``set_id``; one row per set."""
    # Written once, since filters on set_id would work the sets out again.
    keyed = materialize(sets).withColumn("set_id", F.xxhash64(F.col("shingles")))
    reps = keyed.groupBy("set_id").agg(
        F.first("shingles").alias("shingles"), F.count(F.lit(1)).alias("n_members")
    )
    return keyed.select("job_id", "set_id"), reps


def _rarest_shingles(reps: DataFrame, threshold: float) -> DataFrame:
    """``set_id, n, shingle`` for the shingles of which similar sets share one.

    In a common order, a set of n shingles shares one of its first
    n - ceil(threshold * n) + 1 with each similar set.  The order starts with the
    shingles that no other set has, so these are counted but not listed.
    """
    all_ = reps.select("set_id", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    shared = all_.groupBy("shingle").agg(F.count(F.lit(1)).alias("n_sets")).filter("n_sets > 1")
    ordered = all_.join(shared, "shingle").groupBy("set_id", "n").agg(
        F.array_sort(F.collect_list(F.struct("n_sets", "shingle"))).alias("shared")
    )
    # The small number keeps rounding from shortening the list.
    length = F.size("shared") - F.ceil(F.col("n") * F.lit(threshold) - F.lit(1e-6)).cast("int") + 1
    first = F.slice("shared", F.lit(1), F.greatest(length, F.lit(0)))
    return ordered.select("set_id", "n", F.explode(first.getField("shingle")).alias("shingle"))


def similar_set_pairs(reps: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Verified pairs (set_a < set_b) of distinct sets with Jaccard >= threshold."""
    rarest = _rarest_shingles(reps, threshold)
    a = rarest.select(F.col("set_id").alias("set_a"), F.col("n").alias("n_a"), "shingle")
    b = rarest.select(F.col("set_id").alias("set_b"), F.col("n").alias("n_b"), "shingle")
    similar_size = F.least("n_a", "n_b") >= F.greatest("n_a", "n_b") * F.lit(threshold) - F.lit(1e-6)
    candidates = a.join(b, "shingle").filter((F.col("set_a") < F.col("set_b")) & similar_size).select(
        "set_a", "set_b"
    ).distinct()
    sa = reps.select(F.col("set_id").alias("set_a"), F.col("shingles").alias("sh_a"))
    sb = reps.select(F.col("set_id").alias("set_b"), F.col("shingles").alias("sh_b"))
    inter = F.size(F.array_intersect("sh_a", "sh_b"))
    union = F.size("sh_a") + F.size("sh_b") - inter
    scored = candidates.join(sa, "set_a").join(sb, "set_b").select(
        "set_a", "set_b", (inter.cast("double") / union.cast("double")).alias("similarity")
    )
    return scored.filter(F.col("similarity") >= F.lit(threshold))


def near_duplicate_pairs(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Pairs of postings (job_id_a < job_id_b) whose shingle sets have Jaccard >= threshold."""
    members, reps = _collapse_identical(shingle_sets(docs))
    reps = reps.cache()
    set_pairs = similar_set_pairs(reps, threshold)
    # Postings with identical sets are pairs at similarity 1.
    same = members.alias("x").join(members.alias("y"), "set_id").filter(
        F.col("x.job_id") < F.col("y.job_id")
    ).select(F.col("x.job_id").alias("job_id_a"), F.col("y.job_id").alias("job_id_b"),
             F.lit(1.0).alias("similarity"))
    ma = members.select(F.col("set_id").alias("set_a"), F.col("job_id").alias("ja"))
    mb = members.select(F.col("set_id").alias("set_b"), F.col("job_id").alias("jb"))
    across = set_pairs.join(ma, "set_a").join(mb, "set_b").select(
        F.least("ja", "jb").alias("job_id_a"), F.greatest("ja", "jb").alias("job_id_b"), "similarity"
    )
    return same.unionByName(across)


def duplicate_clusters(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Connected components of the near-duplicate links: job_id, cluster_id, cluster_size.

    Identical sets are linked by a star to their set (no all-pairs step), and
    distinct sets by their verified pairs; components are found on that graph.
    """
    from jobmart.operators.graph import connected_components

    members, reps = _collapse_identical(shingle_sets(docs))
    reps = reps.cache()
    set_pairs = similar_set_pairs(reps, threshold)
    node = lambda prefix, c: F.concat(F.lit(prefix), F.col(c).cast("string"))
    edges = members.select(node("j:", "job_id").alias("src"), node("s:", "set_id").alias("dst")).unionByName(
        set_pairs.select(node("s:", "set_a").alias("src"), node("s:", "set_b").alias("dst"))
    )
    comp = connected_components(edges)
    jobs = comp.filter(F.col("node").startswith("j:")).select(
        F.substring("node", 3, 1 << 30).alias("job_id"), "component"
    )
    sized = jobs.groupBy("component").agg(
        F.min("job_id").alias("cluster_id"), F.count(F.lit(1)).alias("cluster_size")
    ).filter(F.col("cluster_size") >= 2)
    return jobs.join(sized, "component").select("job_id", "cluster_id", "cluster_size")
