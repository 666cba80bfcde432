"""Near-duplicate pairs and clusters against an exact brute force on built descriptions."""

from __future__ import annotations

import itertools
import random
import re
import time

from jobmart.operators.similarity import duplicate_clusters, near_duplicate_pairs

WORDS = [f"w{i}" for i in range(300)]


def _docs():
    # Made-up descriptions: families of near copies, exact copies and unrelated texts.
    rng = random.Random(11)
    docs = []
    for fam in range(12):
        base = [rng.choice(WORDS) for _ in range(120)]
        for v in range(4):
            words = list(base)
            for _ in range(v * 2):
                words[rng.randrange(len(words))] = rng.choice(WORDS)
            docs.append((f"f{fam:02d}-{v}", " ".join(words)))
        docs.append((f"f{fam:02d}-copy", " ".join(base)))
    for i in range(30):
        docs.append((f"u{i:02d}", " ".join(rng.choice(WORDS) for _ in range(80))))
    docs.append(("short", "only four words here"))
    return docs


def _shingles(text):
    w = [x for x in re.split(r"[^\w]+", text.lower()) if x]
    return {" ".join(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else None


def _brute(docs):
    sets = {j: s for j, t in docs if (s := _shingles(t)) is not None}
    out = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        jac = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if jac >= 0.8:
            out[(a, b)] = jac
    return out


def test_pairs_recall_and_precision(spark):
    docs = _docs()
    want = _brute(docs)
    got = {(r.job_id_a, r.job_id_b): r.similarity for r in
           near_duplicate_pairs(spark.createDataFrame(docs, "job_id string, text string")).collect()}
    assert all(v >= 0.8 for v in got.values())
    assert set(got) <= set(want)
    assert len(got) >= 0.95 * len(want) and len(want) > 20
    for k, v in got.items():
        assert abs(v - want[k]) < 1e-9


def test_clusters_are_components_of_true_pairs(spark):
    docs = _docs()
    pairs = _brute(docs)
    rows = duplicate_clusters(spark.createDataFrame(docs, "job_id string, text string")).collect()
    got = {r.job_id: r.cluster_id for r in rows}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    want = {n: find(n) for n in parent}
    assert got == want


def test_pairs_at_the_threshold_are_never_missed(spark):
    # Made-up descriptions of 36 shingles; the two of a pair share 32, a similarity of exactly 0.8.
    docs = []
    for pair in range(3000):
        words = [f"p{pair}w{i}" for i in range(44)]
        docs += [(f"{pair}a", " ".join(words[:40])), (f"{pair}b", " ".join(words[:36] + words[40:]))]
    rows = duplicate_clusters(spark.createDataFrame(docs, "job_id string, text string")).collect()
    assert {r.job_id: r.cluster_id for r in rows} == {job: f"{job[:-1]}a" for job, _ in docs}


def test_time_grows_with_the_length_of_a_text_only(spark):
    # Made-up descriptions of 50,000 words; splitting one again for each of its shingles takes minutes.
    text = " ".join(f"w{i}" for i in range(50_000))
    docs = spark.createDataFrame([("a", text), ("b", text + " end")], "job_id string, text string")
    start = time.monotonic()
    assert {r.job_id: r.cluster_id for r in duplicate_clusters(docs).collect()} == {"a": "a", "b": "a"}
    assert time.monotonic() - start < 60
