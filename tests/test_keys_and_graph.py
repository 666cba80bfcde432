"""Distributed key assignment and connected components against brute force."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from jobmart.operators.graph import connected_components
from jobmart.operators.keys import number_rows


def test_number_rows_dense_ordered_any_partitioning(spark):
    rng = random.Random(7)
    values = [f"k{rng.randrange(10**9):09d}" for _ in range(3000)]
    values = sorted(set(values))
    df = spark.createDataFrame([(v,) for v in reversed(values)], "k string").repartition(13)
    got = number_rows(df, [F.col("k").asc()], "key", start=41, partitions=5).orderBy("key").collect()
    assert [r.key for r in got] == list(range(42, 42 + len(values)))
    assert [r.k for r in got] == values


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in list(parent)}


def test_connected_components_match_union_find(spark):
    rng = random.Random(3)
    edges = [(f"n{rng.randrange(400):03d}", f"n{rng.randrange(400):03d}") for _ in range(300)]
    edges += [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(60)]  # a long chain
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    want = {n: c for n, c in _union_find([e for e in edges if e[0] != e[1]]).items()}
    assert got == want


def test_connected_components_of_leaf_with_two_centres(spark):
    edges = [(0, 3), (2, 6), (3, 4), (4, 6)]
    got = connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()
    assert sorted(map(tuple, got)) == [(n, 0) for n in (0, 2, 3, 4, 6)]


def test_connected_components_of_many_small_graphs(spark):
    rng = random.Random(11)
    edges = []
    for graph in range(2000):
        size = rng.randint(2, 9)
        edges += [(100 * graph + rng.randrange(size), 100 * graph + rng.randrange(size)) for _ in range(rng.randint(1, 10))]
    got = connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()
    assert len({r.node for r in got}) == len(got)
    assert {r.node: r.component for r in got} == _union_find([e for e in edges if e[0] != e[1]])
