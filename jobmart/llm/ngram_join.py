"""Similarity join of texts on word shingles, exact for Jaccard 0.8 and above.

A text is the set of its five-word shingles, ordered by hash.  Similar texts
would share a shingle among the first fifth of each.  Prefixes are extended to two
fifths, of which similar texts share a fifth, so one shared passage isn't enough to
meet.  Texts are indexed by the shingles of these prefixes.

* A shingle that few texts have in their prefix pairs these texts directly.
* A shingle that many have would pair too many.  Texts with enough such shingles
  for a partner that has no other are indexed by combinations instead: the set
  is cut by hash into slightly more classes than the texts may have differences,
  so at least one class is the same in both, and its shingles together are the key.

Texts under one combination are compared with a shared partner first.  Only
those that are still in different groups are compared with each other, so a large
group of near copies costs a few comparisons per text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.operators.graph import connected_components

from .arrow import map_rows, seek_cycles_rarely, to_batches
from .rolling import shingle_hashes, span_hashes, words_of

#: Words of a shingle.
SHINGLE = 5
#: Texts that a prefix shingle may pair directly; beyond, it counts as frequent.
FEW = 8
#: Rounds in which texts of a combination are compared with one shared partner, at
#: most; they end as soon as comparing all texts of different groups costs no more.
PARTNER_ROUNDS = 4

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def shingles(text: str | None) -> np.ndarray:
    """Distinct shingle hashes in rising order; a shorter text is one shingle, no words none."""
    data, starts, ends = words_of(text, _LOWER)
    if 0 < len(starts) < SHINGLE:
        return span_hashes(data, starts[:1], ends[-1:])
    return np.unique(shingle_hashes(data, starts, ends, SHINGLE))


def prefix(found: np.ndarray) -> np.ndarray:
    """The extended prefix.

    At most a fifth of a text is missing in a similar one.  So of the prefix that
    ends first, one more than a fifth of its text also is in the other prefix.
    """
    return found[: 2 * len(found) // 5 + 1]


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """True for a Jaccard similarity of 0.8 or more."""
    if 5 * min(len(a), len(b)) < 4 * max(len(a), len(b)):
        return False
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= 80 * (len(a) + len(b) - both)


def size_bands(largest: int) -> list[int]:
    """First sizes of bands; sizes within a quarter of each other lie in the same or neighbouring ones."""
    edges = [1]
    while edges[-1] <= largest:
        edges.append(-(-5 * edges[-1] // 4) + (edges[-1] < 4))
    return edges


_BANDS = np.array(size_bands(1 << 40))


def class_keys(found: np.ndarray) -> np.ndarray:
    """Keys of the shingle combinations under which a whole set is indexed.

    Similar sets of ``a`` and ``b`` shingles differ in (a + b) / 9 at most.  With
    ``spare`` more classes than that, some class is equal in both.  It might be
    empty in both, which says nothing; a set with more than ``spare`` empty
    classes is indexed under these too, so that no pair can be missed.
    """
    if not len(found):
        return np.zeros(0, np.int64)
    own = int(np.searchsorted(_BANDS, len(found), side="right")) - 1
    keys = []
    for band in (own, own + 1):  # the band of the larger set of a pair
        differences = 2 * int(_BANDS[band + 1] - 1) // 9
        spare = 3 + differences // 16
        classes = differences + 1 + spare
        of = ((found >> np.uint64(32)) * np.uint64(classes)) >> np.uint64(32)  # rises with the hash
        first = np.flatnonzero(np.concatenate(([True], of[1:] != of[:-1])))
        mixed = (found ^ (found >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        sums, filled = np.add.reduceat(mixed, first), of[first]
        if classes - len(filled) > spare:
            empty = np.setdiff1d(np.arange(classes, dtype=np.uint64), filled)
            sums, filled = np.concatenate((sums, np.zeros(len(empty), np.uint64))), np.concatenate((filled, empty))
        key = (sums + filled * np.uint64(0x94D049BB133111EB) + np.uint64(band + 1)) * np.uint64(0x9E3779B97F4A7C15)
        keys.append(key ^ (key >> np.uint64(31)))
    return np.concatenate(keys).view(np.int64)


def similar_texts(docs: DataFrame) -> DataFrame:
    """Groups of similar texts: ``doc_id, n_shingles, component_id``, one row per input row.

    ``component_id`` is the smallest id that can be reached over links of
    similar texts, the text's own included.  Equal texts are linked.  Missing
    texts and texts without words have no shingles and no links.  Rows without
    an id link others but can't name a group.  Columns besides ``doc_id`` and
    ``text`` are ignored.  Texts and shingles are known by 64-bit hashes.
    """
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("key"), "text")
    indexed = _prefixes(keyed).checkpoint()
    sizes = indexed.groupBy("key").agg(F.max("n_shingles").alias("n"))
    meetings = _meet(indexed.select(F.explode("prefix").alias("shingle"), "key", "n_shingles")).groupBy("key", "other").count().checkpoint()
    many = meetings.where("other is null").join(sizes, "key").select("key", "n", F.col("count").alias("n_frequent")).checkpoint()
    frequent = many.where("n_frequent >= 4 * n div 25 + 1").select("key")
    pairs = _promising(meetings.where("other is not null"), sizes, many.select("key", "n_frequent")).checkpoint()
    wanted = frequent.union(pairs.select("key")).union(pairs.select("other")).distinct()
    sets = _whole_sets(keyed.select("key", "text").join(wanted, "key")).checkpoint()

    links = _similar_pairs(pairs, sets).checkpoint()
    members = _combinations(sets.join(frequent, "key")).checkpoint()
    links, groups = _link_members(members, sets, links)

    of_text = indexed.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("key")).alias("key"))
    grouped = of_text.join(groups.withColumnRenamed("node", "key"), "key", "left").withColumn("group", F.coalesce("component", "key"))
    smallest = grouped.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(smallest, "group", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _promising(pairs: DataFrame, sizes: DataFrame, many: DataFrame) -> DataFrame:
    """Pairs that may share enough of their prefixes, frequent shingles included."""
    for side in ("key", "other"):
        of = sizes.join(many, "key", "left").select(
            F.col("key").alias(side), F.col("n").alias(f"{side}_n"), F.coalesce("n_frequent", F.lit(0)).alias(f"{side}_frequent")
        )
        pairs = pairs.join(of, side)
    shared = F.col("count") + F.least("key_frequent", "other_frequent")
    return pairs.where(shared >= F.expr("least(key_n, other_n) div 5 + 1")).select("key", "other")


def _prefixes(keyed: DataFrame) -> DataFrame:
    """``doc_id, key, n_shingles, prefix``; a task gives the prefix of equal texts once."""

    def start():
        seen: set[int] = set()

        def row(doc_id, key, text):
            found = shingles(text)
            new = key not in seen
            if len(seen) < 1_000_000:
                seen.add(key)
            return [(doc_id, key, len(found), prefix(found).view(np.int64) if new else None)]

        return row

    schema = pa.schema([("doc_id", pa.int64()), ("key", pa.int64()), ("n_shingles", pa.int64()), ("prefix", pa.list_(pa.int64()))])
    return map_rows(keyed, ["doc_id", "key", "text"], "doc_id long, key long, n_shingles long, prefix array<long>", schema, start)


def _meet(index: DataFrame) -> DataFrame:
    """Texts that share a prefix shingle as ``key, other``, once per shingle; ``other`` is null for frequent ones.

    A shingle's texts stream through one task in batches; none are held beyond ``FEW``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seek_cycles_rarely()
        yield from to_batches(_meetings(batches), schema)

    schema = pa.schema([("key", pa.int64()), ("other", pa.int64())])
    ordered = index.repartition("shingle").sortWithinPartitions("shingle", "key")
    return ordered.mapInArrow(run, "key long, other long")


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int | None]]:
    held: dict[int, int] = {}  # sizes of the current shingle's texts by key
    current, frequent = None, False
    for batch in batches:
        shingle, key, size = (c.to_numpy() for c in batch.columns)
        # Most shingles belong to one text; only shared ones are looked at one by one.
        same = shingle[1:] == shingle[:-1]
        shared = np.concatenate(([len(shingle) > 0 and shingle[0] == current], same)) | np.concatenate((same, [True]))
        for s, k, n in zip(shingle[shared].tolist(), key[shared].tolist(), size[shared].tolist()):
            if s != current:
                yield from () if frequent else _pairs(held)
                held, current, frequent = {}, s, False
            if frequent:
                yield k, None
                continue
            held[k] = n
            if len(held) > FEW:
                frequent = True
                yield from ((k, None) for k in held)
                held = {}
    yield from () if frequent else _pairs(held)


def _pairs(sizes: dict[int, int]) -> Iterator[tuple[int, int]]:
    for a, b in combinations(sorted(sizes), 2):
        if 5 * min(sizes[a], sizes[b]) >= 4 * max(sizes[a], sizes[b]):
            yield a, b


def _whole_sets(texts: DataFrame) -> DataFrame:
    """``key, shingles`` (sorted 64-bit hashes as bytes), once per text."""

    def start():
        return lambda key, text: [(key, shingles(text).tobytes())]

    schema = pa.schema([("key", pa.int64()), ("shingles", pa.binary())])
    return map_rows(texts.dropDuplicates(["key"]), ["key", "text"], "key long, shingles binary", schema, start)


def _combinations(sets: DataFrame) -> DataFrame:
    """``combination, key`` for all combinations of each set."""

    def start():
        return lambda key, found: [(c, key) for c in class_keys(np.frombuffer(found, np.uint64)).tolist()]

    schema = pa.schema([("combination", pa.int64()), ("key", pa.int64())])
    return map_rows(sets, ["key", "shingles"], "combination long, key long", schema, start)


def _similar_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``key, other`` whose whole sets are similar."""

    def start():
        return lambda key, other, a, b: (
            [(key, other)] if similar(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)) else []
        )

    schema = pa.schema([("key", pa.int64()), ("other", pa.int64())])
    others = sets.select(F.col("key").alias("other"), F.col("shingles").alias("other_shingles"))
    joined = pairs.join(sets, "key").join(others, "other")
    return map_rows(joined, ["key", "other", "shingles", "other_shingles"], "key long, other long", schema, start)


def _link_members(members: DataFrame, sets: DataFrame, links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Adds the links among texts that share a combination; returns all links and their groups."""
    groups = _groups(links)
    for turn in range(PARTNER_ROUNDS + 1):
        placed = members.join(groups.withColumnRenamed("node", "key"), "key", "left").withColumn("group", F.coalesce("component", "key"))
        # Combinations whose texts are all in one group have nothing left to compare.
        partner = F.min_by("key", F.xxhash64("key", F.lit(turn)))
        open_ = placed.groupBy("combination").agg(F.min("group").alias("low"), F.max("group").alias("high"), partner.alias("other")).where("low < high")
        placed = placed.select("combination", "key", "group").join(open_.select("combination", "other"), "combination").checkpoint()
        if placed.isEmpty():
            break
        sizes = placed.groupBy("combination", "group").count().groupBy("combination").agg(
            F.sum("count").alias("n"), F.sum(F.col("count") * F.col("count")).alias("within")
        )
        rows, across = sizes.agg(F.sum("n"), F.sum(F.expr("(n * n - within) div 2"))).first()
        last = turn == PARTNER_ROUNDS or across <= 2 * rows
        if not last:
            pairs = placed.where("key != other").select("key", "other")
        else:
            a, b = (placed.select("combination", F.col("key").alias(k), F.col("group").alias(g)) for k, g in (("key", "ga"), ("other", "gb")))
            pairs = a.join(b, "combination").where("ga < gb").select("key", "other")
        links = links.union(_similar_pairs(pairs.distinct(), sets)).checkpoint()
        groups = _groups(links)
        if last:
            break
    return links, groups


def _groups(links: DataFrame) -> DataFrame:
    return connected_components(links.select(F.col("key").alias("src"), F.col("other").alias("dst"))).checkpoint()
