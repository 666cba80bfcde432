"""Finds benchmark passages in training documents by winnowing.

Of every few consecutive word k-grams, the one with the smallest hash is kept
as a fingerprint.  A passage that two texts share holds a full set of
consecutive k-grams, so both keep the same one.  Fingerprints that documents and
benchmark items share are joined and extended to both sides word by word; what
reaches the required length is a hit.  Nothing long enough can be missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .arrow import map_rows
from .rolling import shingle_hashes, words_of

#: Words that an item and a document must share in a row.
WINDOW = 13
#: Longest k-gram that is hashed.
GRAM = 5

#: Lower case for A-Z; other ASCII characters but digits and letters end words.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def benchmark_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_WORD_BYTES).split()


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Positions of the smallest hash in every ``window`` neighbours, the last of equals.

    Shorter inputs count as one window.
    """
    if not len(hashes):
        return np.zeros(0, np.int64)
    n = max(1, len(hashes) - window + 1)
    best = np.arange(n)
    for step in range(1, min(window, len(hashes))):
        other = np.arange(step, step + n)
        best = np.where(hashes[other] <= hashes[best], other, best)
    return np.unique(best)


def _fingerprints(text: str | None, families: dict[int, int]) -> list[tuple[int, int]]:
    """(hash, word position) of the kept k-grams; ``families`` has the window by gram size."""
    data, starts, ends = words_of(text, _WORD_BYTES)
    found = []
    for gram, window in families.items():
        hashes = shingle_hashes(data, starts, ends, gram)
        kept = winnow(hashes, window)
        found += zip(hashes[kept].view(np.int64).tolist(), kept.tolist())
    return found


def gram_families(lengths: list[int]) -> dict[int, int]:
    """Gram sizes and winnowing windows that items of these lengths need.

    A passage of ``n`` words has ``n - gram + 1`` grams, and the window must not
    be longer.  A narrower window keeps all that a wider one does.
    """
    families: dict[int, int] = {}
    for length in lengths:
        gram = min(length, GRAM)
        families[gram] = min(families.get(gram, WINDOW), length - gram + 1)
    return families


def extend(words: list[bytes], item: list[bytes], at: int, item_at: int) -> tuple[int, int]:
    """The longest shared run of words through a pair of positions, as a range in ``words``."""
    if not (at < len(words) and item_at < len(item) and words[at] == item[item_at]):
        return at, at
    start = end = 0
    while start < min(at, item_at) and words[at - start - 1] == item[item_at - start - 1]:
        start += 1
    while at + end < len(words) and item_at + end < len(item) and words[at + end] == item[item_at + end]:
        end += 1
    return at - start, at + end


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark passages of every document: ``doc_id, n_words, n_hit, items``.

    A document is hit where it has ``WINDOW`` words in a row in common with an
    item, or all words of an item that is shorter.  ``n_hit`` counts its words
    inside such runs, ``items`` lists the ids of the items as sorted strings.
    Missing and empty texts have no words, and items without words or id match
    nothing.  One row comes back per input row, repeated ones included; columns
    besides ``doc_id, text`` and ``item_id, text`` are ignored.
    """
    length = F.udf(lambda text: min(WINDOW, len(benchmark_words(text))), "int")
    items = benchmark.where("item_id is not null").select(F.col("item_id").cast("string").alias("item_id"), F.col("text").alias("item_text"))
    # At most WINDOW different numbers, whatever the size of the benchmark.
    lengths = [row[0] for row in items.select(length("item_text")).distinct().collect() if row[0]]
    families = gram_families(lengths)

    # Rows are known by id and text, so repeated or missing ids don't mix.
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("row_key"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    grams = _gram_rows(keyed.select(F.col("row_key").alias("key"), "text"), families, pa.int64(), "long")
    item_grams = _gram_rows(items.select(F.col("item_id").alias("key"), F.col("item_text").alias("text")), families, pa.string(), "string")
    item_grams = item_grams.withColumnsRenamed({"key": "item_id", "at": "item_at"})
    hits = (
        grams.withColumnRenamed("key", "row_key").join(item_grams, "gram").drop("gram")
        .join(items, "item_id")
        .groupBy("row_key", "item_id", "item_text").agg(F.collect_set(F.struct("at", "item_at")).alias("places"))
        .groupBy("row_key").agg(F.collect_list(F.struct("item_id", "item_text", "places")).alias("found"))
    )

    def start():
        return lambda doc_id, text, found: [(doc_id, *_judge(benchmark_words(text), found or ()))]

    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string()))])
    return map_rows(keyed.join(hits, "row_key", "left"), ["doc_id", "text", "found"],
                    "doc_id long, n_words long, n_hit long, items array<string>", schema, start)


def is_contaminated() -> Column:
    """True for documents of which a twentieth or more is benchmark text."""
    return F.expr("n_hit > 0 and 20 * n_hit >= n_words")


def _gram_rows(texts: DataFrame, families: dict[int, int], key_type: pa.DataType, key_name: str) -> DataFrame:
    def start():
        return lambda key, text: ((gram, key, at) for gram, at in _fingerprints(text, families))

    schema = pa.schema([("gram", pa.int64()), ("key", key_type), ("at", pa.int32())])
    return map_rows(texts, ["key", "text"], f"gram long, key {key_name}, at int", schema, start)


def _judge(words: list[bytes], found) -> tuple[int, int, list[str]]:
    hit = np.zeros(len(words), bool)
    items = set()
    for item in found:
        item_words = benchmark_words(item["item_text"])
        reached: dict[int, int] = {}  # how far each alignment has been compared
        for place in sorted(item["places"], key=lambda p: p["at"]):
            at, item_at = place["at"], place["item_at"]
            if at < reached.get(at - item_at, 0):
                continue
            start, end = extend(words, item_words, at, item_at)
            reached[at - item_at] = end
            if end - start >= min(WINDOW, len(item_words)):
                hit[start:end] = True
                items.add(item["item_id"])
    return len(words), int(hit.sum()), sorted(items)
