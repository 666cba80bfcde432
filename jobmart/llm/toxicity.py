"""Toxicity scores from a weighted lexicon.

Texts are folded first: lower case, look-alike letters of other scripts as
Latin ones, digits and signs inside words as the letters they stand for.  An
Aho-Corasick automaton then finds all lexicon entries in one pass.  Entries are
whole words or word beginnings, since insults take endings in many languages.
Hits inside exception phrases don't count.  The weights of the others are summed
and divided by the text's length, and the result is read off a rising scale
that was fitted on labelled texts.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrow import map_rows, to_batches

#: Cyrillic and Greek letters that look like Latin ones.
LOOKALIKES = str.maketrans("авекмнорстухіјѕԁɡαβεικνορτυχ", "abekmhopctyxijsdgabeiknoptux")
#: Digits and signs that stand for letters inside words.
SUBSTITUTES = str.maketrans("013457@$", "oieast" + "as")
#: Harmless phrases that contain insulting words.
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "pond scum")

_FOREIGN = re.compile("[Ͱ-ԯɡ]")
_DISGUISED = re.compile(r"(?<=[^\W\d_])[013457@$]+(?=[^\W\d_])")
_WORD = re.compile(r"[^\W\d_]+")

#: Labelled texts from which the lexicon and its scale are learnt, at most.
MOST_LABELLED = 20_000
#: Entries of a learnt lexicon, at most.
MOST_ENTRIES = 5_000
#: Lengths of word beginnings that may become entries.
STEM_LENGTHS = range(4, 13)


def fold(text: str) -> str:
    """Lower case without disguised letters; positions of words stay in order."""
    text = text.lower()
    if not text.isascii() and _FOREIGN.search(text):
        text = text.translate(LOOKALIKES)
    return _DISGUISED.sub(lambda m: m[0].translate(SUBSTITUTES), text)


class Lexicon:
    """Finds weighted entries; ``entry*`` stands for all words that begin so."""

    def __init__(self, weights: dict[str, float], exceptions: Iterable[str] = EXCEPTIONS):
        self.automaton = ahocorasick.Automaton()
        for entry, weight in weights.items():
            whole = not entry.endswith("*")
            self.automaton.add_word(fold(entry.rstrip("*")), (len(entry.rstrip("*")), weight, whole))
        for phrase in map(fold, exceptions):
            # An entry that is itself a phrase keeps its weight.
            if phrase not in self.automaton:
                self.automaton.add_word(phrase, (len(phrase), 0.0, True))
        self.automaton.make_automaton()

    def weight(self, text: str) -> float:
        """Summed weights of all entries in a text, phrases that excuse them aside."""
        text = fold(text)
        hits, excused = [], []
        for end, (size, weight, whole) in self.automaton.iter(text) if len(self.automaton) else ():
            start = end - size + 1
            if (start and text[start - 1].isalpha()) or (whole and text[end + 1 : end + 2].isalpha()):
                continue
            (hits if weight else excused).append((start, end, weight))
        return sum(w for a, b, w in hits if not any(s <= a and b <= e for s, e, _ in excused))


def density(weight: float, n_chars: int) -> float:
    """Weight per thousand characters; short texts count as half a thousand."""
    return 1000 * weight / max(n_chars, 500)


def learn_lexicon(labelled: DataFrame, min_texts: int = 5) -> dict[str, float]:
    """Words and word beginnings that set texts of label 1 apart, with weights.

    ``labelled`` has ``text`` and ``label`` (0 or 1).  An entry occurs in
    ``min_texts`` texts of label 1 at least, and is at least nine times as
    frequent among them as among the rest.  The weight is the logarithm of that
    ratio.  A longer entry is left out where a shorter one does as well.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from to_batches(_stem_counts(batches), schema)

    schema = pa.schema([("stem", pa.string()), ("marked", pa.int64()), ("other", pa.int64())])
    totals = {row["label"]: row["count"] for row in labelled.groupBy("label").count().collect()}
    marked, other = totals.get(1, 0), totals.get(0, 0)
    if not marked or not other:
        return {}
    ratio = ((F.col("marked") + 0.5) / (marked + 1)) / ((F.col("other") + 0.5) / (other + 1))
    found = (
        labelled.select("text", "label")
        .mapInArrow(count, "stem string, marked long, other long")
        .groupBy("stem")
        .agg(F.sum("marked").alias("marked"), F.sum("other").alias("other"))
        .where(F.col("marked") >= min_texts)
        .select("stem", "marked", F.log(ratio).alias("weight"))
        .where(F.col("weight") >= math.log(9))
        .orderBy(F.desc("marked"), F.length("stem"), "stem")
        .limit(MOST_ENTRIES)
        .collect()
    )
    kept: dict[str, float] = {}
    for stem, _, weight in sorted(found, key=lambda row: (len(row[0]), row[0])):
        base = stem.rstrip("*")
        if not any(base[:n] + "*" in kept for n in range(STEM_LENGTHS.start, len(base) + 1)):
            kept[stem] = weight
    return kept


def _stem_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, int]]:
    counts: tuple[Counter, Counter] = (Counter(), Counter())
    for batch in batches:
        for text, label in zip(*(c.to_pylist() for c in batch.columns)):
            words = set(_WORD.findall(fold(text or "")))
            stems = {w[:n] + "*" for w in words for n in STEM_LENGTHS if n <= len(w)}
            counts[label].update(words | stems)
            if len(counts[0]) + len(counts[1]) > 500_000:
                yield from _emptied(counts)
    yield from _emptied(counts)


def _emptied(counts: tuple[Counter, Counter]) -> Iterator[tuple[str, int, int]]:
    # A stem that no marked text of this task holds only matters where another task has one.
    for stem in counts[1].keys() | counts[0].keys():
        yield stem, counts[1][stem], counts[0][stem]
    for counter in counts:
        counter.clear()


def weigh(docs: DataFrame, weights: dict[str, float], exceptions: Iterable[str] = EXCEPTIONS) -> DataFrame:
    """``doc_id, weight, density`` of every text, one row per input row."""
    shared = docs.sparkSession.sparkContext.broadcast((weights, tuple(exceptions)))

    def start():
        lexicon = Lexicon(*shared.value)

        def row(doc_id, text):
            weight = lexicon.weight(text or "")
            return [(doc_id, weight, density(weight, len(text or "")))]

        return row

    schema = pa.schema([("doc_id", pa.int64()), ("weight", pa.float64()), ("density", pa.float64())])
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return map_rows(rows, ["doc_id", "text"], "doc_id long, weight double, density double", schema, start)


def step_of(dens):
    """Step of the scale on which a density lies: 0 for none, then one per doubling."""
    return F.when(dens <= 0, 0).otherwise(F.greatest(F.lit(1), F.least(F.lit(20), F.floor(F.log2(dens)) + 8))).cast("int")


def fit_scale(weighed: DataFrame) -> list[float]:
    """Share of label 1 on each step of density, made to rise; input has ``density, label``."""
    rows = weighed.groupBy(step_of(F.col("density")).alias("step")).agg(
        F.count("*").alias("n"), F.sum("label").alias("marked")
    ).collect()
    seen = {r["step"]: (r["marked"], r["n"]) for r in rows}
    blocks: list[list[float]] = []  # label 1, texts, steps; neighbours that fall are pooled
    for step in range(21):
        marked, n = seen.get(step, (0, 0))
        blocks.append([marked, n, 1])
        while len(blocks) > 1 and (not blocks[-1][1] or _share(blocks[-2]) >= _share(blocks[-1])):
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    return [_share(block) for block in blocks for _ in range(int(block[2]))]


def _share(block: list[float]) -> float:
    marked, n, _ = block
    return (marked + 0.05) / (n + 0.1)


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, score`` (0 to 1) of every text, learnt from labelled texts.

    ``labels`` has ``doc_id`` and ``label`` (1: toxic) and leaves out whatever
    shall not be learnt from; ids or labels that are missing are skipped, and a
    text with both labels counts as toxic.  At most ``MOST_LABELLED`` of them
    are used, picked by a hash of the id.  Without any, all texts score 0.5.
    Missing and empty texts score like texts without a hit.  One row comes back
    per input row; columns besides ``doc_id`` and ``text`` are ignored.
    """
    picked = (
        labels.where("doc_id is not null and label in (0, 1)")
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.max("label").cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(MOST_LABELLED)
    )
    # Bounded by MOST_LABELLED, so texts needn't be shuffled to meet their labels.
    labelled = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    weights = learn_lexicon(labelled)
    scale = fit_scale(weigh(labelled, weights).join(F.broadcast(picked), "doc_id")) if weights else [0.5] * 21
    score = F.element_at(F.array(*map(F.lit, scale)), step_of(F.col("density")) + 1)
    return weigh(docs, weights).select("doc_id", "weight", score.alias("score"))
