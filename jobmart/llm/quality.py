"""Quality rules with cutoffs whose false rejections are bounded.

Texts get measures such as the share of repeated words.  A rule rejects texts
whose measure lies above a cutoff.  Cutoffs are chosen per stratum on labelled
texts: going from loose to strict, a cutoff is accepted while an exact binomial
test shows that it rejects fewer good texts than allowed.  The error level is
divided among all strata and rules, so the guarantee holds for all of them at
once; within a rule the fixed order needs no further correction.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .arrow import map_rows

#: White space between words.
SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
#: Words of a window that counts as repeated when the text has it again.
WINDOW = 8

#: Rules by name: a measure and its cutoffs from loose to strict.
RULES = {
    "symbols_per_word": ("n_symbols / nullif(n_words, 0)", (5.0, 2.0, 1.0, 0.5, 0.2, 0.1, 0.05, 0.02, 0.01)),
    "repeated_lines": ("n_dup_lines / nullif(n_lines, 0)", (0.8, 0.6, 0.5, 0.4, 0.3, 0.2, 0.15, 0.1)),
    "repeated_words": ("n_repeat_words / nullif(n_words, 0)", (0.3, 0.25, 0.2, 0.15, 0.1, 0.05, 0.02)),
    "long_words": ("word_chars / nullif(n_words, 0)", (20.0, 15.0, 12.0, 10.0, 9.0, 8.0, 7.5, 7.0, 6.5, 6.0)),
    "short_words": ("n_words / nullif(word_chars, 0)", (1.0, 0.7, 0.5, 0.4, 0.35, 0.3, 0.28, 0.26, 0.24)),
}


def measure(text: str) -> tuple[int, ...]:
    """Words, their characters, symbols, repeated lines, words in repeated windows, lines."""
    words = text.encode().split()  # bytes split at SPACES only
    n = len(words)
    if not n:
        return 0, 0, sum(map(text.count, SYMBOLS)), 0, 0, 0
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return (
        n,
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        _repeated_words(words),
        len(lines),
    )


def _repeated_words(words: list[bytes]) -> int:
    size = len(words) - WINDOW + 1
    if size < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(size, np.uint64)
    for i in range(WINDOW):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + size]
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    starts = np.zeros(len(words) + 1, np.int64)
    repeated = np.unique(np.concatenate((order[1:][same], order[:-1][same])))
    np.add.at(starts, repeated, 1)
    np.add.at(starts, repeated + WINDOW, -1)
    return int(np.count_nonzero(np.cumsum(starts)))


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")


def measure_texts(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """``doc_id, stratum`` and all measures as long, one row per input row; no text has no words."""

    def start():
        return lambda doc_id, stratum, text: [(doc_id, stratum, *measure(text or ""))]

    long = pa.int64()
    schema = pa.schema([("doc_id", long), ("stratum", pa.string()), *((name, long) for name in MEASURES)])
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(stratum).cast("string").alias("stratum"), "text")
    return map_rows(rows, ["doc_id", "stratum", "text"],
                    "doc_id long, stratum string, " + ", ".join(f"{name} long" for name in MEASURES), schema, start)


def base_failed() -> Column:
    """Too short, or more than 30 % of the words in repeated windows."""
    return F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words")


def binomial_tail(k: int, n: int, p: float) -> float:
    """Exact probability of at most ``k`` successes in ``n`` tries of chance ``p``."""
    if k >= n:
        return 1.0
    i = np.arange(1, k + 1)
    logs = np.concatenate(([0.0], np.cumsum(np.log((n - i + 1) / i)))) + np.arange(k + 1) * math.log(p / (1 - p))
    top = logs.max()
    return min(1.0, math.exp(top + n * math.log1p(-p) + math.log(np.exp(logs - top).sum())))


def choose_cutoffs(good: DataFrame, risk: float = 0.03, error: float = 0.05) -> DataFrame:
    """Strictest safe cutoffs: ``stratum, rule, cutoff, n_good, n_rejected``.

    ``good`` holds the measures of texts labelled good.  With probability
    ``1 - error``, all rules of a stratum together reject at most the share
    ``risk`` of its good texts, for all strata at once.  A rule for which no
    cutoff can be shown to be safe has no row and rejects nothing.
    """
    # How many cutoffs of each rule a text would fail, counted before the shuffle.
    failed = F.array(*(
        F.struct(F.lit(name).alias("rule"),
                 sum(((F.expr(value) > c).cast("int") for c in cutoffs), F.lit(0)).alias("fails"))
        for name, (value, cutoffs) in RULES.items()
    ))
    counts = good.select("stratum", F.inline(failed)).groupBy("stratum", "rule", "fails").count()
    tests = counts.select("stratum", "rule").distinct().count()
    share, level = risk / len(RULES), error / max(tests, 1)

    def strictest(group: pd.DataFrame) -> pd.DataFrame:
        rule, n = group["rule"].iloc[0], int(group["count"].sum())
        cutoffs, best = RULES[rule][1], []
        for place, cutoff in enumerate(cutoffs):
            # The loosest cutoff comes first; a text over it is over all others too.
            rejected = int(group.loc[group["fails"] >= len(cutoffs) - place, "count"].sum())
            if binomial_tail(rejected, n, share) > level:
                break
            best = [(group["stratum"].iloc[0], rule, cutoff, n, rejected)]
        return pd.DataFrame(best, columns=["stratum", "rule", "cutoff", "n_good", "n_rejected"])

    # A group has one row per cutoff at most.
    return counts.groupBy("stratum", "rule").applyInPandas(
        strictest, "stratum string, rule string, cutoff double, n_good long, n_rejected long"
    )


def judge(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Adds ``base_failed``, ``failed_rules`` and ``kept`` to measured texts.

    Texts of a stratum without cutoffs only have to pass the base rules.
    """
    by_stratum = cutoffs.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))
    by_stratum = by_stratum.withColumnRenamed("stratum", "of")
    judged = measured.join(by_stratum, F.col("stratum").eqNullSafe(F.col("of")), "left").withColumn("base_failed", base_failed())
    fails = F.array_compact(F.array(*(
        F.when(~F.col("base_failed") & (F.expr(value) > F.col("cutoffs")[name]), F.lit(name)) for name, (value, _) in RULES.items()
    )))
    return judged.withColumn("failed_rules", fails).withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)).drop("of", "cutoffs")


def apply_quality_rules(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """Measures and verdict of every text, with cutoffs learnt from ``labels``.

    ``labels`` has ``doc_id`` and ``quality`` (1: good).  Labels of missing ids
    are skipped, and a text counts as good only if all its labels say so.
    Missing and empty texts have no words and fail.  One row comes back per
    input row; other columns of ``docs`` are ignored.
    """
    # Texts are read once: the measures are a few numbers per text.
    measured = measure_texts(docs, stratum).checkpoint()
    good = labels.where("doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality = 1")
    holdout = measured.where(~base_failed()).join(good.select("doc_id"), "doc_id", "left_semi")
    return judge(measured, choose_cutoffs(holdout))
