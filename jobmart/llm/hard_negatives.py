"""Hard negatives for contrastive training, found exactly over an inverted multi-index.

Vectors are cut into two halves with a codebook each; a pair of codewords is a
cell.  No vector of a cell can score higher against a query than the sum of two
half-bounds: the half-query times the codeword, plus its length times the
codeword's radius.  A heap visits the cells in falling order of that sum (the
multi-sequence algorithm) and stops where the bound falls below what is already
certain to be found, so the result equals a comparison with every vector.
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobmart.session import materialize

#: Vectors that the codebooks are fitted on, at most about.  They only set how many cells a search visits.
FIT_ROWS = 20_000
#: Vectors that a cell holds on average, and that are compared at once.
CELL_ROWS, BLOCK_ROWS = 2_000, 1_024
#: Cells that each search visits first, to learn how high its results score.
FIRST_CELLS = 4
#: Components are compared as whole 256ths.
SCALE = 256

_SEARCH = "anchor_id long, label int, vector array<double>, goal long, goal_score long, low long, high long, floor double"
_FOUND = pa.schema([(n, pa.int64()) for n in ("anchor_id", "goal", "goal_score", "found_id", "score")])
_FOUND_DDL = ", ".join(f"{n} long" for n in _FOUND.names)


@dataclass
class Codebooks:
    """Codewords of both halves, and how far the vectors of each lie from it at most."""

    words: list[np.ndarray]
    radii: list[np.ndarray]

    def cells(self, vector: np.ndarray) -> Iterator[tuple[float, int]]:
        """All cells with their bounds, best first."""
        half = len(self.words[0][0])
        bounds = [w @ q + np.linalg.norm(q) * r for q, w, r in zip((vector[:half], vector[half:]), self.words, self.radii)]
        order = [np.argsort(-b) for b in bounds]
        best = [b[o] for b, o in zip(bounds, order)]
        heap, seen = [(-(best[0][0] + best[1][0]), 0, 0)], {(0, 0)}
        while heap:
            bound, i, j = heapq.heappop(heap)
            # A hair above, so that rounding never hides a cell.
            yield -bound + 1e-9 * abs(bound) + 1e-6, int(order[0][i]) * len(best[1]) + int(order[1][j])
            for i, j in ((i + 1, j), (i, j + 1)):
                if i < len(best[0]) and j < len(best[1]) and (i, j) not in seen:
                    seen.add((i, j))
                    heapq.heappush(heap, (-(best[0][i] + best[1][j]), i, j))


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, label, vector`` of the rows that take part, components as whole 256ths.

    Rows with a missing id, label, vector or component, or one that isn't finite,
    are left out.  Of rows with one id, the one with the smallest label and vector stays.
    """
    x = F.col("embedding")
    sound = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    scaled = F.transform(x, lambda v: F.floor(v.cast("double") * SCALE).cast("double"))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & x.isNotNull()).where(sound)
    one = rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(F.struct(F.col("label").cast("int").alias("label"), scaled.alias("vector"))).alias("r"))
    return one.select("vec_id", "r.label", "r.vector")


def _nearest(points: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest codeword of each point, and the distance to it."""
    squares = (points**2).sum(1)[:, None] - 2 * points @ words.T + (words**2).sum(1)
    word = squares.argmin(1)
    return word, np.linalg.norm(points - words[word], axis=1)


def _fit(points: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Codewords by Lloyd's algorithm."""
    distinct = np.unique(points, axis=0)
    words = distinct[np.random.default_rng(0).permutation(len(distinct))[:k]]
    for _ in range(rounds):
        word, _ = _nearest(points, words)
        held = np.bincount(word, minlength=len(words))
        sums = np.zeros_like(words)
        np.add.at(sums, word, points)
        words = np.where(held[:, None] > 0, sums / np.maximum(held, 1)[:, None], words)
    return words


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def _index(rows: DataFrame, n: int, width: int) -> tuple[Codebooks, DataFrame]:
    """Codebooks, and the vectors of each cell in blocks of bounded size."""
    sample = rows.sample(min(1.0, FIT_ROWS / n), seed=1).select("vector").limit(2 * FIT_ROWS).toArrow()
    if not len(sample):
        sample = rows.select("vector").limit(100).toArrow()
    points, half = _matrix(sample["vector"].combine_chunks(), width), width // 2
    k = math.ceil(math.sqrt(n / CELL_ROWS))
    words = [_fit(points[:, :half], k), _fit(points[:, half:], k)]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch["vector"], width)
            (a, to_a), (b, to_b) = _nearest(x[:, :half], words[0]), _nearest(x[:, half:], words[1])
            places = [a * len(words[1]) + b, a, b, to_a, to_b]
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, places)], names=[*batch.schema.names, "cell", "a", "b", "to_a", "to_b"])

    placed = materialize(rows.mapInArrow(place, "vec_id long, label int, vector array<double>, cell long, a long, b long, to_a double, to_b double"))
    radii = []
    for side, distance, own in (("a", "to_a", words[0]), ("b", "to_b", words[1])):
        far = dict(placed.groupBy(side).agg(F.max(distance)).collect())  # one row for each codeword
        radii.append(np.array([far.get(i, 0.0) for i in range(len(own))]))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells, x = batch["cell"].to_numpy(), _matrix(batch["vector"], width)
            ids, labels = batch["vec_id"].to_numpy(), batch["label"].to_numpy().astype(np.int64)
            starts = np.flatnonzero(np.diff(cells, prepend=-1))
            for start, end in zip(starts, [*starts[1:], len(cells)]):
                for at in range(start, end, BLOCK_ROWS):
                    part = slice(at, min(at + BLOCK_ROWS, end))
                    yield pa.RecordBatch.from_pydict({"cell": [int(cells[start])], "ids": [ids[part].tobytes()], "labels": [labels[part].tobytes()], "vectors": [x[part].tobytes()]})

    # By cell and id: a cell with very many vectors is spread over several tasks.
    ordered = placed.select("cell", "vec_id", "label", "vector").repartitionByRange("cell", "vec_id").sortWithinPartitions("cell", "vec_id")
    return Codebooks(words, radii), materialize(ordered.mapInArrow(pack, "cell long, ids binary, labels binary, vectors binary"))


def _visit(searches: DataFrame, books: Codebooks, blocks: DataFrame, width: int, same_label: bool, n: int, first: bool) -> DataFrame:
    """The best ``n`` rows of each visited block for every search.

    With ``first``, searches visit their best cells; else all others whose bound reaches ``floor``.
    """

    def request(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, floors = _matrix(batch["vector"], width), batch["floor"].to_numpy()
            visits = defaultdict(list)
            for row, (vector, floor) in enumerate(zip(x, floors)):
                for place, (bound, cell) in enumerate(books.cells(vector)):
                    if bound < floor or first and place == FIRST_CELLS:
                        break
                    if first or place >= FIRST_CELLS:
                        visits[cell].append(row)
            facts = np.stack([batch[c].to_numpy() for c in ("anchor_id", "label", "goal", "goal_score", "low", "high")], axis=1).astype(np.int64)
            for cell, rows in visits.items():
                yield pa.RecordBatch.from_pydict({"cell": [cell], "facts": [facts[rows].tobytes()], "queries": [x[rows].tobytes()]})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for facts, queries, ids, labels, vectors in zip(*(c.to_pylist() for c in batch.columns)):
                ids, labels = np.frombuffer(ids, np.int64), np.frombuffer(labels, np.int64)
                facts = np.frombuffer(facts, np.int64).reshape(-1, 6)
                scores = np.frombuffer(queries).reshape(-1, width) @ np.frombuffer(vectors).reshape(-1, width).T
                anchor, label, _, _, low, high = (facts[:, i, None] for i in range(6))
                fits = ((labels == label) == same_label) & (ids != anchor) & (100 * scores >= low) & (100 * scores <= high)
                scores[~fits] = -np.inf
                least = np.partition(scores, -n, axis=1)[:, -n] if len(ids) > n else np.full(len(scores), -np.inf)
                out = []
                for fact, row, least_score in zip(facts, scores, least):
                    near = np.flatnonzero((row >= least_score) & (row > -np.inf))
                    # Ids rise within a block, so a stable sort settles ties.
                    near = near[np.argsort(-row[near], kind="stable")[:n]]
                    out += [(fact[0], fact[2], fact[3], ids[i], int(row[i])) for i in near]
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], schema=_FOUND)

    requests = searches.mapInArrow(request, "cell long, facts binary, queries binary")
    pairs = requests.join(blocks, "cell").select("facts", "queries", "ids", "labels", "vectors")
    return pairs.mapInArrow(compare, _FOUND_DDL)


def _first(found: DataFrame, n: int) -> DataFrame:
    """The best ``n`` of every search with their ``rank``."""
    order = Window.partitionBy("anchor_id", "goal").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def _search(searches: DataFrame, books: Codebooks, blocks: DataFrame, width: int, same_label: bool, n: int) -> DataFrame:
    """The best ``n`` rows in the score range of each search, certain to be complete."""
    near = materialize(_first(_visit(searches, books, blocks, width, same_label, n, first=True), n))
    # What is found so far can only be replaced by rows that score as high.
    certain = near.where(F.col("rank") == n).select("anchor_id", "goal", F.col("score").cast("double").alias("certain"))
    rest = searches.join(certain, ["anchor_id", "goal"], "left").withColumn("floor", F.greatest("floor", "certain"))
    more = _visit(rest.select(searches.columns), books, blocks, width, same_label, n, first=False)
    return materialize(_first(near.drop("rank").unionByName(more), n))


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 3, low_percent: int = 50, high_percent: int = 95
) -> DataFrame:
    """Rows of other labels that score almost as high as an anchor's positives.

    ``vectors`` has ``vec_id, label, embedding``; see :func:`whole_vectors` for rows
    that are left out.  ``is_anchor`` is a condition on ``vec_id``.  A row's score is
    its inner product with the anchor in whole 256ths, exact below 2**53 / 100; equal
    scores go by the smaller id.  Each anchor's positives are its best rows with the same
    label; the negatives of a positive are the best of another label that score from
    ``low_percent`` to ``high_percent`` of it.  Returns ``anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score``; an anchor without positives, or a
    positive without negatives, gives no row.  Shorter vectors count as ending in
    zeros, other columns are ignored, and an empty table gives an empty result.
    """
    rows = materialize(whole_vectors(vectors))
    n, width = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not n:
        return vectors.sparkSession.createDataFrame([], result)
    width = max(2, width)
    books, blocks = _index(rows, n, width)
    all_scores = 1 << 62
    anchors = rows.where(is_anchor).select(
        F.col("vec_id").alias("anchor_id"), "label", "vector", F.lit(0).cast("long").alias("goal"), F.lit(0).cast("long").alias("goal_score"),
        F.lit(-all_scores).alias("low"), F.lit(all_scores).alias("high"), F.lit(float("-inf")).alias("floor"),
    )
    positives = _search(anchors, books, blocks, width, True, n_positives)
    wanted = positives.select("anchor_id", F.col("found_id").alias("goal"), F.col("score").alias("goal_score")).where("goal_score >= 0")
    low, high = F.col("goal_score") * low_percent, F.col("goal_score") * high_percent
    searches = anchors.select("anchor_id", "label", "vector").join(wanted, "anchor_id").select(
        "anchor_id", "label", "vector", "goal", "goal_score", low.alias("low"), high.alias("high"), (low / 100).alias("floor")
    )
    negatives = _search(searches, books, blocks, width, False, n_negatives)
    return negatives.select(
        "anchor_id", F.col("goal").alias("positive_id"), F.col("rank").cast("int").alias("rank"), F.col("found_id").alias("negative_id"),
        F.col("goal_score").alias("positive_score"), F.col("score").alias("negative_score"),
    )
