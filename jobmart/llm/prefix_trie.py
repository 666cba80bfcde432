"""Which openings conversations share: a prefix trie over their turns.

Conversations are sorted so that equal openings stand together.  The turns that
neighbours have in common are the edges of a graph; joined in descending depth
with union-find, every merge of two components is the node where they branch.
Each task builds the forest of its own range of conversations.  Only nodes that
reach the edge of a range can continue in the next one, so only those, two paths
for each range, are merged across ranges.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.session import materialize

from .arrow import to_batches

#: The node without turns, where all conversations start.
ROOT = b""

_PATHS = pa.schema([("conv_id", pa.int64()), ("path", pa.list_(pa.binary())), ("sizes", pa.list_(pa.int64()))])
_NODES = pa.schema([
    ("node", pa.binary()), ("parent", pa.binary()), ("conv_id", pa.int64()), ("parent_conv_id", pa.int64()), ("depth", pa.int64()),
    ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved", pa.int64()), ("last_bytes", pa.int64()), ("open", pa.bool_()),
])
_NODES_DDL = ("node binary, parent binary, conv_id long, parent_conv_id long, depth long, n_convs long, n_children long, "
              "n_leaves long, saved long, last_bytes long, open boolean")


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id``, the nodes that its turns lead through, and the bytes of each turn's text.

    Turns go by their number, missing numbers first; equal numbers in an order that their
    role and text fix.  A missing role or text is empty.  ``conversations`` adds ids that may have no turns.  Turns
    without a conversation id are left out.  Texts are known by a 128-bit hash, so a
    conversation takes some 30 bytes a turn, however long its texts are.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    said = F.substring(F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)), 1, 16)
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.lit(1).alias("has_turn"), F.col("turn").cast("long").alias("turn"),
        said.alias("said"), F.octet_length(text).cast("long").alias("size"),
    )
    if conversations is not None:
        ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(0).alias("has_turn"))
        rows = rows.unionByName(ids, allowMissingColumns=True)
    order = ["conv_id", "has_turn", "turn", "said"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from to_batches(_paths(batches), _PATHS)

    slim = rows.select(*order, "size").repartition("conv_id").sortWithinPartitions(*order)
    return slim.mapInArrow(run, "conv_id long, path array<binary>, sizes array<long>")


def _paths(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    current, path, sizes = None, [], []
    for batch in batches:
        for conv_id, has_turn, _, said, size in zip(*(c.to_pylist() for c in batch.columns)):
            if conv_id != current:
                if current is not None:
                    yield current, path, sizes
                current, path, sizes = conv_id, [], []
            if has_turn:
                path.append(hashlib.sha256((path[-1] if path else ROOT) + said).digest()[:16])
                sizes.append(size)
    if current is not None:
        yield current, path, sizes


class _Forest:
    """The trie of one sorted range of different paths."""

    def __init__(self, rows: list[tuple]):
        self.rows, self.nodes = rows, []
        self.up = list(range(len(rows)))
        self.last = list(range(len(rows)))  # where a component ends, by the row that it starts with
        self.top = [self._node(i, len(path), n, first) for i, (path, _, n, first) in enumerate(rows)]
        shared = [self._shared(rows[i][0], rows[i + 1][0]) for i in range(len(rows) - 1)]
        for i in sorted(range(len(shared)), key=lambda i: (-shared[i], i)):
            self._join(self._find(i), i + 1, shared[i])
        if rows:
            self._climb(0, 0)
            self.nodes[self.top[0]][-1] = True  # every range has the root

    @staticmethod
    def _shared(a: list, b: list) -> int:
        return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))

    def _node(self, row: int, depth: int, n: int, first: int) -> int:
        path, sizes = self.rows[row][:2]
        node, parent = (path[depth - 1], path[depth - 2] if depth > 1 else ROOT) if depth else (ROOT, None)
        # node, parent, first conversation, parent's place, depth, conversations, children, leaves, saved, bytes of the last text, open
        self.nodes.append([node, parent, first, None, depth, n, 0, 0, 0, sizes[depth - 1] if depth else 0, False])
        return len(self.nodes) - 1

    def _find(self, row: int) -> int:
        while self.up[row] != row:
            self.up[row] = self.up[self.up[row]]
            row = self.up[row]
        return row

    def _climb(self, start: int, depth: int) -> None:
        """Add the nodes above a component, up to ``depth``."""
        while self.nodes[self.top[start]][4] > depth:
            parent = self._node(start, self.nodes[self.top[start]][4] - 1, 0, self.nodes[self.top[start]][2])
            self._hang(start, parent)
            self.top[start] = parent

    def _hang(self, start: int, parent: int) -> None:
        """Close a component's top node and count it in its parent."""
        child, above = self.nodes[self.top[start]], self.nodes[parent]
        child[3], child[-1] = parent, start == 0 or self.last[start] == len(self.rows) - 1
        above[2], above[5] = min(above[2], child[2]), above[5] + child[5]
        if not child[-1]:
            _settle(child)
            _count(above, child)

    def _join(self, left: int, right: int, depth: int) -> None:
        # Edges of one depth go from left to right, so what stands right of one hasn't reached that depth.
        self._climb(left, depth)
        self._climb(right, depth + 1)
        self._hang(right, self.top[left])
        self.up[right], self.last[left] = left, self.last[right]

    def records(self) -> Iterator[tuple]:
        for node in self.nodes:
            parent = None if node[3] is None else self.nodes[node[3]]
            known = parent is not None and not parent[-1]
            yield (*node[:3], parent[2] if known else None, *node[4:])


def _settle(node: list) -> None:
    """Add what a node itself counts for, once all its children are known."""
    node[7] = node[7] or 1
    node[8] += (node[5] - 1) * node[9]


def _count(above: list, child: list) -> None:
    above[6], above[7], above[8] = above[6] + 1, above[7] + child[7], above[8] + child[8]


def _range_forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = [row for batch in batches for row in zip(*(batch[c].to_pylist() for c in ("path", "sizes", "n", "first")))]
    yield from to_batches(_Forest(rows).records(), _NODES)


def _merge_open(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count open nodes in their parents; they come deepest first."""
    nodes = {row[0]: list(row) for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))}
    for node in nodes.values():
        _settle(node)
        if node[1] is not None:
            _count(nodes[node[1]], node)
    for node in nodes.values():
        if node[1] is not None:
            node[3] = nodes[node[1]][2]
    yield from to_batches(map(tuple, nodes.values()), _NODES)


def prefix_trie(paths: DataFrame) -> DataFrame:
    """One row for each different opening of the conversations, the empty one included.

    Takes :func:`conversation_paths`.  Returns ``node`` and ``parent`` (ids; the root is
    empty and has no parent), ``conv_id`` and ``parent_conv_id`` (the smallest conversation
    that starts with the node and with its parent), ``depth`` (turns), ``n_convs``,
    ``n_children``, ``n_leaves`` (nodes without children in its subtree) and ``saved``
    (bytes of text in its subtree that needn't be processed again if shared openings
    are kept).  Without conversations there are no nodes.

    Copies are counted before anything is sorted.  A task holds the ids of its range, so
    ``spark.sql.shuffle.partitions`` must grow with the number of different conversations.
    """
    distinct = paths.groupBy("path", "sizes").agg(F.count("*").alias("n"), F.min("conv_id").alias("first"))
    ranges = distinct.repartitionByRange("path").sortWithinPartitions("path")
    nodes = materialize(ranges.mapInArrow(_range_forest, _NODES_DDL))
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")]
    edge = nodes.where("open").groupBy("node", "parent", "depth", "last_bytes").agg(F.min("conv_id").alias("conv_id"), *sums)
    edge = edge.select(*(F.lit(None).cast("long").alias(n) if n == "parent_conv_id" else F.lit(True).alias(n) if n == "open" else n for n in _NODES.names))
    # Two paths for each range: few rows, whatever the size of the table.
    merged = materialize(edge.repartition(1).sortWithinPartitions(F.desc("depth")).mapInArrow(_merge_open, _NODES_DDL))
    above = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("merged_conv_id"))
    closed = nodes.where("not open").join(above, "parent", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "merged_conv_id"))
    return closed.select(*_NODES.names).unionByName(merged).drop("last_bytes", "open")


def end_digests(paths: DataFrame) -> DataFrame:
    """For each node where conversations end: SHA-256 of their ids, ascending, comma-joined.

    A digest is one chain, so the ids of a node pass one task; it keeps none of them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from to_batches(_digests(batches), pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())]))

    ends = paths.select(F.coalesce(F.try_element_at("path", F.lit(-1)), F.lit(ROOT)).alias("node"), "conv_id")
    return ends.repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(run, "node binary, ends_sha256 string")


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    current, digest = None, None
    for batch in batches:
        for node, conv_id in zip(*(c.to_pylist() for c in batch.columns)):
            if node != current:
                if digest:
                    yield current, digest.hexdigest()
                current, digest = node, hashlib.sha256(str(conv_id).encode())
            else:
                digest.update(f",{conv_id}".encode())
    if digest:
        yield current, digest.hexdigest()
