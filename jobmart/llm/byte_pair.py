"""Byte-level BPE: texts to token ids and back.

The merge table is compiled into a finite-state transducer.  Its
nondeterministic form guesses where tokens end and allows only neighbours that
encode to themselves, which leaves exactly one path per piece.  States are
determinised on demand: a state holds all guesses that are still open, and
hands out the ids on which they agree.  A guess dies as soon as no token
continues it, so the output lags behind the input by one token's length at most.
"""

from __future__ import annotations

import codecs

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrow import map_rows
from .merges import CACHE_ENTRIES, MergeTable, pieces

#: Ids are decoded in slices of this many, so memory stays bounded for long texts.
DECODE_SLICE = 65_536

#: The transducer starts afresh beyond this many arcs, which bounds its memory.
MOST_ARCS = 150_000


class Transducer:
    """Encodes pieces by a lazily determinised transducer over bytes.

    An open guess is (trie node reached in the current token, last finished
    token or -1, ids not handed out yet).
    """

    def __init__(self, merges: MergeTable):
        self.stable = merges.stable
        self.children, self.token_at = merges.trie
        self.inner = {key >> 8 for key in self.children}
        self._reset()

    def _reset(self) -> None:
        start = ((0, -1, ()),)
        self.numbers = {start: 0}
        self.guesses = [start]
        self.arcs: dict[int, tuple[int, tuple[int, ...]]] = {}

    def encode(self, piece: bytes) -> list[int]:
        if len(self.arcs) >= MOST_ARCS:
            self._reset()
        arcs, state, out = self.arcs, 0, []
        for byte in piece:
            state, ids = arcs.get(state << 8 | byte) or self._determinise(state, byte)
            if ids:
                out.extend(ids)
        # At the end of a piece the guess holds that has just finished a token.
        for node, _, ids in self.guesses[state]:
            if not node:
                out.extend(ids)
        return out

    def _determinise(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        after = []
        for node, last, ids in self.guesses[state]:
            node = self.children.get(node << 8 | byte)
            if node is None:
                continue
            if node in self.inner:
                after.append((node, last, ids))
            token = self.token_at[node]
            if token >= 0 and (last < 0 or self.stable(last, token)):
                after.append((0, token, (*ids, token)))
        agreed = _common_prefix([ids for _, _, ids in after])
        if agreed:
            after = [(node, last, ids[len(agreed) :]) for node, last, ids in after]
        following = tuple(after)
        number = self.numbers.setdefault(following, len(self.guesses))
        if number == len(self.guesses):
            self.guesses.append(following)
        self.arcs[state << 8 | byte] = arc = (number, agreed)
        return arc


def _common_prefix(lists: list[tuple[int, ...]]) -> tuple[int, ...]:
    low, high = min(lists), max(lists)
    if not low or low[0] != high[0]:
        return ()
    n = next((i for i, (a, b) in enumerate(zip(low, high)) if a != b), min(len(low), len(high)))
    return low[:n]


class _Encoded(dict):
    """Ids of pieces as 32-bit integers, encoded when first asked for."""

    def __init__(self, merges: MergeTable):
        super().__init__()
        self.transducer = Transducer(merges)

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self.transducer.encode(piece.encode()), dtype=np.int32).tobytes()
        if len(piece) <= 64:
            if len(self) >= CACHE_ENTRIES:
                self.clear()
            self[piece] = ids
        return ids


def encode_text(text: str | None, encoded: _Encoded) -> np.ndarray:
    """Token ids of a whole text; none for a missing or empty one."""
    return np.frombuffer(b"".join(map(encoded.__getitem__, pieces(text or ""))), dtype=np.int32)


class Decoder:
    """Text of token ids, decoded slice by slice.

    The incremental decoder keeps the bytes of a character that a slice cuts
    through; bytes that are no UTF-8 become U+FFFD.
    """

    def __init__(self, tokens: dict[int, bytes]):
        listed = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.sizes = np.fromiter(map(len, listed), np.int64, len(listed))
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(listed), np.uint8)

    def text(self, ids: np.ndarray) -> str:
        decoder = codecs.getincrementaldecoder("utf-8")(errors="replace")
        parts = [decoder.decode(self._bytes(ids[i : i + DECODE_SLICE])) for i in range(0, len(ids), DECODE_SLICE)]
        return "".join(parts) + decoder.decode(b"", final=True)

    def _bytes(self, ids: np.ndarray) -> bytes:
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        at = np.repeat(self.starts[ids] - ends + sizes, sizes)
        at += np.arange(len(at))
        return self.bytes[at].tobytes()


def encode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Token ids of every text: ``doc_id, ids array<int>``, one row per input row.

    Missing and empty texts have no ids.  Repeated rows and rows without an id
    are encoded like any other; columns besides ``doc_id`` and ``text`` are
    ignored.  ``ranks_path`` names a rank file that the session's driver can read.
    """
    merges = docs.sparkSession.sparkContext.broadcast(MergeTable.from_ranks(ranks_path))

    def start():
        encoded = merges.value.built(_Encoded)
        return lambda doc_id, text: [(doc_id, encode_text(text, encoded))]

    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int32()))])
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return map_rows(rows, ["doc_id", "text"], "doc_id long, ids array<int>", schema, start)


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Texts of token ids: adds ``text`` to ``doc_id, ids``; no ids give an empty text."""
    decoder = encoded.sparkSession.sparkContext.broadcast(Decoder(MergeTable.from_ranks(ranks_path).tokens))

    def run(batches):
        for batch in batches:
            ids = batch.column("ids")
            flat, ends = ids.flatten().to_numpy(), np.cumsum(ids.value_lengths().fill_null(0).to_numpy())
            starts = np.concatenate(([0], ends[:-1])) if len(ends) else ends
            texts = [decoder.value.text(flat[a:b]) for a, b in zip(starts, ends)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), ids, pa.array(texts, pa.string())], names=["doc_id", "ids", "text"]
            )

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")
