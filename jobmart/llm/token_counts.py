"""Exact token counts for every prefix of a text.

For each prefix of a piece, the last token of its encoding is the one whose
left neighbour (the last token of the shorter prefix) stays stable beside it.
So a table over prefixes gives each one's token count from a shorter one, and
questions about truncation or budgets need no further encoding.
"""

from __future__ import annotations

from array import array

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .arrow import map_rows
from .merges import CACHE_ENTRIES, MergeTable, pieces


class PrefixCounts(dict):
    """Token counts of all prefixes of texts.

    As a dictionary it keeps the counts of pieces, as 32-bit integers.
    """

    def __init__(self, merges: MergeTable):
        super().__init__()
        self.stable = merges.stable
        self.children, self.token_at = merges.trie
        self.special = regex.compile("|".join(map(regex.escape, merges.special))) if merges.special else None

    def __missing__(self, piece: str) -> bytes:
        """Tokens of ``piece[:1]``, ``piece[:2]``, ... encoded as one piece each."""
        data = piece.encode()
        by_byte = self._by_byte(data)
        if len(data) > len(piece):  # a character ends where none of its bytes follow
            by_byte = [n for n, after in zip(by_byte, (*data[1:], 0)) if after & 0xC0 != 0x80]
        counts = array("i", by_byte).tobytes()
        if len(piece) <= 64:
            if len(self) >= CACHE_ENTRIES:
                self.clear()
            self[piece] = counts
        return counts

    def _by_byte(self, data: bytes) -> list[int]:
        children, token_at, stable = self.children, self.token_at, self.stable
        size = len(data)
        last, counts = [-1] * (size + 1), [0] * (size + 1)
        for start in range(size):
            node, before, following = 0, last[start], counts[start] + 1
            for end in range(start, size):
                node = children.get(node << 8 | data[end])
                if node is None:
                    break
                token = token_at[node]
                if token >= 0 and not counts[end + 1] and (before < 0 or stable(before, token)):
                    last[end + 1], counts[end + 1] = token, following
        return counts[1:]

    def of_text(self, text: str) -> np.ndarray:
        """Tokens of ``text[:1]``, ``text[:2]``, ..., ``text``, as int32.

        Prefixes that cut a special token count what is left of it as text.
        """
        if not self.special or not (found := list(self.special.finditer(text))):
            return self._plain(text)
        parts, total, at = [], 0, 0
        for match in found:
            # The cut special token continues the text before it, as plain text.
            open_end = self._plain(text[at : match.end() - 1])
            before = open_end[match.start() - at - 1] if match.start() > at else 0
            parts += [total + open_end, np.array([total + before + 1], dtype=np.int32)]
            total, at = total + before + 1, match.end()
        parts.append(total + self._plain(text[at:]))
        return np.concatenate(parts).astype(np.int32)

    def _plain(self, text: str) -> np.ndarray:
        parts = pieces(text)
        if not parts:
            return np.zeros(0, dtype=np.int32)
        counts = np.frombuffer(b"".join(map(self.__getitem__, parts)), dtype=np.int32)
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        ends = np.cumsum(sizes)
        totals = counts[ends - 1]
        before = np.cumsum(totals, dtype=np.int32) - totals
        counts = counts + np.repeat(before, sizes)
        # Some prefixes end in another piece than the whole text has there.  A
        # run of white space gives its last character to the next word, but
        # keeps it while it ends the prefix.
        for run in _SPACES.finditer(text):
            first = counts[run.start() - 1] if run.start() else 0
            counts[run.end() - 1] = first + np.frombuffer(self[run.group()], dtype=np.int32)[-1]
        # A contraction that is cut is an apostrophe and a word.
        for cut in _CONTRACTIONS.finditer(text):
            piece = np.searchsorted(ends, cut.start(), side="right")
            if ends[piece] - sizes[piece] == cut.start():
                counts[cut.start() + 1] = before[piece] + 2
        return counts


_SPACES = regex.compile(r"(?<!\s)\s{2,}+(?=\S)")
_CONTRACTIONS = regex.compile(r"'(?:re|ve|ll)")


def prefix_token_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Token counts of all prefixes: ``doc_id, n_bytes, counts array<int>``.

    ``counts[i]`` is the number of tokens of the first ``i + 1`` characters
    (code points), so the last entry is the count of the whole text.  Special
    tokens that a text spells out count as one.  Missing and empty texts have
    no entries.  One row comes back per input row, repeated ones included;
    columns besides ``doc_id`` and ``text`` are ignored.
    """
    merges = docs.sparkSession.sparkContext.broadcast(MergeTable.from_json(tokenizer_path))

    def start():
        prefixes = merges.value.built(PrefixCounts)
        return lambda doc_id, text: [(doc_id, len((text or "").encode()), prefixes.of_text(text or ""))]

    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("counts", pa.list_(pa.int32()))])
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return map_rows(rows, ["doc_id", "text"], "doc_id long, n_bytes long, counts array<int>", schema, start)


def token_count(counts: Column) -> Column:
    """Tokens of the whole text."""
    return F.coalesce(F.try_element_at(counts, F.lit(-1)), F.lit(0)).cast("long")


def longest_prefix(counts: Column, budget: int) -> Column:
    """Characters of the longest prefix with at most ``budget`` tokens."""
    within = F.array_position(F.transform(F.reverse(counts), lambda n: n <= budget), True)
    return F.when(within > 0, F.size(counts) - within + 1).otherwise(0).cast("long")
