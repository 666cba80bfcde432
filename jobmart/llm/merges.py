"""Merge tables of byte-level BPE tokenizers and what follows from them.

Two facts carry the operators built on this module:

* the text is cut into pieces by a fixed pattern, and each piece is encoded on
  its own;
* a token sequence is the encoding of its bytes exactly if every two
  neighbours encode to themselves, so an encoding can be built left to right
  by testing neighbours only.
"""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Callable
from functools import cached_property
from typing import TypeVar

import regex

#: The split pattern of the byte-level BPE vocabularies that this module reads.
PIECES = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

#: The same for texts of Latin letters, plain digits and common punctuation, on
#: the faster engine; the two differ in numbers such as ½ only.
_LATIN_PIECES = re.compile(
    r""" ?[^\W\d_]+|'s|'t|'re|'ve|'m|'ll|'d| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+"""
)
_OTHER_THAN_LATIN = re.compile("[^\x00-\x1b\x20-\xb1\xb4-\xb8\xba\xbb\xbf-\u024f\u2010-\u203a]")


def pieces(text: str) -> list[str]:
    """The parts of a text that are encoded on their own."""
    return (PIECES if _OTHER_THAN_LATIN.search(text) else _LATIN_PIECES).findall(text)


#: Remembered answers are dropped beyond this many, which bounds a task's memory.
CACHE_ENTRIES = 500_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


T = TypeVar("T")


class MergeTable:
    """Token ids by their bytes, and the rank at which two neighbours merge.

    ``pairs`` lists the merges as (left, right) byte strings by rank.  Without
    it, any two neighbours merge whose joined bytes are a token, lowest id first.
    """

    def __init__(self, ids: dict[bytes, int], pairs: dict[tuple[bytes, bytes], int] | None = None,
                 special: dict[str, int] | None = None):
        self.ids = ids
        self.pairs = pairs
        self.special = special or {}
        self._built: dict = {}
        self._stable: dict[int, bool] = {}
        self._edges: dict[tuple[bytes, int], list[tuple[bytes, int]]] = {}

    @classmethod
    def from_ranks(cls, path: str) -> "MergeTable":
        """Read a rank file: a base64 token and its rank on each line."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    @classmethod
    def from_json(cls, path: str) -> "MergeTable":
        """Read the vocabulary, merges and special tokens of a tokenizer's JSON file."""
        with open(path, encoding="utf-8") as file:
            data = json.load(file)
        byte_of = _printable_bytes()
        as_bytes = lambda token: bytes(byte_of[c] for c in token)
        special = {t["content"]: t["id"] for t in data["added_tokens"]}
        pairs = {}
        for rank, merge in enumerate(data["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pairs[as_bytes(left), as_bytes(right)] = rank
        return cls({as_bytes(t): i for t, i in data["model"]["vocab"].items() if t not in special}, pairs, special)

    def built(self, make: Callable[["MergeTable"], T]) -> T:
        """What ``make`` builds from this table, built once and kept with it.

        A table that was broadcast stays in its Python worker, so the worker's
        tasks share what they have learnt.
        """
        if make not in self._built:
            self._built[make] = make(self)
        return self._built[make]

    @cached_property
    def tokens(self) -> dict[int, bytes]:
        """Token bytes by their ids."""
        return {i: t for t, i in self.ids.items()}

    @cached_property
    def trie(self) -> tuple[dict[int, int], list[int]]:
        """A byte trie of all tokens.

        ``children[node << 8 | byte]`` is the next node; ``token_at[node]`` is
        the id of the token that ends there, or -1.  The root is node 0.
        """
        children: dict[int, int] = {}
        token_at = [-1]
        for token, number in self.ids.items():
            node = 0
            for byte in token:
                key = node << 8 | byte
                node = children.get(key) or children.setdefault(key, len(token_at))
                if node == len(token_at):
                    token_at.append(-1)
            token_at[node] = number
        return children, token_at

    def stable(self, left: int, right: int) -> bool:
        """True if the two tokens stay as they are when their joined bytes are encoded.

        Replays the merges that touch the border between them: both sides grow
        from single bytes to whole tokens by rising rank, and the pair falls
        apart if the parts that meet at the border would merge before that.
        """
        key = left << 32 | right
        known = self._stable.get(key)
        if known is None:
            if len(self._stable) >= CACHE_ENTRIES // 2:
                self._stable.clear()
            tokens = self.tokens
            known = self._stable[key] = self._replay(self._edge(tokens[left], -1), self._edge(tokens[right], 0))
        return known

    def _replay(self, left: list[tuple[bytes, int]], right: list[tuple[bytes, int]]) -> bool:
        i = j = 0
        while True:
            left_next, right_next = left[i][1], right[j][1]
            across = self._rank(left[i][0], right[j][0])
            # Of equal ranks the leftmost pair merges first.
            if across < left_next and across <= right_next and across != _NEVER:
                return False
            if left_next == right_next == _NEVER:
                return True
            if left_next <= right_next:
                i += 1
            else:
                j += 1

    def _edge(self, token: bytes, side: int) -> list[tuple[bytes, int]]:
        """The parts that hold a token's first (0) or last (-1) byte while it is
        merged, each with the rank of the merge that ends it."""
        known = self._edges.get((token, side))
        if known is None:
            parts, known = [token[i : i + 1] for i in range(len(token))], []
            while len(parts) > 1:
                rank, at = min((self._rank(a, b), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if rank == _NEVER:
                    raise ValueError(f"no merges lead to the token {token!r}")
                if at == (0 if side == 0 else len(parts) - 2):
                    known.append((parts[side], rank))
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            known.append((token, _NEVER))
            self._edges[token, side] = known
        return known

    def _rank(self, left: bytes, right: bytes) -> int:
        if self.pairs is None:
            return self.ids.get(left + right, _NEVER)
        return self.pairs.get((left, right), _NEVER)


_NEVER = 1 << 60


def _printable_bytes() -> dict[str, int]:
    """The byte behind each character of a JSON vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes are
    numbered upwards from U+0100 in their order.
    """
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
