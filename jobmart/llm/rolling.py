"""Hashes of many overlapping spans of a text, computed at once."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_VALUES = np.random.default_rng(17).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)

#: Bytes between words.
SPACE = 32


def _tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, kept and doubled as texts need them."""
    global _powers, _inverses
    if len(_powers) < size:
        step = 1 << max(12, (size - 1).bit_length())
        _powers, _inverses = (
            np.concatenate(([np.uint64(1)], np.cumprod(np.full(step - 1, factor, np.uint64)))) for factor in (_BASE, _INVERSE)
        )
    return _powers, _inverses


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of ``data[start:end]`` for all spans; equal bytes, equal hash."""
    powers, inverses = _tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * powers[: len(data)], out=sums[1:])
    mixed = (sums[ends] - sums[starts]) * inverses[starts]
    # Powers of an odd base leave low bits poorly mixed.
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    return mixed


def words_of(text: str | None, table: bytes | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A text's words with single spaces between, and where each starts and ends.

    ``table`` maps bytes before the text is split at ASCII white space.
    """
    raw = (text or "").encode()
    data = np.frombuffer(b" ".join((raw.translate(table) if table else raw).split()), np.uint8)
    if not len(data):
        return data, np.zeros(0, np.int64), np.zeros(0, np.int64)
    gaps = np.flatnonzero(data == SPACE)
    return data, np.concatenate(([0], gaps + 1)), np.concatenate((gaps, [len(data)]))


def shingle_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words, in text order; none if there are fewer words."""
    n = len(starts) - size + 1
    if n < 1:
        return np.zeros(0, np.uint64)
    return span_hashes(data, starts[:n], ends[size - 1 :])
