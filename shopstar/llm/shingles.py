"""Weighted word shingles of texts, computed over whole blocks of bytes with numpy."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled in one step; longer texts make a step of their own.
STEP = 1 << 20

_CODES = np.random.default_rng(5).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0xD1342543DE82EF95
_WORD = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(which: str, n: int) -> np.ndarray:
    if len(_powers[which]) < n:
        base = _BASE if which == "up" else pow(_BASE, -1, 1 << 64)
        _powers[which] = np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(max(n, STEP), base, np.uint64))])
    return _powers[which][:n]


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Shingles(NamedTuple):
    """Distinct shingles by text: number of the text, hash of the shingle, times it occurs."""

    text: np.ndarray
    shingle: np.ndarray
    count: np.ndarray


def steps(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Slices of about ``STEP`` bytes, with the number of their first text."""
    sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        before = sizes[at - 1] if at else 0
        until = max(at + 1, int(np.searchsorted(sizes, before + STEP, side="right")))
        yield at, texts.slice(at, until - at)
        at = until


def shingles(texts: pa.Array, words: int = 5) -> Shingles:
    """Shingles of ``words`` words in a row, lower case and without punctuation.

    A text with fewer words has one shingle of all its words; one without words has none.
    """
    lower = pc.utf8_lower(texts).cast(pa.large_string())
    _, offsets, data = lower.buffers()
    ends = np.frombuffer(offsets, np.int64)[lower.offset:lower.offset + len(lower) + 1]
    raw = np.frombuffer(data or b"", np.uint8)[ends[0]:ends[-1]]
    ends = ends - ends[0]
    inside = np.zeros(len(raw) + 2, bool)
    inside[1:-1] = _WORD[raw]
    # A word starts after a separator or where a text starts.
    starts = np.flatnonzero(inside[1:-1] & ~inside[:-2])
    starts = np.union1d(starts, ends[:-1][inside[ends[:-1] + 1] & (np.diff(ends) > 0)])
    stops = np.flatnonzero(inside[1:-1] & ~inside[2:]) + 1
    stops = np.union1d(stops, ends[1:][inside[ends[1:]] & (np.diff(ends) > 0)])
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_CODES[raw] * _power("up", len(raw)), dtype=np.uint64)])
    word = mix((sums[stops] - sums[starts]) * _power("down", len(raw) + 1)[starts])
    text = np.searchsorted(ends, starts, side="right") - 1
    first = np.searchsorted(text, np.arange(len(texts) + 1))
    short = np.flatnonzero((np.diff(first) > 0) & (np.diff(first) < words))
    total = np.zeros(len(word), np.uint64)
    for j in range(words):
        n = max(0, len(word) - j)
        follows = text[j:] == text[:n]
        total[:n] += np.where(follows, mix(word[j:] + np.uint64(j)), np.uint64(0))
    whole = np.zeros(len(word), bool)
    if len(word) >= words:
        whole[:len(word) - words + 1] = text[words - 1:] == text[:len(word) - words + 1]
    whole[first[short]] = True
    text, total = text[whole], mix(total[whole])
    order = np.lexsort((total, text))
    text, total = text[order], total[order]
    new = np.ones(len(order), bool)
    new[1:] = (text[1:] != text[:-1]) | (total[1:] != total[:-1])
    at = np.flatnonzero(new)
    return Shingles(text[at], total[at], np.diff(np.append(at, len(order))))
