"""Simple-8b: whole numbers packed into 64-bit words, as many to a word as their size allows.

The top four bits of a word select a layout: how many numbers share its other 60 bits, and how wide each one is. A
number of more than 60 bits is an escape: its word points into a list of plain 64-bit numbers behind the block's words.
Packing and unpacking work on whole blocks with array operations.
"""

from __future__ import annotations

import numpy as np

#: Numbers in a word, by selector; each number gets 60 bits divided by the count.
COUNTS = (60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
WIDTHS = tuple(60 // n for n in COUNTS)
ESCAPE = 15

_PER_WORD = np.array([*COUNTS, 0, 1], np.int64)
_LIMITS = np.array([1 << w for w in WIDTHS], np.uint64)


def pack(numbers: np.ndarray) -> np.ndarray:
    """A block of words for non-negative 64-bit numbers: first the number of code words, then these, then escapes."""
    numbers = numbers.astype(np.uint64, copy=False)
    size = np.searchsorted(_LIMITS, numbers, "right").astype(np.uint8)  # the narrowest layout's selector, 14: escape
    selector = np.where(size == len(COUNTS), ESCAPE, len(COUNTS) - 1).astype(np.uint8)
    widest, span = size, 1
    for chosen in range(len(COUNTS) - 2, -1, -1):
        count = COUNTS[chosen]
        while span < count:  # largest size among the next `count` numbers; what lies behind the end is 0
            step = min(span, count - span)
            ahead = np.zeros_like(widest)
            ahead[:max(len(widest) - step, 0)] = widest[step:]
            widest, span = np.maximum(widest, ahead), span + step
        selector[widest <= chosen] = chosen
    places = _places((np.arange(len(numbers)) + _PER_WORD[selector]).tolist())
    selector = selector[places]
    words = selector.astype(np.uint64) << np.uint64(60)
    padded = np.concatenate([numbers, np.zeros(max(COUNTS), np.uint64)])
    for chosen in np.unique(selector):
        at = np.flatnonzero(selector == chosen)
        if chosen == ESCAPE:
            words[at] |= np.arange(len(at), dtype=np.uint64)
            continue
        for j in range(COUNTS[chosen]):
            words[at] |= padded[places[at] + j] << np.uint64(j * WIDTHS[chosen])
    return np.concatenate([np.array([len(words)], np.uint64), words, numbers[places[selector == ESCAPE]]])


def _places(following: list[int]) -> np.ndarray:
    """Positions at which words start, given where the next word would start after each position."""
    places, at = [], 0
    while at < len(following):
        places.append(at)
        at = following[at]
    return np.array(places, np.int64)


def unpack(block: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` numbers of a block made by :func:`pack`."""
    n_words = int(block[0])
    words, escapes = block[1:1 + n_words], block[1 + n_words:]
    selector = (words >> np.uint64(60)).astype(np.int64)
    ends = np.cumsum(_PER_WORD[selector])
    starts = ends - _PER_WORD[selector]
    numbers = np.empty(int(ends[-1]) if n_words else 0, np.uint64)
    for chosen in np.unique(selector):
        at = selector == chosen
        if chosen == ESCAPE:
            numbers[starts[at]] = escapes
            continue
        mask, of, to = np.uint64((1 << WIDTHS[chosen]) - 1), words[at], starts[at]
        for j in range(COUNTS[chosen]):
            numbers[to + j] = (of >> np.uint64(j * WIDTHS[chosen])) & mask
    return numbers[:count]
