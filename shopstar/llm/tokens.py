"""Token ids of whole texts under a word-level BPE vocabulary, at the speed of a dictionary lookup.

The vocabulary drops white space and never merges across it, so a text's ids are the ids of its space-separated
chunks, one after the other. Chunks are encoded once and remembered, as packed little-endian unsigned 32-bit ids.
"""

from __future__ import annotations

import hashlib
import json
import re

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: Remembered chunks per worker; the memory is emptied when full, which changes the speed only.
CHUNKS = 400_000
#: Separators that Python's split() takes for white space and the vocabulary does not.
_CONTROLS = re.compile("[\x1c-\x1f]")
#: Chunks whose pieces are known to fall apart exactly as the vocabulary's own splitter cuts them.
_PLAIN = re.compile("[!-~À-ÖØ-öø-ÿ]+")
_PIECES = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")
_END = b"\0"  # marks the end of a word; plain chunks hold no such byte

_loaded: dict[str, "WordEncoder"] = {}


def encoder(vocabulary: str) -> "WordEncoder":
    """The encoder of a tokenizer file's content, built once per worker."""
    key = hashlib.sha256(vocabulary.encode()).hexdigest()
    if key not in _loaded:
        _loaded[key] = WordEncoder(vocabulary)
    return _loaded[key]


def forget_encoders() -> None:
    """Frees the worker's encoders and the chunks that they remember, once a map over texts has ended."""
    _loaded.clear()


class WordEncoder:
    """Encodes texts; equal to ``Tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(self, vocabulary: str):
        self._tokenizer = Tokenizer.from_str(vocabulary)
        ranks = _byte_ranks(json.loads(vocabulary)["model"]["vocab"])
        self._words = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})
        self._ends = np.zeros(max(ranks.values()) + 1, bool)
        self._ends[[i for token, i in ranks.items() if token.endswith(_END)]] = True
        self._known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        if _CONTROLS.search(text):
            return self._direct(text)
        chunks = text.split()
        try:
            return b"".join(map(self._known.__getitem__, chunks))
        except KeyError:
            if len(self._known) > CHUNKS:
                self._known.clear()
            self._learn([c for c in set(chunks) if c not in self._known])
            return b"".join(map(self._known.__getitem__, chunks))

    def _direct(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, chunks: list[str]) -> None:
        plain = [c for c in chunks if _PLAIN.fullmatch(c)]
        pieces = [_PIECES.findall(c.lower()) for c in plain]
        joined = "\0".join(piece for of in pieces for piece in of)
        if joined:
            ids = np.array(self._words.encode_ordinary(joined + "\0"), "<u4")
            word_ends = np.flatnonzero(self._ends[ids]) + 1
            cuts = [0, *(word_ends[np.cumsum([len(of) for of in pieces]) - 1] * 4).tolist()]
            packed = ids.tobytes()
            self._known.update((c, packed[a:b]) for c, a, b in zip(plain, cuts, cuts[1:]))
        if len(plain) < len(chunks):
            self._known.update((c, self._direct(c)) for c in set(chunks) - set(plain))


def _byte_ranks(vocab: dict[str, int]) -> dict[bytes, int]:
    """The vocabulary with its byte alphabet undone and word ends as a byte, in merge order."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    ranks = {}
    for token, i in vocab.items():
        word, ends = token.removesuffix("</w>"), token.endswith("</w>")
        if not token.startswith("<|"):
            ranks[bytes(byte_of[c] for c in word) + _END * ends] = i
    return ranks
