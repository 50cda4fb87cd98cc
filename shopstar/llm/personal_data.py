"""Finding personal data in texts: e-mail addresses, IP addresses, card numbers and phone numbers.

Patterns with checks (address parts, Luhn digits) give spans that are always reported. A character tagger, trained on
such spans from the corpus itself, adds what the patterns are too strict for, such as numbers in another layout. It
reads overlapping windows; each character takes its tag from the window that shows most of both its sides.
"""

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shopstar.llm.common import Lean, start, whole_texts
from shopstar.llm.tagger import DIGIT, OWN_CLASS, Tagger, classes
from shopstar.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
#: Characters of a window and between the starts of two; windows to learn from at most.
WINDOW, STRIDE, TRAINING_WINDOWS = 96, 48, 2000
#: Windows that are tagged together; 512 need about 60 MB.
BATCH = 512
#: Shortest span that the tagger may add.
SHORTEST = 7

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SIGNAL = re.compile("[0-9@]")
_NUMBER, _LETTER = re.compile("[0-9]"), re.compile(r"[^\W\d_]")  # numbers do not stand inside words or hex codes
_SIGNS = np.array([DIGIT, 6 + OWN_CLASS.index("@")], np.uint8)


def luhn(digits: str) -> bool:
    """True if the check digit is right."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(2 * v - 9 * (v > 4) for v in values[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches around each @, so that long runs without one are read once."""
    end, at = 0, text.find("@")
    while at >= 0:
        first = at
        while first > end and text[first - 1] in _LOCAL:
            first -= 1
        domain = _DOMAIN.match(text, at + 1) if first < at else None
        if domain:
            end = domain.end()
            yield first, end
        at = text.find("@", max(at + 1, end))


def patterned(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of what the patterns find, leftmost and without overlap within each kind."""
    spans = [(a, 0, b) for a, b in _emails(text)] if "@" in text else []
    spans += [(m.start(), 1, m.end()) for m in _IP.finditer(text)
              if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and luhn(digits):
            spans.append((m.start(), 2, m.end()))
    if "+" in text:
        spans += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text)
                  if 10 <= sum(c in "0123456789" for c in m[0]) <= 15]
    return sorted(spans)


def windows(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Starts and character classes of the windows that show a digit or @; all four kinds have one or the other."""
    seen = classes(text)
    count = max(1, -(-(len(seen) - WINDOW) // STRIDE) + 1)
    padded = np.zeros((count - 1) * STRIDE + WINDOW, np.uint8)
    padded[:len(seen)] = seen
    every = np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::STRIDE]
    kept = np.flatnonzero(np.isin(every, _SIGNS).any(axis=1))
    return kept * STRIDE, every[kept]


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow map: windows with the tags that the patterns give."""
    for batch in batches:
        rows = {"place": [], "seen": [], "tags": []}
        for text in batch.column("text").to_pylist():
            if not _SIGNAL.search(text):
                continue
            tags = np.zeros(len(text) + WINDOW + STRIDE, np.uint8)
            for a, kind, b in patterned(text):
                tags[a:b] = kind + 1
            for at, seen in zip(*windows(text)):
                part = tags[at:at + WINDOW]
                rows["seen"].append(seen.tobytes())
                rows["tags"].append(part.tobytes())
                rows["place"].append(int.from_bytes(hashlib.blake2b(
                    seen.tobytes() + text[at:at + WINDOW].encode("utf-8", "replace"), digest_size=7).digest()))
        yield pa.table(rows, schema=pa.schema([("place", pa.int64()), ("seen", pa.binary()), ("tags", pa.binary())])
                       ).combine_chunks().to_batches()[0] if rows["place"] else pa.RecordBatch.from_pydict(
            {"place": pa.array([], pa.int64()), "seen": pa.array([], pa.binary()), "tags": pa.array([], pa.binary())})


def train_tagger(docs: DataFrame) -> Tagger | None:
    """A tagger from at most ``TRAINING_WINDOWS`` windows of the corpus; ``None`` if no window has personal data."""
    found = (whole_texts(docs).select("text").mapInArrow(Lean(_examples), "place long, seen binary, tags binary")
             .distinct().orderBy("place").limit(TRAINING_WINDOWS).toArrow())
    seen, tags = (np.frombuffer(b"".join(found.column(c).to_pylist()), np.uint8).reshape(-1, WINDOW)
                  for c in ("seen", "tags"))
    if not tags.any():
        return None
    tagger = Tagger(len(KINDS) + 1)
    tagger.train(seen, tags)
    return tagger


class Finder:
    """Finds all spans of texts, many at a time."""

    def __init__(self, tagger: Tagger | None):
        self.tagger = tagger

    def find(self, texts: list[str]) -> list[tuple[list, list]]:
        """For each text the patterns' spans and those that the tagger adds."""
        found: list[tuple[list, list]] = [([], []) for _ in texts]
        asked = [i for i, text in enumerate(texts) if _SIGNAL.search(text)]
        for i in asked:
            found[i] = (patterned(texts[i]), [])
        if self.tagger:
            pending, size = [], 0
            for i in asked:
                pending.append((i, *windows(texts[i])))
                size += len(pending[-1][1])
                if size > BATCH:
                    self._tag(texts, pending, found)
                    pending, size = [], 0
            self._tag(texts, pending, found)
        return found

    def _tag(self, texts, pending, found) -> None:
        if not pending:
            return
        every = np.concatenate([seen for _, _, seen in pending])
        tags = np.concatenate([self.tagger.decode(every[a:a + BATCH]) for a in range(0, len(every), BATCH)])
        at = 0
        for i, starts, _ in pending:
            found[i][1].extend(self._added(texts[i], starts, tags[at:at + len(starts)], found[i][0]))
            at += len(starts)

    @staticmethod
    def _added(text: str, starts, tags, known) -> Iterator[tuple[int, int, int]]:
        """Runs of one tag after every character took it from its best window, unless they touch a known span."""
        whole = np.zeros(len(text) + WINDOW + STRIDE, np.uint8)
        margin = (WINDOW - STRIDE) // 2
        for start_at, line in zip(starts.tolist(), tags):
            # Outer quarters count only where no neighbouring window shows more.
            whole[start_at:start_at + margin][whole[start_at:start_at + margin] == 0] = line[:margin][
                whole[start_at:start_at + margin] == 0]
            whole[start_at + margin:start_at + WINDOW] = line[margin:]
        whole = whole[:len(text)]
        edges = np.flatnonzero(np.diff(whole, prepend=0, append=0))
        for a, b in zip(edges.tolist(), edges[1:].tolist()):
            kind = int(whole[a])
            if (kind and b - a >= SHORTEST and not any(x < b and a < y for x, _, y in known)
                    and (_SIGNAL if kind == 1 else _NUMBER).search(text, a, b)
                    and (kind == 1 or not _LETTER.search(text, max(0, a - 1), b + 1))):
                yield a, kind - 1, b


def _listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{a}:{b}" for a, kind, b in sorted(spans))


class _Report:
    def __init__(self, tagger):
        self.tagger = tagger

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = Finder(self.tagger.value)
        for batch in batches:
            found = finder.find(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"),
                 *(pa.array([sum(k == kind for _, k, _ in base) for base, _ in found], pa.int64()) for kind in range(4)),
                 pa.array([hashlib.sha256(_listed(base).encode()).hexdigest() for base, _ in found], pa.string()),
                 pa.array([_listed(base + added) for base, added in found], pa.string()),
                 pa.array([len(added) for _, added in found], pa.int64())],
                names=["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans", "n_added"])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans, n_added`` for every row of ``docs``.

    Counts and ``base_sha256`` are those of the patterns, ``spans`` lists all as ``kind:start:end`` in code points. A
    null text is empty and has none. Repeated rows and null ids are kept; only ``doc_id`` and ``text`` are read. An
    empty table gives an empty result.
    """
    start(docs.sparkSession)
    tagger = docs.sparkSession.sparkContext.broadcast(train_tagger(docs))
    return whole_texts(docs).mapInArrow(Lean(_Report(tagger)), (
        "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, n_added long"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind in brackets; null texts and other columns stay."""
    start(docs.sparkSession)
    tagger = docs.sparkSession.sparkContext.broadcast(train_tagger(docs))
    return docs.mapInArrow(Lean(_Mask(tagger)), docs.schema)


class _Mask:
    """Arrow map that changes ``text`` alone."""

    def __init__(self, tagger):
        self.tagger = tagger

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = Finder(self.tagger.value)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            found = finder.find([text or "" for text in texts])
            masked = [text and mask(text, a + b) for text, (a, b) in zip(texts, found)]
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, batch.schema.field(at), pa.array(masked, batch.schema.field(at).type))


def mask(text: str, spans: list[tuple[int, int, int]]) -> str:
    """``text`` with its spans replaced; overlapping ones become one, named after the first."""
    parts, end = [], 0
    for a, kind, b in sorted(spans):
        if a >= end:
            parts += [text[end:a], f"[{KINDS[kind].upper()}]"]
        end = max(end, b)
    return "".join([*parts, text[end:]])


def list_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's personal data."""
    return find_personal_data(read_table(spark, data_dir, "documents"))
