"""Removing passages that an earlier document already has, exactly and to the byte.

Prefix-free parsing: a rolling hash picks trigger positions from the content alone, at least one in every string of
the wanted length, and cuts texts into phrases there. Phrases overlap by that length less one, so every such string
lies inside exactly one phrase, and equal passages fall into equal phrases. Most phrases are settled by a dictionary
of distinct phrases with the first document of each. Where phrases share a trigger and still differ (at the edges of
a repeated passage), a suffix array over the distinct ones brings equal strings together.

Phrases travel as packed arrays, one for each batch of documents and dictionary part, and answers come back as
flags, so that texts stay where they are and a passage found in every document costs one entry for each batch.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.llm.common import start, stash, text_bytes, text_slices, whole_texts
from shopstar.session import new_work_dir
from shopstar.sources.tables import read_table

#: Bytes of text that are parsed together, and in one step of it.
BATCH_BYTES, STEP = 8 << 20, 1 << 18
#: Bytes that a trigger is judged by.
TRIGGER = 20
NOTHING, COVERED, COMPARE = 0, 1, 2

_BYTE_CODES = np.random.default_rng(20).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_LAST = np.iinfo(np.int64).max  # stands for a null id: later than all others


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _window_hashes(data: np.ndarray, lengths: tuple[int, ...]) -> list[np.ndarray]:
    """Rolling hashes of all strings of the given lengths, by doubling."""
    powers, size = {1: _BYTE_CODES[data]}, 1

    def join(a: np.ndarray, size_a: int, b: np.ndarray, size_b: int) -> np.ndarray:
        n = len(data) - size_a - size_b + 1
        return a[:n] * np.uint64(pow(_BASE, size_b, 1 << 64)) + b[size_a:size_a + n]

    while size * 2 <= max(lengths):
        powers[size * 2] = join(powers[size], size, powers[size], size)
        size *= 2
    found = []
    for length in lengths:
        bits = [1 << i for i in range(length.bit_length() - 1, -1, -1) if length >> i & 1]
        total, have = powers[bits[0]], bits[0]
        for bit in bits[1:]:
            total, have = join(total, have, powers[bit], bit), have + bit
        found.append(total)
    return found


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while size * 2 <= width:
        x, size = np.minimum(x[:-size], x[size:]), size * 2
    return np.minimum(x[:len(x) - (width - size)], x[width - size:]) if width > size else x


class Parse:
    """The phrases of one batch of documents, in order of ``doc_id``, and the dictionary of the distinct ones."""

    def __init__(self, table: pa.Table, length: int):
        self.length = length
        ids = table.column("doc_id").combine_chunks()
        ids = np.asarray(ids.fill_null(_LAST)) if ids.null_count else ids.to_numpy()
        order = np.argsort(ids, kind="stable")
        batch = table.combine_chunks().to_batches()[0]
        raw, ends = text_slices(batch, "text")
        self.doc_ids, self.order = ids[order], order
        self.data = np.concatenate([raw[ends[i]:ends[i + 1]] for i in order] or [raw])
        self.ends = np.concatenate([[0], np.cumsum(np.diff(ends)[order])])
        parts = [self._step(at) for at in range(0, max(0, len(self.data) - length + 1), STEP)]
        self.first, self.last, self.trigger, self.phrase = (
            np.concatenate(p) if parts else np.zeros(0, kind)
            for p, kind in zip(zip(*parts) if parts else [()] * 4, (np.int64, np.int64, np.uint64, np.uint64)))
        self.doc = np.searchsorted(self.ends, self.first, side="right") - 1
        # Distinct phrases, each at its first place; a stable sort keeps the documents' order.
        by = np.lexsort((self.trigger, self.phrase))
        new = np.ones(len(by), bool)
        new[1:] = (np.diff(self.phrase[by]) != 0) | (np.diff(self.trigger[by]) != 0)
        self.distinct = by[new]
        self.entry = np.empty(len(by), np.int64)
        self.entry[by] = np.cumsum(new) - 1

    def _step(self, at: int):
        length, width = self.length, self.length - TRIGGER + 1
        data = self.data[at:at + STEP + length - 1]
        grams, whole = _window_hashes(data, (TRIGGER, length))
        grams, low = _mix(grams), np.uint64((1 << 20) - 1)
        place = _sliding_min(grams & ~low | np.arange(len(grams), dtype=np.uint64), width) & low
        starts = np.arange(at, at + len(place))
        doc = np.searchsorted(self.ends, starts[[0, -1]], side="right") - 1
        inside = np.ones(len(place), bool)
        for end in self.ends[doc[0] + 1:doc[1] + 2]:
            inside[max(0, end - length + 1 - at):max(0, end - at)] = False
        cut = np.ones(len(place) + 1, bool)
        cut[1:-1] = (place[1:] != place[:-1]) | (inside[1:] != inside[:-1])
        cuts = np.flatnonzero(cut)
        first, last = cuts[:-1], cuts[1:] - 1
        kept = inside[first]
        first, last = first[kept], last[kept]
        phrase = _mix(whole[first]) * np.uint64(_BASE) + _mix(whole[last] + (last - first).astype(np.uint64))
        return first + at, last + at, grams[place[first].astype(np.int64)], phrase

    def parts(self, count: int) -> list[np.ndarray]:
        """Places of the distinct phrases in each of ``count`` dictionary parts; a trigger has one part."""
        part = (self.trigger[self.distinct] >> np.uint64(40)) % np.uint64(count)
        order = np.argsort(part, kind="stable")
        return np.split(order, np.searchsorted(part[order], np.arange(1, count)))

    def strings(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of the chosen distinct phrases, end to end, and the number of wanted-length strings in each."""
        first, last = self.first[self.distinct[chosen]], self.last[self.distinct[chosen]]
        sizes = last - first + self.length
        at = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return self.data[at], last - first + 1


_QUESTIONS = "part int, batch long, phrases binary, triggers binary, docs binary"
_ANSWERS = "batch long, part int, step int, flags binary"
_STRINGS = "part int, batch long, data binary, counts binary, docs binary"


def _pack(array: np.ndarray, kind) -> bytes:
    return array.astype(kind).tobytes()


def _join(table: pa.Table, name: str, kind) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)


def _answers(table: pa.Table, flags: np.ndarray, sizes: list[int], step: int) -> pa.Table:
    cuts = np.cumsum([0, *sizes])
    return pa.table({"batch": table.column("batch"), "part": table.column("part"),
                     "step": pa.array([step] * len(sizes), pa.int32()),
                     "flags": [flags[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]})


def look_up(table: pa.Table) -> pa.Table:
    """One part of the dictionary: is a phrase in an earlier document, or does it need comparing to others?"""
    phrase, trigger, doc = (_join(table, c, k) for c, k in (
        ("phrases", np.uint64), ("triggers", np.uint32), ("docs", np.int64)))
    order = np.lexsort((doc, phrase, trigger))
    phrase, trigger, doc = phrase[order], trigger[order], doc[order]
    new_trigger = np.ones(len(order), bool)
    new_trigger[1:] = trigger[1:] != trigger[:-1]
    new = new_trigger.copy()
    new[1:] |= phrase[1:] != phrase[:-1]
    first_doc = doc[new][np.cumsum(new) - 1]
    variants = np.add.reduceat(new.astype(np.int64), np.flatnonzero(new_trigger))[np.cumsum(new_trigger) - 1]
    flags = np.empty(len(order), np.uint8)
    flags[order] = np.where(doc > first_doc, COVERED, np.where(variants > 1, COMPARE, NOTHING))
    return _answers(table, flags, [len(d) // 8 for d in table.column("docs").to_pylist()], 1)


def compare(table: pa.Table, length: int) -> pa.Table:
    """Sorts the suffixes of the phrases in one part; which strings does an earlier document have?"""
    data, counts, docs = _join(table, "data", np.uint8), _join(table, "counts", np.uint8), _join(table, "docs", np.int64)
    counts = counts.astype(np.int64)
    sizes = counts + length - 1
    starts = np.repeat(np.cumsum(sizes) - sizes - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    doc = np.repeat(docs, counts)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.lib.stride_tricks.sliding_window_view(padded, 8)
    places = [*range(0, length - 7, 8), *([length - 8] if length % 8 else [])]
    keys = [words[starts + at].copy().view(">u8").ravel().astype(np.uint64) for at in places]
    order = np.lexsort((doc, *reversed(keys)))  # the suffix array, cut off at the wanted length
    new = np.ones(len(order), bool)
    new[1:] = False
    for key in keys:
        new[1:] |= key[order][1:] != key[order][:-1]
    first_doc = doc[order][new][np.cumsum(new) - 1]
    flags = np.empty(len(order), np.uint8)
    flags[order] = doc[order] > first_doc
    per_row = np.add.reduceat(counts, np.cumsum([0] + [len(d) // 8 for d in table.column("docs").to_pylist()])[:-1])
    return _answers(table, flags, per_row.tolist(), 2)


def _flags(answers: pa.Table, step: int) -> dict[int, np.ndarray]:
    return {row["part"]: np.frombuffer(row["flags"], np.uint8)
            for row in answers.to_pylist() if row["step"] == step}


class _Passes:
    """What is done with each batch of documents: ask, ask about strings, and report."""

    def __init__(self, length: int, parts: int):
        self.length, self.parts = length, parts

    def ask(self, docs: pa.Table) -> pa.Table:
        parse, batch = Parse(docs, self.length), docs.column("batch")[0].as_py()
        rows = []
        for part, chosen in enumerate(parse.parts(self.parts)):
            if len(chosen):
                at = parse.distinct[chosen]
                rows.append((part, batch, parse.phrase[at].tobytes(), _pack(parse.trigger[at] >> np.uint64(8), np.uint32),
                             _pack(parse.doc_ids[parse.doc[at]], np.int64)))
        return _table(rows, ("part", "batch", "phrases", "triggers", "docs"))

    def ask_strings(self, docs: pa.Table, answers: pa.Table) -> pa.Table:
        rows = []
        if docs.num_rows:
            parse, batch, flags = Parse(docs, self.length), docs.column("batch")[0].as_py(), _flags(answers, 1)
            for part, chosen in enumerate(parse.parts(self.parts)):
                chosen = chosen[flags[part] == COMPARE] if len(chosen) else chosen
                if len(chosen):
                    data, counts = parse.strings(chosen)
                    owners = parse.doc_ids[parse.doc[parse.distinct[chosen]]]
                    rows.append((part, batch, data.tobytes(), _pack(counts, np.uint8), _pack(owners, np.int64)))
        return _table(rows, ("part", "batch", "data", "counts", "docs"))

    def report(self, docs: pa.Table, answers: pa.Table) -> pa.Table:
        names = ("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept")
        if not docs.num_rows:
            return pa.table({n: pa.array([], k) for n, k in zip(names, _REPORT)})
        parse = Parse(docs, self.length)
        settled, compared = _flags(answers, 1), _flags(answers, 2)
        flag = np.zeros(len(parse.distinct), np.uint8)
        string_at = np.full(len(parse.distinct), -1)
        strings, size = [np.zeros(0, np.uint8)], 0
        for part, chosen in enumerate(parse.parts(self.parts)):
            if len(chosen):
                flag[chosen] = settled[part]
                asked = chosen[settled[part] == COMPARE]
                if len(asked):
                    at = parse.distinct[asked]
                    counts = parse.last[at] - parse.first[at] + 1
                    string_at[asked] = size + np.cumsum(counts) - counts
                    strings.append(compared[part])
                    size += len(compared[part])
        strings = np.concatenate(strings)
        owner = parse.doc_ids[parse.doc[parse.distinct]][parse.entry]
        entry_flag = flag[parse.entry]
        covered = (entry_flag == COVERED) | (parse.doc_ids[parse.doc] > owner)
        change = np.zeros(len(parse.data) + self.length + 1, np.int32)
        np.add.at(change, parse.first[covered], 1)
        np.add.at(change, parse.last[covered] + self.length, -1)
        open_ones = np.flatnonzero(~covered & (entry_flag == COMPARE))
        counts = parse.last[open_ones] - parse.first[open_ones] + 1
        step = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        found = strings[np.repeat(string_at[parse.entry[open_ones]], counts) + step] == 1
        starts = (np.repeat(parse.first[open_ones], counts) + step)[found]
        np.add.at(change, starts, 1)
        np.add.at(change, starts + self.length, -1)
        removed = np.cumsum(change[:len(parse.data)]) > 0
        rows = []
        source = docs.column("doc_id").take(pa.array(parse.order)).to_pylist()
        for doc_id, a, b in zip(source, parse.ends, parse.ends[1:]):
            gone = removed[a:b]
            kept = parse.data[a:b][~gone].tobytes()
            spans = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1])) if b > a else 0
            rows.append((doc_id, int(b - a), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(), kept))
        return pa.table({n: pa.array(c, k) for n, c, k in zip(names, zip(*rows), _REPORT)})


_REPORT = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())


def _table(rows: list[tuple], names: tuple[str, ...]) -> pa.Table:
    kinds = (pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary())
    return pa.table({n: pa.array([r[i] for r in rows], k) for i, (n, k) in enumerate(zip(names, kinds))})


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow map: numbers the batches of about ``BATCH_BYTES`` in which documents are parsed."""
    first, size = TaskContext.get().partitionId() << 32, 0
    for batch in batches:
        lengths = np.diff(text_slices(batch, "text")[1]) if batch.num_rows else np.zeros(0, np.int64)
        number = first + (size + np.cumsum(lengths)) // BATCH_BYTES
        size += int(lengths.sum())
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(number.astype(np.int64))],
                                         names=[*batch.schema.names, "batch"])


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept`` for every row of ``docs``.

    A byte goes if a string of ``length`` bytes around it, as UTF-8 and within its document, also starts in a document
    with a smaller ``doc_id``. Overlaps count, and strings are judged on the texts as they came. ``kept`` is what
    remains; it can end inside a character. A null text is empty. A null id comes after all others, and rows with
    equal ids do not take from each other. Only ``doc_id`` and ``text`` are read. An empty table gives an empty
    result. ``length`` lies between 28 and 255.
    """
    spark = docs.sparkSession
    start(spark)
    parts = max(1, text_bytes(docs) // (2 * BATCH_BYTES))
    # Bucketed by batch, so that answers travel to the texts and not the texts to the answers.
    name = f"texts_{uuid.uuid4().hex}"
    (whole_texts(docs).mapInArrow(_batches, "doc_id long, text string, batch long").write
     .bucketBy(parts, "batch").option("path", new_work_dir(spark, "texts")).format("parquet").saveAsTable(name))
    texts = spark.table(name)
    passes = _Passes(length, parts)
    settled = stash(texts.groupBy("batch").applyInArrow(lambda t: passes.ask(t), _QUESTIONS)
                    .groupBy("part").applyInArrow(lambda t: look_up(t), _ANSWERS), "phrases")
    compared = stash(texts.groupBy("batch").cogroup(settled.groupBy("batch"))
                     .applyInArrow(lambda t, a: passes.ask_strings(t, a), _STRINGS)
                     .groupBy("part").applyInArrow(lambda t: compare(t, length), _ANSWERS), "strings")
    return (texts.groupBy("batch").cogroup(settled.unionByName(compared).groupBy("batch"))
            .applyInArrow(lambda t, a: passes.report(t, a),
                          "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"))


def strip_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 50 bytes and more that earlier documents have."""
    return remove_repeats(read_table(spark, data_dir, "documents")).drop("kept")
