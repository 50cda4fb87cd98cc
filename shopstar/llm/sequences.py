"""Packing documents into token sequences of one length.

Lengths are few (at most the sequence length), documents are many. A linear program over configurations (ways to fill
one sequence) is solved on the histogram of lengths: multiplicative weights price the lengths, a knapsack over the
prices finds the next configuration, and the fractional solution is rounded down. What rounding leaves enters the
tightest gaps. Executors then look up the place of "the n-th piece of this length".
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shopstar.llm.best_fit import Finder, Placement, pack
from shopstar.llm.common import number_within, start, whole_texts
from shopstar.llm.tokens import encoder, forget_encoders
from shopstar.sources.tables import read_table

#: Pricing rounds of the linear program, and how fast a length's price falls as its supply is used.
ROUNDS, LEARNING_RATE = 300, 2.0


def knapsack(prices: np.ndarray, capacity: int) -> list[int]:
    """Lengths (with repeats) of highest total price that fit ``capacity``; ``prices[l]`` is that of length ``l``.

    Equal totals go to the longest lengths. Lengths without a price are not used.
    """
    best = np.zeros(capacity + 1)
    choice = np.zeros(capacity + 1, np.int64)
    falling = prices[::-1]
    for room in range(1, capacity + 1):
        totals = falling[capacity - room:capacity] + best[:room]
        at = int(totals.argmax())
        if totals[at] > best[room - 1]:
            best[room], choice[room] = totals[at], room - at
        else:
            best[room] = best[room - 1]
    config, room = [], capacity
    while room:
        if choice[room]:
            config.append(int(choice[room]))
        room -= max(int(choice[room]), 1)
    return config


def configurations(counts: dict[int, int], capacity: int, rounds: int = ROUNDS) -> dict[tuple[int, ...], float]:
    """Fractional copies of configurations that never use more of a length than there is.

    Each round the price of a length is its tokens times ``exp(-LEARNING_RATE * share of its supply used)``, and the
    best-priced configuration is taken until one of its lengths runs out.
    """
    supply = np.zeros(capacity + 1)
    for length, count in counts.items():
        supply[length] = count
    left, tokens = supply.copy(), np.arange(capacity + 1.0)
    solution: Counter = Counter()
    for _ in range(rounds):
        there = left >= 1
        if not there.any():
            break
        prices = np.where(there, tokens * np.exp(-LEARNING_RATE * (1 - left / np.maximum(supply, 1))), -np.inf)
        config = Counter(knapsack(prices, capacity))
        copies = min(left[length] / n for length, n in config.items())
        solution[tuple(sorted(config.elements(), reverse=True))] += copies
        for length, n in config.items():
            left[length] -= copies * n
            if left[length] < 1:
                left[length] = 0
    return solution


def plan_sequences(counts: dict[int, int], capacity: int) -> tuple[list[Placement], int]:
    """Placements of all pieces and the number of sequences, from the number of pieces of each length."""
    placed, gaps, used, bins = [], [], Counter(), 0
    short = {length: count for length, count in counts.items() if length < capacity}
    for config, copies in configurations(short, capacity).items():
        copies, offset = int(copies), 0
        if not copies:
            continue
        for length, each in Counter(config).items():
            placed.append(Placement(length, used[length], each, bins, copies, offset))
            used[length] += each * copies
            offset += each * length
        if offset < capacity:
            gaps.append((capacity - offset, bins, copies))
        bins += copies
    rest = [(length, used[length], count - used[length]) for length, count in counts.items() if count > used[length]]
    more, bins = pack(rest, capacity, gaps, bins)
    return placed + more, bins


PIECES = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("piece", T.IntegerType()),
                       T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
                       T.StructField("ids_crc32", T.LongType())])
IDS = T.StructField("ids", T.BinaryType())


class _Cut:
    """Arrow map from texts to pieces of at most ``capacity`` tokens."""

    def __init__(self, vocabulary, capacity: int, end_id: int, with_ids: bool):
        self.vocabulary, self.capacity, self.with_ids = vocabulary, capacity, with_ids
        self.end = np.array([end_id], "<u4").tobytes()

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, size = encoder(self.vocabulary.value).encode, 4 * self.capacity
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = memoryview(encode(text.as_py()) + self.end)
                for piece, at in enumerate(range(0, len(ids), size)):
                    part = ids[at:at + size]
                    row = (doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part))
                    rows.append((*row, bytes(part)) if self.with_ids else row)
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            names = [*PIECES.names, IDS.name]
            columns = list(zip(*rows)) if rows else [[]] * (5 + self.with_ids)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             names=names[:len(columns)])
        forget_encoders()


def pack_sequences(docs: DataFrame, vocabulary_file: str, capacity: int = 2048, end_id: int = 0,
                   with_ids: bool = False) -> DataFrame:
    """Where each document's tokens go: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    A document is its token ids and ``end_id``; a null text has only the latter. Documents longer than ``capacity``
    are cut into full pieces and a rest, all others stay whole. ``with_ids`` adds each piece's ids as packed unsigned
    32-bit numbers. Repeated rows are packed each for itself; null ids are kept. Only ``doc_id`` and ``text`` are
    read. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    start(spark)
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = spark.sparkContext.broadcast(file.read())
    schema = T.StructType([*PIECES.fields, IDS]) if with_ids else PIECES
    numbered = number_within(whole_texts(docs), "length", "number", "pieces",
                             _Cut(vocabulary, capacity, end_id, with_ids), schema)
    # At most one row per token length.
    counts = {r["length"]: r["n"] for r in
              numbered.groupBy("length").agg({"number": "max"}).toDF("length", "n").collect()}
    placements, _ = plan_sequences({length: last + 1 for length, last in counts.items()}, capacity)
    placed = T.StructType([*schema.fields, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])
    return numbered.mapInArrow(_Place(placements), placed)


class _Place:
    """Arrow map from (length, number within it) to sequence and offset."""

    def __init__(self, placements: list[Placement]):
        self.finder = Finder(placements)

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = self.finder.find(batch.column("length").to_numpy(), batch.column("number").to_numpy())
            kept = [name for name in batch.schema.names if name != "number"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(sequence), pa.array(offset)],
                                             names=[*kept, "sequence_id", "offset"])


def default_vocabulary() -> str:
    """The word-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in sequences of 2,048 tokens."""
    return pack_sequences(read_table(spark, data_dir, "documents"), default_vocabulary())
