"""Token ids of whole texts in binary files, and reading them back.

A file holds the ids of consecutive documents: blocks of :data:`BLOCK` ids in Simple-8b words, then the offset of each
block and the place of each document, then a fixed-size end that says how long these lists are. A reader can fetch one
document's blocks alone. Files are written where the documents lie, through the storage their address names, under a
name of their own for each attempt; the list of files that count is a table that Spark commits, so files of lost or
repeated tasks are never read.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from shopstar.llm.common import start, stash, text_bytes, whole_texts
from shopstar.llm.simple8b import pack, unpack
from shopstar.session import new_work_dir
from shopstar.sources.tables import read_table

BLOCK = 1 << 16
#: A file is closed after the document that takes it past this many ids.
FILE_IDS = 1 << 24
#: Text bytes a task encodes, on average.
TASK_BYTES = 16 << 20
MAGIC = b"TOKENS8B"
#: Remembered chunks per worker, none longer than LONGEST characters; forgetting them changes the speed only.
CHUNKS, LONGEST = 300_000, 40

_FILES = T.StructType([T.StructField("file", T.StringType()), T.StructField("part", T.LongType()),
                       T.StructField("nth", T.LongType()), T.StructField("n_ids", T.LongType())])
_DOCUMENTS = "doc_id long, start long, n_tokens long, ids binary"
#: Characters on whose kinds all libraries agree, and how byte-level vocabularies split texts before merging.
_PLAIN = re.compile("[\n -~À-ÖØ-öø-ÿ]*")
_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: White space beside a space.
_BESIDE_SPACE = re.compile(r"\s | \s")

_encoders: dict[str, "ChunkEncoder"] = {}


class ChunkEncoder:
    """Token ids of texts under a byte-level vocabulary, as ``Tokenizer.encode(text, add_special_tokens=False)``.

    Tokens never span a single space between two other characters, which belongs to what follows it. So a text's ids
    are those of its chunks, cut at such spaces. Chunks are remembered with their ids; new ones are encoded together.
    """

    def __init__(self, vocabulary: str):
        self._tokenizer = Tokenizer.from_str(vocabulary)
        content = json.loads(vocabulary)
        ranks = _byte_ranks(content["model"]["vocab"])
        self._special = [token["content"] for token in content["added_tokens"]]
        self._ranked = tiktoken.Encoding("plain", pat_str=_PIECES, mergeable_ranks=ranks, special_tokens={})
        self._starts = np.zeros(max(ranks.values()) + 1, bool)
        self._starts[[i for token, i in ranks.items() if token.startswith(b" ")]] = True
        self._known: dict[str, bytes] = {}

    @classmethod
    def of(cls, vocabulary: str) -> "ChunkEncoder":
        key = hashlib.sha256(vocabulary.encode()).hexdigest()
        if key not in _encoders:
            _encoders[key] = cls(vocabulary)
        return _encoders[key]

    def encode(self, text: str) -> bytes:
        """Ids as packed little-endian unsigned 32-bit numbers."""
        body = text.rstrip()
        after = self._direct(text[len(body):]) if len(body) < len(text) else b""
        first, *rest = body.split(" ")
        known = self._known
        try:
            return b"".join([self._direct(first), *map(known.__getitem__, rest), after])
        except KeyError:
            new = list(set(rest).difference(known))
        joined = f" {' '.join(new)}"
        if first[-1:].isspace() or joined[-1].isspace() or _BESIDE_SPACE.search(joined):
            return self._direct(text)  # a space beside other white space is not simply the start of a chunk
        if len(known) + len(new) > CHUNKS:
            known.clear()
            new = list(set(rest))
            joined = f" {' '.join(new)}"
        known.update(self._learn(new, joined))
        ids = b"".join([self._direct(first), *map(known.__getitem__, rest), after])
        for chunk in [c for c in new if len(c) > LONGEST]:
            del known[chunk]
        return ids

    def _is_plain(self, text: str) -> bool:
        return _PLAIN.fullmatch(text) is not None and not any(s in text for s in self._special)

    def _direct(self, text: str) -> bytes:
        ids = (self._ranked.encode_ordinary(text) if self._is_plain(text)
               else self._tokenizer.encode(text, add_special_tokens=False).ids)
        return np.array(ids, "<u4").tobytes()

    def _learn(self, chunks: list[str], joined: str) -> dict[str, bytes]:
        """Ids of chunks, each behind a space; ``joined`` is all of them so."""
        ids = {}
        if not self._is_plain(joined):
            ids = {c: self._direct(" " + c) for c in chunks if not self._is_plain(c)}
            chunks = [c for c in chunks if c not in ids]
            joined = f" {' '.join(chunks)}" if chunks else ""
        packed = self._direct(joined)
        cuts = (np.flatnonzero(self._starts[np.frombuffer(packed, "<u4")]) * 4).tolist()
        ids.update((c, packed[a:b]) for c, a, b in zip(chunks, cuts, [*cuts[1:], len(packed)]))
        return ids


def _byte_ranks(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """The vocabulary's tokens as bytes. It writes each byte as one character: visible ones as themselves."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    return {bytes(map(byte_of.__getitem__, token)): i for token, i in vocabulary.items()
            if all(c in byte_of for c in token)}


def _storage(address: str):
    """The file system an address names, and the path there."""
    from pyarrow.fs import FileSystem, LocalFileSystem

    return FileSystem.from_uri(address) if re.match(r"[a-zA-Z0-9+.-]+:", address) else (LocalFileSystem(), address)


class _File:
    """One file being written; holds a block of ids and the lists for its end, never all ids."""

    def __init__(self, folder: str):
        self.address = f"{folder}/{uuid.uuid4().hex}.tokens"
        storage, path = _storage(self.address)
        storage.create_dir(os.path.dirname(path), recursive=True)
        self.out = storage.open_output_stream(path)
        self.waiting, self.size, self.n_ids = [], 0, 0
        self.blocks, self.doc_ids, self.ends = [0], [], []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.waiting.append(ids)
        self.size += len(ids)
        self.n_ids += len(ids)
        self.doc_ids.append(doc_id)
        self.ends.append(self.n_ids)
        if self.size >= BLOCK:
            self._write(self.size - self.size % BLOCK)

    def _write(self, count: int) -> None:
        ids = np.concatenate([*self.waiting, np.zeros(0, np.uint32)])
        for at in range(0, count, BLOCK):
            words = pack(ids[at:min(at + BLOCK, count)])
            self.out.write(words.astype("<u8").tobytes())
            self.blocks.append(self.blocks[-1] + len(words))
        self.waiting, self.size = [ids[count:]], len(ids) - count

    def close(self) -> dict:
        self._write(self.size)
        self.out.write(np.array(self.blocks, "<u8").tobytes())
        self.out.write(np.array([i or 0 for i in self.doc_ids], "<i8").tobytes())
        self.out.write(np.array([i is None for i in self.doc_ids], "<u8").tobytes())
        self.out.write(np.array(self.ends, "<u8").tobytes())
        self.out.write(np.array([len(self.blocks), len(self.ends)], "<u8").tobytes() + MAGIC)
        self.out.close()
        return {"file": self.address, "n_ids": self.n_ids}


class _Write:
    """Arrow map from documents, in order, to the files that hold their ids."""

    def __init__(self, vocabulary, end_id: int, folder: str):
        self.vocabulary, self.end, self.folder = vocabulary, np.array([end_id], "<u4"), folder

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder.of(self.vocabulary.value)
        part, closed, file = TaskContext.get().partitionId(), [], None
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                file = file or _File(self.folder)
                file.add(doc_id, np.concatenate([np.frombuffer(encoder.encode(text.as_py()), "<u4"), self.end]))
                if file.n_ids >= FILE_IDS:
                    closed.append(file.close())
                    file = None
        closed += [file.close()] if file else []
        rows = [{**row, "part": part, "nth": i} for i, row in enumerate(closed)]
        yield pa.RecordBatch.from_pylist(rows, pa.schema([("file", pa.string()), ("part", pa.int64()),
                                                          ("nth", pa.int64()), ("n_ids", pa.int64())]))


def write_token_files(docs: DataFrame, vocabulary_file: str, end_id: int, folder: str | None = None) -> DataFrame:
    """Writes the ids of every whole text, each followed by ``end_id``, and returns the files: ``file, start, n_ids``.

    ``docs`` has ``doc_id`` and ``text``; other columns are not read. Documents go in ascending order of id, within a
    file and from file to file; ``start`` counts the ids in the files before. Rows without an id come first, rows with
    the same id in the order of their texts, and each keeps its own entry. A null text is an empty one: ``end_id``
    alone. An empty table gives no files. Without ``folder``, files go to the shared work folder.
    """
    spark = docs.sparkSession
    start(spark)
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = spark.sparkContext.broadcast(file.read())
    texts = whole_texts(docs)
    parts = 1 + text_bytes(texts) // TASK_BYTES
    ordered = texts.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
    files = stash(ordered.mapInArrow(_Write(vocabulary, end_id, folder or new_work_dir(spark, "tokens")), _FILES),
                  "token_files")
    before = Window.orderBy("part", "nth").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    return files.select("file", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"), "n_ids")


def read_file(address: str) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """Documents of one file in order: id, ids before it in the file, and its own ids. Holds one document at a time."""
    storage, path = _storage(address)
    with storage.open_input_file(path) as file:
        size = file.size()
        n_blocks, n_docs = np.frombuffer(file.read_at(16, size - 24), "<u8").tolist()
        if file.read_at(8, size - 8) != MAGIC:
            raise ValueError(f"{address} is not a complete token file")
        lists = np.frombuffer(file.read_at((n_blocks + 3 * n_docs) * 8, size - 24 - (n_blocks + 3 * n_docs) * 8), "<u8")
        blocks, doc_ids = lists[:n_blocks].tolist(), lists[n_blocks:n_blocks + n_docs].astype("<i8").tolist()
        missing, ends = lists[n_blocks + n_docs:-n_docs].tolist(), lists[-n_docs:].tolist()
        held, held_from, block = np.zeros(0, np.uint32), 0, 0
        for doc_id, no_id, begin, end in zip(doc_ids, missing, [0, *ends], ends):
            pieces = [held[begin - held_from:]]
            while block * BLOCK < end:
                a, b = blocks[block], blocks[block + 1]
                words = np.frombuffer(file.read_at((b - a) * 8, a * 8), "<u8")
                pieces.append(unpack(words, min(BLOCK, ends[-1] - block * BLOCK)).astype("<u4"))
                block += 1
            held, held_from = np.concatenate(pieces), begin
            yield None if no_id else doc_id, begin, held[:end - begin]


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow map from files to their documents."""
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])
    for batch in batches:
        for address, before in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist()):
            rows, size = [], 0
            for doc_id, begin, ids in read_file(address):
                rows.append((doc_id, before + begin, len(ids), ids.tobytes()))
                size += len(ids)
                if size > 1 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def read_token_files(files: DataFrame) -> DataFrame:
    """Documents of the files that :func:`write_token_files` lists: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before; ``ids`` are little-endian unsigned 32-bit numbers.
    """
    start(files.sparkSession)
    return files.repartition(max(1, files.count()), "file").mapInArrow(_read, _DOCUMENTS)


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place among all token ids, with its length and a checksum, as read back from the files."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    files = write_token_files(read_table(spark, data_dir, "documents"), vocabulary, end_id=2)
    return read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
