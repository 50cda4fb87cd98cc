"""Helpers shared by the text operators: work tables on shared storage, whole texts, and numbering of rows."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstar.session import new_work_dir, ship_package


def start(spark: SparkSession) -> None:
    """Makes the package importable by the Python workers."""
    ship_package(spark)


def stash(df: DataFrame, purpose: str) -> DataFrame:
    """Writes ``df`` as Parquet to the shared work folder and returns the table read back.

    The result has no lineage to recompute: a lost executor costs a read, not a rerun. An empty table keeps its
    columns.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(_nullable(df.schema)).parquet(path)


ArrowMap = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


class Lean:
    """Arrow map that runs others, each on what the one before it yields, and returns freed memory to the system.

    Workers are reused, and they would keep what one stage needed at most while the next one runs. Several maps share
    one worker here; mapped one after the other by Spark, each would have a worker of its own.
    """

    def __init__(self, *runs: ArrowMap):
        self.runs = runs

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in self.runs:
            batches = run(batches)
        for batch in batches:
            yield batch
            del batch
            pa.default_memory_pool().release_unused()
        _trim()


def _trim() -> None:
    """Returns what numpy and others have freed to the system, where the C library (glibc) can do so."""
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def _nullable(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema])


def whole_texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of every row; a null text is an empty one. Other columns are left behind."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def text_bytes(docs: DataFrame) -> int:
    """UTF-8 bytes of all texts; used to choose partition counts."""
    return docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0


def text_slices(batch: pa.RecordBatch, name: str) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and its row offsets, without making Python strings."""
    column = batch.column(name)
    if pa.types.is_string(column.type):
        column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[ends[0]:ends[-1]], ends - ends[0]


class _RunningIndex:
    """Arrow map: appends ``part`` and ``nth``, the row's place among the rows of its key in this partition."""

    def __init__(self, key: str):
        self.key = key

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        seen: dict[int, int] = {}
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column(self.key).to_numpy(zero_copy_only=False)
            values, first, inverse, counts = np.unique(keys, return_index=True, return_inverse=True,
                                                       return_counts=True)
            order = np.argsort(inverse, kind="stable")
            starts = np.repeat(np.cumsum(counts) - counts, counts)
            nth = np.empty(len(keys), np.int64)
            nth[order] = np.arange(len(keys)) - starts
            nth += np.array([seen.get(int(v), 0) for v in values])[inverse]
            for value, count in zip(values, counts):
                seen[int(value)] = seen.get(int(value), 0) + int(count)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(keys), part, np.int64)), pa.array(nth)],
                names=[*batch.schema.names, "part", "nth"])


def number_within(df: DataFrame, key: str, name: str, purpose: str, made_by: ArrowMap | None = None,
                  schema: T.StructType | None = None) -> DataFrame:
    """Adds ``name``: a gapless number from 0 within each value of the long column ``key``.

    With ``made_by``, the numbered rows are those of ``schema`` that this Arrow map makes from ``df``. It runs in the
    workers that count the rows.

    No key is gathered anywhere: rows are counted where they lie, the counts per partition are summed up, and each
    partition's numbers start after those of the ones before it. A key with most of the rows costs no more.
    The counted rows are written first, so that a rerun of a lost task cannot deal numbers anew.
    """
    rows = schema or df.schema
    runs = [made_by, _RunningIndex(key)] if made_by else [_RunningIndex(key)]
    counted = stash(df.mapInArrow(Lean(*runs), T.StructType(
        [*rows.fields, T.StructField("part", T.LongType()), T.StructField("nth", T.LongType())])), purpose)
    sizes = counted.groupBy(key, "part").agg((F.max("nth") + 1).alias("n"))
    before = Window.partitionBy(key).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(key, "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return (counted.join(starts, [key, "part"])
            .select(*rows.names, (F.col("before") + F.col("nth")).alias(name)))
