"""Vectors as packed numpy blocks, the unit in which search operators move them between tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCKS = "block int, ids binary, matrix binary"


def usable(vector: Column) -> Column:
    """True for vectors that are not null and hold only finite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    return F.coalesce(vector.isNotNull() & (F.size(vector) > 0) & ~bad, F.lit(False))


def _pack(table: pa.Table) -> pa.Table:
    values = table.column("vector").combine_chunks()
    block, ids = table.column("block")[0].as_py(), table.column("id").to_numpy().astype(np.int64)
    return pa.table({"block": pa.array([block], pa.int32()), "ids": [ids.tobytes()],
                     "matrix": [values.flatten().to_numpy().astype(np.float64).tobytes()]})


def block_count(rows: int, size: int) -> int:
    return max(1, -(-rows // size))


def blocks(vectors: DataFrame, count: int) -> DataFrame:
    """Packs ``id, vector`` (double arrays of one length) into at most ``count`` random blocks, numbered from 0."""
    dealt = vectors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(count)).cast("int"))
    return dealt.groupBy("block").applyInArrow(_pack, BLOCKS)


def unpack(ids: bytes, matrix: bytes) -> tuple[np.ndarray, np.ndarray]:
    found = np.frombuffer(ids, np.int64)
    return found, np.frombuffer(matrix, np.float64).reshape(len(found), -1)
