"""Keeping one row per key.

Source tables arrive with exact repeated rows and with re-extracted rows. Both helpers shuffle once by the key,
after a map-side partial aggregate, so a key that repeats many times costs one row per partition in the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_by(df: DataFrame, *keys: str) -> DataFrame:
    """One row per key for tables whose rows with equal keys are identical copies."""
    return df.dropDuplicates(list(keys))


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The row with the greatest ``order`` per key, as one ``max_by`` aggregate.

    ``max_by`` over a struct keeps the aggregation partial on the map side (no window sort of a whole key group),
    so a key holding a third of all rows still shuffles one row per partition.
    """
    cols = [c for c in df.columns]
    ordering = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)])
    packed = F.struct(*[F.col(c) for c in cols])
    out = df.groupBy(*keys).agg(F.max_by(packed, ordering).alias("_row"))
    return out.select(*[F.col(f"_row.{c}").alias(c) for c in cols])
