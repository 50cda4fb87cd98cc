"""Shards of near-equal size from groups that must stay together.

Rows with equal texts form a group, and a group never straddles shards. Groups enter by size, largest first, each
into the shard whose remaining capacity fits it most tightly; the capacity is the least for which the wanted number
of shards is enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.llm.best_fit import Finder, Placement, pack
from shopstar.llm.common import number_within, start, stash
from shopstar.sources.tables import read_table

#: Group sizes are rounded up to this many significant bits (at most 0.2 % more), which bounds the number of size
#: classes by 512 for each power of two, whatever the data.
SIZE_BITS = 10


def pack_into(classes: list[tuple[int, int]], shards: int) -> list[Placement]:
    """Placements of (size, count) classes in ``shards`` bins of near-equal size.

    A group above an even share of what is left takes a shard of its own. For the others, the capacity is narrowed
    down until best-fit decreasing just gets by with the shards that remain.
    """
    left = {size: count for size, count in classes}
    taken: dict[int, int] = {}
    alone: list[Placement] = []
    total = sum(size * count for size, count in left.items())
    for size in sorted(left, reverse=True):
        while left[size] and shards - len(alone) > 1 and size * (shards - len(alone)) > total:
            alone.append(Placement(size, taken.get(size, 0), 1, len(alone), 1, 0))
            taken[size] = taken.get(size, 0) + 1
            left[size], total = left[size] - 1, total - size
    rest = [(size, taken.get(size, 0), count) for size, count in left.items() if count]
    if not rest:
        return alone
    bins = shards - len(alone)
    low, high = max(-(-total // bins), max(size for size, _, _ in rest)), total
    best = pack(rest, high, next_bin=len(alone), max_bins=shards)
    while high - low > total // (bins * 5000):
        middle = (low + high) // 2
        tried = pack(rest, middle, next_bin=len(alone), max_bins=shards)
        if tried:
            best, high = tried, middle
        else:
            low = middle + 1
    return alone + best[0]


class _Place:
    """Arrow map from (class, number within it) to the shard."""

    def __init__(self, placements: list[Placement]):
        self.finder = Finder(placements)

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard, _ = self.finder.find(*(batch.column(c).to_numpy().astype(np.int64) for c in ("class", "number")))
            yield pa.RecordBatch.from_arrays([batch.column("digest"), pa.array(shard.astype(np.int32))],
                                             names=["digest", "shard"])


def balanced_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, size, text_crc32, shard, slot``.

    ``size`` is the text's UTF-8 bytes plus 1; a null text counts as empty and joins the group of empty texts.
    ``slot`` numbers a shard's rows gaplessly from 0. Repeated rows and null ids are kept. Only ``doc_id`` and
    ``text`` are read, so further columns cannot clash. An empty table gives an empty result.
    """
    start(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    rows = stash(docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                             F.crc32(text).alias("text_crc32"), F.unhex(F.sha2(text, 256)).alias("digest")),
                 "shard-rows")
    step = f"shiftleft(1L, greatest(length(bin(bytes)) - {SIZE_BITS}, 0))"
    groups = (rows.groupBy("digest").agg(F.sum("size").alias("bytes"))
              .select("digest", F.expr(f"({step}) * ((bytes + {step} - 1) div {step})").alias("class")))
    numbered = stash(number_within(groups, "class", "number", "shard-groups"), "shard-groups")
    classes = [(r["class"], r["count"]) for r in numbered.groupBy("class").count().collect()]
    placed = numbered.mapInArrow(_Place(pack_into(classes, shards)), "digest binary, shard int")
    return number_within(rows.join(placed, "digest").drop("digest"), "shard", "slot", "shard-slots")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard of eight, by the law of near-equal sizes."""
    rows = balanced_shards(read_table(spark, data_dir, "documents"))
    return rows.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                       F.lit(None).cast("int").alias("grown_shard"))
