"""Exact top-k inner products by the threshold algorithm.

Every block of candidates keeps one list per dimension, sorted by component. A query reads its lists from their
favourable ends in step, scores each candidate the first time it appears, and stops once the best score that an unseen
candidate could reach lies below its k-th result. The blocks' results are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstar.llm.common import start, stash
from shopstar.llm.vectors import block_count, blocks, unpack, usable
from shopstar.sources.tables import read_table

#: Rows in a block of candidates and in one of queries.
CANDIDATES, QUERIES = 8192, 1024
_RESULT = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


class SortedLists:
    """One block of candidates with its per-dimension lists."""

    def __init__(self, ids: np.ndarray, matrix: np.ndarray):
        by_id = np.argsort(ids, kind="stable")
        self.ids, self.matrix = ids[by_id], matrix[by_id]
        self.order = np.argsort(self.matrix, axis=0, kind="stable").T  # ascending, a row for each dimension
        self.values = np.sort(self.matrix, axis=0).T

    def top(self, query: np.ndarray, k: int, own_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best candidates but ``own_id``; ties go to the smaller id."""
        n, used = len(self.ids), np.flatnonzero(query)
        weights, falling = query[used], query[used] > 0
        seen = np.zeros(n, bool)
        if own_id is not None:
            seen[self.ids == own_id] = True
        best_at, best = np.zeros(0, np.int64), np.zeros(0)
        depth, step = 0, max(4 * k, n // 64)
        while depth < n:
            until = min(n, depth + step) if len(used) else n
            if len(used):
                new = np.zeros(n, bool)
                new[self.order[used[falling], n - until:n - depth]] = True
                new[self.order[used[~falling], depth:until]] = True
                new = np.flatnonzero(new & ~seen)
            else:
                new = np.flatnonzero(~seen)
            seen[new] = True
            best_at, best = np.append(best_at, new), np.append(best, self.matrix[new] @ query)
            kept = np.lexsort((best_at, -best))[:k]
            best_at, best = best_at[kept], best[kept]
            if until < n:
                last = np.where(falling, self.values[used, n - until], self.values[used, until - 1])
                if len(best) == k and last @ weights < best[-1]:
                    break
            depth, step = until, step * 2
        return self.ids[best_at], best


class _Search:
    def __init__(self, k: int):
        self.k = k

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lists = SortedLists(*unpack(row["ids"], row["matrix"]))
                found = [(q, *lists.top(vector, self.k, q))
                         for q, vector in zip(*unpack(row["query_ids"], row["queries"]))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat([q for q, _, _ in found], [len(i) for _, i, _ in found]).astype(np.int64)),
                     pa.array(np.concatenate([i for _, i, _ in found])),
                     pa.array(np.concatenate([s for _, _, s in found]).astype(np.int64))], schema=_RESULT)


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` largest inner products over all other vectors.

    Both tables have ``id, vector`` with whole-number components as doubles, all of one length; sums stay exact
    below 2**53. A query's own id is no candidate; ties go to the smaller id. Empty tables give an empty result.
    """
    start(vectors.sparkSession)
    n_blocks = block_count(vectors.count(), CANDIDATES)
    candidates = blocks(vectors, n_blocks)
    asked = blocks(queries, block_count(queries.count(), QUERIES))
    # Each block of queries visits each block of candidates; rows are never paired in Spark.
    visits = asked.select(F.col("ids").alias("query_ids"), F.col("matrix").alias("queries"),
                          F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block"))
    found = candidates.join(visits, "block").select("ids", "matrix", "query_ids", "queries").mapInArrow(
        _Search(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def search_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest scores for every hundredth vector, over vectors in steps of 1/1024."""
    table = read_table(spark, data_dir, "embeddings")
    vector = F.col("embedding")
    scaled = stash(table.where(usable(vector) & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").alias("id"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * 1024).cast("double")).alias("vector")), "scaled")
    return top_inner_products(scaled, scaled.where("id % 100 = 0"))
