"""Approximate nearest neighbours by greedy search on a graph that NN-descent builds.

Vectors gather in cells around pivots, each vector in the two cells that suit it best. The pivots are the nodes of
a neighbour graph, which improves by joining neighbours with their neighbours until hardly an edge changes. A query
starts in its own cells, scores their vectors, and moves on along the graph to the most promising cells, until
further cells bring nothing new.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstar.llm.common import start, stash
from shopstar.llm.vectors import usable
from shopstar.sources.tables import read_table

#: Rows for each pivot, and the most pivots (a sample of so many vectors is broadcast: 2 MB at 64 dimensions).
CELL_ROWS, MAX_PIVOTS = 128, 4096
#: Vectors of a cell, and queries that open it, that meet in one task; larger cells are split.
TOGETHER = 4096
#: Neighbours of a node, and the share of changed edges below which the graph is taken as settled.
DEGREE, SETTLED = 12, 0.01
#: Cells a query opens in one step, and the steps without a new result after which it stops.
STRIDE, PATIENCE = 24, 1


class _Assign:
    """Arrow map: the cells whose pivots have the largest inner products with each vector."""

    def __init__(self, pivots: np.ndarray, copies: int = 2):
        self.pivots, self.copies = pivots, min(copies, len(pivots))

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            matrix = np.array(batch.column("vector").flatten().to_numpy()).reshape(batch.num_rows, -1)
            scores = matrix @ self.pivots.T
            cells = np.argpartition(-scores, self.copies - 1, axis=1)[:, :self.copies]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([row.tobytes() for row in matrix], pa.binary()),
                 pa.array(cells.astype(np.int32).tolist(), pa.list_(pa.int32()))], names=["id", "vector", "cells"])


def _dot(a: str, b: str) -> F.Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def neighbour_graph(nodes: DataFrame, degree: int = DEGREE) -> DataFrame:
    """``node, near, score``: the ``degree`` nearest nodes of each node, by NN-descent over Spark joins.

    ``nodes`` has ``node`` (gapless from 0) and ``vector``. Starting from arbitrary neighbours, each round proposes
    to every node the neighbours of its neighbours, in both directions of an edge, and keeps the best.
    """
    count = nodes.count()
    best = Window.partitionBy("node").orderBy(F.desc("score"), "near")

    def scored(pairs: DataFrame) -> DataFrame:
        other = nodes.select(F.col("node").alias("near"), F.col("vector").alias("near_vector"))
        return (pairs.where("node <> near").distinct().join(nodes, "node").join(other, "near")
                .select("node", "near", _dot("vector", "near_vector").alias("score"))
                .withColumn("place", F.row_number().over(best)).where(F.col("place") <= degree).drop("place"))

    steps = F.sequence(F.lit(1), F.lit(max(1, min(degree, count - 1))))
    edges = stash(scored(nodes.select("node", F.explode(steps).alias("step")).select(
        "node", F.pmod(F.col("node") + F.col("step") * F.col("step"), F.lit(count)).cast("int").alias("near"))), "graph")
    while True:
        # A node near to very many would multiply the rows: of the edges that lead to a node, its best ones are followed.
        back = edges.select(F.col("near").alias("node"), F.col("node").alias("near"), "score").withColumn(
            "place", F.row_number().over(best)).where(F.col("place") <= degree)
        both = edges.select("node", "near").union(back.select("node", "near")).distinct()
        further = both.alias("a").join(both.alias("b"), F.col("a.near") == F.col("b.node")).select("a.node", "b.near")
        better = stash(scored(further.union(both)), "graph")
        changed = better.join(edges, ["node", "near"], "left_anti").count()
        edges = better
        if changed <= SETTLED * count * degree:
            return edges


_VISIT = "query_id long, hits binary, hit_scores binary, near binary, near_scores binary"
_STATE = ("query_id long, vector binary, opened binary, pool binary, pool_scores binary, hits binary, "
          "hit_scores binary, idle int, next array<int>")


def _floats(column) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64)


def _split_cells(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``cell, part, id, vector`` of all members, and the number of ``parts`` of each cell."""
    placed = members.select(F.explode("cells").alias("cell"), "id", "vector")
    parts = stash(placed.groupBy("cell").agg(F.ceil(F.count("*") / TOGETHER).cast("int").alias("parts")), "cells")
    part = F.pmod(F.xxhash64(F.monotonically_increasing_id()), "parts").cast("int")
    return placed.join(F.broadcast(parts), "cell").select("cell", part.alias("part"), "id", "vector"), parts


def _meet(cells: DataFrame, parts: DataFrame, asks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both sides with a ``block`` and ``part``: each query meets every part of the cells it opens once.

    The broadcast tables have a row for each cell, so at most ``MAX_PIVOTS``.
    """
    blocks = F.broadcast(asks.groupBy("cell").agg(F.ceil(F.count("*") / TOGETHER).cast("int").alias("blocks")))
    every = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    return (cells.join(blocks, "cell").withColumn("block", every(F.col("blocks"))).drop("blocks"),
            asks.join(blocks, "cell").join(F.broadcast(parts), "cell", "left")
            .withColumn("block", F.pmod(F.xxhash64("query_id"), "blocks").cast("int"))
            .withColumn("part", every(F.coalesce("parts", F.lit(1)))).drop("blocks", "parts"))


class _Visit:
    """Scores vectors of one cell and the pivots next to it for queries that open the cell."""

    def __init__(self, k: int):
        self.k = k

    def __call__(self, cell: pa.Table, asks: pa.Table) -> pa.Table:
        if not cell.num_rows or not asks.num_rows:
            return pa.table({n: pa.array([], pa.int64() if n == "query_id" else pa.binary())
                             for n in ("query_id", "hits", "hit_scores", "near", "near_scores")})
        cell = cell.select(["is_pivot", "id", "vector"]).group_by(["is_pivot", "id", "vector"]).aggregate([])
        queries = asks.column("query_id").to_numpy()
        vectors = _floats(asks.column("vector")).reshape(len(queries), -1)
        kinds, ids = cell.column("is_pivot").to_numpy(), cell.column("id").to_numpy()
        matrix = _floats(cell.column("vector")).reshape(len(ids), -1)
        scores = vectors @ matrix.T
        scores[queries[:, None] == np.where(kinds, -1, ids)[None, :]] = -np.inf
        rows = {"query_id": queries, "hits": [], "hit_scores": [], "near": [], "near_scores": []}
        members, pivots = np.flatnonzero(~kinds), np.flatnonzero(kinds)
        # A matrix product can round equal vectors differently, so whoever is close to the cut is scored row by row.
        slack = 1e-12 * np.linalg.norm(vectors, axis=1) * np.linalg.norm(matrix, axis=1).max()
        for query, line, margin in zip(vectors, scores, slack):
            top = members[np.isfinite(line[members])]
            if len(top) > self.k:
                top = top[line[top] >= np.partition(line[top], -self.k)[-self.k] - margin]
            hits, hit_scores = _merge(ids[top], (matrix[top] * query).sum(axis=1), self.k)
            for name, values in (("hits", hits), ("hit_scores", hit_scores), ("near", ids[pivots]),
                                 ("near_scores", line[pivots])):
                rows[name].append(values.tobytes())
        return pa.table(rows)


def _merge(ids: np.ndarray, scores: np.ndarray, k: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ids, best score first, ties by id."""
    ids, at = np.unique(ids, return_index=True)
    order = np.lexsort((ids, -scores[at]))[:k]
    return ids[order], scores[at][order]


class _Advance:
    """Merges what a query found in this step and picks the cells it opens next."""

    def __init__(self, k: int):
        self.k = k

    def __call__(self, state: pa.Table, found: pa.Table) -> pa.Table:
        row = state.to_pylist()[0]
        longs = lambda name, table=found: np.frombuffer(b"".join(table.column(name).to_pylist()), np.int64)
        old = np.frombuffer(row["hits"], np.int64)
        hits, scores = _merge(np.concatenate([old, longs("hits")]),
                              np.concatenate([np.frombuffer(row["hit_scores"]), _floats(found.column("hit_scores"))]),
                              self.k)
        kept = np.isfinite(scores)
        hits, scores = hits[kept], scores[kept]
        opened = np.union1d(np.frombuffer(row["opened"], np.int64), row["next"]).astype(np.int64)
        pool, pool_scores = _merge(
            np.concatenate([np.frombuffer(row["pool"], np.int64), longs("near")]),
            np.concatenate([np.frombuffer(row["pool_scores"]), _floats(found.column("near_scores"))]))
        closed = ~np.isin(pool, opened)
        pool, pool_scores = pool[closed], pool_scores[closed]
        idle = 0 if len(opened) <= STRIDE or len(np.setdiff1d(hits, old)) else row["idle"] + 1
        step = pool[:STRIDE] if idle < PATIENCE else pool[:0]
        return pa.Table.from_pylist([{
            "query_id": row["query_id"], "vector": row["vector"], "opened": opened.tobytes(), "pool": pool.tobytes(),
            "pool_scores": pool_scores.tobytes(), "hits": hits.tobytes(), "hit_scores": scores.tobytes(),
            "idle": idle, "next": step.tolist()}], _ARROW_STATE)


_ARROW_STATE = pa.schema([("query_id", pa.int64()), *((n, pa.binary()) for n in (
    "vector", "opened", "pool", "pool_scores", "hits", "hit_scores")), ("idle", pa.int32()),
    ("next", pa.list_(pa.int32()))])


def _results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hits = [np.frombuffer(h, np.int64) for h in batch.column("hits").to_pylist()]
        lengths = [len(h) for h in hits]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(batch.column("query_id").to_numpy(), lengths)),
             pa.array(np.concatenate([np.arange(1, n + 1) for n in lengths] or [[]]).astype(np.int32)),
             pa.array(np.concatenate([*hits, np.zeros(0, np.int64)]).astype(np.int64)),
             pa.array(_floats(batch.column("hit_scores")))], names=["query_id", "rank", "vec_id", "score"])


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: about the ``k`` largest inner products of each query, best first.

    Both tables have ``id`` (a long) and ``vector`` (doubles, all of one length); a query's own id is no candidate,
    and ids in ``queries`` are distinct. Scores are exact, in double precision; ties go to the smaller id. Every
    vector is in the index. Empty tables give an empty result.
    """
    spark = vectors.sparkSession
    start(spark)
    wanted = min(MAX_PIVOTS, max(1, vectors.count() // CELL_ROWS))
    # An even sample of bounded size: so many rows with the smallest hashes.
    sample = [r["vector"] for r in vectors.orderBy(F.xxhash64("id"), "id").limit(wanted).collect()]
    result = "query_id long, rank int, vec_id long, score double"
    if not sample:
        return spark.createDataFrame([], result)
    pivots = np.array(sample, np.float64)
    placed = "id long, vector binary, cells array<int>"
    members = stash(vectors.mapInArrow(_Assign(pivots), placed), "members")
    nodes = stash(spark.createDataFrame([(i, row) for i, row in enumerate(sample)], "node int, vector array<double>"),
                  "pivots")
    packed = nodes.mapInArrow(_pack_nodes, "near int, vector binary")
    graph = neighbour_graph(nodes).join(packed, "near")
    split, parts = _split_cells(members)
    cells = stash(split.withColumn("is_pivot", F.lit(False)).unionByName(graph.select(
        F.col("node").alias("cell"), F.lit(0).alias("part"), F.lit(True).alias("is_pivot"),
        F.col("near").cast("long").alias("id"), "vector")), "cells")
    none = F.lit(b"")
    state = stash(queries.mapInArrow(_Assign(pivots), placed).select(
        F.col("id").alias("query_id"), "vector", none.alias("opened"), none.alias("pool"),
        none.alias("pool_scores"), none.alias("hits"), none.alias("hit_scores"), F.lit(0).alias("idle"),
        F.col("cells").alias("next")), "search")
    visit, advance = _Visit(k), _Advance(k)
    finished = None
    while True:
        asks = state.select("query_id", "vector", F.explode("next").alias("cell"))
        opened, asks = _meet(cells, parts, asks)
        found = opened.groupBy("cell", "part", "block").cogroup(asks.groupBy("cell", "part", "block")).applyInArrow(
            lambda cell, asks: visit(cell, asks), _VISIT)
        state = stash(state.groupBy("query_id").cogroup(found.groupBy("query_id"))
                      .applyInArrow(lambda state, found: advance(state, found), _STATE), "search")
        done = state.where(F.size("next") == 0).select("query_id", "hits", "hit_scores")
        finished = done if finished is None else finished.union(done)
        state = state.where(F.size("next") > 0)
        if state.isEmpty():
            return finished.mapInArrow(_results, result)


def _pack_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [np.array(v, np.float64).tobytes() for v in batch.column("vector").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(rows, pa.binary())], names=["near", "vector"])


def search_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest found for every twentieth vector among all others."""
    table = read_table(spark, data_dir, "embeddings")
    vector = F.col("embedding")
    nonzero = F.exists(vector, lambda x: x != 0)
    doubles = stash(table.where(usable(vector) & nonzero & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").alias("id"), vector.cast("array<double>").alias("vector")), "vectors")
    return nearest_neighbours(doubles, doubles.where("id % 20 = 0"))
