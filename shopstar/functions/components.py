"""Connected components by alternating stars.

Links point from a greater node to a smaller one. A large star moves each node's links from a smaller neighbour to that
one's own smallest neighbour; a small star moves all of a node's smaller neighbours below the smallest of them. Both keep
components whole and halve long paths, so a chain of n nodes is done after about log n rounds. The number of links never
grows, and each step is a grouped minimum and a join, so no component or node is gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar.session import materialize


def _least(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("below").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    onward = _least(links).withColumnsRenamed({"node": "below"})
    return links.join(onward, "below", "left").select("node", F.coalesce("least", "below").alias("below")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    least = _least(links)
    moved = links.join(least, "node").where("below > least").select(F.col("below").alias("node"), F.col("least").alias("below"))
    return moved.unionByName(least.withColumnRenamed("least", "below")).distinct()


def _is_done(links: DataFrame) -> bool:
    """Whether every node has one link, to a node without links."""
    ends = links.select("node", F.lit(1).alias("out")).unionAll(links.select("below", F.lit(0)))
    met = ends.groupBy("node").agg(F.sum("out").alias("out"), F.min("out").alias("least"))
    return met.where("out > 1 OR (out = 1 AND least = 0)").isEmpty()


def components(links: DataFrame, on_round=None) -> DataFrame:
    """``node, root`` of every node of ``links`` (two columns of one orderable type), where ``root`` is the smallest node
    connected to it. Links with a null end count for nothing; a node linked to itself only is its own root.

    ``on_round`` is called after each round with its number, for progress reports.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    pairs = materialize(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("below"))
                        .where(a.isNotNull() & b.isNotNull()).distinct())
    nodes, rounds = pairs.select("node").union(pairs.select("below")).distinct(), 0
    current = pairs.where("node != below")
    while not _is_done(current):
        current = materialize(_small_star(materialize(_large_star(current))))
        rounds += 1
        if on_round:
            on_round(rounds)
    return nodes.join(current, "node", "left").select("node", F.coalesce("below", "node").alias("root"))
