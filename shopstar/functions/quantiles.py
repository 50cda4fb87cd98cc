"""Exact quantiles by distributed selection, and the moments that go with them.

Values are counted first, so a value costs one row however often it occurs. The counted values are range-partitioned by
value; partition totals say how many values lie before each partition, and running counts within a partition then find
the neighbours of every wanted rank. Nothing depends on how many different values there are: no task or buffer holds
more than its own range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstar.session import materialize

QUARTILES = (0.25, 0.5, 0.75)


def count_values(values: DataFrame, group: str, col: str) -> DataFrame:
    """``group, x, n, part``: each different non-null value of the double column ``col`` and how often it occurs.

    Rows are written once, in ranges of group and value; ``part`` numbers the ranges in order.
    """
    counted = (values.where(F.col(col).isNotNull()).groupBy(F.col(group).alias("group"), F.col(col).alias("x"))
               .agg(F.count(F.lit(1)).alias("n")))
    return materialize(counted.repartitionByRange("group", "x").withColumn("part", F.spark_partition_id()))


def count_columns(values: DataFrame, cols: Sequence[str]) -> DataFrame:
    """:func:`count_values` for several double columns of one table in one scan; groups are the columns' names."""
    pairs = ", ".join(f"'{c}', `{c}`" for c in cols)
    return count_values(values.select(F.expr(f"stack({len(cols)}, {pairs}) AS (name, value)")), "name", "value")


def summaries(counted: DataFrame, shares: Sequence[float] = QUARTILES) -> DataFrame:
    """``group, count, mean, std, min, max, quantiles`` of counted values.

    ``std`` is the sample standard deviation, null for one value. Quantiles interpolate linearly between the two values
    around their rank. Groups without values have no row.
    """
    totals = counted.groupBy("group").agg(
        F.sum("n").alias("count"), (F.sum(F.col("n") * F.col("x")) / F.sum("n")).alias("mean"),
        F.min("x").alias("min"), F.max("x").alias("max"))
    earlier = Window.partitionBy("group").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counted.groupBy("group", "part").agg(F.sum("n").alias("held")).select(
        "group", "part", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before"))
    running = Window.partitionBy("group", "part").orderBy("x")
    ranked = counted.join(before, ["group", "part"]).join(totals, "group").withColumn(
        "until", F.col("before") + F.sum("n").over(running))

    def at_rank(rank):
        return F.max(F.when((F.col("until") - F.col("n") <= rank) & (rank < F.col("until")), F.col("x")))

    place = [(F.col("count") - 1) * F.lit(float(share)) for share in shares]
    found = ranked.groupBy("group", "count", "mean", "min", "max").agg(
        F.sum(F.col("n") * F.pow(F.col("x") - F.col("mean"), 2)).alias("squares"),
        *[at_rank(F.floor(p)).alias(f"low{i}") for i, p in enumerate(place)],
        *[at_rank(F.ceil(p)).alias(f"high{i}") for i, p in enumerate(place)])
    between = [F.when(F.floor(p) == F.ceil(p), F.col(f"low{i}"))
               .otherwise((F.ceil(p) - p) * F.col(f"low{i}") + (p - F.floor(p)) * F.col(f"high{i}"))
               for i, p in enumerate(place)]
    std = F.when(F.col("count") > 1, F.sqrt(F.col("squares") / (F.col("count") - 1)))
    return found.select("group", "count", "mean", std.alias("std"), "min", "max", F.array(*between).alias("quantiles"))


def quantiles(values: DataFrame, col: str, shares: Sequence[float]) -> list[float] | None:
    """Exact quantiles of one double column, or None if it has no values."""
    row = summaries(count_columns(values, [col]), shares).first()
    return row["quantiles"] if row else None
