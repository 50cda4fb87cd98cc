"""Market-basket analysis: products bought together, with support, confidence and lift.

A basket is the set of distinct products of one transaction. A pair can only reach the minimum support if both
of its products do, so baskets are first cut down to the frequent products (at most ``average basket size /
min_support`` of them), and only those are paired. Pairs are formed by a self-join on the transaction id, so the
add-on products that occur in very many baskets spread over all transactions instead of forming a hot key; a very
large basket is split across tasks by AQE's skew handling, and its pairs are bounded by the number of frequent
products, not by its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.sources.tables import read_table

MIN_SUPPORT = 0.001


def basket_items(items: DataFrame) -> DataFrame:
    """Distinct (transaction, product) pairs of the lines with both keys present."""
    return (items.select("transaction_id", "product_id")
            .where(F.col("transaction_id").isNotNull() & F.col("product_id").isNotNull())
            .distinct())


def pair_affinity(items: DataFrame, min_support: float = MIN_SUPPORT) -> DataFrame:
    n_baskets = items.where(F.col("transaction_id").isNotNull()).select("transaction_id").distinct().count()
    threshold = min_support * n_baskets
    pairs_in = basket_items(items)
    item_counts = pairs_in.groupBy("product_id").agg(F.count(F.lit(1)).alias("baskets"))
    frequent = item_counts.where(F.col("baskets") >= F.lit(threshold))
    kept = pairs_in.join(frequent.select("product_id"), "product_id", "left_semi")
    a, b = kept.alias("a"), kept.alias("b")
    together = (a.join(b, (F.col("a.transaction_id") == F.col("b.transaction_id"))
                       & (F.col("a.product_id") < F.col("b.product_id")))
                .groupBy(F.col("a.product_id").alias("product_a"), F.col("b.product_id").alias("product_b"))
                .agg(F.count(F.lit(1)).alias("transactions"))
                .where(F.col("transactions") >= F.lit(threshold)))
    fa = frequent.select(F.col("product_id").alias("product_a"), F.col("baskets").alias("_na"))
    fb = frequent.select(F.col("product_id").alias("product_b"), F.col("baskets").alias("_nb"))
    n = float(n_baskets)
    t = F.col("transactions").cast("double")
    return (together.join(fa, "product_a").join(fb, "product_b").select(
        "product_a", "product_b", "transactions", (t / F.lit(n)).alias("support"),
        (t / F.col("_na")).alias("confidence_ab"), (t / F.col("_nb")).alias("confidence_ba"),
        (t * F.lit(n) / (F.col("_na").cast("double") * F.col("_nb"))).alias("lift")))


def product_pair_affinity(spark: SparkSession, data_dir: str, min_support: float = MIN_SUPPORT) -> DataFrame:
    return pair_affinity(read_table(spark, data_dir, "transaction_items"), min_support)


# ---------------------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) over the same tables, registered as views under their names.

PRODUCT_PAIR_AFFINITY_SQL = """
WITH n AS (SELECT count(DISTINCT transaction_id) AS n FROM transaction_items WHERE transaction_id IS NOT NULL),
bi AS (SELECT DISTINCT transaction_id, product_id FROM transaction_items
       WHERE transaction_id IS NOT NULL AND product_id IS NOT NULL),
ic AS (SELECT product_id, count(*) AS baskets FROM bi GROUP BY product_id),
p AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS transactions
      FROM bi a JOIN bi b ON a.transaction_id = b.transaction_id AND a.product_id < b.product_id
      GROUP BY 1, 2)
SELECT p.product_a, p.product_b, p.transactions, p.transactions / n.n AS support,
       p.transactions / ia.baskets AS confidence_ab, p.transactions / ib.baskets AS confidence_ba,
       CAST(p.transactions AS DOUBLE) * n.n / (CAST(ia.baskets AS DOUBLE) * ib.baskets) AS lift
FROM p, n, ic ia, ic ib
WHERE ia.product_id = p.product_a AND ib.product_id = p.product_b AND p.transactions >= 0.001 * n.n
"""
