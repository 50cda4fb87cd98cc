"""Abandoned carts whose products the customer bought after all."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.functions.dedupe import distinct_by
from shopstar.plans.attribution import latest_before
from shopstar.sources.tables import read_table

WINDOW_HOURS = 720


def _mirrored(time) -> F.Column:
    """Times in reverse, so that the first purchase after a cart is the latest one before it."""
    pivot = F.expr("TIMESTAMP_NTZ '2000-01-01 00:00:00'")
    return pivot + (pivot - time)


def cart_recovery(spark: SparkSession, data_dir: str, window_hours: int = WINDOW_HOURS) -> DataFrame:
    """One row per abandoned cart: its products, how many of them were bought within the window, and when first.

    Of all purchases of a product, only a customer's first one after the cart was left can matter. It is found in time
    order, without pairing carts with purchases, so an account with very many of both costs no more than its rows.
    """
    carts = distinct_by(read_table(spark, data_dir, "carts").where("status = 'abandoned'").select(
        "cart_id", "customer_key", F.coalesce("last_activity", "created_at").alias("abandoned_at"),
        F.array_compact(F.array_distinct("items.product_key")).alias("products")), "cart_id")
    customers = distinct_by(read_table(spark, data_dir, "customers").select("customer_id", "customer_key"), "customer_id")
    products = distinct_by(read_table(spark, data_dir, "products").select("product_id", "product_key"), "product_id")
    sales = distinct_by(read_table(spark, data_dir, "transactions").where("NOT coalesce(is_return, false)").select(
        "transaction_id", "customer_id", "created_at"), "transaction_id")
    lines = read_table(spark, data_dir, "transaction_items").select("transaction_id", "product_id").distinct()
    who = F.struct("customer_key", "product_key").alias("who")
    bought = (lines.join(sales, "transaction_id").join(customers, "customer_id").join(products, "product_id")
              .select(who, _mirrored(F.col("created_at")).alias("at"), "created_at"))
    wanted = carts.select("cart_id", "customer_key", "abandoned_at", F.explode("products").alias("product_key")).select(
        "cart_id", "abandoned_at", who, _mirrored(F.col("abandoned_at") + F.expr("INTERVAL '0.000001' SECOND")).alias("at"))
    soon = F.col("found") <= F.col("abandoned_at") + F.expr(f"INTERVAL {int(window_hours)} HOURS")
    found = latest_before(wanted, bought, "who", "created_at").where(soon).groupBy("cart_id").agg(
        F.count(F.lit(1)).alias("recovered"), F.min("found").alias("recovered_at"))
    return carts.join(found, "cart_id", "left").select(
        "cart_id", "customer_key", "abandoned_at", F.coalesce(F.size("products"), F.lit(0)).cast("long").alias("products"),
        F.coalesce("recovered", F.lit(0)).cast("long").alias("recovered_products"), "recovered_at")


CART_RECOVERY_SQL = """
WITH c AS (SELECT DISTINCT ON (cart_id) cart_id, customer_key, coalesce(last_activity, created_at) AS abandoned_at, items
           FROM carts WHERE status = 'abandoned'),
w AS (SELECT DISTINCT cart_id, customer_key, abandoned_at, item.product_key AS product_key
      FROM (SELECT *, unnest(items) AS item FROM c) WHERE item.product_key IS NOT NULL),
b AS (SELECT DISTINCT k.customer_key, p.product_key, t.created_at FROM transactions t JOIN transaction_items USING (transaction_id)
      JOIN (SELECT DISTINCT customer_id, customer_key FROM customers) k ON k.customer_id = t.customer_id
      JOIN (SELECT DISTINCT product_id, product_key FROM products) p USING (product_id) WHERE t.is_return IS NOT TRUE),
r AS (SELECT cart_id, count(DISTINCT w.product_key) AS n, min(b.created_at) AS first FROM w JOIN b ON w.customer_key = b.customer_key
      AND w.product_key = b.product_key AND b.created_at > abandoned_at AND b.created_at <= abandoned_at + INTERVAL 720 HOURS GROUP BY 1),
n AS (SELECT cart_id, count(*) AS n FROM w GROUP BY 1)
SELECT cart_id, customer_key, abandoned_at, coalesce(n.n, 0) AS products, coalesce(r.n, 0) AS recovered_products,
       r.first AS recovered_at
FROM c LEFT JOIN n USING (cart_id) LEFT JOIN r USING (cart_id)
"""
