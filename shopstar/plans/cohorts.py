"""Sales seen over time and over every combination of dimensions: cohorts of new buyers, and a cube for dashboards."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstar.functions.dedupe import distinct_by
from shopstar.plans.customers import purchases
from shopstar.session import materialize
from shopstar.sources.tables import read_table

DIMENSIONS = ["month", "country", "category", "channel"]


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each month's new buyers, how many buy again in each later month, and for how much.

    Purchases are first summed per buyer and month, so what follows has a row for each month a buyer was active.
    """
    months = purchases(read_table(spark, data_dir, "transactions")).groupBy(
        "customer_id", F.trunc("created_at", "month").alias("month")).agg(F.sum("total_amount").alias("sales"))
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    since = F.months_between("month", "cohort").cast("int")
    active = months.withColumn("cohort", cohort).groupBy("cohort", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active"), F.sum("sales").cast("decimal(22,2)").alias("sales"))
    buyers = F.max(F.when(F.col("months_since") == 0, F.col("active"))).over(Window.partitionBy("cohort"))
    return active.withColumn("buyers", buyers).select(
        F.date_format("cohort", "yyyy-MM").alias("cohort_month"), "months_since", "buyers", "active",
        (F.col("active") / F.col("buyers")).alias("retention"), "sales")


def _cube(rows: DataFrame, sets: list[tuple[str, ...]]) -> DataFrame:
    """Sums of ``rows`` for each set of dimensions; a row is one transaction, or one transaction's part in a category."""
    dimensions = [c for c in DIMENSIONS if c in rows.columns]
    per_buyer = rows.groupingSets([[F.col(c) for c in (*s, "customer_id")] for s in sets], *dimensions, "customer_id").agg(
        F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in dimensions]).alias("grouped_by"),
        F.count(F.lit(1)).alias("transactions"), F.sum("units").alias("units"), F.sum("sales").alias("sales"))
    return per_buyer.groupBy("grouped_by", *dimensions).agg(
        F.sum("transactions").alias("transactions"), F.count("customer_id").alias("buyers"), F.sum("units").alias("units"),
        F.sum("sales").cast("decimal(22,2)").alias("sales"))


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions, buyers, units and sales by month, country, category and channel, with every subtotal.

    Only the category differs within a transaction. So lines are summed per transaction, and per transaction and category,
    before any subtotal is taken, and counting transactions needs no distinct count. Buyers are told apart by keeping
    them as one more dimension for the first of two sums.
    """
    lines = distinct_by(read_table(spark, data_dir, "transaction_items").select(
        "transaction_item_id", "transaction_id", "product_id", "quantity", "line_total"), "transaction_item_id")
    sales = distinct_by(read_table(spark, data_dir, "transactions").select(
        "transaction_id", "customer_id", "location_id", "channel", "created_at"), "transaction_id")
    products = distinct_by(read_table(spark, data_dir, "products").select("product_id", "category"), "product_id")
    places = distinct_by(read_table(spark, data_dir, "locations").select("location_id", "country"), "location_id")
    parts = materialize(
        lines.join(products, "product_id", "left").groupBy("transaction_id", "category")
        .agg(F.sum("quantity").alias("units"), F.sum("line_total").alias("sales"))
        .join(sales, "transaction_id").join(places, "location_id", "left")
        .select("transaction_id", "customer_id", F.date_format("created_at", "yyyy-MM").alias("month"), "country", "category",
                "channel", "units", "sales"))
    whole = parts.groupBy("transaction_id", "customer_id", "month", "country", "channel").agg(
        F.sum("units").alias("units"), F.sum("sales").alias("sales"))
    sets = [s for n in range(5) for s in combinations(DIMENSIONS, n)]
    cubes = _cube(parts, [s for s in sets if "category" in s]).unionByName(
        _cube(whole, [s for s in sets if "category" not in s]), allowMissingColumns=True)
    return cubes.select("grouped_by", *DIMENSIONS, "transactions", "buyers", "units", "sales")


COHORT_RETENTION_SQL = """
WITH t AS (SELECT DISTINCT transaction_id, customer_id, total_amount, date_trunc('month', created_at) AS month
           FROM transactions WHERE customer_id IS NOT NULL),
c AS (SELECT customer_id, min(month) AS cohort FROM t GROUP BY 1),
b AS (SELECT cohort, count(*) AS buyers FROM c GROUP BY 1)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since, buyers,
       count(DISTINCT customer_id) AS active, count(DISTINCT customer_id) / buyers AS retention, sum(total_amount) AS sales
FROM t JOIN c USING (customer_id) JOIN b USING (cohort) GROUP BY cohort, month, buyers
"""

SALES_CUBE_SQL = """
WITH i AS (SELECT DISTINCT transaction_item_id, transaction_id, product_id, quantity, line_total FROM transaction_items),
t AS (SELECT DISTINCT transaction_id, customer_id, location_id, channel, strftime(created_at, '%Y-%m') AS month FROM transactions),
p AS (SELECT DISTINCT product_id, category FROM products), l AS (SELECT DISTINCT location_id, country FROM locations),
x AS (SELECT * FROM i JOIN t USING (transaction_id) LEFT JOIN p USING (product_id) LEFT JOIN l USING (location_id))
SELECT concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping(country) = 0 THEN 'country' END,
                 CASE WHEN grouping(category) = 0 THEN 'category' END, CASE WHEN grouping(channel) = 0 THEN 'channel' END)
       AS grouped_by, month, country, category, channel, count(DISTINCT transaction_id) AS transactions,
       count(DISTINCT customer_id) AS buyers, CAST(sum(quantity) AS BIGINT) AS units, sum(line_total) AS sales
FROM x GROUP BY CUBE (month, country, category, channel)
"""
