"""How demand responds to prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.functions.dedupe import distinct_by
from shopstar.sources.tables import read_table


def price_elasticity_frame(lines: DataFrame, least_months: int = 6) -> DataFrame:
    """Per product: months with sales, units, and the slope of log units on log average price over its months.

    Lines without a product or with no positive quantity don't count, nor do months whose average price, in cents, is
    not positive. The slope is null with fewer than ``least_months`` months or a single price, and 0 if units never
    change. Months are sums, and the regression is an aggregate of mergeable sums too, so a product with many lines is
    combined before each of the two shuffles.
    """
    months = lines.where("product_id IS NOT NULL AND quantity > 0").groupBy(
        "product_id", F.trunc("created_at", "month").alias("month")).agg(
        F.sum("quantity").alias("units"), F.sum("line_total").alias("paid"))
    months = months.withColumn("price", F.round(F.col("paid") / F.col("units"), 2)).where("price > 0")
    slope = F.regr_slope(F.ln(F.col("units").cast("double")), F.ln(F.col("price").cast("double")))
    known = (F.count(F.lit(1)) >= least_months) & (F.min("price") < F.max("price"))
    return months.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("months"), F.sum("units").alias("total"),
        F.when(known, F.when(F.min("units") == F.max("units"), 0.0).otherwise(slope)).alias("elasticity")
    ).withColumnRenamed("total", "units")


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table(spark, data_dir, "transaction_items").select("transaction_item_id", "product_id", "quantity", "line_total",
                                                                    "created_at")
    return price_elasticity_frame(distinct_by(lines, "transaction_item_id"))


PRICE_ELASTICITY_SQL = """
WITH i AS (SELECT DISTINCT transaction_item_id, product_id, quantity, line_total, created_at FROM transaction_items
           WHERE product_id IS NOT NULL AND quantity > 0),
m AS (SELECT product_id, date_trunc('month', created_at) AS month, sum(quantity) AS units,
             floor(sum(line_total) * 100 * 2 / sum(quantity) / 2 + 0.5 + 1e-9) / 100 AS price FROM i GROUP BY 1, 2)
SELECT product_id, count(*) AS months, CAST(sum(units) AS BIGINT) AS units,
       CASE WHEN count(*) < 6 OR min(price) = max(price) THEN NULL WHEN min(units) = max(units) THEN 0.0
            ELSE regr_slope(ln(units), ln(price)) END AS elasticity
FROM m WHERE price > 0 GROUP BY product_id
"""
