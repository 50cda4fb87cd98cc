"""Product analytics: sales per product, profit at catalogue cost, price distributions and rankings.

A line is one distinct ``transaction_item_id``; a product one distinct ``product_id``. Sales are aggregated per
product *before* the catalogue join, so the join sees one row per sold product however skewed the lines are
(a few add-on products occur in a large share of all baskets).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.functions.dedupe import distinct_by
from shopstar.functions.stats import (HISTOGRAM_SQL_TEMPLATE, distribution_report, distribution_sql, grouped_box,
                                     histogram)
from shopstar.operators.warehouse import filter_top_groups
from shopstar.session import materialize
from shopstar.sources.tables import read_table

CATALOGUE_COLUMNS = ["product_id", "product_name", "category", "brand", "unit_price", "cost_price"]


def sold_lines(items: DataFrame) -> DataFrame:
    return distinct_by(items.select("transaction_item_id", "product_id", "quantity", "line_total"),
                       "transaction_item_id")


def product_sales_frame(items: DataFrame) -> DataFrame:
    """Per sold product: lines, units (zero and negative quantities kept) and revenue."""
    return (sold_lines(items).where(F.col("product_id").isNotNull())
            .groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("times_sold"),
                 F.sum(F.col("quantity").cast("long")).alias("units_sold"),
                 F.sum("line_total").alias("total_revenue")))


def catalogue(products: DataFrame, columns=CATALOGUE_COLUMNS) -> DataFrame:
    return distinct_by(products.select(*columns), "product_id")


def enrich_products(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Per-product measures with the catalogue's name, category, brand, price and cost.

    Unsold products are absent; products unknown to the catalogue stay, with null attributes. Sales are
    aggregated before this join, so it sees one row per product.
    """
    return sales.join(catalogue(products), "product_id", "left")


def product_profit_frame(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sales measures with catalogue attributes, cost, profit and margin at today's catalogue cost."""
    joined = enrich_products(sales, products)
    total_cost = (F.col("units_sold") * F.col("cost_price")).alias("total_cost")
    profit = F.col("total_revenue") - F.col("total_cost")
    with_cost = joined.select("*", total_cost)
    return with_cost.select(
        "product_id", "product_name", "category", "brand", "unit_price", "cost_price",
        "times_sold", "units_sold", "total_revenue", "total_cost", profit.alias("total_profit"),
        F.when(F.col("total_revenue") != 0, profit.cast("double") / F.col("total_revenue").cast("double"))
        .alias("profit_margin"),
    )


def _ranked_totals(profit: DataFrame, key: str, k: int) -> DataFrame:
    totals = (profit.where(F.col(key).isNotNull()).groupBy(key)
              .agg(F.sum("times_sold").alias("times_sold"), F.sum("units_sold").alias("units_sold"),
                   F.sum("total_revenue").alias("total_revenue")))
    return totals.orderBy(F.desc("total_revenue"), F.asc(key)).limit(k)


def _ranked_counts(products: DataFrame, key: str, k: int) -> DataFrame:
    distinct_products = distinct_by(products.select("product_id", key), "product_id")
    counts = distinct_products.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("products"))
    return counts.orderBy(F.desc("products"), F.asc(key)).limit(k)


# ---------------------------------------------------------------------------------------------------------------
# Queries over a data folder


def product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_sales_frame(read_table(spark, data_dir, "transaction_items"))


def product_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_profit_frame(product_sales(spark, data_dir), read_table(spark, data_dir, "products"))


def margin_distribution(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """30-bin histogram of profit margin over every sold product."""
    margins = product_profit(spark, data_dir).select("profit_margin").where(
        F.col("profit_margin").isNotNull() & ~F.isnan("profit_margin"))
    margins = materialize(margins)
    ends = margins.agg(F.min("profit_margin").alias("low"), F.max("profit_margin").alias("high")).first()
    return histogram(margins, "profit_margin", bins, ends["low"], ends["high"], count_name="products")


def price_distribution(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Summary, whiskers and a 30-bin histogram of catalogue unit prices (one value per product)."""
    prices = distinct_by(read_table(spark, data_dir, "products").select("product_id", "unit_price"), "product_id")
    return distribution_report(prices, "unit_price", bins)


def price_by_top_categories(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Unit price box figures for each of the k categories with the most products."""
    products = distinct_by(read_table(spark, data_dir, "products").select("product_id", "category", "unit_price"),
                           "product_id")
    chosen = filter_top_groups(products, "category", k).select(
        "category", F.col("unit_price").cast("double").alias("price"))
    box = grouped_box(chosen, "category", "price")
    extremes = chosen.groupBy("category").agg(F.min("price").alias("min"), F.max("price").alias("max"))
    return box.join(extremes, "category").select(
        "category", F.col("count").alias("products"), "min", "q1", "median", "q3", "max",
        "whisker_low", "whisker_high", "outliers")


def top_categories_by_count(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return _ranked_counts(read_table(spark, data_dir, "products"), "category", k)


def top_brands_by_count(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return _ranked_counts(read_table(spark, data_dir, "products"), "brand", k)


def top_products_by_revenue(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return (product_profit(spark, data_dir)
            .orderBy(F.desc("total_revenue"), F.asc("product_id")).limit(k)
            .select("product_id", "product_name", "category", "brand", "times_sold", "units_sold", "total_revenue"))


def top_categories_by_revenue(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return _ranked_totals(product_profit(spark, data_dir), "category", k)


def top_brands_by_revenue(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return _ranked_totals(product_profit(spark, data_dir), "brand", k)


def top_products_by_margin(spark: SparkSession, data_dir: str, min_sales: int = 5, k: int = 10) -> DataFrame:
    return (product_profit(spark, data_dir).where(F.col("times_sold") >= min_sales)
            .orderBy(F.desc_nulls_last("profit_margin"), F.asc("product_id")).limit(k)
            .select("product_id", "product_name", "times_sold", "total_revenue", "total_profit", "profit_margin"))


# ---------------------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) over the same tables, registered as views under their names.

_PROFIT_CTE = """
WITH l AS (SELECT DISTINCT transaction_item_id, product_id, quantity, line_total FROM transaction_items),
s AS (SELECT product_id, count(*) AS times_sold, CAST(sum(quantity) AS BIGINT) AS units_sold,
             CAST(sum(line_total) AS DECIMAL(22,2)) AS total_revenue
      FROM l WHERE product_id IS NOT NULL GROUP BY product_id),
p AS (SELECT DISTINCT product_id, product_name, category, brand, unit_price, cost_price FROM products),
pr AS (
  SELECT s.product_id, p.product_name, p.category, p.brand, p.unit_price, p.cost_price, s.times_sold, s.units_sold,
         s.total_revenue, CAST(s.units_sold * p.cost_price AS DECIMAL(31,2)) AS total_cost,
         CAST(s.total_revenue - s.units_sold * p.cost_price AS DECIMAL(32,2)) AS total_profit,
         CASE WHEN s.total_revenue <> 0 THEN CAST(s.total_revenue - s.units_sold * p.cost_price AS DOUBLE)
                                             / CAST(s.total_revenue AS DOUBLE) END AS profit_margin
  FROM s LEFT JOIN p USING (product_id))
"""

PRODUCT_SALES_SQL = _PROFIT_CTE + "SELECT product_id, times_sold, units_sold, total_revenue FROM s"

PRODUCT_PROFIT_SQL = _PROFIT_CTE + "SELECT * FROM pr"

TOP_PRODUCTS_BY_REVENUE_SQL = _PROFIT_CTE + """
SELECT product_id, product_name, category, brand, times_sold, units_sold, total_revenue
FROM pr ORDER BY total_revenue DESC, product_id LIMIT 10
"""

TOP_CATEGORIES_BY_REVENUE_SQL = _PROFIT_CTE + """
SELECT category, CAST(sum(times_sold) AS BIGINT) AS times_sold, CAST(sum(units_sold) AS BIGINT) AS units_sold,
       CAST(sum(total_revenue) AS DECIMAL(32,2)) AS total_revenue
FROM pr WHERE category IS NOT NULL GROUP BY category ORDER BY total_revenue DESC, category LIMIT 10
"""

TOP_BRANDS_BY_REVENUE_SQL = _PROFIT_CTE + """
SELECT brand, CAST(sum(times_sold) AS BIGINT) AS times_sold, CAST(sum(units_sold) AS BIGINT) AS units_sold,
       CAST(sum(total_revenue) AS DECIMAL(32,2)) AS total_revenue
FROM pr WHERE brand IS NOT NULL GROUP BY brand ORDER BY total_revenue DESC, brand LIMIT 10
"""

TOP_PRODUCTS_BY_MARGIN_SQL = _PROFIT_CTE + """
SELECT product_id, product_name, times_sold, total_revenue, total_profit, profit_margin
FROM pr WHERE times_sold >= 5 ORDER BY profit_margin DESC NULLS LAST, product_id LIMIT 10
"""

TOP_CATEGORIES_BY_COUNT_SQL = """
SELECT category, count(DISTINCT product_id) AS products FROM products WHERE category IS NOT NULL
GROUP BY category ORDER BY products DESC, category LIMIT 10
"""

TOP_BRANDS_BY_COUNT_SQL = """
SELECT brand, count(DISTINCT product_id) AS products FROM products WHERE brand IS NOT NULL
GROUP BY brand ORDER BY products DESC, brand LIMIT 10
"""

MARGIN_DISTRIBUTION_SQL = HISTOGRAM_SQL_TEMPLATE.format(
    ctes=_PROFIT_CTE.strip()[len("WITH "):] + ",",
    values="SELECT profit_margin AS x FROM pr WHERE profit_margin IS NOT NULL AND NOT isnan(profit_margin)",
    bins=30, count_name="products")

PRICE_DISTRIBUTION_SQL = distribution_sql(
    "SELECT CAST(unit_price AS DOUBLE) AS x FROM (SELECT DISTINCT product_id, unit_price FROM products) "
    "WHERE unit_price IS NOT NULL", 30)

PRICE_BY_TOP_CATEGORIES_SQL = """
WITH p AS (SELECT DISTINCT product_id, category, CAST(unit_price AS DOUBLE) AS x FROM products),
top AS (SELECT category FROM p WHERE category IS NOT NULL GROUP BY category ORDER BY count(*) DESC, category LIMIT 5),
v AS (SELECT category, x FROM p WHERE category IN (SELECT category FROM top) AND x IS NOT NULL),
q AS (SELECT category, count(x) AS products, min(x) AS mn, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2,
             quantile_cont(x, 0.75) AS q3, max(x) AS mx FROM v GROUP BY category)
SELECT q.category, q.products, q.mn AS "min", q.q1, q.q2 AS median, q.q3, q.mx AS "max",
       min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
       max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
       count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS outliers
FROM v JOIN q USING (category) GROUP BY q.category, q.products, q.mn, q.q1, q.q2, q.q3, q.mx
"""
