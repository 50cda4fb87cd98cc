"""Transaction ledger: pricing lines, rolling lines up into header totals, and reconciling headers with lines.

Money is exact decimal arithmetic throughout; rounding is to cents, half away from zero.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.functions.dedupe import distinct_by
from shopstar.sources.tables import read_table

TAX_RATE = Decimal("0.08")


def line_total(unit_price: Column, quantity: Column, discount: Column) -> Column:
    """Net line amount: price times quantity less the discount; null if any of them is null."""
    return unit_price * quantity - discount


def discount_from_percent(unit_price: Column, percent: Column, quantity: Column) -> Column:
    """A line's discount from a percentage off the unit price, rounded to cents half away from zero."""
    return F.round(unit_price * percent / F.lit(Decimal(100)) * quantity, 2)


def tax_on(amount: Column, rate: Decimal = TAX_RATE) -> Column:
    """Tax on an amount, rounded to cents half away from zero on exact decimals."""
    return F.round(amount * F.lit(rate), 2)


def price_lines_frame(items: DataFrame, tax_rate: Decimal = TAX_RATE) -> DataFrame:
    lines = distinct_by(items.select("transaction_item_id", "unit_price", "quantity", "discount_amount"),
                        "transaction_item_id")
    total = line_total(F.col("unit_price"), F.col("quantity"), F.col("discount_amount"))
    return lines.select("transaction_item_id", total.cast("decimal(12,2)").alias("line_total"),
                        tax_on(total, tax_rate).cast("decimal(12,2)").alias("tax_amount"))


def rollup_frame(items: DataFrame) -> DataFrame:
    """Per transaction id found in the lines: sums of line totals, discounts and taxes, and the line count."""
    lines = distinct_by(items.select("transaction_item_id", "transaction_id", "line_total", "discount_amount",
                                     "tax_amount"), "transaction_item_id")
    return lines.where(F.col("transaction_id").isNotNull()).groupBy("transaction_id").agg(
        F.sum("line_total").alias("total_amount"), F.sum("discount_amount").alias("discount_amount"),
        F.sum("tax_amount").alias("tax_amount"), F.count(F.lit(1)).alias("line_count"))


def price_lines(spark: SparkSession, data_dir: str, tax_rate: Decimal = TAX_RATE) -> DataFrame:
    return price_lines_frame(read_table(spark, data_dir, "transaction_items"), tax_rate)


def rollup_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollup_frame(read_table(spark, data_dir, "transaction_items"))


def header_line_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions whose header totals differ from the sums of their lines (0 for a transaction without lines).

    Both sides are keyed by ``transaction_id`` after their own shuffle, so the join reuses that partitioning.
    """
    headers = distinct_by(read_table(spark, data_dir, "transactions").select(
        "transaction_id", "total_amount", "discount_amount", "tax_amount"), "transaction_id")
    sums = rollup_frame(read_table(spark, data_dir, "transaction_items"))
    zero = F.lit(Decimal("0.00")).cast("decimal(22,2)")
    joined = headers.alias("h").join(sums.alias("s"), "transaction_id", "left").select(
        "transaction_id",
        F.col("h.total_amount").alias("header_total"), F.coalesce("s.total_amount", zero).alias("lines_total"),
        F.col("h.discount_amount").alias("header_discount"),
        F.coalesce("s.discount_amount", zero).alias("lines_discount"),
        F.col("h.tax_amount").alias("header_tax"), F.coalesce("s.tax_amount", zero).alias("lines_tax"),
        F.coalesce("s.line_count", F.lit(0)).cast("long").alias("line_count"))
    differs = (~F.col("header_total").eqNullSafe(F.col("lines_total"))
               | ~F.col("header_discount").eqNullSafe(F.col("lines_discount"))
               | ~F.col("header_tax").eqNullSafe(F.col("lines_tax")))
    return joined.where(differs)


# ---------------------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) over the same tables, registered as views under their names.

PRICE_LINES_SQL = """
WITH l AS (SELECT DISTINCT transaction_item_id, unit_price, quantity, discount_amount FROM transaction_items)
SELECT transaction_item_id,
       CAST(unit_price * quantity - discount_amount AS DECIMAL(12,2)) AS line_total,
       CAST(round((unit_price * quantity - discount_amount) * 0.08, 2) AS DECIMAL(12,2)) AS tax_amount
FROM l
"""

_ROLLUP = """
l AS (SELECT DISTINCT transaction_item_id, transaction_id, line_total, discount_amount, tax_amount
      FROM transaction_items),
r AS (SELECT transaction_id, CAST(sum(line_total) AS DECIMAL(22,2)) AS total_amount,
             CAST(sum(discount_amount) AS DECIMAL(22,2)) AS discount_amount,
             CAST(sum(tax_amount) AS DECIMAL(22,2)) AS tax_amount, count(*) AS line_count
      FROM l WHERE transaction_id IS NOT NULL GROUP BY transaction_id)
"""

ROLLUP_TRANSACTIONS_SQL = "WITH " + _ROLLUP + "SELECT * FROM r"

HEADER_LINE_RECONCILIATION_SQL = "WITH " + _ROLLUP + """,
h AS (SELECT DISTINCT transaction_id, total_amount, discount_amount, tax_amount FROM transactions),
j AS (SELECT h.transaction_id, h.total_amount AS header_total,
             coalesce(r.total_amount, 0)::DECIMAL(22,2) AS lines_total, h.discount_amount AS header_discount,
             coalesce(r.discount_amount, 0)::DECIMAL(22,2) AS lines_discount, h.tax_amount AS header_tax,
             coalesce(r.tax_amount, 0)::DECIMAL(22,2) AS lines_tax, coalesce(r.line_count, 0) AS line_count
      FROM h LEFT JOIN r USING (transaction_id))
SELECT * FROM j WHERE header_total IS DISTINCT FROM lines_total OR header_discount IS DISTINCT FROM lines_discount
                   OR header_tax IS DISTINCT FROM lines_tax
"""
