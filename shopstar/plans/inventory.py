"""Inventory: available stock per record, and reorder alerts from the latest record of each product and place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.functions.dedupe import distinct_by, latest_by
from shopstar.sources.tables import read_table


def stock_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_by(read_table(spark, data_dir, "stock_levels"), "inventory_id")


def inventory_available(spark: SparkSession, data_dir: str) -> DataFrame:
    """On hand minus reserved per stock record; null when reserved is unknown, negatives kept."""
    return stock_records(spark, data_dir).select(
        "inventory_id", "product_id", "location_id", "date_id", "quantity_on_hand", "quantity_reserved",
        (F.col("quantity_on_hand") - F.col("quantity_reserved")).alias("quantity_available"))


def stock_reorder_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product and place pairs whose latest record (by date, update time, id) is at or below its reorder point.

    The latest record is one ``max_by`` aggregate per pair, which combines map-side; a reserved quantity that is
    unknown counts as nothing reserved.
    """
    records = stock_records(spark, data_dir).where(F.col("product_id").isNotNull() & F.col("location_id").isNotNull())
    latest = latest_by(records.select("product_id", "location_id", "inventory_id", "date_id", "updated_at",
                                      "quantity_on_hand", "quantity_reserved", "reorder_point", "reorder_quantity"),
                       ["product_id", "location_id"], [F.col("date_id"), F.col("updated_at"), F.col("inventory_id")])
    available = F.col("quantity_on_hand") - F.coalesce(F.col("quantity_reserved"), F.lit(0))
    return (latest.select("product_id", "location_id", "inventory_id", "date_id", available.alias("quantity_available"),
                          "reorder_point", "reorder_quantity")
            .where(F.col("reorder_point").isNotNull() & (F.col("quantity_available") <= F.col("reorder_point"))))


# ---------------------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) over the same tables, registered as views under their names.

INVENTORY_AVAILABLE_SQL = """
SELECT DISTINCT inventory_id, product_id, location_id, date_id, quantity_on_hand, quantity_reserved,
       quantity_on_hand - quantity_reserved AS quantity_available
FROM stock_levels
"""

STOCK_REORDER_ALERTS_SQL = """
WITH s AS (SELECT DISTINCT * FROM stock_levels WHERE product_id IS NOT NULL AND location_id IS NOT NULL),
l AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY product_id, location_id
                                                 ORDER BY date_id DESC NULLS LAST, updated_at DESC NULLS LAST,
                                                          inventory_id DESC) = 1)
SELECT product_id, location_id, inventory_id, date_id,
       quantity_on_hand - coalesce(quantity_reserved, 0) AS quantity_available, reorder_point, reorder_quantity
FROM l WHERE reorder_point IS NOT NULL AND quantity_on_hand - coalesce(quantity_reserved, 0) <= reorder_point
"""
