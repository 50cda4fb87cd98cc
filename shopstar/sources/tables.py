"""Reading the source tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``. Readers return lazy DataFrames, so
Catalyst prunes columns and pushes filters into the Parquet scan of whatever query consumes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The twelve retail source tables, in the order reports list them.
SOURCE_TABLES = (
    "locations", "customers", "products", "transactions", "transaction_items", "product_docs",
    "customer_docs", "browsing_history", "carts", "api_responses", "landed_files", "stock_levels",
)

# Columns of each source table as it arrives, in stored order.
SOURCE_COLUMNS = {
    "locations": ["location_id", "country", "region", "state", "city", "postal_code", "created_at", "updated_at"],
    "customers": ["customer_id", "customer_key", "first_name", "last_name", "email", "phone", "created_at",
                  "updated_at", "is_active"],
    "products": ["product_id", "product_key", "product_name", "description", "category", "subcategory", "brand",
                 "supplier", "unit_price", "cost_price", "created_at", "updated_at", "is_active"],
    "transactions": ["transaction_id", "transaction_key", "customer_id", "date_id", "location_id", "total_amount",
                     "discount_amount", "tax_amount", "shipping_amount", "payment_method", "channel",
                     "transaction_time", "is_return", "created_at"],
    "transaction_items": ["transaction_item_id", "transaction_id", "product_id", "quantity", "unit_price",
                          "discount_amount", "tax_amount", "line_total", "created_at"],
    "product_docs": ["doc_id", "exported_at", "body"],
    "customer_docs": ["doc_id", "exported_at", "body"],
    "browsing_history": ["customer_key", "product_key", "timestamp", "session_id", "device", "os", "browser",
                         "ip_address", "referer", "time_spent_seconds", "actions"],
    "carts": ["cart_id", "customer_key", "session_id", "status", "items", "created_at", "last_activity",
              "conversion_info"],
    "api_responses": ["response_id", "endpoint", "run_id", "request_params", "page", "status_code", "fetched_at",
                      "body"],
    "landed_files": ["file_id", "file_path", "file_name", "entity", "modified_at", "size_bytes", "content"],
    "stock_levels": ["inventory_id", "product_id", "date_id", "location_id", "quantity_on_hand",
                     "quantity_reserved", "reorder_point", "reorder_quantity", "created_at", "updated_at"],
}

# The six relational entity tables that checks and snapshots cover.
ENTITY_TABLES = ("customers", "products", "locations", "transactions", "transaction_items", "stock_levels")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One source table as a lazy DataFrame."""
    return spark.read.parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, names=SOURCE_TABLES) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in names}
