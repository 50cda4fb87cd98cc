"""The declared warehouse schema: columns, types, required columns, length limits, keys and foreign keys.

Readers, loaders and checks all take their rules from here. Type strings are Spark SQL types, except ``time``,
the time-of-day text kept as ``HH:mm:ss``.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Column:
    name: str
    type: str
    required: bool = False
    max_length: int | None = None


def _c(name, type_, required=False, max_length=None):
    return Column(name, type_, required, max_length)


# Entity tables as declared in the warehouse (dimensions and facts); stock_levels is the inventory fact without its
# derived quantity_available.
ENTITIES: dict[str, list[Column]] = {
    "customers": [
        _c("customer_id", "bigint", True), _c("customer_key", "string", True, 50),
        _c("first_name", "string", False, 100), _c("last_name", "string", False, 100),
        _c("email", "string", False, 255), _c("phone", "string", False, 20),
        _c("created_at", "timestamp_ntz", True), _c("updated_at", "timestamp_ntz", True),
        _c("is_active", "boolean"),
    ],
    "products": [
        _c("product_id", "bigint", True), _c("product_key", "string", True, 50),
        _c("product_name", "string", True, 255), _c("description", "string"),
        _c("category", "string", False, 100), _c("subcategory", "string", False, 100),
        _c("brand", "string", False, 100), _c("supplier", "string", False, 100),
        _c("unit_price", "decimal(10,2)", True), _c("cost_price", "decimal(10,2)"),
        _c("created_at", "timestamp_ntz", True), _c("updated_at", "timestamp_ntz", True),
        _c("is_active", "boolean"),
    ],
    "locations": [
        _c("location_id", "bigint", True), _c("country", "string", False, 100), _c("region", "string", False, 100),
        _c("state", "string", False, 100), _c("city", "string", False, 100), _c("postal_code", "string", False, 20),
        _c("created_at", "timestamp_ntz", True), _c("updated_at", "timestamp_ntz", True),
    ],
    "transactions": [
        _c("transaction_id", "bigint", True), _c("transaction_key", "string", True, 50),
        _c("customer_id", "bigint"), _c("date_id", "int"), _c("location_id", "bigint"),
        _c("total_amount", "decimal(12,2)", True), _c("discount_amount", "decimal(12,2)"),
        _c("tax_amount", "decimal(12,2)"), _c("shipping_amount", "decimal(12,2)"),
        _c("payment_method", "string", False, 50), _c("channel", "string", False, 50),
        _c("transaction_time", "time"), _c("is_return", "boolean"), _c("created_at", "timestamp_ntz", True),
    ],
    "transaction_items": [
        _c("transaction_item_id", "bigint", True), _c("transaction_id", "bigint"), _c("product_id", "bigint"),
        _c("quantity", "int", True), _c("unit_price", "decimal(10,2)", True),
        _c("discount_amount", "decimal(10,2)"), _c("tax_amount", "decimal(10,2)"),
        _c("line_total", "decimal(12,2)", True), _c("created_at", "timestamp_ntz", True),
    ],
    "stock_levels": [
        _c("inventory_id", "bigint", True), _c("product_id", "bigint"), _c("date_id", "int"),
        _c("location_id", "bigint"), _c("quantity_on_hand", "int", True), _c("quantity_reserved", "int"),
        _c("reorder_point", "int"), _c("reorder_quantity", "int"),
        _c("created_at", "timestamp_ntz", True), _c("updated_at", "timestamp_ntz", True),
    ],
}

# Declared defaults, by column.
DEFAULTS = {"is_active": True, "is_return": False, "discount_amount": 0, "tax_amount": 0, "shipping_amount": 0,
            "quantity_reserved": 0}

# Declared unique keys per entity (primary keys and unique constraints).
UNIQUE_KEYS: dict[str, list[str]] = {
    "customers": ["customer_id", "customer_key", "email"],
    "products": ["product_id", "product_key"],
    "locations": ["location_id"],
    "transactions": ["transaction_id", "transaction_key"],
    "transaction_items": ["transaction_item_id"],
    "stock_levels": ["inventory_id"],
}

# Foreign keys: (child entity, child column, parent entity, parent column).
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("transactions", "customer_id", "customers", "customer_id"),
    ("transactions", "location_id", "locations", "location_id"),
    ("transaction_items", "transaction_id", "transactions", "transaction_id"),
    ("transaction_items", "product_id", "products", "product_id"),
    ("stock_levels", "product_id", "products", "product_id"),
    ("stock_levels", "location_id", "locations", "location_id"),
]

# Money columns that must not be negative (a warning only).
MONEY_COLUMNS: dict[str, list[str]] = {
    "transactions": ["total_amount", "discount_amount", "tax_amount", "shipping_amount"],
    "transaction_items": ["unit_price", "discount_amount", "tax_amount", "line_total"],
    "products": ["unit_price", "cost_price"],
}

# Staging tables: every column but the natural key is optional; lineage columns close each table.
LINEAGE = [_c("source", "string", False, 50), _c("batch_id", "string", False, 50), _c("processed_at", "timestamp_ntz")]

STAGING: dict[str, list[Column]] = {
    "stg_customer": [
        _c("customer_key", "string", True, 50), _c("first_name", "string", False, 100),
        _c("last_name", "string", False, 100), _c("email", "string", False, 255), _c("phone", "string", False, 50),
        _c("address_line1", "string", False, 255), _c("address_line2", "string", False, 255),
        _c("city", "string", False, 100), _c("state", "string", False, 100), _c("postal_code", "string", False, 20),
        _c("country", "string", False, 100), _c("create_date", "timestamp_ntz"), _c("update_date", "timestamp_ntz"),
    ] + LINEAGE,
    "stg_product": [
        _c("product_key", "string", True, 50), _c("product_name", "string", True, 255), _c("description", "string"),
        _c("category", "string", False, 100), _c("subcategory", "string", False, 100),
        _c("brand", "string", False, 100), _c("supplier", "string", False, 100),
        _c("unit_price", "decimal(10,2)"), _c("cost_price", "decimal(10,2)"), _c("attributes", "string"),
    ] + LINEAGE,
    "stg_transaction": [
        _c("transaction_key", "string", True, 50), _c("transaction_date", "timestamp_ntz"),
        _c("customer_key", "string", False, 50), _c("country", "string", False, 100),
        _c("region", "string", False, 100), _c("state", "string", False, 100), _c("city", "string", False, 100),
        _c("postal_code", "string", False, 20), _c("total_amount", "decimal(12,2)"),
        _c("discount_amount", "decimal(12,2)"), _c("tax_amount", "decimal(12,2)"),
        _c("shipping_amount", "decimal(12,2)"), _c("payment_method", "string", False, 50),
        _c("channel", "string", False, 50), _c("is_return", "boolean"),
    ] + LINEAGE,
    "stg_transaction_item": [
        _c("transaction_key", "string", True, 50), _c("product_key", "string", True, 50), _c("quantity", "int"),
        _c("unit_price", "decimal(10,2)"), _c("discount_amount", "decimal(10,2)"),
        _c("tax_amount", "decimal(10,2)"), _c("line_total", "decimal(12,2)"),
    ] + LINEAGE,
}

# Expected rows per unit of scale, from the data catalogue; locations do not grow with scale.
ROWS_PER_SCALE = {"customers": 100_000, "products": 20_000, "transactions": 420_000,
                  "transaction_items": 1_300_000, "stock_levels": 120_000}
FIXED_ROWS = {"locations": 400}


def expected_rows(scale: float) -> dict[str, int]:
    out = {k: int(round(v * scale)) for k, v in ROWS_PER_SCALE.items()}
    out.update(FIXED_ROWS)
    return out


def declared(entity: str) -> list[Column]:
    return ENTITIES.get(entity) or STAGING[entity]


def spark_type(column: Column) -> str:
    return "string" if column.type == "time" else column.type
