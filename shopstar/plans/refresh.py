"""Refreshing the whole warehouse from entity snapshots: three dimensions, the calendar and three fact tables.

All seven tables are published together (see :mod:`shopstar.sources.published`), so a report never joins facts of one
load with dimensions of another, and a load that fails between two tables leaves the old state in place.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.functions.dedupe import distinct_by
from shopstar.operators import warehouse as W
from shopstar.plans import staging
from shopstar.plans.checks import FIRST_DAY, LAST_DAY
from shopstar.plans.sales import date_dimension_frame
from shopstar.session import new_work_dir
from shopstar.sources.published import current_state, publish
from shopstar.sources.tables import read_table

TABLES = ["dim_customer", "dim_product", "dim_location", "dim_date", "fact_transaction", "fact_transaction_item",
          "fact_inventory"]


def _keep(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def inventory_facts(stock: DataFrame, products: DataFrame, locations: DataFrame, dim_product: DataFrame,
                    dim_location: DataFrame, dim_date: DataFrame, out_dir: str, current: DataFrame | None = None) -> DataFrame:
    """Stock records with dimension ids and available quantity; returns the new fact snapshot.

    Of a record's copies the latest updated counts; it replaces the record in ``current``. Null keys load as null. A
    product, place or day that its dimension lacks sends the record to ``_quarantine`` with a reason.
    """
    product_ids = (distinct_by(products.select("product_id", "product_key"), "product_id")
                   .join(dim_product.select("product_key", F.col("product_id").alias("_product")), "product_key")
                   .select("product_id", "_product"))
    places = dim_location.select(*[F.col(c).alias(f"_d_{c}") for c in W.PLACE_COLUMNS],
                                 F.col("location_id").alias("_location"))
    location_ids = (distinct_by(locations.select("location_id", *W.PLACE_COLUMNS), "location_id")
                    .join(places, W.same_place("_d_")).select("location_id", "_location"))
    resolved = (W.latest_staged(stock, ["inventory_id"], ["updated_at", "created_at"])
                .join(product_ids, "product_id", "left").join(location_ids, "location_id", "left")
                .join(dim_date.select("date_id", F.lit(True).alias("_day")), "date_id", "left"))
    reason = (F.when(F.col("product_id").isNotNull() & F.col("_product").isNull(), "product is not in the dimension")
              .when(F.col("location_id").isNotNull() & F.col("_location").isNull(), "location is not in the dimension")
              .when(F.col("date_id").isNotNull() & F.col("_day").isNull(), "day is not in the dimension"))
    resolved = _keep(resolved.withColumn("reason", reason), f"{out_dir}/_resolved/fact_inventory")
    resolved.where("reason IS NOT NULL").write.mode("errorifexists").parquet(f"{out_dir}/_quarantine/fact_inventory")
    facts = resolved.where("reason IS NULL").select(
        "inventory_id", F.col("_product").alias("product_id"), "date_id", F.col("_location").alias("location_id"),
        "quantity_on_hand", "quantity_reserved", (F.col("quantity_on_hand") - F.col("quantity_reserved"))
        .alias("quantity_available"), "reorder_point", "reorder_quantity", "created_at", "updated_at")
    if current is not None:
        facts = current.join(facts.select("inventory_id"), "inventory_id", "left_anti").select(facts.columns).unionByName(facts)
    return _keep(facts, f"{out_dir}/fact_inventory")


def refresh(spark: SparkSession, tables: dict[str, DataFrame], warehouse_dir: str, source: str = staging.SOURCE,
            run_ts: dt.datetime = staging.RUN_TS, first_day: dt.date = FIRST_DAY, last_day: dt.date = LAST_DAY) -> DataFrame:
    """Loads one batch of entity tables on top of the warehouse's current state and publishes the result.

    Returns a row for each warehouse table: the rows it then holds, and how many of the batch were rejected (natural
    keys of dimensions and transactions, stored lines, stock records). Loading a batch again changes nothing.
    """
    number, state = current_state(spark, warehouse_dir)
    now = {name: spark.read.parquet(f"{state}/{name}") if state else None for name in TABLES}
    folder = uuid.uuid4().hex
    out = f"{warehouse_dir.rstrip('/')}/{folder}"
    staged_tx = _keep(W.stamp_lineage(W.stage_transactions(tables["transactions"], tables["customers"], tables["locations"]),
                                      source, run_ts), f"{out}/_staging/stg_transaction")
    resolved = _keep(W.stamp_lineage(W.resolve_items(tables["transaction_items"], tables["transactions"], tables["products"]),
                                     source, run_ts), f"{out}/_resolved/stg_transaction_item")
    W.rejected_items(resolved).write.parquet(f"{out}/_quarantine/stg_transaction_item")
    staged_items = W.stamp_lineage(W.stage_items(resolved), source, run_ts)

    customers = staging.customer_dimension(spark, tables["customers"], out, now["dim_customer"], source, run_ts)
    products = staging.product_dimension(spark, tables["products"], out, now["dim_product"], source, run_ts)
    locations = staging.location_dimension(spark, tables["locations"], out, now["dim_location"], source, run_ts)
    days = _keep(date_dimension_frame(spark, first_day, last_day), f"{out}/dim_date")
    staging.transaction_facts(staged_tx, staged_items, customers, products, locations, out, now["fact_transaction"],
                              now["fact_transaction_item"], days)
    inventory_facts(tables["stock_levels"], tables["products"], tables["locations"], products, locations, days, out,
                    now["fact_inventory"])

    count = lambda path: spark.read.parquet(f"{out}/{path}").count()  # from the files' footers
    report = [(name, count(name), 0 if name == "dim_date" else count(f"_quarantine/{name}")) for name in TABLES]
    report = [(name, loaded, rejected + (count("_quarantine/stg_transaction_item") if name == "fact_transaction_item" else 0))
              for name, loaded, rejected in report]
    publish(spark, warehouse_dir, folder, number)
    return spark.createDataFrame(report, "table_name string, rows_loaded bigint, rows_rejected bigint")


def refresh_warehouse(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Refreshes a warehouse, by default a new one, from the entity tables of a data folder."""
    names = ["customers", "products", "locations", "transactions", "transaction_items", "stock_levels"]
    return refresh(spark, {name: read_table(spark, data_dir, name) for name in names},
                   warehouse_dir or new_work_dir(spark, "warehouse"))


# What each table holds and rejects after the first load (DuckDB, over the source tables registered under their names).
REFRESH_WAREHOUSE_SQL = f"""
WITH dc AS ({staging.LOAD_CUSTOMER_DIMENSION_SQL}),
dp AS ({staging.LOAD_PRODUCT_DIMENSION_SQL}),
dl AS ({staging.LOAD_LOCATION_DIMENSION_SQL}),
ft AS (SELECT * FROM ({staging.LOAD_TRANSACTION_FACTS_SQL})
       WHERE created_at >= TIMESTAMP '2023-01-01' AND created_at < TIMESTAMP '2026-01-01'),
fi AS (SELECT count(*) AS n FROM ({staging.STAGE_TRANSACTION_ITEMS_SQL})
       WHERE transaction_key IN (SELECT transaction_key FROM ft) AND product_key IN (SELECT product_key FROM dp)),
stock AS (SELECT DISTINCT ON (inventory_id) * FROM stock_levels ORDER BY inventory_id, updated_at DESC, created_at DESC),
sv AS (SELECT count(*) AS n FROM stock s
       WHERE (product_id IS NULL OR product_id IN (SELECT product_id FROM products
                                                   WHERE product_key IN (SELECT product_key FROM dp)))
         AND (location_id IS NULL OR location_id IN (
               SELECT l.location_id FROM locations l JOIN dl ON l.country IS NOT DISTINCT FROM dl.country
                 AND l.region IS NOT DISTINCT FROM dl.region AND l.state IS NOT DISTINCT FROM dl.state
                 AND l.city IS NOT DISTINCT FROM dl.city AND l.postal_code IS NOT DISTINCT FROM dl.postal_code))
         AND (date_id IS NULL OR (date_id BETWEEN 20230101 AND 20251231
                                  AND try_strptime(CAST(date_id AS VARCHAR), '%Y%m%d') IS NOT NULL)))
SELECT 'dim_customer' AS table_name, (SELECT count(*) FROM dc) AS rows_loaded,
       (SELECT count(DISTINCT customer_key) FROM customers) - (SELECT count(*) FROM dc) AS rows_rejected
UNION ALL SELECT 'dim_product', (SELECT count(*) FROM dp),
       (SELECT count(DISTINCT product_key) FROM products) - (SELECT count(*) FROM dp)
UNION ALL SELECT 'dim_location', (SELECT count(*) FROM dl),
       (SELECT count(*) FROM (SELECT DISTINCT country, region, state, city, postal_code FROM locations))
       - (SELECT count(*) FROM dl)
UNION ALL SELECT 'dim_date', 1096, 0
UNION ALL SELECT 'fact_transaction', (SELECT count(*) FROM ft),
       (SELECT count(DISTINCT transaction_key) FROM transactions) - (SELECT count(*) FROM ft)
UNION ALL SELECT 'fact_transaction_item', (SELECT n FROM fi), (SELECT count(*) FROM transaction_items) - (SELECT n FROM fi)
UNION ALL SELECT 'fact_inventory', (SELECT n FROM sv), (SELECT count(*) FROM stock) - (SELECT n FROM sv)
"""
