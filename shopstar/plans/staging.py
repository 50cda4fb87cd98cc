"""Loading the warehouse: entity snapshot -> staging tables -> dimensions -> facts.

Staging keeps every stored row (it has no key) and stamps each with the batch lineage. Dimensions take the latest
staged row per natural key and keep stable surrogate ids; facts load last, resolving natural keys to dimension ids,
and skip transactions already loaded, so rerunning a batch adds nothing. Each load writes a new snapshot into its
output folder and returns it read back from there.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar import schemas
from shopstar.operators import warehouse as W
from shopstar.session import new_work_dir
from shopstar.sources.batches import replace_batch
from shopstar.sources.tables import read_table

RUN_TS = dt.datetime(2026, 1, 1)
SOURCE = "retail_snapshot"

STAGING_TARGETS = {"customers": "stg_customer", "products": "stg_product", "transactions": "stg_transaction",
                   "transaction_items": "stg_transaction_item"}


def _limits(table: str) -> dict[str, int]:
    return {c.name: c.max_length for c in schemas.declared(table) if c.max_length}


def _write_snapshot(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


# ---------------------------------------------------------------------------------------------------------------
# Staging


def stage_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.stage_transactions(read_table(spark, data_dir, "transactions"), read_table(spark, data_dir, "customers"),
                                read_table(spark, data_dir, "locations"))


def _resolved_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.resolve_items(read_table(spark, data_dir, "transaction_items"),
                           read_table(spark, data_dir, "transactions"), read_table(spark, data_dir, "products"))


def stage_transaction_items(spark: SparkSession, data_dir: str, rejects_path: str | None = None) -> DataFrame:
    """Lines with resolved natural keys; the others are written to ``rejects_path``, by default a new work folder.

    The joined lines are written once, and both kinds are read from there.
    """
    resolved = _write_snapshot(_resolved_items(spark, data_dir), new_work_dir(spark, "resolved_items"))
    W.rejected_items(resolved).write.parquet(rejects_path or new_work_dir(spark, "rejected_items"))
    return W.stage_items(resolved)


def stage_transaction_items_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.rejected_items(_resolved_items(spark, data_dir))


def _exists(spark: SparkSession, data_dir: str, table: str) -> bool:
    try:
        read_table(spark, data_dir, table).schema
        return True
    except AnalysisException as error:  # a missing entity is skipped and reported; one that cannot be read is an error
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def load_latest_batch(spark: SparkSession, snapshot_dir: str, staging_dir: str | None = None,
                      source: str = SOURCE, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Stages the newest complete snapshot of each entity found in a snapshot folder.

    Each entity's newest snapshot (``<name>_<entity>_<yyyyMMdd_HHmmss>.<format>``, complete only with its
    ``_SUCCESS`` marker) is read and staged like a data folder's tables; entities without a snapshot are skipped.
    """
    from shopstar.sources import snapshots
    tables = {}
    for entity in ("customers", "products", "transactions", "transaction_items", "locations"):
        try:
            tables[entity] = snapshots.read_latest(spark, snapshot_dir, entity)
        except FileNotFoundError:
            continue
    return stage_tables(spark, tables, staging_dir, source, run_ts)


def load_batch_to_staging(spark: SparkSession, data_dir: str, staging_dir: str | None = None,
                          source: str = SOURCE, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Stages the entity tables of a data folder into the four staging tables and reports each load."""
    tables = {e: read_table(spark, data_dir, e)
              for e in ("customers", "products", "transactions", "transaction_items", "locations")
              if _exists(spark, data_dir, e)}
    return stage_tables(spark, tables, staging_dir, source, run_ts)


def stage_tables(spark: SparkSession, tables: dict[str, DataFrame], staging_dir: str | None = None,
                 source: str = SOURCE, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Stages entity tables into the four staging tables, stamped with lineage, and reports each load.

    Each staging table is partitioned by ``batch_id`` and written with dynamic partition overwrite, so a rerun of
    the batch replaces exactly that batch, and the job commit publishes a table's rows all together. Lines whose
    keys do not resolve go to a quarantine table with the reason. Missing entities are reported as skipped.
    """
    staging_dir = staging_dir or new_work_dir(spark, "staging")
    batch = W.batch_id_of(run_ts)
    reports = []
    for entity, target in STAGING_TARGETS.items():
        if entity not in tables:
            reports.append((entity, target, 0, 0, 0, "skipped"))
            continue
        source_rows = tables[entity].count()
        rejected = 0
        if entity == "customers":
            staged = W.stage_customers(tables[entity])
        elif entity == "products":
            staged = W.stage_products(tables[entity])
        elif entity == "transactions":
            if "customers" not in tables or "locations" not in tables:
                reports.append((entity, target, source_rows, 0, 0, "skipped"))
                continue
            staged = W.stage_transactions(tables[entity], tables["customers"], tables["locations"])
        else:
            if "transactions" not in tables or "products" not in tables:
                reports.append((entity, target, source_rows, 0, 0, "skipped"))
                continue
            resolved = _write_snapshot(W.resolve_items(tables[entity], tables["transactions"], tables["products"]),
                                       new_work_dir(spark, "resolved_items"))
            rejects = W.stamp_lineage(W.rejected_items(resolved), source, run_ts)
            rejected = replace_batch(rejects, f"{staging_dir}/_quarantine/{target}", batch).count()
            staged = W.stage_items(resolved)
        conformed = W.conform_to_schema(W.stamp_lineage(staged, source, run_ts), schemas.STAGING[target])
        loaded = replace_batch(conformed, f"{staging_dir}/{target}", batch).count()
        reports.append((entity, target, source_rows, loaded, rejected, "loaded" if source_rows else "skipped"))
    return spark.createDataFrame(reports, "entity string, target string, rows_read bigint, rows_loaded bigint, "
                                          "rows_rejected bigint, status string")


# ---------------------------------------------------------------------------------------------------------------
# Dimensions


def _load_dimension(spark, staged, key, order, id_col, values, limits, name, out_dir, current, keep=("created_at",),
                    null_key_allowed=False, required=()):
    """Winner per natural key, quarantine of winners that do not fit the dimension, then the upsert."""
    needed = [*required, *([] if null_key_allowed else key)]
    reason = F.concat_ws(", ", *[F.when(F.char_length(c) > n, F.lit(f"{c} is longer than {n}")) for c, n in limits.items()],
                         *[F.when(F.col(c).isNull(), F.lit(f"{c} is missing")) for c in needed])
    winners = W.latest_staged(staged, key, order).withColumn("reason", reason)
    good = winners.where("reason = ''")
    winners.where("reason != ''").write.mode("errorifexists").parquet(f"{out_dir}/_quarantine/{name}")
    dim = W.upsert_dimension(current, good.select(*key, *values), key, id_col, values, keep)
    return _write_snapshot(dim, f"{out_dir}/{name}")


def customer_dimension(spark: SparkSession, customers: DataFrame, out_dir: str, current: DataFrame | None = None,
                       source: str = SOURCE, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    staged = W.stamp_lineage(W.stage_customers(customers), source, run_ts)
    staged = staged.withColumns({"created_at": F.coalesce("create_date", "processed_at"),
                                 "updated_at": F.coalesce("update_date", "processed_at"),
                                 "is_active": F.lit(True)})
    limits = {k: v for k, v in _limits("customers").items() if k != "customer_key"} | {"customer_key": 50}
    return _load_dimension(spark, staged, ["customer_key"],
                           ["processed_at", "batch_id", "update_date"], "customer_id",
                           ["first_name", "last_name", "email", "phone", "created_at", "updated_at", "is_active"],
                           limits, "dim_customer", out_dir, current)


def product_dimension(spark: SparkSession, products: DataFrame, out_dir: str, current: DataFrame | None = None,
                      source: str = SOURCE, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    staged = W.stamp_lineage(W.stage_products(products), source, run_ts)
    staged = staged.withColumns({"created_at": F.col("processed_at"), "updated_at": F.col("processed_at"),
                                 "is_active": F.lit(True)})
    limits = _limits("products")
    dim = _load_dimension(spark, staged, ["product_key"],
                          ["processed_at", "batch_id"], "product_id",
                          ["product_name", "description", "category", "subcategory", "brand", "supplier",
                           "unit_price", "cost_price", "created_at", "updated_at", "is_active"],
                          limits, "dim_product", out_dir, current, required=("product_name",))
    return dim


def location_dimension(spark: SparkSession, locations: DataFrame, out_dir: str, current: DataFrame | None = None,
                       source: str = SOURCE, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """One row per distinct place (its five columns, compared null-safely); the latest-updated row wins."""
    staged = W.stamp_lineage(locations, source, run_ts)
    return _load_dimension(spark, staged, W.PLACE_COLUMNS,
                           ["processed_at", "batch_id", "updated_at", "created_at"],
                           "location_id", ["created_at", "updated_at"], _limits("locations"), "dim_location",
                           out_dir, current, null_key_allowed=True)


def load_customer_dimension(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_work_dir(spark, "warehouse")
    return customer_dimension(spark, read_table(spark, data_dir, "customers"), out_dir).select(
        "customer_id", "customer_key", "first_name", "last_name", "email", "phone", "created_at", "updated_at",
        "is_active")


def load_product_dimension(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_work_dir(spark, "warehouse")
    return product_dimension(spark, read_table(spark, data_dir, "products"), out_dir).select(
        "product_id", "product_key", "product_name", "description", "category", "subcategory", "brand", "supplier",
        "unit_price", "cost_price", "created_at", "updated_at", "is_active")


def load_location_dimension(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_work_dir(spark, "warehouse")
    return location_dimension(spark, read_table(spark, data_dir, "locations"), out_dir).select(
        "location_id", *W.PLACE_COLUMNS, "created_at", "updated_at")


# ---------------------------------------------------------------------------------------------------------------
# Facts

FACT_COLUMNS = ["transaction_id", "transaction_key", "customer_id", "date_id", "location_id", "total_amount",
                "discount_amount", "tax_amount", "shipping_amount", "payment_method", "channel", "transaction_time",
                "is_return", "created_at"]
LINE_COLUMNS = ["transaction_item_id", "transaction_id", "product_id", *W.ITEM_MEASURES, "created_at"]


def _number_accepted(rows: DataFrame, order: list[str], id_col: str, start: int, needed: list[str],
                     rejects_path: str) -> DataFrame:
    """Rows without a ``reason``, numbered in ``order`` from ``start + 1``; the others are written to ``rejects_path``.

    Rejected rows come last, so they leave no gaps. Accepted rows keep their ``needed`` columns only.
    """
    rejected = F.col("reason").isNotNull()
    slim = W.only_where(rows, rejected, [c for c in rows.columns if c not in [*needed, "reason"]])
    numbered = W.assign_surrogate_ids(slim.withColumn("_rejected", rejected), ["_rejected", *order], "_number", start)
    numbered.where("_rejected").select(rows.columns).write.mode("errorifexists").parquet(rejects_path)
    return numbered.where("NOT _rejected").select(*needed, F.col("_number").alias(id_col))


def transaction_facts(staged_tx: DataFrame, staged_items: DataFrame, dim_customer: DataFrame, dim_product: DataFrame,
                      dim_location: DataFrame, out_dir: str, current: DataFrame | None = None,
                      current_lines: DataFrame | None = None, dim_date: DataFrame | None = None) -> DataFrame:
    """Loads staged transactions and their lines; returns the new fact snapshot.

    One winning staged row per transaction key; keys resolve through the dimensions (null keys stay null, a key
    that does not resolve rejects the transaction, and so does a day that ``dim_date``, if given, lacks). Transactions
    already in ``current`` are skipped with their lines. Lines of each loaded transaction come from its winning batch
    and are never de-duplicated. Rejected transactions, their lines, and lines of unknown products go to
    ``_quarantine`` with a reason. What joins give is numbered with the rejected rows last, kept once, then split.
    """
    winners = W.latest_staged(staged_tx, ["transaction_key"], ["processed_at", "batch_id"])
    if current is not None:
        winners = winners.join(current.select("transaction_key"), "transaction_key", "left_anti")
        staged_items = staged_items.join(current.select("transaction_key"), "transaction_key", "left_anti")
    places = dim_location.select(*[F.col(c).alias(f"_d_{c}") for c in W.PLACE_COLUMNS], "location_id")
    resolved = (winners.withColumn("date_id", F.date_format("transaction_date", "yyyyMMdd").cast("int"))
                .join(dim_customer.select("customer_key", "customer_id"), "customer_key", "left")
                .join(places, W.same_place("_d_"), "left"))
    unknown_day = F.lit(False)
    if dim_date is not None:
        resolved = resolved.join(dim_date.select("date_id", F.lit(True).alias("_day")), "date_id", "left")
        unknown_day = F.col("_day").isNull()
    has_place = F.coalesce(*W.PLACE_COLUMNS).isNotNull()
    reason = (F.when(F.col("customer_key").isNotNull() & F.col("customer_id").isNull(), "customer is not in the dimension")
              .when(has_place & F.col("location_id").isNull(), "location is not in the dimension")
              .when(unknown_day, "day is not in the dimension"))
    start = 0 if current is None else (current.agg(F.max("transaction_id")).first()[0] or 0)
    numbered = _number_accepted(resolved.withColumn("reason", reason), ["transaction_key"], "transaction_id", int(start), [
        "transaction_key", "batch_id", "customer_id", "date_id", "location_id", "total_amount", "discount_amount",
        "tax_amount", "shipping_amount", "payment_method", "channel", "transaction_date", "is_return"],
        f"{out_dir}/_quarantine/fact_transaction").withColumns({
            "transaction_time": F.date_format("transaction_date", "HH:mm:ss"),
            "is_return": F.coalesce("is_return", F.lit(False)), "created_at": F.col("transaction_date")})
    new_facts = _write_snapshot(numbered.select(*FACT_COLUMNS, "batch_id"), f"{out_dir}/_new_fact_transaction")

    lines = staged_items.join(new_facts.select("transaction_key", "batch_id", "transaction_id"),
                              ["transaction_key", "batch_id"], "left").join(
        dim_product.select("product_key", "product_id"), "product_key", "left")
    reason = (F.when(F.col("transaction_id").isNull(), "transaction is not loaded")
              .when(F.col("product_id").isNull(), "product is not in the dimension"))
    line_start = 0 if current_lines is None else (current_lines.agg(F.max("transaction_item_id")).first()[0] or 0)
    # New transactions are numbered by key, so their ids put the lines in the order of the keys.
    numbered_lines = _number_accepted(
        lines.withColumn("reason", reason), ["transaction_id", "product_key", *W.ITEM_MEASURES], "transaction_item_id",
        int(line_start), ["transaction_id", "product_key", "product_id", *W.ITEM_MEASURES, "processed_at"],
        f"{out_dir}/_quarantine/fact_transaction_item").withColumn("created_at", F.col("processed_at"))
    facts, line_facts = new_facts.select(*FACT_COLUMNS), numbered_lines.select(*LINE_COLUMNS)
    if current is not None:
        facts = current.select(*FACT_COLUMNS).unionByName(facts)
    if current_lines is not None:
        line_facts = current_lines.select(*LINE_COLUMNS).unionByName(line_facts)
    _write_snapshot(line_facts, f"{out_dir}/fact_transaction_item")
    return _write_snapshot(facts, f"{out_dir}/fact_transaction")


def load_transaction_facts(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           source: str = SOURCE, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """The whole path for one batch: staging, the three dimensions, then the facts."""
    out_dir = out_dir or new_work_dir(spark, "warehouse")
    staged_tx = W.stamp_lineage(stage_transactions(spark, data_dir), source, run_ts)
    staged_items = W.stamp_lineage(
        stage_transaction_items(spark, data_dir, f"{out_dir}/_quarantine/stg_transaction_item"), source, run_ts)
    dim_customer = customer_dimension(spark, read_table(spark, data_dir, "customers"), out_dir)
    dim_product = product_dimension(spark, read_table(spark, data_dir, "products"), out_dir)
    dim_location = location_dimension(spark, read_table(spark, data_dir, "locations"), out_dir)
    return transaction_facts(staged_tx, staged_items, dim_customer, dim_product, dim_location, out_dir)


# ---------------------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) over the same tables, registered as views under their names.

STAGE_TRANSACTIONS_SQL = """
WITH k AS (SELECT DISTINCT customer_id, customer_key FROM customers),
p AS (SELECT DISTINCT location_id, country, region, state, city, postal_code FROM locations)
SELECT t.transaction_key, t.created_at AS transaction_date, k.customer_key, p.country, p.region, p.state, p.city,
       p.postal_code, t.total_amount, t.discount_amount, t.tax_amount, t.shipping_amount, t.payment_method, t.channel,
       t.is_return
FROM transactions t LEFT JOIN k USING (customer_id) LEFT JOIN p USING (location_id)
"""

STAGE_TRANSACTION_ITEMS_SQL = """
WITH t AS (SELECT DISTINCT transaction_id, transaction_key FROM transactions),
p AS (SELECT DISTINCT product_id, product_key FROM products)
SELECT t.transaction_key, p.product_key, i.quantity, i.unit_price, i.discount_amount, i.tax_amount, i.line_total
FROM transaction_items i JOIN t USING (transaction_id) JOIN p USING (product_id)
"""

LOAD_CUSTOMER_DIMENSION_SQL = """
WITH w AS (SELECT * FROM customers QUALIFY row_number() OVER (PARTITION BY customer_key
           ORDER BY updated_at DESC, customer_id DESC, first_name DESC, last_name DESC, email DESC, phone DESC,
                    created_at DESC) = 1),
g AS (SELECT * FROM w WHERE coalesce(length(first_name) <= 100, true) AND coalesce(length(last_name) <= 100, true)
                        AND coalesce(length(email) <= 255, true) AND coalesce(length(phone) <= 20, true)
                        AND length(customer_key) <= 50)
SELECT row_number() OVER (ORDER BY customer_key) AS customer_id, customer_key, first_name, last_name, email, phone,
       created_at, updated_at, true AS is_active
FROM g
"""

LOAD_PRODUCT_DIMENSION_SQL = """
WITH w AS (SELECT DISTINCT product_key, product_name, description, category, subcategory, brand, supplier,
                           unit_price, cost_price FROM products WHERE product_name IS NOT NULL),
g AS (SELECT * FROM w WHERE length(product_name) <= 255 AND length(product_key) <= 50
                        AND coalesce(length(category) <= 100, true) AND coalesce(length(subcategory) <= 100, true)
                        AND coalesce(length(brand) <= 100, true) AND coalesce(length(supplier) <= 100, true))
SELECT row_number() OVER (ORDER BY product_key) AS product_id, product_key, product_name, description, category,
       subcategory, brand, supplier, unit_price, cost_price, TIMESTAMP '2026-01-01 00:00:00' AS created_at,
       TIMESTAMP '2026-01-01 00:00:00' AS updated_at, true AS is_active
FROM g
"""

LOAD_LOCATION_DIMENSION_SQL = """
WITH w AS (SELECT * FROM locations QUALIFY row_number() OVER (
             PARTITION BY country, region, state, city, postal_code
             ORDER BY updated_at DESC, created_at DESC, location_id DESC) = 1),
g AS (SELECT * FROM w WHERE coalesce(length(country) <= 100, true) AND coalesce(length(region) <= 100, true)
                        AND coalesce(length(state) <= 100, true) AND coalesce(length(city) <= 100, true)
                        AND coalesce(length(postal_code) <= 20, true))
SELECT row_number() OVER (ORDER BY country NULLS FIRST, region NULLS FIRST, state NULLS FIRST, city NULLS FIRST,
                                   postal_code NULLS FIRST) AS location_id,
       country, region, state, city, postal_code, created_at, updated_at
FROM g
"""

LOAD_TRANSACTION_FACTS_SQL = f"""
WITH dc AS ({LOAD_CUSTOMER_DIMENSION_SQL}),
dl AS ({LOAD_LOCATION_DIMENSION_SQL}),
st AS ({STAGE_TRANSACTIONS_SQL}),
w AS (SELECT * FROM st QUALIFY row_number() OVER (PARTITION BY transaction_key ORDER BY
        transaction_date DESC NULLS LAST, customer_key DESC NULLS LAST, country DESC NULLS LAST,
        region DESC NULLS LAST, state DESC NULLS LAST, city DESC NULLS LAST, postal_code DESC NULLS LAST,
        total_amount DESC NULLS LAST, discount_amount DESC NULLS LAST, tax_amount DESC NULLS LAST,
        shipping_amount DESC NULLS LAST, payment_method DESC NULLS LAST, channel DESC NULLS LAST,
        is_return DESC NULLS LAST) = 1),
r AS (SELECT w.*, dc.customer_id AS cid, dl.location_id AS lid FROM w
      LEFT JOIN dc ON w.customer_key = dc.customer_key
      LEFT JOIN dl ON w.country IS NOT DISTINCT FROM dl.country AND w.region IS NOT DISTINCT FROM dl.region
                  AND w.state IS NOT DISTINCT FROM dl.state AND w.city IS NOT DISTINCT FROM dl.city
                  AND w.postal_code IS NOT DISTINCT FROM dl.postal_code),
g AS (SELECT * FROM r WHERE NOT ((customer_key IS NOT NULL AND cid IS NULL)
                                 OR ((country IS NOT NULL OR region IS NOT NULL OR state IS NOT NULL
                                      OR city IS NOT NULL OR postal_code IS NOT NULL) AND lid IS NULL)))
SELECT row_number() OVER (ORDER BY transaction_key) AS transaction_id, transaction_key, cid AS customer_id,
       CAST(strftime(transaction_date, '%Y%m%d') AS INTEGER) AS date_id, lid AS location_id, total_amount,
       discount_amount, tax_amount, shipping_amount, payment_method, channel,
       strftime(transaction_date, '%H:%M:%S') AS transaction_time, coalesce(is_return, false) AS is_return,
       transaction_date AS created_at
FROM g
"""
