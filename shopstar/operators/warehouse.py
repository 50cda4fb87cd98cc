"""Staging and warehouse operators: lineage stamps, staging reshapes, surrogate ids, dimension upserts and
fact loads.

The flow is snapshot tables -> four staging tables (no keys, stamped with ``source``, ``batch_id`` and
``processed_at``) -> three dimensions -> facts. Every load computes the new table with joins and writes it as a
new snapshot; it never overwrites a path it is reading.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstar import schemas
from shopstar.functions.dedupe import distinct_by
from shopstar.session import materialize

PLACE_COLUMNS = ["country", "region", "state", "city", "postal_code"]


def same_place(prefix: str) -> Column:
    """True where the place columns equal those named with ``prefix``; null equals null."""
    match = F.lit(True)
    for c in PLACE_COLUMNS:
        match = match & F.col(c).eqNullSafe(F.col(prefix + c))
    return match


def batch_id_of(run_ts: dt.datetime) -> str:
    """The batch id of a run: its time as ``yyyyMMddHHmmss`` text."""
    return run_ts.strftime("%Y%m%d%H%M%S")


def connector_batch_id(name: str, run_ts: dt.datetime) -> Column:
    """The batch id a connector run stamps: the MD5 of ``<name>_<yyyyMMddHHmmss>``."""
    return F.md5(F.lit(f"{name}_{batch_id_of(run_ts)}"))


def active_only(df: DataFrame) -> DataFrame:
    """Rows whose ``is_active`` is true (unknown counts as not active)."""
    return df.where(F.coalesce(F.col("is_active"), F.lit(False)))


def filter_top_groups(df: DataFrame, col: str, k: int = 5) -> DataFrame:
    """Rows of the ``k`` most frequent non-null values of ``col`` (ties by value ascending).

    The top list holds at most ``k`` rows by construction, so it is broadcast to a semi-join.
    """
    top = (df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
           .orderBy(F.desc("_n"), F.asc(col)).limit(k).select(col))
    return df.join(F.broadcast(top), col, "left_semi")


def find_orphans(child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """Child rows whose key is null or has no parent (a null key never matches)."""
    keys = parent.select(F.col(parent_key or key).alias(key)).where(F.col(key).isNotNull()).distinct()
    return child.join(keys, key, "left_anti")


def stamp_lineage(df: DataFrame, source: str, run_ts: dt.datetime, overwrite: bool = True) -> DataFrame:
    """Adds ``source``, ``batch_id`` and ``processed_at``; with ``overwrite=False`` only the absent ones."""
    stamps = {"source": F.lit(source), "batch_id": F.lit(batch_id_of(run_ts)),
              "processed_at": F.lit(run_ts).cast("timestamp_ntz")}
    if not overwrite:
        stamps = {k: v for k, v in stamps.items() if k not in df.columns}
    return df.withColumns(stamps)


def conform_to_schema(df: DataFrame, columns: Sequence[schemas.Column]) -> DataFrame:
    """Exactly the target's columns, in order, cast with ``try_cast``; absent ones become typed nulls."""
    out = []
    for c in columns:
        t = schemas.spark_type(c)
        out.append((F.col(c.name).try_cast(t) if c.name in df.columns else F.lit(None).cast(t)).alias(c.name))
    return df.select(*out)


def apply_defaults(df: DataFrame, entity: str, fill_nulls: bool = False) -> DataFrame:
    """Columns of ``entity`` that have a declared default: absent ones are added with it.

    With ``fill_nulls`` nulls in present ones become the default too. Columns of other tables are never added.
    """
    out = {}
    for column in schemas.ENTITIES[entity]:
        if column.name in schemas.DEFAULTS:
            value = F.lit(schemas.DEFAULTS[column.name]).cast(schemas.spark_type(column))
            if column.name not in df.columns:
                out[column.name] = value
            elif fill_nulls:
                out[column.name] = F.coalesce(F.col(column.name), value)
    return df.withColumns(out) if out else df


def uncastable(df: DataFrame, columns: Sequence[schemas.Column]) -> DataFrame:
    """``column, values``: how many non-null values :func:`conform_to_schema` would turn into nulls, where there are any."""
    present = [c for c in columns if c.name in df.columns]
    lost = [F.count_if(F.col(c.name).isNotNull() & F.col(c.name).try_cast(schemas.spark_type(c)).isNull()).alias(c.name) for c in present]
    names = ", ".join(f"'{c.name}', `{c.name}`" for c in present)
    return df.agg(*lost).select(F.expr(f"stack({len(present)}, {names}) AS (column, values)")).where("values > 0")


def stage_customers(customers: DataFrame) -> DataFrame:
    return customers.select("customer_key", "first_name", "last_name", "email", "phone",
                            F.col("created_at").alias("create_date"), F.col("updated_at").alias("update_date"))


def stage_products(products: DataFrame) -> DataFrame:
    return products.select("product_key", "product_name", "description", "category", "subcategory", "brand",
                           "supplier", "unit_price", "cost_price")


def stage_transactions(tx: DataFrame, customers: DataFrame, locations: DataFrame) -> DataFrame:
    """Every transaction row with its customer's natural key and its location's place columns.

    Both lookups are left joins against one row per id; the lookup tables are far smaller than the facts, so
    the size check broadcasts them, and AQE splits a hot customer if it does not.
    """
    keys = distinct_by(customers.select("customer_id", "customer_key"), "customer_id")
    places = distinct_by(locations.select("location_id", *PLACE_COLUMNS), "location_id")
    joined = tx.join(keys, "customer_id", "left").join(places, "location_id", "left")
    return joined.select("transaction_key", F.col("created_at").alias("transaction_date"), "customer_key",
                         *PLACE_COLUMNS, "total_amount", "discount_amount", "tax_amount", "shipping_amount",
                         "payment_method", "channel", "is_return")


ITEM_MEASURES = ["quantity", "unit_price", "discount_amount", "tax_amount", "line_total"]


def resolve_items(items: DataFrame, tx: DataFrame, products: DataFrame) -> DataFrame:
    """Every line with its transaction and product natural keys (null where they do not resolve).

    A line with both keys needs its source's ids and times no more; they are null, so that writing it takes less.
    """
    tx_keys = distinct_by(tx.select("transaction_id", "transaction_key"), "transaction_id")
    product_keys = distinct_by(products.select("product_id", "product_key"), "product_id")
    joined = items.join(tx_keys, "transaction_id", "left").join(product_keys, "product_id", "left")
    return only_where(joined, F.col("transaction_key").isNull() | F.col("product_key").isNull(),
                      [c for c in items.columns if c not in ITEM_MEASURES])


def only_where(df: DataFrame, condition: Column, columns: Sequence[str]) -> DataFrame:
    """``df`` with ``columns`` set to null in all rows that do not meet ``condition``."""
    return df.withColumns({c: F.when(condition, F.col(c)) for c in columns})


def stage_items(resolved: DataFrame) -> DataFrame:
    return resolved.where(F.col("transaction_key").isNotNull() & F.col("product_key").isNotNull()).select(
        "transaction_key", "product_key", *ITEM_MEASURES)


def rejected_items(resolved: DataFrame) -> DataFrame:
    return resolved.where(F.col("transaction_key").isNull() | F.col("product_key").isNull()).withColumn(
        "reason", F.when(F.col("transaction_key").isNull(), F.lit("unresolved_transaction"))
        .otherwise(F.lit("unresolved_product")))


def assign_surrogate_ids(df: DataFrame, order: Sequence[str], id_col: str, start: int,
                         partitions: int | None = None) -> DataFrame:
    """Numbers rows ``start + 1, start + 2, ...`` in ``order`` without a single-task global sort.

    Rows are range-partitioned by the order columns and sorted within partitions, then checkpointed so the
    layout is fixed. Per-partition counts (one small row per partition) give each partition its offset, and
    ``monotonically_increasing_id`` (partition index in the high bits, position in the low bits) gives each row
    its place, so numbering is one narrow projection.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(df.repartitionByRange(n_parts, *[F.col(c).asc_nulls_first() for c in order])
                         .sortWithinPartitions(*[F.col(c).asc_nulls_first() for c in order]))
    counts = {r["p"]: r["n"] for r in
              ranged.groupBy(F.spark_partition_id().alias("p")).agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, running = [], start
    for p in range(ranged.rdd.getNumPartitions()):
        offsets.append(running)
        running += counts.get(p, 0)
    mid = F.monotonically_increasing_id()
    pid = F.shiftright(mid, 33).cast("int")
    position = mid - F.shiftleft(pid.cast("long"), 33)
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets] or [F.lit(0).cast("long")]), pid + 1)
    return ranged.withColumn(id_col, offset + position + 1)


def latest_staged(staged: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The winning staged row per natural key: greatest ``order``, then the remaining columns, for a stable pick.

    The compared columns are the whole row but its key, so each row is shuffled once and not beside a copy of itself.
    """
    ranked = [*order, *[c for c in staged.columns if c not in key and c not in order]]
    winners = staged.groupBy(*key).agg(F.max(F.struct(*ranked)).alias("_w"))
    return winners.select(*[F.col(c) if c in key else F.col(f"_w.{c}").alias(c) for c in staged.columns])


def upsert_dimension(current: DataFrame | None, winners: DataFrame, key: Sequence[str], id_col: str,
                     value_cols: Sequence[str], keep_on_update: Sequence[str] = ()) -> DataFrame:
    """New dimension snapshot: unchanged rows kept, matched keys updated (keeping id and ``keep_on_update``),
    and new keys numbered from the current maximum id in natural-key order.

    ``key`` matching is null-safe, so places with null parts are still one key.
    """
    out_cols = [id_col, *key, *value_cols]
    if current is None:
        max_id = 0
        matched = winners.limit(0).withColumn(id_col, F.lit(None).cast("long"))
        unchanged = None
        new = winners
    else:
        max_id = current.agg(F.max(id_col)).first()[0] or 0
        cond = None
        for k in key:
            c = current[k].eqNullSafe(winners[k])
            cond = c if cond is None else cond & c
        pairs = winners.alias("w").join(current.alias("c"), cond, "left")
        matched = pairs.where(F.col(f"c.{id_col}").isNotNull()).select(
            F.col(f"c.{id_col}").alias(id_col), *[F.col(f"w.{k}").alias(k) for k in key],
            *[(F.col(f"c.{v}") if v in keep_on_update else F.col(f"w.{v}")).alias(v) for v in value_cols])
        new = pairs.where(F.col(f"c.{id_col}").isNull()).select(*[F.col(f"w.{c}").alias(c)
                                                                   for c in [*key, *value_cols]])
        unchanged = current.alias("c").join(winners.alias("w"), cond, "left_anti").select(*out_cols)
    numbered = assign_surrogate_ids(new, list(key), id_col, int(max_id)).select(*out_cols)
    parts = [matched.select(*out_cols), numbered] + ([unchanged] if unchanged is not None else [])
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result
