"""Loading the newest landed file of each entity into staging tables and document collections."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar import schemas
from shopstar.operators.warehouse import batch_id_of
from shopstar.plans.landing import RUN_TS, latest_files
from shopstar.session import new_work_dir
from shopstar.sources import landed
from shopstar.sources.batches import replace_batch
from shopstar.sources.tables import read_table


@dataclass(frozen=True)
class Target:
    """Where an entity's records go, what they must have, and landed names of columns that staging names otherwise."""
    name: str
    entity: str
    required: tuple[str, ...]
    landed_names: dict[str, str] = field(default_factory=dict)

    @property
    def is_collection(self) -> bool:
        return self.name.startswith("collection_")


TARGETS = [
    Target("stg_customer", "customers", ("customer_key",), {"create_date": "created_at", "update_date": "updated_at"}),
    Target("collection_customers", "customers", ("customer_key",)),
    Target("stg_product", "products", ("product_key", "product_name")),
    Target("collection_products", "products", ("product_key", "product_name")),
    Target("stg_transaction", "transactions", ("transaction_key",), {"transaction_date": "created_at"}),
    Target("stg_transaction_item", "transaction_items", ("transaction_key", "product_key")),
]


def _fault(target: Target) -> Column:
    """Why a record is rejected, or null."""
    reason = F.when(~F.col("ok"), F.lit("malformed"))
    for key in target.required:
        reason = reason.when(F.coalesce(F.col("record")[key], F.lit("")) == "", F.lit(f"{key} is missing"))
    return reason


def _shaped(target: Target, records: DataFrame, columns: list[str], source: str, run_ts: dt.datetime) -> DataFrame:
    """Records as the target keeps them: a staging table's declared columns, or a document with all its fields."""
    value, now = F.col("record"), F.lit(run_ts).cast("timestamp_ntz")
    stamps = [F.lit(source).alias("source"), F.lit(batch_id_of(run_ts)).alias("batch_id")]
    if target.is_collection:
        declared = {c.name: schemas.spark_type(c) for c in schemas.ENTITIES[target.entity]} | {"created_at": "timestamp_ntz"}
        fields = [value[c].try_cast(declared.get(c, "string")).alias(c) for c in columns if c != "created_at"]
        created = F.coalesce(value["created_at"].try_cast("timestamp_ntz"), now).alias("created_at")
        return records.select(*fields, created, now.alias("imported_at"), *stamps)
    lineage = {c.name for c in schemas.LINEAGE}
    fields = [value[target.landed_names.get(c.name, c.name)].try_cast(schemas.spark_type(c)).alias(c.name)
              for c in schemas.STAGING[target.name] if c.name not in lineage]
    return records.select(*fields, now.alias("processed_at"), *stamps)


def load_newest(files: DataFrame, store: str, source: str = "landed_files", run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Loads the newest non-empty file of each entity and returns one report row for each of the six targets.

    Files are parsed once, for all targets. A target's batch is replaced as a whole, so a rerun changes nothing and a
    failed load leaves what was there. Malformed records and those without a required key go to ``_quarantine`` below
    the store, with reason and file; an entity without files is reported as skipped. Repeated records all load.
    """
    spark, batch = files.sparkSession, batch_id_of(run_ts)
    chosen = latest_files(files)
    names = {r["entity"]: r["file_name"] for r in chosen.select("entity", "file_name").collect()}  # one for each entity
    parsed = landed.parse_records(chosen).withColumn("batch_id", F.lit(batch))
    records = replace_batch(parsed, f"{store}/_records", batch)
    columns, report = landed.entity_columns(records), []
    for target in TARGETS:
        rows = records.where(F.col("entity") == target.entity).withColumn("reason", _fault(target))
        read, rejected = rows.agg(F.count(F.lit(1)), F.count("reason")).first()
        good = _shaped(target, rows.where("reason IS NULL"), columns.get(target.entity, []), source, run_ts)
        bad = rows.where("reason IS NOT NULL").select("file_path", "record_no", "reason", "raw", "batch_id")
        if read:
            replace_batch(bad, f"{store}/_quarantine/{target.name}", batch)
            replace_batch(good, f"{store}/{target.name}", batch)
        report.append((target.name, target.entity, names.get(target.entity), read, read - rejected, rejected,
                       "loaded" if read else "skipped"))
    return spark.createDataFrame(report, "target string, entity string, file_name string, rows_read bigint, "
                                         "rows_loaded bigint, rows_rejected bigint, status string")


def load_newest_files(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    files = read_table(spark, data_dir, "landed_files").select("file_id", "file_path", "file_name", "entity", "content")
    return load_newest(files, store or new_work_dir(spark, "newest"))
