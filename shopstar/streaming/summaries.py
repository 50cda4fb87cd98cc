"""Continuously maintained summaries: browsing sessions, hourly sales and daily cart outcomes.

Each reads its table as a file stream (new Parquet files in the folder are new input, in arrival order), with no
watermark: rows may be hours or days late and every row still counts. Repeated rows are removed by streaming
de-duplication, whose seen-key state lives in RocksDB; the aggregates are updated per micro-batch and upserted
into a sink table (see ``shopstar.streaming.sink``). A stop and restart from the checkpoint neither loses nor
double-counts rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.session import new_work_dir
from shopstar.streaming import sink

SESSIONS_SCHEMA = ("session_id string, customer_key string, started_at timestamp_ntz, ended_at timestamp_ntz, "
                   "visits bigint, products bigint, time_spent bigint, actions bigint")
HOURLY_SCHEMA = "window_start timestamp_ntz, transaction_count bigint, total_sales decimal(22,2)"
CARTS_SCHEMA = "day date, status string, carts bigint, units bigint, cart_value double"


#: File bytes of one micro-batch, so that a backlog is worked off in parts.
BATCH_BYTES = 64 << 30


def table_stream(spark: SparkSession, directory: str, schema, glob: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """New Parquet files matching ``glob`` in ``directory``, read as a stream with a fixed schema.

    A match may also be a folder of part files, as Spark writes a table; each new part is new input then.
    A micro-batch takes files up to ``batch_bytes``, and one file at least.
    """
    return (spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
            .parquet(_matches(directory, glob)))


def _matches(directory: str, glob: str) -> str:
    """``glob`` in ``directory`` as a pattern even if it is a plain name: a stream takes a plain path for a folder."""
    return f"{directory.rstrip('/')}/{{{glob}}}"


def session_summary(events: DataFrame) -> DataFrame:
    """Per browsing session: first customer, start, end, distinct visits, distinct products, time and actions.

    A session holds a bounded number of visits, so its product set is small.
    """
    actions = F.coalesce(F.size("actions"), F.lit(0))
    return (events.dropDuplicates().where(F.col("session_id").isNotNull())
            .groupBy("session_id")
            .agg(F.min("customer_key").alias("customer_key"), F.min("timestamp").alias("started_at"),
                 F.max("timestamp").alias("ended_at"), F.count(F.lit(1)).alias("visits"),
                 F.size(F.collect_set("product_key")).cast("long").alias("products"),
                 F.coalesce(F.sum("time_spent_seconds"), F.lit(0)).cast("long").alias("time_spent"),
                 F.sum(actions).cast("long").alias("actions")))


def hourly_sales(transactions: DataFrame) -> DataFrame:
    """Per clock hour of ``created_at``: distinct transactions and their sales."""
    tx = transactions.select("transaction_id", "created_at", "total_amount").dropDuplicates(["transaction_id"])
    return (tx.groupBy(F.window("created_at", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("transaction_count"), F.sum("total_amount").alias("total_sales"))
            .select(F.col("w.start").cast("timestamp_ntz").alias("window_start"), "transaction_count",
                    "total_sales"))


def _cart_units(items: Column) -> Column:
    return F.aggregate(items, F.lit(0).cast("long"), lambda acc, i: acc + F.coalesce(i["quantity"], F.lit(0)))


def _cart_value(items: Column) -> Column:
    return F.aggregate(items, F.lit(0.0),
                       lambda acc, i: acc + F.coalesce(i["quantity"] * i["price_at_add"], F.lit(0.0)))


def cart_outcomes(carts: DataFrame) -> DataFrame:
    """Per day of creation and status as stored: carts, units and value (quantity times price at add)."""
    c = carts.select("cart_id", "created_at", "status", "items").dropDuplicates(["cart_id"])
    return (c.groupBy(F.to_date("created_at").alias("day"), "status")
            .agg(F.count(F.lit(1)).alias("carts"),
                 F.coalesce(F.sum(_cart_units(F.col("items"))), F.lit(0)).cast("long").alias("units"),
                 F.coalesce(F.sum(_cart_value(F.col("items"))), F.lit(0.0)).alias("cart_value")))


def _run(spark: SparkSession, directory: str, glob: str, table: str, build, keys, schema, out_dir: str | None):
    sink.use_rocksdb_state(spark)
    out_dir = out_dir or new_work_dir(spark, f"{table}_stream")
    source_schema = spark.read.parquet(_matches(directory, glob)).schema
    stream = table_stream(spark, directory, source_schema, glob)
    sink.run_until_caught_up(build(stream), f"{out_dir}/table", f"{out_dir}/checkpoint")
    return sink.current_table(spark, f"{out_dir}/table", keys, schema)


def browsing_sessions_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             glob: str = "browsing_history.parquet") -> DataFrame:
    return _run(spark, data_dir, glob, "browsing_sessions", session_summary, ["session_id"], SESSIONS_SCHEMA,
                out_dir)


def hourly_sales_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        glob: str = "transactions.parquet") -> DataFrame:
    return _run(spark, data_dir, glob, "hourly_sales", hourly_sales, ["window_start"], HOURLY_SCHEMA, out_dir)


def cart_outcomes_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         glob: str = "carts.parquet") -> DataFrame:
    return _run(spark, data_dir, glob, "cart_outcomes", cart_outcomes, ["day", "status"], CARTS_SCHEMA, out_dir)


# ---------------------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) over the same tables, registered as views under their names.

BROWSING_SESSIONS_STREAM_SQL = """
WITH d AS (SELECT DISTINCT * FROM browsing_history WHERE session_id IS NOT NULL)
SELECT session_id, min(customer_key) AS customer_key, min("timestamp") AS started_at, max("timestamp") AS ended_at,
       count(*) AS visits, count(DISTINCT product_key) AS products,
       CAST(coalesce(sum(time_spent_seconds), 0) AS BIGINT) AS time_spent,
       CAST(sum(coalesce(len(actions), 0)) AS BIGINT) AS actions
FROM d GROUP BY session_id
"""

HOURLY_SALES_STREAM_SQL = """
WITH t AS (SELECT DISTINCT transaction_id, created_at, total_amount FROM transactions)
SELECT date_trunc('hour', created_at) AS window_start, count(*) AS transaction_count,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_sales
FROM t GROUP BY 1
"""

CART_OUTCOMES_STREAM_SQL = """
WITH c AS (SELECT DISTINCT ON (cart_id) cart_id, created_at, status, items FROM carts)
SELECT CAST(created_at AS DATE) AS day, status, count(*) AS carts,
       CAST(coalesce(sum(coalesce(list_sum(list_transform(items, lambda i: coalesce(i.quantity, 0))), 0)), 0)
            AS BIGINT) AS units,
       coalesce(sum(coalesce(list_sum(list_transform(items, lambda i: coalesce(i.quantity * i.price_at_add, 0.0))),
                             0.0)), 0.0) AS cart_value
FROM c GROUP BY 1, 2
"""
