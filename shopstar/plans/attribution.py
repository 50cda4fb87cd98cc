"""Which site brought the customer to the shop: sales credited to the latest visit before them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstar.functions.dedupe import distinct_by
from shopstar.sources.tables import read_table

REACH_HOURS = 720


def referring_site(referer) -> F.Column:
    """The referer's host in lower case; ``direct`` without a referer, ``other`` if it names no host."""
    host = F.lower(F.regexp_extract(referer, r"(?s)^.*?://([^/?#]*)", 1))
    return F.when(F.coalesce(referer, F.lit("")) == "", "direct").when(host == "", "other").otherwise(host)


def latest_before(events: DataFrame, marks: DataFrame, key: str, value: str) -> DataFrame:
    """``events`` with ``found_at`` and ``found``: time and ``value`` of the latest of ``marks`` at or before ``at``.

    Both have ``key`` and ``at``; of marks at the same time the least ``value`` counts. No event is paired with a mark:
    within an hour of one key they are put in order together, after the last mark of the hours before. A key's hours
    are ordered by themselves, and there are only as many as the calendar has, so a key with a third of all rows is
    spread over its hours.
    """
    hour = F.date_trunc("hour", "at")
    marks = marks.groupBy(key, "at").agg(F.min(value).alias("found")).withColumn("hour", hour)
    events = events.withColumn("hour", hour)
    mark = F.struct(F.col("at").alias("found_at"), "found")
    hours = (marks.select(key, "hour", mark.alias("mark"))
             .unionByName(events.select(key, "hour").distinct(), allowMissingColumns=True)
             .groupBy(key, "hour").agg(F.max("mark").alias("last")))
    before = Window.partitionBy(key).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select(key, "hour", F.last("last", ignorenulls=True).over(before).alias("mark")).where("mark IS NOT NULL")
    known = carried.select(key, "hour", F.col("mark.found_at").alias("at"), "mark").unionByName(
        marks.select(key, "hour", "at", mark.alias("mark")))
    so_far = Window.partitionBy(key, "hour").orderBy("at", F.col("is_event")).rowsBetween(Window.unboundedPreceding, 0)
    merged = known.withColumn("is_event", F.lit(False)).unionByName(events.withColumn("is_event", F.lit(True)), allowMissingColumns=True)
    return (merged.withColumn("mark", F.last("mark", ignorenulls=True).over(so_far)).where("is_event")
            .select(*[c for c in events.columns if c != "hour"], "mark.found_at", "mark.found"))


def sales_attribution(spark: SparkSession, data_dir: str, reach_hours: int = REACH_HOURS) -> DataFrame:
    """Transactions and sales per referring site of the customer's latest visit, at most ``reach_hours`` before the sale.

    Sales without such a visit, or without a known customer, count under ``none``; returns are added like purchases.
    """
    sales = distinct_by(read_table(spark, data_dir, "transactions").select("transaction_id", "customer_id", "total_amount",
                                                                           "created_at"), "transaction_id")
    keys = distinct_by(read_table(spark, data_dir, "customers").select("customer_id", "customer_key"), "customer_id")
    sales = sales.join(keys, "customer_id", "left").select("customer_key", F.col("created_at").alias("at"), "total_amount")
    visits = read_table(spark, data_dir, "browsing_history").select("customer_key", F.col("timestamp").alias("at"),
                                                                    referring_site(F.col("referer")).alias("source"))
    known = latest_before(sales.where("customer_key IS NOT NULL"), visits, "customer_key", "source")
    recent = F.col("at") <= F.col("found_at") + F.expr(f"INTERVAL {int(reach_hours)} HOURS")
    credited = known.select("total_amount", F.when(recent, F.col("found")).alias("source")).unionByName(
        sales.where("customer_key IS NULL").select("total_amount"), allowMissingColumns=True)
    return credited.groupBy(F.coalesce("source", F.lit("none")).alias("source")).agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("total_amount").cast("decimal(22,2)").alias("sales"))


SALES_ATTRIBUTION_SQL = r"""
WITH h AS (SELECT customer_key, timestamp AS seen, referer, lower(regexp_extract(referer, '^[\s\S]*?://([^/?#]*)', 1)) AS host
           FROM browsing_history),
v AS (SELECT customer_key, seen, min(CASE WHEN coalesce(referer, '') = '' THEN 'direct' WHEN host = '' THEN 'other' ELSE host END)
             AS source FROM h GROUP BY customer_key, seen),
k AS (SELECT DISTINCT customer_id, customer_key FROM customers),
t AS (SELECT DISTINCT ON (transaction_id) transaction_id, customer_key, total_amount, created_at
      FROM transactions LEFT JOIN k USING (customer_id)),
a AS (SELECT t.*, CASE WHEN t.created_at <= v.seen + INTERVAL 720 HOURS THEN v.source END AS source
      FROM t ASOF LEFT JOIN v ON t.customer_key = v.customer_key AND t.created_at >= v.seen)
SELECT coalesce(source, 'none') AS source, count(*) AS transactions, sum(total_amount) AS sales FROM a GROUP BY 1
"""
