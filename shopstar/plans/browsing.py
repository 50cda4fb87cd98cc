"""Browsing behaviour: how far sessions and customers get through the shopping funnel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.sources.tables import read_table

# The funnel's steps, in order; other action types (signup, error) are not steps.
FUNNEL_STEPS = ["view", "add_to_cart", "add_to_wishlist", "remove_from_cart", "start_checkout"]


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions and customers reaching each browsing action; always five rows, zero when nobody did.

    Action entries are flattened with a generator and counted with exact distinct counts, which Spark plans as a
    partial de-duplication by (step, session) before the small final count, so no step forms a hot task.
    """
    events = read_table(spark, data_dir, "browsing_history").select("session_id", "customer_key", "actions")
    acts = events.select("session_id", "customer_key", F.explode("actions").alias("a")).select(
        "session_id", "customer_key", F.col("a.action_type").alias("action_type"))
    acts = acts.where(F.col("action_type").isin(FUNNEL_STEPS))
    counts = acts.groupBy("action_type").agg(F.count_distinct("session_id").alias("sessions"),
                                             F.count_distinct("customer_key").alias("customers"))
    steps = spark.createDataFrame([(i + 1, s) for i, s in enumerate(FUNNEL_STEPS)], "step int, action_type string")
    return steps.join(counts, "action_type", "left").select(
        "step", "action_type", F.coalesce("sessions", F.lit(0)).cast("long").alias("sessions"),
        F.coalesce("customers", F.lit(0)).cast("long").alias("customers"))


# ---------------------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) over the same tables, registered as views under their names.

CONVERSION_FUNNEL_SQL = """
WITH s(step, action_type) AS (VALUES (1, 'view'), (2, 'add_to_cart'), (3, 'add_to_wishlist'),
                                     (4, 'remove_from_cart'), (5, 'start_checkout')),
a AS (SELECT session_id, customer_key, unnest(actions).action_type AS action_type FROM browsing_history),
c AS (SELECT action_type, count(DISTINCT session_id) AS sessions, count(DISTINCT customer_key) AS customers
      FROM a GROUP BY action_type)
SELECT CAST(s.step AS INTEGER) AS step, s.action_type, coalesce(c.sessions, 0) AS sessions,
       coalesce(c.customers, 0) AS customers
FROM s LEFT JOIN c USING (action_type)
"""
