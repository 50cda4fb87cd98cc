"""Customers that are one person under several ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.functions.components import components
from shopstar.session import materialize
from shopstar.sources.tables import read_table


def identities(customers: DataFrame) -> DataFrame:
    """``customer_id, identity_id, members``: customers who share an email in any of their rows, directly or in a chain.

    Emails are compared without surrounding white space and case; null and blank ones link nobody. An identity is named
    by its smallest customer id. Each email links its customers to the smallest of them, so an address that a third
    of the customers share gives as many links as customers, not pairs.
    """
    email = F.lower(F.regexp_replace("email", r"^\s+|\s+$", ""))
    used = materialize(customers.select("customer_id", email.alias("email")).where("customer_id IS NOT NULL").distinct())
    shared = used.where("email != ''")
    first = shared.groupBy("email").agg(F.min("customer_id").alias("first"))
    links = shared.join(first, "email").where("customer_id != first").select("customer_id", "first")
    found = used.select("customer_id").distinct().join(components(links).withColumnRenamed("node", "customer_id"), "customer_id", "left")
    named = materialize(found.select("customer_id", F.coalesce("root", "customer_id").alias("identity_id")))
    return named.join(named.groupBy("identity_id").agg(F.count(F.lit(1)).alias("members")), "identity_id").select(
        "customer_id", "identity_id", "members")


def customer_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    return identities(read_table(spark, data_dir, "customers").select("customer_id", "email"))


CUSTOMER_IDENTITIES_SQL = r"""
WITH RECURSIVE e AS (SELECT DISTINCT customer_id, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email FROM customers),
l AS (SELECT DISTINCT a.customer_id AS a, b.customer_id AS b FROM e a JOIN e b USING (email) WHERE email <> ''),
r AS (SELECT DISTINCT customer_id AS a, customer_id AS b FROM e UNION SELECT r.a, l.b FROM r JOIN l ON r.b = l.a),
i AS (SELECT a AS customer_id, min(b) AS identity_id FROM r GROUP BY a)
SELECT customer_id, identity_id, count(*) OVER (PARTITION BY identity_id) AS members FROM i
"""
