"""What each buyer will spend in the next year."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.functions.quantiles import quantiles
from shopstar.plans.customers import purchases
from shopstar.session import materialize
from shopstar.sources.tables import read_table

CUTOFF, HORIZON_DAYS = dt.datetime(2025, 1, 1), 365
#: Groups of buyers by past spend; the last one holds the largest 2 %.
GROUP_ENDS = [*(i / 25 for i in range(1, 25)), 0.98]


def spend_around(tx: DataFrame, cutoff: dt.datetime, days: int) -> DataFrame:
    """``customer_id, last, next``: each buyer's spend in the ``days`` before ``cutoff`` and in those from it on.

    Buyers are those with a transaction before the cutoff.
    """
    at, span = F.lit(cutoff).cast("timestamp_ntz"), F.expr(f"INTERVAL {int(days)} DAYS")
    amount = lambda inside: F.coalesce(F.sum(F.when(inside, F.col("total_amount"))), F.lit(0)).cast("decimal(22,2)")
    when = F.col("created_at")
    return (tx.groupBy("customer_id").agg(F.min("created_at").alias("first"), amount((when >= at - span) & (when < at)).alias("last"),
                                          amount((when >= at) & (when < at + span)).alias("next"))
            .where(F.col("first") < at).drop("first"))


def lifetime_value(tx: DataFrame, cutoff: dt.datetime = CUTOFF, days: int = HORIZON_DAYS) -> DataFrame:
    """``customer_id, predicted_spend, actual_spend`` over the ``days`` from ``cutoff`` on, per buyer before it.

    The model is what the period before taught: buyers are grouped by what they had spent a period earlier, and a group's
    median spend in the period that followed is the forecast for those who are in that group now. The largest
    spenders keep their own level, times their group's growth. Nothing from the cutoff on enters a forecast. Without
    an earlier period, past spend is the forecast.
    """
    past = materialize(spend_around(tx.where(F.col("created_at") < F.lit(cutoff).cast("timestamp_ntz")),
                                    cutoff - dt.timedelta(days=days), days))
    now = spend_around(tx, cutoff, days)
    last = F.greatest(F.col("last").cast("double"), F.lit(0.0))
    ends = sorted(set(quantiles(past.select(last.alias("x")), "x", GROUP_ENDS) or []))
    if not ends:
        return now.select("customer_id", last.alias("predicted_spend"), F.col("next").alias("actual_spend"))
    group = sum((F.when(last >= end, 1).otherwise(0) for end in ends), F.lit(0))
    learnt = {r["group"]: r for r in past.groupBy(group.alias("group")).agg(
        F.percentile_approx(F.col("next").cast("double"), 0.5, 10_000).alias("median"),
        (F.sum("next") / F.sum("last")).cast("double").alias("growth")).collect()}  # one row for each group
    forecast = F.lit(None).cast("double")
    for i in range(len(ends) + 1):
        row = learnt.get(i)
        value = last if row is None else last * (row["growth"] or 0.0) if i == len(ends) else F.lit(row["median"])
        forecast = F.when(group == i, value).otherwise(forecast)
    return now.select("customer_id", F.greatest(forecast, F.lit(0.0)).alias("predicted_spend"), F.col("next").alias("actual_spend"))


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifetime_value(purchases(read_table(spark, data_dir, "transactions")))
