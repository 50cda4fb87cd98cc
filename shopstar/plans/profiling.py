"""Profiles of the source tables, as a data team runs them before any analysis."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from shopstar.functions.dedupe import distinct_by
from shopstar.functions.stats import HISTOGRAM_SQL_TEMPLATE
from shopstar.operators import profile
from shopstar.sources.tables import SOURCE_COLUMNS, SOURCE_TABLES, read_table

NUMERIC_COLUMNS = ["total_amount", "discount_amount", "tax_amount", "shipping_amount", "created_at"]
CATEGORICAL_COLUMNS = ["category", "subcategory", "brand", "supplier"]


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.table_counts(spark, {t: partial(read_table, spark, data_dir, t) for t in SOURCE_TABLES})


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.describe_numeric(read_table(spark, data_dir, "transactions"), NUMERIC_COLUMNS)


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.describe_categorical(read_table(spark, data_dir, "products"), CATEGORICAL_COLUMNS)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [profile.null_counts(read_table(spark, data_dir, t), t) for t in SOURCE_TABLES]
    return reduce(DataFrame.unionByName, parts)


def cardinality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.cardinality_profile(read_table(spark, data_dir, "transactions"))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.value_counts(read_table(spark, data_dir, "browsing_history"), "device")


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.column_histogram(read_table(spark, data_dir, "browsing_history"), "time_spent_seconds", 30)


def density(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.density(read_table(spark, data_dir, "products"), "unit_price", 200)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.box_stats(read_table(spark, data_dir, "browsing_history"), "time_spent_seconds", by="device")


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    tx = distinct_by(read_table(spark, data_dir, "transactions"), "transaction_id")
    return profile.preview(tx, "transaction_id", 5)


# ---------------------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) over the same tables, registered as views under their names.

DESCRIBE_NUMERIC_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", count(x) AS count, avg(x) AS mean, {'NULL::DOUBLE' if c == 'created_at'
    else 'stddev_samp(x)'} AS std, min(x) AS min, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50,
    quantile_cont(x, 0.75) AS q75, max(x) AS max
FROM (SELECT {'epoch_us(created_at) / 1e6' if c == 'created_at' else f'CAST({c} AS DOUBLE)'} AS x FROM transactions)"""
    for c in NUMERIC_COLUMNS)

DESCRIBE_CATEGORICAL_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", CAST(sum(n) AS BIGINT) AS count, count(*) AS "unique",
    arg_min(v, (-n, v)) AS top, max(n) AS freq
FROM (SELECT {c} AS v, count(*) AS n FROM products WHERE {c} IS NOT NULL GROUP BY 1)"""
    for c in CATEGORICAL_COLUMNS)

VALUE_COUNTS_SQL = """
SELECT device AS value, count(*) AS count, count(*) / sum(count(*)) OVER () AS share
FROM browsing_history WHERE device IS NOT NULL GROUP BY 1
"""

BOX_STATS_SQL = """
WITH v AS (SELECT device, CAST(time_spent_seconds AS DOUBLE) AS x FROM browsing_history
           WHERE device IS NOT NULL AND time_spent_seconds IS NOT NULL),
q AS (SELECT device, count(x) AS count, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM v GROUP BY device)
SELECT q.device, q.count, q.q1, q.median, q.q3,
       min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
       max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
       count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS outliers
FROM v JOIN q USING (device) GROUP BY q.device, q.count, q.q1, q.median, q.q3
"""

PREVIEW_ROWS_SQL = "SELECT DISTINCT * FROM transactions ORDER BY transaction_id LIMIT 5"

HISTOGRAM_SQL = HISTOGRAM_SQL_TEMPLATE.format(
    ctes="", values="SELECT CAST(time_spent_seconds AS DOUBLE) AS x FROM browsing_history "
                    "WHERE time_spent_seconds IS NOT NULL", bins=30, count_name="count")

DENSITY_SQL = """
WITH v AS (SELECT CAST(unit_price AS DOUBLE) AS x FROM products WHERE unit_price IS NOT NULL),
s AS (SELECT count(x) AS n, stddev_samp(x) * pow(count(x), -0.2) AS h, min(x) AS mn, max(x) AS mx FROM v),
g AS (SELECT CAST(j AS INTEGER) AS point,
             CASE WHEN j = 199 THEN mx ELSE j * ((mx - mn) / 199) + mn END AS gx, n, h FROM s, range(0, 200) t(j)
      WHERE n >= 2 AND mx > mn)
SELECT point, gx AS x, sum(exp(-((gx - x) / h) * ((gx - x) / h) / 2)) / (n * h * sqrt(2 * pi())) AS density
FROM g, v GROUP BY point, gx, n, h
"""

TABLE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS \"table\", count(*) AS \"rows\", CAST({len(SOURCE_COLUMNS[t])} AS INTEGER) AS \"columns\", "
    f"CAST(NULL AS VARCHAR) AS error FROM {t}" for t in SOURCE_TABLES)

NULL_COUNTS_SQL = "SELECT * FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS \"table\", '{c}' AS \"column\", count(*) FILTER (WHERE \"{c}\" IS NULL) AS nulls FROM {t}"
    for t in SOURCE_TABLES for c in SOURCE_COLUMNS[t]) + "\n) WHERE nulls > 0"
