"""Sales over time and place: daily, monthly, weekday and hourly sales, payment and channel mix, geography,
amount and basket-size distributions.

A transaction is one distinct ``transaction_id``; returns are sales with their positive amounts. Every report
first prunes the transactions to the columns it needs, removes copies with one shuffle by id, and then
aggregates with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstar.functions.dedupe import distinct_by
from shopstar.functions.stats import distribution_report, distribution_sql
from shopstar.sources.tables import read_table

# English day names, Monday first, as the weekday report lists them.
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def distinct_transactions(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    tx = read_table(spark, data_dir, "transactions").select("transaction_id", *columns)
    return distinct_by(tx, "transaction_id")


def _count_and_sales(df: DataFrame, *keys) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("transaction_count"),
                                 F.sum("total_amount").alias("total_sales"))


def add_time_parts_frame(df: DataFrame, ts: str = "created_at") -> DataFrame:
    """Adds calendar date, month (yyyy-MM), English weekday name and hour of a timestamp column."""
    return df.withColumns({
        "date": F.to_date(ts),
        "month": F.date_format(ts, "yyyy-MM"),
        "day_of_week": F.date_format(ts, "EEEE"),
        "hour": F.hour(ts).cast("int"),
    })


def daily_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    tx = distinct_transactions(spark, data_dir, "created_at")
    return tx.groupBy(F.to_date("created_at").alias("date")).agg(F.count(F.lit(1)).alias("transaction_count"))


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    tx = distinct_transactions(spark, data_dir, "created_at", "total_amount")
    return _count_and_sales(tx, F.date_format("created_at", "yyyy-MM").alias("month"))


def weekday_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Always seven rows, Monday (1) to Sunday (7); null measures for a weekday without sales."""
    tx = distinct_transactions(spark, data_dir, "created_at", "total_amount")
    sales = _count_and_sales(tx, (F.weekday("created_at") + 1).cast("int").alias("day_number"))
    days = spark.createDataFrame([(i + 1, d) for i, d in enumerate(WEEKDAYS)], "day_number int, day_of_week string")
    return days.join(sales, "day_number", "left").select("day_number", "day_of_week", "transaction_count",
                                                         "total_sales")


def hourly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    tx = distinct_transactions(spark, data_dir, "created_at", "total_amount")
    return _count_and_sales(tx, F.hour("created_at").cast("int").alias("hour"))


def add_time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    tx = distinct_transactions(spark, data_dir, "created_at")
    return add_time_parts_frame(tx).select("transaction_id", "date", "month", "day_of_week", "hour")


def add_date_keys_frame(df: DataFrame, ts: str = "created_at") -> DataFrame:
    """Adds the warehouse keys of a timestamp: ``date_id`` (yyyyMMdd as int) and ``transaction_time`` (HH:mm:ss)."""
    return df.withColumns({"date_id": F.date_format(ts, "yyyyMMdd").cast("int"),
                           "transaction_time": F.date_format(ts, "HH:mm:ss")})


def add_date_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction's date key and time of day, derived from ``created_at`` (stored ones are ignored)."""
    tx = distinct_transactions(spark, data_dir, "created_at")
    return add_date_keys_frame(tx).select("transaction_id", "date_id", "transaction_time")


def date_dimension_frame(spark: SparkSession, start, end) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive (none when end is before start).

    Sunday is day 0, weeks are ISO weeks, Saturday and Sunday are the weekend; holidays are not known here. Days
    come from ``spark.range``, so the calendar is generated in parallel, not in one task.
    """
    n = (end - start).days + 1 if start is not None and end is not None else 0
    days = spark.range(0, max(n, 0)).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("full_date"))
    dow = (F.dayofweek("full_date") - 1).cast("int")
    return days.select(
        F.date_format("full_date", "yyyyMMdd").cast("int").alias("date_id"), "full_date",
        dow.alias("day_of_week"), F.date_format("full_date", "EEEE").alias("day_name"),
        F.dayofmonth("full_date").alias("day_of_month"), F.dayofyear("full_date").alias("day_of_year"),
        F.weekofyear("full_date").alias("week_of_year"), F.month("full_date").alias("month_number"),
        F.date_format("full_date", "MMMM").alias("month_name"), F.quarter("full_date").alias("quarter"),
        F.year("full_date").alias("year"), dow.isin(0, 6).alias("is_weekend"), F.lit(False).alias("is_holiday"),
        F.lit(None).cast("string").alias("holiday_name"))


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The date table over the days the transactions span."""
    span = read_table(spark, data_dir, "transactions").agg(
        F.to_date(F.min("created_at")).alias("lo"), F.to_date(F.max("created_at")).alias("hi")).first()
    return date_dimension_frame(spark, span["lo"], span["hi"])


def _mix(tx: DataFrame, col: str) -> DataFrame:
    counts = tx.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("transaction_count"))
    # The window runs over the aggregated result: one row per distinct method.
    return counts.withColumn("share", F.col("transaction_count") / F.sum("transaction_count").over(Window.partitionBy()))


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return _mix(distinct_transactions(spark, data_dir, "payment_method"), "payment_method")


def channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    tx = distinct_transactions(spark, data_dir, "channel")
    return tx.where(F.col("channel").isNotNull()).groupBy("channel").agg(F.count(F.lit(1)).alias("transaction_count"))


def join_locations(tx: DataFrame, locations: DataFrame, *place_cols: str) -> DataFrame:
    """Transactions with the place columns of their location; unknown and null locations drop out.

    A null key never matches. The location table is small; the planner's size check broadcasts it, and AQE
    re-checks at run time, so no hint is forced here.
    """
    return tx.join(locations.select("location_id", *place_cols), "location_id")


def _with_place(spark: SparkSession, data_dir: str, *place_cols: str) -> DataFrame:
    tx = distinct_transactions(spark, data_dir, "location_id", "total_amount")
    return join_locations(tx, read_table(spark, data_dir, "locations"), *place_cols)


def sales_by_country(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    joined = _with_place(spark, data_dir, "country").where(F.col("country").isNotNull())
    return (_count_and_sales(joined, "country")
            .withColumn("avg_transaction_value", F.col("total_sales").cast("double") / F.col("transaction_count"))
            .orderBy(F.desc("total_sales"), F.asc("country")).limit(k))


def sales_by_state(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    joined = _with_place(spark, data_dir, "country", "state").where(
        F.col("country").isNotNull() & F.col("state").isNotNull())
    return (_count_and_sales(joined, "country", "state")
            .orderBy(F.desc("total_sales"), F.asc("country"), F.asc("state")).limit(k))


def amount_distribution(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    return distribution_report(distinct_transactions(spark, data_dir, "total_amount"), "total_amount", bins)


def basket_size_stats(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Distribution of lines (not units) per transaction id found in the lines."""
    items = distinct_by(read_table(spark, data_dir, "transaction_items").select("transaction_item_id",
                                                                                 "transaction_id"),
                        "transaction_item_id")
    sizes = items.where(F.col("transaction_id").isNotNull()).groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("lines"))
    return distribution_report(sizes, "lines", bins)


APPROX_QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def approx_amount_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna quantiles of transaction amount: rank error at most n / accuracy, in one mergeable
    sketch per partition. Meant for fact tables too large for the exact report."""
    tx = distinct_transactions(spark, data_dir, "total_amount")
    qs = F.array(*[F.lit(q) for q in APPROX_QUANTILES])
    est = tx.agg(F.percentile_approx(F.col("total_amount").cast("double"), APPROX_QUANTILES, accuracy).alias("v"))
    return est.select(F.explode(F.arrays_zip(qs.alias("q"), F.col("v").alias("value"))).alias("z")).select(
        F.col("z.q").alias("q"), F.col("z.value").alias("value"))


# ---------------------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) over the same tables, registered as views under their names.

_TX = "WITH tx AS (SELECT DISTINCT * FROM transactions)\n"

DAILY_TRANSACTIONS_SQL = _TX + "SELECT CAST(created_at AS DATE) AS date, count(*) AS transaction_count FROM tx GROUP BY 1"

MONTHLY_SALES_SQL = _TX + """
SELECT strftime(created_at, '%Y-%m') AS month, count(*) AS transaction_count,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_sales FROM tx GROUP BY 1
"""

WEEKDAY_SALES_SQL = _TX + """,
d(day_number, day_of_week) AS (VALUES (1, 'Monday'), (2, 'Tuesday'), (3, 'Wednesday'), (4, 'Thursday'),
                                      (5, 'Friday'), (6, 'Saturday'), (7, 'Sunday')),
s AS (SELECT isodow(created_at) AS day_number, count(*) AS transaction_count,
             CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_sales FROM tx GROUP BY 1)
SELECT CAST(d.day_number AS INTEGER) AS day_number, d.day_of_week, s.transaction_count, s.total_sales
FROM d LEFT JOIN s USING (day_number)
"""

HOURLY_SALES_SQL = _TX + """
SELECT CAST(hour(created_at) AS INTEGER) AS hour, count(*) AS transaction_count,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_sales FROM tx GROUP BY 1
"""

ADD_TIME_PARTS_SQL = _TX + """
SELECT transaction_id, CAST(created_at AS DATE) AS date, strftime(created_at, '%Y-%m') AS month,
       dayname(created_at) AS day_of_week, CAST(hour(created_at) AS INTEGER) AS hour FROM tx
"""

PAYMENT_MIX_SQL = _TX + """
SELECT payment_method, count(*) AS transaction_count, count(*) / sum(count(*)) OVER () AS share
FROM tx WHERE payment_method IS NOT NULL GROUP BY 1
"""

CHANNEL_MIX_SQL = _TX + "SELECT channel, count(*) AS transaction_count FROM tx WHERE channel IS NOT NULL GROUP BY 1"

SALES_BY_COUNTRY_SQL = _TX + """
SELECT l.country, count(*) AS transaction_count, CAST(sum(tx.total_amount) AS DECIMAL(22,2)) AS total_sales,
       CAST(sum(tx.total_amount) AS DOUBLE) / count(*) AS avg_transaction_value
FROM tx JOIN locations l USING (location_id) WHERE l.country IS NOT NULL
GROUP BY 1 ORDER BY total_sales DESC, country LIMIT 10
"""

SALES_BY_STATE_SQL = _TX + """
SELECT l.country, l.state, count(*) AS transaction_count, CAST(sum(tx.total_amount) AS DECIMAL(22,2)) AS total_sales
FROM tx JOIN locations l USING (location_id) WHERE l.country IS NOT NULL AND l.state IS NOT NULL
GROUP BY 1, 2 ORDER BY total_sales DESC, country, state LIMIT 10
"""

ADD_DATE_KEYS_SQL = _TX + """
SELECT transaction_id, CAST(strftime(created_at, '%Y%m%d') AS INTEGER) AS date_id,
       strftime(created_at, '%H:%M:%S') AS transaction_time FROM tx
"""

DATE_DIMENSION_SQL = """
WITH b AS (SELECT CAST(min(created_at) AS DATE) AS lo, CAST(max(created_at) AS DATE) AS hi FROM transactions),
d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS full_date FROM b)
SELECT CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS date_id, full_date,
       CAST(dayofweek(full_date) AS INTEGER) AS day_of_week, dayname(full_date) AS day_name,
       CAST(dayofmonth(full_date) AS INTEGER) AS day_of_month, CAST(dayofyear(full_date) AS INTEGER) AS day_of_year,
       CAST(weekofyear(full_date) AS INTEGER) AS week_of_year, CAST(month(full_date) AS INTEGER) AS month_number,
       monthname(full_date) AS month_name, CAST(quarter(full_date) AS INTEGER) AS quarter,
       CAST(year(full_date) AS INTEGER) AS year, dayofweek(full_date) IN (0, 6) AS is_weekend,
       false AS is_holiday, CAST(NULL AS VARCHAR) AS holiday_name
FROM d
"""

AMOUNT_DISTRIBUTION_SQL = distribution_sql(
    "SELECT CAST(total_amount AS DOUBLE) AS x FROM (SELECT DISTINCT transaction_id, total_amount FROM transactions) "
    "WHERE total_amount IS NOT NULL", 30)

BASKET_SIZE_STATS_SQL = distribution_sql(
    "SELECT CAST(count(*) AS DOUBLE) AS x FROM (SELECT DISTINCT transaction_item_id, transaction_id "
    "FROM transaction_items) WHERE transaction_id IS NOT NULL GROUP BY transaction_id", 20)
