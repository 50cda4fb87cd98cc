"""Table profiling operators: counts, numeric and categorical summaries, missing values, cardinality, value
counts, histograms, kernel density and box figures.

Profiles describe tables as stored: repeated rows count every time. Each profile is one or two aggregates over
the table; only one-row results (extremes, quartiles, distinct counts) come back to the driver, as literals for
the next pass.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstar.functions.stats import grouped_box, histogram, kernel_density, summarize_many


def table_counts(spark: SparkSession, tables: dict[str, callable]) -> DataFrame:
    """Rows and top-level columns per table; a table that cannot be read gets a row with its error text.

    ``tables`` maps each name to a zero-argument reader, so a failure while opening one table is caught as well
    as a failure while counting it. Parquet row counts come from file footers, so each count is cheap.
    """
    rows = []
    for name, reader in tables.items():
        try:
            df = reader()
            rows.append((name, int(df.count()), len(df.columns), None))
        except Exception as exc:  # one unreadable table must not stop the report
            rows.append((name, None, None, f"{type(exc).__name__}: {exc}"))
    return spark.createDataFrame(rows, "table string, rows bigint, columns int, error string")


def epoch_seconds(df: DataFrame, col: str):
    """Seconds since 1970-01-01 00:00:00 of a date or timestamp column as double, or None for other types.

    Timestamps without zone are read as wall-clock times, so the result does not depend on the session zone.
    """
    dtype = df.schema[col].dataType
    c = F.col(f"`{col}`")
    if isinstance(dtype, T.TimestampNTZType):
        return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c) / 1e6
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(c) / 1e6
    if isinstance(dtype, T.DateType):
        return F.unix_date(c).cast("double") * 86400.0
    return None


def describe_numeric(df: DataFrame, cols: list[str]) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max per column, as doubles, in one aggregate.

    Timestamps are summarized as seconds since 1970-01-01 and get a null std.
    """
    spark = df.sparkSession
    exprs, is_time = [], {}
    for c in cols:
        secs = epoch_seconds(df, c)
        is_time[c] = secs is not None
        exprs.append((secs if secs is not None else F.col(f"`{c}`").cast("double")).alias(c))
    stats = summarize_many(df.select(*exprs), cols)
    rows = []
    for c in cols:
        s = stats[c]
        rows.append((c, s.count, s.mean, None if is_time[c] else s.std, s.min, s.q25, s.q50, s.q75, s.max))
    return spark.createDataFrame(rows, "column string, count bigint, mean double, std double, min double, "
                                       "q25 double, q50 double, q75 double, max double")


def describe_categorical(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per text column: non-null count, distinct values, the most frequent value (ties: smallest) and its count.

    The table is unpivoted to (column, value) and counted once per pair, so a hot value costs one row per
    partition; the per-column result is a second, tiny aggregate.
    """
    stack = ", ".join(f"'{c}', `{c}`" for c in cols)
    long = df.select(F.expr(f"stack({len(cols)}, {stack}) as (column, value)")).where(F.col("value").isNotNull())
    pairs = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    found = pairs.groupBy("column").agg(
        F.sum("n").cast("long").alias("count"),
        F.count(F.lit(1)).cast("long").alias("unique"),
        F.min_by("value", F.struct((-F.col("n")).alias("neg"), F.col("value").alias("v"))).alias("top"),
        F.max("n").cast("long").alias("freq"),
    )
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column string")  # a column without values keeps a row
    return names.join(found, "column", "left").fillna(0, ["count", "unique"])


def null_counts(df: DataFrame, table: str) -> DataFrame:
    """Missing values per column (NaN counts as missing), for the columns that have any; one aggregate."""
    aggs = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        missing = c.isNull()
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(c)
        aggs.append(F.count_if(missing).cast("long").alias(field.name))
    counted = df.agg(*aggs)
    stack = ", ".join(f"'{f.name}', `{f.name}`" for f in df.schema.fields)
    return (counted.select(F.lit(table).alias("table"),
                           F.expr(f"stack({len(df.columns)}, {stack}) as (column, nulls)"))
            .where(F.col("nulls") > 0))


def cardinality_profile(df: DataFrame, small: int = 20, listed: int = 10) -> DataFrame:
    """Distinct counts for text columns and columns under ``small`` values; sorted values under ``listed``.

    Pass one counts every column's values by themselves, so no row is multiplied by the number of columns. Pass two gathers the values of only the
    columns already known to have fewer than ``listed`` of them, so no unbounded set is ever collected.
    """
    spark = df.sparkSession
    fields = df.schema.fields
    counts = [df.select(F.col(f"`{f.name}`").alias("value")).where("value IS NOT NULL").distinct()
              .agg(F.lit(f.name).alias("name"), F.count(F.lit(1)).alias("n")) for f in fields]
    distinct = {r["name"]: r["n"] for r in reduce(DataFrame.unionAll, counts).collect()}
    chosen = [f for f in fields if isinstance(f.dataType, T.StringType) or distinct[f.name] < small]
    tiny = [f.name for f in chosen if distinct[f.name] < listed]
    values = {}
    if tiny:
        row = df.agg(*[F.transform(F.array_sort(F.collect_set(F.col(f"`{c}`"))), lambda v: v.cast("string"))
                       .alias(c) for c in tiny]).first()
        values = {c: list(row[c]) for c in tiny}
    rows = [(f.name, int(distinct[f.name]), values.get(f.name)) for f in chosen]
    return spark.createDataFrame(rows, "column string, distinct bigint, values array<string>")


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Count and share of each non-null value, as stored."""
    present = df.where(F.col(col).isNotNull())
    total = present.count()
    counts = present.groupBy(F.col(col).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("count"))
    return counts.withColumn("share", F.col("count") / F.lit(total if total else None).cast("double"))


def column_histogram(df: DataFrame, col: str, bins: int = 30) -> DataFrame:
    values = df.select(F.col(col).cast("double").alias("x")).where(F.col("x").isNotNull() & ~F.isnan("x"))
    ext = values.agg(F.min("x").alias("mn"), F.max("x").alias("mx")).first()
    return histogram(values, "x", bins, ext["mn"], ext["mx"])


def density(df: DataFrame, col: str, points: int = 200) -> DataFrame:
    return kernel_density(df, col, points)


def box_stats(df: DataFrame, col: str, by: str | None = None) -> DataFrame:
    """Quartiles, whiskers and outliers of a numeric column, per group when ``by`` is given."""
    values = df.select((F.col(by) if by else F.lit("all")).alias("_g"), F.col(col).cast("double").alias("x"))
    out = grouped_box(values, "_g", "x")
    cols = ["count", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers"]
    if by:
        return out.select(F.col("_g").alias(by), *cols)
    return out.select(*cols)


def preview(df: DataFrame, order_by: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows by a key: a top-k, planned as TakeOrderedAndProject rather than a global sort."""
    return df.orderBy(order_by).limit(n)
