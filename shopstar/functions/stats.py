"""Distribution statistics: moments, exact quartiles, equal-width histograms, box figures and kernel density.

Conventions, shared by every report that uses them:

* quantiles interpolate linearly between order statistics;
* the standard deviation is the sample one;
* histogram edges split ``[min, max]`` into equal widths; bins are ``[lo, hi)`` except the last, which is closed;
  a constant column is widened to ``[min - 0.5, max + 0.5]``; a value is placed by its position and then checked
  against the edges, so a value lying exactly on an edge always falls in the bin that starts there;
* whiskers are the farthest values within 1.5 IQR beyond the quartiles, and outliers are the values outside them.

Scale notes. Reports count their values once (see :mod:`shopstar.functions.quantiles`) and take summary, whiskers and
histogram from these counts, so the source is scanned once and a repeated value costs one row. One-row statistics reach
the driver, where they become literals in the next pass. Bin counting is a partial aggregate to at most ``bins`` rows per
partition.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstar.functions.quantiles import count_columns, count_values, summaries

SUMMARY_MEASURES = ("count", "mean", "std", "min", "25%", "50%", "75%", "max")

DISTRIBUTION_SCHEMA = T.StructType([
    T.StructField("measure", T.StringType()),
    T.StructField("bin", T.IntegerType()),
    T.StructField("lo", T.DoubleType()),
    T.StructField("hi", T.DoubleType()),
    T.StructField("value", T.DoubleType()),
])


@dataclass
class Summary:
    count: int
    mean: float | None
    std: float | None
    min: float | None
    q25: float | None
    q50: float | None
    q75: float | None
    max: float | None

    def measures(self) -> list[tuple[str, float | None]]:
        return [("count", float(self.count)), ("mean", self.mean), ("std", self.std), ("min", self.min),
                ("25%", self.q25), ("50%", self.q50), ("75%", self.q75), ("max", self.max)]


def summarize_counts(counted: DataFrame, cols: list[str]) -> dict[str, Summary]:
    """Count, mean, sample std, min, quartiles and max of each column in ``counted`` (from ``count_columns``)."""
    found = {r["group"]: r for r in summaries(counted).collect()}
    return {c: Summary(r["count"], r["mean"], r["std"], r["min"], *r["quantiles"], r["max"]) if (r := found.get(c))
            else Summary(0, *[None] * 7) for c in cols}


def summarize_many(values: DataFrame, cols: list[str]) -> dict[str, Summary]:
    """:func:`summarize_counts` of double columns that have not been counted yet; one scan for all."""
    return summarize_counts(count_columns(values, cols), cols)


def histogram_range(mn: float, mx: float) -> tuple[float, float]:
    """The outer edges of a histogram: the observed range, widened by 0.5 each way when it is a single value."""
    if mn == mx:
        return mn - 0.5, mx + 0.5
    return mn, mx


def bin_edge(k: Column | int, lo: float, hi: float, bins: int) -> Column:
    """Edge ``k`` (0..bins) of an equal-width split of ``[lo, hi]``; the last edge is ``hi`` itself."""
    step = (hi - lo) / bins
    k = F.lit(k) if isinstance(k, int) else k
    return F.when(k >= bins, F.lit(hi)).otherwise(k.cast("double") * F.lit(step) + F.lit(lo))


def bin_index(x: Column, lo: float, hi: float, bins: int) -> Column:
    """1-based bin of ``x``: placed by position, then corrected against the exact edges."""
    guess = F.floor((x - F.lit(lo)) / F.lit(hi - lo) * F.lit(bins)).cast("int")
    b0 = F.least(F.greatest(guess, F.lit(0)), F.lit(bins - 1))
    b1 = F.when(x < bin_edge(b0, lo, hi, bins), b0 - 1).otherwise(b0)
    b2 = F.when((x >= bin_edge(b1 + 1, lo, hi, bins)) & (b1 != bins - 1), b1 + 1).otherwise(b1)
    return (b2 + 1).cast("int")


def histogram(values: DataFrame, col: str, bins: int, mn: float | None, mx: float | None,
              count_name: str = "count", weight: str | None = None) -> DataFrame:
    """Equal-width histogram of a double column, empty bins included; no rows when there are no values.

    ``weight`` names the column that says how often each row's value occurs; without it every row is one value.

    ``mn`` and ``mx`` are the observed extremes (from `summarize`), passed in so the bin expression is made of
    literals and stays inside whole-stage code generation.
    """
    spark = values.sparkSession
    schema = T.StructType([T.StructField("bin", T.IntegerType()), T.StructField("lo", T.DoubleType()),
                           T.StructField("hi", T.DoubleType()), T.StructField(count_name, T.LongType())])
    if mn is None or mx is None:
        return spark.createDataFrame([], schema)
    lo, hi = histogram_range(float(mn), float(mx))
    counts = (values.where(F.col(col).isNotNull())
              .groupBy(bin_index(F.col(col), lo, hi, bins).alias("bin"))
              .agg((F.sum(weight) if weight else F.count(F.lit(1))).alias("_n")))
    frame = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (frame.join(counts, "bin", "left")
            .select("bin",
                    bin_edge(F.col("bin") - 1, lo, hi, bins).alias("lo"),
                    bin_edge(F.col("bin"), lo, hi, bins).alias("hi"),
                    F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias(count_name)))


def whisker_figures(values: DataFrame, col: str, weight: str, q1: float | None, q3: float | None) -> DataFrame:
    """One row: whisker_low, whisker_high and outliers, for known quartiles of values that occur ``weight`` times."""
    x = F.col(col)
    if q1 is None or q3 is None:
        return values.sparkSession.createDataFrame(
            [(None, None, 0)], "whisker_low double, whisker_high double, outliers bigint")
    iqr = q3 - q1
    low_fence, high_fence = q1 - 1.5 * iqr, q3 + 1.5 * iqr
    return values.agg(
        F.min(F.when(x >= F.lit(low_fence), x)).alias("whisker_low"),
        F.max(F.when(x <= F.lit(high_fence), x)).alias("whisker_high"),
        F.sum(F.when((x < F.lit(low_fence)) | (x > F.lit(high_fence)), F.col(weight)).otherwise(0)).alias("outliers"),
    )


def grouped_box(values: DataFrame, group: str, col: str) -> DataFrame:
    """Per group: count, quartiles, whiskers and outlier count of a double column.

    Values are counted once; the per-group fences are then joined to the counts. The fence table has one row per
    group, so AQE turns the join into a broadcast at run time when it is small, and splits a hot group when it is not.
    """
    counted = count_values(values.where(F.col(group).isNotNull()), group, col)
    quart = summaries(counted).select("group", "count", F.col("quantiles")[0].alias("q1"),
                                      F.col("quantiles")[1].alias("median"), F.col("quantiles")[2].alias("q3"))
    reach = 1.5 * (F.col("q3") - F.col("q1"))
    x, low, high = F.col("x"), F.col("q1") - reach, F.col("q3") + reach
    figures = (counted.join(quart, "group").groupBy("group", "count", "q1", "median", "q3")
               .agg(F.min(F.when(x >= low, x)).alias("whisker_low"), F.max(F.when(x <= high, x)).alias("whisker_high"),
                    F.sum(F.when((x < low) | (x > high), F.col("n")).otherwise(0)).alias("outliers")))
    return figures.withColumnRenamed("group", group)


def distribution_report(values: DataFrame, col: str, bins: int) -> DataFrame:
    """Long report: summary measures, whiskers and outliers, then one row per histogram bin.

    Rows are ``(measure, bin, lo, hi, value)``; the summary rows carry null bin and edges.
    """
    spark = values.sparkSession
    v = values.select(F.col(col).cast("double").alias("x")).where(F.col("x").isNotNull() & ~F.isnan("x"))
    counted = count_columns(v, ["x"])
    s = summarize_counts(counted, ["x"])["x"]
    head = [(m, None, None, None, val) for m, val in s.measures()]
    w = whisker_figures(counted, "x", "n", s.q25, s.q75)
    whiskers = w.select(F.expr("stack(3, 'whisker_low', whisker_low, 'whisker_high', whisker_high, "
                               "'outliers', cast(outliers as double)) as (measure, value)"))
    whiskers = whiskers.select("measure", F.lit(None).cast("int").alias("bin"), F.lit(None).cast("double").alias("lo"),
                               F.lit(None).cast("double").alias("hi"), "value")
    hist = histogram(counted, "x", bins, s.min, s.max, weight="n").select(
        F.lit("bin").alias("measure"), "bin", "lo", "hi", F.col("count").cast("double").alias("value"))
    return spark.createDataFrame(head, DISTRIBUTION_SCHEMA).unionByName(whiskers).unionByName(hist)


def summary_and_histograms(values: DataFrame, cols: list[str], hist_cols: list[str], bins: int,
                           name_col: str = "metric") -> DataFrame:
    """Long report over several metrics: summary rows per metric and histograms for some of them."""
    spark = values.sparkSession
    v = values.select(*[F.col(c).cast("double").alias(c) for c in cols])
    counted = count_columns(v, cols)
    stats = summarize_counts(counted, cols)
    rows = [(c, m, None, None, None, val) for c in cols for m, val in stats[c].measures()]
    schema = T.StructType([T.StructField(name_col, T.StringType())] + DISTRIBUTION_SCHEMA.fields)
    out = spark.createDataFrame(rows, schema)
    for c in hist_cols:
        s = stats[c]
        h = histogram(counted.where(F.col("group") == c), "x", bins, s.min, s.max, weight="n").select(
            F.lit(c).alias(name_col), F.lit("bin").alias("measure"), "bin", "lo", "hi",
            F.col("count").cast("double").alias("value"))
        out = out.unionByName(h)
    return out


def kernel_density(values: DataFrame, col: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density on an even grid from min to max, with Scott's bandwidth ``std * n^(-1/5)``.

    Values are first collapsed to (value, count), so repeated values cost one row; each distinct value then
    contributes to every grid point through a generator and a partial sum, which leaves at most ``points`` rows
    per partition for the shuffle.
    """
    spark = values.sparkSession
    schema = "point int, x double, density double"
    v = values.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))
    row = v.agg(F.count("v").alias("n"), F.stddev_samp("v").alias("sd"), F.min("v").alias("mn"),
                F.max("v").alias("mx")).first()
    n, sd, mn, mx = row["n"], row["sd"], row["mn"], row["mx"]
    if n is None or n < 2 or mn == mx or not sd:
        return spark.createDataFrame([], schema)
    h = sd * n ** (-0.2)
    step = (mx - mn) / (points - 1)
    norm = 1.0 / (n * h * math.sqrt(2.0 * math.pi))
    counts = v.groupBy("v").agg(F.count(F.lit(1)).alias("c"))
    grid_x = F.when(F.col("point") == points - 1, F.lit(mx)).otherwise(
        F.col("point").cast("double") * F.lit(step) + F.lit(mn))
    contrib = (counts
               .select("v", "c", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
               .select("point", grid_x.alias("x"), "v", "c"))
    z = (F.col("x") - F.col("v")) / F.lit(h)
    return (contrib.groupBy("point", "x")
            .agg(F.sum(F.col("c") * F.exp(-(z * z) / 2.0)).alias("_s"))
            .select(F.col("point").cast("int"), "x", (F.col("_s") * F.lit(norm)).alias("density")))


# Equal-width bins with the same edge rule as the Spark side: placed by position, corrected against the edges.
HISTOGRAM_SQL_TEMPLATE = """
WITH {ctes} v AS ({values}),
r AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi, count(x) AS n FROM v),
g AS (SELECT x, lo, hi, greatest(0, least({bins} - 1, CAST(floor((x - lo) / (hi - lo) * {bins}) AS INTEGER))) AS b0
      FROM v, r),
e AS (SELECT x, lo, hi, b0,
             CASE WHEN x < b0 * ((hi - lo) / {bins}) + lo THEN b0 - 1 ELSE b0 END AS b1 FROM g),
f AS (SELECT CASE WHEN b1 <> {bins} - 1 AND x >= CASE WHEN b1 + 1 >= {bins} THEN hi
                                                      ELSE (b1 + 1) * ((hi - lo) / {bins}) + lo END
                  THEN b1 + 2 ELSE b1 + 1 END AS bin FROM e),
bins AS (SELECT CAST(i AS INTEGER) AS bin FROM range(1, {bins} + 1) t(i))
SELECT bins.bin, (bins.bin - 1) * ((r.hi - r.lo) / {bins}) + r.lo AS lo,
       CASE WHEN bins.bin >= {bins} THEN r.hi ELSE bins.bin * ((r.hi - r.lo) / {bins}) + r.lo END AS hi,
       CAST((SELECT count(*) FROM f WHERE f.bin = bins.bin) AS BIGINT) AS {count_name}
FROM bins, r WHERE r.n > 0
"""


def distribution_sql(values: str, bins: int, ctes: str = "", whiskers: bool = True, metric: str | None = None) -> str:
    """DuckDB SQL for the same long report as `distribution_report` (or one metric of `summary_and_histograms`).

    ``values`` is a query giving one double column ``x``; ``ctes`` may define what it reads. Used as a reference in
    tests, with the same bin-edge rule as the Spark side.
    """
    lead = f"'{metric}' AS metric, " if metric else ""
    lead_b = f"'{metric}', " if metric else ""
    measures = [("count", "CAST(n AS DOUBLE)"), ("mean", "mean"), ("std", "std"), ("min", "mn"), ("25%", "q1"),
                ("50%", "q2"), ("75%", "q3"), ("max", "mx")]
    parts = [f"SELECT {lead if i == 0 else lead_b}'{m}' AS measure, CAST(NULL AS INTEGER) AS bin, "
             f"CAST(NULL AS DOUBLE) AS lo, CAST(NULL AS DOUBLE) AS hi, CAST({e} AS DOUBLE) AS value FROM s"
             for i, (m, e) in enumerate(measures)]
    if whiskers:
        parts += [f"SELECT {lead_b}'whisker_low', NULL, NULL, NULL, CAST(wl AS DOUBLE) FROM w",
                  f"SELECT {lead_b}'whisker_high', NULL, NULL, NULL, CAST(wh AS DOUBLE) FROM w",
                  f"SELECT {lead_b}'outliers', NULL, NULL, NULL, CAST(o AS DOUBLE) FROM w"]
    parts.append(f"SELECT {lead_b}'bin', bin, lo, hi, CAST(c AS DOUBLE) FROM h")
    return f"""
WITH {ctes} v AS ({values}),
s AS (SELECT count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS mn, max(x) AS mx,
             quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2, quantile_cont(x, 0.75) AS q3 FROM v),
w AS (SELECT min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS wl, max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS wh,
             count(x) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS o FROM v, s),
r AS (SELECT CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo, CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi, n
      FROM s),
g AS (SELECT x, lo, hi, greatest(0, least({bins} - 1, CAST(floor((x - lo) / (hi - lo) * {bins}) AS INTEGER))) AS b0
      FROM v, r WHERE x IS NOT NULL),
e AS (SELECT x, lo, hi, CASE WHEN x < b0 * ((hi - lo) / {bins}) + lo THEN b0 - 1 ELSE b0 END AS b1 FROM g),
f AS (SELECT CASE WHEN b1 <> {bins} - 1 AND x >= CASE WHEN b1 + 1 >= {bins} THEN hi
                                                      ELSE (b1 + 1) * ((hi - lo) / {bins}) + lo END
                  THEN b1 + 2 ELSE b1 + 1 END AS bin FROM e),
h AS (SELECT CAST(i AS INTEGER) AS bin, (i - 1) * ((r.hi - r.lo) / {bins}) + r.lo AS lo,
             CASE WHEN i >= {bins} THEN r.hi ELSE i * ((r.hi - r.lo) / {bins}) + r.lo END AS hi,
             (SELECT count(*) FROM f WHERE f.bin = i) AS c
      FROM range(1, {bins} + 1) t(i), r WHERE r.n > 0)
""" + "\nUNION ALL\n".join(parts)
