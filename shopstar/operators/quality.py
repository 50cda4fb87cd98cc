"""Data-quality checks on entity tables.

Checks read tables as stored: repeated rows count every time. Row-level checks are expressed as aggregate
expressions, so all the checks on one table run as a single aggregate (one scan, partial aggregation on the map
side) and are then unpivoted into one row per check. Foreign keys pre-aggregate the child by key before the
anti-join, so a hot key costs one row in the shuffle. Schema checks read only table metadata.

Every check row carries ``entity, check, column, severity, violations, passed``; range, date and count checks
add their bounds and observations.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstar import schemas

CHECK_COLUMNS = ["entity", "check", "column", "severity", "violations", "passed"]


@dataclass
class CountRule:
    """A rule counted over rows: ``violations`` is the aggregate, the check passes when it is 0."""
    entity: str
    check: str
    column: str
    severity: str
    violations: Column
    max_length: int | None = None


def _sql_text(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def run_count_rules(df: DataFrame, rules: list[CountRule]) -> DataFrame:
    """All rules of one table in one aggregate, unpivoted to one row per rule."""
    if not rules:
        raise ValueError("no rules")
    counted = df.agg(*[r.violations.cast("long").alias(f"_r{i}") for i, r in enumerate(rules)])
    parts = ", ".join(
        f"{_sql_text(r.entity)}, {_sql_text(r.check)}, {_sql_text(r.column)}, {_sql_text(r.severity)}, "
        f"{'CAST(NULL AS INT)' if r.max_length is None else r.max_length}, _r{i}"
        for i, r in enumerate(rules))
    rows = counted.select(F.expr(
        f"stack({len(rules)}, {parts}) as (entity, check, column, severity, max_length, violations)"))
    return rows.withColumn("passed", F.col("violations") == 0)


def not_null_rules(entity: str, cols: list[str]) -> list[CountRule]:
    return [CountRule(entity, "not_null", c, "error", F.count_if(F.col(c).isNull())) for c in cols]


def unique_checks(df: DataFrame, entity: str, cols: list[str]) -> DataFrame:
    """Surplus rows per key column, one check row each: non-null rows minus distinct non-null values, compared exactly.

    Every key is counted by itself from its own column. One aggregate with several distinct counts would send each row
    through the shuffle once per key; here a value is counted before it moves.
    """
    rows = []
    for c in cols:
        counts = df.where(F.col(c).isNotNull()).groupBy(F.col(c).alias("value")).agg(F.count(F.lit(1)).alias("n"))
        surplus = F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long")
        rows.append(counts.agg(surplus.alias("violations")).select(
            F.lit(entity).alias("entity"), F.lit("unique").alias("check"), F.lit(c).alias("column"), F.lit("error").alias("severity"),
            "violations", (F.col("violations") == 0).alias("passed")))
    return union_all(rows)


def dates_exist_check(df: DataFrame, entity: str, col: str, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Rows whose yyyyMMdd number is null or no day from ``first_day`` to ``last_day``, as one check row."""
    day = F.expr(f"try_to_timestamp(CAST(`{col}` AS STRING), 'yyyyMMdd')").cast("date")
    known = F.coalesce((F.length(F.col(col).cast("string")) == 8) & day.between(F.lit(first_day), F.lit(last_day)), F.lit(False))
    return run_count_rules(df, [CountRule(entity, "date_exists", col, "error", F.count_if(~known))]).select(*CHECK_COLUMNS)


def non_negative_rules(entity: str, cols: list[str]) -> list[CountRule]:
    return [CountRule(entity, "non_negative", c, "warning", F.count_if(F.col(c) < 0)) for c in cols]


def positive_quantity_rule(entity: str = "transaction_items", col: str = "quantity") -> CountRule:
    return CountRule(entity, "positive_quantity", col, "error", F.count_if(F.col(col) <= 0))


def value_fit_rules(entity: str, limits: dict[str, int], report_as: str | None = None) -> list[CountRule]:
    """Text values longer (in characters) than the target column allows."""
    return [CountRule(report_as or entity, "value_fit", c, "error", F.count_if(F.char_length(F.col(c)) > n), n)
            for c, n in limits.items()]


def foreign_key_check(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str, entity: str,
                      parent_name: str) -> DataFrame:
    """Child rows whose key is null or absent from the parent column, as one check row.

    The child is first counted per key (map-side partial aggregation), so the anti-join shuffles one row per
    distinct key rather than one per row; the parent contributes its distinct keys only.
    """
    per_key = child.groupBy(F.col(child_col).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    keys = parent.select(F.col(parent_col).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    orphans = per_key.join(keys, "_k", "left_anti")
    return orphans.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("violations")).select(
        F.lit(entity).alias("entity"), F.lit("foreign_key").alias("check"), F.lit(child_col).alias("column"),
        F.lit("error").alias("severity"), "violations", (F.col("violations") == 0).alias("passed"),
        F.lit(parent_name).alias("parent"))


def value_range_check(df: DataFrame, entity: str, col: str, lo: float, hi: float | None) -> DataFrame:
    """Observed min and max (as double) within inclusive bounds; ``hi=None`` means no upper bound."""
    x = F.col(col).cast("double")
    obs = df.agg(F.min(x).alias("observed_min"), F.max(x).alias("observed_max"))
    ok = F.lit(lo) <= F.col("observed_min")
    if hi is not None:
        ok = ok & (F.col("observed_max") <= F.lit(hi))
    return obs.select(F.lit(entity).alias("entity"), F.lit(col).alias("column"), F.lit("error").alias("severity"),
                      F.lit(float(lo)).alias("lo"), F.lit(None if hi is None else float(hi)).cast("double").alias("hi"),
                      "observed_min", "observed_max", F.coalesce(ok, F.lit(True)).alias("passed"))


def date_range_check(df: DataFrame, entity: str, col: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Observed timestamp range within ``[start, end]``; a bare end date means its midnight."""
    c = F.col(col).cast("timestamp_ntz")
    obs = df.agg(F.min(c).alias("observed_min"), F.max(c).alias("observed_max"))
    s, e = F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")
    ok = (s <= F.col("observed_min")) & (F.col("observed_max") <= e)
    return obs.select(F.lit(entity).alias("entity"), F.lit(col).alias("column"), F.lit("error").alias("severity"),
                      s.alias("range_start"), e.alias("range_end"), "observed_min", "observed_max",
                      F.coalesce(ok, F.lit(True)).alias("passed"))


def row_count_check(df: DataFrame, entity: str, expected: int) -> DataFrame:
    """Passes when ``|expected - actual| <= max(0.05 * expected, 5)``."""
    tolerance = max(0.05 * expected, 5)
    return df.agg(F.count(F.lit(1)).alias("actual")).select(
        F.lit(entity).alias("entity"), F.lit("error").alias("severity"), F.lit(int(expected)).cast("long").alias("expected"),
        "actual", (F.abs(F.lit(int(expected)) - F.col("actual")) <= F.lit(tolerance)).alias("passed"))


def column_check_rows(entity: str, schema: T.StructType, declared: list[str]) -> list[tuple]:
    """(entity, column, status, severity, passed) for the union of declared and actual columns."""
    actual = [f.name for f in schema.fields]
    rows = []
    for c in declared:
        if c in actual:
            rows.append((entity, c, "ok", None, True))
        else:
            rows.append((entity, c, "missing", "error", False))
    for c in actual:
        if c not in declared:
            rows.append((entity, c, "extra", "warning", True))
    return rows


_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def type_family(declared_type: str) -> str | None:
    t = declared_type.lower()
    if t in ("boolean", "time"):
        return None
    if t.startswith(("int", "bigint", "smallint", "tinyint", "decimal", "double", "float")):
        return "numeric"
    if t.startswith(("timestamp", "date")):
        return "date"
    return "string"


def type_check_rows(entity: str, schema: T.StructType, declared: list[schemas.Column]) -> list[tuple]:
    """(entity, column, expected family, actual type, severity, passed) for each declared column present."""
    by_name = {f.name: f.dataType for f in schema.fields}
    rows = []
    for col in declared:
        family = type_family(col.type)
        if family is None or col.name not in by_name:
            continue
        dtype = by_name[col.name]
        if family == "numeric":
            ok = isinstance(dtype, _NUMERIC)
        elif family == "string":
            ok = isinstance(dtype, (T.StringType, T.VarcharType, T.CharType))
        else:
            ok = isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType, T.StringType))
        rows.append((entity, col.name, family, dtype.simpleString(), "warning", ok))
    return rows


def as_check_rows(df: DataFrame, check: str) -> DataFrame:
    """Any check result in the common ``entity, check, column, severity, violations, passed`` shape."""
    cols = df.columns
    violations = (F.col("violations").cast("long") if "violations" in cols
                  else F.when(F.col("passed"), F.lit(0)).otherwise(F.lit(1)).cast("long"))
    return df.select(
        "entity", (F.col("check") if "check" in cols else F.lit(check)).alias("check"),
        (F.col("column") if "column" in cols else F.lit(None).cast("string")).alias("column"),
        "severity", violations.alias("violations"), "passed")


def verdicts(checks: DataFrame, entities: list[str]) -> DataFrame:
    """Per entity and overall: failed error rows, failed warning rows, and the verdict (no failed errors)."""
    spark = checks.sparkSession
    failed = checks.where(~F.col("passed"))
    per = failed.groupBy("entity").agg(
        F.count_if(F.col("severity") == "error").cast("long").alias("errors"),
        F.count_if(F.col("severity") == "warning").cast("long").alias("warnings"))
    names = spark.createDataFrame([(e, i) for i, e in enumerate(entities)], "entity string, _o int")
    rows = names.join(per, "entity", "left").select(
        "entity", "_o", F.coalesce("errors", F.lit(0)).cast("long").alias("errors"),
        F.coalesce("warnings", F.lit(0)).cast("long").alias("warnings"))
    overall = rows.agg(F.lit("overall").alias("entity"), F.lit(len(entities)).alias("_o"),
                       F.sum("errors").cast("long").alias("errors"), F.sum("warnings").cast("long").alias("warnings"))
    return (rows.unionByName(overall).withColumn("passed", F.col("errors") == 0)
            .orderBy("_o").drop("_o"))


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def check_rows_frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def _cast_faults(value: Column, declared: str) -> tuple[Column, Column]:
    """(not written like the type, written so but too large for it) of a text value, surrounding blanks aside."""
    text = F.regexp_replace(value, r"^\s+|\s+$", "")
    if declared == "boolean":
        return ~F.lower(text).isin("true", "false"), F.lit(False)
    if declared.startswith("timestamp"):
        written = text.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")
        return ~written | text.try_cast("timestamp_ntz").isNull(), F.lit(False)
    fraction = r"(\.[0-9]+)?" if declared.startswith("decimal") else ""
    written = text.rlike(f"^[+-]?[0-9]+{fraction}$")
    return ~written, written & text.try_cast(declared).isNull()


def check_value_casts(records: DataFrame, declared: dict[str, dict[str, str]]) -> DataFrame:
    """Values of landed records that don't fit their declared types, counted before any cast turns them into nulls.

    ``records`` has ``entity`` and ``record`` (column names to text); ``declared`` gives a type (bigint, decimal,
    boolean or timestamp) for each column of each entity. One row per declared column, also without records:
    ``checked`` non-empty values, ``not_castable`` ones that aren't written like the type, ``overflow`` numbers too large
    for it (decimals after rounding to their scale). One aggregate over one scan.
    """
    columns = [(entity, name, kind) for entity, of in declared.items() for name, kind in of.items()]
    counts = []
    for i, (entity, name, kind) in enumerate(columns):
        value = F.when(F.col("entity") == entity, F.col("record")[name])
        present = value.isNotNull() & (value != "")
        unwritten, overflow = _cast_faults(value, kind)
        counts += [F.count_if(present).alias(f"checked{i}"), F.count_if(present & unwritten).alias(f"unwritten{i}"),
                   F.count_if(present & overflow).alias(f"overflow{i}")]
    rows = ", ".join(f"'{entity}', '{name}', checked{i}, unwritten{i}, overflow{i}"
                     for i, (entity, name, _) in enumerate(columns))
    found = records.agg(*counts).select(
        F.expr(f"stack({len(columns)}, {rows}) AS (entity, column, checked, not_castable, overflow)"))
    return found.select("entity", "column", F.lit("error").alias("severity"), "checked", "not_castable", "overflow",
                        ((F.col("not_castable") == 0) & (F.col("overflow") == 0)).alias("passed"))
