"""Data-quality checks on the six entity tables, and the full snapshot verification.

Each check query runs one rule family; ``verify_snapshot`` runs them all, with every row-level rule of a table
fused into that table's single aggregate, keeps every check row in the shared work folder, and gives a verdict per
entity and overall.
"""

from __future__ import annotations

import datetime as dt
import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar import schemas
from shopstar.functions.dedupe import distinct_by
from shopstar.operators import quality as Q
from shopstar.session import new_work_dir
from shopstar.sources.landed import parse_records
from shopstar.sources.tables import ENTITY_TABLES, read_table

# Bounds the catalogue states for prices, quantities and amounts.
VALUE_RANGES = [("products", "unit_price", 5.0, 500.0), ("transaction_items", "quantity", 1.0, 3.0),
                ("transactions", "total_amount", 0.0, None)]
# The period the data covers; the end date means its midnight.
DATE_RANGES = [("transactions", "created_at"), ("customers", "created_at")]
RANGE_START = dt.datetime(2023, 1, 1)
RANGE_END = dt.datetime(2025, 12, 31)

# Days of the warehouse's date dimension.
FIRST_DAY, LAST_DAY = dt.date(2023, 1, 1), dt.date(2025, 12, 31)

# Typed columns that landed files carry; all others are text.
LANDED_TYPES = {
    "customers": {"customer_id": "bigint", "created_at": "timestamp", "is_active": "boolean"},
    "products": {"product_id": "bigint", "unit_price": "decimal(10,2)", "cost_price": "decimal(10,2)"},
    "transactions": {"transaction_id": "bigint", "customer_id": "bigint", "total_amount": "decimal(12,2)",
                     "created_at": "timestamp", "is_return": "boolean"},
    "locations": {"location_id": "bigint"},
}


def _required(entity: str) -> list[str]:
    return [c.name for c in schemas.ENTITIES[entity] if c.required]


def _limits(entity: str) -> dict[str, int]:
    return {c.name: c.max_length for c in schemas.ENTITIES[entity] if c.max_length}


def _count_check(spark: SparkSession, data_dir: str, rules_by_entity: dict[str, list]) -> DataFrame:
    frames = [Q.run_count_rules(read_table(spark, data_dir, e), rules) for e, rules in rules_by_entity.items() if rules]
    return Q.union_all(frames)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _count_check(spark, data_dir, {e: Q.not_null_rules(e, _required(e)) for e in ENTITY_TABLES})
    return out.select(*Q.CHECK_COLUMNS)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.union_all([Q.unique_checks(read_table(spark, data_dir, e), e, schemas.UNIQUE_KEYS[e]) for e in ENTITY_TABLES])


def check_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _count_check(spark, data_dir, {e: Q.non_negative_rules(e, cols) for e, cols in schemas.MONEY_COLUMNS.items()})
    return out.select(*Q.CHECK_COLUMNS)


def check_positive_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _count_check(spark, data_dir, {"transaction_items": [Q.positive_quantity_rule()]})
    return out.select(*Q.CHECK_COLUMNS)


def check_value_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    rules = {e: Q.value_fit_rules(e, _limits(e)) for e in ("customers", "products", "locations", "transactions")}
    # Staged customers allow longer phones than the dimension; checked over the same source column.
    rules["customers"] += Q.value_fit_rules("customers", {"phone": 50}, report_as="stg_customer")
    out = _count_check(spark, data_dir, rules)
    return out.select("entity", "column", "severity", "max_length", "violations", "passed")


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    frames = [Q.foreign_key_check(read_table(spark, data_dir, child), ccol, read_table(spark, data_dir, parent), pcol,
                                  child, f"{parent}.{pcol}")
              for child, ccol, parent, pcol in schemas.FOREIGN_KEYS]
    return Q.union_all(frames)


def check_value_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.union_all([Q.value_range_check(read_table(spark, data_dir, e), e, c, lo, hi)
                        for e, c, lo, hi in VALUE_RANGES])


def check_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.union_all([Q.date_range_check(read_table(spark, data_dir, e), e, c, RANGE_START, RANGE_END)
                        for e, c in DATE_RANGES])


def scale_of(data_dir: str) -> float:
    """The scale a data folder carries in its name (a folder named ``sf2.5`` holds scale 2.5); 1 when it has none."""
    m = re.fullmatch(r"sf(\d+(?:\.\d+)?)", os.path.basename(data_dir.rstrip("/")))
    return float(m.group(1)) if m else 1.0


def check_row_count(spark: SparkSession, data_dir: str, expected: dict[str, int] | None = None) -> DataFrame:
    """Stored rows against expected counts; by default the catalogue's sizes at the folder's scale."""
    expected = expected or schemas.expected_rows(scale_of(data_dir))
    return Q.union_all([Q.row_count_check(read_table(spark, data_dir, e), e, expected[e]) for e in ENTITY_TABLES])


def check_value_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed values that aren't written like their declared type or are too large for it, per typed column."""
    files = read_table(spark, data_dir, "landed_files").select("file_path", "file_name", "entity", "content")
    return Q.check_value_casts(parse_records(files).where("ok"), LANDED_TYPES)


def check_dates_exist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts whose day the warehouse's calendar lacks."""
    return Q.union_all([Q.dates_exist_check(read_table(spark, data_dir, e), e, "date_id", FIRST_DAY, LAST_DAY)
                        for e in ("transactions", "stock_levels")])


def check_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = []
    for e in ENTITY_TABLES:
        schema = read_table(spark, data_dir, e).schema
        rows += Q.column_check_rows(e, schema, [c.name for c in schemas.ENTITIES[e]])
    return spark.createDataFrame(rows, "entity string, column string, status string, severity string, passed boolean")


def check_types(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = []
    for e in ENTITY_TABLES:
        rows += Q.type_check_rows(e, read_table(spark, data_dir, e).schema, schemas.ENTITIES[e])
    return spark.createDataFrame(rows, "entity string, column string, expected string, actual string, "
                                       "severity string, passed boolean")


def find_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct transaction lines whose transaction is null or missing."""
    items = read_table(spark, data_dir, "transaction_items")
    parents = read_table(spark, data_dir, "transactions").select("transaction_id").where(
        F.col("transaction_id").isNotNull()).distinct()
    return distinct_by(items.join(parents, "transaction_id", "left_anti"), "transaction_item_id").select(*items.columns)


def _range_rules(entity: str) -> list:
    """Value and date ranges as row counts: a range check passes exactly when no value lies outside it, so it
    joins the table's single aggregate; its violations are the rows outside the bounds."""
    rules = []
    for e, c, lo, hi in VALUE_RANGES:
        if e == entity:
            x = F.col(c).cast("double")
            outside = (x < F.lit(lo)) | (x > F.lit(hi)) if hi is not None else (x < F.lit(lo))
            rules.append(Q.CountRule(e, "value_range", c, "error", F.count_if(outside)))
    for e, c in DATE_RANGES:
        if e == entity:
            t = F.col(c).cast("timestamp_ntz")
            outside = (t < F.lit(RANGE_START).cast("timestamp_ntz")) | (t > F.lit(RANGE_END).cast("timestamp_ntz"))
            rules.append(Q.CountRule(e, "date_range", c, "error", F.count_if(outside)))
    return rules


def all_check_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every check on every entity, in the common check-row shape.

    All row-level rules of a table, ranges included, run as that table's one aggregate; unique keys add a count of
    their own column each, foreign keys one
    pre-aggregated anti-join each; column and type checks read only schemas.
    """
    frames = []
    for e in ENTITY_TABLES:
        df = read_table(spark, data_dir, e)
        rules = (Q.not_null_rules(e, _required(e)) + Q.non_negative_rules(e, schemas.MONEY_COLUMNS.get(e, [])))
        if e == "transaction_items":
            rules.append(Q.positive_quantity_rule())
        rules += _range_rules(e)
        frames.append(Q.run_count_rules(df, rules).select(*Q.CHECK_COLUMNS))
        frames.append(Q.unique_checks(df, e, schemas.UNIQUE_KEYS[e]))
    frames.append(Q.as_check_rows(check_foreign_keys(spark, data_dir), "foreign_key"))
    columns = check_columns(spark, data_dir)
    frames.append(Q.as_check_rows(columns.where(F.col("status") != "ok"), "columns"))
    frames.append(Q.as_check_rows(check_types(spark, data_dir), "type"))
    return Q.union_all(frames)


class VerificationFailed(RuntimeError):
    """Raised when a snapshot has failed error checks and the caller asked the run to fail."""


def verify_snapshot(spark: SparkSession, data_dir: str, fail_on_error: bool = False,
                    out_dir: str | None = None) -> DataFrame:
    """Runs every check, keeps the check rows as Parquet, and returns the verdict per entity and overall.

    The check rows are written once and read back, so the verdict and any later inspection use the same
    results without recomputing the scans. With ``fail_on_error`` a failed overall verdict raises.
    """
    out_dir = out_dir or new_work_dir(spark, "verify_snapshot")
    all_check_rows(spark, data_dir).coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/checks")
    checks = spark.read.parquet(f"{out_dir}/checks")
    result = Q.verdicts(checks, list(ENTITY_TABLES))
    if fail_on_error:
        overall = result.where(F.col("entity") == "overall").first()
        if overall is not None and not overall["passed"]:
            raise VerificationFailed(f"{overall['errors']} failed error checks; details in {out_dir}/checks")
    return result


# ---------------------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) over the same tables, registered as views under their names.

def _union(parts):
    return "\nUNION ALL\n".join(parts)


CHECK_NOT_NULL_SQL = _union(
    f"SELECT '{e}' AS entity, 'not_null' AS \"check\", '{c}' AS \"column\", 'error' AS severity, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS violations, count(*) FILTER (WHERE {c} IS NULL) = 0 AS passed FROM {e}"
    for e in ENTITY_TABLES for c in _required(e))

CHECK_UNIQUE_SQL = _union(
    f"SELECT '{e}' AS entity, 'unique' AS \"check\", '{c}' AS \"column\", 'error' AS severity, "
    f"count({c}) - count(DISTINCT {c}) AS violations, count({c}) = count(DISTINCT {c}) AS passed FROM {e}"
    for e in ENTITY_TABLES for c in schemas.UNIQUE_KEYS[e])

CHECK_DATES_EXIST_SQL = _union(
    f"SELECT '{e}' AS entity, 'date_exists' AS \"check\", 'date_id' AS \"column\", 'error' AS severity, "
    f"count(*) FILTER (WHERE d IS NULL) AS violations, count(*) FILTER (WHERE d IS NULL) = 0 AS passed FROM {e} LEFT JOIN "
    f"(SELECT CAST(strftime(day, '%Y%m%d') AS INTEGER) AS d FROM range(DATE '2023-01-01', DATE '2026-01-01', INTERVAL 1 DAY) t(day)) "
    f"ON d = date_id" for e in ("transactions", "stock_levels"))

CHECK_NON_NEGATIVE_SQL = _union(
    f"SELECT '{e}' AS entity, 'non_negative' AS \"check\", '{c}' AS \"column\", 'warning' AS severity, "
    f"count(*) FILTER (WHERE {c} < 0) AS violations, count(*) FILTER (WHERE {c} < 0) = 0 AS passed FROM {e}"
    for e, cols in schemas.MONEY_COLUMNS.items() for c in cols)

CHECK_POSITIVE_QUANTITY_SQL = (
    "SELECT 'transaction_items' AS entity, 'positive_quantity' AS \"check\", 'quantity' AS \"column\", "
    "'error' AS severity, count(*) FILTER (WHERE quantity <= 0) AS violations, "
    "count(*) FILTER (WHERE quantity <= 0) = 0 AS passed FROM transaction_items")

CHECK_FOREIGN_KEYS_SQL = _union(
    f"SELECT '{ce}' AS entity, 'foreign_key' AS \"check\", '{cc}' AS \"column\", 'error' AS severity, "
    f"count(*) AS violations, count(*) = 0 AS passed, '{pe}.{pc}' AS parent FROM {ce} "
    f"WHERE {cc} IS NULL OR {cc} NOT IN (SELECT {pc} FROM {pe} WHERE {pc} IS NOT NULL)"
    for ce, cc, pe, pc in schemas.FOREIGN_KEYS)

CHECK_VALUE_FIT_SQL = _union(
    [f"SELECT '{e}' AS entity, '{c.name}' AS \"column\", 'error' AS severity, {c.max_length} AS max_length, "
     f"count(*) FILTER (WHERE length({c.name}) > {c.max_length}) AS violations, "
     f"count(*) FILTER (WHERE length({c.name}) > {c.max_length}) = 0 AS passed FROM {e}"
     for e in ("customers", "products", "locations", "transactions") for c in schemas.ENTITIES[e] if c.max_length]
    + ["SELECT 'stg_customer', 'phone', 'error', 50, count(*) FILTER (WHERE length(phone) > 50), "
       "count(*) FILTER (WHERE length(phone) > 50) = 0 FROM customers"])

CHECK_VALUE_RANGE_SQL = _union(
    f"SELECT '{e}' AS entity, '{c}' AS \"column\", 'error' AS severity, {lo}::DOUBLE AS lo, "
    f"{'NULL' if hi is None else hi}::DOUBLE AS hi, min({c})::DOUBLE AS observed_min, max({c})::DOUBLE AS observed_max, "
    f"coalesce({lo} <= min({c})::DOUBLE{'' if hi is None else f' AND max({c})::DOUBLE <= {hi}'}, true) AS passed "
    f"FROM {e}"
    for e, c, lo, hi in VALUE_RANGES)

CHECK_DATE_RANGE_SQL = _union(
    f"SELECT '{e}' AS entity, '{c}' AS \"column\", 'error' AS severity, TIMESTAMP '2023-01-01 00:00:00' AS range_start, "
    f"TIMESTAMP '2025-12-31 00:00:00' AS range_end, min({c}) AS observed_min, max({c}) AS observed_max, "
    f"coalesce(min({c}) >= TIMESTAMP '2023-01-01' AND max({c}) <= TIMESTAMP '2025-12-31', true) AS passed FROM {e}"
    for e, c in DATE_RANGES)

FIND_ORPHANS_SQL = """
SELECT DISTINCT * FROM transaction_items
WHERE transaction_id IS NULL OR transaction_id NOT IN (SELECT transaction_id FROM transactions
                                                      WHERE transaction_id IS NOT NULL)
"""
