"""Profiles and checks without reference SQL: brute force with pandas, bounds for the sketches, planted faults."""

import datetime as dt
import math
import os
import shutil

import numpy as np
import pandas as pd
import pytest

from shopstar.plans import checks, profiling, sales
from shopstar.sources.tables import SOURCE_TABLES


def _pd(data_dir, table):
    return pd.read_parquet(os.path.join(data_dir, f"{table}.parquet"))


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_null_counts_match_pandas(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = {}
    for t in SOURCE_TABLES:
        df = _pd(data_dir, t)
        for c in df.columns:
            n = int(df[c].isna().sum())
            if n:
                expected[(t, c)] = n
    got = {(r["table"], r["column"]): r["nulls"] for r in profiling.null_counts(spark, data_dir).collect()}
    assert got == expected


def test_table_counts_and_unreadable_table(spark, sf_small, tmp_path):
    got = {r["table"]: (r["rows"], r["columns"], r["error"]) for r in profiling.table_counts(spark, sf_small).collect()}
    for t in SOURCE_TABLES:
        df = _pd(sf_small, t)
        assert got[t] == (len(df), len(df.columns), None)
    partial = tmp_path / "partial"
    partial.mkdir()
    shutil.copy(os.path.join(sf_small, "customers.parquet"), partial / "customers.parquet")
    got = {r["table"]: r for r in profiling.table_counts(spark, str(partial)).collect()}
    assert got["customers"]["rows"] == len(_pd(sf_small, "customers"))
    assert got["products"]["rows"] is None and got["products"]["error"]


def test_cardinality_profile_matches_pandas(spark, sf_mid):
    df = _pd(sf_mid, "transactions")
    got = {r["column"]: (r["distinct"], r["values"]) for r in profiling.cardinality_profile(spark, sf_mid).collect()}
    for c in df.columns:
        distinct = df[c].dropna().nunique()
        is_text = df[c].dtype == object and c not in ("total_amount", "discount_amount", "tax_amount",
                                                      "shipping_amount")
        if is_text or distinct < 20:
            assert got[c][0] == distinct, c
            if distinct < 10:
                vals = sorted(df[c].dropna().unique())
                text = [str(v).lower() if isinstance(v, (bool, np.bool_)) else str(v) for v in vals]
                assert list(got[c][1]) == text, c
            else:
                assert got[c][1] is None
        else:
            assert c not in got


def test_approx_quantiles_within_rank_bound(spark, sf_mid):
    amounts = np.sort(_pd(sf_mid, "transactions").drop_duplicates("transaction_id")["total_amount"]
                      .astype(float).to_numpy())
    n = len(amounts)
    for r in sales.approx_amount_quantiles(spark, sf_mid).collect():
        lo = np.searchsorted(amounts, r["value"], side="left")
        hi = np.searchsorted(amounts, r["value"], side="right")
        target = r["q"] * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n, (r["q"], r["value"])


def _clean_tables():
    """Small made-up entity tables for the test, consistent with every declared rule."""
    t0 = dt.datetime(2024, 1, 1, 10, 0, 0)
    customers_ = pd.DataFrame({
        "customer_id": [1, 2], "customer_key": ["c1", "c2"], "first_name": ["A", "B"], "last_name": ["X", "Y"],
        "email": ["a@x.test", "b@x.test"], "phone": ["555-0001", "555-0002"], "created_at": [t0, t0],
        "updated_at": [t0, t0], "is_active": [True, False]})
    products_ = pd.DataFrame({
        "product_id": [1, 2], "product_key": ["p1", "p2"], "product_name": ["Lamp", "Mug"],
        "description": ["d", "d"], "category": ["Home", "Home"], "subcategory": ["s", "s"], "brand": ["b", "b"],
        "supplier": ["s", "s"], "unit_price": [10.0, 20.0], "cost_price": [5.0, 8.0], "created_at": [t0, t0],
        "updated_at": [t0, t0], "is_active": [True, True]})
    locations_ = pd.DataFrame({
        "location_id": [1], "country": ["Spain"], "region": ["R"], "state": ["S"], "city": ["C"],
        "postal_code": ["00001"], "created_at": [t0], "updated_at": [t0]})
    transactions_ = pd.DataFrame({
        "transaction_id": [1, 2], "transaction_key": ["t1", "t2"], "customer_id": [1, 2], "date_id": [20240101] * 2,
        "location_id": [1, 1], "total_amount": [10.0, 40.0], "discount_amount": [0.0, 0.0], "tax_amount": [0.8, 3.2],
        "shipping_amount": [0.0, 0.0], "payment_method": ["paypal", "paypal"], "channel": ["web", "web"],
        "transaction_time": ["10:00:00"] * 2, "is_return": [False, False], "created_at": [t0, t0]})
    items_ = pd.DataFrame({
        "transaction_item_id": [1, 2], "transaction_id": [1, 2], "product_id": [1, 2], "quantity": [1, 2],
        "unit_price": [10.0, 20.0], "discount_amount": [0.0, 0.0], "tax_amount": [0.8, 3.2], "line_total": [10.0, 40.0],
        "created_at": [t0, t0]})
    stock_ = pd.DataFrame({
        "inventory_id": [1], "product_id": [1], "date_id": [20240101], "location_id": [1], "quantity_on_hand": [5],
        "quantity_reserved": [1], "reorder_point": [2], "reorder_quantity": [10], "created_at": [t0],
        "updated_at": [t0]})
    return {"customers": customers_, "products": products_, "locations": locations_, "transactions": transactions_,
            "transaction_items": items_, "stock_levels": stock_}


TYPES = {"customer_id": "bigint", "product_id": "bigint", "location_id": "bigint", "transaction_id": "bigint",
         "transaction_item_id": "bigint", "inventory_id": "bigint", "date_id": "int", "quantity": "int",
         "quantity_on_hand": "int", "quantity_reserved": "int", "reorder_point": "int", "reorder_quantity": "int",
         "unit_price": "decimal(10,2)", "cost_price": "decimal(10,2)", "total_amount": "decimal(12,2)",
         "discount_amount": "decimal(12,2)", "tax_amount": "decimal(12,2)", "shipping_amount": "decimal(12,2)",
         "line_total": "decimal(12,2)", "created_at": "timestamp_ntz", "updated_at": "timestamp_ntz"}


def _write(spark, tables, folder):
    from pyspark.sql import functions as F
    folder.mkdir()
    for name, pdf in tables.items():
        df = spark.createDataFrame(pdf)
        df = df.select(*[F.col(c).cast(TYPES[c]) if c in TYPES else F.col(c) for c in df.columns])
        df.coalesce(1).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_clean_snapshot_passes_and_planted_faults_are_counted(spark, tmp_path):
    clean = _write(spark, _clean_tables(), tmp_path / "clean")
    verdict = {r["entity"]: (r["errors"], r["warnings"]) for r in checks.verify_snapshot(spark, clean).collect()}
    assert all(v == (0, 0) for v in verdict.values()), verdict

    faulty = _clean_tables()
    # Planted faults: a repeated customer row, a null product name, an orphan line, a negative tax, a zero quantity,
    # a price above the range and a transaction after the covered period.
    faulty["customers"] = pd.concat([faulty["customers"], faulty["customers"].iloc[[0]]])
    faulty["products"].loc[1, "product_name"] = None
    faulty["products"].loc[0, "unit_price"] = 900.0
    faulty["transaction_items"].loc[1, "transaction_id"] = 99
    faulty["transaction_items"].loc[0, "quantity"] = 0
    faulty["transactions"].loc[0, "tax_amount"] = -1.0
    faulty["transactions"].loc[1, "created_at"] = dt.datetime(2025, 12, 31, 8, 0, 0)
    bad = _write(spark, faulty, tmp_path / "bad")
    rows = {(r["entity"], r["check"], r["column"]): r["violations"]
            for r in checks.all_check_rows(spark, bad).collect() if not r["passed"]}
    assert rows == {
        ("customers", "unique", "customer_id"): 1, ("customers", "unique", "customer_key"): 1,
        ("customers", "unique", "email"): 1,
        ("products", "not_null", "product_name"): 1, ("products", "value_range", "unit_price"): 1,
        ("transaction_items", "foreign_key", "transaction_id"): 1,
        ("transaction_items", "positive_quantity", "quantity"): 1,
        ("transaction_items", "value_range", "quantity"): 1,
        ("transactions", "non_negative", "tax_amount"): 1, ("transactions", "date_range", "created_at"): 1,
    }
    verdict = {r["entity"]: (r["errors"], r["warnings"], r["passed"]) for r in checks.verify_snapshot(spark, bad).collect()}
    assert verdict["customers"] == (3, 0, False) and verdict["transactions"] == (1, 1, False)
    assert verdict["locations"] == (0, 0, True) and verdict["overall"] == (9, 1, False)
    with pytest.raises(checks.VerificationFailed):
        checks.verify_snapshot(spark, bad, fail_on_error=True)


def test_row_count_tolerance(spark, sf_mid):
    got = {r["entity"]: r for r in checks.check_row_count(spark, sf_mid, {
        "customers": 1000, "products": 100, "locations": 400, "transactions": 4200, "transaction_items": 13000,
        "stock_levels": 1200}).collect()}
    assert got["customers"]["passed"] and not got["products"]["passed"]
    assert got["customers"]["actual"] == len(_pd(sf_mid, "customers"))
    assert math.isclose(got["products"]["expected"], 100)


def test_describe_categorical_keeps_a_row_for_a_column_without_values(spark):
    from shopstar.operators import profile
    df = spark.createDataFrame([("a", None), ("a", None)], "full string, none string")
    got = {r["column"]: tuple(r)[1:] for r in profile.describe_categorical(df, ["full", "none"]).collect()}
    assert got == {"full": (2, 1, "a", 2), "none": (0, 0, None, None)}
