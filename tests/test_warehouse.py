"""Staging and warehouse loads: surrogate ids, reruns, rejects and fact lines."""

import datetime as dt

from pyspark.sql import functions as F

from shopstar.operators import warehouse as W
from shopstar.plans import staging
from shopstar.sources.tables import read_table


def test_surrogate_ids_follow_key_order_across_partitions(spark):
    keys = spark.range(0, 5000).select(F.format_string("k%05d", (F.col("id") * 7919) % 5000).alias("key"))
    numbered = W.assign_surrogate_ids(keys, ["key"], "sid", 100, partitions=7).collect()
    by_key = sorted((r["key"], r["sid"]) for r in numbered)
    assert [sid for _, sid in by_key] == list(range(101, 5101))


def test_surrogate_ids_with_null_parts_sort_nulls_first(spark):
    # Made-up places for the test, with null parts.
    rows = [("b", None), (None, "x"), ("a", "y"), ("a", None), (None, None)]
    df = spark.createDataFrame(rows, "c1 string, c2 string")
    got = sorted((r["sid"], r["c1"], r["c2"]) for r in W.assign_surrogate_ids(df, ["c1", "c2"], "sid", 0, 3).collect())
    assert [(c1, c2) for _, c1, c2 in got] == [(None, None), (None, "x"), ("a", None), ("a", "y"), ("b", None)]


def test_dimension_rerun_changes_nothing(spark, sf_mid, tmp_path):
    customers = read_table(spark, sf_mid, "customers")
    first = staging.customer_dimension(spark, customers, str(tmp_path / "one"))
    second = staging.customer_dimension(spark, customers, str(tmp_path / "two"), current=first)
    cols = first.columns
    assert sorted(first.select(*cols).collect()) == sorted(second.select(*cols).collect())


def test_dimension_update_keeps_id_and_created_at(spark, tmp_path):
    # Made-up staged customers for the test.
    base = dt.datetime(2024, 1, 1)
    first_batch = spark.createDataFrame(
        [("k1", "Ann", "A", "a@x", "1", base, base), ("k2", "Bob", "B", "b@x", "2", base, base)],
        "customer_key string, first_name string, last_name string, email string, phone string, "
        "created_at timestamp_ntz, updated_at timestamp_ntz")
    dim1 = staging.customer_dimension(spark, first_batch, str(tmp_path / "d1"))
    later = base + dt.timedelta(days=3)
    second_batch = spark.createDataFrame(
        [("k2", "Bob", "B", "b@x", "999", later, later), ("k0", "Zed", "Z", "z@x", "3", later, later)],
        first_batch.schema)
    dim2 = staging.customer_dimension(spark, second_batch, str(tmp_path / "d2"), current=dim1,
                                      run_ts=dt.datetime(2026, 2, 1))
    rows = {r["customer_key"]: r for r in dim2.collect()}
    assert rows["k1"]["customer_id"] == 1 and rows["k2"]["customer_id"] == 2 and rows["k0"]["customer_id"] == 3
    assert rows["k2"]["phone"] == "999" and rows["k2"]["created_at"] == base and rows["k2"]["updated_at"] == later


def test_transaction_facts_load_lines_and_skip_loaded(spark, sf_mid, tmp_path):
    out = str(tmp_path / "wh")
    facts = staging.load_transaction_facts(spark, sf_mid, out_dir=out)
    lines = spark.read.parquet(f"{out}/fact_transaction_item")
    staged_lines = staging.stage_transaction_items(spark, sf_mid)
    loaded_keys = facts.select("transaction_key")
    expected_lines = staged_lines.join(loaded_keys, "transaction_key", "left_semi").count()
    assert lines.count() == expected_lines
    assert lines.select("transaction_item_id").distinct().count() == expected_lines
    assert lines.join(facts, "transaction_id", "left_anti").count() == 0
    # Loading the same batch again on top of the loaded facts adds nothing.
    staged_tx = W.stamp_lineage(staging.stage_transactions(spark, sf_mid), staging.SOURCE, staging.RUN_TS)
    staged_items = W.stamp_lineage(staged_lines, staging.SOURCE, staging.RUN_TS)
    dims = {n: spark.read.parquet(f"{out}/{n}") for n in ("dim_customer", "dim_product", "dim_location")}
    again = staging.transaction_facts(staged_tx, staged_items, dims["dim_customer"], dims["dim_product"],
                                      dims["dim_location"], str(tmp_path / "wh2"), current=facts, current_lines=lines)
    assert again.count() == facts.count()
    assert spark.read.parquet(str(tmp_path / "wh2" / "_new_fact_transaction")).count() == 0


def test_lines_keep_source_ids_only_if_rejected(spark):
    # Made-up lines for the test; the second has an unknown product.
    items = spark.createDataFrame([(1, 5, 7, 2, 3, 0, 0, 6), (2, 5, 8, 1, 3, 0, 0, 3)],
                                  ["transaction_item_id", "transaction_id", "product_id", *W.ITEM_MEASURES])
    tx = spark.createDataFrame([(5, "t5")], "transaction_id long, transaction_key string")
    products = spark.createDataFrame([(7, "p7")], "product_id long, product_key string")
    resolved = W.resolve_items(items, tx, products)
    assert [tuple(r) for r in W.stage_items(resolved).collect()] == [("t5", "p7", 2, 3, 0, 0, 6)]
    rejected = W.rejected_items(resolved).first()
    assert (rejected.transaction_item_id, rejected.transaction_id, rejected.product_id) == (2, 5, 8)
    assert resolved.where("product_key IS NOT NULL").select("transaction_item_id", "transaction_id", "product_id").first() \
        == (None, None, None)


def test_rejected_rows_leave_no_gaps_and_no_second_copy_is_written(spark, tmp_path):
    # Made-up staged rows for the test: t2 has an unknown customer, one line of t3 an unknown product.
    day = dt.datetime(2024, 5, 1, 12)
    place = ("DE", None, None, "Ulm", None)
    staged = W.stamp_lineage(spark.createDataFrame(
        [(f"t{i}", day, customer, *place, 1, 0, 0, 0, "card", "web", None) for i, customer in [(3, "c1"), (2, "c9"), (1, None)]],
        "transaction_key string, transaction_date timestamp_ntz, customer_key string, country string, region string, "
        "state string, city string, postal_code string, total_amount int, discount_amount int, tax_amount int, "
        "shipping_amount int, payment_method string, channel string, is_return boolean"), "shop", staging.RUN_TS)
    lines = W.stamp_lineage(spark.createDataFrame(
        [(t, p, 1, 1, 0, 0, 1) for t, p in [("t1", "p1"), ("t1", "p1"), ("t2", "p1"), ("t3", "p9"), ("t3", "p1")]],
        ["transaction_key", "product_key", *W.ITEM_MEASURES]), "shop", staging.RUN_TS)
    facts = staging.transaction_facts(
        staged, lines, spark.createDataFrame([("c1", 11)], "customer_key string, customer_id long"),
        spark.createDataFrame([("p1", 21)], "product_key string, product_id long"),
        spark.createDataFrame([(*place, 31)], "country string, region string, state string, city string, "
                                              "postal_code string, location_id long"), str(tmp_path))
    assert sorted((r.transaction_key, r.transaction_id, r.customer_id, r.location_id) for r in facts.collect()) == \
        [("t1", 1, None, 31), ("t3", 2, 11, 31)]
    loaded = spark.read.parquet(f"{tmp_path}/fact_transaction_item").collect()
    assert sorted((r.transaction_item_id, r.transaction_id, r.product_id) for r in loaded) == [(1, 1, 21), (2, 1, 21), (3, 2, 21)]
    rejects = spark.read.parquet(f"{tmp_path}/_quarantine/fact_transaction").first()
    assert (rejects.transaction_key, rejects.customer_key, rejects.city, rejects.source) == ("t2", "c9", "Ulm", "shop")
    rejects = spark.read.parquet(f"{tmp_path}/_quarantine/fact_transaction_item").collect()
    assert sorted((r.transaction_key, r.product_key, r.source) for r in rejects) == [("t2", "p1", "shop"), ("t3", "p9", "shop")]
    assert not (tmp_path / "_resolved").exists()


def test_batch_to_staging_reports_and_reruns(spark, sf_mid, tmp_path):
    out = str(tmp_path / "stg")
    first = {r["entity"]: r.asDict() for r in staging.load_batch_to_staging(spark, sf_mid, staging_dir=out).collect()}
    again = {r["entity"]: r.asDict() for r in staging.load_batch_to_staging(spark, sf_mid, staging_dir=out).collect()}
    assert first == again
    items = first["transaction_items"]
    assert items["rows_read"] == items["rows_loaded"] + items["rows_rejected"]
    assert first["transactions"]["rows_read"] == first["transactions"]["rows_loaded"]
    stg = spark.read.parquet(f"{out}/stg_transaction")
    assert stg.count() == first["transactions"]["rows_loaded"]
    assert stg.where(F.col("batch_id") != "20260101000000").count() == 0
    assert stg.where(F.col("processed_at").isNull() | F.col("source").isNull()).count() == 0


def test_missing_entity_is_skipped(spark, sf_small, tmp_path):
    import shutil
    data = tmp_path / "data"
    data.mkdir()
    for t in ("customers", "transactions", "locations"):
        shutil.copy(f"{sf_small}/{t}.parquet", data / f"{t}.parquet")
    report = {r["entity"]: r["status"] for r in staging.load_batch_to_staging(
        spark, str(data), staging_dir=str(tmp_path / "stg")).collect()}
    assert report == {"customers": "loaded", "products": "skipped", "transactions": "loaded",
                      "transaction_items": "skipped"}


def test_small_operators(spark):
    # Made-up rows for the test.
    df = spark.createDataFrame([(1, "a", True), (2, "a", None), (3, "b", False), (4, "c", True), (5, "a", True),
                                (6, "b", True)], "id int, g string, is_active boolean")
    assert sorted(r["id"] for r in W.active_only(df).collect()) == [1, 4, 5, 6]
    assert sorted(r["id"] for r in W.filter_top_groups(df, "g", 2).collect()) == [1, 2, 3, 5, 6]
    parents = spark.createDataFrame([(1,), (3,)], "id int")
    child = spark.createDataFrame([(1,), (2,), (None,)], "id int")
    assert sorted((r["id"] is None, r["id"]) for r in W.find_orphans(child, parents, "id").collect()) == \
        [(False, 2), (True, None)]
    import hashlib
    got = spark.range(1).select(W.connector_batch_id("shop", dt.datetime(2026, 1, 1))).first()[0]
    assert got == hashlib.md5(b"shop_20260101000000").hexdigest()


def test_line_pricing_rounds_half_away_from_zero(spark):
    from decimal import Decimal

    from shopstar.plans import ledger
    # Made-up lines for the test: 2.675 and -2.675 round away from zero on exact decimals.
    df = spark.createDataFrame([(Decimal("26.75"), 1, Decimal("0.00")), (Decimal("10.00"), 3, Decimal("1.00"))],
                               "unit_price decimal(10,2), quantity int, discount_amount decimal(10,2)")
    out = df.select(ledger.tax_on(F.lit(Decimal("33.4375")).cast("decimal(12,4)"), Decimal("0.08")).alias("t"),
                    ledger.line_total(F.col("unit_price"), F.col("quantity"), F.col("discount_amount")).alias("lt"),
                    ledger.discount_from_percent(F.col("unit_price"), F.lit(Decimal("10")), F.col("quantity"))
                    .alias("d")).collect()
    assert out[0]["t"] == Decimal("2.68") and out[0]["lt"] == Decimal("26.75") and out[0]["d"] == Decimal("2.68")
    assert out[1]["lt"] == Decimal("29.00") and out[1]["d"] == Decimal("3.00")
    neg = spark.range(1).select(F.round(F.lit(Decimal("-2.675")), 2).alias("r")).first()["r"]
    assert neg == Decimal("-2.68")


def test_a_batch_replaces_itself_even_when_it_has_become_empty(spark, tmp_path):
    from shopstar.sources.batches import replace_batch
    rows = spark.createDataFrame([(1, "a"), (2, "a")], "x int, batch_id string")
    other = spark.createDataFrame([(9, "b")], "x int, batch_id string")
    path = str(tmp_path / "table")
    assert replace_batch(rows.where("x > 5"), path, "a").count() == 0  # nothing was there before
    assert replace_batch(rows, path, "a").count() == 2 and replace_batch(other, path, "b").count() == 1
    assert replace_batch(rows.where("x > 5"), path, "a").count() == 0
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [(9, "b")]


def test_null_discount_gives_null_totals(spark):
    from decimal import Decimal

    from shopstar.plans import ledger
    rows = spark.createDataFrame([(1, Decimal("5.00"), 2, None)], "transaction_item_id long, unit_price decimal(10,2), "
                                 "quantity int, discount_amount decimal(10,2)")
    assert ledger.price_lines_frame(rows).first()[1:] == (None, None)
