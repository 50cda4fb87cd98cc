"""The joint refresh of all warehouse tables: counts, reruns, rejects with reasons, and failed or competing loads."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopstar.plans import refresh
from shopstar.sources.published import current_state, publish, read_published
from shopstar.sources.tables import read_tables

ENTITIES = ["customers", "products", "locations", "transactions", "transaction_items", "stock_levels"]
DAY = dt.datetime(2024, 5, 1, 12)


@pytest.fixture
def shop(spark, sf_small):
    """A made-up shop whose rows break one rule each."""
    schemas = {name: table.schema for name, table in read_tables(spark, sf_small, ENTITIES).items()}
    place = ("DE", "EU", None, "Ulm", "00123")
    product = ("lamp", None, None, None, None, None, Decimal(5), None, DAY, DAY, True)
    sale = [Decimal(1)] * 4 + ["card", "web", "12:00:00", None]
    rows = {
        "customers": [(1, "c1", "A", "B", None, "1", DAY, DAY, True), (2, "c2", "A", "B", None, "9" * 21, DAY, DAY, True)],
        "products": [(1, "p1", *product), (2, "p2", "x" * 256, *product[1:])],
        "locations": [(7, *place, DAY, DAY), (8, *place, DAY, DAY)],
        "transactions": [(i, f"t{i}", customer, 0, 7, *sale, when) for i, customer, when in
                         [(1, 1, DAY), (2, 2, DAY), (3, None, dt.datetime(2026, 1, 1)), (4, None, DAY)]],
        "transaction_items": [(i, tx, item, 1, *[Decimal(1)] * 4, DAY) for i, (tx, item) in
                              enumerate([(1, 1), (1, 1), (2, 1), (3, 1), (4, 2), (4, 9), (9, 1)])],
        "stock_levels": [(i, item, day, spot, 5, 2, 1, 1, DAY, DAY) for i, item, day, spot in
                         [(1, 1, 20240501, 8), (2, None, None, None), (3, 2, 20240501, 7), (4, 1, 20240501, 99), (5, 1, 20300101, 7)]],
    }
    return {name: spark.createDataFrame(rows[name], schema) for name, schema in schemas.items()}


def contents(spark, root):
    return {name: sorted(map(str, read_published(spark, root, name).collect())) for name in refresh.TABLES}


def test_rejects_have_reasons_and_a_rerun_changes_nothing(spark, shop, tmp_path):
    root = str(tmp_path / "warehouse")
    report = {r.table_name: (r.rows_loaded, r.rows_rejected) for r in refresh.refresh(spark, shop, root).collect()}
    assert report == {"dim_customer": (1, 1), "dim_product": (1, 1), "dim_location": (1, 0), "dim_date": (1096, 0),
                      "fact_transaction": (2, 2), "fact_transaction_item": (2, 5), "fact_inventory": (2, 3)}
    _, folder = current_state(spark, root)
    reasons = lambda table: sorted(r.reason for r in spark.read.parquet(f"{folder}/_quarantine/{table}").collect())
    assert reasons("dim_customer") == ["phone is longer than 20"] and reasons("dim_product") == ["product_name is longer than 255"]
    assert reasons("fact_transaction") == ["customer is not in the dimension", "day is not in the dimension"]
    assert reasons("fact_transaction_item") == ["product is not in the dimension"] + ["transaction is not loaded"] * 2
    assert reasons("stg_transaction_item") == ["unresolved_product", "unresolved_transaction"]
    assert reasons("fact_inventory") == [f"{x} is not in the dimension" for x in ("day", "location", "product")]
    stock = {r.inventory_id: r for r in read_published(spark, root, "fact_inventory").collect()}
    assert stock[1].location_id == 1 and stock[1].quantity_available == 3 and stock[2].product_id is None

    before = contents(spark, root)
    again = {r.table_name: r.rows_loaded for r in refresh.refresh(spark, shop, root).collect()}
    assert contents(spark, root) == before and again == {name: loaded for name, (loaded, _) in report.items()}


def test_of_stock_copies_with_equal_times_the_greatest_counts(spark, shop, tmp_path):
    # Made-up stock for the test: copies of one record that differ in quantity alone, the greatest in the middle.
    record = shop["stock_levels"].where("inventory_id = 2")
    low, high, middle = (record.withColumn("quantity_on_hand", F.lit(n).cast("int")) for n in (6, 9, 7))
    root = str(tmp_path / "warehouse")
    refresh.refresh(spark, {**shop, "stock_levels": low.union(high).union(middle).coalesce(1)}, root)
    assert [r.quantity_on_hand for r in read_published(spark, root, "fact_inventory").collect()] == [9]


def test_a_load_that_fails_halfway_leaves_the_old_state(spark, shop, tmp_path, monkeypatch):
    root = str(tmp_path / "warehouse")
    refresh.refresh(spark, shop, root)
    before = contents(spark, root)
    monkeypatch.setattr(refresh, "inventory_facts", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        refresh.refresh(spark, {**shop, "customers": shop["customers"].limit(0)}, root)
    assert contents(spark, root) == before


def test_of_two_loads_on_one_state_the_second_fails(spark, tmp_path):
    root = str(tmp_path / "set")
    assert current_state(spark, root) == (0, None)
    publish(spark, root, "a", 0)
    with pytest.raises(RuntimeError):
        publish(spark, root, "b", 0)
    (tmp_path / "set" / "_published" / "0000000002").write_text("half an ent")  # its writer died, made up for the test
    assert current_state(spark, root) == (1, f"{root}/a")
    publish(spark, root, "c", 1)
    assert current_state(spark, root) == (3, f"{root}/c")
