"""Identities, credited sales, recovered carts, lifetime value and elasticity, against plain Python and planted signals."""

import datetime as dt
import math
import random
from decimal import Decimal

import numpy as np
from pyspark.sql import functions as F

from shopstar.functions.components import components
from shopstar.plans import attribution, identities, lifetime, pricing, reconcile, recovery
from shopstar.sources.tables import read_table


def test_a_chain_of_ten_thousand_ends_in_few_rounds(spark):
    order = list(range(10_000))
    random.Random(3).shuffle(order)
    links = spark.createDataFrame(list(zip(order, order[1:])) + [(20_000, 20_000), (None, 5), (20_002, 20_001)], "a long, b long")
    rounds = []
    found = components(links, rounds.append).groupBy("root").count().collect()
    assert {r["root"]: r["count"] for r in found} == {0: 10_000, 20_000: 1, 20_001: 2}
    assert len(rounds) <= 2 * math.log2(10_000)


def test_identities_join_old_and_new_emails_and_a_shared_address(spark):
    # Made-up customers for the test: 3 and 9 meet through an old address of 7; half of all share one mailbox.
    rows = [(9, " A@x "), (7, "a@X"), (7, "b@x"), (3, "B@x\t"), (4, None), (5, "  "), (6, ""), (4, None)]
    rows += [(i, "shared@x") for i in range(100, 400)]
    found = {r.customer_id: (r.identity_id, r.members) for r in
             identities.identities(spark.createDataFrame(rows, "customer_id long, email string")).collect()}
    assert {c: found[c] for c in (3, 4, 5, 6, 7, 9)} == {3: (3, 3), 7: (3, 3), 9: (3, 3), 4: (4, 1), 5: (5, 1), 6: (6, 1)}
    assert all(found[c] == (100, 300) for c in range(100, 400)) and len(found) == 306


def test_latest_mark_before_each_event_for_a_hot_key(spark):
    draw, start = random.Random(8), dt.datetime(2024, 1, 1)
    moment = lambda: start + dt.timedelta(minutes=draw.randrange(0, 60 * 24 * 90, 7))
    marks = [(draw.choice("aaaab"), moment(), draw.choice(["x", "y", "z"])) for _ in range(600)]
    events = [(i, draw.choice("aaaabc"), moment()) for i in range(900)]
    got = attribution.latest_before(spark.createDataFrame(events, "id long, key string, at timestamp_ntz"),
                                    spark.createDataFrame(marks, "key string, at timestamp_ntz, site string"), "key", "site")
    expected = {}
    for i, key, at in events:
        earlier = [(when, site) for k, when, site in marks if k == key and when <= at]
        last = max((when for when, _ in earlier), default=None)
        expected[i] = (last, min((site for when, site in earlier if when == last), default=None))
    assert {r.id: (r.found_at, r.found) for r in got.collect()} == expected


def test_referring_sites(spark):
    sites = {"https://Shop.example/a?b": "shop.example", "x://h?q": "h", "a://b://c/": "b:", "no host": "other", "http:///x": "other",
             "": "direct", None: "direct", "http://h#f": "h"}
    rows = spark.createDataFrame([(k,) for k in sites], "referer string")
    found = rows.select("referer", attribution.referring_site(F.col("referer")).alias("site")).collect()
    assert {r.referer: r.site for r in found} == sites


def test_lifetime_value_of_few_new_buyers(spark):
    # Made-up sales for the test; nobody bought a year before, so past spend is the forecast.
    rows = [(1, 1, Decimal("5.00"), dt.datetime(2024, 6, 1)), (2, 1, Decimal("7.00"), dt.datetime(2025, 1, 1)),
            (3, 2, Decimal("7.00"), dt.datetime(2025, 2, 1)), (4, 3, Decimal("-4.00"), dt.datetime(2024, 2, 1))]
    tx = spark.createDataFrame(rows, "transaction_id long, customer_id long, total_amount decimal(12,2), created_at timestamp_ntz")
    assert {tuple(r) for r in lifetime.lifetime_value(tx).collect()} == {(1, 5.0, Decimal("7.00")), (3, 0.0, Decimal("0.00"))}


def test_elasticity_finds_a_planted_slope(spark):
    lines = [(p, int(1000 * price ** slope), Decimal(price) * int(1000 * price ** slope), dt.datetime(2024, m, 3))
             for p, slope in ((1, -2.0), (2, 0.0)) for m, price in enumerate([1, 2, 3, 4, 5, 6], 1)]
    lines += [(3, 5, Decimal(5), dt.datetime(2024, m, 1)) for m in range(1, 8)] + [(1, 0, Decimal(0), dt.datetime(2025, 1, 1)), (None, 1, Decimal(1), dt.datetime(2025, 1, 1))]
    rows = spark.createDataFrame(lines, "product_id long, quantity int, line_total decimal(12,2), created_at timestamp_ntz")
    found = {r.product_id: r for r in pricing.price_elasticity_frame(rows).collect()}
    assert abs(found[1].elasticity + 2) < 0.02 and found[2].elasticity == 0 and found[3].elasticity is None and found[3].months == 7
    assert set(found) == {1, 2, 3}


def _save(spark, folder, table, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{table}.parquet")


def test_a_cart_is_recovered_by_the_first_purchase_after_it(spark, tmp_path):
    # Made-up carts and sales for the test: a return, a purchase at the very moment, one too late, and one for two carts.
    at = lambda day, hour=0: dt.datetime(2024, 1, day, hour)
    item = lambda *keys: [(key,) for key in keys]
    _save(spark, tmp_path, "carts", [
        ("a", "k", "abandoned", item("p", "q", "p", None), at(1), at(2)), ("b", "k", "abandoned", item("p"), at(3), None),
        ("c", "k", "converted", item("p"), at(1), at(1)), ("d", "k", "abandoned", None, at(1), at(1)), ("a", "k", "abandoned", item("p", "q", "p", None), at(1), at(2))],
        "cart_id string, customer_key string, status string, items array<struct<product_key string>>, created_at timestamp_ntz, last_activity timestamp_ntz")
    _save(spark, tmp_path, "customers", [(1, "k"), (1, "k")], "customer_id long, customer_key string")
    _save(spark, tmp_path, "products", [(1, "p"), (2, "q")], "product_id long, product_key string")
    _save(spark, tmp_path, "transactions", [(1, 1, at(2), False), (2, 1, at(2, 5), True), (3, 1, at(4), None), (4, 1, at(5), False), (5, 1, dt.datetime(2024, 2, 1, 0, 1), False)],
          "transaction_id long, customer_id long, created_at timestamp_ntz, is_return boolean")
    _save(spark, tmp_path, "transaction_items", [(1, 1), (2, 1), (3, 1), (4, 1), (5, 2)], "transaction_id long, product_id long")
    found = {r.cart_id: (r.products, r.recovered_products, r.recovered_at) for r in recovery.cart_recovery(spark, str(tmp_path)).collect()}
    assert found == {"a": (2, 1, at(4)), "b": (1, 1, at(4)), "d": (0, 0, None)}


def test_rows_and_documents_are_compared_by_their_latest(spark, tmp_path):
    now, later = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    _save(spark, tmp_path, "products", [(i, key, Decimal("5.50"), now) for i, key in enumerate("abcd")],
          "product_id long, product_key string, unit_price decimal(10,2), updated_at timestamp_ntz")
    _save(spark, tmp_path, "customers", [(1, "x", "Ann", None, now), (1, "x", "Anna", None, later)],
          "customer_id long, customer_key string, first_name string, last_name string, updated_at timestamp_ntz")
    docs = [("1", now, '{"product_key": "a", "price": {"current": 5.5}}'), ("2", now, '{"product_key": "b", "price": {"current": "5.5"}}'),
            ("3", now, '{"product_key": "c", "price": {"current": 5.5}}'), ("4", later, '{"product_key": "c"}'),
            ("5", now, '{"product_key": "z"}'), ("6", now, '{"product_key": 7}'), ("7", now, "no json")]
    _save(spark, tmp_path, "product_docs", docs, "doc_id string, exported_at timestamp_ntz, body string")
    _save(spark, tmp_path, "customer_docs", [("1", now, '{"customer_key": "x", "first_name": "Ann", "last_name": 3}')],
          "doc_id string, exported_at timestamp_ntz, body string")
    assert {tuple(r) for r in reconcile.reconcile_stores(spark, str(tmp_path)).collect()} == {
        ("products", "b", "unit_price"), ("products", "c", "unit_price"), ("products", "d", "no_document"), ("products", "z", "no_row"),
        ("customers", "x", "first_name")}
