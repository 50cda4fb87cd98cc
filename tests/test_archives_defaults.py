"""Archives with damaged members, declared defaults, and values that conforming to a schema would lose."""

import zipfile

from shopstar import schemas
from shopstar.operators import warehouse as W
from shopstar.sources.archives import read_archives


def test_unreadable_members_are_reported_and_not_altered(spark, tmp_path):
    with zipfile.ZipFile(tmp_path / "a.zip", "w") as archive:
        archive.writestr("retail_locations_20240101_000000.csv", "id,city\n1,Köln\n")
        archive.writestr("retail_locations_20240102_000000.csv", "id,city\n1,Köln\n".encode("latin-1"))  # not UTF-8, on purpose
    (tmp_path / "b.zip").write_bytes(b"this is no archive")
    rows = {(r.archive[-5:], r.member and r.member[17:25]): r for r in read_archives(spark, str(tmp_path)).collect()}
    assert len(rows) == 3 and rows["a.zip", "20240101"].record == {"id": "1", "city": "Köln"}
    assert not rows["a.zip", "20240102"].ok and "UnicodeDecodeError" in rows["a.zip", "20240102"].raw
    assert not rows["b.zip", None].ok and "BadZipFile" in rows["b.zip", None].raw


def test_defaults_belong_to_their_table(spark):
    rows = spark.createDataFrame([(1, None), (2, False)], "customer_id long, is_active boolean")
    assert W.apply_defaults(rows, "customers").columns == ["customer_id", "is_active"]
    assert [r.is_active for r in W.apply_defaults(rows, "customers", fill_nulls=True).orderBy("customer_id").collect()] == [True, False]
    added = W.apply_defaults(rows.select("customer_id"), "transactions").first()
    assert (added.is_return, added.discount_amount, added.shipping_amount) == (False, 0, 0) and "is_active" not in added


def test_values_lost_by_a_cast_are_counted(spark):
    rows = spark.createDataFrame([("k", "x", "1.5"), ("k", "3", None), ("k", "4.4", "99999999999")],
                                 "transaction_key string, quantity string, unit_price string")
    lost = W.uncastable(rows, schemas.STAGING["stg_transaction_item"])
    assert {tuple(r) for r in lost.collect()} == {("quantity", 2), ("unit_price", 1)}
