"""Landed files as a whole: configured paths of mixed formats, newest files into their targets, and values that don't cast."""

import csv
import io
import json
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from pyspark.sql import functions as F

from shopstar.plans import checks, newest
from shopstar.sources.files import FileSpec, ingest_report
from shopstar.sources.intake import ingest_paths
from shopstar.sources.tables import read_table

FILES = "file_id long, file_path string, file_name string, entity string, content string"


def plain_records(name: str, content: str) -> list[dict]:
    """Well-formed records of a file without open quotes, by Python's own readers."""
    if name.lower().endswith(".json"):
        values = [json.loads(line) for line in content.splitlines() if line.strip()]
        return [{k: v if isinstance(v, str) or v is None else json.dumps(v) for k, v in value.items()} for value in values]
    rows = [r for r in csv.reader(io.StringIO(content)) if any(x.strip() for x in r)]
    return [dict(zip(rows[0], r)) for r in rows[1:] if len(r) == len(rows[0])]


def plain_fault(text: str, kind: str) -> str | None:
    text = text.strip()
    if kind == "boolean":
        return None if text.lower() in ("true", "false") else "not_castable"
    if kind == "timestamp":
        try:
            datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
            return None if len(text) == 19 else "not_castable"
        except ValueError:
            return "not_castable"
    if not re.fullmatch(r"[+-]?[0-9]+" + (r"(\.[0-9]+)?" if kind != "bigint" else ""), text):
        return "not_castable"
    if kind == "bigint":
        return None if -(1 << 63) <= int(text) < 1 << 63 else "overflow"
    digits = int(kind[8:10]) - 2
    cents = Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP, Context(prec=99))
    return None if abs(cents) < 10 ** digits else "overflow"


def plain_casts(files: list[tuple[str, str, str]]) -> dict[tuple, tuple]:
    counts = {(e, c): [0, 0, 0] for e, of in checks.LANDED_TYPES.items() for c in of}
    for entity, name, content in files:
        for record in plain_records(name, content):
            for column, kind in checks.LANDED_TYPES.get(entity, {}).items():
                if record.get(column):
                    found = counts[entity, column]
                    found[0] += 1
                    fault = plain_fault(record[column], kind)
                    found[1] += fault == "not_castable"
                    found[2] += fault == "overflow"
    return {key: tuple(of) for key, of in counts.items()}


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_cast_faults_of_given_files(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    files = [tuple(r) for r in read_table(spark, data_dir, "landed_files").select("entity", "file_name", "content").collect()
             if r["content"].count('"') % 2 == 0]
    got = checks.check_value_casts(spark, data_dir).collect()
    assert len(got) == 12 and all(r["passed"] == (r["not_castable"] == r["overflow"] == 0) for r in got)
    if len(files) == read_table(spark, data_dir, "landed_files").count():
        assert {(r["entity"], r["column"]): (r["checked"], r["not_castable"], r["overflow"]) for r in got} == plain_casts(files)


def test_planted_cast_faults_are_counted_by_kind(spark):
    # Made-up values for the test, one for each border of each type's grammar.
    numbers = ["1", " +7 ", "-0", "007", "9223372036854775807", "9223372036854775808", "1.0", "1e3", "x", "", "1" * 60, "٣"]
    prices = ["99999999.994", "99999999.995", "-99999999.99", "5.", ".5", "1,5", "12", "0." + "1" * 50, "1" * 45, "+3.10", "NaN"]
    times = ["2024-02-29 10:00:00", "2023-02-29 10:00:00", "2024-01-01", "2024-01-01T10:00:00", "2024-01-01 24:00:00", "2024-1-01 10:00:00"]
    flags = ["true", "FALSE ", "1", "yes", "t"]
    table = lambda name, values: name + "\n" + "".join(f'"{v}"\n' for v in values)
    files = [("products", "a.csv", table("product_id", numbers)), ("products", "b.csv", table("unit_price", prices)),
             ("customers", "c.txt", table("created_at", times)), ("customers", "d.csv", table("is_active", flags)),
             ("transactions", "e.json", '{"total_amount": 12345678901.5, "is_return": true}\n{"total_amount": "7", "customer_id": "  "}\n')]
    rows = spark.createDataFrame([(i, f[1], f[1], f[0], f[2]) for i, f in enumerate(files)], FILES)
    found = checks.Q.check_value_casts(checks.parse_records(rows).where("ok"), checks.LANDED_TYPES).collect()
    assert {(r["entity"], r["column"]): (r["checked"], r["not_castable"], r["overflow"]) for r in found} == plain_casts(files)


def test_configured_paths_are_read_each_in_their_own_format(spark, tmp_path):
    # Made-up files for the test; one column is in some files only, and two records are malformed.
    mixed, other = tmp_path / "mixed files", tmp_path / "other"
    for name, text in {"a.csv": "id,x\n1,2\n3\n", "b.TXT": "x,id\n5,4\n", "c.json": '{"id": 6, "y": "z"}\n[]\n', "plain": "id\n9\n",
                       "_marker.csv": "id\n9\n", "d[1].dat": "", }.items():
        mixed.mkdir(exist_ok=True)
        (mixed / name).write_text(text)
    spark.range(2).coalesce(1).write.parquet(str(other))
    (mixed / "e.parquet").write_bytes(next(other.glob("part-*.parquet")).read_bytes())
    paths = [str(mixed), str(tmp_path / "none"), str(mixed / "a.csv"), str(other)]
    specs = [FileSpec(paths[0]), FileSpec(paths[1]), FileSpec(paths[2]), FileSpec(paths[3], glob="*.csv")]
    report = [tuple(r) for r in ingest_paths(spark, specs, str(tmp_path / "out")).collect()]
    assert report == [(paths[0], 5, 5, 2, "completed_with_errors"), (paths[1], 0, 0, 0, "missing"),
                      (paths[2], 1, 1, 1, "completed_with_errors"), (paths[3], 0, 0, 0, "warning")]
    table = spark.read.parquet(str(tmp_path / "out" / "0"))
    assert {(r.id, r.x, r.y, r.source_file.split("/")[-1]) for r in table.collect()} == {
        ("1", "2", None, "a.csv"), ("4", "5", None, "b.TXT"), ("6", None, "z", "c.json"), ("0", None, None, "e.parquet"),
        ("1", None, None, "e.parquet")}
    assert spark.read.parquet(str(tmp_path / "out" / "_quarantine")).count() == 3


def test_report_of_a_mixed_directory_reads_each_format(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.json").write_text('{"id": "1"}\nnot json\n')
    (tmp_path / "in" / "b.csv").write_text("id\n2\n3\n")
    spark.createDataFrame([("4",)], "id string").coalesce(1).write.parquet(str(tmp_path / "p"))
    (tmp_path / "in" / "c.parquet").write_bytes(next((tmp_path / "p").glob("part-*.parquet")).read_bytes())
    report = ingest_report(spark, FileSpec(str(tmp_path / "in")), "id string", str(tmp_path / "out"))
    assert {(r.source_file.split("/")[-1], r.rows, r.errors) for r in report.collect()} == {
        ("a.json", 1, 1), ("b.csv", 2, 0), ("c.parquet", 1, 0)}


def test_newest_files_load_into_tables_and_collections(spark, tmp_path):
    # Made-up landed files for the test: an older one, two of one name, an empty newest one and records without keys.
    rows = [
        (1, "p1", "retail_customers_20240101_000000.csv", "customers", "customer_key,email\nold,x\n"),
        (2, "p2", "retail_customers_20240201_000000.csv", "customers", "customer_key,email\nlower id,x\n"),
        (3, "p3", "retail_customers_20240201_000000.csv", "customers",
         "customer_key,created_at,zip\nc1,2024-01-01 10:00:00,007\nc1,2024-01-01 10:00:00,007\n,x,y\nshort\n"),
        (4, "p4", "retail_customers_20240301_000000.csv", "customers", " \n"),
        (5, "p5", "retail_products_20240101_000000.json", "products",
         '{"product_key": "p", "product_name": "lamp", "unit_price": 5.5}\n{"product_key": "q", "product_name": ""}\n{"product_name": "n"}\n'),
        (6, "p6", "retail_locations_20240101_000000.csv", "locations", "location_id\n1\n"),
    ]
    files, store = spark.createDataFrame(rows, FILES), str(tmp_path / "store")
    reports = [[tuple(r) for r in newest.load_newest(files, store).collect()] for _ in range(2)]
    customers, products = (rows[2][2], 4, 2, 2, "loaded"), (rows[4][2], 3, 1, 2, "loaded")
    assert reports[0] == reports[1] == [
        ("stg_customer", "customers", *customers), ("collection_customers", "customers", *customers),
        ("stg_product", "products", *products), ("collection_products", "products", *products),
        ("stg_transaction", "transactions", None, 0, 0, 0, "skipped"),
        ("stg_transaction_item", "transaction_items", None, 0, 0, 0, "skipped")]
    staged = spark.read.parquet(f"{store}/stg_customer").collect()
    assert [(r.customer_key, r.create_date, r.processed_at, r.source) for r in staged] == [
        ("c1", datetime(2024, 1, 1, 10), newest.RUN_TS, "landed_files")] * 2
    document = spark.read.parquet(f"{store}/collection_products").first()
    assert document.created_at == document.imported_at == newest.RUN_TS and document.unit_price == Decimal("5.50")
    assert {r.zip for r in spark.read.parquet(f"{store}/collection_customers").collect()} == {"007"}
    bad = spark.read.parquet(f"{store}/_quarantine/stg_product")
    assert {(r.reason, r.file_path) for r in bad.collect()} == {("product_name is missing", "p5"), ("product_key is missing", "p5")}
