"""Landed files, snapshots and their round trips."""

import csv
import io
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F
from shopstar.sources import snapshots


def _python_counts(content):
    """Brute force with the csv module: records split by the reader itself, blank rows skipped."""
    rows = [r for r in csv.reader(io.StringIO(content)) if any(x.strip() for x in r)]
    if not rows:
        return 0, 0
    header, body = rows[0], rows[1:]
    ok = sum(1 for r in body if len(r) == len(header))
    return ok, len(body) - ok


def _files(spark, rows):
    return spark.createDataFrame(pd.DataFrame(rows, columns=["file_path", "file_name", "entity", "content"]))


def test_read_latest_skips_incomplete_snapshot(spark, tmp_path):
    df = spark.range(3).select(F.col("id").alias("customer_id"))
    old = tmp_path / "retail_customers_20240101_000000.parquet"
    new = tmp_path / "retail_customers_20250101_000000.parquet"
    snapshots.write_table(df, str(old))
    snapshots.write_table(df.limit(1), str(new))
    os.remove(new / "_SUCCESS")
    assert snapshots.read_latest(spark, str(tmp_path), "customers").count() == 3
