"""Streams: results equal the batch answer, and a stop and restart neither loses nor double-counts rows."""

import os

import pandas as pd
import pytest

from oracle import assert_same, duck
from shopstar.streaming import summaries

CASES = [
    ("browsing_history", summaries.browsing_sessions_stream, summaries.BROWSING_SESSIONS_STREAM_SQL),
    ("transactions", summaries.hourly_sales_stream, summaries.HOURLY_SALES_STREAM_SQL),
    ("carts", summaries.cart_outcomes_stream, summaries.CART_OUTCOMES_STREAM_SQL),
]


@pytest.mark.parametrize("table,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_restart_neither_loses_nor_double_counts(spark, sf_mid, tmp_path, table, fn, sql):
    rows = pd.read_parquet(os.path.join(sf_mid, f"{table}.parquet"))
    half = len(rows) // 2
    feed = tmp_path / "feed"
    feed.mkdir()
    out = str(tmp_path / "out")
    rows.iloc[:half].to_parquet(feed / "part-1.parquet")
    first = fn(spark, str(feed), out_dir=out, glob="*.parquet")
    assert first.count() > 0
    # The second file repeats a slice of the first half, as late copies do, then brings the rest.
    pd.concat([rows.iloc[half - 50:half], rows.iloc[half:]]).to_parquet(feed / "part-2.parquet")
    second = fn(spark, str(feed), out_dir=out, glob="*.parquet")
    assert_same(second, duck(sql, sf_mid))
    third = fn(spark, str(feed), out_dir=out, glob="*.parquet")
    assert_same(third, duck(sql, sf_mid))


@pytest.mark.parametrize("table,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_a_table_may_be_a_folder_of_part_files(spark, sf_small, tmp_path, table, fn, sql):
    rows = spark.read.parquet(os.path.join(sf_small, f"{table}.parquet"))
    rows.repartition(3).write.parquet(str(tmp_path / f"{table}.parquet"))
    assert_same(fn(spark, str(tmp_path)), duck(sql, sf_small))


def test_a_backlog_is_worked_off_in_parts(spark, tmp_path):
    from shopstar.streaming import sink, summaries
    spark.range(90).repartition(3).write.parquet(str(tmp_path / "in"))
    rows = summaries.table_stream(spark, str(tmp_path / "in"), "id long", "*.parquet", batch_bytes=1)
    counts = rows.selectExpr("id % 2 AS kind").groupBy("kind").count()
    sink.run_until_caught_up(counts, str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    assert spark.read.parquet(str(tmp_path / "out")).select(sink.BATCH_COLUMN).distinct().count() == 3
    table = sink.current_table(spark, str(tmp_path / "out"), ["kind"], "kind long, count long")
    assert {tuple(r) for r in table.collect()} == {(0, 45), (1, 45)}
