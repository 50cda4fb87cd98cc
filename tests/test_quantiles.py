"""Exact quantiles and moments against numpy, for repeated, different, few and no values, in one or many partitions."""

import numpy as np
import pytest

from shopstar.functions.quantiles import count_columns, count_values, quantiles, summaries

SHARES = (0.0, 0.1, 0.25, 0.5, 0.75, 0.999, 1.0)


@pytest.mark.parametrize("partitions", [1, 7])
def test_columns_match_numpy(spark, partitions):
    draw = np.random.default_rng(partitions)
    columns = {"same": np.full(3000, 2.5), "few": draw.integers(0, 3, 3000) * 1.0, "different": draw.normal(1e6, 3, 3000),
               "hot": np.where(draw.random(3000) < 0.4, 7.0, draw.random(3000) * 20)}
    rows = spark.createDataFrame(list(zip(*[c.tolist() for c in columns.values()])), list(columns))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = {r["group"]: r for r in summaries(count_columns(rows, list(columns)), SHARES).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    for name, values in columns.items():
        row = found[name]
        assert np.allclose(row["quantiles"], np.quantile(values, SHARES), rtol=1e-12)
        assert np.allclose([row["count"], row["mean"], row["std"], row["min"], row["max"]],
                           [3000, values.mean(), values.std(ddof=1), values.min(), values.max()])


def test_groups_with_one_and_with_no_value(spark):
    rows = spark.createDataFrame([("a", 4.0), ("b", None), (None, 1.0), (None, 2.0)], "kind string, x double")
    found = {r["group"]: (r["count"], r["std"], r["quantiles"]) for r in summaries(count_values(rows, "kind", "x")).collect()}
    assert found["a"] == (1, None, [4.0, 4.0, 4.0]) and "b" not in found
    assert quantiles(rows.where("kind = 'b'"), "x", [0.5]) is None
