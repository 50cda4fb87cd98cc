"""Every query that has reference SQL beside its code agrees with DuckDB on the sf0.01 and the odd tables.

A constant ``NAME_SQL`` in a plans module is the reference for the function ``name`` of the same module.
"""

import importlib

import pytest

from oracle import assert_same, duck

MODULES = ["shopstar.plans." + m for m in ("customers", "products", "sales", "profiling", "checks", "documents",
                                           "ledger", "inventory", "staging", "browsing", "baskets", "identities", "attribution",
                                           "pricing", "cohorts", "recovery", "reconcile", "refresh")]
MODULES.append("shopstar.streaming.summaries")


def _cases():
    out = []
    for name in MODULES:
        try:
            mod = importlib.import_module(name)
        except ModuleNotFoundError:
            continue
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and not attr.startswith("_") and hasattr(mod, attr[:-4].lower()):
                out.append(pytest.param(getattr(mod, attr[:-4].lower()), getattr(mod, attr),
                                        id=f"{name.split('.')[-1]}.{attr[:-4].lower()}"))
    return out


@pytest.mark.parametrize("fn,sql", _cases())
@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, fn, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(fn(spark, data_dir), duck(sql, data_dir), rel=1e-7)
