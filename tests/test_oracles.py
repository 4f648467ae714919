"""Every query that has a DuckDB statement beside it returns the same rows.

A query ``name`` in a plan module is checked against the module constant
``NAME_SQL``, on the regular tables and on the small table copy with
nulls, repeated rows and repeated keys. Queries whose statement ends in
ORDER BY are compared in order.
"""

from __future__ import annotations

import importlib
import re

import pytest

from oracle import diff, duck_rows, folder, same_rows

PLAN_MODULES = ["daytype", "decline", "forecast", "scalars", "ingest", "cohorts", "reports",
                "exports", "buying", "jobs"]


def _pairs():
    out = []
    for mod_name in PLAN_MODULES:
        try:
            mod = importlib.import_module(f"tillroll.plans.{mod_name}")
        except ModuleNotFoundError:
            continue
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = getattr(mod, attr[:-4].lower(), None)
                if callable(fn):
                    out.append((f"{mod_name}.{fn.__name__}", fn, getattr(mod, attr)))
    return out


PAIRS = _pairs()


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,fn,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_query_matches_sql(spark, data, name, fn, sql):
    path = folder(data)
    df = fn(spark, path)
    got = [tuple(r) for r in df.collect()]
    cols, want = duck_rows(path, sql)
    assert df.columns == cols
    ordered = re.search(r"ORDER BY[^)]*$", sql.strip(), re.S) is not None
    assert same_rows(got, want, ordered=ordered), diff(got, want)
