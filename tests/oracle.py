"""Run a DuckDB statement over the Parquet tables of a folder and compare results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["order_detail", "sku_detail", "customer_detail", "dump_lines"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def folder(name: str) -> str:
    return os.path.join(data_root(), name)


def duck_rows(folder_path: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder_path, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        return "NaN" if math.isnan(f) else f
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def norm_rows(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def _key(r):
    # Floats sort on a coarse rounding so that last-digit differences
    # between engines do not reorder rows.
    return tuple((v is None, str(type(v)),
                  round(v, 3) if isinstance(v, float) else (v if v is not None else 0))
                 for v in r)


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6)
    return x == y


def same_rows(a, b, ordered: bool = False) -> bool:
    na, nb = norm_rows(a), norm_rows(b)
    if not ordered:
        na, nb = sorted(na, key=_key), sorted(nb, key=_key)
    if len(na) != len(nb):
        return False
    return all(len(ra) == len(rb) and all(_close(x, y) for x, y in zip(ra, rb))
               for ra, rb in zip(na, nb))


def diff(a, b, limit: int = 10) -> str:
    na, nb = sorted(norm_rows(a), key=_key), sorted(norm_rows(b), key=_key)
    only_a = [r for r in na if r not in nb][:limit]
    only_b = [r for r in nb if r not in na][:limit]
    return f"{len(na)} vs {len(nb)} rows; only spark: {only_a}; only duckdb: {only_b}"
