"""Shared pieces of the DuckDB statements that state what queries return.

Each plan module keeps, beside its query, a DuckDB statement over views
named like the input tables (``order_detail``, ``sku_detail``, ...). The
tests run both and compare. These fragments spell out, in DuckDB's
dialect, the definitions the statements share.
"""

from __future__ import annotations


def day_of(text: str = "order_date") -> str:
    """The lenient day parse: first ten characters in exact YYYY-MM-DD form."""
    head = f"substr({text}, 1, 10)"
    return (f"(CASE WHEN regexp_full_match({head}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"AND substr({text}, 1, 4) <> '0000' "
            f"THEN CAST(try_strptime({head}, '%Y-%m-%d') AS DATE) END)")


def day_type_of(day: str) -> str:
    return f"(CASE WHEN dayofweek({day}) IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END)"


def money(col: str) -> str:
    return f"CAST({col} AS DECIMAL(18,4))"


def mean2(decimal_sum: str, count: str) -> str:
    """Exact mean of DECIMAL(…,4) values rounded half away from zero to 2 places.

    DuckDB divides decimals as doubles, which can turn an exact half cent
    into a hair below it; integer arithmetic on ten-thousandths avoids that.
    """
    k = f"CAST(({decimal_sum}) * 10000 AS HUGEINT)"
    n = f"CAST(({count}) AS HUGEINT)"
    cents = (f"(CASE WHEN {k} >= 0 THEN (2 * {k} + 100 * {n}) // (200 * {n}) "
             f"ELSE -((-2 * {k} + 100 * {n}) // (200 * {n})) END)")
    return f"(CASE WHEN {n} > 0 THEN CAST({cents} AS DECIMAL(38,2)) / 100 END)"


def in_range(day: str, start: str, end: str) -> str:
    return f"({day} >= DATE '{start}' AND {day} < DATE '{end}')"
