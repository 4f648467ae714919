"""Exact round trips over generated text: CSV write/read and dump render/parse."""

from __future__ import annotations

import os
import uuid
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tillroll.schemas import PRODUCT_COLUMNS
from tillroll.sources import dumps

# Text drawn from an alphabet rich in CSV and SQL trouble: quotes, commas,
# brackets, spaces, tabs, semicolons and non-ASCII letters (no line breaks:
# one record per line is the contract of both formats here).
TRICKY = st.text(alphabet=st.sampled_from(list("ab Z,\"'();\t-_.0é€Ã©")), max_size=12)
MAYBE_TEXT = st.one_of(st.none(), TRICKY)
ROWS = st.lists(st.tuples(MAYBE_TEXT, st.one_of(st.none(), st.integers(-10**12, 10**12))),
                min_size=1, max_size=25)

SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _sql_text(value):
    return "NULL" if value is None else "'" + value.replace("'", "''") + "'"


PRICES = st.one_of(st.none(), st.decimals(min_value=-10**6, max_value=10**6, places=2,
                                          allow_nan=False, allow_infinity=False))


@SETTINGS
@given(rows=st.lists(st.tuples(TRICKY, MAYBE_TEXT, PRICES, MAYBE_TEXT), min_size=1, max_size=20))
def test_product_dump_round_trip(spark, rows):
    lines = ["CREATE TABLE sku_detail (", "product_id TEXT", ");", ""]
    want = []
    for i, (pid, name, price, category) in enumerate(rows):
        price_text = None if price is None else str(price)
        values = [pid, name, price_text, price_text, category]
        verb = "INSERT IGNORE INTO" if i % 2 else "INSERT INTO"
        lines.append(f"{verb} sku_detail VALUES ({', '.join(_sql_text(v) for v in values)});")
        # The export's missing-value texts read as null in any column.
        clean = [None if v in ("nan", "None") else v for v in values]
        money = None if clean[2] is None else Decimal(clean[2]).quantize(Decimal("0.0001"))
        want.append((clean[0], clean[1], money, money, clean[4]))
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [tuple(r) for r in dumps.product_rows(df).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert len(PRODUCT_COLUMNS) == 5
