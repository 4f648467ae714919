"""Dump text and CSV folders with awkward values."""

from __future__ import annotations

import os
import random
import struct
import uuid
from decimal import Decimal

import pytest

from tillroll.schemas import ORDER_COLUMNS
from tillroll.sources import dumps
from tillroll.sources.conform import conform_products


def lines_df(spark, lines):
    return spark.createDataFrame([(x,) for x in lines], "line string")


def test_order_dump_keeps_every_data_row(spark):
    # Dump text made up for the test, with a repeated line and a bad date.
    row = ("INSERT IGNORE INTO order_detail VALUES ('OD1', 'CU1', '2021-10-05', 'PR1', 12.5, "
           "-4, -50.0, 0.0, -50.0, 1, 1, 0, NULL);")
    text = ["-- order export", "DROP TABLE IF EXISTS order_detail;", "", row, row,
            "INSERT INTO order_detail VALUES ('OD2', 'CU''s', '2021-10-xx', 'PR2', NULL, 2, "
            "3.0, 0.5, 2.5, 1, 0, 0, 'PM01');"]
    got = [tuple(r) for r in dumps.order_rows(lines_df(spark, text)).collect()]
    assert len(got) == 3
    first = dict(zip(ORDER_COLUMNS, got[0]))
    assert first["qty_ordered"] == -4 and first["price"] == Decimal("12.5000")
    assert first["payment_id"] is None and str(first["order_date"]) == "2021-10-05"
    third = dict(zip(ORDER_COLUMNS, got[2]))
    assert third["customer_id"] == "CU's" and third["order_date"] is None


def test_product_dump_values_and_tokens(spark):
    text = ["CREATE TABLE sku_detail (", "product_id TEXT,", ");", "",
            "INSERT INTO sku_detail VALUES ('P1', 'a, (b ', '1728', '622.95', 'Home');",
            "INSERT IGNORE INTO sku_detail VALUES ('P2', 'it''s (Pack of', 'nan', 'nan', 'None');",
            "INSERT INTO sku_detail VALUES ('P3', NULL, '-4.5', '0.0', NULL);"]
    got = [tuple(r) for r in dumps.product_rows(lines_df(spark, text)).collect()]
    assert got == [
        ("P1", "a, (b ", Decimal("1728.0000"), Decimal("622.9500"), "Home"),
        ("P2", "it's (Pack of", None, None, None),
        ("P3", None, Decimal("-4.5000"), Decimal("0.0000"), None),
    ]


def test_customer_dump_header_and_tuples(spark):
    text = ["CREATE TABLE customer_detail (", "    customer_id TEXT,", "    created_at DATETIME",
            ");", "", "INSERT INTO customer_detail (customer_id, created_at) VALUES",
            "('C1','2021-07-10 00:00:00'),", "('C2',NULL),", "('C1','2021-07-10 00:00:00');"]
    got = [tuple(r) for r in dumps.customer_rows(lines_df(spark, text)).collect()]
    assert [g[0] for g in got] == ["C1", "C2", "C1"]
    assert str(got[0][1]) == "2021-07-10 00:00:00" and got[1][1] is None


# Deliberately broken dump lines, made up for the test.
@pytest.mark.parametrize("bad", [
    "INSERT INTO sku_detail VALUES ('P1', 'x', '1', '2');",
    "INSERT INTO sku_detail VALUES ('P1', 'x', '1', '2', 'c', 'extra');",
    "INSERT INTO sku_detail VALUES ('P1' 'x', '1', '2', 'c');",
])
def test_wrong_value_count_fails_the_load(spark, bad):
    with pytest.raises(Exception, match="exactly 5 values"):
        dumps.product_rows(lines_df(spark, [bad])).select("product_id").collect()


def test_missing_tokens_become_null_but_rows_stay(spark):
    raw = spark.createDataFrame(
        [("P1", "Lamp (Pack of", "nan", "nan", "None"), ("P2", " Mug", "", "1728.00", "Home"),
         ("P3", "x", "abc", "1e3", None)],
        "product_id string, sku_name string, original_price string, "
        "discounted_price string, category string")
    got = [tuple(r) for r in conform_products(raw).collect()]
    assert got == [("P1", "Lamp (Pack of", None, None, None),
                   ("P2", " Mug", None, Decimal("1728.0000"), "Home"),
                   ("P3", "x", None, Decimal("1000.0000"), None)]


def _write_text(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as fh:
        fh.write(text)
