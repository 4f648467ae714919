"""Intake, demand plan, revenue bridge and campaign lift, worked out by hand on small tables."""

from __future__ import annotations

import collections
import datetime as dt
from decimal import Decimal

import pytest

from builders import ORDER_DDL, order_row, product_row
from tillroll.functions.dates import Period
from tillroll.operators import dashboard, planning, revenue

PRODUCT_DDL = "product_id string, sku_name string, original_price string, discounted_price string, category string"


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture
def messy():
    """Order lines with every fault, made up for the tests."""
    good = order_row("P1", "2021-10-02", 2, 10.0)
    return [good, good, good, order_row("P1", "2021-10-02", 2, 10.5), order_row("PX", "2021-10-02", 1, 5.0),
            order_row(None, "2021-10-02", 1, 5.0), order_row("P1", "2021-1-5", None, 3.0), order_row("P1", "2021-1-5", None, 3.0),
            order_row("P1", None, 1, None), order_row("P1", "2022-01-01", None, 1.0), order_row("PX", "2022-01-01", 1, None)]


def month_rows(sku, year, units):
    return [order_row(sku, f"{year}-{m:02d}-03", n, 1.0) for m, n in enumerate(units, 1) if n]


def test_the_better_predictor_makes_the_plan(spark):
    steady = list(range(1, 25))  # grows by one each month, so the trend is exact
    seasonal = [0, 0, 9, 0, 12, 0] * 2
    lines = (month_rows("trend", 2021, steady[:12]) + month_rows("trend", 2022, steady[12:])
             + month_rows("season", 2021, seasonal) + month_rows("season", 2022, seasonal)
             + month_rows("flat", 2021, [5] * 12) + month_rows("flat", 2022, [5] * 12)  # both predictors are exact
             + [order_row("idle", "2022-02-01", None, 1.0), order_row("early", "2020-02-01", 4, 1.0), order_row(None, "2022-02-01", 4, 1.0)])
    got = {r[0]: r[1:] for r in rows(planning.demand_plan(spark.createDataFrame(lines, ORDER_DDL)))}
    assert set(got) == {"trend", "season", "flat", "idle"}
    assert got["trend"] == (12.0, 0.0, "trend", 28.0 + 29.0 + 30.0)
    assert got["season"][0] == 0 and got["season"][2:] == ("last_year", 12.0)
    assert got["flat"] == (0.0, 0.0, "last_year", 15.0) and got["idle"] == (0.0, 0.0, "last_year", 0.0)


def test_lift_without_divisor_is_null(spark):
    # 2021-09-04 and 2021-10-02 are Saturdays, 2021-09-06 and 2021-10-04 Mondays.
    lines = [order_row("a", "2021-09-04", 1, 10.0), order_row("a", "2021-09-06", 1, 20.0), order_row("a", "2021-10-02", 1, 30.0),
             order_row("a", "2021-10-04", 1, 20.0), order_row("zero", "2021-09-04", 1, 5.0), order_row("zero", "2021-09-06", 1, 0.0),
             order_row("zero", "2021-10-02", 1, 5.0), order_row("zero", "2021-10-04", 1, None), order_row("x", "2021-10-04", 1, 4.0),
             order_row("none", "2021-10-04", 1, None)]
    products = spark.createDataFrame([product_row("a", "A"), product_row("a", "A"), product_row("zero", "Z", category="Toys"),
                                      product_row("none", "N", category="Never")], PRODUCT_DDL)
    got = {r[0]: r[1:4] for r in rows(revenue.campaign_lift(
        spark.createDataFrame(lines, ORDER_DDL), products, Period.months(2021, range(1, 10)), Period.months(2021, [10, 11, 12])))}
    assert got["Home"] == (0.5, 1.5, 3.0) and got["Toys"] == (None, None, None) and got[None] == (None, None, None)
    assert got["All"] == (pytest.approx(15 / 20), pytest.approx(35 / 24), pytest.approx(35 / 24 / 0.75)) and len(got) == 4


def test_dashboard_totals_shuffle_no_line_once_per_level(spark):
    lines = [(f"O{i % 40}", f"C{i % 9}" if i % 11 else None, f"202{i % 2}-0{1 + i % 7}-03", f"P{i % 6}", i, float(i), None if i % 5 == 0 else f"PM{i % 3}")
             for i in range(300)]
    orders = spark.createDataFrame(lines, "order_id string, customer_id string, order_date string, sku_id string, "
                                          "qty_ordered bigint, before_discount double, payment_id string")
    kinds = {"P0": "Home", "P1": "Home", "P2": "", "P3": None, "P4": "Office"}
    products = spark.createDataFrame(list(kinds.items()), "product_id string, category string")
    result = dashboard.dashboard_totals(orders, products)
    want = collections.defaultdict(lambda: [set(), set(), 0, 0.0])
    for order, buyer, day, sku, units, revenue, payment in lines:
        for period in (day[:7], day[:4], "all"):
            for category in ((False, kinds.get(sku)), (True, None)):
                for method in ((False, payment), (True, None)):
                    level = want[(period, *category, *method)]
                    level[0].add(order)
                    level[1].update({buyer} - {None})
                    level[2] += units
                    level[3] += revenue
    assert {tuple(r[:5]): tuple(r[5:]) for r in result.collect()} == {
        k: (len(o), len(b), u, r) for k, (o, b, u, r) in want.items()}
    # Counting distinct values in Spark's own way multiplies the rows of every level before they are shuffled.
    assert "Expand" not in result._jdf.queryExecution().executedPlan().toString()


def test_dashboard_totals_join_lines_once_and_bring_each_order_together_once(spark):
    orders = spark.createDataFrame(
        [("O1", "C1", "2021-10-02", "P1", 2, 10.0, "PM01"), ("O1", "C1", "2021-10-02", "P1", 2, 10.0, "PM01"),
         (None, "C1", "2021-11-02", "P1", 1, 5.0, ""), ("", None, "2021-10-02", None, None, None, None),
         ("O2", "C2", None, "P1", 7, 7.0, "PM01")],
        "order_id string, customer_id string, order_date string, sku_id string, "
        "qty_ordered bigint, before_discount double, payment_id string")
    products = spark.createDataFrame([("P1", "Home"), ("P1", "Home"), (None, "Lost")], "product_id string, category string")
    kept = []

    def keep(lines):
        kept.extend(lines.collect())
        return spark.createDataFrame(kept, lines.schema)

    result = dashboard.dashboard_totals(orders, products, keep)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert len(kept) == 7 and "Join" not in plan
    assert plan.count("Exchange hashpartitioning(order_id") == plan.count("Exchange hashpartitioning(customer_id") == 1
    got = {tuple(r[:5]): tuple(r[5:]) for r in result.collect()}
    assert got == {tuple(r[:5]): tuple(r[5:]) for r in dashboard.dashboard_totals(orders, products).collect()}
    # Every line of P1 counts once for each of its two product rows; null ids count as no order or buyer.
    assert got["all", True, None, True, None] == (2, 1, 10, 50.0)
    assert got["2021-11", False, "Home", False, ""] == (0, 1, 2, 10.0)
    assert got["2021-10", False, None, False, None] == (1, 0, None, None)
