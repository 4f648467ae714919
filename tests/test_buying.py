"""Products bought together and customer scores, on small tables and against brute force."""

from __future__ import annotations

import collections
import datetime as dt
import itertools
import random

import pytest

from builders import ORDER_DDL, order_row
from tillroll.operators import baskets, customers, prices


def line(order, customer, sku, day="2022-01-05", spent=1.0):
    return (order, customer, day, sku, None, 1, spent, 0.0, spent, 1, 1, 1, "PM01")


@pytest.mark.parametrize("large", [baskets.LARGE_ORDER, 4])
def test_pairs_equal_a_count_over_all_orders(spark, large):
    rng = random.Random(1)
    lines = [(f"O{k}", f"P{rng.randint(1, 12)}") for k in range(60) for _ in range(rng.randint(1, 9))]
    lines += lines[:20] + [(None, "P1"), ("O1", None), ("O99", "P1")]
    held = collections.defaultdict(set)
    for order, sku in lines:
        if order and sku:
            held[order].add(sku)
    alone = collections.Counter(sku for skus in held.values() for sku in skus)
    together = collections.Counter(p for skus in held.values() for p in itertools.combinations(sorted(skus), 2))
    want = {p: (n, alone[p[0]], alone[p[1]], pytest.approx(n * len(held) / (alone[p[0]] * alone[p[1]]))) for p, n in together.items()}
    df = spark.createDataFrame([order_row(sku, "no date", None, None, order) for order, sku in lines], ORDER_DDL)
    assert {(r[0], r[1]): tuple(r[2:]) for r in baskets.bought_together(df, large).collect()} == want


def test_an_order_with_thousands_of_products_is_dealt_to_many_tasks(spark):
    orders = spark.range(3000).selectExpr("'O1' AS order_id", "concat('P', id) AS sku_id").unionByName(
        spark.createDataFrame([("O2", "P1"), ("O2", "P2")], "order_id string, sku_id string"))
    pairs = baskets.bought_together(orders)
    assert pairs.count() == 3000 * 2999 // 2
    assert [tuple(r)[2:] for r in pairs.where("product_a = 'P1' and product_b = 'P2'").collect()] == [(2, 2, 2, 1.0)]


def test_lines_are_brought_together_by_order_once(spark):
    lines = [("O1", "P1"), ("O1", "P1"), ("O1", ""), ("", "P1"), ("", ""), (None, "P1"), (None, "P2"), ("O1", None), ("O2", "P2")]
    pairs = baskets.bought_together(spark.createDataFrame(lines, "order_id string, sku_id string"))
    assert [tuple(r) for r in pairs.collect()] == [("", "P1", 2, 2, 2, 1.5)]
    final = pairs._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    # Once for the products of each order, and once for the number of orders.
    assert final.count("Exchange hashpartitioning(order_id") - final.count("ReusedExchange") <= 2, final
    assert "Window" not in final


def test_scores_of_ties_and_of_a_single_customer(spark):
    rows = [line("O1", "A", "P", "2022-01-05", 10.0), line("O2", "A", "P", "2022-03-01", None),
            line("O3", "B", "P", "2022-03-01 10:00:00", 10.0), line("O3", "B", "P", "2022-01-01", 0.5),
            line(None, "C", "P", "2021-12-31", None), line("O5", "D", "P", "2022-13-01"), line("O6", None, "P"),
            line("O7", "E", "P", "2022-03-01", 10.5), line("O8", "F", "P", "2021-12-31", -3.0)]
    got = {r[0]: tuple(r[1:]) for r in customers.value_scores(spark.createDataFrame(rows, ORDER_DDL)).collect()}
    late, early = dt.date(2022, 3, 1), dt.date(2021, 12, 31)
    assert got == {"A": (late, 2, 10.0, 3, 5, 3), "B": (late, 1, 10.5, 3, 2, 4), "C": (early, 0, 0.0, 1, 1, 2),
                   "E": (late, 1, 10.5, 3, 2, 4), "F": (early, 1, -3.0, 1, 2, 1)}
    one = customers.value_scores(spark.createDataFrame(rows[:1], ORDER_DDL)).collect()
    assert [tuple(r)[4:] for r in one] == [(1, 1, 1)]
    assert customers.value_scores(spark.createDataFrame([], ORDER_DDL)).count() == 0


@pytest.mark.parametrize("ranges", [2, 7, 256])
def test_ranks_do_not_depend_on_the_ranges(spark, ranges):
    rng = random.Random(ranges)
    values = [rng.choice([1.0, 2.0, 2.5, rng.random() * 9]) for _ in range(400)]
    df = spark.createDataFrame([(v,) for v in values], "v double").selectExpr("cast(v AS decimal(18,4)) AS v")
    got = {r[0]: r[1] for r in customers.customers_below(df, "v", ranges).collect()}
    held = [r[0] for r in df.collect()]
    assert got == {v: sum(w < v for w in held) for v in held}


def test_price_periods_follow_the_most_frequent_price_of_each_day(spark):
    def sold(sku, day, price, units):
        row = list(order_row(sku, day, units, 1.0))
        row[4] = price
        return tuple(row)

    lines = [sold("A", "2022-01-01", 2.0, 1), sold("A", "2022-01-05", 2.00001, 2),  # equal to four places
             sold("A", "2022-01-06", 3.0, 1), sold("A", "2022-01-06", 3.0, 1), sold("A", "2022-01-06", 1.0, 5),
             sold("A", "2022-01-07", 2.0, None), sold("A", "2022-01-07", 9.0, None),  # a tie goes to the lower price
             sold("B", "2022-01-01", 0.0, 1), sold("B", "2022-01-02", 4.0, 1),
             sold("B", "2022-01-03", None, 1), sold(None, "2022-01-03", 1.0, 1), sold("B", "2022-1-3", 1.0, 1)]
    got = sorted(tuple(r) for r in prices.price_history(spark.createDataFrame(lines, ORDER_DDL)).collect())
    day = [None, *(dt.date(2022, 1, n) for n in range(1, 8))]
    assert got == [("A", day[1], day[5], 2, 2.0, 3, None), ("A", day[6], day[6], 1, 3.0, 7, 0.5),
                   ("A", day[7], day[7], 1, 2.0, 0, pytest.approx(-1 / 3)), ("B", day[1], day[1], 1, 0.0, 1, None),
                   ("B", day[2], day[2], 1, 4.0, 1, None)]
