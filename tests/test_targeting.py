"""Customers' chances to order next quarter: habits, learning from the past only, and the quality figures."""

from __future__ import annotations

import csv
import datetime as dt
import pathlib
import random

import pytest

from builders import ORDER_DDL
from tillroll.operators import targeting

Q3, Q4 = (targeting.quarter_number(dt.date(2022, m, 1)) for m in (7, 10))


def line(customer, order, day):
    return (order, customer, day, "P", None, 1, 1.0, 0.0, 1.0, 1, 1, 1, "PM01")


def shoppers(seed=3, customers=300):
    """Made-up customers, each with a chance of its own to order in any quarter."""
    rng = random.Random(seed)
    lines = []
    for c in range(customers):
        eager = rng.random()
        for k in range(8):
            if rng.random() < eager:
                lines.append(line(f"C{c}", f"O{c}-{k}", f"{2021 + k // 4}-{k % 4 * 3 + 2:02d}-10"))
    return lines


def test_habits_count_only_what_came_before_the_quarter(spark):
    lines = [line("A", "O1", "2022-02-01"), line("A", "O1", "2022-02-01"), line("A", "O2", "2022-09-30"),
             line("A", "O2", "2022-10-01"), line("A", None, "2022-08-01"), line("B", "O3", "2022-10-05"),
             line("C", None, "2021-12-31 10:00:00"), line("C", "O4", "2022-13-01"), line(None, "O5", "2022-01-01")]
    quarters = targeting.customer_quarters(spark.createDataFrame(lines, ORDER_DDL))
    got = {(r.customer_id, r.target): (r.orders, r.recent_orders, r.since_first, r.since_last, r.ordered)
           for r in targeting.habits(quarters, [Q3, Q4]).collect()}
    assert got == {("A", Q3): (1, 0, 2, 2, True), ("A", Q4): (2, 1, 3, 1, True),
                   ("C", Q3): (0, 0, 3, 3, False), ("C", Q4): (0, 0, 4, 4, False)}


def test_later_lines_do_not_change_a_chance(spark):
    lines = shoppers(customers=60)
    early = [x for x in lines if x[2] < "2022-10-01"]

    def chances(rows):
        quarters = targeting.customer_quarters(spark.createDataFrame(rows, ORDER_DDL).coalesce(1))
        return {r.customer_id: r.probability for r in targeting.order_chances(quarters, Q4).collect()}

    assert chances(lines) == pytest.approx(chances(early))


def test_ranking_quality_equals_a_count_over_all_pairs(spark):
    rng = random.Random(5)
    rows = [(rng.randint(0, 9) / 10, rng.random() < 0.4) for _ in range(80)]
    pairs = [(a > b) + (a == b) / 2 for a, hit in rows if hit for b, other in rows if not other]
    df = spark.createDataFrame(rows, "probability double, ordered boolean")
    assert targeting.ranking_quality(df, "probability").first().auc == pytest.approx(sum(pairs) / len(pairs))
    assert targeting.ranking_quality(df.where("ordered"), "probability").first().auc is None
