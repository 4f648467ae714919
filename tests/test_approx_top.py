"""Approximate best sellers against the exact ranking, within the stated bounds."""

from __future__ import annotations

import pandas as pd
import pytest

from builders import order_row, product_row
from tillroll.operators.heavy_hitters import approx_top
from tillroll.plans import decline


def check_bounds(approx_rows, exact_units, k, eps):
    """approx_rows: (year, rank, name, units); exact_units: {year: {name: units}}."""
    for year, truth in exact_units.items():
        got = [r for r in approx_rows if r[0] == year]
        total = sum(v or 0 for v in truth.values())
        ranked = sorted((v or 0 for v in truth.values()), reverse=True)
        u_k = ranked[k - 1] if len(ranked) >= k else 0
        assert len(got) == min(k, len(truth))
        assert [r[1] for r in got] == list(range(1, len(got) + 1))
        reported = {r[2]: r[3] for r in got}
        for name, units in reported.items():
            assert (truth[name] or 0) >= u_k - eps * total
            assert abs((units or 0) - (truth[name] or 0)) <= eps * total
        for name, units in truth.items():
            if (units or 0) > u_k + eps * total:
                assert name in reported


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_matches_exact_within_bounds(spark, data_root, data):
    import os
    folder = os.path.join(data_root, data)
    approx = [tuple(r) for r in decline.top_products_approx(spark, folder).collect()]
    exact = {}
    for year in (2021, 2022):
        rows = decline.product_units_by_year(spark, folder, year).collect()
        exact[year] = {r[0]: r[1] for r in rows}
    check_bounds(approx, exact, 10, 0.001)


def test_tight_summary_keeps_its_bound_on_many_names(spark):
    # Many light names, a few heavy ones, spread over many tasks, and a
    # summary far smaller than the number of names.
    rows = [(2021, f"n{i % 400}", 1 + (i % 7)) for i in range(6000)]
    rows += [(2021, "heavy-a", 900), (2021, "heavy-b", 700), (2021, None, 650)] * 3
    df = spark.createDataFrame(rows, "year int, name string, qty bigint").repartition(9)
    eps = 0.02
    got = [tuple(r) for r in approx_top(df, "year", "name", "qty", 5, eps).collect()]
    truth = pd.DataFrame(rows, columns=["year", "name", "qty"]).groupby(
        "name", dropna=False)["qty"].sum().to_dict()
    truth = {(None if isinstance(k, float) else k): v for k, v in truth.items()}
    check_bounds(got, {2021: truth}, 5, eps)
    assert [r[2] for r in got[:3]] == ["heavy-a", "heavy-b", None]


def test_fewer_names_than_k_are_all_reported(spark, make_tables):
    f = make_tables([order_row("P1", "2021-05-01", 3, 1.0), order_row("PX", "2021-05-02", 2, 1.0),
                     order_row("P2", "2022-05-01", None, 1.0)],
                    [product_row("P1", "Mug"), product_row("P2", "Lamp")])
    got = [tuple(r) for r in decline.top_products_approx(spark, f).collect()]
    assert sorted(got, key=lambda r: (r[0], r[1])) == [
        (2021, 1, "Mug", 3), (2021, 2, None, 2), (2022, 1, "Lamp", None)]
