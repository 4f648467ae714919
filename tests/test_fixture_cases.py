"""Small hand-built tables with known answers: ties, merged names, unknown products."""

from __future__ import annotations

import datetime as dt

import pytest

from builders import order_row, product_row
from tillroll.plans import daytype, decline, forecast

PRODUCTS = [
    product_row("P1", "Mug"), product_row("P2", "Mug"), product_row("P3", "Mug "),
    product_row("P4", "Lamp"), product_row("P5", "Desk"), product_row("P6", "Rug"),
]
ORDERS = [
    order_row("P1", "2021-10-01", 5, 100.0),
    order_row("P2", "2021-10-01", 1, 50.0),
    order_row("P1", "2021-10-02", 5, 300.0),
    order_row("P3", "2021-10-04", 4, 50.0),
    order_row("P4", "2021-11-01", 4, 400.0),
    order_row("PX", "2021-11-06", 7, 200.0),
    order_row("P5", "2021-12-01", 1, 400.0),
    order_row("P1", "2022-01-10", 2, 20.0),
    order_row("P5", "2022-02-10", 6, 60.0),
    order_row("P6", "2022-04-10", 7, 70.0),
]


@pytest.fixture
def folder(make_tables):
    return make_tables(ORDERS, PRODUCTS)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_daytype_tie_is_not_effective(spark, folder):
    assert sorted(rows(daytype.daytype_avg_overall(spark, folder))) == [
        ("Weekday", 250.0), ("Weekend", 250.0)]
    (verdict,) = rows(daytype.campaign_verdict(spark, folder))
    assert verdict == (250.0, 250.0, False, "No significant increase in weekend sales")


def test_weekend_gap_per_month(spark, folder):
    got = {r[0]: r[1:] for r in rows(daytype.weekend_gap(spark, folder))}
    assert got == {"December": (400.0, None, None), "November": (400.0, 200.0, -200.0),
                   "October": (100.0, 300.0, 200.0)}


def test_monthly_averages_sorted_by_name(spark, folder):
    got = rows(daytype.sort_by_month_name(spark, folder))
    assert [r[:2] for r in got] == [("December", "Weekday"), ("November", "Weekday"),
                                   ("November", "Weekend"), ("October", "Weekday"),
                                   ("October", "Weekend")]


def test_difference_groups_exact_names_and_unknown_products(spark, folder):
    got = rows(decline.sort_by_difference(spark, folder))
    assert got == [("Mug", 11, 2, -9), ("Lamp", 4, 0, -4), ("Mug ", 4, 0, -4),
                   (None, 0, 0, 0), ("Desk", 1, 6, 5), ("Rug", 0, 7, 7)]


def test_units_by_year_keep_the_null_name_total(spark, folder):
    got = dict(rows(decline.product_units_by_year(spark, folder)))
    assert got == {"Mug": 11, "Mug ": 4, "Lamp": 4, None: 7, "Desk": 1}


def test_align_and_coalesce(spark, folder):
    aligned = dict((r[0], r[1:]) for r in rows(decline.align_periods(spark, folder)))
    assert aligned[None] == (None, None)
    assert aligned["Rug"] == (None, 7)
    zeroed = dict((r[0], r[1:]) for r in rows(decline.coalesce_zero(spark, folder)))
    assert zeroed[None] == (0, 0) and zeroed["Rug"] == (0, 7)


def test_insight_sentence(spark, folder):
    (row,) = rows(decline.decline_insight(spark, folder))
    assert row[0] == ("The product with the highest decrease in sales is 'Mug', with sales "
                      "dropping from 11 in 2021 to 2 in 2022, resulting in a difference of -9.")


def test_trend_with_a_missing_month(spark, folder):
    (fit,) = rows(forecast.trend_fit(spark, folder))
    assert fit == pytest.approx((1.5, 1.5))
    assert rows(forecast.trend_mae(spark, folder)) == [(1.0,)]
    assert rows(forecast.trend_rmse(spark, folder)) == [(1.08,)]
    quarter = rows(forecast.forecast_quarter(spark, folder))
    assert [r[0] for r in quarter] == ["April", "May", "June"]
    assert [r[1] for r in quarter] == pytest.approx([7.5, 9.0, 10.5])
    extended = rows(forecast.forecast_extrapolated(spark, folder))
    assert [r[1] for r in extended] == pytest.approx([25.5, 27.0, 28.5])
    assert rows(forecast.trend_direction(spark, folder)) == [("Increasing",)]


def test_no_orders(spark, make_tables):
    empty = make_tables([], PRODUCTS)
    assert rows(decline.yoy_difference(spark, empty)) == []
    assert rows(decline.largest_decrease(spark, empty)) == []
    assert rows(decline.decline_insight(spark, empty)) == [
        ("No data found for the selected years.",)]
    assert rows(forecast.trend_fit(spark, empty)) == [(None, None)]
    assert rows(daytype.campaign_verdict(spark, empty)) == [(None, None, None, None)]


def test_weekday_only_gives_null_gap_and_verdict(spark, make_tables):
    f = make_tables([order_row("P1", "2021-10-04", 1, 10.0),
                     order_row("P1", "2021-10-05", 1, 30.0)], PRODUCTS)
    assert rows(daytype.weekend_gap(spark, f)) == [("October", 20.0, None, None)]
    assert rows(daytype.campaign_verdict(spark, f)) == [(20.0, None, None, None)]


def test_one_month_gives_null_model(spark, make_tables):
    f = make_tables([order_row("P1", "2022-03-01", 4, 1.0)], PRODUCTS)
    assert rows(forecast.trend_fit(spark, f)) == [(None, None)]
    assert rows(forecast.forecast_quarter(spark, f)) == [
        ("April", None), ("May", None), ("June", None)]
    assert rows(forecast.trend_direction(spark, f)) == [(None,)]
    assert rows(forecast.trend_mae(spark, f)) == [(None,)]


def test_three_equal_months_are_decreasing(spark, make_tables):
    f = make_tables([order_row("P1", f"2022-0{m}-01", 5, 1.0) for m in (1, 2, 3)], PRODUCTS)
    (fit,) = rows(forecast.trend_fit(spark, f))
    assert fit[0] == pytest.approx(0.0, abs=1e-12)
    assert rows(forecast.trend_direction(spark, f)) == [("Decreasing",)]


def test_null_quantities_sum_to_zero_in_months(spark, make_tables):
    f = make_tables([order_row("P1", "2022-05-01", None, 1.0),
                     order_row("P1", "2022-06-01", 3, 1.0)], PRODUCTS)
    assert rows(forecast.monthly_units(spark, f)) == [(5, 0), (6, 3)]


def test_repeated_product_rows_multiply_lines(spark, make_tables):
    f = make_tables([order_row("P1", "2021-03-01", 2, 1.0)],
                    [product_row("P1", "Mug"), product_row("P1", "Mug")])
    assert rows(decline.product_units_by_year(spark, f)) == [("Mug", 4)]
    assert len(rows(decline.join_orders_products(spark, f))) == 2


def test_malformed_dates_fall_in_no_period(spark, make_tables):
    bad = ["junk", "2021-10", "2021-1-2", "2021-11-31", "2021-10-xx", " 2021-10-05",
           "2021/10/05", "05-10-2021", "0000-00-00", None]
    f = make_tables([order_row("P1", d, 1, 5.0) for d in bad]
                    + [order_row("P1", "2021-10-02 23:30:00", 1, 7.0)], PRODUCTS)
    got = rows(daytype.daily_sales(spark, f))
    assert got == [(dt.date(2021, 10, 2), "October", "Weekend", 7.0)]
    days = dict((r[1], r[2]) for r in rows(
        __import__("tillroll.plans.scalars", fromlist=["x"]).date_from_text(spark, f)))
    assert all(days[d] is None for d in bad)


def test_daily_total_is_null_when_all_values_null(spark, make_tables):
    f = make_tables([order_row("P1", "2021-10-02", 1, None),
                     order_row("P1", "2021-10-04", 1, 10.0)], PRODUCTS)
    daily = dict((r[0], r[3]) for r in rows(daytype.daily_sales(spark, f)))
    assert daily[dt.date(2021, 10, 2)] is None
    assert rows(daytype.daytype_avg_overall(spark, f)) == [("Weekday", 10.0)]


def test_half_cent_means_round_away_from_zero(spark, make_tables):
    f = make_tables([order_row("P1", "2021-10-04", 1, 0.01),
                     order_row("P1", "2021-10-05", 1, 0.02)], PRODUCTS)
    assert rows(daytype.daytype_avg_overall(spark, f)) == [("Weekday", 0.02)]
