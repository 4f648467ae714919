"""Published results: 2022's monthly units and the Q4 day-type averages."""

from __future__ import annotations

from decimal import Decimal

import pytest

from builders import order_row
from tillroll.operators import daytype as ops
from tillroll.plans import forecast

# Units per month of 2022 (January to December) behind the published forecast.
MONTHLY_UNITS_2022 = [776, 623, 841, 1132, 659, 743, 580, 1231, 1175, 159, 183, 159]


@pytest.fixture
def units_folder(make_tables):
    lines = []
    for month, units in enumerate(MONTHLY_UNITS_2022, start=1):
        # Split each month over two lines and two days to exercise the sums.
        lines.append(order_row("P1", f"2022-{month:02d}-03", units // 2, 1.0))
        lines.append(order_row("P2", f"2022-{month:02d}-17 10:00:00", units - units // 2, 1.0))
    return make_tables(lines)


def test_monthly_units(spark, units_folder):
    got = [tuple(r) for r in forecast.monthly_units(spark, units_folder).collect()]
    assert got == list(enumerate(MONTHLY_UNITS_2022, start=1))


def test_fit_and_forecast(spark, units_folder):
    (slope, intercept), = [tuple(r) for r in forecast.trend_fit(spark, units_folder).collect()]
    assert slope == pytest.approx(-48.087413, abs=1e-6)
    assert intercept == pytest.approx(1000.984848, abs=1e-6)
    preds = [r.predicted_sales for r in forecast.forecast_quarter(spark, units_folder).collect()]
    assert preds == pytest.approx([808.635198, 760.547786, 712.460373], abs=1e-6)
    ext = [r.predicted_sales for r in forecast.forecast_extrapolated(spark, units_folder).collect()]
    assert ext == pytest.approx([231.586247, 183.498834, 135.411422], abs=1e-6)
    totals = dict(tuple(r) for r in forecast.forecast_quarter_total(spark, units_folder).collect())
    assert totals["month_of_year"] == pytest.approx(2281.643357, abs=1e-6)
    assert totals["continued"] == pytest.approx(550.496503, abs=1e-6)
    assert forecast.trend_mae(spark, units_folder).first().mae == 262.57
    assert forecast.trend_rmse(spark, units_folder).first().rmse == 324.56
    assert forecast.trend_direction(spark, units_folder).first().trend == "Decreasing"


def test_every_year_agrees_with_single_year(spark, units_folder):
    (row,) = forecast.forecast_every_year(spark, units_folder).collect()
    assert row.year == 2022 and row.months == 12
    assert (row.april, row.may, row.june) == pytest.approx(
        (808.635198, 760.547786, 712.460373), abs=1e-6)
    assert (row.mae, row.rmse) == (262.57, 324.56)


MONTHLY_AVERAGES = [
    ("December", "Weekday", "17119070.89"), ("December", "Weekend", "16337894.33"),
    ("November", "Weekday", "20583724.06"), ("November", "Weekend", "21610385.71"),
    ("October", "Weekday", "20223452.62"), ("October", "Weekend", "17250199.41"),
]
OVERALL_AVERAGES = [("Weekday", "19226119.82"), ("Weekend", "18442936.25")]


def test_published_gap_and_verdict(spark):
    monthly = spark.createDataFrame(
        [(m, t, Decimal(v)) for m, t, v in MONTHLY_AVERAGES],
        "month_name string, type string, avg_sales decimal(20,2)")
    gap = {r.month_name: r.difference for r in ops.weekend_gap(ops.pivot_types(monthly)).collect()}
    assert gap == {"December": Decimal("-781176.56"), "November": Decimal("1026661.65"),
                   "October": Decimal("-2973253.21")}
    overall = spark.createDataFrame([(t, Decimal(v)) for t, v in OVERALL_AVERAGES],
                                    "type string, avg_sales decimal(20,2)")
    (v,) = ops.verdict(overall).collect()
    assert v.effective is False
    assert v.insight == "No significant increase in weekend sales"
    assert v.weekend_avg - v.weekday_avg == Decimal("-783183.57")
