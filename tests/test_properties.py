"""Properties that must hold on any data: sums add up, residuals cancel, plans agree."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll.functions.dates import Period
from tillroll.operators import daytype as dt_ops
from tillroll.operators.orders import keep_period
from tillroll.plans import decline, forecast
from tillroll.sources.tables import orders_table


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_daily_totals_add_up_to_the_period_total(spark, data_root, data):
    import os
    orders = orders_table(spark, os.path.join(data_root, data))
    q4 = Period.months(2021, [10, 11, 12])
    daily = dt_ops.daily_totals(orders, q4).agg(F.sum("daily_total"), F.sum("lines")).first()
    direct = keep_period(orders, q4).agg(
        F.sum(F.col("before_discount").cast("decimal(18,4)")), F.count(F.lit(1))).first()
    assert daily[0] == direct[0] and daily[1] == direct[1]


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_least_squares_residuals_cancel(spark, data_root, data):
    import os
    fitted = forecast.trend_fitted(spark, os.path.join(data_root, data))
    total = fitted.agg(F.sum(F.col("qty_ordered") - F.col("fitted"))).first()[0]
    scale = fitted.agg(F.sum("qty_ordered")).first()[0]
    assert abs(total) <= 1e-9 * max(1, scale)


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_change_table_equals_its_composition(spark, data_root, data):
    """One aggregate equals: yearly totals, name universe, alignment, zero fill."""
    import os
    folder = os.path.join(data_root, data)
    y21 = decline.product_units_by_year(spark, folder, 2021)
    y22 = decline.product_units_by_year(spark, folder, 2022)
    names = decline.product_universe(spark, folder)
    # Null names never match in the alignment, as in an SQL join on names.
    composed = (names.join(y21, names["sku_name"].eqNullSafe(y21["sku_name"])
                           & names["sku_name"].isNotNull(), "left").drop(y21["sku_name"])
                .join(y22, names["sku_name"].eqNullSafe(y22["sku_name"])
                      & names["sku_name"].isNotNull(), "left").drop(y22["sku_name"])
                .select("sku_name", F.coalesce("sales_2021", F.lit(0)).alias("a"),
                        F.coalesce("sales_2022", F.lit(0)).alias("b")))
    composed = {(r.sku_name, r.a, r.b, r.b - r.a) for r in composed.collect()}
    direct = {tuple(r) for r in decline.yoy_difference(spark, folder).collect()}
    assert composed == direct


def test_decimal_sums_do_not_depend_on_partitioning(spark, sf001):
    orders = orders_table(spark, sf001)
    q4 = Period.months(2021, [10, 11, 12])
    one = dt_ops.daily_totals(orders.coalesce(1), q4).agg(F.sum("daily_total")).first()[0]
    many = dt_ops.daily_totals(orders.repartition(13), q4).agg(F.sum("daily_total")).first()[0]
    assert isinstance(one, Decimal) and one == many
