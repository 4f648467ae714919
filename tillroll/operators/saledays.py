"""Days with far more orders than usual for their weekday."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import Period, day_type
from tillroll.operators.orders import DAY, keep_period, money, with_day

WEEKS_AROUND = 4


def daily_orders(orders: DataFrame, period: Period) -> DataFrame:
    """Per day in ``period``: its day type, number of distinct orders and exact revenue ``daily_total``."""
    lines = with_day(keep_period(orders, period).select("order_date", "order_id", "before_discount"))
    return (lines.where(F.col(DAY).isNotNull()).groupBy(DAY)
            .agg(F.count_distinct("order_id").alias("orders"), F.sum(money("before_discount")).alias("daily_total"))
            .select(DAY, day_type(DAY).alias("day_type"), "orders", "daily_total"))


def sale_days(daily: DataFrame, least_lift: float = 2.0) -> DataFrame:
    """Days with at least ``least_lift`` times the usual orders.

    Usual is the median over the same weekday up to four weeks before and
    after, the day itself and days without orders left out. A day without
    such neighbours is never a sale day. ``daily`` comes from
    :func:`daily_orders`.
    """
    days = daily.where("orders > 0")
    weeks = [F.lit(7 * week) for week in range(-WEEKS_AROUND, WEEKS_AROUND + 1) if week]
    neighbours = days.select(F.col("orders").alias("around"), F.explode(F.array(*weeks)).alias("apart"), DAY).select(
        F.date_add(DAY, F.col("apart")).alias(DAY), "around")
    usual = neighbours.groupBy(DAY).agg(F.median("around").alias("usual_orders"))
    return (days.join(usual, DAY).withColumn("lift", F.col("orders") / F.col("usual_orders"))
            .where(F.col("orders") >= least_lift * F.col("usual_orders"))
            .select(DAY, "orders", "usual_orders", "lift", F.col("daily_total").cast("double").alias("revenue")))
