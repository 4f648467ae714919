"""Next year's units per product, by whichever of two predictors did better last year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import Period
from tillroll.operators.orders import DAY, keep_period, with_day

LEAST_GAIN = 1e-6  # by which the trend's error must be lower
MIDDLE, SPREAD = 6.5, 143.0  # of the month numbers 1 to 12: their mean and sum of squared distances from it


def monthly_grid(orders: DataFrame, years: tuple[int, int]) -> DataFrame:
    """``sku_id`` and, for each of two years, an array of its twelve months' units, 0 where nothing sold."""
    lines = with_day(keep_period(orders, Period.years(years)).select("order_date", "sku_id", "qty_ordered"))
    month = (F.year(DAY) - years[0]) * 12 + F.month(DAY)
    sums = [F.coalesce(F.sum(F.when(month == k, F.col("qty_ordered"))), F.lit(0)).cast("double").alias(f"m{k}")
            for k in range(1, 25)]
    grid = lines.where(F.col(DAY).isNotNull() & F.col("sku_id").isNotNull()).groupBy("sku_id").agg(*sums)
    return grid.select("sku_id", *[F.array(*[f"m{k}" for k in range(a, a + 12)]).alias(name)
                                   for a, name in ((1, "before"), (13, "latest"))])


def total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)


def continued_trend(units: Column) -> Column:
    """The least-squares line through twelve months' units, at the twelve months after them."""
    months = F.sequence(F.lit(1), F.lit(12))
    slope = total(F.zip_with(months, units, lambda x, y: (x - MIDDLE) * y)) / SPREAD
    mean = total(units) / 12
    return F.transform(months, lambda x: mean + slope * (x + 12 - MIDDLE))


def mean_error(predicted: Column, actual: Column) -> Column:
    return total(F.zip_with(predicted, actual, lambda a, b: F.abs(a - b))) / 12


def demand_plan(orders: DataFrame, latest: int = 2022) -> DataFrame:
    """Predicted April to June units of the year after ``latest`` for every product sold in the last two years.

    ``last_year`` repeats each month's units, ``trend`` continues the line
    through a year's months. Both first predict ``latest`` from the year
    before; the one with the lower mean error makes the plan, the simpler
    one if they tie.
    """
    tried = monthly_grid(orders, (latest - 1, latest)).select(
        "sku_id", "latest", mean_error(F.col("before"), F.col("latest")).alias("mae_last_year"),
        mean_error(continued_trend(F.col("before")), F.col("latest")).alias("mae_trend"))
    better = F.col("mae_last_year") - F.col("mae_trend") > LEAST_GAIN
    plan = F.when(better, continued_trend(F.col("latest"))).otherwise(F.col("latest"))
    return tried.select("sku_id", F.round("mae_last_year", 6).alias("mae_last_year"), F.round("mae_trend", 6).alias("mae_trend"),
                        F.when(better, "trend").otherwise("last_year").alias("method"),
                        F.round(total(F.slice(plan, 4, 3)), 6).alias("predicted_q2"))
