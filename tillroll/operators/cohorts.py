"""Units per calendar month by the month the buying account was created.

Each customer belongs to one cohort: the month of its earliest
``created_at`` (the export repeats some customer rows). Lines of unknown
customers, or customers without a creation time, fall in the null
cohort. Units are summed per (customer, year, month) before the join, so
the hot guest account and heavy buyers reach it as one row per task and
month, and the customer side carries one row per customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.orders import DAY, with_day


def customer_cohorts(customers: DataFrame) -> DataFrame:
    """(customer_id, cohort_month): one row per customer, month of its first creation time."""
    first = customers.groupBy("customer_id").agg(F.min("created_at").alias("created_at"))
    return first.select("customer_id",
                        F.trunc(F.to_date("created_at"), "month").alias("cohort_month"))


def cohort_monthly_units(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """(cohort_month, year, month, units, buyers) for every month with lines."""
    lines = with_day(orders.select("order_date", "customer_id", "qty_ordered")) \
        .where(F.col(DAY).isNotNull())
    per_customer = lines.groupBy("customer_id", F.year(DAY).alias("year"),
                                 F.month(DAY).alias("month")) \
        .agg(F.sum("qty_ordered").alias("units"))
    cohorts = customer_cohorts(customers)
    joined = per_customer.join(cohorts, "customer_id", "left")
    return (joined.groupBy("cohort_month", "year", "month")
            .agg(F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"),
                 F.count("customer_id").alias("buyers")))


def repeat_buyer_units(orders: DataFrame) -> DataFrame:
    """Per calendar month: units, and units bought by customers who ordered in an earlier month.

    Units are summed per (customer, month) first; a window per customer
    (at most one row per calendar month) then marks the months after the
    customer's first. Lines without a customer id count in ``units`` but
    never as repeat purchases. Columns: year, month, units, repeat_units,
    repeat_share (null when the month's units are 0).
    """
    lines = with_day(orders.select("order_date", "customer_id", "qty_ordered")) \
        .where(F.col(DAY).isNotNull())
    per_customer = lines.groupBy("customer_id", F.trunc(DAY, "month").alias("month_start")) \
        .agg(F.coalesce(F.sum("qty_ordered"), F.lit(0)).alias("units"))
    first = F.min("month_start").over(Window.partitionBy("customer_id"))
    repeat = F.col("customer_id").isNotNull() & (F.col("month_start") > first)
    marked = per_customer.select("month_start", "units",
                                 F.when(repeat, F.col("units")).otherwise(F.lit(0))
                                 .alias("repeat_units"))
    monthly = marked.groupBy("month_start").agg(F.sum("units").alias("units"),
                                                F.sum("repeat_units").alias("repeat_units"))
    return monthly.select(
        F.year("month_start").alias("year"), F.month("month_start").alias("month"),
        F.col("units").cast("bigint").alias("units"),
        F.col("repeat_units").cast("bigint").alias("repeat_units"),
        F.when(F.col("units") != 0, F.col("repeat_units") / F.col("units")).alias("repeat_share"))
