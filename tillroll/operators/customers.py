"""How recently, how often and for how much customers buy, as scores from 1 to 5.

A score needs the number of customers with a lower value. Customers are
first counted per distinct value; these counts are summed up within ranges
of values, each a task of its own, and then over the ranges. No task
sorts all customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.orders import DAY, money, with_day

RANGES = 128


def customer_totals(orders: DataFrame) -> DataFrame:
    """``customer_id, last_order, orders, spent`` over lines with a customer and a valid day."""
    lines = with_day(orders.select("customer_id", "order_id", "order_date", "after_discount"))
    return (lines.where(F.col(DAY).isNotNull() & F.col("customer_id").isNotNull())
            .groupBy("customer_id").agg(
                F.max(DAY).alias("last_order"), F.count_distinct("order_id").alias("orders"),
                F.coalesce(F.sum(money("after_discount")), F.lit(0)).alias("spent")))


def customers_below(totals: DataFrame, column: str, ranges: int = RANGES) -> DataFrame:
    """Each distinct value of ``column`` with the number of rows that have a lower one, ``below``."""
    counts = totals.groupBy(column).agg(F.count("*").alias("n"))
    number = F.unix_date(column) if counts.schema[column].dataType.typeName() == "date" else F.col(column).cast("double")
    counts = counts.withColumn("number", number)
    cuts = sorted(set(counts.approxQuantile("number", [k / ranges for k in range(1, ranges)], 1 / (4 * ranges))))
    # The range of a value is the number of cuts up to it; every task finds the same one.
    counts = counts.withColumn("range", sum(((F.col("number") >= cut).cast("int") for cut in cuts), F.lit(0)))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # over one row for each range
    earlier = counts.groupBy("range").agg(F.sum("n").alias("n")).select(
        "range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    within = Window.partitionBy("range").orderBy(column).rowsBetween(Window.unboundedPreceding, -1)
    return (counts.withColumn("within", F.coalesce(F.sum("n").over(within), F.lit(0))).join(F.broadcast(earlier), "range")
            .select(column, (F.col("earlier") + F.col("within")).alias("below")))


def value_scores(orders: DataFrame, ranges: int = RANGES) -> DataFrame:
    """Every buying customer with totals and a score for each: 1 + 5 * (share of customers below), rounded down."""
    totals = customer_totals(orders)
    n = totals.select(F.count("*")).scalar()
    scored = totals
    for column, name in (("last_order", "recency_score"), ("orders", "frequency_score"), ("spent", "money_score")):
        below = customers_below(totals, column, ranges).withColumn(name, F.floor(1 + F.col("below") * 5 / n).cast("int"))
        scored = scored.join(below.drop("below"), column)
    return scored.select("customer_id", "last_order", "orders", F.col("spent").cast("double").alias("spent"),
                         "recency_score", "frequency_score", "money_score")
