"""Price history of products, rebuilt from what they sold at."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.orders import DAY, money, with_day


def price_history(orders: DataFrame) -> DataFrame:
    """One row per product and period at one price, with its units and the change from the price before.

    A product's price on a day is the one on most of its lines that day, the
    lowest if tied. Days without sales don't end a period. Lines without a
    product, a price or a valid day are left out. Lines are summed per
    product, day and price first, so the windows see one row for each day a
    product sold on, however many lines it has.
    """
    lines = with_day(orders.select("order_date", "sku_id", "qty_ordered", money("price").alias("price"))).dropna(
        subset=[DAY, "sku_id", "price"])
    prices = lines.groupBy("sku_id", DAY, "price").agg(F.count("*").alias("lines"), F.sum("qty_ordered").alias("units"))
    days = prices.groupBy("sku_id", DAY).agg(
        F.min(F.struct((-F.col("lines")).alias("fewer"), "price"))["price"].alias("price"), F.sum("units").alias("units"))

    by_day = Window.partitionBy("sku_id").orderBy(DAY)
    new = F.coalesce(F.col("price") != F.lag("price").over(by_day), F.lit(True))
    periods = (days.withColumn("new", new.cast("int")).withColumn("period", F.sum("new").over(by_day))
               .groupBy("sku_id", "period").agg(
                   F.min(DAY).alias("first_day"), F.max(DAY).alias("last_day"), F.count("*").alias("days"),
                   F.first("price").cast("double").alias("price"), F.coalesce(F.sum("units"), F.lit(0)).alias("units")))
    before = F.lag("price").over(Window.partitionBy("sku_id").orderBy("period"))
    return periods.select("sku_id", "first_day", "last_day", "days", "price", "units",
                          (F.try_divide("price", before) - 1).alias("price_change"))
