"""Why revenue changed between two years, and whether weekends gained in a campaign, per product category.

Order lines are summed per product (and day) before they meet the product
table; a repeated product row counts its lines again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import WEEKEND, Period, day_type
from tillroll.operators.orders import DAY, keep_period, money, with_day
from tillroll.sources.conform import conform_products

EFFECTS = ["new_products", "dropped_products", "volume_effect", "price_effect"]
EXACT = "decimal(28,8)"  # leaves room for sums and differences without loss


def with_category(sums: DataFrame, products: DataFrame) -> DataFrame:
    """``sums`` once for each product row of its ``sku_id``, with the row's category or null."""
    categories = conform_products(products).select("product_id", "category")
    return sums.join(categories, sums["sku_id"] == categories["product_id"], "left").drop("product_id")


def revenue_parts(orders: DataFrame, products: DataFrame, base: int, current: int) -> DataFrame:
    """``category, sku_id``, both years' units and revenue, and the four parts of the revenue's change.

    A product sold in both years changes by volume, at its old mean price,
    and by price. Any other counts as new if it sold in the ``current`` year,
    else as dropped. The parts of a product add up to its change exactly.
    """
    lines = with_day(keep_period(orders, Period.years([base, current])).select(
        "order_date", "sku_id", "qty_ordered", "before_discount"))
    lines = lines.where(F.col(DAY).isNotNull()).dropna(subset=["qty_ordered", "before_discount"])
    names = [("units", F.col("qty_ordered")), ("revenue", money("before_discount"))]
    sums = lines.groupBy("sku_id").agg(*[
        F.sum(F.when(F.year(DAY) == year, value)).alias(f"{name}_{year}") for name, value in names for year in (base, current)])
    columns = [f"{name}_{year}" for name, _ in names for year in (base, current)]
    sums = with_category(sums, products).groupBy("category", "sku_id").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in columns])
    q1, q2, r1, r2 = map(F.col, columns)
    both, change = (q1 > 0) & (q2 > 0), (r2 - r1).cast(EXACT)
    volume = ((q2 - q1).cast("double") * r1.cast("double") / F.nullif(q1, F.lit(0).cast("long"))).cast(EXACT)
    part = lambda condition, value: F.when(condition, value).otherwise(F.lit(0).cast(EXACT))
    return sums.select("category", "sku_id", *columns,
                       part(~both & (q2 > 0), change).alias("new_products"),
                       part(~both & (q2 <= 0), change).alias("dropped_products"),
                       part(both, volume).alias("volume_effect"), part(both, change - volume).alias("price_effect"))


def revenue_bridge(parts: DataFrame, base: int, current: int) -> DataFrame:
    """Both years' revenue and the parts of its change summed up per category, rounded to cents."""
    columns = [f"revenue_{base}", f"revenue_{current}", *EFFECTS]
    return parts.groupBy("category").agg(*[F.round(F.sum(c), 2).cast("double").alias(c) for c in columns])


def weekend_ratio(campaign: bool) -> Column:
    """Mean weekend total over mean weekday total of one of two periods; null if it has none or the latter is 0."""
    def mean(weekend: bool) -> Column:
        chosen = (F.col("campaign") == campaign) & (F.col("weekend") == weekend)
        return F.sum(F.when(chosen, F.col("total"))).cast("double") / F.nullif(F.count_if(chosen), F.lit(0).cast("long"))

    return F.try_divide(mean(True), mean(False))


def campaign_lift(orders: DataFrame, products: DataFrame, base: Period, campaign: Period, everything: str = "All") -> DataFrame:
    """``category, base_ratio, campaign_ratio, lift``: how weekends did against weekdays, during a campaign and before.

    Days without revenue data are left out. The row ``everything`` sums the
    order lines themselves, whatever their products.
    """
    both = Period(base.ranges + campaign.ranges)
    lines = with_day(keep_period(orders, both).select("order_date", "sku_id", "before_discount"))
    daily = (lines.where(F.col(DAY).isNotNull() & F.col("before_discount").isNotNull())
             .groupBy("sku_id", DAY).agg(F.sum(money("before_discount")).alias("total")))
    of_all = daily.groupBy(DAY).agg(F.sum("total").alias("total")).withColumn("category", F.lit(everything)).withColumn("all", F.lit(True))
    per_category = (with_category(daily, products).groupBy("category", DAY).agg(F.sum("total").alias("total"))
                    .withColumn("all", F.lit(False)))
    days = of_all.unionByName(per_category).select(
        "all", "category", "total", campaign.contains(DAY).alias("campaign"), (day_type(DAY) == WEEKEND).alias("weekend"))
    return (days.groupBy("all", "category").agg(weekend_ratio(False).alias("base_ratio"), weekend_ratio(True).alias("campaign_ratio"))
            .select("category", "base_ratio", "campaign_ratio", F.try_divide("campaign_ratio", "base_ratio").alias("lift"), "all"))
