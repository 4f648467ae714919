"""Which buyers stand behind the change in a product's sales between two years."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import Period
from tillroll.operators.orders import DAY, keep_period, with_day

GROUPS = {
    "left_shop": "customers who left the shop",
    "switched_away": "customers who switched to other products",
    "kept_buyers": "customers who went on buying it",
    "new_buyers": "new buyers",
    "no_customer": "sales without a known customer",
}


def buyer_changes(orders: DataFrame, base: int, current: int) -> DataFrame:
    """Per product id and customer: change in units, and in which of the two years there are lines.

    A missing product or customer forms a group of its own. Lines are summed
    in each task first, so neither a hot product nor the lines without a
    customer gather in one task.
    """
    lines = with_day(keep_period(orders, Period.years([base, current])).select("order_date", "sku_id", "customer_id", "qty_ordered"))
    late = F.year(DAY) == current
    units = F.coalesce("qty_ordered", F.lit(0))
    return lines.where(F.col(DAY).isNotNull()).groupBy("sku_id", "customer_id").agg(
        F.sum(F.when(late, units).otherwise(-units)).alias("change"),
        F.max(~late).alias("before"), F.max(late).alias("after"))


def decline_causes(changes: DataFrame, products: DataFrame) -> DataFrame:
    """Per product name, its change in units split by what became of the buyers; the parts add up.

    ``changes`` comes from :func:`buyer_changes` and is read twice, so pass
    a written table. Products without a name are left out; a product id that
    stands in several product rows counts once for each.
    """
    names = products.select(F.col("product_id").alias("sku_id"), "sku_name").where("sku_name IS NOT NULL")
    buyers = changes.join(names, "sku_id").groupBy("sku_name", "customer_id").agg(
        F.sum("change").alias("change"), F.max("before").alias("before"), F.max("after").alias("after"))
    active = changes.where("after AND customer_id IS NOT NULL").select("customer_id").distinct().withColumn("active", F.lit(True))
    group = (F.when(F.col("customer_id").isNull(), "no_customer")
             .when(F.col("before") & F.col("after"), "kept_buyers").when(F.col("after"), "new_buyers")
             .when(F.col("active"), "switched_away").otherwise("left_shop"))
    parts = buyers.join(active, "customer_id", "left").select("sku_name", "change", group.alias("buyers"))
    return parts.groupBy("sku_name").agg(F.sum("change").alias("sales_difference"), *[
        F.coalesce(F.sum(F.when(F.col("buyers") == name, F.col("change"))), F.lit(0)).alias(name) for name in GROUPS])


def main_cause(causes: DataFrame) -> DataFrame:
    """One row: the product with the largest decrease, the group that lost most units of it, and a sentence.

    Ties go to the first name and the first group in alphabetical order. All
    is null, but for the sentence, if no product declined.
    """
    lost = F.array_min(F.array(*[F.struct(F.col(name).alias("change"), F.lit(name).alias("buyers"),
                                          F.lit(text).alias("text")) for name, text in GROUPS.items()]))
    worst = causes.where("sales_difference < 0").agg(
        F.min(F.struct("sales_difference", "sku_name", lost.alias("most"))).alias("w"))
    sentence = F.concat(F.lit("Most of the decrease of '"), "w.sku_name", F.lit("' ("), F.col("w.sales_difference").cast("string"),
                        F.lit(" units) comes from "), "w.most.text", F.lit(" ("), F.col("w.most.change").cast("string"), F.lit(")."))
    return worst.select("w.sku_name", "w.sales_difference", "w.most.buyers", "w.most.change",
                        F.coalesce(sentence, F.lit("No product declined.")).alias("insight"))
