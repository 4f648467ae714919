"""Products that are bought in the same order.

An order is the set of its distinct products. Orders have a few products
each, so all pairs are listed where an order's products lie. A very large
order would list millions in one task: its products are dealt into parts,
and each task pairs one part with the whole order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LARGE_ORDER = 500  # products from which on an order is dealt to several tasks


def order_products(orders: DataFrame) -> DataFrame:
    """Each ``order_id`` with its distinct ``products``, from the lines that have both ids."""
    lines = orders.where("order_id is not null and sku_id is not null")
    return lines.groupBy("order_id").agg(F.collect_set("sku_id").alias("products"))


def pairs_in_orders(held: DataFrame, large: int = LARGE_ORDER) -> DataFrame:
    """``product_a, product_b`` once for each order that holds both, the lower id first."""
    def paired(orders: DataFrame, part: str) -> DataFrame:
        return (orders.select(F.explode(part).alias("product_a"), "products")
                .select("product_a", F.explode("products").alias("product_b")).where("product_a < product_b"))

    size = F.size("products")
    starts = F.sequence(F.lit(1), size, F.lit(large))
    dealt = (held.where(size > large).withColumn("start", F.explode(starts)).repartition("order_id", "start")
             .withColumn("part", F.slice("products", F.col("start"), large)))
    return paired(held.where(size <= large), "products").unionByName(paired(dealt, "part"))


def bought_together(orders: DataFrame, large: int = LARGE_ORDER) -> DataFrame:
    """Orders holding both products of a pair, and its lift over chance."""
    held = order_products(orders)
    together = pairs_in_orders(held, large).groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together"))
    alone = held.select(F.explode("products").alias("sku_id")).groupBy("sku_id").agg(F.count("*").alias("orders"))
    for side in ("a", "b"):
        together = together.join(
            alone.select(F.col("sku_id").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}")), f"product_{side}")
    n = orders.where("order_id is not null and sku_id is not null").select(F.count_distinct("order_id")).scalar()
    share = F.col("orders_a").cast("double") * F.col("orders_b")
    return together.select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                           (F.col("orders_together").cast("double") * n / share).alias("lift"))
