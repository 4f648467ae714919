"""Distinct orders and buyers, units and revenue with every subtotal."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.orders import DAY, money, with_day

LEVELS = ["period", "all_categories", "category", "all_payments", "payment_id"]
MONTHS = 13  # a year's months are numbered 1 to 12 after the year itself


def dashboard_totals(orders: DataFrame, products: DataFrame,
                     keep: Callable[[DataFrame], DataFrame] = lambda lines: lines) -> DataFrame:
    """Totals per month, year and overall, by category and payment method and over all of them.

    Distinct orders and buyers can't be added up from parts, so each level
    counts its own. ``all_categories`` and ``all_payments`` tell a total from
    the group of lines without a category or payment method. ``products``
    holds conformed rows; an order line counts once for each of its product's rows.

    Units and revenue are summed per month, category and payment method, and
    those few sums added up. For orders and buyers, the different months,
    categories and payment methods of each are brought together, so that its
    levels are told apart in place and only their counts are shuffled.

    The lines with their category are needed three times. ``keep`` can store
    them and return what it stored, so that they are joined only once.
    """
    lines = with_day(orders.select("order_date", "order_id", "customer_id", "sku_id", "payment_id", "qty_ordered",
                                   money("before_discount").alias("revenue"))).where(F.col(DAY).isNotNull())
    lines = lines.withColumn("month", F.year(DAY) * MONTHS + F.month(DAY)).drop("order_date", DAY)
    categories = products.select(F.col("product_id").alias("sku_id"), "category")
    joined = keep(lines.join(categories, "sku_id", "left").drop("sku_id"))
    parts = [_level_sums(joined), _level_counts(joined, "order_id", "orders"), _level_counts(joined, "customer_id", "buyers")]
    rows = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    totals = rows.groupBy("number", *LEVELS[1:]).agg(
        F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"), F.coalesce(F.sum("buyers"), F.lit(0)).alias("buyers"),
        F.sum("units").alias("units"), F.sum("revenue").cast("double").alias("revenue"))
    return totals.select(_period_name(F.col("number")).alias("period"), *LEVELS[1:], "orders", "buyers", "units", "revenue")


def _periods(month: F.Column) -> list[F.Column]:
    """Numbers of a month, of its year and of all time."""
    return [month, month - month % MONTHS, F.lit(0)]


def _period_name(number: F.Column) -> F.Column:
    year = F.lpad(F.floor(number / MONTHS).cast("string"), 4, "0")
    month = F.lpad((number % MONTHS).cast("string"), 2, "0")
    return F.when(number == 0, "all").when(number % MONTHS == 0, year).otherwise(F.concat(year, F.lit("-"), month))


def _level_sums(joined: DataFrame) -> DataFrame:
    """Units and revenue of every month, category and payment method, once for each level they belong to."""
    def own_or_all(column: str, everything: str) -> F.Column:
        return F.array(F.struct(F.lit(False).alias(everything), F.col(column).alias(column)),
                       F.struct(F.lit(True).alias(everything), F.lit(None).cast("string").alias(column)))

    measures = ["units", "revenue"]
    sums = joined.groupBy("month", "category", "payment_id").agg(
        F.sum("qty_ordered").alias("units"), F.sum("revenue").alias("revenue"))
    return (sums.withColumn("number", F.explode(F.array(*_periods(F.col("month")))))
            .select("number", "payment_id", *measures, F.inline(own_or_all("category", "all_categories")))
            .select("number", "all_categories", "category", *measures, F.inline(own_or_all("payment_id", "all_payments"))))


def _level_counts(joined: DataFrame, key: str, name: str) -> DataFrame:
    """In how many levels' lines each value of ``key`` occurs, counted per level as ``name``.

    Within one value, a level is a single number: its period, then the places
    of its category and payment method in the value's own lists, 0 for all.
    """
    keys = (joined.where(F.col(key).isNotNull())
            .groupBy(key).agg(F.collect_set(F.struct("month", "category", "payment_id")).alias("cells"))
            .select("cells", F.array_distinct("cells.category").alias("categories"),
                    F.array_distinct("cells.payment_id").alias("payments"), (F.size("cells") + 2).cast("long").alias("base")))

    def place(values: str, value: F.Column) -> F.Column:
        # Null is never found; the place after the last one reads as null again.
        return F.coalesce(F.array_position(values, value), F.size(values) + 1)

    def levels(cell: F.Column) -> F.Column:
        return F.array(*[(period * F.col("base") + category) * F.col("base") + payment
                         for period in _periods(cell["month"]) for category in (F.lit(0), cell["category"])
                         for payment in (F.lit(0), cell["payment"])])

    placed = keys.withColumn("cells", F.transform("cells", lambda c: F.struct(
        c["month"].alias("month"), place("categories", c["category"]).alias("category"),
        place("payments", c["payment_id"]).alias("payment"))))
    found = placed.select("categories", "payments", "base", F.explode(
        F.array_distinct(F.flatten(F.transform("cells", levels)))).alias("level"))
    category, payment = F.expr("CAST(level div base % base AS INT)"), F.expr("CAST(level % base AS INT)")
    return found.select(
        F.expr("CAST(level div base div base AS INT)").alias("number"),
        (category == 0).alias("all_categories"), F.get("categories", category - 1).alias("category"),
        (payment == 0).alias("all_payments"), F.get("payments", payment - 1).alias("payment_id"),
    ).groupBy("number", *LEVELS[1:]).agg(F.count("*").alias(name))
