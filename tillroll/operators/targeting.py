"""How likely each customer is to order in a quarter, learned from the quarters before it.

A customer's habits up to a quarter are a few small counts. Past quarters,
where it is known who ordered, teach a logistic regression what such habits
are worth. Customers with equal habits are counted before the fit, so its
input grows with the variety of habits and not with the number of customers.

Quarters are numbered ``4 * year + 0..3``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.customers import customers_below
from tillroll.operators.orders import DAY, with_day

HISTORY = 4  # quarters that teach the model, one for each season
HABITS = ["orders", "recent_orders", "since_first", "since_last"]


def quarter_number(day: dt.date) -> int:
    return 4 * day.year + (day.month - 1) // 3


def quarter_start(number: F.Column) -> F.Column:
    return F.make_date(F.floor(number / 4).cast("int"), (number % 4 * 3 + 1).cast("int"), F.lit(1))


def customer_quarters(orders: DataFrame) -> DataFrame:
    """``customer_id, number, orders`` for every quarter with a line; an order counts in its first quarter only."""
    lines = with_day(orders.select("customer_id", "order_id", "order_date")).where(
        F.col(DAY).isNotNull() & F.col("customer_id").isNotNull())
    number = F.year(DAY) * 4 + F.quarter(DAY) - 1
    held = lines.groupBy("customer_id", "order_id").agg(F.sort_array(F.collect_set(number)).alias("numbers"))
    first = (F.col("place") == 0) & F.col("order_id").isNotNull()
    return (held.select("customer_id", "order_id", F.posexplode("numbers").alias("place", "number"))
            .groupBy("customer_id", "number").agg(F.count_if(first).alias("orders")))


def habits(quarters: DataFrame, targets: list[int]) -> DataFrame:
    """Each customer's habits before each target quarter, and whether the customer ``ordered`` in it.

    Customers without a line before the quarter have no row for it.
    """
    target, number = F.col("target"), F.col("number")
    past = number < target
    due = F.filter(F.array(*map(F.lit, targets)), lambda t: t >= number)
    return (quarters.withColumn("target", F.explode(due)).groupBy("customer_id", "target").agg(
                F.sum(F.when(past, F.col("orders"))).alias("orders"),
                F.coalesce(F.sum(F.when(number == target - 1, F.col("orders"))), F.lit(0)).alias("recent_orders"),
                (target - F.min(F.when(past, number))).alias("since_first"),
                (target - F.max(F.when(past, number))).alias("since_last"),
                F.bool_or(number == target).alias("ordered"))
            .where("orders is not null"))


def features() -> dict[str, F.Column]:
    """What the model sees of a customer's habits."""
    return {
        "often": F.log1p("orders"),
        "rate": F.log1p(F.col("orders") / F.col("since_first")),
        "recent": F.log1p("recent_orders"),
        "away": F.log1p("since_last"),
    }


def chance(known: DataFrame) -> F.Column:
    """The chance of an order as an expression over habits, learned from rows with ``ordered``.

    Two imaginary customers without habits, of whom one ordered, take part:
    so there is an answer without any history or when everybody ordered.
    """
    seen = features()
    imaginary = known.sparkSession.range(2).select(*[F.lit(int(c == "since_first")).alias(c) for c in HABITS], (F.col("id") == 1).alias("ordered"))
    cells = (known.select(*HABITS, "ordered").unionByName(imaginary).groupBy(*HABITS, "ordered")
             .agg(F.count("*").cast("double").alias("weight")))
    rows = VectorAssembler(inputCols=list(seen), outputCol="features").transform(
        cells.select(*[x.alias(name) for name, x in seen.items()], F.col("ordered").cast("double").alias("label"), "weight"))
    model = LogisticRegression(weightCol="weight", regParam=1e-4).fit(rows)
    score = sum((x * float(w) for x, w in zip(seen.values(), model.coefficients, strict=True)), F.lit(float(model.intercept)))
    return 1 / (1 + F.exp(-score))


def order_chances(quarters: DataFrame, target: int, history: int = HISTORY) -> DataFrame:
    """``number, customer_id, orders, probability, ordered`` for every customer known before the ``target`` quarter.

    Only quarters before ``target`` shape the probability.
    """
    known = habits(quarters.where(F.col("number") < target), list(range(target - history, target)))
    return habits(quarters, [target]).select(
        F.col("target").alias("number"), "customer_id", "orders", chance(known).alias("probability"), "ordered")


def ranking_quality(scored: DataFrame, column: str) -> DataFrame:
    """One row ``auc``: how often a customer who ordered has a higher ``column`` than one who did not, ties half.

    Null unless there are customers of both kinds.
    """
    values = scored.groupBy(column).agg(F.count("*").alias("n"), F.count_if("ordered").alias("hits"))
    sums = values.join(customers_below(scored, column), column).agg(
        F.sum(F.col("hits") * (F.col("below") + (F.col("n") + 1) / 2)).alias("ranks"),
        F.sum("hits").cast("double").alias("hits"), F.sum(F.col("n") - F.col("hits")).cast("double").alias("others"))
    return sums.select(F.try_divide(F.col("ranks") - F.col("hits") * (F.col("hits") + 1) / 2,
                                    F.col("hits") * F.col("others")).alias("auc"))


def prediction_quality(scored: DataFrame) -> DataFrame:
    """One row that sets the probabilities' error and ranking beside those of simple guesses.

    ``squared_error`` compares with ``squared_error_of_share``, which giving
    everyone the share that ordered would have; ``auc`` with ``auc_of_orders``,
    which ranking by the number of earlier orders has.
    """
    hit = F.col("ordered").cast("double")
    errors = scored.agg(F.count("*").alias("customers"), F.avg(hit).alias("share_ordered"),
                        F.avg((F.col("probability") - hit) ** 2).alias("squared_error"))
    return errors.select("*", (F.col("share_ordered") * (1 - F.col("share_ordered"))).alias("squared_error_of_share"),
                         ranking_quality(scored, "probability").scalar().alias("auc"),
                         ranking_quality(scored, "orders").scalar().alias("auc_of_orders"))
