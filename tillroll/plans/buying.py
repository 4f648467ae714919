"""Queries on what and how customers buy: products bought together, scores per customer.

Each query takes ``(spark, folder)``; ``*_SQL`` constants state the same
result in DuckDB's dialect over views named like the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import baskets, customers, prices
from tillroll.plans.oracle_sql import day_of, money
from tillroll.sources.tables import orders_table


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """For every two products that share an order: how many orders hold both, and how far that exceeds chance."""
    return baskets.bought_together(orders_table(spark, folder))


def customer_value_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer's last order, number of orders and spending, each with a score from 1 to 5."""
    return customers.value_scores(orders_table(spark, folder))


def price_history(spark: SparkSession, folder: str) -> DataFrame:
    """When each product sold at which price, with the units of each period and the change in price."""
    return prices.price_history(orders_table(spark, folder))


# ------------------------------------------ the same results stated in DuckDB SQL

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH held AS (
  SELECT DISTINCT order_id, sku_id FROM order_detail WHERE order_id IS NOT NULL AND sku_id IS NOT NULL
), alone AS (SELECT sku_id, COUNT(*) AS n FROM held GROUP BY sku_id)
SELECT a.sku_id AS product_a, b.sku_id AS product_b, COUNT(*) AS orders_together,
       ANY_VALUE(x.n) AS orders_a, ANY_VALUE(y.n) AS orders_b,
       COUNT(*)::DOUBLE * (SELECT COUNT(DISTINCT order_id) FROM held) / (ANY_VALUE(x.n)::DOUBLE * ANY_VALUE(y.n)) AS lift
FROM held a JOIN held b ON a.order_id = b.order_id AND a.sku_id < b.sku_id
JOIN alone x ON x.sku_id = a.sku_id JOIN alone y ON y.sku_id = b.sku_id
GROUP BY a.sku_id, b.sku_id
"""


def _score(column: str) -> str:
    return f"CAST(1 + 5 * (RANK() OVER (ORDER BY {column}) - 1) // COUNT(*) OVER () AS INTEGER)"


CUSTOMER_VALUE_SCORES_SQL = f"""
WITH totals AS (
  SELECT customer_id, MAX(day) AS last_order, COUNT(DISTINCT order_id) AS orders,
         COALESCE(SUM({money("after_discount")}), 0) AS spent
  FROM (SELECT *, {day_of()} AS day FROM order_detail) WHERE day IS NOT NULL AND customer_id IS NOT NULL
  GROUP BY customer_id
)
SELECT customer_id, last_order, orders, CAST(spent AS DOUBLE) AS spent, {_score("last_order")} AS recency_score,
       {_score("orders")} AS frequency_score, {_score("spent")} AS money_score
FROM totals
"""

PRICE_HISTORY_SQL = f"""
WITH lines AS (
  SELECT sku_id, {day_of()} AS day, {money("price")} AS price, qty_ordered AS q FROM order_detail
  WHERE sku_id IS NOT NULL AND price IS NOT NULL
), prices AS (
  SELECT sku_id, day, price, ROW_NUMBER() OVER (PARTITION BY sku_id, day ORDER BY COUNT(*) DESC, price) AS place,
         SUM(SUM(q)) OVER (PARTITION BY sku_id, day) AS units
  FROM lines WHERE day IS NOT NULL GROUP BY sku_id, day, price
), numbered AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY sku_id ORDER BY day)
            - ROW_NUMBER() OVER (PARTITION BY sku_id, price ORDER BY day) AS run
  FROM prices WHERE place = 1
), periods AS (
  SELECT sku_id, MIN(day) AS first_day, MAX(day) AS last_day, COUNT(*) AS days, price::DOUBLE AS price,
         COALESCE(SUM(units), 0)::BIGINT AS units
  FROM numbered GROUP BY sku_id, price, run
)
SELECT *, price / nullif(LAG(price) OVER (PARTITION BY sku_id ORDER BY first_day), 0) - 1 AS price_change FROM periods
"""
