"""Cohort queries: units by the month the buying account was created.

Each query takes ``(spark, folder)``; ``*_SQL`` constants state the same
result in DuckDB's dialect over views named like the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import cohorts
from tillroll.plans.oracle_sql import day_of
from tillroll.sources.tables import customers_table, orders_table


def customer_cohort_units(spark: SparkSession, folder: str) -> DataFrame:
    """Units per calendar month by the month the buying account was created."""
    out = cohorts.cohort_monthly_units(orders_table(spark, folder), customers_table(spark, folder))
    return out.select("cohort_month", F.col("year").cast("int"), F.col("month").cast("int"),
                      "units", F.col("buyers").cast("bigint"))


def repeat_buyer_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each month's units bought by customers who ordered in an earlier month."""
    out = cohorts.repeat_buyer_units(orders_table(spark, folder))
    return out.select(F.col("year").cast("int"), F.col("month").cast("int"), "units",
                      "repeat_units", "repeat_share")


# ------------------------------------------ the same results stated in DuckDB SQL

CUSTOMER_COHORT_UNITS_SQL = f"""
WITH lines AS (
  SELECT {day_of()} AS order_day, customer_id, qty_ordered FROM order_detail
), firsts AS (
  SELECT customer_id, MIN(created_at) AS created_at FROM customer_detail GROUP BY customer_id
), cohorts AS (
  SELECT customer_id, CAST(date_trunc('month', created_at) AS DATE) AS cohort_month FROM firsts
)
SELECT c.cohort_month, CAST(year(l.order_day) AS INTEGER) AS year,
       CAST(month(l.order_day) AS INTEGER) AS month,
       CAST(COALESCE(SUM(l.qty_ordered), 0) AS BIGINT) AS units,
       CAST(COUNT(DISTINCT l.customer_id) AS BIGINT) AS buyers
FROM lines l LEFT JOIN cohorts c ON l.customer_id = c.customer_id
WHERE l.order_day IS NOT NULL
GROUP BY 1, 2, 3
"""

REPEAT_BUYER_SHARE_SQL = f"""
WITH lines AS (
  SELECT {day_of()} AS order_day, customer_id, qty_ordered FROM order_detail
), per_customer AS (
  SELECT customer_id, date_trunc('month', order_day) AS m, COALESCE(SUM(qty_ordered), 0) AS u
  FROM lines WHERE order_day IS NOT NULL GROUP BY 1, 2
), firsts AS (
  SELECT customer_id, MIN(m) AS first_m FROM per_customer
  WHERE customer_id IS NOT NULL GROUP BY customer_id
), monthly AS (
  SELECT p.m, SUM(p.u) AS units,
         SUM(CASE WHEN p.customer_id IS NOT NULL AND p.m > f.first_m THEN p.u ELSE 0 END) AS ru
  FROM per_customer p LEFT JOIN firsts f ON p.customer_id = f.customer_id
  GROUP BY p.m
)
SELECT CAST(year(m) AS INTEGER) AS year, CAST(month(m) AS INTEGER) AS month,
       CAST(units AS BIGINT) AS units, CAST(ru AS BIGINT) AS repeat_units,
       CASE WHEN units <> 0 THEN CAST(ru AS DOUBLE) / CAST(units AS DOUBLE) END AS repeat_share
FROM monthly
"""
