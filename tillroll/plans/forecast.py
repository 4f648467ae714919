"""Forecast queries: 2022's monthly units, their trend line and its forecast.

Each query takes ``(spark, folder)``; ``*_SQL`` constants state the same
result in DuckDB's dialect over views named like the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import forecast as ops
from tillroll.operators.products import attach_categories, attach_names
from tillroll.plans.oracle_sql import day_of
from tillroll.sources.tables import orders_table, products_table

TRAIN_YEAR = 2022


def monthly_units(spark: SparkSession, folder: str, year: int = TRAIN_YEAR) -> DataFrame:
    """Units ordered per month of the year, months without lines left out."""
    return ops.monthly_units(orders_table(spark, folder), year)


def _model(spark, folder, year):
    return ops.fit(monthly_units(spark, folder, year))


def trend_fit(spark: SparkSession, folder: str, year: int = TRAIN_YEAR) -> DataFrame:
    """(slope, intercept) of the least-squares line through the monthly units."""
    return _model(spark, folder, year).select("slope", "intercept")


def trend_fitted(spark: SparkSession, folder: str, year: int = TRAIN_YEAR) -> DataFrame:
    """Each training month with its actual units and the line's value."""
    points = monthly_units(spark, folder, year).withColumn("year", F.lit(year))
    return ops.with_fitted(points).select("month", "qty_ordered", "fitted").orderBy("month")


def _errors(spark, folder, year):
    fitted = trend_fitted(spark, folder, year)
    actual = F.col("qty_ordered").cast("double")
    return fitted.agg(ops.mae(F.col("fitted"), actual).alias("mae"),
                      ops.rmse(F.col("fitted"), actual).alias("rmse"))


def trend_mae(spark: SparkSession, folder: str, year: int = TRAIN_YEAR) -> DataFrame:
    """In-sample mean absolute error, two decimals, ties to even."""
    return _errors(spark, folder, year).select("mae")


def trend_rmse(spark: SparkSession, folder: str, year: int = TRAIN_YEAR) -> DataFrame:
    """In-sample root mean squared error over n months, two decimals, ties to even."""
    return _errors(spark, folder, year).select("rmse")


def forecast_quarter(spark: SparkSession, folder: str, year: int = TRAIN_YEAR) -> DataFrame:
    """The line at month numbers 4, 5 and 6 (April to June), unrounded."""
    return ops.predict(_model(spark, folder, year))


def forecast_extrapolated(spark: SparkSession, folder: str, year: int = TRAIN_YEAR) -> DataFrame:
    """April to June of the following year on a continued index (x = 16, 17, 18)."""
    return ops.predict(_model(spark, folder, year), offset=12)


def trend_direction(spark: SparkSession, folder: str, year: int = TRAIN_YEAR) -> DataFrame:
    """``Increasing`` if June's prediction exceeds April's, else ``Decreasing``."""
    return ops.direction(_model(spark, folder, year))


def forecast_quarter_total(spark: SparkSession, folder: str, year: int = TRAIN_YEAR) -> DataFrame:
    """Predicted units summed over the quarter, on both month indexes."""
    return ops.quarter_totals(_model(spark, folder, year))


def forecast_every_year(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly trend, errors and quarter forecast for every year in the data."""
    out = ops.every_year(orders_table(spark, folder))
    return out.select(F.col("year").cast("int"), F.col("months").cast("bigint"), "slope",
                      "intercept", "mae", "rmse", "april", "may", "june")


def forecast_horizon(spark: SparkSession, folder: str) -> DataFrame:
    """April to June after every year with orders: month numbers, names, continued index."""
    years = ops.year_month_units(orders_table(spark, folder)).select("year").distinct()
    out = ops.target_months(years)
    return out.select(*[F.col(c).cast("int") if c != "month" else F.col(c) for c in out.columns])


def product_trend_fit(spark: SparkSession, folder: str, year: int = TRAIN_YEAR) -> DataFrame:
    """A trend line over the year's monthly units for every product name."""
    orders, products = orders_table(spark, folder), products_table(spark, folder)
    named = attach_names(ops.sku_month_units(orders, year), products)
    out = ops.per_product(named)
    return out.select("sku_name", F.col("months").cast("bigint"), "slope", "intercept",
                      "predicted_q2")


def forecast_by_category(spark: SparkSession, folder: str, year: int = TRAIN_YEAR) -> DataFrame:
    """A trend line over the year's monthly units for every product category.

    The category text ``None`` and unknown products have no category and
    are left out, as a fit needs a group to belong to.
    """
    orders, products = orders_table(spark, folder), products_table(spark, folder)
    keyed = attach_categories(ops.sku_month_units(orders, year), products)
    out = ops.per_key(keyed, "category")
    return out.select("category", F.col("months").cast("bigint"), "slope", "intercept",
                      "predicted_q2")


# ------------------------------------------ the same results stated in DuckDB SQL

_MONTHLY = f"""
WITH lines AS (
  SELECT {day_of()} AS order_day, qty_ordered FROM order_detail
), monthly AS (
  SELECT CAST(month(order_day) AS INTEGER) AS month,
         CAST(COALESCE(SUM(qty_ordered), 0) AS BIGINT) AS qty_ordered
  FROM lines WHERE year(order_day) = 2022 GROUP BY 1
), model AS (
  SELECT CASE WHEN COUNT(*) >= 2 THEN regr_slope(qty_ordered, month) END AS slope,
         CASE WHEN COUNT(*) >= 2 THEN regr_intercept(qty_ordered, month) END AS intercept
  FROM monthly
), fitted AS (
  SELECT m.month, m.qty_ordered, s.slope * m.month + s.intercept AS fitted
  FROM monthly m, model s
)"""

MONTHLY_UNITS_SQL = _MONTHLY + "\nSELECT month, qty_ordered FROM monthly ORDER BY month\n"

TREND_FIT_SQL = _MONTHLY + "\nSELECT slope, intercept FROM model\n"

TREND_FITTED_SQL = _MONTHLY + "\nSELECT month, qty_ordered, fitted FROM fitted ORDER BY month\n"

TREND_MAE_SQL = _MONTHLY + """
SELECT round_even(CAST(CAST(AVG(abs(qty_ordered - fitted)) AS VARCHAR) AS DECIMAL(38,10)), 2)::DOUBLE
       AS mae FROM fitted
"""

TREND_RMSE_SQL = _MONTHLY + """
SELECT round_even(CAST(CAST(sqrt(AVG((qty_ordered - fitted) ^ 2)) AS VARCHAR) AS DECIMAL(38,10)), 2)::DOUBLE
       AS rmse FROM fitted
"""

FORECAST_QUARTER_SQL = _MONTHLY + """
SELECT h.month, s.slope * h.x + s.intercept AS predicted_sales
FROM model s, (VALUES ('April', 4), ('May', 5), ('June', 6)) h(month, x)
"""

FORECAST_EXTRAPOLATED_SQL = _MONTHLY + """
SELECT h.month, s.slope * h.x + s.intercept AS predicted_sales
FROM model s, (VALUES ('April', 16), ('May', 17), ('June', 18)) h(month, x)
"""

TREND_DIRECTION_SQL = _MONTHLY + """
SELECT CASE WHEN slope * 6 + intercept > slope * 4 + intercept THEN 'Increasing'
            WHEN slope * 6 + intercept <= slope * 4 + intercept THEN 'Decreasing' END AS trend
FROM model
"""

FORECAST_QUARTER_TOTAL_SQL = _MONTHLY + """
SELECT 'month_of_year' AS basis, 3 * intercept + 15 * slope AS predicted_total FROM model
UNION ALL
SELECT 'continued', 3 * intercept + 51 * slope FROM model
"""

FORECAST_EVERY_YEAR_SQL = f"""
WITH lines AS (
  SELECT {day_of()} AS order_day, qty_ordered FROM order_detail
), monthly AS (
  SELECT year(order_day) AS year, month(order_day) AS month,
         COALESCE(SUM(qty_ordered), 0) AS q
  FROM lines WHERE order_day IS NOT NULL GROUP BY 1, 2
), model AS (
  SELECT year, COUNT(*) AS months,
         CASE WHEN COUNT(*) >= 2 THEN regr_slope(q, month) END AS slope,
         CASE WHEN COUNT(*) >= 2 THEN regr_intercept(q, month) END AS intercept
  FROM monthly GROUP BY year
), err AS (
  SELECT m.year, AVG(abs(m.q - (s.slope * m.month + s.intercept))) AS mae,
         sqrt(AVG((m.q - (s.slope * m.month + s.intercept)) ^ 2)) AS rmse
  FROM monthly m JOIN model s USING (year) GROUP BY m.year
)
SELECT CAST(s.year AS INTEGER) AS year, CAST(s.months AS BIGINT) AS months, s.slope, s.intercept,
       round_even(CAST(CAST(e.mae AS VARCHAR) AS DECIMAL(38,10)), 2)::DOUBLE AS mae,
       round_even(CAST(CAST(e.rmse AS VARCHAR) AS DECIMAL(38,10)), 2)::DOUBLE AS rmse,
       s.slope * 4 + s.intercept AS april, s.slope * 5 + s.intercept AS may,
       s.slope * 6 + s.intercept AS june
FROM model s JOIN err e USING (year)
"""

FORECAST_HORIZON_SQL = f"""
WITH years AS (
  SELECT DISTINCT year({day_of()}) AS y FROM order_detail WHERE {day_of()} IS NOT NULL
)
SELECT CAST(y AS INTEGER) AS train_year, CAST(y + 1 AS INTEGER) AS forecast_year,
       CAST(m AS INTEGER) AS month_id, strftime(make_date(CAST(y + 1 AS INTEGER), m, 1), '%B') AS month,
       CAST(m + 12 AS INTEGER) AS x_continued
FROM years, (VALUES (4), (5), (6)) t(m)
"""

PRODUCT_TREND_FIT_SQL = f"""
WITH lines AS (
  SELECT {day_of()} AS order_day, sku_id, qty_ordered FROM order_detail
), joined AS (
  SELECT month(l.order_day) AS month, l.qty_ordered, p.sku_name
  FROM lines l LEFT JOIN sku_detail p ON l.sku_id = p.product_id
  WHERE year(l.order_day) = 2022
), points AS (
  SELECT sku_name, month, COALESCE(SUM(qty_ordered), 0) AS q
  FROM joined WHERE sku_name IS NOT NULL GROUP BY 1, 2
), model AS (
  SELECT sku_name, COUNT(*) AS months,
         CASE WHEN COUNT(*) >= 2 THEN regr_slope(q, month) END AS slope,
         CASE WHEN COUNT(*) >= 2 THEN regr_intercept(q, month) END AS intercept
  FROM points GROUP BY sku_name
)
SELECT sku_name, CAST(months AS BIGINT) AS months, slope, intercept,
       3 * intercept + 15 * slope AS predicted_q2
FROM model
"""

FORECAST_BY_CATEGORY_SQL = f"""
WITH lines AS (
  SELECT {day_of()} AS order_day, sku_id, qty_ordered FROM order_detail
), joined AS (
  SELECT month(l.order_day) AS month, l.qty_ordered,
         CASE WHEN p.category <> 'None' THEN p.category END AS category
  FROM lines l LEFT JOIN sku_detail p ON l.sku_id = p.product_id
  WHERE year(l.order_day) = 2022
), points AS (
  SELECT category, month, COALESCE(SUM(qty_ordered), 0) AS q
  FROM joined WHERE category IS NOT NULL GROUP BY 1, 2
), model AS (
  SELECT category, COUNT(*) AS months,
         CASE WHEN COUNT(*) >= 2 THEN regr_slope(q, month) END AS slope,
         CASE WHEN COUNT(*) >= 2 THEN regr_intercept(q, month) END AS intercept
  FROM points GROUP BY category
)
SELECT category, CAST(months AS BIGINT) AS months, slope, intercept,
       3 * intercept + 15 * slope AS predicted_q2
FROM model
"""
