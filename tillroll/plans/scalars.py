"""Row-level queries: date parsing and labels, period filters, arithmetic, rounding.

Each query takes ``(spark, folder)``; ``*_SQL`` constants state the same
result in DuckDB's dialect over views named like the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import dates
from tillroll.functions.dates import Period
from tillroll.operators.orders import DAY, keep_period, with_day
from tillroll.plans.oracle_sql import day_of, day_type_of, mean2
from tillroll.schemas import ORDER_COLUMNS
from tillroll.sources.tables import dump_lines_table, orders_table, run_sql

Q4_2021 = Period.months(2021, [10, 11, 12])
YEAR_2022 = Period.year(2022)


def date_from_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every order line with the lenient parse of its date text."""
    o = orders_table(spark, folder)
    return o.select("order_id", "order_date", dates.order_day("order_date").alias("order_day"))


def timestamp_from_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every order line with the strict timestamp parse; malformed text fails the query."""
    stamp = dates.strict_order_ts("order_date")
    # As a filter the check runs even if nobody reads the parsed column.
    o = orders_table(spark, folder).where(stamp.isNotNull() | F.col("order_date").isNull())
    return o.select("order_id", "order_date", stamp.alias("order_ts"))


def filter_months(spark: SparkSession, folder: str, period: Period = Q4_2021) -> DataFrame:
    """Order lines whose day lies in the given months (October to December 2021)."""
    return keep_period(orders_table(spark, folder), period).select(*ORDER_COLUMNS)


def filter_year(spark: SparkSession, folder: str, period: Period = YEAR_2022) -> DataFrame:
    """Order lines whose day lies in one calendar year (2022)."""
    return keep_period(orders_table(spark, folder), period).select(*ORDER_COLUMNS)


def _days(spark: SparkSession, folder: str) -> DataFrame:
    o = with_day(orders_table(spark, folder).select("order_date"))
    return o.where(F.col(DAY).isNotNull()).select(DAY).distinct()


def label_day_type(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct order day labelled Weekend or Weekday."""
    return _days(spark, folder).select(DAY, dates.day_type(DAY).alias("day_type"))


def label_month_name(spark: SparkSession, folder: str, period: Period = Q4_2021) -> DataFrame:
    """Each distinct order day with its month name inside the period, null outside."""
    return _days(spark, folder).select(
        DAY, F.when(period.contains(DAY), dates.month_name(DAY)).alias("month_name"))


def day_of_week(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct order day with 0 for Sunday to 6 for Saturday."""
    return _days(spark, folder).select(DAY, dates.day_of_week(DAY).cast("int").alias("dow"))


def extract_year_month(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct order day with its year and month number."""
    return _days(spark, folder).select(DAY, F.year(DAY).alias("year"),
                                       F.month(DAY).alias("month"))


def extract_year(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct order day with its calendar year."""
    return _days(spark, folder).select(DAY, F.year(DAY).alias("year"))


def extract_month(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct order day with its month number, 1 to 12."""
    return _days(spark, folder).select(DAY, F.month(DAY).alias("month"))


def calendar_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Every order line with year, month number, month name and weekday name."""
    o = with_day(orders_table(spark, folder).select("order_id", "order_date"))
    return o.select("order_id", "order_date", F.year(DAY).alias("year"),
                    F.month(DAY).alias("month_id"), dates.month_name(DAY).alias("month_name"),
                    dates.weekday_name(DAY).alias("day_name"))


def project_alias(spark: SparkSession, folder: str) -> DataFrame:
    """Selected, renamed and derived order columns: the shape reports read.

    order_id; order_day parsed from the text; product_id renamed from
    sku_id; units renamed from qty_ordered; gross and net revenue renamed
    from the money columns; discount_share = discount / before_discount
    (null when the gross is null or zero).
    """
    o = orders_table(spark, folder)
    gross = F.col("before_discount")
    return o.select(
        "order_id",
        dates.order_day("order_date").alias("order_day"),
        F.col("sku_id").alias("product_id"),
        F.col("qty_ordered").alias("units"),
        gross.alias("gross"),
        F.col("after_discount").alias("net"),
        F.when(gross != 0, F.col("discount") / gross).alias("discount_share"),
    )


CTE_COMPOSE_SPARK_SQL = """
WITH lines AS (
  SELECT CASE WHEN substring(order_date, 1, 10) RLIKE '^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}$'
              THEN try_to_date(substring(order_date, 1, 10), 'yyyy-MM-dd') END AS order_day,
         CAST(before_discount AS DECIMAL(18,4)) AS amount
  FROM order_detail
  WHERE order_date >= '2021-10-01' AND order_date < '2022-01-01'
), daily AS (
  SELECT order_day, SUM(amount) AS total FROM lines
  WHERE order_day >= DATE'2021-10-01' AND order_day < DATE'2022-01-01'
  GROUP BY order_day
), typed AS (
  SELECT order_day, date_format(order_day, 'MMMM') AS month_name,
         CASE WHEN dayofweek(order_day) IN (1, 7) THEN 'Weekend' ELSE 'Weekday' END AS type,
         total
  FROM daily WHERE total IS NOT NULL
)
SELECT 'Quarter' AS period, type, CAST(ROUND(AVG(total), 2) AS DOUBLE) AS avg_sales,
       COUNT(*) AS days
FROM typed GROUP BY type
UNION ALL
SELECT month_name, type, CAST(ROUND(AVG(total), 2) AS DOUBLE), COUNT(*)
FROM typed GROUP BY month_name, type
"""


def cte_compose(spark: SparkSession, folder: str) -> DataFrame:
    """One SQL statement whose named steps (lines, daily, typed) feed two levels.

    The daily table is defined once and read twice: per day type over the
    quarter and per month and day type. Columns: period, type, avg_sales, days.
    """
    return run_sql(spark, CTE_COMPOSE_SPARK_SQL, {"order_detail": orders_table(spark, folder)})


def round_money(spark: SparkSession, folder: str) -> DataFrame:
    """after_discount rounded to 2 places, halves away from zero."""
    o = orders_table(spark, folder)
    return o.select("order_id", "after_discount",
                    F.round("after_discount", 2).alias("after_discount_r"))


def round_metric(spark: SparkSession, folder: str) -> DataFrame:
    """discount rounded to 2 places, halves to the even digit."""
    o = orders_table(spark, folder)
    return o.select("order_id", "discount", F.bround("discount", 2).alias("discount_r"))


def column_arithmetic(spark: SparkSession, folder: str) -> DataFrame:
    """Element-wise subtraction, multiplication and addition of order columns."""
    o = orders_table(spark, folder)
    return o.select(
        "order_id",
        (F.col("before_discount") - F.col("discount") - F.col("after_discount")).alias("net_check"),
        (F.col("price") * F.col("qty_ordered")).alias("line_value"),
        (F.col("after_discount") + F.col("discount")).alias("gross_plus"),
    )


def abs_square_sqrt(spark: SparkSession, folder: str) -> DataFrame:
    """Absolute value, square and square root on order money columns."""
    o = orders_table(spark, folder)
    v = F.col("before_discount") - F.col("after_discount") - F.col("discount")
    return o.select("order_id", F.abs(v).alias("abs_v"), F.pow(v, 2).alias("sq_v"),
                    F.sqrt(F.abs("before_discount")).alias("root"))


def replace_text(spark: SparkSession, folder: str) -> DataFrame:
    """Dump lines with every ``INSERT IGNORE`` turned into ``INSERT`` (case-sensitive)."""
    d = dump_lines_table(spark, folder)
    return d.select("line_id", F.replace("line", F.lit("INSERT IGNORE"), F.lit("INSERT"))
                    .alias("line_out"))


# ------------------------------------------ the same results stated in DuckDB SQL

_DAY = day_of()
_COLS = ", ".join(ORDER_COLUMNS)

DATE_FROM_TEXT_SQL = f"SELECT order_id, order_date, {_DAY} AS order_day FROM order_detail"

FILTER_MONTHS_SQL = f"""
SELECT {_COLS} FROM order_detail
WHERE {_DAY} >= DATE '2021-10-01' AND {_DAY} < DATE '2022-01-01'
"""

FILTER_YEAR_SQL = f"""
SELECT {_COLS} FROM order_detail
WHERE {_DAY} >= DATE '2022-01-01' AND {_DAY} < DATE '2023-01-01'
"""

_DAYS = f"WITH days AS (SELECT DISTINCT {_DAY} AS order_day FROM order_detail WHERE {_DAY} IS NOT NULL)"

LABEL_DAY_TYPE_SQL = _DAYS + f"\nSELECT order_day, {day_type_of('order_day')} AS day_type FROM days"

LABEL_MONTH_NAME_SQL = _DAYS + """
SELECT order_day, CASE WHEN order_day >= DATE '2021-10-01' AND order_day < DATE '2022-01-01'
                       THEN strftime(order_day, '%B') END AS month_name FROM days
"""

DAY_OF_WEEK_SQL = _DAYS + "\nSELECT order_day, CAST(dayofweek(order_day) AS INTEGER) AS dow FROM days"

EXTRACT_YEAR_MONTH_SQL = _DAYS + """
SELECT order_day, CAST(year(order_day) AS INTEGER) AS year,
       CAST(month(order_day) AS INTEGER) AS month FROM days
"""

EXTRACT_YEAR_SQL = _DAYS + "\nSELECT order_day, CAST(year(order_day) AS INTEGER) AS year FROM days"

EXTRACT_MONTH_SQL = _DAYS + "\nSELECT order_day, CAST(month(order_day) AS INTEGER) AS month FROM days"

CALENDAR_ATTRIBUTES_SQL = f"""
WITH d AS (SELECT order_id, order_date, {_DAY} AS day FROM order_detail)
SELECT order_id, order_date, CAST(year(day) AS INTEGER) AS year,
       CAST(month(day) AS INTEGER) AS month_id, strftime(day, '%B') AS month_name,
       strftime(day, '%A') AS day_name
FROM d
"""

PROJECT_ALIAS_SQL = f"""
SELECT order_id, {_DAY} AS order_day, sku_id AS product_id, qty_ordered AS units,
       before_discount AS gross, after_discount AS net,
       CASE WHEN before_discount <> 0 THEN discount / before_discount END AS discount_share
FROM order_detail
"""

CTE_COMPOSE_SQL = f"""
WITH lines AS (
  SELECT {_DAY} AS order_day, CAST(before_discount AS DECIMAL(18,4)) AS amount FROM order_detail
), daily AS (
  SELECT order_day, SUM(amount) AS total FROM lines
  WHERE order_day >= DATE '2021-10-01' AND order_day < DATE '2022-01-01' GROUP BY order_day
), typed AS (
  SELECT strftime(order_day, '%B') AS month_name, {day_type_of('order_day')} AS type, total
  FROM daily WHERE total IS NOT NULL
)
SELECT 'Quarter' AS period, type, CAST({mean2('SUM(total)', 'COUNT(*)')} AS DOUBLE) AS avg_sales,
       CAST(COUNT(*) AS BIGINT) AS days
FROM typed GROUP BY type
UNION ALL
SELECT month_name, type, CAST({mean2('SUM(total)', 'COUNT(*)')} AS DOUBLE), CAST(COUNT(*) AS BIGINT)
FROM typed GROUP BY month_name, type
"""

_EXACT = "CAST(CAST({c} AS VARCHAR) AS DECIMAL(38,10))"

ROUND_MONEY_SQL = f"""
SELECT order_id, after_discount,
       CAST(round({_EXACT.format(c='after_discount')}, 2) AS DOUBLE) AS after_discount_r
FROM order_detail
"""

ROUND_METRIC_SQL = f"""
SELECT order_id, discount, CAST(round_even({_EXACT.format(c='discount')}, 2) AS DOUBLE) AS discount_r
FROM order_detail
"""

COLUMN_ARITHMETIC_SQL = """
SELECT order_id, before_discount - discount - after_discount AS net_check,
       price * qty_ordered AS line_value, after_discount + discount AS gross_plus
FROM order_detail
"""

ABS_SQUARE_SQRT_SQL = """
SELECT order_id, abs(before_discount - after_discount - discount) AS abs_v,
       (before_discount - after_discount - discount) ^ 2 AS sq_v,
       sqrt(abs(before_discount)) AS root
FROM order_detail
"""

REPLACE_TEXT_SQL = "SELECT line_id, replace(line, 'INSERT IGNORE', 'INSERT') AS line_out FROM dump_lines"
