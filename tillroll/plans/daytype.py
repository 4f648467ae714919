"""Day-type queries over a folder of tables (October to December 2021 by default).

Each query takes ``(spark, folder)`` and returns a lazy DataFrame with
public types (money as DOUBLE). The ``*_SQL`` constants state the same
results in DuckDB's dialect over views named like the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import Period
from tillroll.operators import daytype as ops
from tillroll.plans.oracle_sql import day_of, day_type_of, in_range, mean2, money
from tillroll.sources.tables import orders_table

Q4_2021 = Period.months(2021, [10, 11, 12])
WEEKEND_LABEL = "Weekend"


def _daily(spark: SparkSession, folder: str, period: Period) -> DataFrame:
    return ops.daily_totals(orders_table(spark, folder), period)


def daily_sales(spark: SparkSession, folder: str, period: Period = Q4_2021) -> DataFrame:
    """Pre-discount revenue of each day with orders in the period."""
    return _daily(spark, folder, period).select(
        "order_day", "month_name", "day_type", F.col("daily_total").cast("double"))


def daytype_avg_overall(spark: SparkSession, folder: str, period: Period = Q4_2021) -> DataFrame:
    """Average daily sales per day type over the whole period."""
    overall = ops.overall_averages(_daily(spark, folder, period))
    return overall.select("type", F.col("avg_sales").cast("double"))


def daytype_avg_monthly(spark: SparkSession, folder: str, period: Period = Q4_2021) -> DataFrame:
    """Average daily sales per month and day type, by month name then type."""
    monthly = ops.monthly_averages(_daily(spark, folder, period))
    return monthly.select("month_name", "type", F.col("avg_sales").cast("double"))


def sort_by_month_name(spark: SparkSession, folder: str, period: Period = Q4_2021) -> DataFrame:
    """The monthly averages in code-point order of month name, then type."""
    return daytype_avg_monthly(spark, folder, period).orderBy("month_name", "type")


def daytype_pivot(spark: SparkSession, folder: str, period: Period = Q4_2021) -> DataFrame:
    """One row per month, a column per day type."""
    pivoted = ops.pivot_types(ops.monthly_averages(_daily(spark, folder, period)))
    return pivoted.select("month_name", F.col("Weekday").cast("double"),
                          F.col("Weekend").cast("double"))


def weekend_gap(spark: SparkSession, folder: str, period: Period = Q4_2021) -> DataFrame:
    """Weekend minus weekday average per month, from the rounded averages."""
    gap = ops.weekend_gap(ops.pivot_types(ops.monthly_averages(_daily(spark, folder, period))))
    return gap.select("month_name", *[F.col(c).cast("double") for c in
                                      ("Weekday", "Weekend", "difference")])


def campaign_verdict(spark: SparkSession, folder: str, period: Period = Q4_2021) -> DataFrame:
    """Whether weekend average daily sales beat weekday ones, with the sentence."""
    v = ops.verdict(ops.overall_averages(_daily(spark, folder, period)))
    return v.select(F.col("weekday_avg").cast("double"), F.col("weekend_avg").cast("double"),
                    "effective", "insight")


def lookup_by_label(spark: SparkSession, folder: str, period: Period = Q4_2021,
                    label: str = WEEKEND_LABEL) -> DataFrame:
    """The overall average of the row labelled ``label`` (null if none)."""
    overall = ops.overall_averages(_daily(spark, folder, period))
    return ops.lookup_by_label(overall, "type", label, "avg_sales") \
        .select(F.col("value").cast("double"))


def daytype_by_payment(spark: SparkSession, folder: str, period: Period = Q4_2021) -> DataFrame:
    """Weekend versus weekday average daily sales per payment method over the period.

    A day's total per method sums the lines paid with it; lines without a
    method form the null method. Averages are over days with a total, as
    for the whole table. Rows by payment method (null first), then type.
    """
    daily = ops.daily_totals(orders_table(spark, folder), period, by=["payment_id"])
    avgs = ops.type_averages(daily, ["payment_id"])
    return (avgs.select("payment_id", "type", F.col("avg_sales").cast("double"),
                        F.col("days").cast("bigint"))
            .orderBy(F.col("payment_id").asc_nulls_first(), "type"))


def valid_net_daily_sales(spark: SparkSession, folder: str, period: Period = Q4_2021) -> DataFrame:
    """Daily pre-discount revenue of all lines beside that of valid and of net orders."""
    d = ops.daily_flag_totals(orders_table(spark, folder), period)
    return d.select("order_day", "day_type",
                    *[F.col(c).cast("double") for c in ("daily_total", "valid_total", "net_total")])


def daytype_all_quarters(spark: SparkSession, folder: str) -> DataFrame:
    """The day-type averages of every calendar quarter in the data."""
    q = ops.all_quarters(orders_table(spark, folder))
    return q.select(F.col("year").cast("int"), F.col("quarter").cast("int"), "type",
                    F.col("avg_sales").cast("double"), F.col("days").cast("bigint"))


# ------------------------------------------ the same results stated in DuckDB SQL

_Q4_DAILY = f"""
WITH lines AS (
  SELECT {day_of()} AS order_day, before_discount FROM order_detail
), daily AS (
  SELECT order_day, SUM({money('before_discount')}) AS total
  FROM lines WHERE {in_range('order_day', '2021-10-01', '2022-01-01')}
  GROUP BY order_day
), typed AS (
  SELECT order_day, strftime(order_day, '%B') AS month_name,
         {day_type_of('order_day')} AS day_type, total FROM daily
)"""

DAILY_SALES_SQL = _Q4_DAILY + """
SELECT order_day, month_name, day_type, CAST(total AS DOUBLE) AS daily_total FROM typed
"""

DAYTYPE_AVG_OVERALL_SQL = _Q4_DAILY + f"""
SELECT day_type AS type, CAST({mean2('SUM(total)', 'COUNT(*)')} AS DOUBLE) AS avg_sales
FROM typed WHERE total IS NOT NULL GROUP BY day_type
"""

DAYTYPE_AVG_MONTHLY_SQL = _Q4_DAILY + f"""
SELECT month_name, day_type AS type,
       CAST({mean2('SUM(total)', 'COUNT(*)')} AS DOUBLE) AS avg_sales
FROM typed WHERE total IS NOT NULL GROUP BY month_name, day_type
ORDER BY month_name, type
"""

SORT_BY_MONTH_NAME_SQL = DAYTYPE_AVG_MONTHLY_SQL

_MONTHLY_DEC = _Q4_DAILY + f""", monthly AS (
  SELECT month_name, day_type, {mean2('SUM(total)', 'COUNT(*)')} AS avg_sales
  FROM typed WHERE total IS NOT NULL GROUP BY month_name, day_type
), pivoted AS (
  SELECT month_name,
         MAX(CASE WHEN day_type = 'Weekday' THEN avg_sales END) AS wd,
         MAX(CASE WHEN day_type = 'Weekend' THEN avg_sales END) AS we
  FROM monthly GROUP BY month_name
)"""

DAYTYPE_PIVOT_SQL = _MONTHLY_DEC + """
SELECT month_name, CAST(wd AS DOUBLE) AS "Weekday", CAST(we AS DOUBLE) AS "Weekend" FROM pivoted
"""

WEEKEND_GAP_SQL = _MONTHLY_DEC + """
SELECT month_name, CAST(wd AS DOUBLE) AS "Weekday", CAST(we AS DOUBLE) AS "Weekend",
       CAST(CAST(we AS DECIMAL(38,2)) - CAST(wd AS DECIMAL(38,2)) AS DOUBLE) AS difference
FROM pivoted
"""

_OVERALL_PAIR = _Q4_DAILY + f""", overall AS (
  SELECT day_type, {mean2('SUM(total)', 'COUNT(*)')} AS avg_sales
  FROM typed WHERE total IS NOT NULL GROUP BY day_type
), pair AS (
  SELECT MAX(CASE WHEN day_type = 'Weekday' THEN avg_sales END) AS wd,
         MAX(CASE WHEN day_type = 'Weekend' THEN avg_sales END) AS we
  FROM overall
)"""

CAMPAIGN_VERDICT_SQL = _OVERALL_PAIR + f"""
SELECT CAST(wd AS DOUBLE) AS weekday_avg, CAST(we AS DOUBLE) AS weekend_avg,
       (we > wd) AS effective,
       CASE WHEN we > wd THEN '{ops.EFFECTIVE_TEXT}'
            WHEN NOT (we > wd) THEN '{ops.NOT_EFFECTIVE_TEXT}' END AS insight
FROM pair
"""

LOOKUP_BY_LABEL_SQL = _OVERALL_PAIR + """
SELECT CAST(we AS DOUBLE) AS value FROM pair
"""

DAYTYPE_ALL_QUARTERS_SQL = f"""
WITH lines AS (
  SELECT {day_of()} AS order_day, before_discount FROM order_detail
), daily AS (
  SELECT order_day, SUM({money('before_discount')}) AS total
  FROM lines WHERE order_day IS NOT NULL GROUP BY order_day
)
SELECT CAST(year(order_day) AS INTEGER) AS year, CAST(quarter(order_day) AS INTEGER) AS quarter,
       {day_type_of('order_day')} AS type,
       CAST({mean2('SUM(total)', 'COUNT(*)')} AS DOUBLE) AS avg_sales,
       CAST(COUNT(*) AS BIGINT) AS days
FROM daily WHERE total IS NOT NULL
GROUP BY 1, 2, 3
"""

DAYTYPE_BY_PAYMENT_SQL = f"""
WITH lines AS (
  SELECT {day_of()} AS order_day, payment_id, before_discount FROM order_detail
), daily AS (
  SELECT payment_id, order_day, SUM({money('before_discount')}) AS total
  FROM lines WHERE {in_range('order_day', '2021-10-01', '2022-01-01')}
  GROUP BY payment_id, order_day
)
SELECT payment_id, {day_type_of('order_day')} AS type,
       CAST({mean2('SUM(total)', 'COUNT(*)')} AS DOUBLE) AS avg_sales,
       CAST(COUNT(*) AS BIGINT) AS days
FROM daily WHERE total IS NOT NULL
GROUP BY 1, 2
ORDER BY payment_id ASC NULLS FIRST, type
"""

VALID_NET_DAILY_SALES_SQL = f"""
WITH lines AS (
  SELECT {day_of()} AS order_day, is_valid, is_net, {money('before_discount')} AS amount
  FROM order_detail
)
SELECT order_day, {day_type_of('order_day')} AS day_type,
       CAST(SUM(amount) AS DOUBLE) AS daily_total,
       CAST(SUM(CASE WHEN is_valid = 1 THEN amount END) AS DOUBLE) AS valid_total,
       CAST(SUM(CASE WHEN is_net = 1 THEN amount END) AS DOUBLE) AS net_total
FROM lines WHERE {in_range('order_day', '2021-10-01', '2022-01-01')}
GROUP BY order_day
"""
