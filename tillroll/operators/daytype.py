"""Weekend versus weekday: average daily sales over a period.

A day's total is the sum of the measure (pre-discount revenue by default)
over its order lines; a day that has no lines does not exist, and a day
whose values are all null has no total. Averages are taken over those
daily totals, never over calendar days and never as a mean of monthly
means. Money stays DECIMAL until the end, so partitioning never moves a
cent; averages are rounded half away from zero to two decimals.

Plan shape: a scan with the period's date range pushed down, a partial
sum per day inside each task, a shuffle of at most one row per day and
task, then tiny aggregates over the daily table. A hot day or product
never reaches one task with its raw lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import (
    WEEKDAY, WEEKEND, Period, day_type, english_month, month_name,
)
from tillroll.operators.orders import DAY, keep_period, money, with_day

# The verdict sentences of the campaign check.
EFFECTIVE_TEXT = "Weekend sales are HIGHER → Campaign is effective"
NOT_EFFECTIVE_TEXT = "No significant increase in weekend sales"

DAY_TYPES = [WEEKDAY, WEEKEND]
QUARTER_LABEL = "Quarter"


def daily_totals(orders: DataFrame, period: Period | None,
                 measure: str = "before_discount", by: list[str] | None = None) -> DataFrame:
    """One row per day with lines in ``period`` (all valid days when None).

    With ``by`` columns, one row per day and value of those columns.
    Columns: *by, order_day, month_name, day_type, daily_total (DECIMAL,
    null when every value of the day is null), lines.
    """
    by = list(by or [])
    if period is not None:
        orders = keep_period(orders, period)
    days = with_day(orders.select("order_date", measure, *by)).where(F.col(DAY).isNotNull())
    daily = days.groupBy(*by, DAY).agg(
        F.sum(money(measure)).alias("daily_total"),
        F.count(F.lit(1)).alias("lines"),
    )
    return daily.select(
        *by,
        DAY,
        month_name(DAY).alias("month_name"),
        day_type(DAY).alias("day_type"),
        "daily_total",
        "lines",
    )


def daily_flag_totals(orders: DataFrame, period: Period,
                      measure: str = "before_discount") -> DataFrame:
    """Per day in the period: the total over all lines, valid orders and net orders.

    Columns: order_day, day_type, daily_total (all lines), valid_total
    (lines with is_valid = 1), net_total (lines with is_net = 1); each is
    null when no line of its kind has a value.
    """
    rows = with_day(keep_period(orders, period).select("order_date", measure, "is_valid", "is_net"))
    amount = money(measure)
    daily = rows.where(F.col(DAY).isNotNull()).groupBy(DAY).agg(
        F.sum(amount).alias("daily_total"),
        F.sum(F.when(F.col("is_valid") == 1, amount)).alias("valid_total"),
        F.sum(F.when(F.col("is_net") == 1, amount)).alias("net_total"),
    )
    return daily.select(DAY, day_type(DAY).alias("day_type"), "daily_total", "valid_total",
                        "net_total")


def _avg2(c) -> F.Column:
    # Exact decimal mean, half away from zero at the 2nd place.
    return F.round(F.avg(c), 2)


def type_averages(daily: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Mean daily total per day type (and per ``by`` columns).

    Columns: *by, type, avg_sales (DECIMAL, 2 places), days. Only days with
    a total count; a group without one has no row.
    """
    by = list(by or [])
    return (daily.where(F.col("daily_total").isNotNull())
            .groupBy(*by, F.col("day_type").alias("type"))
            .agg(_avg2("daily_total").alias("avg_sales"),
                 F.count(F.lit(1)).alias("days")))


def overall_averages(daily: DataFrame) -> DataFrame:
    """(type, avg_sales) over the whole period."""
    return type_averages(daily).select("type", "avg_sales")


def monthly_averages(daily: DataFrame) -> DataFrame:
    """(month_name, type, avg_sales), ordered by month name then type."""
    return (type_averages(daily, ["month_name"])
            .select("month_name", "type", "avg_sales")
            .orderBy("month_name", "type"))


def pivot_types(monthly: DataFrame) -> DataFrame:
    """One row per month with a Weekday and a Weekend column (null if absent).

    The value list is given, so the schema never depends on the data and
    Spark runs no extra job to discover it.
    """
    return (monthly.groupBy("month_name")
            .pivot("type", DAY_TYPES)
            .agg(F.first("avg_sales")))


def weekend_gap(pivoted: DataFrame) -> DataFrame:
    """Adds difference = Weekend - Weekday, from the rounded averages."""
    return pivoted.withColumn("difference", F.col(WEEKEND) - F.col(WEEKDAY))


def lookup_by_label(table: DataFrame, key: str, label: str, value: str) -> DataFrame:
    """One row: the value of the row whose ``key`` equals ``label`` exactly."""
    return table.agg(F.max(F.when(F.col(key) == F.lit(label), F.col(value))).alias("value"))


def verdict(overall: DataFrame) -> DataFrame:
    """Is the weekend average strictly above the weekday one?

    One row: weekday_avg, weekend_avg, effective (a tie is false, a missing
    type gives null) and the matching insight sentence.
    """
    pair = overall.agg(
        F.max(F.when(F.col("type") == WEEKDAY, F.col("avg_sales"))).alias("weekday_avg"),
        F.max(F.when(F.col("type") == WEEKEND, F.col("avg_sales"))).alias("weekend_avg"),
    )
    effective = F.col("weekend_avg") > F.col("weekday_avg")
    return pair.select(
        "weekday_avg", "weekend_avg",
        effective.alias("effective"),
        F.when(effective, F.lit(EFFECTIVE_TEXT))
         .when(~effective, F.lit(NOT_EFFECTIVE_TEXT)).alias("insight"),
    )


def period_summary(daily: DataFrame, period: Period) -> DataFrame:
    """One row per month of the period plus one for the whole period, in that order.

    Columns: period (month name, or ``Quarter`` for the whole period),
    weekday_avg, weekend_avg, difference; a period without days of a type
    has a null average. Both levels come from one aggregation over the
    daily table (a rollup on the month name); the period's own labels,
    one row each, are joined on so that every period has its row.
    """
    totals = daily.where(F.col("daily_total").isNotNull())
    wd = F.when(F.col("day_type") == WEEKDAY, F.col("daily_total"))
    we = F.when(F.col("day_type") == WEEKEND, F.col("daily_total"))
    rolled = totals.rollup("month_name").agg(
        F.grouping("month_name").alias("is_total"),
        F.round(F.avg(wd), 2).alias("weekday_avg"),
        F.round(F.avg(we), 2).alias("weekend_avg"),
    ).select(
        F.when(F.col("is_total") == 1, F.lit(QUARTER_LABEL))
         .otherwise(F.col("month_name")).alias("period"),
        "weekday_avg", "weekend_avg")
    labels = [english_month(m) for _, m in period.month_numbers()] + [QUARTER_LABEL]
    spark = daily.sparkSession
    periods = spark.createDataFrame([(name, i) for i, name in enumerate(labels)],
                                    "period string, position int")
    # The rolled-up side holds at most one row per month of the period, plus one.
    joined = periods.join(F.broadcast(rolled), "period", "left")
    return joined.orderBy("position").select(
        "period", "weekday_avg", "weekend_avg",
        (F.col("weekend_avg") - F.col("weekday_avg")).alias("difference"))


def all_quarters(orders: DataFrame, measure: str = "before_discount") -> DataFrame:
    """The day-type averages for every (year, quarter) in the data at once.

    Columns: year, quarter, type, avg_sales (DECIMAL), days.
    """
    daily = daily_totals(orders, None, measure)
    daily = daily.withColumn("year", F.year(DAY)).withColumn("quarter", F.quarter(DAY))
    return type_averages(daily, ["year", "quarter"])
