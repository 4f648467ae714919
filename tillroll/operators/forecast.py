"""Monthly units, a least-squares trend line, its errors and its forecast.

Monthly units are the sum of ``qty_ordered`` per calendar month of lines
whose day lies in the year; months without lines are left out, never
filled with zero, and a month whose quantities are all null counts 0.
The line y = slope * x + intercept over x = month number is fitted with
Spark's regression aggregates (``regr_slope``, ``regr_intercept``); with
fewer than two months every model value is null.

Plan shape: one scan with the year's date range pushed down, a partial
sum per month in every task, then aggregates over at most twelve rows per
year (or per product). Model values meet their own months through a
window partitioned by year, which holds at most twelve rows, so no join
or cross product is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import Period, english_month
from tillroll.operators.orders import DAY, keep_period, with_day

INCREASING = "Increasing"
DECREASING = "Decreasing"
QUARTER_MONTHS = (4, 5, 6)


def year_month_units(orders: DataFrame, years: list[int] | None = None) -> DataFrame:
    """(year, month, qty_ordered, lines) for every month with lines."""
    if years is not None:
        orders = keep_period(orders, Period.years(years))
    lines = with_day(orders.select("order_date", "qty_ordered")).where(F.col(DAY).isNotNull())
    return (lines.groupBy(F.year(DAY).alias("year"), F.month(DAY).alias("month"))
            .agg(F.coalesce(F.sum("qty_ordered"), F.lit(0)).cast("bigint").alias("qty_ordered"),
                 F.count(F.lit(1)).alias("lines")))


def monthly_units(orders: DataFrame, year: int) -> DataFrame:
    """(month, qty_ordered) of one year, ascending by month."""
    return (year_month_units(orders, [year])
            .select(F.col("month").cast("int"), "qty_ordered").orderBy("month"))


def _model_columns(x: str, y: str) -> list:
    n = F.count(F.lit(1))
    enough = n >= 2
    return [
        n.alias("months"),
        F.when(enough, F.regr_slope(F.col(y).cast("double"), F.col(x).cast("double"))).alias("slope"),
        F.when(enough, F.regr_intercept(F.col(y).cast("double"), F.col(x).cast("double")))
         .alias("intercept"),
    ]


def fit(points: DataFrame, x: str = "month", y: str = "qty_ordered",
        by: list[str] | None = None) -> DataFrame:
    """Least-squares line per group of ``by`` (one row overall when empty).

    Columns: *by, months (points used), slope, intercept.
    """
    by = list(by or [])
    grouped = points.groupBy(*by) if by else points
    return grouped.agg(*_model_columns(x, y))


def with_fitted(points: DataFrame, by: str = "year", x: str = "month",
                y: str = "qty_ordered") -> DataFrame:
    """Adds slope, intercept and fitted = slope * x + intercept to every point.

    The model is a window aggregate over the points of one ``by`` group,
    which hold at most one row per month.
    """
    w = Window.partitionBy(by)
    n = F.count(F.lit(1)).over(w)
    xs, ys = F.col(x).cast("double"), F.col(y).cast("double")
    slope = F.when(n >= 2, F.regr_slope(ys, xs).over(w))
    intercept = F.when(n >= 2, F.regr_intercept(ys, xs).over(w))
    out = points.withColumn("months", n).withColumn("slope", slope) \
        .withColumn("intercept", intercept)
    return out.withColumn("fitted", F.col("slope") * F.col(x) + F.col("intercept"))


def mae(fitted: F.Column, actual: F.Column) -> F.Column:
    """Mean absolute error, rounded to 2 places with ties to even."""
    return F.bround(F.avg(F.abs(actual - fitted)), 2)


def rmse(fitted: F.Column, actual: F.Column) -> F.Column:
    """Root mean squared error over n points, rounded to 2 places, ties to even."""
    return F.bround(F.sqrt(F.avg(F.pow(actual - fitted, 2))), 2)


def horizon(months: tuple[int, ...] = QUARTER_MONTHS, offset: int = 0) -> F.Column:
    """Array of (month name, x) for the target months; x = month + offset."""
    return F.array(*[F.struct(F.lit(english_month(m)).alias("month"),
                              F.lit(m + offset).alias("x")) for m in months])


def target_months(years: DataFrame, months: tuple[int, ...] = QUARTER_MONTHS,
                  continued_offset: int = 12) -> DataFrame:
    """The forecast months after each training year in ``years`` (column ``year``).

    Columns: train_year, forecast_year, month_id, month (English name), and
    x_continued, the month's index continued past the training year.
    """
    first, last = min(months), max(months)
    rows = years.select(F.col("year").alias("train_year"),
                        F.explode(F.sequence(F.lit(first), F.lit(last))).alias("month_id"))
    rows = rows.where(F.col("month_id").isin(list(months)))
    return rows.select(
        "train_year", (F.col("train_year") + 1).alias("forecast_year"), "month_id",
        F.date_format(F.make_date(F.col("train_year") + 1, F.col("month_id"), F.lit(1)), "MMMM")
         .alias("month"),
        (F.col("month_id") + continued_offset).alias("x_continued"))


def predict(model: DataFrame, months: tuple[int, ...] = QUARTER_MONTHS,
            offset: int = 0, keep: list[str] | None = None) -> DataFrame:
    """One row per target month: (month, predicted_sales) from each model row.

    The target months are expanded from the model row itself, so there is
    no join; the value is the line at x = month + offset, unrounded.
    """
    keep = list(keep or [])
    rows = model.select(*keep, "slope", "intercept", F.inline(horizon(months, offset)))
    return rows.select(*keep, "month",
                       (F.col("slope") * F.col("x") + F.col("intercept")).alias("predicted_sales"))


def direction(model: DataFrame, months: tuple[int, ...] = QUARTER_MONTHS) -> DataFrame:
    """``Increasing`` when the last target month's prediction beats the first's.

    Equal predictions (a flat line) are ``Decreasing``; no model gives null.
    """
    first = F.col("slope") * F.lit(months[0]) + F.col("intercept")
    last = F.col("slope") * F.lit(months[-1]) + F.col("intercept")
    return model.select(F.when(last > first, F.lit(INCREASING))
                        .when(last <= first, F.lit(DECREASING)).alias("trend"))


def quarter_totals(model: DataFrame, months: tuple[int, ...] = QUARTER_MONTHS,
                   continued_offset: int = 12) -> DataFrame:
    """Total predicted units over the target months, on two month indexes.

    ``month_of_year`` evaluates the line at the month numbers themselves;
    ``continued`` at the index continued past the training year.
    """
    def total(offset: int):
        s = None
        for m in months:
            v = F.col("slope") * F.lit(m + offset) + F.col("intercept")
            s = v if s is None else s + v
        return s

    bases = F.array(
        F.struct(F.lit("month_of_year").alias("basis"), total(0).alias("predicted_total")),
        F.struct(F.lit("continued").alias("basis"), total(continued_offset).alias("predicted_total")),
    )
    return model.select(F.inline(bases))


def every_year(orders: DataFrame, months: tuple[int, ...] = QUARTER_MONTHS) -> DataFrame:
    """Fit and score the monthly trend of every year in the data at once.

    Columns: year, months, slope, intercept, mae, rmse and the line at each
    target month (named after the month in lower case).
    """
    fitted = with_fitted(year_month_units(orders, None))
    actual = F.col("qty_ordered").cast("double")
    per_year = fitted.groupBy("year").agg(
        F.first("months").alias("months"), F.first("slope").alias("slope"),
        F.first("intercept").alias("intercept"),
        mae(F.col("fitted"), actual).alias("mae"), rmse(F.col("fitted"), actual).alias("rmse"))
    cols = [(F.col("slope") * F.lit(m) + F.col("intercept")).alias(english_month(m).lower())
            for m in months]
    return per_year.select("year", "months", "slope", "intercept", "mae", "rmse", *cols)


def per_key(keyed_months: DataFrame, key: str = "sku_name",
            months: tuple[int, ...] = QUARTER_MONTHS) -> DataFrame:
    """A trend line for every non-null value of ``key`` at once.

    ``keyed_months`` holds (key, month, units) rows at any grain; they are
    summed per (key, month) first, then one aggregate per key fits the
    line. Columns: key, months, slope, intercept, predicted_q2 (sum of the
    line over the target months).
    """
    points = (keyed_months.where(F.col(key).isNotNull())
              .groupBy(key, "month")
              .agg(F.coalesce(F.sum("units"), F.lit(0)).alias("qty_ordered")))
    model = fit(points, by=[key])
    total = None
    for m in months:
        v = F.col("slope") * F.lit(m) + F.col("intercept")
        total = v if total is None else total + v
    return model.select(key, "months", "slope", "intercept", total.alias("predicted_q2"))


def per_product(named_sku_months: DataFrame, months: tuple[int, ...] = QUARTER_MONTHS) -> DataFrame:
    """A trend line for every non-null product name at once (see :func:`per_key`)."""
    return per_key(named_sku_months, "sku_name", months)


def sku_month_units(orders: DataFrame, year: int) -> DataFrame:
    """(sku_id, month, units) of one year: the per-product pre-aggregate."""
    from tillroll.operators.products import sums_per_key_and_bucket

    lines = with_day(keep_period(orders, Period.year(year))
                     .select("order_date", "sku_id", "qty_ordered"))
    return sums_per_key_and_bucket(lines, "sku_id", F.month(DAY), list(range(1, 13)),
                                   "qty_ordered", "month").drop("lines")
