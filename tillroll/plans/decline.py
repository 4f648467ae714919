"""Decline queries: product names ranked by their change in units, 2021 to 2022.

Each query takes ``(spark, folder)``; ``*_SQL`` constants state the same
result in DuckDB's dialect over views named like the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import heavy_hitters
from tillroll.operators import products as ops
from tillroll.operators.orders import DAY, with_day
from tillroll.plans.oracle_sql import day_of
from tillroll.sources.tables import orders_table, products_table

BASE_YEAR = 2021
CURRENT_YEAR = 2022
TOP_K = 10


def _tables(spark: SparkSession, folder: str):
    return orders_table(spark, folder), products_table(spark, folder)


def join_orders_products(spark: SparkSession, folder: str) -> DataFrame:
    """Each order line with the name and category of every matching product row.

    A left equi-join on sku_id = product_id. Where the product table is too
    large to broadcast, adaptive execution splits the partitions of hot
    products and of lines without one.
    """
    orders, products = _tables(spark, folder)
    lines = orders.select("order_id", "order_date", "sku_id", "qty_ordered", "before_discount")
    p = products.select("product_id", "sku_name", "category")
    joined = lines.join(p, lines["sku_id"] == p["product_id"], "left")
    return joined.select("order_id", "order_date", "sku_id", "qty_ordered", "before_discount",
                         "product_id", "sku_name", "category")


def _name_units(spark, folder, years):
    orders, products = _tables(spark, folder)
    return ops.name_year_units(orders, products, years)


def _named_sku_units(spark, folder, years):
    # Per-sku sums carrying their name: enough for any per-name aggregate
    # that groups once (alignment, change, distinct names).
    orders, products = _tables(spark, folder)
    return ops.attach_names(ops.sku_year_units(orders, years), products)


def product_units_by_year(spark: SparkSession, folder: str, year: int = BASE_YEAR) -> DataFrame:
    """Units per product name in one year; unknown products under the null name."""
    orders, products = _tables(spark, folder)
    return ops.units_for_year(orders, products, year)


def sort_by_units_desc(spark: SparkSession, folder: str, year: int = BASE_YEAR) -> DataFrame:
    """One year's product totals from best to worst selling."""
    return ops.best_first(product_units_by_year(spark, folder, year), f"sales_{year}")


def top_products(spark: SparkSession, folder: str,
                 years: tuple[int, ...] = (BASE_YEAR, CURRENT_YEAR), k: int = TOP_K) -> DataFrame:
    """The ``k`` best-selling names of each year, with their rank."""
    top = ops.top_per_year(_name_units(spark, folder, list(years)), k)
    return top.select(F.col("year").cast("int"), F.col("rank").cast("int"), "sku_name",
                      F.col("units").cast("bigint"))


def top_products_approx(spark: SparkSession, folder: str,
                        years: tuple[int, ...] = (BASE_YEAR, CURRENT_YEAR), k: int = TOP_K,
                        epsilon: float = 0.001) -> DataFrame:
    """Approximate ``k`` best sellers per year, each estimate within ``epsilon`` of the year's units.

    Units are summed per product first; each task then keeps a bounded
    heavy-hitter summary of names per year, and the summaries are merged
    (see ``tillroll.operators.heavy_hitters``).
    """
    lines = _named_sku_units(spark, folder, list(years))
    top = heavy_hitters.approx_top(lines, "year", "sku_name", "units", k, epsilon)
    return top.select(F.col("year").cast("int"), F.col("rank").cast("int"), "sku_name",
                      F.col("weight").cast("bigint").alias("units"))


def discount_depth_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Mean discount share of the lines of each product category and calendar month.

    A line's share is discount / before_discount; lines without a day, a
    gross amount or a discount value are left out. Shares are summed per
    product and month before categories are attached.
    """
    orders, products = _tables(spark, folder)
    lines = with_day(orders.select("order_date", "sku_id", "before_discount", "discount")).where(
        F.col(DAY).isNotNull() & (F.col("before_discount") != 0) & F.col("discount").isNotNull())
    sums = (lines.groupBy("sku_id", F.year(DAY).alias("year"), F.month(DAY).alias("month"))
            .agg(F.sum(F.col("discount") / F.col("before_discount")).alias("shares"),
                 F.count(F.lit(1)).alias("lines")))
    category = products.select("product_id", F.nullif("category", F.lit("None")).alias("category"))
    return (sums.join(category, sums["sku_id"] == category["product_id"], "left")
            .groupBy("year", "month", "category")
            .agg((F.sum("shares") / F.sum("lines")).alias("avg_discount_share"),
                 F.sum("lines").alias("lines")))


def product_universe(spark: SparkSession, folder: str,
                     base: int = BASE_YEAR, current: int = CURRENT_YEAR) -> DataFrame:
    """Distinct names sold in either year."""
    return ops.universe(_named_sku_units(spark, folder, [base, current]))


def align_periods(spark: SparkSession, folder: str,
                  base: int = BASE_YEAR, current: int = CURRENT_YEAR) -> DataFrame:
    """Each name's two yearly totals side by side, null where a year is missing."""
    return ops.align(_named_sku_units(spark, folder, [base, current]), base, current)


def coalesce_zero(spark: SparkSession, folder: str,
                  base: int = BASE_YEAR, current: int = CURRENT_YEAR) -> DataFrame:
    """The aligned totals with a missing year counted as zero."""
    aligned = align_periods(spark, folder, base, current)
    return aligned.select("sku_name", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                        for c in (f"sales_{base}", f"sales_{current}")])


def yoy_difference(spark: SparkSession, folder: str,
                   base: int = BASE_YEAR, current: int = CURRENT_YEAR) -> DataFrame:
    """Units per name in both years and their change; absent counts as zero."""
    return ops.yoy(_named_sku_units(spark, folder, [base, current]), base, current)


def sort_by_difference(spark: SparkSession, folder: str,
                       base: int = BASE_YEAR, current: int = CURRENT_YEAR) -> DataFrame:
    """All names by change, most negative first."""
    return ops.lowest_first(yoy_difference(spark, folder, base, current))


def top_decreases(spark: SparkSession, folder: str, base: int = BASE_YEAR,
                  current: int = CURRENT_YEAR, k: int = TOP_K) -> DataFrame:
    """The ``k`` lowest changes, growth included when fewer names shrank."""
    return sort_by_difference(spark, folder, base, current).limit(k)


def largest_decrease(spark: SparkSession, folder: str,
                     base: int = BASE_YEAR, current: int = CURRENT_YEAR) -> DataFrame:
    """The single name with the lowest change, if any."""
    return ops.largest_decrease(yoy_difference(spark, folder, base, current))


def decline_insight(spark: SparkSession, folder: str,
                    base: int = BASE_YEAR, current: int = CURRENT_YEAR) -> DataFrame:
    """The largest decrease as one sentence, or the no-data message."""
    return ops.decline_sentence(yoy_difference(spark, folder, base, current), base, current)


def format_text(spark: SparkSession, folder: str,
                base: int = BASE_YEAR, current: int = CURRENT_YEAR) -> DataFrame:
    """A sentence per name giving its two yearly totals."""
    return ops.sold_sentence(yoy_difference(spark, folder, base, current), base, current)


def category_yoy_difference(spark: SparkSession, folder: str,
                            base: int = BASE_YEAR, current: int = CURRENT_YEAR) -> DataFrame:
    """Units per product category in both years and their change, lowest change first."""
    orders, products = _tables(spark, folder)
    out = ops.category_yoy(orders, products, base, current)
    return out.orderBy(F.col("sales_difference").asc(), F.col("category").asc_nulls_first())


def yoy_difference_all_years(spark: SparkSession, folder: str) -> DataFrame:
    """The yearly change per name for every pair of consecutive years."""
    orders, products = _tables(spark, folder)
    out = ops.yoy_all_years(orders, products)
    return out.select(F.col("base_year").cast("int"), F.col("current_year").cast("int"),
                      "sku_name", "sales_base", "sales_current", "sales_difference")


# ------------------------------------------ the same results stated in DuckDB SQL

_JOINED = f"""
WITH lines AS (
  SELECT {day_of()} AS order_day, sku_id, qty_ordered FROM order_detail
), joined AS (
  SELECT year(l.order_day) AS y, l.qty_ordered, p.sku_name
  FROM lines l LEFT JOIN sku_detail p ON l.sku_id = p.product_id
  WHERE l.order_day IS NOT NULL
)"""

JOIN_ORDERS_PRODUCTS_SQL = """
SELECT o.order_id, o.order_date, o.sku_id, o.qty_ordered, o.before_discount,
       p.product_id, p.sku_name, p.category
FROM order_detail o LEFT JOIN sku_detail p ON o.sku_id = p.product_id
"""

PRODUCT_UNITS_BY_YEAR_SQL = _JOINED + """
SELECT sku_name, CAST(SUM(qty_ordered) AS BIGINT) AS sales_2021
FROM joined WHERE y = 2021 GROUP BY sku_name
"""

SORT_BY_UNITS_DESC_SQL = PRODUCT_UNITS_BY_YEAR_SQL.rstrip() + """
ORDER BY sales_2021 DESC NULLS LAST, sku_name ASC NULLS FIRST
"""

TOP_PRODUCTS_SQL = _JOINED + """, units AS (
  SELECT y, sku_name, SUM(qty_ordered) AS units FROM joined
  WHERE y IN (2021, 2022) GROUP BY y, sku_name
), ranked AS (
  SELECT y, sku_name, units, row_number() OVER (
    PARTITION BY y ORDER BY units DESC NULLS LAST, sku_name ASC NULLS FIRST) AS rank
  FROM units
)
SELECT CAST(y AS INTEGER) AS year, CAST(rank AS INTEGER) AS rank, sku_name,
       CAST(units AS BIGINT) AS units
FROM ranked WHERE rank <= 10
"""

PRODUCT_UNIVERSE_SQL = _JOINED + """
SELECT DISTINCT sku_name FROM joined WHERE y IN (2021, 2022)
"""

_YEARS = _JOINED + """, per_year AS (
  SELECT sku_name,
         SUM(qty_ordered) FILTER (WHERE y = 2021) AS s21,
         SUM(qty_ordered) FILTER (WHERE y = 2022) AS s22
  FROM joined WHERE y IN (2021, 2022) GROUP BY sku_name
)"""

ALIGN_PERIODS_SQL = _YEARS + """
SELECT sku_name,
       CAST(CASE WHEN sku_name IS NOT NULL THEN s21 END AS BIGINT) AS sales_2021,
       CAST(CASE WHEN sku_name IS NOT NULL THEN s22 END AS BIGINT) AS sales_2022
FROM per_year
"""

COALESCE_ZERO_SQL = _YEARS + """
SELECT sku_name,
       CAST(COALESCE(CASE WHEN sku_name IS NOT NULL THEN s21 END, 0) AS BIGINT) AS sales_2021,
       CAST(COALESCE(CASE WHEN sku_name IS NOT NULL THEN s22 END, 0) AS BIGINT) AS sales_2022
FROM per_year
"""

_YOY = _YEARS + """, yoy AS (
  SELECT sku_name,
         CAST(COALESCE(CASE WHEN sku_name IS NOT NULL THEN s21 END, 0) AS BIGINT) AS sales_2021,
         CAST(COALESCE(CASE WHEN sku_name IS NOT NULL THEN s22 END, 0) AS BIGINT) AS sales_2022
  FROM per_year
)"""

YOY_DIFFERENCE_SQL = _YOY + """
SELECT sku_name, sales_2021, sales_2022, sales_2022 - sales_2021 AS sales_difference FROM yoy
"""

SORT_BY_DIFFERENCE_SQL = YOY_DIFFERENCE_SQL.rstrip() + """
ORDER BY sales_difference ASC, sku_name ASC NULLS FIRST
"""

TOP_DECREASES_SQL = SORT_BY_DIFFERENCE_SQL.rstrip() + "\nLIMIT 10\n"

LARGEST_DECREASE_SQL = SORT_BY_DIFFERENCE_SQL.rstrip() + "\nLIMIT 1\n"

DECLINE_INSIGHT_SQL = _YOY + f""", best AS (
  SELECT * FROM yoy ORDER BY sales_2022 - sales_2021, sku_name NULLS FIRST LIMIT 1
)
SELECT COALESCE((
  SELECT 'The product with the highest decrease in sales is ''' || COALESCE(sku_name, 'None')
         || ''', with sales dropping from ' || CAST(sales_2021 AS VARCHAR) || ' in 2021 to '
         || CAST(sales_2022 AS VARCHAR) || ' in 2022, resulting in a difference of '
         || CAST(sales_2022 - sales_2021 AS VARCHAR) || '.'
  FROM best), '{ops.NO_DATA_TEXT}') AS insight
"""

FORMAT_TEXT_SQL = _YOY + """
SELECT sku_name, 'Product ' || COALESCE(sku_name, 'None') || ' sold ' || CAST(sales_2021 AS VARCHAR)
       || ' units in 2021 and ' || CAST(sales_2022 AS VARCHAR) || ' in 2022.' AS sentence
FROM yoy
"""

YOY_DIFFERENCE_ALL_YEARS_SQL = _JOINED + """, years AS (
  SELECT DISTINCT y FROM joined
), pairs AS (
  SELECT y AS cy FROM years WHERE y - 1 IN (SELECT y FROM years)
), agg AS (
  SELECT p.cy, j.sku_name,
         SUM(j.qty_ordered) FILTER (WHERE j.y = p.cy - 1) AS sb,
         SUM(j.qty_ordered) FILTER (WHERE j.y = p.cy) AS sc
  FROM pairs p JOIN joined j ON j.y = p.cy - 1 OR j.y = p.cy
  GROUP BY p.cy, j.sku_name
), z AS (
  SELECT cy, sku_name,
         CAST(COALESCE(CASE WHEN sku_name IS NOT NULL THEN sb END, 0) AS BIGINT) AS sb,
         CAST(COALESCE(CASE WHEN sku_name IS NOT NULL THEN sc END, 0) AS BIGINT) AS sc
  FROM agg
)
SELECT CAST(cy - 1 AS INTEGER) AS base_year, CAST(cy AS INTEGER) AS current_year, sku_name,
       sb AS sales_base, sc AS sales_current, sc - sb AS sales_difference
FROM z
"""

CATEGORY_YOY_DIFFERENCE_SQL = f"""
WITH lines AS (
  SELECT {day_of()} AS order_day, sku_id, qty_ordered FROM order_detail
), joined AS (
  SELECT year(l.order_day) AS y, l.qty_ordered,
         CASE WHEN p.category <> 'None' THEN p.category END AS category
  FROM lines l LEFT JOIN sku_detail p ON l.sku_id = p.product_id
  WHERE year(l.order_day) IN (2021, 2022)
), agg AS (
  SELECT category,
         CAST(COALESCE(SUM(qty_ordered) FILTER (WHERE y = 2021), 0) AS BIGINT) AS sales_2021,
         CAST(COALESCE(SUM(qty_ordered) FILTER (WHERE y = 2022), 0) AS BIGINT) AS sales_2022
  FROM joined GROUP BY category
)
SELECT category, sales_2021, sales_2022, sales_2022 - sales_2021 AS sales_difference
FROM agg ORDER BY sales_difference ASC, category ASC NULLS FIRST
"""

DISCOUNT_DEPTH_BY_CATEGORY_SQL = f"""
SELECT CAST(year(o.day) AS INT) AS year, CAST(month(o.day) AS INT) AS month,
       nullif(s.category, 'None') AS category,
       avg(o.discount / o.before_discount) AS avg_discount_share, count(*) AS lines
FROM (SELECT *, {day_of("order_date")} AS day FROM order_detail) o
LEFT JOIN sku_detail s ON o.sku_id = s.product_id
WHERE o.day IS NOT NULL AND o.before_discount <> 0 AND o.discount IS NOT NULL
GROUP BY ALL
"""
