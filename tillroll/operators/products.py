"""Product decline: units per product name and year, and their change.

Semantics: an order line counts for the year of its parsed day. It pairs
with every product row whose ``product_id`` equals its ``sku_id`` exactly,
so a repeated product row counts the line again; a line without a match
(unknown or null ``sku_id``) has a null name. Names compare exactly (case,
spaces and bytes matter) and two ids sharing a name merge.

Plan shape: units are first summed per product id on the fact table,
one conditional sum per year, then unpivoted to (sku_id, year) rows. The
partial aggregate inside each task absorbs hot products (one product may
sit on a large share of all lines), so the shuffle carries at most one
row per product and task. Only those sums meet the product table, whose
join Catalyst plans by size: broadcast while the table is small,
sort-merge when it is not, reusing the sums' partitioning by product id.
The name-level aggregate then shuffles one row per product id and year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import Period
from tillroll.operators.orders import DAY, keep_period, with_day

NO_DATA_TEXT = "No data found for the selected years."


def sums_per_key_and_bucket(rows: DataFrame, key: str, bucket: F.Column, buckets: list[int],
                            value: str, bucket_name: str) -> DataFrame:
    """Sum ``value`` per (key, bucket) for a known, short list of buckets.

    One aggregate keyed by ``key`` alone carries a conditional sum and a
    line count per bucket; the result is then unpivoted to one row per
    (key, bucket) that has lines. Being grouped by ``key`` only, the output
    stays hash-partitioned by it, so a following sort-merge join on
    ``key`` needs no second shuffle. Columns: key, bucket_name, units
    (null when every value is null), lines.
    """
    aggs = []
    for b in buckets:
        hit = bucket == F.lit(b)
        aggs.append(F.sum(F.when(hit, F.col(value))).alias(f"units_{b}"))
        aggs.append(F.count(F.when(hit, F.lit(1))).alias(f"lines_{b}"))
    wide = rows.groupBy(key).agg(*aggs)
    cells = F.array(*[F.struct(F.lit(b).alias(bucket_name), F.col(f"units_{b}").alias("units"),
                               F.col(f"lines_{b}").alias("lines")) for b in buckets])
    return wide.select(key, F.inline(cells)).where(F.col("lines") > 0)


def sku_year_units(orders: DataFrame, years: list[int] | None) -> DataFrame:
    """Units per (sku_id, year) over lines whose day lies in ``years``.

    ``years=None`` keeps every line with a valid day. Columns: sku_id,
    year, units (null when every quantity is null), lines.
    """
    if years is not None:
        orders = keep_period(orders, Period.years(years))
    lines = with_day(orders.select("order_date", "sku_id", "qty_ordered")) \
        .where(F.col(DAY).isNotNull())
    if years is not None:
        return sums_per_key_and_bucket(lines, "sku_id", F.year(DAY), sorted(set(years)),
                                       "qty_ordered", "year")
    return (lines.groupBy("sku_id", F.year(DAY).alias("year"))
            .agg(F.sum("qty_ordered").alias("units"), F.count(F.lit(1)).alias("lines")))


def attach_names(sku_units: DataFrame, products: DataFrame) -> DataFrame:
    """Left join of per-sku sums to product rows: adds ``sku_name``."""
    names = products.select("product_id", "sku_name")
    joined = sku_units.join(names, sku_units["sku_id"] == names["product_id"], "left")
    return joined.drop("product_id")


def name_year_units(orders: DataFrame, products: DataFrame,
                    years: list[int] | None) -> DataFrame:
    """Units per (sku_name, year); unknown products form the null name."""
    named = attach_names(sku_year_units(orders, years), products)
    return (named.groupBy("sku_name", "year")
            .agg(F.sum("units").alias("units"), F.sum("lines").alias("lines")))


def units_for_year(orders: DataFrame, products: DataFrame, year: int,
                   column: str | None = None) -> DataFrame:
    """(sku_name, sales_<year>) for one year, the null name included."""
    column = column or f"sales_{year}"
    return name_year_units(orders, products, [year]) \
        .select("sku_name", F.col("units").alias(column))


def best_first(table: DataFrame, units: str) -> DataFrame:
    """Units descending (null last), ties by name ascending (null first)."""
    return table.orderBy(F.col(units).desc_nulls_last(), F.col("sku_name").asc_nulls_first())


def top_per_year(name_units: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-selling names of each year, with their 1-based rank.

    The rank filter lets Spark keep only the first ``k`` rows per year in
    every task before the shuffle, so a year never lands whole in one task.
    """
    w = Window.partitionBy("year").orderBy(F.col("units").desc_nulls_last(),
                                           F.col("sku_name").asc_nulls_first())
    ranked = name_units.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("year", "rank", "sku_name", "units")


def universe(name_units: DataFrame) -> DataFrame:
    """Distinct names sold in the counted years; null at most once."""
    return name_units.select("sku_name").distinct()


def align(name_units: DataFrame, base: int, current: int) -> DataFrame:
    """(sku_name, sales_<base>, sales_<current>), null where a year has no lines.

    ``name_units`` holds (sku_name, year, units) rows at any grain, per name
    or per product id; they are summed per name in one aggregate. The null
    name never matches a year's total, so its row is all null.
    """
    named = F.col("sku_name").isNotNull()
    return name_units.groupBy("sku_name").agg(
        F.sum(F.when(named & (F.col("year") == base), F.col("units"))).alias(f"sales_{base}"),
        F.sum(F.when(named & (F.col("year") == current), F.col("units"))).alias(f"sales_{current}"),
    )


def yoy(name_units: DataFrame, base: int, current: int,
        base_col: str | None = None, current_col: str | None = None) -> DataFrame:
    """Units per name in two years and current minus base; absent counts as 0.

    The null name (present when some counted line lacks a name) is
    (null, 0, 0, 0), as an outer join on names would leave it.
    """
    base_col = base_col or f"sales_{base}"
    current_col = current_col or f"sales_{current}"
    aligned = align(name_units, base, current)
    b = F.coalesce(F.col(f"sales_{base}"), F.lit(0)).cast("bigint")
    c = F.coalesce(F.col(f"sales_{current}"), F.lit(0)).cast("bigint")
    return aligned.select("sku_name", b.alias(base_col), c.alias(current_col),
                          (c - b).alias("sales_difference"))


def attach_categories(sku_units: DataFrame, products: DataFrame) -> DataFrame:
    """Left join of per-sku sums to product rows: adds ``category``.

    The category text ``None`` (how the product export writes a missing
    category) and unknown products both give the null category.
    """
    cats = products.select("product_id",
                           F.when(F.col("category") != "None", F.col("category")).alias("category"))
    joined = sku_units.join(cats, sku_units["sku_id"] == cats["product_id"], "left")
    return joined.drop("product_id")


def category_yoy(orders: DataFrame, products: DataFrame, base: int, current: int) -> DataFrame:
    """Units per category in two years and their change; absent counts as zero.

    Same counting as the per-name change (a repeated product row counts a
    line again), grouped by category, with the null category reported with
    its real totals: a missing category is a group worth seeing here.
    """
    named = attach_categories(sku_year_units(orders, [base, current]), products)
    agg = named.groupBy("category").agg(
        F.sum(F.when(F.col("year") == base, F.col("units"))).alias("b"),
        F.sum(F.when(F.col("year") == current, F.col("units"))).alias("c"))
    b = F.coalesce(F.col("b"), F.lit(0)).cast("bigint")
    c = F.coalesce(F.col("c"), F.lit(0)).cast("bigint")
    return agg.select("category", b.alias(f"sales_{base}"), c.alias(f"sales_{current}"),
                      (c - b).alias("sales_difference"))


def lowest_first(table: DataFrame) -> DataFrame:
    """Change ascending, ties by name ascending with null first."""
    return table.orderBy(F.col("sales_difference").asc(), F.col("sku_name").asc_nulls_first())


def largest_decrease(table: DataFrame) -> DataFrame:
    """The first row of :func:`lowest_first`, or no row."""
    return lowest_first(table).limit(1)


def decline_sentence(table: DataFrame, base: int, current: int) -> DataFrame:
    """One row with the sentence about the largest decrease, or a no-data message.

    The winner is found with one global ``min`` over a sort key, so it is a
    single aggregate with a partial step in every task.
    """
    key = F.struct(
        F.col("sales_difference").alias("d"),
        F.col("sku_name").isNotNull().alias("named"),
        F.col("sku_name").alias("n"),
        F.col(f"sales_{base}").alias("a"),
        F.col(f"sales_{current}").alias("b"),
    )
    best = table.agg(F.min(key).alias("best"))
    name = F.coalesce(F.col("best.n"), F.lit("None"))
    text = F.concat(
        F.lit("The product with the highest decrease in sales is '"), name,
        F.lit("', with sales dropping from "), F.col("best.a").cast("string"),
        F.lit(f" in {base} to "), F.col("best.b").cast("string"),
        F.lit(f" in {current}, resulting in a difference of "), F.col("best.d").cast("string"),
        F.lit("."))
    return best.select(F.when(F.col("best").isNull(), F.lit(NO_DATA_TEXT))
                       .otherwise(text).alias("insight"))


def sold_sentence(table: DataFrame, base: int, current: int) -> DataFrame:
    """(sku_name, sentence) with each name's two yearly totals in words."""
    name = F.coalesce(F.col("sku_name"), F.lit("None"))
    return table.select("sku_name", F.concat(
        F.lit("Product "), name, F.lit(" sold "), F.col(f"sales_{base}").cast("string"),
        F.lit(f" units in {base} and "), F.col(f"sales_{current}").cast("string"),
        F.lit(f" in {current}.")).alias("sentence"))


def yoy_all_years(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Year-over-year change per name for every pair of consecutive years.

    A pair (Y-1, Y) is reported when both years hold a line with a valid
    day. Each (name, year) total is expanded into two pair rows, once as
    the current year of its own pair and once as the base of the next, so
    one aggregate builds every pair without joining the table to itself.
    Which pairs have lines on both sides is a year-level aggregate of the
    same rows: one row per year, broadcast to filter the pairs.
    """
    sku = sku_year_units(orders, None)
    named = attach_names(sku, products)
    by_name = named.groupBy("sku_name", "year").agg(F.sum("units").alias("units"))
    empty = F.lit(None).cast("bigint")
    pairs = by_name.select("sku_name", F.inline(F.array(
        F.struct(F.col("year").alias("current_year"), empty.alias("b"),
                 F.col("units").alias("c"), F.lit(False).alias("as_base")),
        F.struct((F.col("year") + 1).alias("current_year"), F.col("units").alias("b"),
                 empty.alias("c"), F.lit(True).alias("as_base")))))
    years = (pairs.groupBy("current_year")
             .agg(F.max("as_base").alias("has_base"), F.min("as_base").alias("only_base"))
             .where(F.col("has_base") & ~F.col("only_base"))
             .select("current_year"))
    named_col = F.col("sku_name").isNotNull()
    agg = pairs.groupBy("current_year", "sku_name").agg(
        F.sum(F.when(named_col, F.col("b"))).alias("b"),
        F.sum(F.when(named_col, F.col("c"))).alias("c"))
    agg = agg.join(F.broadcast(years), "current_year", "left_semi")
    b = F.coalesce(F.col("b"), F.lit(0)).cast("bigint")
    c = F.coalesce(F.col("c"), F.lit(0)).cast("bigint")
    return agg.select(
        (F.col("current_year") - 1).alias("base_year"), F.col("current_year"),
        "sku_name", b.alias("sales_base"), c.alias("sales_current"),
        (c - b).alias("sales_difference"))
