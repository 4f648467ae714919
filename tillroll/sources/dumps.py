"""Ingest SQL dump text: one row per data line, as a distributed job.

A dump is read as lines (``spark.read.text`` or a table of lines); it is
never executed. A data line holds one tuple, either as a whole statement
``INSERT [IGNORE] INTO t [(cols)] VALUES (...);`` or as a bare ``(...),``
line after a shared ``INSERT ... VALUES`` header. DDL, comments, blank lines
and the header itself give no row. Lines are independent, so the parse is
a per-row projection with no shuffle; a repeated line gives a repeated row.

A data line whose values do not split cleanly into exactly the expected
number fails the whole job: a partial load is worse than none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.text import sql_tuple_is_clean, sql_tuple_values, sql_value_text
from tillroll.schemas import CUSTOMER_COLUMNS, ORDER_COLUMNS, PRODUCT_COLUMNS
from tillroll.sources.conform import conform_customers, conform_orders, conform_products

STATEMENT = (r"^\s*INSERT\s+(?:IGNORE\s+)?INTO\s+`?[A-Za-z_][A-Za-z0-9_]*`?\s*"
             r"(?:\([^()]*\)\s*)?VALUES\s*\((.*)\)\s*;?\s*$")
BARE_TUPLE = r"^\s*\((.*)\)\s*[,;]?\s*$"
STARTS_STATEMENT = r"(?i)^\s*INSERT\b"
HEADER_ONLY = r"(?i)^\s*INSERT\s+(?:IGNORE\s+)?INTO\s+\S+\s*(?:\([^()]*\)\s*)?VALUES\s*$"


def read_dump_text(spark: SparkSession, path: str) -> DataFrame:
    """Lines of dump files as (dump_name, line): one row per line, order free."""
    return (spark.read.text(path)
            .select(F.element_at(F.split(F.input_file_name(), "/"), -1).alias("dump_name"),
                    F.col("value").alias("line")))


def tuple_rows(lines: DataFrame, columns: list[str], line_col: str = "line") -> DataFrame:
    """Split every data line into ``columns`` (text, quotes removed, NULL as null).

    Raises on the first data line whose value count differs from
    ``len(columns)`` or that holds anything but separators between values.
    """
    line = F.col(line_col)
    as_statement = F.regexp_extract(line, STATEMENT, 1)
    as_tuple = F.regexp_extract(line, BARE_TUPLE, 1)
    is_statement = line.rlike(STARTS_STATEMENT) & ~line.rlike(HEADER_ONLY)
    is_tuple = ~line.rlike(STARTS_STATEMENT) & line.rlike(BARE_TUPLE)
    body = F.when(is_statement, as_statement).when(is_tuple, as_tuple)
    data = lines.where(is_statement | is_tuple).select(
        line.alias("_line"), body.alias("_body"), line.rlike(STATEMENT).alias("_form_ok"))
    data = data.withColumn("_values", sql_tuple_values(F.col("_body")))
    n = F.size("_values")
    ok = (F.col("_form_ok") | ~F.col("_line").rlike(STARTS_STATEMENT)) & (n == len(columns)) \
        & sql_tuple_is_clean(F.col("_body"), n)
    # A filter is never pruned away, so the check runs whatever is selected later.
    checked = data.where(F.when(ok, F.lit(True)).otherwise(F.raise_error(F.concat(
        F.lit(f"dump line does not hold exactly {len(columns)} values: "), F.col("_line")))))
    return checked.select(*[sql_value_text(F.col("_values")[i]).alias(c)
                            for i, c in enumerate(columns)])


def order_rows(lines: DataFrame) -> DataFrame:
    """Typed order rows from order dump lines (13 values in export order)."""
    return conform_orders(tuple_rows(lines, ORDER_COLUMNS))


def product_rows(lines: DataFrame) -> DataFrame:
    """Typed product rows; NULL and the texts ``nan`` and ``None`` are null in any column."""
    raw = tuple_rows(lines, PRODUCT_COLUMNS)
    raw = raw.select(*[F.when(~F.col(c).isin("nan", "None"), F.col(c)).alias(c)
                       for c in PRODUCT_COLUMNS])
    return conform_products(raw)


def customer_rows(lines: DataFrame) -> DataFrame:
    """Typed customer rows from a header-and-tuples dump (2 values per tuple)."""
    return conform_customers(tuple_rows(lines, CUSTOMER_COLUMNS))
