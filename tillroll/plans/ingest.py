"""Load queries: conform raw rows or dump text into freshly recreated catalog tables.

Each load drops and recreates its typed table, then appends every row by
column name, so a rerun after a stop leaves the same table rather than a
doubled one. The queries return the loaded table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.oracle_sql import day_of
from tillroll.schemas import CUSTOMER_SCHEMA, ORDER_SCHEMA, PRODUCT_SCHEMA
from tillroll.sources import conform, dumps
from tillroll.sources.tables import (
    append_table, customers_table, dump_lines_table, orders_table, products_table, qualified,
    recreate_table, run_sql,
)

ORDER_TABLE = "order_detail"
PRODUCT_TABLE = "sku_detail"
CUSTOMER_TABLE = "customer_detail"


def load(rows: DataFrame, table: str, schema) -> DataFrame:
    """Recreate ``table`` empty with ``schema`` and append ``rows`` by name.

    The partitions are written as they are read. A second load into the same
    table makes the result of the first unreadable.
    """
    spark = rows.sparkSession
    recreate_table(spark, table, schema)
    append_table(rows, table)
    return spark.table(qualified(spark, table))


def load_order_lines(spark: SparkSession, folder: str, table: str = ORDER_TABLE) -> DataFrame:
    """Typed order table from the raw order lines: parsed days, decimal money."""
    raw = orders_table(spark, folder)
    return load(conform.conform_orders(raw), table, ORDER_SCHEMA)


def load_products(spark: SparkSession, folder: str, table: str = PRODUCT_TABLE) -> DataFrame:
    """Typed product table: text prices to decimals, missing tokens to null."""
    raw = products_table(spark, folder)
    return load(conform.conform_products(raw), table, PRODUCT_SCHEMA)


def load_customers(spark: SparkSession, folder: str, table: str = CUSTOMER_TABLE) -> DataFrame:
    """Typed customer table, every row kept."""
    raw = customers_table(spark, folder)
    return load(conform.conform_customers(raw), table, CUSTOMER_SCHEMA)


def _dump(spark: SparkSession, folder: str, prefix: str) -> DataFrame:
    lines = dump_lines_table(spark, folder)
    return lines.where(F.col("dump_name").startswith(prefix)).select("line")


def load_order_dump(spark: SparkSession, folder: str, table: str = "order_detail_dump") -> DataFrame:
    """Typed order table from order dump lines, every data line a row."""
    return load(dumps.order_rows(_dump(spark, folder, "order_detail")), table, ORDER_SCHEMA)


def load_sku_dump(spark: SparkSession, folder: str, table: str = "sku_detail_dump") -> DataFrame:
    """Typed product table from product dump lines."""
    return load(dumps.product_rows(_dump(spark, folder, "sku_detail")), table, PRODUCT_SCHEMA)


def load_customer_dump(spark: SparkSession, folder: str,
                       table: str = "customer_detail_dump") -> DataFrame:
    """Typed customer table from a header-and-tuples customer dump."""
    return load(dumps.customer_rows(_dump(spark, folder, "customer_detail")), table,
                CUSTOMER_SCHEMA)


def conform_types(spark: SparkSession, folder: str) -> DataFrame:
    """Product rows coerced to the typed product schema, without writing a table."""
    return conform.conform_products(products_table(spark, folder))


def load_dump_files(spark: SparkSession, path: str, table: str, rows_of, schema) -> DataFrame:
    """Recreate ``table`` and load it from the dump text files under ``path``.

    ``rows_of`` turns dump lines into typed rows (``dumps.order_rows``,
    ``dumps.product_rows`` or ``dumps.customer_rows``).
    """
    return load(rows_of(dumps.read_dump_text(spark, path)), table, schema)


def ingest_insert_dump(spark: SparkSession, path: str, table: str = "sku_detail_files") -> DataFrame:
    """Products from dump files with one ``INSERT [IGNORE] ... VALUES (...);`` per row."""
    return load_dump_files(spark, path, table, dumps.product_rows, PRODUCT_SCHEMA)


def ingest_values_dump(spark: SparkSession, path: str,
                       table: str = "customer_detail_files") -> DataFrame:
    """Customers from dump files with one ``INSERT ... VALUES`` header and a tuple per line."""
    return load_dump_files(spark, path, table, dumps.customer_rows, CUSTOMER_SCHEMA)


# Units per product name in 2022, over the typed tables registered by name: summed per product
# before names are attached, so that no order line takes part in the join.
UNITS_PER_NAME_2022_SPARK_SQL = """
WITH per_product AS (
  SELECT sku_id, sum(qty_ordered) AS units FROM order_detail
  WHERE order_date BETWEEN DATE'2022-01-01' AND DATE'2022-12-31' GROUP BY sku_id
)
SELECT product.sku_name, sum(per_product.units) AS sales_2022
FROM per_product LEFT JOIN sku_detail AS product ON product.product_id = per_product.sku_id
GROUP BY product.sku_name
"""


def sql_over_tables(spark: SparkSession, folder: str,
                    text: str = UNITS_PER_NAME_2022_SPARK_SQL) -> DataFrame:
    """Load the typed order and product tables and run a SQL text over them by name."""
    tables = {
        "order_detail": load_order_lines(spark, folder, "sql_order_detail"),
        "sku_detail": load_products(spark, folder, "sql_sku_detail"),
    }
    return run_sql(spark, text, tables)


# ------------------------------------------ the same results stated in DuckDB SQL

LOAD_ORDER_LINES_SQL = f"""
SELECT order_id, customer_id, {day_of()} AS order_date, sku_id,
       CAST(price AS DECIMAL(18,4)) AS price, qty_ordered,
       CAST(before_discount AS DECIMAL(18,4)) AS before_discount,
       CAST(discount AS DECIMAL(18,4)) AS discount,
       CAST(after_discount AS DECIMAL(18,4)) AS after_discount,
       is_gross, is_valid, is_net, payment_id
FROM order_detail
"""

_PRICE = ("CASE WHEN {c} IS NOT NULL AND {c} NOT IN ('nan', 'None') AND "
          "regexp_full_match({c}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
          "THEN TRY_CAST({c} AS DECIMAL(18,4)) END")

LOAD_PRODUCTS_SQL = f"""
SELECT product_id, sku_name,
       {_PRICE.format(c='original_price')} AS original_price,
       {_PRICE.format(c='discounted_price')} AS discounted_price,
       CASE WHEN category <> 'None' THEN category END AS category
FROM sku_detail
"""

LOAD_CUSTOMERS_SQL = "SELECT customer_id, CAST(created_at AS TIMESTAMP) AS created_at FROM customer_detail"

_TOKEN = "'(?:[^']|'')*'|NULL|[-+]?(?:[0-9]+(?:\\.[0-9]*)?|\\.[0-9]+)(?:[eE][-+]?[0-9]+)?"
_TOKEN_LITERAL = _TOKEN.replace("'", "''")


def _value(i: int) -> str:
    t = f"v[{i}]"
    return (f"(CASE WHEN {t} = 'NULL' THEN NULL WHEN starts_with({t}, '''') "
            f"THEN replace(substr({t}, 2, length({t}) - 2), '''''', '''') ELSE {t} END)")


_ORDER_VALUES = f"""
WITH body AS (
  SELECT regexp_extract(line, 'VALUES\\s*\\((.*)\\)\\s*;?\\s*$', 1) AS b
  FROM dump_lines
  WHERE starts_with(dump_name, 'order_detail') AND regexp_matches(line, '^\\s*INSERT')
), vals AS (
  SELECT regexp_extract_all(b, '{_TOKEN_LITERAL}') AS v FROM body
), t AS (
  SELECT {', '.join(f'{_value(i + 1)} AS c{i + 1}' for i in range(13))} FROM vals
)"""

LOAD_ORDER_DUMP_SQL = _ORDER_VALUES + f"""
SELECT c1 AS order_id, c2 AS customer_id, {day_of('c3')} AS order_date, c4 AS sku_id,
       CAST(c5 AS DECIMAL(18,4)) AS price, CAST(CAST(c6 AS DECIMAL(38,10)) AS BIGINT) AS qty_ordered,
       CAST(c7 AS DECIMAL(18,4)) AS before_discount, CAST(c8 AS DECIMAL(18,4)) AS discount,
       CAST(c9 AS DECIMAL(18,4)) AS after_discount, CAST(c10 AS INTEGER) AS is_gross,
       CAST(c11 AS INTEGER) AS is_valid, CAST(c12 AS INTEGER) AS is_net, c13 AS payment_id
FROM t
"""

_SKU_VALUES = f"""
WITH body AS (
  SELECT regexp_extract(line, 'VALUES\\s*\\((.*)\\)\\s*;?\\s*$', 1) AS b
  FROM dump_lines
  WHERE starts_with(dump_name, 'sku_detail') AND regexp_matches(line, '^\\s*INSERT')
), vals AS (
  SELECT regexp_extract_all(b, '{_TOKEN_LITERAL}') AS v FROM body
), t AS (
  SELECT {', '.join(f"CASE WHEN {_value(i + 1)} NOT IN ('nan', 'None') THEN {_value(i + 1)} END AS c{i + 1}"
                    for i in range(5))} FROM vals
)"""

LOAD_SKU_DUMP_SQL = _SKU_VALUES + f"""
SELECT c1 AS product_id, c2 AS sku_name, {_PRICE.format(c='c3')} AS original_price,
       {_PRICE.format(c='c4')} AS discounted_price, c5 AS category
FROM t
"""

LOAD_CUSTOMER_DUMP_SQL = f"""
WITH body AS (
  SELECT regexp_extract(line, '^\\s*\\((.*)\\)\\s*[,;]?\\s*$', 1) AS b
  FROM dump_lines
  WHERE starts_with(dump_name, 'customer_detail') AND regexp_matches(line, '^\\s*\\(.*\\)\\s*[,;]?\\s*$')
), vals AS (
  SELECT regexp_extract_all(b, '{_TOKEN_LITERAL}') AS v FROM body
), t AS (
  SELECT {_value(1)} AS c1, {_value(2)} AS c2 FROM vals
)
SELECT c1 AS customer_id, CAST(try_strptime(c2, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS created_at
FROM t
"""

CONFORM_TYPES_SQL = LOAD_PRODUCTS_SQL

SQL_OVER_TABLES_SQL = f"""
WITH lines AS (
  SELECT {day_of()} AS order_day, sku_id, qty_ordered FROM order_detail
)
SELECT p.sku_name, CAST(SUM(l.qty_ordered) AS BIGINT) AS sales_2022
FROM lines l LEFT JOIN sku_detail p ON l.sku_id = p.product_id
WHERE year(l.order_day) = 2022
GROUP BY p.sku_name
"""
