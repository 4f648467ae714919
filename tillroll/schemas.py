"""Schemas of the order, product and customer tables.

Raw schemas are what the exports hold (text dates, double money, text
prices). Typed schemas are what the loaded catalog tables hold: a parsed
day, money as DECIMAL(18,4) so sums are exact whatever the partitioning.
Every field is nullable; the source data carries no constraints.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)

# Order line columns in their export order (positional CSVs and dumps rely
# on this order).
ORDER_COLUMNS = [
    "order_id", "customer_id", "order_date", "sku_id", "price", "qty_ordered",
    "before_discount", "discount", "after_discount", "is_gross", "is_valid",
    "is_net", "payment_id",
]
MONEY_COLUMNS = ["price", "before_discount", "discount", "after_discount"]
FLAG_COLUMNS = ["is_gross", "is_valid", "is_net"]

PRODUCT_COLUMNS = ["product_id", "sku_name", "original_price", "discounted_price", "category"]
CUSTOMER_COLUMNS = ["customer_id", "created_at"]


def _struct(fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_ORDER_SCHEMA = _struct([
    ("order_id", T.StringType()), ("customer_id", T.StringType()),
    ("order_date", T.StringType()), ("sku_id", T.StringType()),
    ("price", T.DoubleType()), ("qty_ordered", T.LongType()),
    ("before_discount", T.DoubleType()), ("discount", T.DoubleType()),
    ("after_discount", T.DoubleType()), ("is_gross", T.IntegerType()),
    ("is_valid", T.IntegerType()), ("is_net", T.IntegerType()),
    ("payment_id", T.StringType()),
])

ORDER_SCHEMA = _struct([
    ("order_id", T.StringType()), ("customer_id", T.StringType()),
    ("order_date", T.DateType()), ("sku_id", T.StringType()),
    ("price", MONEY), ("qty_ordered", T.LongType()),
    ("before_discount", MONEY), ("discount", MONEY), ("after_discount", MONEY),
    ("is_gross", T.IntegerType()), ("is_valid", T.IntegerType()),
    ("is_net", T.IntegerType()), ("payment_id", T.StringType()),
])

RAW_PRODUCT_SCHEMA = _struct([(n, T.StringType()) for n in PRODUCT_COLUMNS])

PRODUCT_SCHEMA = _struct([
    ("product_id", T.StringType()), ("sku_name", T.StringType()),
    ("original_price", MONEY), ("discounted_price", MONEY),
    ("category", T.StringType()),
])

CUSTOMER_SCHEMA = _struct([
    ("customer_id", T.StringType()), ("created_at", T.TimestampNTZType()),
])


def ddl(schema: T.StructType) -> str:
    """Schema as a DDL column list, for CREATE TABLE."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
