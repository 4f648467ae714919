"""Conform raw rows to the typed order, product and customer tables.

Raw values arrive as the exports hold them: dates as text, money as
doubles or text, product prices as text with missing-value tokens. Every
row is kept; values that cannot be read become null, never a dropped row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.dates import order_day, wall_clock
from tillroll.schemas import (
    CUSTOMER_SCHEMA, FLAG_COLUMNS, MONEY, MONEY_COLUMNS, ORDER_SCHEMA, PRODUCT_SCHEMA,
)

# Texts the product exports use for a missing value.
MISSING_TOKENS = ["nan", "None"]
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _is_text(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, T.StringType)


def whole_number(c: Column, text: bool) -> Column:
    """An integer value; text goes through a decimal so ``2.0`` reads as 2."""
    return c.cast(T.DecimalType(38, 10)).cast("bigint") if text else c.cast("bigint")


def conform_orders(raw: DataFrame) -> DataFrame:
    """Typed order lines: parsed day, DECIMAL(18,4) money, every row kept.

    Text columns are copied unchanged (no trimming); a double becomes the
    decimal of its shortest text, rounded half up at the 4th place.
    """
    cols = []
    for f in ORDER_SCHEMA.fields:
        c = F.col(f.name)
        if f.name == "order_date":
            c = c if isinstance(raw.schema[f.name].dataType, T.DateType) else order_day(c)
        elif f.name in MONEY_COLUMNS:
            c = c.cast(MONEY)
        elif f.name == "qty_ordered":
            c = whole_number(c, _is_text(raw, f.name))
        elif f.name in FLAG_COLUMNS:
            c = whole_number(c, _is_text(raw, f.name)).cast("int")
        cols.append(c.cast(f.dataType).alias(f.name))
    return raw.select(*cols)


def conform_types(raw: DataFrame, schema: T.StructType,
                  null_tokens: dict[str, list[str]] | None = None) -> DataFrame:
    """Coerce ``raw``'s columns (matched by name) to ``schema``'s types.

    ``null_tokens`` names, per column, the exact texts that mean "missing"
    and become null before conversion. Text into a number must denote a
    decimal number, else it is null; text into text is copied unchanged.
    Every row is kept.
    """
    null_tokens = null_tokens or {}
    cols = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        text_in = isinstance(raw.schema[f.name].dataType, T.StringType)
        tokens = null_tokens.get(f.name, [])
        if text_in and tokens:
            c = F.when(~c.isin(tokens), c)
        if text_in and isinstance(f.dataType, (T.DecimalType, T.DoubleType, T.FloatType)):
            c = F.when(c.rlike(DECIMAL_TEXT), c.try_cast(f.dataType))
        elif text_in and isinstance(f.dataType, (T.LongType, T.IntegerType, T.ShortType)):
            c = F.when(c.rlike(DECIMAL_TEXT), c.try_cast(T.DecimalType(38, 10)))
        cols.append(c.cast(f.dataType).alias(f.name))
    return raw.select(*cols)


# Texts that mean "missing" in each product column.
PRODUCT_NULL_TOKENS = {
    "original_price": MISSING_TOKENS + [""],
    "discounted_price": MISSING_TOKENS + [""],
    "category": ["None"],
}


def conform_products(raw: DataFrame) -> DataFrame:
    """Typed product rows: text prices to decimals, missing tokens to null, names untouched."""
    return conform_types(raw, PRODUCT_SCHEMA, PRODUCT_NULL_TOKENS)


def conform_customers(raw: DataFrame) -> DataFrame:
    """Typed customer rows: the creation time as a timestamp without zone."""
    created = F.col("created_at")
    if _is_text(raw, "created_at"):
        created = wall_clock(created)
    return raw.select(F.col("customer_id").cast("string").alias("customer_id"),
                      created.cast(CUSTOMER_SCHEMA["created_at"].dataType).alias("created_at"))
