"""Row-level steps over order lines: parse the day, keep a period.

Raw order lines carry their date as text. Every analysis keys on the
parsed day (see :func:`tillroll.functions.dates.order_day`); lines with a
null or malformed date fall in no period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.dates import Period, order_day
from tillroll.schemas import MONEY

DAY = "order_day"


def with_day(orders: DataFrame, text_col: str = "order_date", name: str = DAY) -> DataFrame:
    """Add the parsed day of ``text_col`` as ``name``.

    When the column is already a DATE (a loaded, typed table) it is used as is.
    """
    src = orders.schema[text_col].dataType
    day = F.col(text_col) if isinstance(src, T.DateType) else order_day(text_col)
    return orders.withColumn(name, day)


def keep_period(orders: DataFrame, period: Period, text_col: str = "order_date") -> DataFrame:
    """Order lines whose parsed day lies in ``period``; all columns unchanged.

    The string range on the raw text reaches the Parquet scan and skips
    row groups; among the rows it keeps, the day lies in the period
    exactly when the text parses (see ``Period.text_prefilter``), so each
    row is parsed once here.
    """
    src = orders.schema[text_col].dataType
    if isinstance(src, T.DateType):
        return orders.where(period.contains(F.col(text_col)))
    return orders.where(period.text_prefilter(text_col) & order_day(text_col).isNotNull())


def money(c: str) -> F.Column:
    """A money column as DECIMAL(18,4): exact sums, half-up at the 4th place."""
    return F.col(c).cast(MONEY)
