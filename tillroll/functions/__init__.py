"""Column expressions shared by the analyses."""

from tillroll.functions.dates import (
    Period, day_of_week, day_type, month_name, order_day, strict_order_ts, weekday_name,
)

__all__ = [
    "Period", "day_of_week", "day_type", "month_name", "order_day",
    "strict_order_ts", "weekday_name",
]
