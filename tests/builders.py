"""Row builders for small hand-made order and product tables."""

from __future__ import annotations

ORDER_DDL = ("order_id string, customer_id string, order_date string, sku_id string, "
             "price double, qty_ordered bigint, before_discount double, discount double, "
             "after_discount double, is_gross int, is_valid int, is_net int, payment_id string")
PRODUCT_DDL = ("product_id string, sku_name string, original_price string, "
               "discounted_price string, category string")


def order_row(sku, day, qty, gross, order_id="O1"):
    """A raw order line with only the fields the analyses read filled in."""
    return (order_id, "C1", day, sku, None, qty, gross, 0.0, gross, 1, 1, 1, "PM01")


def product_row(pid, name, price="10", category="Home"):
    return (pid, name, price, price, category)
