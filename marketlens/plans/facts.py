"""The order fact table: one wide row per stored order row.

Accounts, items and payments are each collapsed to one row per key before
they are joined to the orders, so every join is one-to-one per order row and
no order's lines multiply its payments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.exact import fractional_days, money_total
from marketlens.plans.common import delivery_micros, is_late
from marketlens.sources.schema import Marketplace


def _agreed(col: str) -> F.Column:
    """The value all rows share, ignoring NULLs; NULL if none or if they disagree."""
    return F.when(F.min(col) == F.max(col), F.min(col))


def order_fact_table(m: Marketplace) -> DataFrame:
    """Each order row with its person, state, item, payment and delivery measures."""
    accounts = m.customers.groupBy("customer_id").agg(
        _agreed("customer_unique_id").alias("customer_unique_id"),
        _agreed("customer_state").alias("customer_state"),
    )
    items = m.order_items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.sum("price").alias("_price"),
        F.sum("freight_value").alias("_freight"),
    )
    pays = m.order_payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_pays"),
        F.sum("payment_value").alias("_paid"),
    )
    o = m.orders.select(
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        fractional_days(delivery_micros()).alias("delivery_days"),
        is_late().alias("is_late"),
    )
    j = o.join(accounts, "customer_id", "left").join(items, "order_id", "left").join(pays, "order_id", "left")
    return j.select(
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "customer_unique_id",
        "customer_state",
        F.coalesce(F.col("_lines"), F.lit(0)).cast("bigint").alias("item_count"),
        money_total(F.col("_price")).alias("items_price"),
        money_total(F.col("_freight")).alias("items_freight"),
        F.coalesce(F.col("_pays"), F.lit(0)).cast("bigint").alias("payment_count"),
        money_total(F.col("_paid")).alias("payment_total"),
        "delivery_days",
        "is_late",
    )
