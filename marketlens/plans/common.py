"""Building blocks shared by the reports: delivered orders and item rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.timecols import micros_between

DELIVERED = "delivered"


def delivered_orders(orders: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Orders whose status is exactly ``status`` (case and spaces matter)."""
    return orders.where(F.col("order_status") == F.lit(status))


def delivery_micros() -> Column:
    """Microseconds from purchase to delivery at the customer; NULL if either is missing."""
    return micros_between("order_purchase_timestamp", "order_delivered_customer_date")


def is_late() -> Column:
    """Delivered after the estimated date. NULL when either time is missing."""
    return F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")


def late_flag() -> Column:
    """1 for a late delivery, 0 otherwise (a missing time is not late)."""
    return F.when(is_late(), 1).otherwise(0)


def items_per_order(order_items: DataFrame) -> DataFrame:
    """One row per ``order_id`` of the item table with exact sums and counts.

    Collapsing lines before joining them to orders keeps the join output at one
    row per order row, while every per-line measure can still be recovered:
    ``lines`` counts item rows and the sums and counts skip NULLs.
    """
    return order_items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("price").alias("price_sum"),
        F.count("price").alias("price_n"),
        F.sum("freight_value").alias("freight_sum"),
        F.count("freight_value").alias("freight_n"),
    )
