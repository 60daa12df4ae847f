"""Approximate reports for very large data: sketches in place of exact distinct counts and sorts.

Each uses a mergeable sketch that Spark combines map-side, so memory per task
stays fixed however large the input grows: HyperLogLog++ for distinct people,
the Greenwald-Khanna quantile summary for percentiles, and frequent-items sketches
for top products.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.exact import fractional_days
from marketlens.plans.common import delivered_orders, delivery_micros
from marketlens.plans.payments import order_totals
from marketlens.sources.schema import Marketplace

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_unique_customers_by_state(m: Marketplace, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct people per customer state among delivered orders."""
    o = delivered_orders(m.orders).select("customer_id")
    c = m.customers.select("customer_id", "customer_unique_id", "customer_state")
    return (
        o.join(c, "customer_id")
        .groupBy("customer_state")
        .agg(F.approx_count_distinct("customer_unique_id", rsd).cast("bigint").alias("approx_unique_customers"))
    )


def approx_delivery_percentiles(m: Marketplace, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Estimated median and 90th percentile of delivery days, with the exact count."""
    d = delivered_orders(m.orders).where(
        F.col("order_purchase_timestamp").isNotNull() & F.col("order_delivered_customer_date").isNotNull()
    )
    days = fractional_days(delivery_micros())
    q = F.percentile_approx(days, [0.5, 0.9], accuracy)
    return d.agg(q.alias("_q"), F.count(F.lit(1)).alias("total_delivered")).select(
        F.col("_q")[0].alias("median_delivery_days"),
        F.col("_q")[1].alias("p90_delivery_days"),
        "total_delivered",
    )


def approx_order_total_quantiles(m: Marketplace, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Estimated deciles 0.1 to 0.9 of the exact per-order payment totals."""
    probs = [round(i / 10, 1) for i in range(1, 10)]
    t = order_totals(m).select(F.col("total").cast("double").alias("total"))
    q = t.agg(F.percentile_approx("total", probs, accuracy).alias("_q"))
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("quantile"), F.col("_q").alias("approx_total"))
    return q.select(F.explode(pairs).alias("_p")).select(
        F.col("_p.quantile").cast("double").alias("quantile"),
        F.col("_p.approx_total").cast("double").alias("approx_total"),
    )


def approx_top_products(m: Marketplace, min_share: float = 0.01) -> DataFrame:
    """Products holding at least ``min_share`` of all order lines, with estimated line counts.

    Each task keeps a frequent-items sketch of bounded size, and only the sketches are merged, however many products
    there are. Estimates are off by at most ``min_share`` / 25 of all lines. A product is reported when its estimated
    share reaches three quarters of ``min_share``, the middle of the band where either answer is acceptable.
    """
    # Fewer than 2 / min_share products can reach the reported share.
    top = f"approx_top_k(product_id, {math.ceil(2 / min_share)}, {math.ceil(100 / min_share)})"
    found = m.order_items.agg(F.expr(top).alias("top"), F.count(F.lit(1)).alias("n")).select("n", F.inline("top"))
    return found.where(F.col("count") >= F.col("n") * F.lit(0.75 * min_share)).select(
        F.col("item").alias("product_id"), F.col("count").cast("bigint").alias("approx_rows")
    )
