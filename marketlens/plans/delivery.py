"""Delivery reports: durations, lateness and their breakdown by state, month and seller.

A delivery's duration is the exact number of microseconds from purchase to
delivery at the customer, summed exactly and shown in days. An order is late
when it arrives after its estimated date, comparing full times; a missing
estimate makes it neither late nor on time, but it stays in the counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.exact import MICROS_PER_DAY, days, div_round, mean_days, micros_sum, pct, wide_int
from marketlens.functions.timecols import micros_between, month_label, month_start
from marketlens.operators.order_stats import continuous_percentiles, grouped_percentiles
from marketlens.plans.common import delivered_orders, delivery_micros, is_late, late_flag
from marketlens.sources.schema import Marketplace


def _timed_deliveries(m: Marketplace) -> DataFrame:
    """Delivered order rows with both a purchase and a delivery time."""
    return delivered_orders(m.orders).where(
        F.col("order_purchase_timestamp").isNotNull() & F.col("order_delivered_customer_date").isNotNull()
    )


def delivery_stats(m: Marketplace) -> DataFrame:
    """One row: mean, shortest and longest delivery in days and the late share.

    The row exists even when there are no deliveries.
    """
    d = _timed_deliveries(m).select(delivery_micros().alias("_us"), late_flag().alias("_late"))
    g = d.agg(
        micros_sum(F.col("_us")).alias("_sum"),
        F.min("_us").alias("_min"),
        F.max("_us").alias("_max"),
        F.coalesce(F.sum("_late"), F.lit(0)).cast("bigint").alias("late_deliveries"),
        F.count(F.lit(1)).alias("total_delivered"),
    )
    return g.select(
        mean_days(F.col("_sum"), F.col("total_delivered")).alias("avg_delivery_days"),
        days(F.col("_min")).alias("min_delivery_days"),
        days(F.col("_max")).alias("max_delivery_days"),
        "late_deliveries",
        "total_delivered",
        pct(F.col("late_deliveries"), F.col("total_delivered")).alias("late_delivery_pct"),
    )


def _interpolated_days(i: int) -> Column:
    """The percentile at index ``i`` of durations in microseconds, as days with one decimal."""
    lo, hi, frac = F.col(f"lo_{i}"), F.col(f"hi_{i}"), F.col(f"frac_{i}")
    # lo + frac·(hi - lo) in units of 1e-10 µs, so the division is exact.
    wide = "decimal(38,0)"
    scaled = (lo.cast(wide) * wide_int(10**10) + (frac * 10**10).cast(wide) * (hi - lo).cast(wide)).cast(wide)
    return div_round(scaled, wide_int(MICROS_PER_DAY * 10**10), 1)


def delivery_percentiles(m: Marketplace) -> DataFrame:
    """Mean, median and 90th percentile of delivery days with the late share.

    Percentiles interpolate linearly between neighbouring order statistics at
    zero-based position ``p · (n - 1)``, computed exactly in microseconds by
    the bucketed order-statistic operator rather than in one task.
    """
    d = _timed_deliveries(m).select(delivery_micros().alias("_us"), late_flag().alias("_late"))
    stats = d.agg(
        micros_sum(F.col("_us")).alias("_sum"),
        F.coalesce(F.sum("_late"), F.lit(0)).cast("bigint").alias("late_deliveries"),
        F.count(F.lit(1)).alias("total_delivered"),
    )
    pc = continuous_percentiles(d, "_us", [0.5, 0.9])
    pcs = pc.select(F.struct(_interpolated_days(0).alias("median"), _interpolated_days(1).alias("p90"))).scalar()
    return stats.select(
        mean_days(F.col("_sum"), F.col("total_delivered")).alias("avg_delivery_days"),
        pcs["median"].alias("median_delivery_days"),
        pcs["p90"].alias("p90_delivery_days"),
        "late_deliveries",
        "total_delivered",
        pct(F.col("late_deliveries"), F.col("total_delivered")).alias("late_delivery_pct"),
    )


def _delivered_with_time(m: Marketplace) -> DataFrame:
    """Delivered order rows with a delivery time (the purchase time may be missing)."""
    return delivered_orders(m.orders).where(F.col("order_delivered_customer_date").isNotNull())


def _lateness_aggs() -> list:
    us = delivery_micros()
    return [
        F.count(F.lit(1)).alias("_total"),
        F.count(F.when(is_late() == F.lit(False), 1)).alias("_on_time"),
        F.count(F.when(is_late(), 1)).alias("_late"),
        micros_sum(us).alias("_us_sum"),
        F.count(us).alias("_us_n"),
    ]


def late_delivery_by_state(m: Marketplace, limit: int | None = 10) -> DataFrame:
    """Top customer states by late share, with on-time and late counts and mean days."""
    c = m.customers.select("customer_id", "customer_state")
    j = _delivered_with_time(m).join(c, "customer_id")
    g = j.groupBy("customer_state").agg(*_lateness_aggs())
    out = g.select(
        "customer_state",
        F.col("_total").alias("total_deliveries"),
        F.col("_on_time").alias("on_time"),
        F.col("_late").alias("late"),
        pct(F.col("_late"), F.col("_total")).alias("late_pct"),
        mean_days(F.col("_us_sum"), F.col("_us_n")).alias("avg_delivery_days"),
    ).orderBy(F.desc_nulls_last("late_pct"), F.asc_nulls_first("customer_state"))
    return out.limit(limit) if limit is not None else out


def monthly_delivery_trend(m: Marketplace, month_as: str = "text") -> DataFrame:
    """Deliveries, mean delivery days and late share per purchase month."""
    month = month_label if month_as == "text" else month_start
    d = _delivered_with_time(m).withColumn("month", month("order_purchase_timestamp"))
    g = d.groupBy("month").agg(*_lateness_aggs())
    return g.select(
        "month",
        F.col("_total").alias("total_orders"),
        mean_days(F.col("_us_sum"), F.col("_us_n")).alias("avg_delivery_days"),
        pct(F.col("_late"), F.col("_total")).alias("late_pct"),
    ).orderBy(F.asc_nulls_first("month"))


def monthly_delivery_trend_ts(m: Marketplace) -> DataFrame:
    """:func:`monthly_delivery_trend` keyed by the month-start timestamp."""
    return monthly_delivery_trend(m, month_as="timestamp")


def state_monthly_delivery(m: Marketplace) -> DataFrame:
    """Deliveries, late count and share, and mean days per customer state and month."""
    c = m.customers.select("customer_id", "customer_state")
    d = _delivered_with_time(m).withColumn("month", month_label("order_purchase_timestamp")).join(c, "customer_id")
    g = d.groupBy("customer_state", "month").agg(*_lateness_aggs())
    return g.select(
        "customer_state",
        "month",
        F.col("_total").alias("total_deliveries"),
        F.col("_late").alias("late"),
        pct(F.col("_late"), F.col("_total")).alias("late_pct"),
        mean_days(F.col("_us_sum"), F.col("_us_n")).alias("avg_delivery_days"),
    )


def seller_delivery_performance(m: Marketplace) -> DataFrame:
    """Delivery speed and lateness per seller over the distinct orders they shipped.

    A seller's order counts once however many of its lines the seller sold:
    the (seller, order, times) combinations are de-duplicated first.
    """
    o = _timed_deliveries(m).select(
        "order_id",
        "order_purchase_timestamp",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    )
    combos = m.order_items.select("order_id", "seller_id").join(o, "order_id").distinct()
    g = combos.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(is_late(), 1)).alias("late_orders"),
        micros_sum(delivery_micros()).alias("_us_sum"),
        F.count(delivery_micros()).alias("_us_n"),
    )
    return g.select(
        "seller_id",
        "orders",
        "late_orders",
        pct(F.col("late_orders"), F.col("orders")).alias("late_pct"),
        mean_days(F.col("_us_sum"), F.col("_us_n")).alias("avg_delivery_days"),
    )


def delivery_estimate_accuracy(m: Marketplace) -> DataFrame:
    """How many days before (or, negative, after) their estimate deliveries arrive, per customer state.

    Mean, extremes and five exact percentiles. All states share one set of value buckets, so the deliveries of a
    state that holds most of them are sorted by many tasks.
    """
    early = micros_between("order_delivered_customer_date", "order_estimated_delivery_date")
    orders = delivered_orders(m.orders).select("customer_id", early.alias("_us")).where("_us is not null")
    rows = orders.join(m.customers.select("customer_id", "customer_state"), "customer_id")
    found = grouped_percentiles(rows, "_us", [0.1, 0.25, 0.5, 0.75, 0.9], ["customer_state"])
    names = ("p10_days", "p25_days", "median_days", "p75_days", "p90_days")
    return found.select(
        "customer_state",
        F.col("n").alias("deliveries"),
        mean_days(F.col("total"), F.col("n")).alias("avg_days"),
        days(F.col("least")).alias("min_days"),
        *[_interpolated_days(i).alias(name) for i, name in enumerate(names)],
        days(F.col("greatest")).alias("max_days"),
    )
