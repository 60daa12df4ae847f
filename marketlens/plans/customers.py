"""Customer reports: states, repeat purchases, lifetime value, cohorts and segments.

"Customers" means two things here, as in the dashboards these reports feed:
an account (``customer_id``) or a person (``customer_unique_id``, who may hold
several accounts). Each report says which it counts. Item and payment rows
are collapsed per order before they are joined to orders, so the joins emit
one row per order row; sums over those rows equal sums over the full
line-level join, repeated rows included.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.exact import cents, div_round, money_mean, money_total, pct
from marketlens.functions.timecols import month_index, month_start
from marketlens.plans.common import delivered_orders, items_per_order
from marketlens.sources.schema import Marketplace


def payments_per_order(order_payments: DataFrame) -> DataFrame:
    """One row per ``order_id`` of the payment table: exact sum and row count."""
    return order_payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("pay_sum"),
        F.count("payment_value").alias("pay_n"),
    )


def _state_orders(m: Marketplace, delivered_only: bool) -> DataFrame:
    orders = delivered_orders(m.orders) if delivered_only else m.orders
    o = orders.select("order_id", "customer_id")
    c = m.customers.select("customer_id", "customer_unique_id", "customer_state")
    return o.join(items_per_order(m.order_items), "order_id").join(c, "customer_id")


def _top(df: DataFrame, by: Column, key: str, limit: int | None) -> DataFrame:
    ordered = df.orderBy(by, F.asc_nulls_first(key))
    return ordered.limit(limit) if limit is not None else ordered


def state_distribution(m: Marketplace, limit: int | None = 10) -> DataFrame:
    """Top customer states by delivered orders, with people, item revenue and share.

    The share's denominator is every delivered order row, with or without
    items or a matching account.
    """
    j = _state_orders(m, delivered_only=True)
    all_delivered = delivered_orders(m.orders).groupBy().agg(F.count(F.lit(1))).scalar()
    g = j.groupBy("customer_state").agg(
        F.countDistinct("customer_unique_id").alias("unique_customers"),
        F.countDistinct("order_id").alias("total_orders"),
        F.sum("price_sum").alias("_rev"),
    )
    out = g.select(
        "customer_state",
        "unique_customers",
        "total_orders",
        money_total(F.col("_rev")).alias("total_revenue"),
        pct(F.col("total_orders"), all_delivered).alias("pct_of_orders"),
    )
    return _top(out, F.desc("total_orders"), "customer_state", limit)


def state_distribution_all_statuses(m: Marketplace, limit: int | None = 10) -> DataFrame:
    """Top customer states by orders of any status; shares are of the sum over all states."""
    j = _state_orders(m, delivered_only=False)
    g = j.groupBy("customer_state").agg(
        F.countDistinct("customer_unique_id").alias("unique_customers"),
        F.countDistinct("order_id").alias("total_orders"),
        F.sum("price_sum").alias("_rev"),
    )
    out = g.select(
        "customer_state",
        "unique_customers",
        "total_orders",
        money_total(F.col("_rev")).alias("total_revenue"),
        pct(F.col("total_orders"), F.sum("total_orders").over(Window.partitionBy())).alias("pct_of_orders"),
    )
    return _top(out, F.desc("total_orders"), "customer_state", limit)


def repeat_purchase_rate(m: Marketplace) -> DataFrame:
    """Histogram of orders per person (any status) with the share of people.

    People without an id form one group: it counts toward the denominator but
    adds no person to its bucket.
    """
    c = m.customers.select("customer_id", "customer_unique_id")
    per_person = (
        m.orders.select("customer_id")
        .join(c, "customer_id")
        .groupBy("customer_unique_id")
        .agg(F.count(F.lit(1)).alias("order_count"))
    )
    g = per_person.groupBy("order_count").agg(
        F.count("customer_unique_id").alias("num_customers"),
        F.count(F.lit(1)).alias("_groups"),
    )
    return g.select(
        "order_count",
        "num_customers",
        pct(F.col("num_customers"), F.sum("_groups").over(Window.partitionBy())).alias("pct_of_customers"),
    ).orderBy("order_count")


def clv_by_state(m: Marketplace, limit: int | None = 10) -> DataFrame:
    """Lifetime value per state from payments of delivered orders.

    ``avg_order_value`` is the mean per payment row; ``clv_per_customer`` is
    the exact payment sum over distinct people.
    """
    o = delivered_orders(m.orders).select("order_id", "customer_id")
    c = m.customers.select("customer_id", "customer_unique_id", "customer_state")
    j = o.join(payments_per_order(m.order_payments), "order_id").join(c, "customer_id")
    g = j.groupBy("customer_state").agg(
        F.countDistinct("customer_unique_id").alias("unique_customers"),
        F.sum("pay_sum").alias("_rev"),
        F.sum("pay_n").alias("_n"),
    )
    out = g.select(
        "customer_state",
        "unique_customers",
        money_total(F.col("_rev")).alias("total_revenue"),
        money_mean(F.col("_rev"), F.col("_n")).alias("avg_order_value"),
        div_round(cents(F.col("_rev")), F.col("unique_customers") * 100, 2).alias("clv_per_customer"),
    )
    return _top(out, F.desc_nulls_last("clv_per_customer"), "customer_state", limit)


def _person_months(m: Marketplace) -> DataFrame:
    """Distinct (person, purchase month start) over all orders, with the person's cohort.

    After de-duplication a person has at most one row per calendar month, so
    the per-person window that finds the first month stays small even for a
    person with a very large number of orders.
    """
    c = m.customers.select("customer_id", "customer_unique_id").where(F.col("customer_unique_id").isNotNull())
    o = m.orders.select("customer_id", "order_purchase_timestamp").where(
        F.col("order_purchase_timestamp").isNotNull()
    )
    pm = (
        o.join(c, "customer_id")
        .select("customer_unique_id", month_start("order_purchase_timestamp").alias("activity_month"))
        .distinct()
    )
    cohort = F.min("activity_month").over(Window.partitionBy("customer_unique_id"))
    return pm.withColumn("cohort_month", cohort).withColumn(
        "elapsed", month_index("activity_month") - month_index("cohort_month")
    )


def cohort_retention(m: Marketplace, max_offset: int = 5) -> DataFrame:
    """Share of each first-purchase cohort active in each of its first months.

    ``month_number`` counts whole calendar months from the cohort month
    (twelve times the years plus the months). Months with no active person
    give no row.
    """
    pm = _person_months(m)
    g = (
        pm.where(F.col("elapsed").between(0, max_offset))
        .groupBy("cohort_month", F.col("elapsed").alias("month_number"))
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    size = F.max(F.when(F.col("month_number") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month")
    )
    return (
        g.withColumn("cohort_size", size)
        .select(
            "cohort_month",
            F.col("month_number").cast("bigint").alias("month_number"),
            "active_customers",
            "cohort_size",
            pct(F.col("active_customers"), F.col("cohort_size")).alias("retention_rate_pct"),
        )
        .orderBy("cohort_month", "month_number")
    )


def cohort_retention_wrapped(m: Marketplace, max_offset: int = 5) -> DataFrame:
    """Cohort retention with the offset read as the month field of the age.

    An activity month 13 months after the cohort reads as offset 1, and rows
    stay separate per activity month, so a (cohort, offset) pair can repeat.
    """
    pm = _person_months(m)
    g = pm.groupBy("cohort_month", "elapsed").agg(F.count(F.lit(1)).alias("active_customers"))
    size = F.max(F.when(F.col("elapsed") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month")
    )
    wrapped = F.pmod(F.col("elapsed"), F.lit(12))
    return (
        g.withColumn("cohort_size", size)
        .where(wrapped <= max_offset)
        .select(
            "cohort_month",
            wrapped.cast("bigint").alias("month_number"),
            "active_customers",
            "cohort_size",
            pct(F.col("active_customers"), F.col("cohort_size")).alias("retention_rate_pct"),
            "elapsed",
        )
        .orderBy("cohort_month", "elapsed")
        .drop("elapsed")
    )


def cohort_revenue_retention(m: Marketplace, max_offset: int = 5) -> DataFrame:
    """Payments made by each first-purchase cohort in each of its first months.

    ``revenue_pct_of_first`` compares a month with the cohort's own first
    month; it is NULL when that month has no payments or they total zero.
    The cohort of a person is found by a grouped minimum, which is combined
    map-side, so a person with very many orders costs one row per task.
    """
    c = m.customers.select("customer_id", "customer_unique_id").where(F.col("customer_unique_id").isNotNull())
    o = m.orders.select("order_id", "customer_id", "order_purchase_timestamp").where(
        F.col("order_purchase_timestamp").isNotNull()
    )
    person_orders = o.join(c, "customer_id").select(
        "order_id", "customer_unique_id", month_start("order_purchase_timestamp").alias("activity_month")
    )
    cohorts = person_orders.groupBy("customer_unique_id").agg(F.min("activity_month").alias("cohort_month"))
    elapsed = month_index("activity_month") - month_index("cohort_month")
    j = (
        person_orders.join(cohorts, "customer_unique_id")
        .where(elapsed.between(0, max_offset))
        .join(payments_per_order(m.order_payments), "order_id")
    )
    g = j.groupBy("cohort_month", elapsed.cast("bigint").alias("month_number")).agg(F.sum("pay_sum").alias("_rev"))
    first = F.max(F.when(F.col("month_number") == 0, F.col("_rev"))).over(Window.partitionBy("cohort_month"))
    return (
        g.withColumn("_first", first)
        .select(
            "cohort_month",
            "month_number",
            money_total(F.col("_rev")).alias("revenue"),
            div_round(cents(F.col("_rev")) * 100, cents(F.col("_first")), 2).alias("revenue_pct_of_first"),
        )
        .orderBy("cohort_month", "month_number")
    )


@dataclass(frozen=True)
class CustomerThresholds:
    """Rules of the customer segments; the first rule that matches wins."""

    vip_orders: int = 3
    vip_spent: float = 500
    loyal_orders: int = 2
    loyal_spent: float = 200
    promising_spent: float = 100


def customer_segments(m: Marketplace, thresholds: CustomerThresholds = CustomerThresholds()) -> DataFrame:
    """Segment people per state by delivered orders and payments.

    One row per (person, state) as stored, so a person who bought from two
    states has two rows. The rules compare the rounded spend.
    """
    t = thresholds
    o = delivered_orders(m.orders).select("order_id", "customer_id", "order_purchase_timestamp")
    c = m.customers.select("customer_id", "customer_unique_id", "customer_state")
    j = o.join(payments_per_order(m.order_payments), "order_id").join(c, "customer_id")
    g = j.groupBy("customer_unique_id", "customer_state").agg(
        F.countDistinct("order_id").alias("total_orders"),
        money_total(F.sum("pay_sum")).alias("total_spent"),
        F.max("order_purchase_timestamp").alias("last_purchase"),
    )
    n, s = F.col("total_orders"), F.col("total_spent")
    segment = (
        F.when((n >= t.vip_orders) & (s >= t.vip_spent), "VIP")
        .when((n >= t.loyal_orders) | (s >= t.loyal_spent), "Loyal")
        .when((n == 1) & (s >= t.promising_spent), "Promising")
        .otherwise("One-Time Buyer")
    )
    return g.withColumn("customer_segment", segment)
