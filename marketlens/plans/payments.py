"""Payment reports: methods, installments, high-value orders and reconciliation.

Every payment row counts as stored. An order may be paid in several rows
(vouchers on top of a card payment), so shares of orders per method can total
more than 100 unless they are normalised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.exact import money_mean, money_total, pct
from marketlens.operators.order_stats import continuous_percentiles, values_at_ranks
from marketlens.plans.customers import payments_per_order
from marketlens.sources.schema import Marketplace


def _by_type(m: Marketplace) -> DataFrame:
    return m.order_payments.groupBy("payment_type").agg(
        F.countDistinct("order_id").alias("total_orders"),
        F.sum("payment_value").alias("_v"),
        F.count("payment_value").alias("_n"),
    )


def payment_methods(m: Marketplace) -> DataFrame:
    """Orders, value and mean payment per method, with the share of all paid orders.

    The denominator is the number of distinct paid orders, so an order split
    over two methods counts in both shares.
    """
    paid_orders = m.order_payments.agg(F.countDistinct("order_id")).scalar()
    return (
        _by_type(m)
        .select(
            "payment_type",
            "total_orders",
            money_total(F.col("_v")).alias("total_value"),
            money_mean(F.col("_v"), F.col("_n")).alias("avg_payment_value"),
            pct(F.col("total_orders"), paid_orders).alias("pct_of_orders"),
        )
        .orderBy(F.desc("total_orders"), F.asc_nulls_first("payment_type"))
    )


def payment_methods_normalized(m: Marketplace) -> DataFrame:
    """:func:`payment_methods` with shares of the summed per-method order counts (total 100)."""
    return (
        _by_type(m)
        .select(
            "payment_type",
            "total_orders",
            money_total(F.col("_v")).alias("total_value"),
            money_mean(F.col("_v"), F.col("_n")).alias("avg_payment_value"),
            pct(F.col("total_orders"), F.sum("total_orders").over(Window.partitionBy())).alias("pct_of_orders"),
        )
        .orderBy(F.desc("total_orders"), F.asc_nulls_first("payment_type"))
    )


def installment_distribution(m: Marketplace, payment_type: str = "credit_card") -> DataFrame:
    """Payment rows of one method per number of installments, with value and share."""
    g = (
        m.order_payments.where(F.col("payment_type") == F.lit(payment_type))
        .groupBy("payment_installments")
        .agg(F.count(F.lit(1)).alias("num_transactions"), F.sum("payment_value").alias("_v"))
    )
    return g.select(
        "payment_installments",
        "num_transactions",
        money_total(F.col("_v")).alias("total_value"),
        pct(F.col("num_transactions"), F.sum("num_transactions").over(Window.partitionBy())).alias("pct"),
    ).orderBy(F.asc_nulls_first("payment_installments"))


def order_totals(m: Marketplace) -> DataFrame:
    """Exact payment total per ``order_id`` of the payment table (any status)."""
    return payments_per_order(m.order_payments).select("order_id", F.col("pay_sum").alias("total"))


def _enrich_high_value(m: Marketplace, kept: DataFrame, rounded: bool, limit: int | None) -> DataFrame:
    orders = m.orders.select("order_id", "customer_id", "order_status")
    customers = m.customers.select("customer_id", "customer_state")
    main = m.order_payments.where(F.col("payment_sequential") == 1).select(
        "order_id", "payment_type", "payment_installments"
    )
    j = kept.join(orders, "order_id").join(customers, "customer_id").join(main, "order_id")
    total = F.round(F.col("total"), 2) if rounded else F.col("total")
    out = j.select(
        "order_id",
        total.cast("double").alias("total_payment"),
        "customer_state",
        "order_status",
        "payment_type",
        "payment_installments",
        F.col("total").alias("_exact"),
    ).orderBy(
        F.desc("_exact"),
        F.asc_nulls_first("order_id"),
        F.asc_nulls_first("payment_type"),
        F.asc_nulls_first("payment_installments"),
    )
    if limit is not None:
        out = out.limit(limit)
    return out.drop("_exact")


def high_value_orders(m: Marketplace, quantile: float = 0.9, limit: int | None = 20) -> DataFrame:
    """Orders whose payment total reaches the top share, with state, status and main payment.

    The threshold is the total at zero-based position ``floor(n · quantile)``
    of the ascending totals, found exactly by the bucketed order-statistic
    operator. Every match of the main payment (number 1) gives a row, and an
    order without one drops out.
    """
    totals = order_totals(m)
    rank = F.floor(F.lit(str(quantile)).cast("decimal(20,10)") * F.col("n"))
    threshold = values_at_ranks(totals, "total", [rank]).select("value").scalar()
    kept = totals.where(F.col("total") >= threshold)
    return _enrich_high_value(m, kept, rounded=True, limit=limit)


def high_value_orders_interpolated(m: Marketplace, quantile: float = 0.9, limit: int | None = 20) -> DataFrame:
    """:func:`high_value_orders` above the interpolated percentile of totals, unrounded."""
    totals = order_totals(m)
    pc = continuous_percentiles(totals, "total", [quantile])
    value = F.col("lo_0") + F.col("frac_0") * (F.col("hi_0") - F.col("lo_0"))
    threshold = pc.select(value.alias("t")).scalar()
    kept = totals.where(F.col("total") >= threshold)
    return _enrich_high_value(m, kept, rounded=False, limit=limit)


def payment_item_reconciliation(m: Marketplace) -> DataFrame:
    """Orders whose payments differ from their item prices plus freight.

    Both sides are summed per order first; the two aggregates share their
    partitioning on ``order_id``, so the full outer join adds no shuffle.
    """
    items = m.order_items.groupBy("order_id").agg(
        (F.coalesce(F.sum("price"), F.lit(0)) + F.coalesce(F.sum("freight_value"), F.lit(0))).alias("_items")
    )
    pays = m.order_payments.groupBy("order_id").agg(F.sum("payment_value").alias("_pays"))
    j = items.join(pays, "order_id", "full_outer")
    diff = F.coalesce(F.col("_pays"), F.lit(0)) - F.coalesce(F.col("_items"), F.lit(0))
    return j.where(diff != 0).select(
        "order_id",
        money_total(F.col("_items")).alias("items_total"),
        money_total(F.col("_pays")).alias("payments_total"),
        money_total(diff).alias("difference"),
    )
