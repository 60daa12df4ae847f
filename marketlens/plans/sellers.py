"""Seller and product reports: rankings, segments, freight ratios and baskets.

Revenue is item price without freight, over delivered orders. Rankings use
the rounded revenue, as shown. A few sellers hold a large share of all item
rows; every aggregate here is combined map-side before its shuffle, and the
distinct-order counts are spread over (seller, order) keys first, so a hot
seller does not become one hot task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.exact import cents, div_round, money_mean, money_total, pct, wide_int
from marketlens.functions.timecols import month_label
from marketlens.operators.order_stats import global_positions, ntile_of
from marketlens.plans.common import delivered_orders
from marketlens.sources.schema import Marketplace

MAIN_STATES = ("SP", "RJ", "MG")


def _delivered_lines(m: Marketplace) -> DataFrame:
    o = delivered_orders(m.orders).select("order_id", "customer_id", "order_purchase_timestamp")
    return m.order_items.select("order_id", "seller_id", "product_id", "price", "freight_value").join(o, "order_id")


def top_sellers(m: Marketplace, limit: int | None = 10) -> DataFrame:
    """Top sellers by delivered item revenue with orders, items, mean price and freight."""
    g = _delivered_lines(m).groupBy("seller_id").agg(
        F.countDistinct("order_id").alias("total_orders"),
        F.count(F.lit(1)).alias("total_items_sold"),
        F.sum("price").alias("_rev"),
        F.count("price").alias("_n"),
        F.sum("freight_value").alias("_fr"),
    )
    out = g.select(
        "seller_id",
        "total_orders",
        "total_items_sold",
        money_total(F.col("_rev")).alias("total_revenue"),
        money_mean(F.col("_rev"), F.col("_n")).alias("avg_item_price"),
        money_total(F.col("_fr")).alias("total_freight_charged"),
    ).orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_first("seller_id"))
    return out.limit(limit) if limit is not None else out


@dataclass(frozen=True)
class SellerThresholds:
    """Rules of the seller segments; the first rule that matches wins."""

    top_revenue: float = 50000
    top_orders: int = 100
    growing_revenue: float = 10000
    growing_orders: int = 50
    active_orders: int = 10


def seller_segments(m: Marketplace, thresholds: SellerThresholds = SellerThresholds()) -> DataFrame:
    """Every seller with delivered orders, revenue, mean price and segment, revenue descending."""
    t = thresholds
    g = _delivered_lines(m).groupBy("seller_id").agg(
        F.countDistinct("order_id").alias("total_orders"),
        F.sum("price").alias("_rev"),
        F.count("price").alias("_n"),
    )
    rev, n = F.col("total_revenue"), F.col("total_orders")
    segment = (
        F.when((rev >= t.top_revenue) & (n >= t.top_orders), "Top Seller")
        .when((rev >= t.growing_revenue) | (n >= t.growing_orders), "Growing Seller")
        .when(n >= t.active_orders, "Active Seller")
        .otherwise("New / Inactive Seller")
    )
    return (
        g.select(
            "seller_id",
            "total_orders",
            money_total(F.col("_rev")).alias("total_revenue"),
            money_mean(F.col("_rev"), F.col("_n")).alias("avg_price"),
        )
        .withColumn("seller_segment", segment)
        .orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_first("seller_id"))
    )


def _state_seller_revenue(m: Marketplace, states: tuple[str, ...]) -> DataFrame:
    c = m.customers.select("customer_id", "customer_state").where(F.col("customer_state").isin(*states))
    j = _delivered_lines(m).join(c, "customer_id")
    return j.groupBy("customer_state", "seller_id").agg(F.sum("price").alias("_rev"))


def _ranked(
    m: Marketplace,
    states: tuple[str, ...],
    limit: int | None,
    rank_fn: Column,
    with_share: bool,
) -> DataFrame:
    g = _state_seller_revenue(m, states)
    in_state = Window.partitionBy("customer_state")
    if with_share:
        # One row for each of the given states.
        totals = g.groupBy("customer_state").agg(F.sum("_rev").alias("_total"))
        g = g.join(F.broadcast(totals), "customer_state")
    cols = [
        "customer_state",
        "seller_id",
        money_total(F.col("_rev")).alias("revenue"),
        rank_fn.over(in_state.orderBy(F.desc_nulls_last("_rev"))).cast("bigint").alias("state_rank"),
    ]
    if with_share:
        cols.append(pct(cents(F.col("_rev")), cents(F.col("_total"))).alias("state_revenue_share_pct"))
    out = g.select(*cols)
    if limit is not None:
        # A row ranked below the limit has at least `limit` rows of its own
        # state ahead of it, so it can never make the cut; dropping it early
        # lets Spark keep only the top rows of each state.
        out = out.where(F.col("state_rank") <= limit)
    out = out.orderBy("customer_state", "state_rank", F.asc_nulls_first("seller_id"))
    return out.limit(limit) if limit is not None else out


def seller_rank_by_state(m: Marketplace, states: tuple[str, ...] = MAIN_STATES, limit: int | None = 30) -> DataFrame:
    """Sellers ranked by delivered revenue within each main buyer state (ties share, gaps follow)."""
    return _ranked(m, states, limit, F.rank(), with_share=False)


def seller_dense_rank(m: Marketplace, states: tuple[str, ...] = MAIN_STATES, limit: int | None = 30) -> DataFrame:
    """:func:`seller_rank_by_state` with ranks that leave no gaps after ties."""
    return _ranked(m, states, limit, F.dense_rank(), with_share=False)


def seller_share_by_state(
    m: Marketplace, states: tuple[str, ...] = MAIN_STATES, limit: int | None = 30
) -> DataFrame:
    """Seller ranks within the main states plus each seller's share of its state's revenue."""
    return _ranked(m, states, limit, F.rank(), with_share=True)


# Ratios are kept exactly to this many decimals, so sums and means of them do
# not depend on the order in which partitions are merged.
RATIO_DIGITS = 20


def _product_freight(m: Marketplace, min_rows: int) -> DataFrame:
    """Per product: rows, exact mean price and freight, and the exact mean freight ratio.

    ``_ratio_key`` is the mean of per-row freight/price ratios in units of
    1e-20, the unrounded value the quartiles are ordered by.
    """
    i = m.order_items
    ok = F.col("price").isNotNull() & F.col("freight_value").isNotNull() & (F.col("price") != 0)
    wide = "decimal(38,0)"
    scale = wide_int(10**RATIO_DIGITS)
    # freight/price rounded half up to RATIO_DIGITS decimals, as an integer.
    num = cents(F.col("freight_value")) * scale
    den = cents(F.col("price"))
    x = num * 2 + den
    ratio = F.when(ok, ((x - x % (den * 2)) / (den * 2)).cast(wide))
    g = i.groupBy("product_id").agg(
        F.count("order_id").alias("times_ordered"),
        F.sum("price").alias("_p"),
        F.count("price").alias("_pn"),
        F.sum("freight_value").alias("_f"),
        F.count("freight_value").alias("_fn"),
        F.sum(ratio).alias("_rs"),
        F.count(ratio).alias("_rn"),
    )
    g = g.where(F.col("times_ordered") >= min_rows)
    key = F.when(F.col("_rn") > 0, ((F.col("_rs") - F.col("_rs") % F.col("_rn")) / F.col("_rn")).cast(wide))
    return g.select(
        "product_id",
        "times_ordered",
        money_mean(F.col("_p"), F.col("_pn")).alias("avg_price"),
        money_mean(F.col("_f"), F.col("_fn")).alias("avg_freight"),
        div_round(F.col("_rs") * 100, F.col("_rn") * scale, 2).alias("freight_to_price_pct"),
        key.alias("_ratio_key"),
    )


def freight_ratio(m: Marketplace, min_rows: int = 5, limit: int | None = 20) -> DataFrame:
    """Products whose freight is highest relative to price: mean of per-row ratios, in percent."""
    out = (
        _product_freight(m, min_rows)
        .drop("_ratio_key")
        .orderBy(F.desc_nulls_last("freight_to_price_pct"), F.asc_nulls_first("product_id"))
    )
    return out.limit(limit) if limit is not None else out


def freight_quartiles(m: Marketplace, min_rows: int = 5, limit: int | None = 20) -> DataFrame:
    """:func:`freight_ratio` plus each product's quartile among all qualifying products.

    Quartiles follow ``ntile(4)`` over the unrounded ratio ascending (NULL
    first, ties by product id) and are assigned before the limit. Positions
    come from the bucketed position operator, not a single-task window.
    """
    p = _product_freight(m, min_rows)
    pos = global_positions(p, "_ratio_key", ["product_id"])
    out = pos.select(
        "product_id",
        "times_ordered",
        "avg_price",
        "avg_freight",
        "freight_to_price_pct",
        ntile_of(F.col("position"), F.col("_n"), 4).alias("freight_quartile"),
    ).orderBy(F.desc_nulls_last("freight_to_price_pct"), F.asc_nulls_first("product_id"))
    return out.limit(limit) if limit is not None else out


def seller_monthly_revenue(m: Marketplace) -> DataFrame:
    """Delivered item rows, distinct orders and revenue per seller and purchase month."""
    j = _delivered_lines(m).withColumn("month", month_label("order_purchase_timestamp"))
    return j.groupBy("seller_id", "month").agg(
        F.count(F.lit(1)).alias("items"),
        F.countDistinct("order_id").alias("orders"),
        money_total(F.sum("price")).alias("revenue"),
    )


def product_pair_counts(m: Marketplace, min_orders: int = 2) -> DataFrame:
    """Pairs of different products bought in the same orders, with the number of such orders.

    Each order is first reduced to its distinct products, so a basket that
    repeats one product many times adds nothing; a pair is then counted once
    per order and kept when it occurs in at least ``min_orders`` orders.
    """
    baskets = m.order_items.where(F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()
    # A pair can't be more frequent than its rarer product.
    often = baskets.groupBy("product_id").count().where(F.col("count") >= min_orders)
    baskets = baskets.join(often.select("product_id"), "product_id", "left_semi")
    a = baskets.select("order_id", F.col("product_id").alias("product_a"))
    b = baskets.select("order_id", F.col("product_id").alias("product_b"))
    pairs = a.join(b, "order_id").where(F.col("product_a") < F.col("product_b"))
    return (
        pairs.groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders_together"))
        .where(F.col("orders_together") >= min_orders)
    )
