"""Sales reports: headline totals, order status, monthly revenue series and
purchase-time patterns.

Every report takes the typed :class:`~marketlens.sources.schema.Marketplace`
and returns a lazy DataFrame. Money is summed as exact cents; means and shares
use :func:`~marketlens.functions.exact.div_round`. Windows here run over one
row per month or per small group (status, weekday, hour), never over orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.exact import cents, div_round, mean_days, micros_sum, money_mean, money_total, pct
from marketlens.functions.timecols import (
    hour_label,
    month_label,
    month_start,
    weekday_name,
    weekday_number,
)
from marketlens.plans.common import (
    delivered_orders,
    delivery_micros,
    items_per_order,
    late_flag,
)
from marketlens.sources.schema import Marketplace


def _all() -> Window:
    """The window over all rows of a small grouped result."""
    return Window.partitionBy()


def _delivered_items(m: Marketplace, month_as: str = "text") -> DataFrame:
    """Delivered orders joined to their item rows: ``month``, ids, price and freight."""
    month = month_label if month_as == "text" else month_start
    orders = delivered_orders(m.orders).select(
        "order_id", "customer_id", month("order_purchase_timestamp").alias("month")
    )
    items = m.order_items.select("order_id", "seller_id", "product_id", "price", "freight_value")
    return orders.join(items, "order_id")


def overview_kpis(m: Marketplace) -> DataFrame:
    """One row of totals over delivered orders joined to their items.

    Distinct orders, accounts (``customer_id``), sellers and products; exact
    revenue and freight; mean price and freight per item row. The row exists
    even when nothing matches.
    """
    orders = delivered_orders(m.orders).select("order_id", "customer_id")
    # Orders, accounts and money need one row per order; sellers and products only their distinct pairs.
    sold = orders.join(items_per_order(m.order_items), "order_id")
    pairs = m.order_items.join(orders.select("order_id"), "order_id", "left_semi").select("seller_id", "product_id").distinct()
    wares = pairs.agg(
        F.struct(F.countDistinct("seller_id").alias("sellers"), F.countDistinct("product_id").alias("products"))
    ).scalar()
    price, freight = F.sum("price_sum"), F.sum("freight_sum")
    return sold.agg(
        F.countDistinct("order_id").alias("total_orders"),
        F.countDistinct("customer_id").alias("total_customers"),
        money_total(price).alias("total_revenue"),
        money_total(freight).alias("total_freight"),
        money_mean(price, F.coalesce(F.sum("price_n"), F.lit(0))).alias("avg_product_price"),
        money_mean(freight, F.coalesce(F.sum("freight_n"), F.lit(0))).alias("avg_freight_value"),
    ).select(
        "total_orders",
        "total_customers",
        wares["sellers"].alias("total_sellers"),
        wares["products"].alias("total_products"),
        "total_revenue",
        "total_freight",
        "avg_product_price",
        "avg_freight_value",
    )


def order_status_breakdown(m: Marketplace) -> DataFrame:
    """Rows per order status (as stored, any status) with the share of all rows."""
    g = m.orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("order_count"))
    return g.select(
        "order_status",
        "order_count",
        pct(F.col("order_count"), F.sum("order_count").over(_all())).alias("pct_of_total"),
    ).orderBy(F.desc("order_count"), F.asc("order_status"))


def monthly_revenue(m: Marketplace) -> DataFrame:
    """Delivered orders per purchase month: distinct orders, item revenue and mean item price.

    ``avg_order_value`` is the mean price per item row, not per order.
    """
    j = _delivered_items(m)
    return (
        j.groupBy("month")
        .agg(
            F.countDistinct("order_id").alias("total_orders"),
            F.sum("price").alias("_rev"),
            F.count("price").alias("_n"),
        )
        .select(
            "month",
            "total_orders",
            money_total(F.col("_rev")).alias("monthly_revenue"),
            money_mean(F.col("_rev"), F.col("_n")).alias("avg_order_value"),
        )
        .orderBy("month")
    )


def weekday_pattern(m: Marketplace) -> DataFrame:
    """Orders of any status per weekday of purchase, with the share of all orders.

    ``dow_num`` is text with ``'0'`` for Sunday; a missing purchase time forms
    one row with both labels NULL.
    """
    ts = F.col("order_purchase_timestamp")
    g = m.orders.groupBy(
        weekday_name(ts).alias("day_of_week"), weekday_number(ts).cast("string").alias("dow_num")
    ).agg(F.count(F.lit(1)).alias("total_orders"))
    return g.select(
        "day_of_week",
        "dow_num",
        "total_orders",
        pct(F.col("total_orders"), F.sum("total_orders").over(_all())).alias("pct"),
    ).orderBy("dow_num")


def hourly_pattern(m: Marketplace) -> DataFrame:
    """Orders of any status per clock hour of purchase, as ``'00'`` to ``'23'``."""
    return (
        m.orders.groupBy(hour_label("order_purchase_timestamp").alias("hour_of_day"))
        .agg(F.count(F.lit(1)).alias("total_orders"))
        .orderBy("hour_of_day")
    )


def weekday_hour_heatmap(m: Marketplace) -> DataFrame:
    """Orders with a purchase time per (weekday, hour) cell, Sunday as 0."""
    ts = F.col("order_purchase_timestamp")
    return (
        m.orders.where(ts.isNotNull())
        .groupBy(weekday_number(ts).alias("dow_num"), F.hour(ts).cast("int").alias("hour"))
        .agg(F.count(F.lit(1)).alias("total_orders"))
        .orderBy("dow_num", "hour")
    )


def _monthly_series(m: Marketplace, month_as: str = "text") -> DataFrame:
    """Exact delivered item revenue per purchase month (one row per month present)."""
    return _delivered_items(m, month_as).groupBy("month").agg(F.sum("price").alias("_rev"))


def _by_month() -> Window:
    """Months ascending, a missing month first; the series has one row per month."""
    return Window.orderBy(F.asc_nulls_first("month"))


def running_revenue(m: Marketplace) -> DataFrame:
    """Monthly delivered item revenue with its running total, months ascending."""
    s = _monthly_series(m)
    run = F.sum("_rev").over(_by_month().rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return s.select(
        "month",
        money_total(F.col("_rev")).alias("monthly_revenue"),
        money_total(run).alias("running_total_revenue"),
    ).orderBy(F.asc_nulls_first("month"))


def running_revenue_round_last(m: Marketplace) -> DataFrame:
    """Running revenue keyed by month start, accumulated exactly and rounded at the end."""
    s = _monthly_series(m, month_as="timestamp")
    run = F.sum("_rev").over(_by_month().rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return s.select(
        "month",
        money_total(F.col("_rev")).alias("monthly_revenue"),
        money_total(run).alias("running_total_revenue"),
    ).orderBy(F.asc_nulls_first("month"))


def moving_average_revenue(m: Marketplace, periods: int = 3, month_as: str = "text") -> DataFrame:
    """Trailing mean of monthly revenue over this row and up to ``periods - 1`` before it.

    The window steps over rows, so a month with no sales is skipped rather than
    counted as zero, and the first rows average fewer values.
    """
    s = _monthly_series(m, month_as)
    w = _by_month().rowsBetween(-(periods - 1), Window.currentRow)
    return s.select(
        "month",
        money_total(F.col("_rev")).alias("monthly_revenue"),
        money_mean(F.sum("_rev").over(w), F.count("_rev").over(w)).alias("moving_avg_3m"),
    ).orderBy(F.asc_nulls_first("month"))


def revenue_growth(m: Marketplace, with_next: bool = False) -> DataFrame:
    """Month-over-month growth of delivered item revenue over the months present.

    Growth is NULL on the first row and after a month with zero revenue. With
    ``with_next`` the following month's revenue is added as ``next_revenue``.
    """
    s = _monthly_series(m)
    prev = F.lag("_rev").over(_by_month())
    cols = [
        "month",
        money_total(F.col("_rev")).alias("monthly_revenue"),
        money_total(prev).alias("prev_revenue"),
        div_round((cents(F.col("_rev")) - cents(prev)) * 100, cents(prev), 2).alias("mom_growth_pct"),
    ]
    if with_next:
        cols.append(money_total(F.lead("_rev").over(_by_month())).alias("next_revenue"))
    return s.select(*cols).orderBy(F.asc_nulls_first("month"))


def revenue_growth_with_next(m: Marketplace) -> DataFrame:
    """Month-over-month growth with the following month's revenue alongside."""
    return revenue_growth(m, with_next=True)


def monthly_kpi(m: Marketplace, month_as: str = "text") -> DataFrame:
    """Monthly dashboard KPIs over delivered orders joined to their items.

    Distinct orders and accounts, exact revenue and freight, mean price per
    item row, and two measures taken per joined item row as the dashboard
    defines them: ``avg_delivery_days`` (an order with k lines counts k times)
    and ``late_orders`` (late item rows). Items are collapsed per order before
    the join, so the join emits one row per order row instead of per line.
    """
    return monthly_kpi_from(m.orders, m.order_items, month_as)


def monthly_kpi_contributions(orders: DataFrame, order_items: DataFrame, month_as: str = "text") -> DataFrame:
    """One row per delivered order row with its item sums: what that row adds to its month.

    Rows from separate batches of orders can be stored and combined later by
    :func:`monthly_kpi_from_contributions` with the same result as one pass.
    """
    month = month_label if month_as == "text" else month_start
    o = delivered_orders(orders).select(
        "order_id",
        "customer_id",
        month("order_purchase_timestamp").alias("month"),
        delivery_micros().alias("_us"),
        late_flag().alias("_late"),
    )
    return o.join(items_per_order(order_items), "order_id")


def monthly_kpi_from_contributions(j: DataFrame) -> DataFrame:
    """Combine per-order contributions into the monthly KPI rows."""
    timed = F.col("_us").isNotNull()
    return j.groupBy("month").agg(
        F.countDistinct("order_id").alias("total_orders"),
        F.countDistinct("customer_id").alias("unique_customers"),
        money_total(F.sum("price_sum")).alias("gross_revenue"),
        money_total(F.sum("freight_sum")).alias("total_freight"),
        money_mean(F.sum("price_sum"), F.sum("price_n")).alias("avg_order_value"),
        mean_days(
            micros_sum(F.col("_us"), F.col("lines")),
            F.sum(F.when(timed, F.col("lines"))),
        ).alias("avg_delivery_days"),
        F.coalesce(F.sum(F.col("_late") * F.col("lines")), F.lit(0)).cast("bigint").alias("late_orders"),
    )


def monthly_kpi_from(orders: DataFrame, order_items: DataFrame, month_as: str = "text") -> DataFrame:
    """:func:`monthly_kpi` over any typed orders and order item tables."""
    return monthly_kpi_from_contributions(monthly_kpi_contributions(orders, order_items, month_as))


def basket_size_distribution(m: Marketplace) -> DataFrame:
    """Orders (any status, with items) by number of item lines, with shares.

    The single-item share is the row with ``item_count`` 1.
    """
    counts = m.order_items.groupBy("order_id").agg(F.count(F.lit(1)).alias("item_count"))
    known = m.orders.select("order_id")
    baskets = counts.join(known, "order_id", "left_semi")
    g = baskets.groupBy("item_count").agg(F.count(F.lit(1)).alias("total_orders"))
    return g.select(
        "item_count",
        "total_orders",
        pct(F.col("total_orders"), F.sum("total_orders").over(_all())).alias("pct_of_orders"),
    ).orderBy("item_count")
