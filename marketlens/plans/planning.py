"""Reports for planning: where deliveries fail, what waits each day, what categories earn, and what free shipping costs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.exact import cents, mean_days, micros_sum, money_mean, money_total, pct
from marketlens.functions.timecols import micros_between
from marketlens.plans.common import delivered_orders, is_late, items_per_order
from marketlens.sources.schema import Marketplace

NEVER_COUNTED = ("canceled", "unavailable")


def only_value(col: str) -> Column:
    """The value that all rows of a group share, ignoring nulls; null if there is none or they differ."""
    return F.when(F.min(col) == F.max(col), F.min(col))


def late_delivery_causes(m: Marketplace) -> DataFrame:
    """Late deliveries per customer state, split by whether the seller handed over in time, with mean days per stage.

    An order had to be with the carrier by the latest shipping limit of its items. The stages are purchase to
    approval, approval to carrier, and carrier to customer; each mean covers the rows that have both times.
    """
    late = delivered_orders(m.orders).where(is_late())
    limits = m.order_items.groupBy("order_id").agg(F.max("shipping_limit_date").alias("ship_by"))
    rows = late.join(m.customers.select("customer_id", "customer_state"), "customer_id").join(limits, "order_id", "left")
    handed_over = F.col("order_delivered_carrier_date")
    stages = {
        "avg_approval_days": micros_between("order_purchase_timestamp", "order_approved_at"),
        "avg_handling_days": micros_between("order_approved_at", "order_delivered_carrier_date"),
        "avg_transit_days": micros_between("order_delivered_carrier_date", "order_delivered_customer_date"),
    }
    found = rows.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("late"),
        F.count(F.when(handed_over > F.col("ship_by"), 1)).alias("shipped_late"),
        F.count(F.when(handed_over <= F.col("ship_by"), 1)).alias("shipped_in_time"),
        F.count(F.when(handed_over.isNull() | F.col("ship_by").isNull(), 1)).alias("ship_time_unknown"),
        *[mean_days(micros_sum(span), F.count(span)).alias(name) for name, span in stages.items()],
    )
    return found.select("customer_state", "late", "shipped_late", "shipped_in_time", "ship_time_unknown", *stages)


def daily_order_backlog(m: Marketplace) -> DataFrame:
    """Orders that wait for approval, for the carrier or on the road at the end of each day, and those overdue.

    An order is all rows of one id, with the earliest of each of its times. It adds one to a stage on the day it
    enters and takes one away on the day it leaves, so the running totals need one row per day, not per order and day.
    Cancelled and unavailable orders are left out, as are delivered ones without a delivery time.
    """
    days = {
        "bought": "order_purchase_timestamp",
        "approved": "order_approved_at",
        "shipped": "order_delivered_carrier_date",
        "arrived": "order_delivered_customer_date",
        "due": "order_estimated_delivery_date",
    }
    status = F.col("order_status")
    orders = m.orders.groupBy("order_id").agg(
        *[F.min(time).cast("date").alias(day) for day, time in days.items()],
        F.coalesce(F.max(status.isin(*NEVER_COUNTED)), F.lit(False)).alias("gone"),
        F.coalesce(F.max(status == "delivered"), F.lit(False)).alias("delivered"),
    )
    orders = orders.where("bought is not null and not gone and not (delivered and arrived is null)")
    # A stage runs from its first day up to, not including, its last one; a time that is missing is never reached.
    spans = {
        "awaiting_approval": ("bought", "least(approved, shipped, arrived)"),
        "awaiting_carrier": ("if(approved is null, null, greatest(bought, approved))", "least(shipped, arrived)"),
        "in_transit": ("if(shipped is null, null, greatest(bought, shipped))", "arrived"),
        "overdue": ("if(due is null, null, greatest(bought, due))", "arrived"),
    }
    changes = [F.struct(F.col("bought").alias("day"), F.lit("orders_placed").alias("what"), F.lit(1).alias("change"))]
    for name, (first, end) in spans.items():
        start, stop = F.expr(first), F.expr(end)
        waits = start.isNotNull() & (stop.isNull() | (start < stop))
        for day, change in ((start, 1), (stop, -1)):
            changes.append(F.struct(F.when(waits, day).alias("day"), F.lit(name).alias("what"), F.lit(change).alias("change")))
    moves = orders.select(F.inline(F.array(*changes))).where("day is not null")
    names = ["orders_placed", *spans]
    per_day = moves.groupBy("day").agg(
        *[F.sum(F.when(F.col("what") == name, F.col("change")).otherwise(0)).alias(name) for name in names]
    )
    # From here on there is one row per calendar day.
    last = F.max(F.when(F.col("orders_placed") > 0, F.col("day")))
    calendar = per_day.agg(F.min("day").alias("first"), last.alias("last")).where("first is not null")
    calendar = calendar.select(F.explode(F.sequence("first", "last")).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return calendar.join(per_day, "day", "left").select(
        "day",
        F.coalesce("orders_placed", F.lit(0)).cast("bigint").alias("orders_placed"),
        *[F.coalesce(F.sum(name).over(so_far), F.lit(0)).cast("bigint").alias(name) for name in spans],
    )


def category_revenue(m: Marketplace, products: DataFrame) -> DataFrame:
    """Delivered item revenue, freight, items and orders per product category, with the share of all revenue.

    A product listed under different categories has none, and repeated product rows don't multiply its items.
    """
    categories = products.groupBy("product_id").agg(only_value("product_category").alias("product_category"))
    delivered = delivered_orders(m.orders).groupBy("order_id").agg(F.count(F.lit(1)).alias("times"))
    # The join leaves each order's items in one place, so collapsing them per product needs no further shuffle.
    lines = m.order_items.join(delivered, "order_id").groupBy("order_id", "product_id", "times").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("price").alias("price"),
        F.count("price").alias("priced"),
        F.sum("freight_value").alias("freight"),
    )
    rows = lines.join(categories, "product_id", "left")
    amount = "decimal(38,2)"
    per_order = rows.groupBy("product_category", "order_id").agg(
        F.sum(F.col("n") * F.col("times")).alias("n"),
        F.sum((F.col("price") * F.col("times")).cast(amount)).alias("price"),
        F.sum(F.col("priced") * F.col("times")).alias("priced"),
        F.sum((F.col("freight") * F.col("times")).cast(amount)).alias("freight"),
    )
    found = per_order.groupBy("product_category").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("n").alias("items_sold"),
        F.sum("price").alias("_price"),
        F.sum("priced").alias("_priced"),
        F.sum("freight").alias("_freight"),
    )
    everything = F.sum(cents(F.col("_price"))).over(Window.partitionBy())
    return found.select(
        "product_category",
        "total_orders",
        "items_sold",
        money_total(F.col("_price")).alias("total_revenue"),
        money_total(F.col("_freight")).alias("total_freight"),
        money_mean(F.col("_price"), F.col("_priced")).alias("avg_item_price"),
        pct(cents(F.col("_price")), everything).alias("pct_of_revenue"),
    )


def free_shipping_impact(m: Marketplace, threshold: int = 150) -> DataFrame:
    """What free shipping for orders worth more than ``threshold`` would cost, per customer state.

    Counts delivered orders that have items. Freight is given up on orders whose item prices exceed the threshold.
    An account with different states has none.
    """
    orders = delivered_orders(m.orders).select("order_id", "customer_id").distinct()
    states = m.customers.groupBy("customer_id").agg(only_value("customer_state").alias("customer_state"))
    rows = orders.join(items_per_order(m.order_items), "order_id").join(states, "customer_id", "left")
    free = F.coalesce("price_sum", F.lit(0)) > threshold
    none = F.lit(0).cast("decimal(28,2)")
    freight = F.coalesce("freight_sum", none)
    found = rows.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count(F.when(free, 1)).alias("free_orders"),
        F.sum(freight).alias("_freight"),
        F.sum(F.when(free, freight).otherwise(none)).alias("_waived"),
    )
    return found.select(
        "customer_state",
        "total_orders",
        "free_orders",
        money_total(F.col("_freight")).alias("total_freight"),
        money_total(F.col("_waived")).alias("freight_waived"),
        pct(cents(F.col("_waived")), cents(F.col("_freight"))).alias("waived_pct"),
    )


def seller_cohort_retention(m: Marketplace) -> DataFrame:
    """Share of sellers with a delivered sale in each month after their first, by month of that first sale.

    Sales shrink to one row per seller and month before anything is counted, however much one seller sold.
    """
    month = F.trunc("order_purchase_timestamp", "month").alias("month")
    orders = delivered_orders(m.orders).where("order_purchase_timestamp is not null").select("order_id", month).distinct()
    sales = m.order_items.where("seller_id is not null").select("order_id", "seller_id")
    active = sales.join(orders, "order_id").select("seller_id", "month").distinct()
    active = active.withColumn("cohort", F.min("month").over(Window.partitionBy("seller_id")))
    later = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    found = active.groupBy("cohort", later.cast("bigint").alias("month_number")).agg(F.count(F.lit(1)).alias("active_sellers"))
    size = F.max(F.when(F.col("month_number") == 0, F.col("active_sellers"))).over(Window.partitionBy("cohort"))
    return found.withColumn("cohort_size", size).select(
        F.col("cohort").cast("timestamp_ntz").alias("cohort_month"),
        "month_number",
        "active_sellers",
        "cohort_size",
        pct(F.col("active_sellers"), F.col("cohort_size")).alias("retention_rate_pct"),
    )
