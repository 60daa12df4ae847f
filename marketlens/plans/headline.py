"""The headline findings of the marketplace, as one row.

Each figure is taken from the report that defines it, as a scalar subquery,
so the row is one lazy plan and every part runs distributed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.exact import cents, pct
from marketlens.plans import customers, payments, sales
from marketlens.plans.common import delivered_orders
from marketlens.sources.schema import Marketplace

MAIN_STATES = ("SP", "RJ", "MG")


def headline_metrics(m: Marketplace, month: str = "2022-11", states: tuple[str, ...] = MAIN_STATES) -> DataFrame:
    """Growth in ``month``, the share of ``states``, card share, paid in full, single-item
    share, peak purchase hour and freight over revenue."""
    growth = sales.revenue_growth(m).where(F.col("month") == month).select("mom_growth_pct").scalar()
    st = customers.state_distribution_all_statuses(m, limit=None)
    state_share = st.agg(
        pct(F.sum(F.when(F.col("customer_state").isin(*states), F.col("total_orders")).otherwise(0)), F.sum("total_orders"))
    ).scalar()
    card = (
        payments.payment_methods_normalized(m)
        .where(F.col("payment_type") == "credit_card")
        .select("pct_of_orders")
        .scalar()
    )
    full = payments.installment_distribution(m).where(F.col("payment_installments") == 1).select("pct").scalar()
    single = sales.basket_size_distribution(m).where(F.col("item_count") == 1).select("pct_of_orders").scalar()
    peak = (
        sales.hourly_pattern(m)
        .where(F.col("hour_of_day").isNotNull())
        .orderBy(F.desc("total_orders"), F.asc("hour_of_day"))
        .limit(1)
        .select("hour_of_day")
        .scalar()
    )
    items = delivered_orders(m.orders).select("order_id").join(m.order_items, "order_id")
    freight = items.agg(pct(cents(F.sum("freight_value")), cents(F.sum("price")))).scalar()
    one = m.orders.sparkSession.range(1)
    return one.select(
        growth.alias("mom_growth_pct"),
        state_share.alias("states_order_pct"),
        card.alias("credit_card_pct"),
        full.alias("paid_in_full_pct"),
        single.alias("single_item_pct"),
        peak.alias("peak_hour"),
        freight.alias("freight_to_price_pct"),
    )
