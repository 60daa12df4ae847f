"""Forecasts of sales, tested on the latest full periods.

The total of a coming period is the mean of the latest periods, moved by the season: how far the same period of last
year stood from the mean before it. One past year tells a season only roughly, so its square root is taken.
Totals are one row per week or month; everything per product stays a plain aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.exact import money_total
from marketlens.functions.timecols import month_index
from marketlens.plans.common import delivered_orders
from marketlens.sources.schema import Marketplace

WEEKS, MONTHS = 8, 3


def _total(totals: str, first: int, last: int) -> str:
    """SQL for the sum of the entries ``first`` to ``last`` of a map from periods back (1: the latest) to amounts."""
    return f"aggregate(sequence({first}, {last}), 0D, (s, k) -> s + coalesce(try_element_at({totals}, k), 0D))"


def expected_total(totals: str, known: int, ahead: int, window: int, year: int) -> Column:
    """The expected amount ``ahead`` periods after the period ``known`` + 1 back, from that one and earlier ones.

    ``totals`` names a map column from whole periods back to amounts, ``window`` is the number of periods in a mean and
    ``year`` the number in a year. Without sales a year ago the season is left out.
    """
    recent = f"{_total(totals, known + 1, known + window)} / {window}"
    before = f"{_total(totals, known + year + 1, known + year + window)} / {window}"
    then = f"coalesce(try_element_at({totals}, {known + 1 - ahead + year}), 0D)"
    return F.expr(f"{recent} * if({before} > 0 and {then} > 0, sqrt({then} / nullif({before}, 0)), 1D)")


def _as_map(period: str, amount: str) -> Column:
    return F.map_from_entries(F.collect_list(F.struct(F.col(period), F.col(amount).cast("double"))))


def product_demand_forecast(m: Marketplace) -> DataFrame:
    """Units of each product in the last eight full weeks, with their forecast, and the forecast of the next eight.

    A product gets its share in all units of the year before. Forecasts of past weeks rest on earlier weeks alone.
    Weeks start on Monday; an order counts once, at its earliest purchase time, whatever its status.
    """
    orders = m.orders.groupBy("order_id").agg(F.min("order_purchase_timestamp").cast("date").alias("day")).where("day is not null")
    # The Monday after the last week that is over.
    end = orders.agg(F.trunc(F.date_add(F.max("day"), 1), "week").alias("end")).scalar()
    back = F.floor(F.datediff(end, F.trunc("day", "week")) / 7).cast("int")
    units = m.order_items.select("order_id", "product_id")
    weekly = units.join(orders.select("order_id", back.alias("back")).where("back >= 1"), "order_id")
    weekly = weekly.groupBy("product_id", "back").agg(F.count(F.lit(1)).alias("n"))
    totals = weekly.groupBy("back").agg(F.sum("n").alias("n")).agg(_as_map("back", "n").alias("totals"))
    steps = []
    for known in (WEEKS, 0):
        for ahead in range(1, WEEKS + 1):
            share = expected_total("totals", known, ahead, WEEKS, 52) / F.expr(f"nullif({_total('totals', known + 1, known + 52)}, 0)")
            steps.append(F.struct(F.lit(known + 1 - ahead).alias("back"), F.coalesce(share, F.lit(0.0)).alias("rate")))
    rates = totals.select(F.array(*steps)).scalar()
    products = weekly.groupBy("product_id").agg(
        F.coalesce(F.sum(F.when(F.col("back").between(WEEKS + 1, WEEKS + 52), F.col("n"))), F.lit(0)).alias("year_before"),
        F.coalesce(F.sum(F.when(F.col("back") <= 52, F.col("n"))), F.lit(0)).alias("latest_year"),
        F.map_from_entries(F.collect_list(F.when(F.col("back") <= WEEKS, F.struct("back", "n")))).alias("sold"),
    )
    rows = products.withColumn("step", F.explode(rates))
    tested = F.col("step.back") >= 1
    return rows.select(
        "product_id",
        F.date_sub(end, F.col("step.back") * 7).alias("week_start"),
        F.when(tested, F.coalesce(F.try_element_at("sold", F.col("step.back")), F.lit(0))).cast("bigint").alias("units_sold"),
        (F.when(tested, F.col("year_before")).otherwise(F.col("latest_year")) * F.col("step.rate")).alias("units_forecast"),
    )


def monthly_revenue_forecast(m: Marketplace) -> DataFrame:
    """Delivered item revenue of the last three full months, with its forecast, and the forecast of the next three.

    Forecasts of past months rest on earlier months alone. The revenue of the same month a year before stands beside
    them for comparison.
    """
    bought = F.col("order_purchase_timestamp")
    orders = delivered_orders(m.orders).where(bought.isNotNull()).select("order_id", bought.alias("time"))
    end = orders.agg(F.trunc(F.date_add(F.max("time").cast("date"), 1), "month").alias("end")).scalar()
    prices = m.order_items.groupBy("order_id").agg(F.sum("price").alias("price"))
    monthly = orders.join(prices, "order_id").groupBy((month_index(end) - month_index("time")).cast("int").alias("back"))
    monthly = monthly.agg(money_total(F.sum("price")).alias("revenue")).where("back >= 1 and revenue is not null")
    totals = monthly.agg(_as_map("back", "revenue").alias("totals"), F.count(F.lit(1)).alias("n")).where("n > 0")
    steps = [
        F.struct(F.lit(known + 1 - ahead).alias("back"), expected_total("totals", known, ahead, MONTHS, 12).alias("expected"))
        for known in (MONTHS, 0)
        for ahead in range(1, MONTHS + 1)
    ]
    rows = totals.select("totals", F.inline(F.array(*steps)))
    revenue = F.coalesce(F.try_element_at("totals", F.col("back")), F.lit(0.0))
    return rows.select(
        F.date_format(F.add_months(end, -F.col("back")), "yyyy-MM").alias("month"),
        F.when(F.col("back") >= 1, revenue).alias("revenue"),
        F.round("expected", 2).alias("revenue_forecast"),
        F.try_element_at("totals", F.col("back") + 12).alias("revenue_year_before"),
    )
