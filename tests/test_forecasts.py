"""Sales forecasts: against a plain calculation, without knowledge of later sales, and better than simple rules."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

from pyspark.sql import functions as F

from marketlens.plans import forecasts
from marketlens.sources.schema import Marketplace
from marketlens.sources.tables import load_parquet
from tests.conftest import data_dir


def weekly_units(m: Marketplace) -> tuple[dt.date, dict[str, Counter]]:
    """The Monday after the last full week, and units per product by weeks back from it."""
    days: dict[str, dt.date] = {}
    for r in m.orders.select("order_id", "order_purchase_timestamp").where("order_purchase_timestamp is not null").collect():
        day = r[1].date()
        days[r[0]] = min(day, days.get(r[0], day))
    after = max(days.values()) + dt.timedelta(days=1)
    end = after - dt.timedelta(days=after.weekday())
    units: dict[str, Counter] = {}
    for r in m.order_items.select("order_id", "product_id").collect():
        if r[0] in days and days[r[0]] < end:
            units.setdefault(r[1], Counter())[((end - days[r[0]]).days + 6) // 7] += 1
    return end, units


def expected(total: Counter, known: int, ahead: int) -> float:
    recent = sum(total[k] for k in range(known + 1, known + 9)) / 8
    before = sum(total[k] for k in range(known + 53, known + 61)) / 8
    then = total[known + 53 - ahead]
    return recent * (math.sqrt(then / before) if then and before else 1)


def test_product_forecast_equals_a_plain_calculation_and_beats_the_recent_mean(spark):
    m = load_parquet(spark, data_dir("sf0.01"))
    end, units = weekly_units(m)
    total: Counter = Counter()
    for own in units.values():
        total.update(own)
    rows = forecasts.product_demand_forecast(m).collect()
    assert len(rows) == 16 * len(units) == len({(r.product_id, r.week_start) for r in rows})
    error = simple = 0.0
    for r in rows:
        own, back = units[r.product_id], (end - r.week_start).days // 7
        known = 8 if back >= 1 else 0
        year = range(known + 1, known + 53)
        share = sum(own[k] for k in year) / sum(total[k] for k in year)
        assert math.isclose(r.units_forecast, share * expected(total, known, known + 1 - back), abs_tol=1e-9)
        assert r.units_sold == (own[back] if back >= 1 else None)
        if back >= 1:
            error += (r.units_forecast - own[back]) ** 2
            simple += (sum(own[k] for k in range(9, 17)) / 8 - own[back]) ** 2
    assert error < 0.9 * simple


def test_forecasts_of_past_weeks_ignore_their_sales(spark):
    m = load_parquet(spark, data_dir("sf0.001"))
    end, _ = weekly_units(m)
    late = m.orders.where(F.col("order_purchase_timestamp") >= F.lit(end - dt.timedelta(weeks=8))).select("order_id").distinct()
    doubled = m.order_items.unionByName(m.order_items.join(late, "order_id", "left_semi"))
    more = Marketplace(m.customers, m.orders, doubled, m.order_payments)
    past = [
        {(r.product_id, r.week_start): r.units_forecast for r in forecasts.product_demand_forecast(t).where("units_sold is not null").collect()}
        for t in (m, more)
    ]
    assert past[0] and past[0] == past[1]


def test_monthly_forecast_beats_the_same_month_last_year(spark):
    rows = sorted(forecasts.monthly_revenue_forecast(load_parquet(spark, data_dir("sf0.1"))).collect())
    assert len(rows) == 6 and [r.revenue is None for r in rows] == [False] * 3 + [True] * 3
    known = rows[:3]
    assert sum(abs(r.revenue_forecast - r.revenue) for r in known) < sum(abs(r.revenue_year_before - r.revenue) for r in known)


def test_no_sales_give_no_forecasts(spark):
    m = load_parquet(spark, data_dir("sf0.001"))
    empty = Marketplace(m.customers, m.orders.limit(0), m.order_items, m.order_payments)
    assert forecasts.product_demand_forecast(empty).isEmpty() and forecasts.monthly_revenue_forecast(empty).isEmpty()
