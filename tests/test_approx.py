"""Approximate reports stay within their stated error of the exact answers."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from marketlens.plans import approx
from marketlens.plans.common import delivered_orders, delivery_micros
from marketlens.plans.payments import order_totals
from marketlens.sources.tables import load_parquet
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def m(spark, request):
    return load_parquet(spark, data_dir(request.param))


def test_unique_customers_within_five_percent(m):
    got = {r[0]: r[1] for r in approx.approx_unique_customers_by_state(m).collect()}
    exact = (
        delivered_orders(m.orders)
        .join(m.customers, "customer_id")
        .groupBy("customer_state")
        .agg(F.countDistinct("customer_unique_id"))
        .collect()
    )
    assert set(got) == {r[0] for r in exact}
    for state, n in exact:
        assert abs(got[state] - n) <= 0.05 * n


def _check_rank(values: list[float], q: float, got: float) -> None:
    n = len(values)
    lo = max(0, int((q - 0.01) * n))
    hi = min(n - 1, int((q + 0.01) * n) + 1)
    assert values[lo] <= got <= values[hi]


def test_delivery_percentiles_within_rank_error(m):
    d = delivered_orders(m.orders).where(
        F.col("order_purchase_timestamp").isNotNull() & F.col("order_delivered_customer_date").isNotNull()
    )
    days = sorted(r[0] / 86_400_000_000 for r in d.select(delivery_micros()).collect())
    r = approx.approx_delivery_percentiles(m).collect()[0]
    assert r["total_delivered"] == len(days)
    _check_rank(days, 0.5, r["median_delivery_days"])
    _check_rank(days, 0.9, r["p90_delivery_days"])


def test_order_total_deciles_within_rank_error(m):
    totals = sorted(float(r[0]) for r in order_totals(m).select("total").collect())
    rows = approx.approx_order_total_quantiles(m).collect()
    assert [round(r["quantile"], 1) for r in rows] == [round(i / 10, 1) for i in range(1, 10)]
    for r in rows:
        _check_rank(totals, r["quantile"], r["approx_total"])


def test_top_products_band(m):
    n = m.order_items.count()
    counts = {r[0]: r[1] for r in m.order_items.groupBy("product_id").count().collect()}
    got = {r[0]: r[1] for r in approx.approx_top_products(m).collect()}
    for p, c in counts.items():
        if c >= 0.01 * n:
            assert p in got
        if c < 0.005 * n:
            assert p not in got
    for p, c in got.items():
        assert abs(c - counts[p]) <= 0.005 * n


def test_top_products_among_very_many(spark, m):
    # Made-up sales: three popular products among 300,000 that sell once or twice.
    shares = F.when(F.col("id") % 20 == 0, "a").when(F.col("id") % 50 == 1, "b").when(F.col("id") % 400 == 2, "c")
    sales = spark.range(600_000).select(F.coalesce(shares, F.concat(F.lit("p"), (F.col("id") / 2).cast("int"))).alias("product_id"))
    got = {r[0]: r[1] for r in approx.approx_top_products(replace(m, order_items=sales)).collect()}
    assert set(got) == {"a", "b"}
    assert abs(got["a"] - 30_000) <= 240 and abs(got["b"] - 12_000) <= 240
