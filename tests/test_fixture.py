"""A small hand-checked marketplace covering the easy-to-get-wrong cases.

The rows are made up for the test. Expected values were worked out by hand
from the report definitions.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from marketlens.plans import customers, delivery, headline, payments, sales, sellers
from marketlens.sources.schema import Marketplace


def T(s):
    return dt.datetime.fromisoformat(s) if s else None


@pytest.fixture(scope="module")
def m(spark):
    c = spark.createDataFrame(
        [("c1", "u1", None, None, "SP"), ("c2", "u1", None, None, "RJ"), ("c3", "u2", None, None, "SP"),
         ("c4", "u3", None, None, "MG"), ("c5", "u4", None, None, "MG")],
        "customer_id string, customer_unique_id string, customer_zip_code string, customer_city string, customer_state string",
    )
    o = spark.createDataFrame(
        [
            ("o1", "c1", "delivered", T("2017-01-01 00:00:00"), None, None, T("2017-01-06 00:00:00"), T("2017-01-06 00:00:00")),
            ("o2", "c2", "delivered", T("2018-02-05 12:00:00"), None, None, T("2018-02-15 12:00:00"), T("2018-02-15 00:00:00")),
            ("o3", "c3", "delivered", T("2017-01-15 16:00:00"), None, None, None, T("2017-01-30 00:00:00")),
            ("o4", "c3", "canceled", T("2017-02-10 09:00:00"), None, None, None, T("2017-02-25 00:00:00")),
            ("o5", "c4", "delivered", T("2017-03-01 16:00:00"), None, None, T("2017-03-04 04:00:00"), None),
        ],
        "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, "
        "order_approved_at timestamp_ntz, order_delivered_carrier_date timestamp_ntz, "
        "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz",
    )
    i = spark.createDataFrame(
        [("o1", 1, "p1", "s1", None, Decimal("100.00"), Decimal("10.00")),
         ("o2", 1, "p1", "s1", None, Decimal("50.00"), Decimal("10.00")),
         ("o2", 2, "p2", "s2", None, Decimal("0.00"), Decimal("5.00")),
         ("o3", 1, "p1", "s2", None, Decimal("50.01"), Decimal("5.00")),
         ("o4", 1, "p3", "s1", None, Decimal("30.00"), Decimal("3.00"))],
        "order_id string, order_item_id int, product_id string, seller_id string, shipping_limit_date timestamp_ntz, "
        "price decimal(18,2), freight_value decimal(18,2)",
    )
    p = spark.createDataFrame(
        [("o1", 1, "credit_card", 1, Decimal("110.00")), ("o2", 1, "credit_card", 3, Decimal("45.00")),
         ("o2", 2, "voucher", 1, Decimal("20.00")), ("o3", 1, "bank_slip", 1, Decimal("55.01")),
         ("o4", 1, "credit_card", 1, Decimal("33.00")), ("o5", 2, "voucher", 1, Decimal("250.00"))],
        "order_id string, payment_sequential int, payment_type string, payment_installments int, payment_value decimal(18,2)",
    )
    return Marketplace.of(c, o, i, p)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_overview(m):
    assert rows(sales.overview_kpis(m)) == [(3, 3, 2, 2, 200.01, 30.0, 50.0, 7.5)]


def test_monthly_revenue_rounds_half_cents_up(m):
    assert rows(sales.monthly_revenue(m)) == [("2017-01", 2, 150.01, 75.01), ("2018-02", 1, 50.0, 25.0)]


def test_state_distribution_filters_and_denominators(m):
    got = {r[0]: r[4] for r in rows(customers.state_distribution(m))}
    assert got == {"SP": 50.0, "RJ": 25.0}
    got = {r[0]: r[4] for r in rows(customers.state_distribution_all_statuses(m))}
    assert got == {"SP": 75.0, "RJ": 25.0}


def test_repeat_purchase_counts_people(m):
    assert rows(customers.repeat_purchase_rate(m)) == [(1, 1, 33.33), (2, 2, 66.67)]


def test_delivery_stats_and_percentiles(m):
    assert rows(delivery.delivery_stats(m)) == [(5.8, 2.5, 10.0, 1, 3, 33.33)]
    assert rows(delivery.delivery_percentiles(m)) == [(5.8, 5.0, 9.0, 1, 3, 33.33)]


def test_null_estimate_is_neither_late_nor_on_time(m):
    mg = [r for r in rows(delivery.late_delivery_by_state(m)) if r[0] == "MG"]
    assert [r[1:4] for r in mg] == [(1, 0, 0)]


def test_payment_shares(m):
    assert {r[0]: r[4] for r in rows(payments.payment_methods(m))} == {
        "credit_card": 60.0, "voucher": 40.0, "bank_slip": 20.0}
    assert {r[0]: r[4] for r in rows(payments.payment_methods_normalized(m))} == {
        "credit_card": 50.0, "voucher": 33.33, "bank_slip": 16.67}


def test_high_value_threshold_position(m):
    assert rows(payments.high_value_orders(m)) == []
    got = rows(payments.high_value_orders(m, quantile=0.6))
    assert [r[0] for r in got] == ["o1"] and got[0][1] == 110.0


def test_headline_metrics(m):
    # Revenue falls from 150.01 to 50.00; 3 of 4 orders with items are from SP; 3 of 6 uses of a payment type are by
    # card, 2 of 3 card payments in full; 3 of 4 baskets hold one item; freight is 30.00 of 200.01.
    got = rows(headline.headline_metrics(m, month="2018-02", states=("SP",)))
    assert got == [(-66.67, 75.0, 50.0, 66.67, 75.0, "16", 15.0)]


def test_windows_step_over_rows(m):
    assert [r[2] for r in rows(sales.moving_average_revenue(m))] == [150.01, 100.01]
    assert [r[3] for r in rows(sales.revenue_growth(m))] == [None, -66.67]


def test_freight_ratio_mean_of_ratios(m):
    got = rows(sellers.freight_ratio(m, min_rows=1))
    assert [(r[0], r[4]) for r in got] == [("p1", 13.33), ("p3", 10.0), ("p2", None)]


def test_cohorts_elapsed_and_wrapped(m):
    got = rows(customers.cohort_retention(m))
    assert [(r[0].strftime("%Y-%m"), *r[1:]) for r in got] == [
        ("2017-01", 0, 2, 2, 100.0), ("2017-01", 1, 1, 2, 50.0), ("2017-03", 0, 1, 1, 100.0)]
    wrapped = [(r[0].strftime("%Y-%m"), *r[1:]) for r in rows(customers.cohort_retention_wrapped(m))]
    assert wrapped.count(("2017-01", 1, 1, 2, 50.0)) == 2


def test_monthly_kpi_counts_late_lines(m):
    got = {r[0]: r for r in rows(sales.monthly_kpi(m))}
    assert got["2018-02"][1] == 1 and got["2018-02"][7] == 2


def test_customer_segments_per_state(m):
    got = {(r[0], r[1]): r[5] for r in rows(customers.customer_segments(m))}
    assert got == {("u1", "SP"): "Promising", ("u1", "RJ"): "One-Time Buyer",
                   ("u2", "SP"): "One-Time Buyer", ("u3", "MG"): "Loyal"}
