"""Runnable jobs: each reads the stored tables in a folder and returns one report.

Every function takes a :class:`~pyspark.sql.SparkSession` and the folder that
holds the stored tables, and returns a lazy DataFrame with the report's
default parameters. Jobs that write (exports, merges, streams) put their
output under the session's shared work folder (:func:`marketlens.session.work_root`).
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from marketlens.plans import (
    approx,
    baskets,
    changes,
    cleaning,
    customers,
    delivery,
    facts,
    forecasts,
    headline,
    learned,
    payments,
    people,
    planning,
    quality,
    sales,
    sellers,
    views,
)
from marketlens.session import configure, work_root
from marketlens.sources import landing
from marketlens.sources.buckets import in_buckets
from marketlens.sources.csv_files import load_csv
from marketlens.sources.export import run_reports
from marketlens.sources.schema import SCHEMAS, Marketplace
from marketlens.sources.storage import write_table
from marketlens.sources.tables import load_landing_lines, load_parquet, load_status_updates, read_table


def _m(spark: SparkSession, tables_dir: str):
    configure(spark)
    return load_parquet(spark, tables_dir)


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared work folder."""
    return os.path.join(work_root(spark), "marketlens", job, uuid.uuid4().hex)


def overview_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline totals over delivered orders and their items."""
    return sales.overview_kpis(_m(spark, tables_dir))


def order_status_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order rows per status with shares."""
    return sales.order_status_breakdown(_m(spark, tables_dir))


def monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered orders and item revenue per purchase month."""
    return sales.monthly_revenue(_m(spark, tables_dir))


def weekday_pattern(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per weekday of purchase."""
    return sales.weekday_pattern(_m(spark, tables_dir))


def hourly_pattern(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per hour of purchase."""
    return sales.hourly_pattern(_m(spark, tables_dir))


def weekday_hour_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per weekday and hour of purchase."""
    return sales.weekday_hour_heatmap(_m(spark, tables_dir))


def running_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative delivered item revenue by month."""
    return sales.running_revenue(_m(spark, tables_dir))


def running_revenue_round_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative revenue by month start, rounded after summing."""
    return sales.running_revenue_round_last(_m(spark, tables_dir))


def moving_average_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three-month trailing average of revenue."""
    return sales.moving_average_revenue(_m(spark, tables_dir))


def revenue_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-over-month revenue growth."""
    return sales.revenue_growth(_m(spark, tables_dir))


def revenue_growth_with_next(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue growth with the next month's revenue."""
    return sales.revenue_growth_with_next(_m(spark, tables_dir))


def monthly_kpi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly dashboard KPIs."""
    return sales.monthly_kpi(_m(spark, tables_dir))


def basket_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders by number of item lines."""
    return sales.basket_size_distribution(_m(spark, tables_dir))


def state_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top customer states by delivered orders."""
    return customers.state_distribution(_m(spark, tables_dir))


def state_distribution_all_statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top customer states by orders of any status."""
    return customers.state_distribution_all_statuses(_m(spark, tables_dir))


def repeat_purchase_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram of orders per person."""
    return customers.repeat_purchase_rate(_m(spark, tables_dir))


def clv_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer lifetime value by state."""
    return customers.clv_by_state(_m(spark, tables_dir))


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly first-purchase cohort retention."""
    return customers.cohort_retention(_m(spark, tables_dir))


def cohort_retention_wrapped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort retention with the offset wrapped at twelve months."""
    return customers.cohort_retention_wrapped(_m(spark, tables_dir))


def cohort_revenue_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments per first-purchase cohort and month."""
    return customers.cohort_revenue_retention(_m(spark, tables_dir))


def customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People per state in rule-based segments."""
    return customers.customer_segments(_m(spark, tables_dir))


def delivery_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery time statistics and late share."""
    return delivery.delivery_stats(_m(spark, tables_dir))


def delivery_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery time mean, median and 90th percentile."""
    return delivery.delivery_percentiles(_m(spark, tables_dir))


def late_delivery_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top states by late-delivery share."""
    return delivery.late_delivery_by_state(_m(spark, tables_dir))


def monthly_delivery_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery time and late share per purchase month."""
    return delivery.monthly_delivery_trend(_m(spark, tables_dir))


def monthly_delivery_trend_ts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery trend keyed by month-start timestamp."""
    return delivery.monthly_delivery_trend_ts(_m(spark, tables_dir))


def state_monthly_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery performance per state and month."""
    return delivery.state_monthly_delivery(_m(spark, tables_dir))


def seller_delivery_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery speed and lateness per seller."""
    return delivery.seller_delivery_performance(_m(spark, tables_dir))


def payment_methods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment method usage."""
    return payments.payment_methods(_m(spark, tables_dir))


def payment_methods_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment method usage with normalised shares."""
    return payments.payment_methods_normalized(_m(spark, tables_dir))


def installment_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credit card payments per number of installments."""
    return payments.installment_distribution(_m(spark, tables_dir))


def high_value_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top orders by payment total above the 90% position."""
    return payments.high_value_orders(_m(spark, tables_dir))


def high_value_orders_interpolated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top orders above the interpolated 90th percentile."""
    return payments.high_value_orders_interpolated(_m(spark, tables_dir))


def payment_item_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose payments differ from items plus freight."""
    return payments.payment_item_reconciliation(_m(spark, tables_dir))


def top_sellers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top sellers by delivered item revenue."""
    return sellers.top_sellers(_m(spark, tables_dir))


def seller_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every seller in a rule-based segment."""
    return sellers.seller_segments(_m(spark, tables_dir))


def seller_rank_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seller ranks within the main buyer states."""
    return sellers.seller_rank_by_state(_m(spark, tables_dir))


def seller_dense_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seller dense ranks within the main buyer states."""
    return sellers.seller_dense_rank(_m(spark, tables_dir))


def seller_share_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seller ranks and revenue shares within the main states."""
    return sellers.seller_share_by_state(_m(spark, tables_dir))


def freight_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products with the highest freight-to-price ratio."""
    return sellers.freight_ratio(_m(spark, tables_dir))


def freight_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Freight ratio per product with its quartile."""
    return sellers.freight_quartiles(_m(spark, tables_dir))


def seller_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered revenue per seller and month."""
    return sellers.seller_monthly_revenue(_m(spark, tables_dir))


def product_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products bought together."""
    return sellers.product_pair_counts(_m(spark, tables_dir))


def key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated or NULL primary keys of accounts and orders."""
    return quality.key_violations(_m(spark, tables_dir))


def exact_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact repeated rows in each raw table."""
    configure(spark)
    names = ["customers", "market_orders", "order_items", "order_payments", "order_status_updates", "orders_landing"]
    return quality.exact_duplicate_rows({n: read_table(spark, tables_dir, n) for n in names})


def orphan_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose order or account reference matches nothing."""
    return quality.orphan_references(_m(spark, tables_dir), load_status_updates(spark, tables_dir))


def late_update_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late and repeated deliveries of the status change feed."""
    configure(spark)
    return quality.late_update_report(load_status_updates(spark, tables_dir))


def order_fact_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the order fact table and return it as written."""
    path = os.path.join(run_dir(spark, "order_fact_table"), "order_facts")
    write_table(facts.order_fact_table(_m(spark, tables_dir)), path)
    return spark.read.parquet(path)


def approx_unique_customers_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct people per state among delivered orders."""
    return approx.approx_unique_customers_by_state(_m(spark, tables_dir))


def approx_delivery_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median and 90th percentile of delivery days."""
    return approx.approx_delivery_percentiles(_m(spark, tables_dir))


def approx_order_total_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated deciles of order payment totals."""
    return approx.approx_order_total_quantiles(_m(spark, tables_dir))


def approx_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products holding at least 1% of order lines."""
    return approx.approx_top_products(_m(spark, tables_dir))


def headline_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of headline findings."""
    return headline.headline_metrics(_m(spark, tables_dir))


def dashboard_views_keep_existing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the dashboard views unless present; row counts per view."""
    return views.dashboard_views_keep_existing(configure(spark), tables_dir)


def dashboard_views_replace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create or replace the dashboard views; row counts per view."""
    return views.dashboard_views_replace(configure(spark), tables_dir)


def conform_marketplace_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the four tables with their declared schemas; return the typed order lines."""
    m = _m(spark, tables_dir)
    out = run_dir(spark, "conform_marketplace_tables")
    for name, df in zip(SCHEMAS, (m.customers, m.orders, m.order_items, m.order_payments)):
        write_table(df, os.path.join(out, name))
    return spark.read.schema(SCHEMAS["order_items"]).parquet(os.path.join(out, "order_items"))


def scan_stored_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored orders table with its declared column types."""
    return _m(spark, tables_dir).orders


def ingest_order_files(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Parse the order export lines, write typed orders and rejects, return the typed orders."""
    configure(spark)
    out = run_dir(spark, "ingest_order_files")
    return landing.ingest(load_landing_lines(spark, tables_dir), out, strict=strict)


def order_file_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines that fail parsing or validation, with the first reason."""
    configure(spark)
    return landing.rejected_lines(landing.classify_lines(load_landing_lines(spark, tables_dir)))


EXPORTED_REPORTS = {
    "overview_kpis": sales.overview_kpis,
    "order_status_breakdown": sales.order_status_breakdown,
    "monthly_revenue": sales.monthly_revenue,
    "weekday_pattern": sales.weekday_pattern,
    "hourly_pattern": sales.hourly_pattern,
    "state_distribution": customers.state_distribution,
    "repeat_purchase_rate": customers.repeat_purchase_rate,
    "clv_by_state": customers.clv_by_state,
    "delivery_stats": delivery.delivery_stats,
    "late_delivery_by_state": delivery.late_delivery_by_state,
    "monthly_delivery_trend": delivery.monthly_delivery_trend,
    "payment_methods": payments.payment_methods,
    "installment_distribution": payments.installment_distribution,
    "high_value_orders": payments.high_value_orders,
    "top_sellers": sellers.top_sellers,
    "seller_segments": sellers.seller_segments,
    "running_revenue": sales.running_revenue,
    "moving_average_revenue": sales.moving_average_revenue,
    "seller_rank_by_state": sellers.seller_rank_by_state,
    "freight_ratio": sellers.freight_ratio,
    "revenue_growth": sales.revenue_growth,
    "cohort_retention": customers.cohort_retention,
    "monthly_kpi": sales.monthly_kpi,
    "customer_segments": customers.customer_segments,
}


def export_all_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the 24 dashboard reports, one table each; a rerun into ``out_dir`` completes missing ones."""
    m, out = _m(spark, tables_dir), out_dir or run_dir(spark, "export_all_reports")
    # The reports join the tables by these keys again and again; dealt by key once, their rows stay in place.
    dealt, keys = run_dir(spark, "export_tables"), {"customers": "customer_id"}
    m = Marketplace(**{t: in_buckets(getattr(m, t), os.path.join(dealt, t), keys.get(t, "order_id")) for t in SCHEMAS})
    return run_reports({name: (lambda f=f: f(m)) for name, f in EXPORTED_REPORTS.items()}, out)


def rfm_kmeans_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People with their recency, frequency and spend, and the learned segment they belong to."""
    return learned.rfm_kmeans_segments(_m(spark, tables_dir))


def late_delivery_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance of the latest orders to arrive late, from what was known at purchase, beside the outcome."""
    return learned.late_delivery_classifier(_m(spark, tables_dir))


def load_marketplace_csv(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Load ``<exports_dir>/<table>`` (CSV files) of the four tables; write them typed and return the customers."""
    configure(spark)
    paths = {table: os.path.join(exports_dir, table) for table in SCHEMAS}
    return load_csv(spark, paths, run_dir(spark, "load_marketplace_csv")).customers


def delivery_estimate_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days between delivery and estimate per customer state: mean, extremes and exact percentiles."""
    return delivery.delivery_estimate_accuracy(_m(spark, tables_dir))


def clean_marketplace_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write clean tables and a quarantine of all other rows; return rows per table and outcome."""
    configure(spark)
    raw = {name: read_table(spark, tables_dir, name) for name in cleaning.RULES}
    return cleaning.outcome_counts(cleaning.clean_tables(raw, run_dir(spark, "clean_marketplace_tables")))


def customer_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return one clean customer record per person."""
    master = people.customer_master(_m(spark, tables_dir))
    path = os.path.join(run_dir(spark, "customer_master"), "customers")
    write_table(master, path)
    return spark.read.schema(master.schema).parquet(path)


def late_delivery_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late deliveries per customer state by late or timely hand-over, with mean days per stage."""
    return planning.late_delivery_causes(_m(spark, tables_dir))


def daily_order_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders waiting in each stage at the end of each day."""
    return planning.daily_order_backlog(_m(spark, tables_dir))


def category_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered item revenue per product category."""
    return planning.category_revenue(_m(spark, tables_dir), read_table(spark, tables_dir, "products"))


def free_shipping_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Freight given up per customer state if orders over a threshold shipped free."""
    return planning.free_shipping_impact(_m(spark, tables_dir))


def product_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly units per product: the last eight weeks with their forecast, and the next eight."""
    return forecasts.product_demand_forecast(_m(spark, tables_dir))


def monthly_revenue_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered revenue of the last three months with its forecast, and of the next three."""
    return forecasts.monthly_revenue_forecast(_m(spark, tables_dir))


def cart_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Further products to offer for carts of one or two products."""
    return baskets.cart_suggestions(_m(spark, tables_dir))


def seller_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of sellers active in each month after their first delivered sale."""
    return planning.seller_cohort_retention(_m(spark, tables_dir))


def order_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the periods in which each order had one status."""
    configure(spark)
    history = changes.status_history(load_status_updates(spark, tables_dir))
    path = os.path.join(run_dir(spark, "order_status_history"), "history")
    write_table(history, path)
    return spark.read.schema(history.schema).parquet(path)


def refresh_current_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge stored orders, landed export files and the status feed into one current row per order; write them."""
    m, out = _m(spark, tables_dir), run_dir(spark, "refresh_current_orders")
    return changes.refresh_current_orders(m.orders, load_landing_lines(spark, tables_dir), load_status_updates(spark, tables_dir), out)


def upsert_order_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the status change feed into the orders; write and return the merged table."""
    m = _m(spark, tables_dir)
    merged = changes.upsert_order_status(m.orders, load_status_updates(spark, tables_dir))
    path = os.path.join(run_dir(spark, "upsert_order_status"), "orders")
    write_table(merged, path)
    return spark.read.schema(SCHEMAS["orders"]).parquet(path)


def incremental_monthly_kpi(spark: SparkSession, tables_dir: str, stored_path: str) -> DataFrame:
    """Refresh the stored monthly KPI table at ``stored_path`` with the newly landed orders."""
    m = _m(spark, tables_dir)
    batch = landing.valid_orders(landing.classify_lines(load_landing_lines(spark, tables_dir)))
    return changes.refresh_monthly_kpi(stored_path, m.orders, m.order_items, batch.select(*changes.ORDER_COLUMNS))
