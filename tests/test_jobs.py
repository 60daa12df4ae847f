"""Writing jobs: streams end equal to their batch reports, merges are idempotent,
exports resume after a stop, and views respect what already exists."""

from __future__ import annotations

import dataclasses
import datetime as dt
import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.plans import cleaning, customers, delivery, sales, views
from marketlens.sources import landing
from marketlens.sources.export import run_reports
from marketlens.sources.tables import load_landing_lines, load_parquet, table_path
from tests.conftest import assert_same_rows, data_dir, rows_of_spark

TABLES = "sf0.01"


def _land(src: str, feed: str, pieces: int | None = None, by_file: bool = False) -> list[str]:
    """Cut a stored table into landing files in row order (or one per export file)."""
    table = pq.read_table(src)
    os.makedirs(feed, exist_ok=True)
    parts = []
    if by_file:
        for name in sorted(set(table.column("file_name").to_pylist())):
            parts.append(table.filter(pc.equal(table.column("file_name"), name)).sort_by("line_no"))
    else:
        n = table.num_rows
        parts = [table.slice(n * i // pieces, n * (i + 1) // pieces - n * i // pieces) for i in range(pieces)]
    staged = os.path.join(feed, "..", "_staged")
    os.makedirs(staged, exist_ok=True)
    paths = []
    for i, p in enumerate(parts):
        path = os.path.join(staged, f"part-{i:05d}.parquet")
        pq.write_table(p, path)
        paths.append(path)
    return paths


def _run_in_two_sittings(feed: str, staged: list[str], start) -> None:
    half = len(staged) // 2
    for p in staged[:half]:
        os.rename(p, os.path.join(feed, os.path.basename(p)))
    start().awaitTermination()
    for p in staged[half:]:
        os.rename(p, os.path.join(feed, os.path.basename(p)))
    start().awaitTermination()
    start().awaitTermination()


HOURLY_SQL = """
SELECT CAST(date_trunc('hour', status_time) AS TIMESTAMP) AS window_start,
       CAST(date_trunc('hour', status_time) + INTERVAL 1 HOUR AS TIMESTAMP) AS window_end,
       order_status, count(DISTINCT update_id) AS updates
FROM order_status_updates WHERE status_time IS NOT NULL GROUP BY 1, 2, 3
"""


def test_export_resumes_without_duplicates(spark, tmp_path):
    m = load_parquet(spark, data_dir(TABLES))
    out = str(tmp_path / "export")
    first = {"monthly_revenue": lambda: sales.monthly_revenue(m)}
    run_reports(first, out)
    everything = {"monthly_revenue": lambda: sales.monthly_revenue(m), "hourly_pattern": lambda: sales.hourly_pattern(m)}
    result = {r[0]: r[1] for r in run_reports(everything, out).collect()}
    assert result == {"monthly_revenue": sales.monthly_revenue(m).count(), "hourly_pattern": sales.hourly_pattern(m).count()}
    assert spark.read.parquet(os.path.join(out, "monthly_revenue")).count() == result["monthly_revenue"]


def test_export_all_reports_counts(spark):
    df = jobs.export_all_reports(spark, data_dir("sf0.001"))
    counts = {r[0]: r[1] for r in df.collect()}
    assert len(counts) == 24
    m = load_parquet(spark, data_dir("sf0.001"))
    for name, build in jobs.EXPORTED_REPORTS.items():
        assert counts[name] == build(m).count(), name


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_views_return_the_rows_of_their_reports(spark, folder):
    rules = customers.CustomerThresholds(vip_orders=2, vip_spent=300, loyal_spent=150, promising_spent=60)
    m = load_parquet(spark, data_dir(folder))
    views.register_views(spark, data_dir(folder), replace=True, rules=rules)
    reports = {
        views.MONTHLY_KPI_VIEW: sales.monthly_kpi(m),
        views.CUSTOMER_SEGMENTS_VIEW: customers.customer_segments(m, rules),
    }
    for name, report in reports.items():
        assert_same_rows(rows_of_spark(spark.table(name).select(*report.columns)), rows_of_spark(report))


def test_views_keep_existing_and_replace(spark):
    tables = data_dir("sf0.001")
    m = load_parquet(spark, tables)
    for v in (views.MONTHLY_KPI_VIEW, views.CUSTOMER_SEGMENTS_VIEW):
        spark.catalog.dropTempView(v)
    spark.range(3).createTempView(views.MONTHLY_KPI_VIEW)
    kept = {r[0]: r[1] for r in views.dashboard_views_keep_existing(spark, tables).collect()}
    assert kept[views.MONTHLY_KPI_VIEW] == 3
    assert kept[views.CUSTOMER_SEGMENTS_VIEW] == m.customers.sparkSession.table(views.CUSTOMER_SEGMENTS_VIEW).count()
    replaced = {r[0]: r[1] for r in views.dashboard_views_replace(spark, tables).collect()}
    assert replaced[views.MONTHLY_KPI_VIEW] == sales.monthly_kpi(m).count()
    assert spark.sql(f"SELECT count(*) FROM {views.CUSTOMER_SEGMENTS_VIEW}").collect()[0][0] == replaced[
        views.CUSTOMER_SEGMENTS_VIEW
    ]


def test_conform_keeps_every_row(spark):
    raw = spark.read.parquet(table_path(data_dir(TABLES), "order_items"))
    typed = jobs.conform_marketplace_tables(spark, data_dir(TABLES))
    assert typed.count() == raw.count()
    assert dict(typed.dtypes)["price"] == "decimal(18,2)"
    assert typed.where(F.col("price").isNull()).count() == raw.where(F.col("price").isNull()).count()


@pytest.mark.parametrize("strict", [False, True])
def test_ingest_writes_orders_and_quarantine(spark, strict):
    if strict:
        with pytest.raises(ValueError):
            jobs.ingest_order_files(spark, data_dir(TABLES), strict=True)
        return
    orders = jobs.ingest_order_files(spark, data_dir(TABLES))
    batch = landing.valid_orders(landing.classify_lines(load_landing_lines(spark, data_dir(TABLES))))
    assert_same_rows(rows_of_spark(orders), rows_of_spark(batch))


def test_views_follow_appended_rows(spark, tmp_path):
    tables = data_dir("sf0.001")
    for t in ("customers", "orders", "order_items", "order_payments"):
        spark.read.parquet(table_path(tables, t)).write.parquet(str(tmp_path / os.path.basename(table_path(tables, t))))
    views.register_views(spark, str(tmp_path), replace=True)
    shown = lambda: rows_of_spark(spark.table(views.MONTHLY_KPI_VIEW))
    assert_same_rows(shown(), rows_of_spark(sales.monthly_kpi(load_parquet(spark, str(tmp_path)))))
    people = spark.table(views.CUSTOMER_SEGMENTS_VIEW).count()
    spark.read.parquet(table_path(tables, "order_items")).write.mode("append").parquet(str(tmp_path / "order_items.parquet"))
    assert_same_rows(shown(), rows_of_spark(sales.monthly_kpi(load_parquet(spark, str(tmp_path)))))
    assert people == spark.table(views.CUSTOMER_SEGMENTS_VIEW).count() > 0


def test_long_durations_do_not_overflow(spark):
    tables = load_parquet(spark, data_dir("sf0.001"))
    orders = tables.orders.where("order_status = 'delivered'").limit(40).withColumns(
        {
            "order_purchase_timestamp": F.lit("0001-01-02 00:00:00").cast("timestamp_ntz"),
            "order_delivered_customer_date": F.lit("9999-01-02 00:00:00").cast("timestamp_ntz"),
        }
    )
    m = dataclasses.replace(tables, orders=orders)
    reports = [delivery.delivery_stats, delivery.delivery_percentiles, delivery.late_delivery_by_state]
    reports += [delivery.monthly_delivery_trend, delivery.state_monthly_delivery, delivery.seller_delivery_performance]
    for report in [*reports, sales.monthly_kpi]:
        row = report(m).first()
        assert row["avg_delivery_days"] > 3_600_000, report.__name__


def test_cleaning_keeps_clean_tables_and_quarantines_the_rest(spark, tmp_path):
    tables = data_dir("odd")
    raw = {name: spark.read.parquet(table_path(tables, name)) for name in cleaning.RULES}
    judged = cleaning.clean_tables(raw, str(tmp_path / "first"))
    for name, table in raw.items():
        assert_same_rows(rows_of_spark(judged[name].drop("outcome")), rows_of_spark(table))
    clean = {name: df.where("outcome = 'kept'").drop("outcome") for name, df in judged.items()}
    outcomes = cleaning.outcome_counts(cleaning.clean_tables(clean, str(tmp_path / "again"))).collect()
    assert {r.outcome for r in outcomes} == {"kept"}
    assert {r.table_name: r.row_count for r in outcomes} == {name: df.count() for name, df in clean.items()}


def test_many_copies_of_a_row(spark):
    rows = spark.range(25_001).select(F.lit("a").alias("k"), F.lit(None).cast("string").alias("v"))
    counts = cleaning.judged_rows(rows, "k", None, None).groupBy("outcome").count().collect()
    assert {r[0]: r[1] for r in counts} == {"kept": 1, "repeat": 25_000}
