"""Data checks: primary keys, exact duplicate rows, dangling references and feed lateness.

Exports arrive without any constraint checked, so these reports find the rows
that break the declared keys and references. Each check aggregates per key
first (combined map-side), so a key held by very many rows costs one row per
task before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.timecols import micros_between
from marketlens.sources.schema import Marketplace

LATE_AFTER_SECONDS = 3600


def _violations(df: DataFrame, table: str, key: str) -> DataFrame:
    g = df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    return g.where(F.col(key).isNull() | (F.col("row_count") > 1)).select(
        F.lit(table).alias("table_name"), F.col(key).cast("string").alias("key"), "row_count"
    )


def key_violations(m: Marketplace) -> DataFrame:
    """Key values of ``customers.customer_id`` and the orders' ``order_id`` that are NULL or repeated."""
    return _violations(m.customers, "customers", "customer_id").unionByName(
        _violations(m.orders, "market_orders", "order_id")
    )


def duplicate_summary(df: DataFrame, table: str) -> DataFrame:
    """One row: total rows, distinct rows over all columns (NULLs equal) and extra copies."""
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return copies.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).select(
        F.lit(table).alias("table_name"),
        "total_rows",
        "distinct_rows",
        (F.col("total_rows") - F.col("distinct_rows")).alias("extra_copies"),
    )


def exact_duplicate_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """:func:`duplicate_summary` for each raw table, named by its key in ``tables``."""
    parts = [duplicate_summary(df, name) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def dangling_references(referencing: DataFrame, key: str, target: DataFrame, target_key: str, relation: str) -> DataFrame:
    """One row for a reference: NULL keys, rows whose key matches no target row, and such keys."""
    per_key = referencing.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("_rows"))
    targets = target.select(F.col(target_key).alias("_k")).where(F.col("_k").isNotNull())
    orphans = per_key.where(F.col("_k").isNotNull()).join(targets, "_k", "left_anti")
    nulls = per_key.where(F.col("_k").isNull()).agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint")).scalar()
    return orphans.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.count(F.lit(1)).alias("orphan_keys"),
    ).select(F.lit(relation).alias("relation"), nulls.alias("null_rows"), "orphan_rows", "orphan_keys")


def orphan_references(m: Marketplace, status_updates: DataFrame) -> DataFrame:
    """The four references between the tables, checked as exact text."""
    checks = [
        (m.orders, "customer_id", m.customers, "customer_id", "market_orders.customer_id>customers.customer_id"),
        (m.order_items, "order_id", m.orders, "order_id", "order_items.order_id>market_orders.order_id"),
        (m.order_payments, "order_id", m.orders, "order_id", "order_payments.order_id>market_orders.order_id"),
        (status_updates, "order_id", m.orders, "order_id", "order_status_updates.order_id>market_orders.order_id"),
    ]
    return reduce(DataFrame.unionByName, [dangling_references(*c) for c in checks])


def late_update_report(status_updates: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per (source, status): distinct updates, repeated deliveries, late arrivals and the largest lag.

    Repeated deliveries of an update repeat every value, so the feed is first
    reduced to one row per update with its number of copies.
    """
    lag = micros_between("status_time", "received_at")
    per_update = status_updates.groupBy("source", "order_status", "update_id").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.max(lag).alias("_lag"),
    )
    return per_update.groupBy("source", "order_status").agg(
        F.count(F.lit(1)).alias("updates"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("bigint").alias("redelivered_rows"),
        F.count(F.when(F.col("_lag") > late_after_seconds * 1_000_000, 1)).alias("late_updates"),
        (F.max("_lag").cast("double") / 1_000_000.0).alias("max_lag_seconds"),
    )
