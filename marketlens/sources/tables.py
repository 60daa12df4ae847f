"""Reading stored marketplace tables.

Tables are stored one folder or file per table, named as below, in a directory
the caller passes. Parquet is the stored format; reading it gives column
pruning and filter pushdown at the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from marketlens.sources.schema import LANDING_LINES, STATUS_UPDATES, Marketplace, conform

# Stored names of the tables, keyed by the name the reports use.
TABLE_FILES = {
    "customers": "customers",
    "orders": "market_orders",
    "order_items": "order_items",
    "order_payments": "order_payments",
    "order_status_updates": "order_status_updates",
    "orders_landing": "orders_landing",
}


def table_path(tables_dir: str, table: str) -> str:
    """Path of a stored table inside ``tables_dir``."""
    name = TABLE_FILES.get(table, table)
    candidate = os.path.join(tables_dir, f"{name}.parquet")
    if "://" in tables_dir or os.path.exists(candidate):
        return candidate
    return os.path.join(tables_dir, name)


def read_table(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Read one stored table as it is, with no type changes."""
    return spark.read.parquet(table_path(tables_dir, table))


def load_parquet(spark: SparkSession, tables_dir: str) -> Marketplace:
    """Read the four stored marketplace tables and apply their declared schemas."""
    return Marketplace(
        conform(read_table(spark, tables_dir, "customers"), "customers"),
        conform(read_table(spark, tables_dir, "orders"), "orders"),
        conform(read_table(spark, tables_dir, "order_items"), "order_items"),
        conform(read_table(spark, tables_dir, "order_payments"), "order_payments"),
    )


def load_status_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the order status change feed with its declared column types."""
    df = read_table(spark, tables_dir, "order_status_updates")
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in STATUS_UPDATES.fields])


def load_landing_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the raw lines of order export files."""
    df = read_table(spark, tables_dir, "orders_landing")
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in LANDING_LINES.fields])


def scan_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored orders table with its eight declared columns and types."""
    return load_parquet(spark, tables_dir).orders
