"""One clean record per person, merged from all of their accounts."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from marketlens.sources.schema import Marketplace


@F.pandas_udf(StringType())
def _composed(text: pd.Series) -> pd.Series:
    """Text in Unicode's composed form (NFC), for which Spark has no function."""
    return text.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")


def _trimmed(name: str) -> Column:
    """Text without outer white space of any kind; null if nothing is left."""
    text = F.regexp_replace(name, r"(?U)^\s+|\s+$", "")
    return F.when(text != "", text)


def customer_master(m: Marketplace) -> DataFrame:
    """One row per person: accounts, orders of any status, first and last purchase, and the current address.

    The address comes whole from one stored row: that of the account that bought last, by greatest id on ties.
    Case, outer white space, Unicode form and lost leading zeros of addresses make no difference.
    """
    zip_code = _trimmed("customer_zip_code")
    accounts = m.customers.where("customer_unique_id is not null").select(
        "customer_unique_id",
        "customer_id",
        _composed(F.upper(_trimmed("customer_state"))).alias("state"),
        _composed(F.lower(_trimmed("customer_city"))).alias("city"),
        _composed(F.when(F.length(zip_code) < 5, F.lpad(zip_code, 5, "0")).otherwise(zip_code)).alias("zip"),
    )
    # Of an account's rows, the greatest address stays. Structs compare field by field, with nulls lowest.
    accounts = accounts.groupBy("customer_unique_id", "customer_id").agg(F.max(F.struct("state", "city", "zip")).alias("address"))
    times = (F.min("order_purchase_timestamp").alias("first"), F.max("order_purchase_timestamp").alias("last"))
    orders = m.orders.where("customer_id is not null").groupBy("customer_id", "order_id").agg(*times)
    bought = accounts.join(orders, "customer_id", "left")
    # Distinct orders and accounts are counted in two steps, so that a person with very many is no hot group.
    per_order = bought.groupBy("customer_unique_id", "order_id").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    totals = per_order.groupBy("customer_unique_id").agg(
        F.count("order_id").alias("total_orders"),
        F.min("first").alias("first_purchase"),
        F.max("last").alias("last_purchase"),
    )
    per_account = bought.groupBy("customer_unique_id", "customer_id", "address").agg(F.max("last").alias("last"))
    current = per_account.groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("accounts"), F.max(F.struct("last", "customer_id", "address"))["address"].alias("address")
    )
    return current.join(totals, "customer_unique_id").select(
        "customer_unique_id",
        F.col("address.zip").alias("customer_zip_code"),
        F.col("address.city").alias("customer_city"),
        F.col("address.state").alias("customer_state"),
        "accounts",
        "total_orders",
        "first_purchase",
        "last_purchase",
    )
