"""Declared schemas of the four marketplace tables and the typed table holder.

Each table has a fixed column list in declared order. :func:`conform` applies
it to any input DataFrame: ids and labels stay text, times become
``timestamp_ntz``, money becomes ``decimal(18,2)`` rounded half away from zero
to cents, and sequence numbers become ``int``. It is a pure projection, so
filters and column pruning still reach the file scan underneath.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.exact import MONEY

_S = T.StringType()
_TS = T.TimestampNTZType()
_INT = T.IntegerType()
_MONEY = T.DecimalType(18, 2)

CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", _S),
        T.StructField("customer_unique_id", _S),
        T.StructField("customer_zip_code", _S),
        T.StructField("customer_city", _S),
        T.StructField("customer_state", _S),
    ]
)

ORDERS = T.StructType(
    [
        T.StructField("order_id", _S),
        T.StructField("customer_id", _S),
        T.StructField("order_status", _S),
        T.StructField("order_purchase_timestamp", _TS),
        T.StructField("order_approved_at", _TS),
        T.StructField("order_delivered_carrier_date", _TS),
        T.StructField("order_delivered_customer_date", _TS),
        T.StructField("order_estimated_delivery_date", _TS),
    ]
)

ORDER_ITEMS = T.StructType(
    [
        T.StructField("order_id", _S),
        T.StructField("order_item_id", _INT),
        T.StructField("product_id", _S),
        T.StructField("seller_id", _S),
        T.StructField("shipping_limit_date", _TS),
        T.StructField("price", _MONEY),
        T.StructField("freight_value", _MONEY),
    ]
)

ORDER_PAYMENTS = T.StructType(
    [
        T.StructField("order_id", _S),
        T.StructField("payment_sequential", _INT),
        T.StructField("payment_type", _S),
        T.StructField("payment_installments", _INT),
        T.StructField("payment_value", _MONEY),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "customers": CUSTOMERS,
    "orders": ORDERS,
    "order_items": ORDER_ITEMS,
    "order_payments": ORDER_PAYMENTS,
}

# Change feed of order status, as delivered by the order systems.
STATUS_UPDATES = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("order_id", _S),
        T.StructField("order_status", _S),
        T.StructField("status_time", _TS),
        T.StructField("delivered_customer_date", _TS),
        T.StructField("source", _S),
        T.StructField("received_at", _TS),
    ]
)

# Raw lines of order export files.
LANDING_LINES = T.StructType(
    [
        T.StructField("file_name", _S),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", _S),
    ]
)


def _typed(field: T.StructField) -> F.Column:
    c = F.col(field.name)
    if isinstance(field.dataType, T.DecimalType):
        return F.round(c, 2).cast(MONEY).alias(field.name)
    return c.cast(field.dataType).alias(field.name)


def conform(df: DataFrame, table: str) -> DataFrame:
    """Apply the declared schema of ``table`` to ``df``, keeping every row."""
    schema = SCHEMAS[table]
    return df.select(*[_typed(f) for f in schema.fields])


@dataclass(frozen=True)
class Marketplace:
    """The four typed marketplace tables that every report reads."""

    customers: DataFrame
    orders: DataFrame
    order_items: DataFrame
    order_payments: DataFrame

    @classmethod
    def of(
        cls,
        customers: DataFrame,
        orders: DataFrame,
        order_items: DataFrame,
        order_payments: DataFrame,
    ) -> Marketplace:
        """Conform four raw DataFrames to their declared schemas."""
        return cls(
            conform(customers, "customers"),
            conform(orders, "orders"),
            conform(order_items, "order_items"),
            conform(order_payments, "order_payments"),
        )

    def with_orders(self, orders: DataFrame) -> Marketplace:
        """The same tables with a different orders table."""
        return Marketplace(self.customers, conform(orders, "orders"), self.order_items, self.order_payments)
