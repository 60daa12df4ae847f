"""Dashboard views: the monthly KPI and customer segment reports as named session views.

The views are SQL over the tables' paths. Each read looks up the tables' files anew, so a
view returns the report over what is stored at that time; a view made from a DataFrame would
keep the files of the day it was made.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.plans.customers import CustomerThresholds
from marketlens.sources.tables import table_path

MONTHLY_KPI_VIEW = "vw_monthly_kpi"
CUSTOMER_SEGMENTS_VIEW = "vw_customer_segments"

MONTHLY_KPI_SQL = """
WITH items AS (
  SELECT order_id, count(*) AS n, sum(price) AS price, count(price) AS prices, sum(freight_value) AS freight
  FROM (SELECT order_id, CAST(round(price, 2) AS DECIMAL(18,2)) AS price,
               CAST(round(freight_value, 2) AS DECIMAL(18,2)) AS freight_value FROM parquet.`{order_items}`)
  GROUP BY order_id
), sold AS (
  SELECT date_format(order_purchase_timestamp, 'yyyy-MM') AS month, o.order_id, customer_id, i.n, price, prices, freight,
         CAST(timestampdiff(MICROSECOND, order_purchase_timestamp, order_delivered_customer_date) AS DECIMAL(38,0)) AS us,
         coalesce(order_delivered_customer_date > order_estimated_delivery_date, false) AS late
  FROM parquet.`{orders}` o JOIN items i ON i.order_id = o.order_id WHERE order_status = 'delivered'
), months AS (
  SELECT month, count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS people, sum(price) AS price,
         sum(prices) AS prices, sum(freight) AS freight, sum(us * n) AS us, sum(n) FILTER (WHERE us IS NOT NULL) AS timed,
         coalesce(sum(n) FILTER (WHERE late), 0) AS late
  FROM sold GROUP BY month
)
SELECT month, orders AS total_orders, people AS unique_customers, CAST(price AS DOUBLE) AS gross_revenue,
       CAST(freight AS DOUBLE) AS total_freight,
       CASE WHEN prices > 0 THEN CAST((CAST(200 * price AS DECIMAL(38,0)) + prices) DIV (2 * prices) AS DOUBLE) / 100 END
         AS avg_order_value,
       sign(us) * CAST((20 * abs(us) + timed * 86400000000BD) DIV (2 * timed * 86400000000BD) AS DOUBLE) / 10
         AS avg_delivery_days,
       late AS late_orders
FROM months
"""

CUSTOMER_SEGMENTS_SQL = """
WITH people AS (
  SELECT customer_unique_id, customer_state, count(DISTINCT o.order_id) AS total_orders,
         CAST(sum(CAST(round(payment_value, 2) AS DECIMAL(18,2))) AS DOUBLE) AS total_spent,
         max(order_purchase_timestamp) AS last_purchase
  FROM parquet.`{customers}` c JOIN parquet.`{orders}` o ON o.customer_id = c.customer_id
  JOIN parquet.`{order_payments}` p ON p.order_id = o.order_id
  WHERE order_status = 'delivered' GROUP BY customer_unique_id, customer_state
)
SELECT *, CASE WHEN total_orders >= {rules.vip_orders} AND total_spent >= {rules.vip_spent} THEN 'VIP'
               WHEN total_orders >= {rules.loyal_orders} OR total_spent >= {rules.loyal_spent} THEN 'Loyal'
               WHEN total_orders = 1 AND total_spent >= {rules.promising_spent} THEN 'Promising'
               ELSE 'One-Time Buyer' END AS customer_segment
FROM people
"""


def register_views(
    spark: SparkSession, tables_dir: str, replace: bool, rules: CustomerThresholds = CustomerThresholds()
) -> list[str]:
    """Register both views; with ``replace`` False an existing view of a name is left as it is."""
    tables = ("customers", "orders", "order_items", "order_payments")
    paths = {t: table_path(tables_dir, t) for t in tables}
    reports = {MONTHLY_KPI_VIEW: MONTHLY_KPI_SQL, CUSTOMER_SEGMENTS_VIEW: CUSTOMER_SEGMENTS_SQL}
    for name, text in reports.items():
        if replace or not spark.catalog.tableExists(name):
            spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {text.format(rules=rules, **paths)}")
    return list(reports)


def view_row_counts(spark: SparkSession, names: list[str]) -> DataFrame:
    """One row per view: its name and the number of rows it returns now."""
    parts = [
        spark.table(n).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("view_name"), "row_count")
        for n in names
    ]
    return reduce(DataFrame.unionByName, parts)


def dashboard_views_keep_existing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the dashboard views unless present, and count the rows each returns."""
    return view_row_counts(spark, register_views(spark, tables_dir, replace=False))


def dashboard_views_replace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create or replace the dashboard views, and count the rows each returns."""
    return view_row_counts(spark, register_views(spark, tables_dir, replace=True))
