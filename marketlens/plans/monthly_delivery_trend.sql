-- Deliveries, mean days and late share per purchase month.
WITH d AS (
  SELECT strftime(order_purchase_timestamp, '%Y-%m') AS month,
         epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp) AS us,
         order_delivered_customer_date > order_estimated_delivery_date AS late
  FROM market_orders
  WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
), g AS (
  SELECT month, count(*) AS total_orders, count(*) FILTER (WHERE late) AS late,
         CAST(sum(us) AS HUGEINT) AS s, count(us) AS n
  FROM d GROUP BY month
)
SELECT month, total_orders,
       CASE WHEN n > 0 THEN sign(s) *
         CAST((2 * abs(s) * 10 + n * 86400000000) // (2 * n * 86400000000) AS DOUBLE) / 10 END AS avg_delivery_days,
       CAST((20000 * CAST(late AS HUGEINT) + total_orders) // (2 * total_orders) AS DOUBLE) / 100 AS late_pct
FROM g ORDER BY month NULLS FIRST
