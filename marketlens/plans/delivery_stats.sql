-- Delivery time statistics and late share over delivered orders with both times.
WITH d AS (
  SELECT epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp) AS us,
         order_delivered_customer_date > order_estimated_delivery_date AS late
  FROM market_orders
  WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL
    AND order_delivered_customer_date IS NOT NULL
), g AS (
  SELECT CAST(sum(us) AS HUGEINT) AS s, CAST(min(us) AS HUGEINT) AS lo, CAST(max(us) AS HUGEINT) AS hi,
         count(*) FILTER (WHERE late) AS late_deliveries, count(*) AS total_delivered
  FROM d
)
SELECT
  CASE WHEN total_delivered > 0 THEN sign(s) *
    CAST((2 * abs(s) * 10 + total_delivered * 86400000000) // (2 * total_delivered * 86400000000) AS DOUBLE) / 10 END
    AS avg_delivery_days,
  sign(lo) * CAST((2 * abs(lo) * 10 + 86400000000) // (2 * 86400000000) AS DOUBLE) / 10 AS min_delivery_days,
  sign(hi) * CAST((2 * abs(hi) * 10 + 86400000000) // (2 * 86400000000) AS DOUBLE) / 10 AS max_delivery_days,
  late_deliveries, total_delivered,
  CASE WHEN total_delivered > 0 THEN
    CAST((20000 * CAST(late_deliveries AS HUGEINT) + total_delivered) // (2 * total_delivered) AS DOUBLE) / 100 END
    AS late_delivery_pct
FROM g
