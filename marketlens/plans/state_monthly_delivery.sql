-- Deliveries, late count and share, and mean days per customer state and purchase month.
WITH j AS (
  SELECT c.customer_state, strftime(o.order_purchase_timestamp, '%Y-%m') AS month,
         epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp) AS us,
         o.order_delivered_customer_date > o.order_estimated_delivery_date AS late
  FROM market_orders o JOIN customers c ON c.customer_id = o.customer_id
  WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
), g AS (
  SELECT customer_state, month, count(*) AS total_deliveries, count(*) FILTER (WHERE late) AS late,
         CAST(sum(us) AS HUGEINT) AS s, count(us) AS n
  FROM j GROUP BY 1, 2
)
SELECT customer_state, month, total_deliveries, late,
       CAST((20000 * CAST(late AS HUGEINT) + total_deliveries) // (2 * total_deliveries) AS DOUBLE) / 100 AS late_pct,
       CASE WHEN n > 0 THEN sign(s) *
         CAST((2 * abs(s) * 10 + n * 86400000000) // (2 * n * 86400000000) AS DOUBLE) / 10 END AS avg_delivery_days
FROM g
