-- Delivered orders, exact item revenue and mean item price per purchase month.
WITH j AS (
  SELECT strftime(o.order_purchase_timestamp, '%Y-%m') AS month, o.order_id,
         CAST(i.price AS DECIMAL(18,2)) AS price
  FROM market_orders o JOIN order_items i ON i.order_id = o.order_id
  WHERE o.order_status = 'delivered'
)
SELECT month, count(DISTINCT order_id) AS total_orders,
       CAST(sum(price) AS DOUBLE) AS monthly_revenue,
       CASE WHEN count(price) > 0 THEN
         CAST((2 * CAST(sum(price) * 100 AS HUGEINT) + count(price)) // (2 * count(price)) AS DOUBLE) / 100 END
         AS avg_order_value
FROM j GROUP BY month ORDER BY month NULLS FIRST
