-- Delivery speed and lateness per seller over distinct (seller, order, times) combinations.
WITH c AS (
  SELECT DISTINCT i.seller_id, o.order_id, o.order_purchase_timestamp, o.order_delivered_customer_date,
         o.order_estimated_delivery_date
  FROM order_items i JOIN market_orders o ON o.order_id = i.order_id
  WHERE o.order_status = 'delivered' AND o.order_purchase_timestamp IS NOT NULL
    AND o.order_delivered_customer_date IS NOT NULL
), g AS (
  SELECT seller_id, count(*) AS orders,
         count(*) FILTER (WHERE order_delivered_customer_date > order_estimated_delivery_date) AS late_orders,
         CAST(sum(epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) AS HUGEINT) AS s,
         count(*) AS n
  FROM c GROUP BY seller_id
)
SELECT seller_id, orders, late_orders,
       CAST((20000 * CAST(late_orders AS HUGEINT) + orders) // (2 * orders) AS DOUBLE) / 100 AS late_pct,
       sign(s) * CAST((2 * abs(s) * 10 + n * 86400000000) // (2 * n * 86400000000) AS DOUBLE) / 10 AS avg_delivery_days
FROM g
