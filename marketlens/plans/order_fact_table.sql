-- One wide row per stored order row with account, item, payment and delivery measures.
WITH a AS (
  SELECT customer_id,
         CASE WHEN min(customer_unique_id) = max(customer_unique_id) THEN min(customer_unique_id) END AS customer_unique_id,
         CASE WHEN min(customer_state) = max(customer_state) THEN min(customer_state) END AS customer_state
  FROM customers GROUP BY 1
), i AS (
  SELECT order_id, count(*) AS n, sum(CAST(price AS DECIMAL(18,2))) AS p, sum(CAST(freight_value AS DECIMAL(18,2))) AS f
  FROM order_items GROUP BY 1
), p AS (SELECT order_id, count(*) AS n, sum(CAST(payment_value AS DECIMAL(18,2))) AS v FROM order_payments GROUP BY 1)
SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp, a.customer_unique_id, a.customer_state,
       coalesce(i.n, 0) AS item_count, CAST(i.p AS DOUBLE) AS items_price, CAST(i.f AS DOUBLE) AS items_freight,
       coalesce(p.n, 0) AS payment_count, CAST(p.v AS DOUBLE) AS payment_total,
       (epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp)) / 86400000000.0 AS delivery_days,
       o.order_delivered_customer_date > o.order_estimated_delivery_date AS is_late
FROM market_orders o LEFT JOIN a ON a.customer_id = o.customer_id
LEFT JOIN i ON i.order_id = o.order_id LEFT JOIN p ON p.order_id = o.order_id
