-- NULL and dangling references per relation between the tables.
WITH r AS (
  SELECT 'market_orders.customer_id>customers.customer_id' AS relation, customer_id AS k,
         customer_id IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL) AS hit FROM market_orders
  UNION ALL
  SELECT 'order_items.order_id>market_orders.order_id', order_id,
         order_id IN (SELECT order_id FROM market_orders WHERE order_id IS NOT NULL) FROM order_items
  UNION ALL
  SELECT 'order_payments.order_id>market_orders.order_id', order_id,
         order_id IN (SELECT order_id FROM market_orders WHERE order_id IS NOT NULL) FROM order_payments
  UNION ALL
  SELECT 'order_status_updates.order_id>market_orders.order_id', order_id,
         order_id IN (SELECT order_id FROM market_orders WHERE order_id IS NOT NULL) FROM order_status_updates
)
SELECT relation, count(*) FILTER (WHERE k IS NULL) AS null_rows,
       count(*) FILTER (WHERE k IS NOT NULL AND NOT hit) AS orphan_rows,
       count(DISTINCT k) FILTER (WHERE k IS NOT NULL AND NOT hit) AS orphan_keys
FROM r GROUP BY relation
