-- Top states by delivered orders; share of every delivered order row.
WITH j AS (
  SELECT c.customer_state, c.customer_unique_id, o.order_id, CAST(i.price AS DECIMAL(18,2)) AS price
  FROM customers c JOIN market_orders o ON o.customer_id = c.customer_id
  JOIN order_items i ON i.order_id = o.order_id
  WHERE o.order_status = 'delivered'
), d AS (SELECT count(*) AS n FROM market_orders WHERE order_status = 'delivered'),
g AS (
  SELECT customer_state, count(DISTINCT customer_unique_id) AS unique_customers,
         count(DISTINCT order_id) AS total_orders, sum(price) AS rev
  FROM j GROUP BY customer_state
)
SELECT customer_state, unique_customers, total_orders, CAST(rev AS DOUBLE) AS total_revenue,
       CASE WHEN n > 0 THEN CAST((20000 * CAST(total_orders AS HUGEINT) + n) // (2 * n) AS DOUBLE) / 100 END
         AS pct_of_orders
FROM g, d
ORDER BY total_orders DESC, customer_state NULLS FIRST
LIMIT 10
