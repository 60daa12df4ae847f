-- Top states by orders of any status; share of the sum over all states.
WITH j AS (
  SELECT c.customer_state, c.customer_unique_id, o.order_id, CAST(i.price AS DECIMAL(18,2)) AS price
  FROM customers c JOIN market_orders o ON o.customer_id = c.customer_id
  JOIN order_items i ON i.order_id = o.order_id
), g AS (
  SELECT customer_state, count(DISTINCT customer_unique_id) AS unique_customers,
         count(DISTINCT order_id) AS total_orders, sum(price) AS rev
  FROM j GROUP BY customer_state
), t AS (SELECT sum(total_orders) AS n FROM g)
SELECT customer_state, unique_customers, total_orders, CAST(rev AS DOUBLE) AS total_revenue,
       CAST((20000 * CAST(total_orders AS HUGEINT) + n) // (2 * n) AS DOUBLE) / 100 AS pct_of_orders
FROM g, t
ORDER BY total_orders DESC, customer_state NULLS FIRST
LIMIT 10
