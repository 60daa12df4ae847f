-- Histogram of orders per person; the null person group counts in the denominator only.
WITH p AS (
  SELECT c.customer_unique_id, count(*) AS order_count
  FROM customers c JOIN market_orders o ON o.customer_id = c.customer_id
  GROUP BY c.customer_unique_id
), g AS (
  SELECT order_count, count(customer_unique_id) AS num_customers, count(*) AS groups FROM p GROUP BY order_count
), t AS (SELECT sum(groups) AS n FROM g)
SELECT order_count, num_customers,
       CAST((20000 * CAST(num_customers AS HUGEINT) + n) // (2 * n) AS DOUBLE) / 100 AS pct_of_customers
FROM g, t ORDER BY order_count
