-- Rows per stored order status with the share of all order rows.
WITH g AS (SELECT order_status, count(*) AS order_count FROM market_orders GROUP BY order_status),
t AS (SELECT sum(order_count) AS n FROM g)
SELECT order_status, order_count,
       CAST((20000 * CAST(order_count AS HUGEINT) + n) // (2 * n) AS DOUBLE) / 100 AS pct_of_total
FROM g, t
ORDER BY order_count DESC, order_status NULLS FIRST
