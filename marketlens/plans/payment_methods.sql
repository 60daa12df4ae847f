-- Orders, value and mean payment per method; share of distinct paid orders.
WITH p AS (SELECT order_id, payment_type, CAST(payment_value AS DECIMAL(18,2)) AS v FROM order_payments),
g AS (SELECT payment_type, count(DISTINCT order_id) AS total_orders, sum(v) AS s, count(v) AS n FROM p GROUP BY 1),
t AS (SELECT count(DISTINCT order_id) AS d FROM p)
SELECT payment_type, total_orders, CAST(s AS DOUBLE) AS total_value,
       CASE WHEN n > 0 THEN sign(CAST(s * 100 AS HUGEINT)) *
         CAST((2 * abs(CAST(s * 100 AS HUGEINT)) + n) // (2 * n) AS DOUBLE) / 100 END AS avg_payment_value,
       CASE WHEN d > 0 THEN CAST((20000 * CAST(total_orders AS HUGEINT) + d) // (2 * d) AS DOUBLE) / 100 END
         AS pct_of_orders
FROM g, t ORDER BY total_orders DESC, payment_type NULLS FIRST
