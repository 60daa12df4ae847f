-- Rows per table and outcome when keys and references are enforced, dependants following their rows.
WITH c AS (SELECT *, count(*) AS copies FROM customers GROUP BY ALL),
c2 AS (SELECT *, count(*) OVER (PARTITION BY customer_id) > 1 AS clash FROM c),
c3 AS (SELECT *, CASE WHEN clash THEN 'key_conflict' ELSE 'kept' END AS outcome FROM c2),
o AS (SELECT *, count(*) AS copies FROM market_orders GROUP BY ALL),
o2 AS (SELECT *, count(*) OVER (PARTITION BY order_id) > 1 AS clash FROM o),
o3 AS (SELECT *, CASE WHEN clash THEN 'key_conflict'
  WHEN NOT coalesce(customer_id IN (SELECT customer_id FROM c3 WHERE outcome = 'kept'), false) THEN 'missing_reference'
  ELSE 'kept' END AS outcome FROM o2),
i AS (SELECT *, count(*) AS copies FROM order_items GROUP BY ALL),
i3 AS (SELECT *, CASE WHEN order_id IN (SELECT order_id FROM o3 WHERE outcome = 'kept') THEN 'kept'
  ELSE 'missing_reference' END AS outcome FROM i),
p AS (SELECT *, count(*) AS copies FROM order_payments GROUP BY ALL),
p3 AS (SELECT *, CASE WHEN order_id IN (SELECT order_id FROM o3 WHERE outcome = 'kept') THEN 'kept'
  ELSE 'missing_reference' END AS outcome FROM p),
u AS (
  SELECT 'customers' AS table_name, outcome, copies FROM c3 UNION ALL
  SELECT 'market_orders', outcome, copies FROM o3 UNION ALL
  SELECT 'order_items', outcome, copies FROM i3 UNION ALL
  SELECT 'order_payments', outcome, copies FROM p3
)
SELECT table_name, outcome, count(*) AS row_count FROM u GROUP BY ALL
UNION ALL
SELECT table_name, 'repeat', CAST(sum(copies - 1) AS BIGINT) FROM u GROUP BY table_name HAVING sum(copies - 1) > 0
