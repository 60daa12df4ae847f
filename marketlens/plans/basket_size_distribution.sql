-- Orders present in both tables by number of item rows, with shares.
WITH c AS (
  SELECT order_id, count(*) AS item_count FROM order_items
  WHERE order_id IN (SELECT order_id FROM market_orders) GROUP BY order_id
), g AS (SELECT item_count, count(*) AS total_orders FROM c GROUP BY item_count),
t AS (SELECT sum(total_orders) AS n FROM g)
SELECT item_count, total_orders,
       CAST((20000 * CAST(total_orders AS HUGEINT) + n) // (2 * n) AS DOUBLE) / 100 AS pct_of_orders
FROM g, t ORDER BY item_count
