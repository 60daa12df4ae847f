-- Account and order ids that are NULL or held by more than one row.
SELECT 'customers' AS table_name, customer_id AS key, count(*) AS row_count
FROM customers GROUP BY customer_id HAVING customer_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'market_orders', order_id, count(*)
FROM market_orders GROUP BY order_id HAVING order_id IS NULL OR count(*) > 1
