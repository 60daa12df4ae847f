-- Total, distinct and extra copies of rows in each raw table.
SELECT table_name, total_rows, distinct_rows, total_rows - distinct_rows AS extra_copies FROM (
SELECT 'customers' AS table_name, (SELECT count(*) FROM customers) AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)) AS distinct_rows
UNION ALL SELECT 'market_orders', (SELECT count(*) FROM market_orders), (SELECT count(*) FROM (SELECT DISTINCT * FROM market_orders))
UNION ALL SELECT 'order_items', (SELECT count(*) FROM order_items), (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items))
UNION ALL SELECT 'order_payments', (SELECT count(*) FROM order_payments), (SELECT count(*) FROM (SELECT DISTINCT * FROM order_payments))
UNION ALL SELECT 'order_status_updates', (SELECT count(*) FROM order_status_updates),
  (SELECT count(*) FROM (SELECT DISTINCT * FROM order_status_updates))
UNION ALL SELECT 'orders_landing', (SELECT count(*) FROM orders_landing), (SELECT count(*) FROM (SELECT DISTINCT * FROM orders_landing))
)
