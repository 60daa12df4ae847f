-- Orders of any status per two-digit clock hour of purchase.
SELECT strftime(order_purchase_timestamp, '%H') AS hour_of_day, count(*) AS total_orders
FROM market_orders GROUP BY 1 ORDER BY 1 NULLS FIRST
