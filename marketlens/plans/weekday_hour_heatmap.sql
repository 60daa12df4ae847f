-- Orders with a purchase time per weekday (Sunday = 0) and hour.
SELECT CAST(dayofweek(order_purchase_timestamp) AS INTEGER) AS dow_num,
       CAST(hour(order_purchase_timestamp) AS INTEGER) AS hour,
       count(*) AS total_orders
FROM market_orders WHERE order_purchase_timestamp IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
