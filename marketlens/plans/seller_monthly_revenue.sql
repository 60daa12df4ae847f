-- Delivered item rows, orders and revenue per seller and purchase month.
SELECT i.seller_id, strftime(o.order_purchase_timestamp, '%Y-%m') AS month, count(*) AS items,
       count(DISTINCT i.order_id) AS orders, CAST(sum(CAST(i.price AS DECIMAL(18,2))) AS DOUBLE) AS revenue
FROM order_items i JOIN market_orders o ON o.order_id = i.order_id
WHERE o.order_status = 'delivered' GROUP BY 1, 2
