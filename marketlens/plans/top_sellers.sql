-- Top sellers by delivered item revenue.
WITH j AS (
  SELECT i.seller_id, i.order_id, CAST(i.price AS DECIMAL(18,2)) AS price, CAST(i.freight_value AS DECIMAL(18,2)) AS fr
  FROM order_items i JOIN market_orders o ON o.order_id = i.order_id WHERE o.order_status = 'delivered'
), g AS (
  SELECT seller_id, count(DISTINCT order_id) AS total_orders, count(*) AS total_items_sold,
         sum(price) AS rev, count(price) AS n, sum(fr) AS fr
  FROM j GROUP BY 1
)
SELECT seller_id, total_orders, total_items_sold, CAST(rev AS DOUBLE) AS total_revenue,
       CASE WHEN n > 0 THEN CAST((2 * CAST(rev * 100 AS HUGEINT) + n) // (2 * n) AS DOUBLE) / 100 END AS avg_item_price,
       CAST(fr AS DOUBLE) AS total_freight_charged
FROM g ORDER BY total_revenue DESC NULLS LAST, seller_id NULLS FIRST LIMIT 10
