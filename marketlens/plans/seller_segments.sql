-- Every seller with delivered orders, revenue, mean price and segment.
WITH j AS (
  SELECT i.seller_id, i.order_id, CAST(i.price AS DECIMAL(18,2)) AS price
  FROM order_items i JOIN market_orders o ON o.order_id = i.order_id WHERE o.order_status = 'delivered'
), g AS (
  SELECT seller_id, count(DISTINCT order_id) AS total_orders, CAST(sum(price) AS DOUBLE) AS total_revenue,
         CASE WHEN count(price) > 0 THEN
           CAST((2 * CAST(sum(price) * 100 AS HUGEINT) + count(price)) // (2 * count(price)) AS DOUBLE) / 100 END AS avg_price
  FROM j GROUP BY 1
)
SELECT *, CASE WHEN total_revenue >= 50000 AND total_orders >= 100 THEN 'Top Seller'
               WHEN total_revenue >= 10000 OR total_orders >= 50 THEN 'Growing Seller'
               WHEN total_orders >= 10 THEN 'Active Seller'
               ELSE 'New / Inactive Seller' END AS seller_segment
FROM g ORDER BY total_revenue DESC NULLS LAST, seller_id NULLS FIRST
