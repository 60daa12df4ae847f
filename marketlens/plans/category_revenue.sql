-- Delivered item rows per product category; a product with several categories has none.
WITH c AS (
  SELECT product_id, CASE WHEN count(DISTINCT product_category) = 1 THEN min(product_category) END AS product_category
  FROM products GROUP BY 1
), g AS (
  SELECT c.product_category, count(DISTINCT i.order_id) AS total_orders, count(*) AS items_sold,
    CAST(sum(CAST(i.price AS DECIMAL(18,2))) * 100 AS HUGEINT) AS p, count(i.price) AS n,
    sum(CAST(i.freight_value AS DECIMAL(18,2))) AS f
  FROM order_items i JOIN market_orders o USING (order_id) LEFT JOIN c USING (product_id)
  WHERE o.order_status = 'delivered' GROUP BY 1
), t AS (SELECT CAST(sum(p) AS HUGEINT) AS total FROM g)
SELECT product_category, total_orders, items_sold, CAST(p AS DOUBLE) / 100 AS total_revenue, CAST(f AS DOUBLE) AS total_freight,
  CASE WHEN n > 0 THEN CAST((2 * p + n) // (2 * n) AS DOUBLE) / 100 END AS avg_item_price,
  CASE WHEN total > 0 THEN CAST((20000 * p + total) // (2 * total) AS DOUBLE) / 100 END AS pct_of_revenue
FROM g, t
