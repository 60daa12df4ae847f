-- Totals over delivered orders joined to their item rows; money in exact cents.
WITH j AS (
  SELECT o.order_id, o.customer_id, i.seller_id, i.product_id,
         CAST(i.price AS DECIMAL(18,2)) AS price,
         CAST(i.freight_value AS DECIMAL(18,2)) AS freight_value
  FROM market_orders o JOIN order_items i ON i.order_id = o.order_id
  WHERE o.order_status = 'delivered'
)
SELECT
  count(DISTINCT order_id) AS total_orders,
  count(DISTINCT customer_id) AS total_customers,
  count(DISTINCT seller_id) AS total_sellers,
  count(DISTINCT product_id) AS total_products,
  CAST(sum(price) AS DOUBLE) AS total_revenue,
  CAST(sum(freight_value) AS DOUBLE) AS total_freight,
  CASE WHEN count(price) > 0 THEN
    CAST((2 * CAST(sum(price) * 100 AS HUGEINT) + count(price)) // (2 * count(price)) AS DOUBLE) / 100 END
    AS avg_product_price,
  CASE WHEN count(freight_value) > 0 THEN
    CAST((2 * CAST(sum(freight_value) * 100 AS HUGEINT) + count(freight_value)) // (2 * count(freight_value)) AS DOUBLE) / 100 END
    AS avg_freight_value
FROM j
