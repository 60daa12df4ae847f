-- Sellers with a delivered sale, by month of their first sale and months since.
WITH s AS (
  SELECT i.seller_id, o.order_purchase_timestamp AS t FROM order_items i JOIN market_orders o USING (order_id)
  WHERE o.order_status = 'delivered' AND i.seller_id IS NOT NULL AND o.order_purchase_timestamp IS NOT NULL
), f AS (SELECT seller_id, date_trunc('month', min(t)) AS cohort FROM s GROUP BY 1),
n AS (SELECT cohort, count(*) AS cohort_size FROM f GROUP BY 1),
g AS (
  SELECT cohort, date_diff('month', cohort, date_trunc('month', t)) AS month_number, count(DISTINCT seller_id) AS active_sellers
  FROM s JOIN f USING (seller_id) GROUP BY 1, 2
)
SELECT CAST(cohort AS TIMESTAMP) AS cohort_month, month_number, active_sellers, cohort_size,
  CAST((20000 * CAST(active_sellers AS HUGEINT) + cohort_size) // (2 * cohort_size) AS DOUBLE) / 100 AS retention_rate_pct
FROM g JOIN n USING (cohort)
