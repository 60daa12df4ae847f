-- Cohort retention with the month field of the age as offset, one row per activity month.
WITH pm AS (
  SELECT DISTINCT c.customer_unique_id AS person,
         CAST(date_trunc('month', o.order_purchase_timestamp) AS TIMESTAMP) AS activity_month
  FROM customers c JOIN market_orders o ON o.customer_id = c.customer_id
  WHERE c.customer_unique_id IS NOT NULL AND o.order_purchase_timestamp IS NOT NULL
), pc AS (
  SELECT person, activity_month, min(activity_month) OVER (PARTITION BY person) AS cohort_month FROM pm
), e AS (
  SELECT cohort_month,
         (year(activity_month) - year(cohort_month)) * 12 + month(activity_month) - month(cohort_month) AS elapsed
  FROM pc
), g AS (SELECT cohort_month, elapsed, count(*) AS active_customers FROM e GROUP BY 1, 2),
s AS (
  SELECT *, max(CASE WHEN elapsed = 0 THEN active_customers END) OVER (PARTITION BY cohort_month) AS cohort_size
  FROM g
)
SELECT cohort_month, CAST(elapsed % 12 AS BIGINT) AS month_number, active_customers, cohort_size,
       CAST((20000 * CAST(active_customers AS HUGEINT) + cohort_size) // (2 * cohort_size) AS DOUBLE) / 100
         AS retention_rate_pct
FROM s WHERE elapsed % 12 <= 5 ORDER BY cohort_month, elapsed
