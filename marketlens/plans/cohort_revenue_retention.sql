-- Payments per first-purchase cohort and month offset 0 to 5, against the cohort's first month.
WITH po AS (
  SELECT o.order_id, c.customer_unique_id AS person,
         CAST(date_trunc('month', o.order_purchase_timestamp) AS TIMESTAMP) AS activity_month
  FROM customers c JOIN market_orders o ON o.customer_id = c.customer_id
  WHERE c.customer_unique_id IS NOT NULL AND o.order_purchase_timestamp IS NOT NULL
), co AS (SELECT person, min(activity_month) AS cohort_month FROM po GROUP BY person),
e AS (
  SELECT po.order_id, co.cohort_month,
         (year(activity_month) - year(cohort_month)) * 12 + month(activity_month) - month(cohort_month) AS month_number
  FROM po JOIN co ON co.person = po.person
), g AS (
  SELECT e.cohort_month, CAST(e.month_number AS BIGINT) AS month_number,
         sum(CAST(p.payment_value AS DECIMAL(18,2))) AS rev
  FROM e JOIN order_payments p ON p.order_id = e.order_id
  WHERE e.month_number BETWEEN 0 AND 5 GROUP BY 1, 2
), f AS (
  SELECT *, CAST(rev * 10000 AS HUGEINT) AS a,
         CAST(max(CASE WHEN month_number = 0 THEN rev END) OVER (PARTITION BY cohort_month) * 100 AS HUGEINT) AS b
  FROM g
)
SELECT cohort_month, month_number, CAST(rev AS DOUBLE) AS revenue,
       CASE WHEN b <> 0 THEN sign(a) * sign(b) * CAST((2 * abs(a) * 100 + abs(b)) // (2 * abs(b)) AS DOUBLE) / 100 END
         AS revenue_pct_of_first
FROM f ORDER BY cohort_month, month_number
