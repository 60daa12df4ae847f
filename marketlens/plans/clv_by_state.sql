-- Lifetime value per state from payments of delivered orders.
WITH j AS (
  SELECT c.customer_state, c.customer_unique_id, CAST(p.payment_value AS DECIMAL(18,2)) AS v
  FROM customers c JOIN market_orders o ON o.customer_id = c.customer_id
  JOIN order_payments p ON p.order_id = o.order_id
  WHERE o.order_status = 'delivered'
), g AS (
  SELECT customer_state, count(DISTINCT customer_unique_id) AS unique_customers,
         sum(v) AS rev, count(v) AS n
  FROM j GROUP BY customer_state
), r AS (
  SELECT customer_state, unique_customers, CAST(rev AS DOUBLE) AS total_revenue,
         CASE WHEN n > 0 THEN sign(CAST(rev * 100 AS HUGEINT)) *
           CAST((2 * abs(CAST(rev * 100 AS HUGEINT)) + n) // (2 * n) AS DOUBLE) / 100 END AS avg_order_value,
         CASE WHEN unique_customers > 0 THEN sign(CAST(rev * 100 AS HUGEINT)) *
           CAST((2 * abs(CAST(rev * 100 AS HUGEINT)) + unique_customers) // (2 * unique_customers) AS DOUBLE) / 100 END
           AS clv_per_customer
  FROM g
)
SELECT * FROM r ORDER BY clv_per_customer DESC NULLS LAST, customer_state NULLS FIRST LIMIT 10
