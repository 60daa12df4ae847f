-- Credit card payment rows per number of installments, with value and share.
WITH g AS (
  SELECT payment_installments, count(*) AS num_transactions, sum(CAST(payment_value AS DECIMAL(18,2))) AS s
  FROM order_payments WHERE payment_type = 'credit_card' GROUP BY 1
), t AS (SELECT sum(num_transactions) AS d FROM g)
SELECT payment_installments, num_transactions, CAST(s AS DOUBLE) AS total_value,
       CAST((20000 * CAST(num_transactions AS HUGEINT) + d) // (2 * d) AS DOUBLE) / 100 AS pct
FROM g, t ORDER BY payment_installments NULLS FIRST
