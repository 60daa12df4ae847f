-- Three-row trailing mean of monthly delivered item revenue.
WITH s AS (
  SELECT strftime(o.order_purchase_timestamp, '%Y-%m') AS month, sum(CAST(i.price AS DECIMAL(18,2))) AS rev
  FROM market_orders o JOIN order_items i ON i.order_id = o.order_id
  WHERE o.order_status = 'delivered' GROUP BY 1
), w AS (
  SELECT month, rev,
         CAST(sum(rev) OVER (ORDER BY month NULLS FIRST ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) * 100 AS HUGEINT) AS c,
         count(rev) OVER (ORDER BY month NULLS FIRST ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS n
  FROM s
)
SELECT month, CAST(rev AS DOUBLE) AS monthly_revenue,
       CASE WHEN n > 0 THEN CAST((2 * c + n) // (2 * n) AS DOUBLE) / 100 END AS moving_avg_3m
FROM w ORDER BY month NULLS FIRST
