-- Month-over-month growth of delivered item revenue over the months present.
WITH s AS (
  SELECT strftime(o.order_purchase_timestamp, '%Y-%m') AS month, sum(CAST(i.price AS DECIMAL(18,2))) AS rev
  FROM market_orders o JOIN order_items i ON i.order_id = o.order_id
  WHERE o.order_status = 'delivered' GROUP BY 1
), w AS (
  SELECT month, rev, lag(rev) OVER (ORDER BY month NULLS FIRST) AS prev FROM s
), c AS (
  SELECT month, rev, prev, CAST((rev - prev) * 10000 AS HUGEINT) AS a, CAST(prev * 100 AS HUGEINT) AS b FROM w
)
SELECT month, CAST(rev AS DOUBLE) AS monthly_revenue, CAST(prev AS DOUBLE) AS prev_revenue,
       CASE WHEN b <> 0 THEN sign(a) * sign(b) * CAST((2 * abs(a) * 100 + abs(b)) // (2 * abs(b)) AS DOUBLE) / 100 END
         AS mom_growth_pct
FROM c ORDER BY month NULLS FIRST
