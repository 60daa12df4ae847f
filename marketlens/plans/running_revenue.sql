-- Monthly delivered item revenue and its running total.
WITH s AS (
  SELECT strftime(o.order_purchase_timestamp, '%Y-%m') AS month, sum(CAST(i.price AS DECIMAL(18,2))) AS rev
  FROM market_orders o JOIN order_items i ON i.order_id = o.order_id
  WHERE o.order_status = 'delivered' GROUP BY 1
)
SELECT month, CAST(rev AS DOUBLE) AS monthly_revenue,
       CAST(sum(rev) OVER (ORDER BY month NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
         AS running_total_revenue
FROM s ORDER BY month NULLS FIRST
