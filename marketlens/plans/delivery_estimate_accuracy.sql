-- Days between delivery and estimate per customer state: mean, extremes and interpolated percentiles.
WITH d AS (
  SELECT c.customer_state, CAST(epoch_us(o.order_estimated_delivery_date) - epoch_us(o.order_delivered_customer_date) AS HUGEINT) AS us
  FROM market_orders o JOIN customers c USING (customer_id)
  WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL AND o.order_estimated_delivery_date IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY customer_state ORDER BY us) - 1 AS rk, count(*) OVER (PARTITION BY customer_state) AS n FROM d
), q AS (SELECT unnest([10, 25, 50, 75, 90]) AS p),
-- Position p (n - 1) / 100: the value below it and the one above it, weighted in hundredths.
v AS (
  SELECT r.customer_state, q.p,
    sum(us * CASE WHEN rk = (n - 1) * p // 100 THEN 100 - (n - 1) * p % 100 ELSE (n - 1) * p % 100 END) AS us100
  FROM r CROSS JOIN q WHERE rk = (n - 1) * p // 100 OR rk = (n - 1) * p // 100 + 1 GROUP BY ALL
), t AS (SELECT customer_state, p, sign(us100) * CAST((2 * abs(us100) + 864000000000) // 1728000000000 AS DOUBLE) / 10 AS x FROM v),
g AS (SELECT customer_state, count(*) AS n, CAST(sum(us) AS HUGEINT) AS s, min(us) AS lo, max(us) AS hi FROM d GROUP BY 1)
SELECT g.customer_state, g.n AS deliveries,
  sign(s) * CAST((20 * abs(s) + g.n * 86400000000) // (2 * g.n * 86400000000) AS DOUBLE) / 10 AS avg_days,
  sign(lo) * CAST((20 * abs(lo) + 86400000000) // 172800000000 AS DOUBLE) / 10 AS min_days,
  max(x) FILTER (WHERE p = 10) AS p10_days, max(x) FILTER (WHERE p = 25) AS p25_days,
  max(x) FILTER (WHERE p = 50) AS median_days, max(x) FILTER (WHERE p = 75) AS p75_days,
  max(x) FILTER (WHERE p = 90) AS p90_days,
  sign(hi) * CAST((20 * abs(hi) + 86400000000) // 172800000000 AS DOUBLE) / 10 AS max_days
FROM g JOIN t ON t.customer_state IS NOT DISTINCT FROM g.customer_state GROUP BY ALL
