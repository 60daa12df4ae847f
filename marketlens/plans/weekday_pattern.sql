-- Orders of any status per weekday of purchase (Sunday = '0') with shares.
WITH g AS (
  SELECT CASE dayofweek(order_purchase_timestamp)
           WHEN 0 THEN 'Sunday' WHEN 1 THEN 'Monday' WHEN 2 THEN 'Tuesday' WHEN 3 THEN 'Wednesday'
           WHEN 4 THEN 'Thursday' WHEN 5 THEN 'Friday' WHEN 6 THEN 'Saturday' END AS day_of_week,
         CAST(dayofweek(order_purchase_timestamp) AS VARCHAR) AS dow_num,
         count(*) AS total_orders
  FROM market_orders GROUP BY 1, 2
), t AS (SELECT sum(total_orders) AS n FROM g)
SELECT day_of_week, dow_num, total_orders,
       CAST((20000 * CAST(total_orders AS HUGEINT) + n) // (2 * n) AS DOUBLE) / 100 AS pct
FROM g, t ORDER BY dow_num NULLS FIRST
