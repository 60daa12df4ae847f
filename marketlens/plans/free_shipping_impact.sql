-- Freight of delivered orders worth more than 150, per customer state.
WITH o AS (SELECT DISTINCT order_id, customer_id FROM market_orders WHERE order_status = 'delivered'),
i AS (
  SELECT order_id, coalesce(sum(CAST(price AS DECIMAL(18,2))), 0) AS v,
    CAST(coalesce(sum(CAST(freight_value AS DECIMAL(18,2))), 0) * 100 AS HUGEINT) AS f
  FROM order_items GROUP BY 1
), c AS (
  SELECT customer_id, CASE WHEN count(DISTINCT customer_state) = 1 THEN min(customer_state) END AS customer_state
  FROM customers GROUP BY 1
), g AS (
  SELECT c.customer_state, count(*) AS total_orders, count(*) FILTER (WHERE v > 150) AS free_orders,
    CAST(sum(f) AS HUGEINT) AS f, CAST(coalesce(sum(f) FILTER (WHERE v > 150), 0) AS HUGEINT) AS w
  FROM o JOIN i USING (order_id) LEFT JOIN c ON c.customer_id = o.customer_id GROUP BY 1
)
SELECT customer_state, total_orders, free_orders, CAST(f AS DOUBLE) / 100 AS total_freight, CAST(w AS DOUBLE) / 100 AS freight_waived,
  CASE WHEN f > 0 THEN CAST((20000 * w + f) // (2 * f) AS DOUBLE) / 100 END AS waived_pct
FROM g
