-- Every cart of one or two products with every further product of the same orders.
WITH i AS (SELECT DISTINCT order_id, product_id AS p FROM order_items),
carts AS (
  SELECT order_id, p AS a, NULL AS b FROM i
  UNION ALL SELECT x.order_id, x.p, y.p FROM i x JOIN i y ON x.order_id = y.order_id AND x.p < y.p
), n AS (SELECT a, b, count(*) AS cart_orders FROM carts GROUP BY 1, 2),
s AS (SELECT p, count(*) AS k FROM i GROUP BY 1),
g AS (
  SELECT a, b, p, count(*) AS together FROM carts JOIN i USING (order_id) WHERE p <> a AND p IS DISTINCT FROM b
  GROUP BY 1, 2, 3 HAVING count(*) >= 2
)
SELECT g.a AS cart_product_a, g.b AS cart_product_b, g.p AS suggested_product, together AS orders_together, cart_orders,
  together / cart_orders AS confidence, together / cart_orders / (s.k / (SELECT count(DISTINCT order_id) FROM i)) AS lift
FROM g JOIN n ON n.a = g.a AND n.b IS NOT DISTINCT FROM g.b JOIN s ON s.p = g.p
