-- Sellers dense-ranked by delivered revenue within SP, RJ and MG; one overall limit.
WITH j AS (
  SELECT c.customer_state, i.seller_id, CAST(i.price AS DECIMAL(18,2)) AS price
  FROM order_items i JOIN market_orders o ON o.order_id = i.order_id
  JOIN customers c ON c.customer_id = o.customer_id
  WHERE o.order_status = 'delivered' AND c.customer_state IN ('SP', 'RJ', 'MG')
), g AS (SELECT customer_state, seller_id, sum(price) AS rev FROM j GROUP BY 1, 2)
SELECT customer_state, seller_id, CAST(rev AS DOUBLE) AS revenue,
       CAST(dense_rank() OVER (PARTITION BY customer_state ORDER BY rev DESC NULLS LAST) AS BIGINT) AS state_rank
FROM g ORDER BY customer_state, state_rank, seller_id NULLS FIRST LIMIT 30
