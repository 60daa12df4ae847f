-- Orders with payment totals at or above the exactly interpolated 90th percentile.
WITH t AS (SELECT order_id, sum(CAST(payment_value AS DECIMAL(18,2))) AS total FROM order_payments GROUP BY 1),
r AS (SELECT CAST(total * 100 AS HUGEINT) AS c, row_number() OVER (ORDER BY total) - 1 AS rk FROM t),
n AS (SELECT count(*) AS n FROM t),
pos AS (SELECT (n - 1) * 9 // 10 AS lo, (n - 1) * 9 % 10 AS f FROM n),
th AS (
  SELECT (SELECT c FROM r WHERE rk = lo) * 10 + f * ((SELECT c FROM r WHERE rk = lo + (f > 0)::INT) - (SELECT c FROM r WHERE rk = lo)) AS t10
  FROM pos
),
k AS (SELECT * FROM t WHERE CAST(total * 1000 AS HUGEINT) >= (SELECT t10 FROM th))
SELECT k.order_id, CAST(k.total AS DOUBLE) AS total_payment, c.customer_state, o.order_status,
       p.payment_type, p.payment_installments
FROM k JOIN market_orders o ON o.order_id = k.order_id
JOIN customers c ON c.customer_id = o.customer_id
JOIN order_payments p ON p.order_id = k.order_id AND p.payment_sequential = 1
ORDER BY k.total DESC, k.order_id, p.payment_type, p.payment_installments
LIMIT 20
