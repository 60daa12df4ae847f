-- Orders with payment totals at or above the total at position floor(0.9 n), with main payment.
WITH t AS (SELECT order_id, sum(CAST(payment_value AS DECIMAL(18,2))) AS total FROM order_payments GROUP BY 1),
r AS (SELECT total, row_number() OVER (ORDER BY total) - 1 AS rk FROM t),
th AS (SELECT total AS v FROM r WHERE rk = (SELECT CAST(floor(count(*) * 9 / 10) AS BIGINT) FROM t)),
k AS (SELECT * FROM t WHERE total >= (SELECT v FROM th))
SELECT k.order_id, CAST(k.total AS DOUBLE) AS total_payment, c.customer_state, o.order_status,
       p.payment_type, p.payment_installments
FROM k JOIN market_orders o ON o.order_id = k.order_id
JOIN customers c ON c.customer_id = o.customer_id
JOIN order_payments p ON p.order_id = k.order_id AND p.payment_sequential = 1
ORDER BY k.total DESC, k.order_id, p.payment_type, p.payment_installments
LIMIT 20
