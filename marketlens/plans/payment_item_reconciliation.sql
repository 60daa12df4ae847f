-- Orders whose payment total differs from item prices plus freight.
WITH i AS (
  SELECT order_id, coalesce(sum(CAST(price AS DECIMAL(18,2))), 0) + coalesce(sum(CAST(freight_value AS DECIMAL(18,2))), 0) AS it
  FROM order_items GROUP BY 1
), p AS (SELECT order_id, sum(CAST(payment_value AS DECIMAL(18,2))) AS pt FROM order_payments GROUP BY 1)
SELECT coalesce(i.order_id, p.order_id) AS order_id, CAST(i.it AS DOUBLE) AS items_total,
       CAST(p.pt AS DOUBLE) AS payments_total, CAST(coalesce(p.pt, 0) - coalesce(i.it, 0) AS DOUBLE) AS difference
FROM i FULL OUTER JOIN p ON p.order_id = i.order_id
WHERE coalesce(p.pt, 0) - coalesce(i.it, 0) <> 0
