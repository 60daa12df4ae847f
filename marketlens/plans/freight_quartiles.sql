-- Freight ratio per product with its ntile(4) quartile over all qualifying products.
WITH i AS (
  SELECT product_id, order_id, CAST(CAST(price AS DECIMAL(18,2)) * 100 AS HUGEINT) AS p,
         CAST(CAST(freight_value AS DECIMAL(18,2)) * 100 AS HUGEINT) AS f,
         CAST(price AS DECIMAL(18,2)) AS price, CAST(freight_value AS DECIMAL(18,2)) AS freight
  FROM order_items
), r AS (
  SELECT *, CASE WHEN p IS NOT NULL AND f IS NOT NULL AND p <> 0
                 THEN (2 * f * CAST('100000000000000000000' AS HUGEINT) + p) // (2 * p) END AS ratio
  FROM i
), g AS (
  SELECT product_id, count(order_id) AS times_ordered,
         CAST(sum(price) * 100 AS HUGEINT) AS ps, count(price) AS pn,
         CAST(sum(freight) * 100 AS HUGEINT) AS fs, count(freight) AS fn,
         sum(ratio) AS rs, count(ratio) AS rn
  FROM r GROUP BY 1 HAVING count(order_id) >= 5
), q AS (
  SELECT product_id, times_ordered,
         CASE WHEN pn > 0 THEN CAST((2 * ps + pn) // (2 * pn) AS DOUBLE) / 100 END AS avg_price,
         CASE WHEN fn > 0 THEN CAST((2 * fs + fn) // (2 * fn) AS DOUBLE) / 100 END AS avg_freight,
         CASE WHEN rn > 0 THEN CAST((2 * rs * 100 * 100 + rn * CAST('100000000000000000000' AS HUGEINT))
                                    // (2 * rn * CAST('100000000000000000000' AS HUGEINT)) AS DOUBLE) / 100 END
           AS freight_to_price_pct,
         CAST(ntile(4) OVER (ORDER BY CASE WHEN rn > 0 THEN rs // rn END ASC NULLS FIRST, product_id NULLS FIRST) AS BIGINT)
           AS freight_quartile
  FROM g
)
SELECT * FROM q ORDER BY freight_to_price_pct DESC NULLS LAST, product_id NULLS FIRST LIMIT 20
